"""The shared joins behind the reports.

* :func:`purchase_rows` is the four-table purchase join (user, transaction,
  purchase, vendor), inner throughout, repeated rows multiplying.
* :func:`transaction_spend` and :func:`category_rows` are the same join
  pre-aggregated per transaction, for reports that only sum and count: the
  purchase table is combined map-side into one row per transaction before the
  shuffle, and the aggregate's partitioning is reused by the join.
* :func:`label_groups` groups rows by a name key (case and trailing spaces
  ignored) and labels each group with its smallest raw spelling.
* :func:`split_join` is a many-to-many equi-join on a low-cardinality key
  (such as one of a few dozen banks) that splits every key's pairs into parts,
  so the work for one hot key spreads over many tasks.
* :func:`broadcast_if_small` keeps a large side in place where the other has few rows.
* :func:`with_tiers` is the user to free/paid tier left join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import name_key
from ledgerlake.sources.tables import Tables


#: Rows that one task joins or groups, about. More partitions than the session's are used where a table needs them.
ROWS_PER_PART = 1_000_000


def spread(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys``, so that a task's memory doesn't grow with the ``size`` (in rows) of the data.

    If the session's number of shuffle partitions is enough for that, ``df`` stays as it is.
    """
    parts = -(-size // ROWS_PER_PART)
    return df.repartition(parts, *keys) if parts > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


#: Narrow tables of up to so many rows (some 200 MB in memory) are sent to the other side of a join, which stays in place.
BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df``, a stored table with a few short columns, marked for broadcast unless it has too many rows for that."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def purchase_rows(t: Tables, extra_purchase: Sequence[str] = (), extra_transaction: Sequence[str] = ()) -> DataFrame:
    """One row per (user, transaction, purchase, vendor) combination that matches."""
    users = t.user_account.select("user_id", "user_first_name", "user_last_name")
    txs = t.user_transaction.select("transaction_id", "user_id", "transaction_description",
                                    *[c for c in extra_transaction if c not in ("transaction_id", "user_id",
                                                                               "transaction_description")])
    purchases = t.purchase.select("transaction_id", "vendor_id", "product_name", "product_price",
                                  *[c for c in extra_purchase if c not in ("transaction_id", "vendor_id",
                                                                          "product_name", "product_price")])
    vendors = t.vendor.select("vendor_id", "vendor_name")
    # Purchases are the most rows, so they move once: to transactions that have met their users.
    return (purchases.join(broadcast_if_small(vendors), "vendor_id")
            .join(txs.join(users, "user_id"), "transaction_id"))


def transaction_spend(t: Tables, require_vendor: bool = True) -> DataFrame:
    """Per transaction_id: spend (sum of non-null prices), priced rows and all rows.

    With ``require_vendor`` only purchases whose vendor exists count, which is
    what an inner join to ``vendor`` (unique ``vendor_id``) keeps.
    """
    purchases = t.purchase.select("transaction_id", "vendor_id", "product_price")
    if require_vendor:
        purchases = purchases.join(broadcast_if_small(t.vendor.select("vendor_id")), "vendor_id", "left_semi")
    return spread(purchases, t.purchase.count(), "transaction_id").groupBy("transaction_id").agg(
        F.sum("product_price").alias("tx_spend"),
        F.count("product_price").alias("tx_priced"),
        F.count(F.lit(1)).alias("tx_rows"),
    )


def category_rows(t: Tables, require_user: bool = True, require_vendor: bool = True,
                  transaction_cols: Sequence[str] = ()) -> DataFrame:
    """Transactions (copies kept) joined to their pre-aggregated purchases.

    Summing ``tx_spend``/``tx_priced``/``tx_rows`` over these rows equals
    summing prices/counting rows over the full purchase join, because every
    copy of a transaction meets every purchase of it.
    """
    cols = ["transaction_id", "user_id", "transaction_description",
            *[c for c in transaction_cols if c not in ("transaction_id", "user_id", "transaction_description")]]
    txs = t.user_transaction.select(*cols)
    if require_user:
        txs = txs.join(t.user_account.select("user_id"), "user_id", "left_semi")
    return txs.join(transaction_spend(t, require_vendor), "transaction_id")


def spelling_sums(df: DataFrame, text_col: str, measures: dict[str, Column],
                  extra_keys: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Sums of ``measures`` per (name key of ``text_col``, extra keys), with the sub-group's smallest spelling.

    Returns ``_cat`` (the name key), the extra keys, ``_sub_label`` and one
    column per measure. The large input is hash-aggregated by raw spelling
    first (fixed-width buffers only), so only the small per-spelling result
    meets the string ``min`` that picks the label.
    """
    extras = [col.alias(name) for name, col in extra_keys]
    names = [name for name, _ in extra_keys]
    raw = df.groupBy(F.col(text_col), *extras).agg(*[F.sum(expr).alias(n) for n, expr in measures.items()])
    return raw.groupBy(name_key(text_col).alias("_cat"), *names).agg(
        F.min(text_col).alias("_sub_label"), *[F.sum(n).alias(n) for n in measures])


def spelling_labels(df: DataFrame, text_col: str, label_col: str | None = None) -> DataFrame:
    """One row per name key (``_lcat``) with its smallest raw spelling, from the distinct spellings of ``df``."""
    spellings = df.select(text_col).distinct()
    return spellings.groupBy(name_key(text_col).alias("_lcat")).agg(F.min(text_col).alias(label_col or text_col))


def label_groups(df: DataFrame, text_col: str, measures: dict[str, Column]) -> DataFrame:
    """Sums of ``measures`` per name key of ``text_col``, labelled by the group's smallest raw spelling.

    NULL text forms one group labelled NULL.
    """
    return (spelling_sums(df, text_col, measures).withColumnRenamed("_sub_label", text_col).drop("_cat"))


#: Rows that :func:`split_join` keeps in one list, about.
ROWS_PER_LIST = 1_000


def split_join(left: DataFrame, right: DataFrame, key: str, sizes: DataFrame, pairs_per_part: int,
               left_id: str, right_id: str) -> DataFrame:
    """All pairs of ``left`` and ``right`` rows with the same ``key``, each key's work in as many parts as it needs.

    ``sizes`` has one row per key with its ``left_rows`` and ``right_rows``, about. The parts of a key form a square:
    a hash of ``left_id`` says in which row a left row takes part, and one of ``right_id`` gives the column of a right
    row. So each row is copied as often as the square is wide, which is far less than there are parts.

    The left rows move as lists, and the pairs are made from them at the end: a task joins a right row with a few
    lists instead of with every single row. The two ids are not in the result.
    """
    sizes = sizes.select(
        key, F.ceil(F.sqrt(F.col("left_rows") * F.col("right_rows") / pairs_per_part)).alias("_width"),
        F.ceil(F.col("left_rows") / ROWS_PER_LIST).alias("_lists"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_width") - 1))
    given = F.struct(*[c for c in left.columns if c not in (key, left_id)])
    # Lists are dealt out evenly over the rows of the square, so there are as many as a multiple of its width.
    lists = F.col("_width") * F.ceil(F.col("_lists") / F.col("_width"))
    listed = (left.join(sizes, key).groupBy(key, "_width", F.pmod(F.xxhash64(left_id), lists).alias("_list"))
              .agg(F.collect_list(given).alias("_rows"))
              .select(key, "_rows", F.pmod("_list", "_width").alias("_row"), every.alias("_column")))
    spread = (right.join(sizes, key).withColumn("_column", F.pmod(F.xxhash64(right_id), F.col("_width")))
              .withColumn("_row", every).drop("_width", "_lists", right_id))
    # A task's work is its pairs, not its input, so the partitions must not be merged for being small.
    dealt = lambda df: df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "_row", "_column")
    joined = dealt(spread).join(dealt(listed), [key, "_row", "_column"])
    return joined.select(key, *[c for c in right.columns if c not in (key, right_id)], F.inline("_rows"))


def with_tiers(t: Tables) -> DataFrame:
    """Every user row with its free and paid tier flags (NULL when absent)."""
    return (t.user_account
            .join(t.free_account.select("user_id", "free_indicator"), "user_id", "left")
            .join(t.paid_account.select("user_id", "paid_indicator"), "user_id", "left"))


def tier_memberships(t: Tables) -> DataFrame:
    """(user_id, tier) for every user_account user: 'free', 'paid' (both if in both) or 'none'."""
    found = lambda table, *counts: table.where("user_id IS NOT NULL").select(
        "user_id", *[F.lit(n).alias(c) for n, c in zip(counts, ("_users", "_free", "_paid"))])
    users = (found(t.user_account, 1, 0, 0).union(found(t.free_account, 0, 1, 0)).union(found(t.paid_account, 0, 0, 1))
             .groupBy("user_id").agg(*[F.sum(c).cast("int").alias(c) for c in ("_users", "_free", "_paid")]).where("_users > 0"))
    tiers = F.array_compact(F.array(F.when(F.col("_free") > 0, F.lit("free")), F.when(F.col("_paid") > 0, F.lit("paid"))))
    return users.select("user_id", F.explode(
        F.when(F.size(tiers) > 0, tiers).otherwise(F.array_repeat(F.lit("none"), F.col("_users")))).alias("tier"))
