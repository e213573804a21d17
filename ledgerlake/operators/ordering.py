"""Order-dependent operators that stay parallel when keys are skewed.

A ``Window.partitionBy(key)`` puts every row of a key into one task, so one
account or bank holding a third of all rows would serialise the job. The
operators here avoid that:

* :func:`dense_ids` numbers rows 1..n in a total order using a range-partitioned
  sort, per-partition counts and a broadcast of one offset per partition (the
  broadcast is bounded by the number of partitions, not by the data).
* :func:`rank_within` turns those global positions into ranks within a group.
* :func:`previous_value` is ``lag`` over a per-key sequence, computed inside
  buckets of bounded sequence width, with a second, much smaller window that
  carries the last value of one bucket into the next.
* :func:`largest_before` is a running maximum, in buckets and across them in the same way for keys with many rows.
* :func:`top_k` keeps the first ``k`` rows per group; Spark inserts a partial
  group limit before the shuffle, so a hot group ships at most ``k`` rows per
  input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import stored

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "seq_id",
              start: int | Column = 0, num_partitions: int | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1-based position of each row in ``order``, to the columns ``keep`` (all, if None).

    The result does not depend on how the input is partitioned. Rows that tie
    on every order column receive adjacent ids in an unspecified order, so the
    order should be total (or ties should be identical rows).
    """
    order_cols = _cols(order)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    # The range bounds are sampled from the input, whose row order after a
    # shuffle varies between evaluations. Storing the tagged rows fixes one
    # partitioning, so the counts, the offsets and every later reader of the
    # ids agree, also after an executor is lost.
    tagged = stored(ranged.select(*(keep or df.columns))
                    .withColumn("_mid", F.monotonically_increasing_id())
                    .withColumn("_pid", F.shiftrightunsigned(F.col("_mid"), _ROW_BITS))
                    .withColumn("_row", F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))).drop("_mid"), "ordered")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window over it is bounded by n.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    base = start if isinstance(start, Column) else F.lit(start).cast("long")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, (base + F.col("_off") + F.col("_row") + F.lit(1)).cast("long"))
            .drop("_pid", "_row", "_off"))


def gapless_start(df: DataFrame, col: str) -> int | None:
    """The smallest value of an integral column whose values follow each other without gap, repeat or null, else None.

    Distinct values are counted by bit masks of 64 neighbours, so rows that lie in order are combined before the shuffle.
    """
    value = F.col(col).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int"))
    masks = df.groupBy(F.shiftright(value, 6).alias("_block")).agg(
        F.bit_or(bit).alias("_mask"), F.count(F.lit(1)).alias("_n"), F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    found = masks.agg(F.sum("_n").alias("n"), F.sum(F.bit_count("_mask")).alias("values"),
                      F.min("_lo").alias("lo"), F.max("_hi").alias("hi")).first()
    return found.lo if found.n and found.n == found["values"] == found.hi - found.lo + 1 else None


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row within its group.

    Equivalent to ``row_number()`` over ``Window.partitionBy(group).orderBy(order)``
    but without funnelling a large group through one task.
    """
    keyed = _null_safe_group(df, group)
    numbered = dense_ids(keyed, [*[F.col(g) for g in _group_keys(group)], *_cols(order)],
                         id_col="_pos", num_partitions=num_partitions)
    firsts = numbered.groupBy(*_group_keys(group)).agg(F.min("_pos").alias("_first"))
    return (numbered.join(firsts, _group_keys(group))
            .withColumn(rank_col, (F.col("_pos") - F.col("_first") + 1).cast("int"))
            .drop("_pos", "_first", *[k for k in _group_keys(group) if k.startswith("_gk_")]))


def _group_keys(group: Sequence[str]) -> list[str]:
    return [f"_gk_{g}" for g in group]


def _null_safe_group(df: DataFrame, group: Sequence[str]) -> DataFrame:
    # Equi-joins drop NULL keys; a struct wrapping the key is never NULL itself.
    for g in group:
        df = df.withColumn(f"_gk_{g}", F.struct(F.col(g).isNull().alias("n"), F.col(g).alias("v")))
    return df


def previous_value(df: DataFrame, key: Sequence[str], seq: str, values: Sequence[str],
                   prefix: str = "prev_", width: int = 1 << 20,
                   initial: DataFrame | None = None) -> DataFrame:
    """For each row, the ``values`` of the row before it in ``seq`` order within ``key``.

    ``(key, seq)`` must be unique and ``seq`` integral. Rows are windowed by
    ``(key, floor(seq / width))``, so no window holds more than ``width`` rows;
    the last row of each bucket is carried into the next non-empty bucket by a
    window over one row per bucket. Adds ``prefix + value`` columns.

    Without ``initial`` the first row of a key gets NULLs. With ``initial`` (one
    row per key holding the ``values`` columns) the first row of a key gets the
    key's initial values, and rows whose key is absent from ``initial`` are
    dropped; that join touches one row per bucket, not one per input row.
    """
    keys = list(key)
    bucketed = df.withColumn("_bucket", F.floor(F.col(seq) / F.lit(width)))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(seq)
    lagged = bucketed.select(
        "*",
        F.row_number().over(inner).alias("_rn"),
        *[F.lag(v).over(inner).alias(f"_lag_{v}") for v in values],
    )
    tails = (bucketed.groupBy(*keys, "_bucket")
             .agg(F.max_by(F.struct(*[F.col(v) for v in values]), F.col(seq)).alias("_last")))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    carried = tails.select(*keys, "_bucket", F.lag("_last").over(across).alias("_carry"))
    how = "left"
    if initial is not None:
        seed = initial.select(*keys, F.struct(*[F.col(v) for v in values]).alias("_seed"))
        carried = (carried.join(seed, keys, "inner")
                   .select(*keys, "_bucket", F.coalesce("_carry", "_seed").alias("_carry")))
        how = "inner"
    joined = lagged.join(carried, [*keys, "_bucket"], how)
    first_in_bucket = F.col("_rn") == 1
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}",
                             F.when(first_in_bucket, F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}")))
    return out.drop("_bucket", "_rn", "_carry", *[f"_lag_{v}" for v in values])


def running_sum(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, out_col: str,
                bucket: Sequence[str | Column]) -> DataFrame:
    """Inclusive running sum of ``value`` per ``key`` in ``order``, skew-safe.

    ``bucket`` must coarsen ``order``: every bucket is a contiguous run of the
    order, and ordering by the bucket columns orders the buckets. Each window
    spans one bucket; bucket totals are prefix-summed by a window over one row
    per bucket and joined back.
    """
    keys = list(key)
    bcols = [F.col(b) if isinstance(b, str) else b for b in bucket]
    named = df
    bnames = []
    for i, b in enumerate(bcols):
        named = named.withColumn(f"_b{i}", b)
        bnames.append(f"_b{i}")
    inner = (Window.partitionBy(*keys, *bnames).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = named.withColumn("_local", F.sum(value).over(inner))
    totals = named.groupBy(*keys, *bnames).agg(F.sum(value).alias("_total"))
    before = (Window.partitionBy(*keys).orderBy(*bnames)
              .rowsBetween(Window.unboundedPreceding, -1))
    prefix = totals.select(*keys, *bnames, F.sum("_total").over(before).alias("_prefix"))
    return (local.join(prefix, [*keys, *bnames], "left")
            .withColumn(out_col, F.coalesce(F.col("_prefix"), F.lit(0)) + F.col("_local"))
            .drop("_local", "_prefix", *bnames))


#: A key with a larger share of all rows is ordered in several windows.
BUSY_SHARE = 0.001


def largest_before(df: DataFrame, key: str, order: Sequence[str | Column], value: Column, out_col: str,
                   bucket: Column, initial: DataFrame) -> DataFrame:
    """Add ``out_col``, the largest ``value`` among the rows before each one in ``order`` within ``key``.

    ``initial`` has one row per key, whose ``out_col`` is a value that comes before all others; the result is null for
    rows whose key it lacks, and for no others. Null values never count. A key has one window, but a busy one has a window
    for each ``bucket``, which must coarsen ``order``; bucket maxima are carried on by a window over one row per bucket.
    """
    common = df.stat.freqItems([key], BUSY_SHARE).first()[0] or []  # all busy keys, and perhaps some others
    busy = F.col(key).isNull() | F.col(key).isin([k for k in common if k is not None])
    bucketed = df.withColumn("_bucket", F.struct(F.when(busy, bucket).alias("part")))  # a struct, since nulls don't join
    before = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    # Dealt out first, so that the values, which the window adds as a column, don't move. Rows take more memory with them,
    # so parts that are small without them are not merged.
    local = bucketed.repartition(_partitions(df, None), key, "_bucket").withColumn("_local", F.max(value).over(before))
    across = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = initial.select(key, F.col(out_col).alias("_first"))
    carried = (bucketed.where(busy).groupBy(key, "_bucket").agg(F.max(value).alias("_most"))
               .select(key, "_bucket", F.max("_most").over(across).alias("_carried"))
               .join(first, key).select(key, "_bucket", F.greatest("_carried", "_first").alias("_first")))
    whole = F.struct(F.lit(None).cast(bucketed.schema["_bucket"].dataType["part"].dataType).alias("part")).alias("_bucket")
    firsts = first.where(~busy).select(key, whole, "_first").union(carried)
    return (local.join(firsts, [key, "_bucket"], "left")
            .withColumn(out_col, F.when(F.col("_first").isNotNull(), F.greatest("_local", "_first")))
            .drop("_bucket", "_local", "_first"))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked 1..k.

    With an empty ``group`` this is a global top-k through ``orderBy().limit()``,
    which sorts per partition and merges only ``k`` rows per partition.
    """
    order_cols = _cols(order)
    if not group:
        head = df.orderBy(*order_cols).limit(k)
        return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
    w = Window.partitionBy(*group).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
