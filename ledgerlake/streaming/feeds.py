"""Streaming jobs: each reads a landing table as a stream and keeps a sink current.

Every job takes the folder the stream reads from (landing tables, or a
landing folder of one table's files), the static tables it joins, and an
output folder holding both its sink and its checkpoint. Running a job again
on the same output folder resumes from the checkpoint: finished micro-batches
are neither repeated nor lost. Each job returns its sink read back.

Sinks are either Spark's file sink (exactly-once through its own commit log)
or, for keyed results, a :class:`~ledgerlake.streaming.tables.KeyedTable`
upserted from ``foreachBatch`` and skipping epochs it already holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.text import exceeds_length, name_key
from ledgerlake.functions.values import digits_exceed, money_exceeds
from ledgerlake.plans import posting
from ledgerlake.sources import schema as S
from ledgerlake.sources.store import Store, _exists
from ledgerlake.streaming.tables import KeyedTable, read_stream, run_available

Date = dt.date | str | None


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


# Balance changes ------------------------------------------------------------------

def balance_changes(spark: SparkSession, source: str, accounts: DataFrame, out: str, as_of: Date = None,
                    files_per_trigger: int | None = None) -> DataFrame:
    """History rows for applied changes and ``stale`` rejects, told apart by ``status``.

    Each micro-batch is posted like any other batch of updates, in order of arrival: balances and history are
    published together, and a repeated one is left out.
    """
    store = Store(spark, f"{out}/changes")
    run_available(read_stream(spark, source, "balance_update", files_per_trigger).writeStream.foreachBatch(
        lambda batch, epoch: _post(store, accounts, batch, epoch, as_of)), f"{out}/_checkpoint")
    return changes_written(spark, out)


def _post(store: Store, accounts: DataFrame, batch: DataFrame, epoch: int, as_of: Date) -> str:
    name = f"{epoch:012d}"
    posting.post_batches(store, accounts, batch.withColumn("batch", F.lit(name)), "batch", by_arrival=True, as_of=as_of)
    return name


def changes_written(spark: SparkSession, out: str) -> DataFrame:
    """Changes (``status`` history) and rejects (rejected, with a ``reason``)."""
    posted = Store(spark, f"{out}/changes").table("balance_posting", posting.POSTING)
    stale = F.col("outcome") == "stale"
    return (posted.where(stale | (F.col("outcome") == "changed"))
            .withColumn("reason", F.when(stale, "stale"))
            .withColumn("status", F.when(stale, "rejected").otherwise("history")).drop("outcome"))


def history_written(spark: SparkSession, out: str) -> DataFrame:
    """One row per change. An update makes at most one, so its number is the row's id, the same after any restart."""
    return posting.history(Store(spark, f"{out}/changes")).select(
        "update_seq", F.col("update_seq").alias("balance_history_id"), "bank_account_id", "old_balance", "new_balance",
        "change_date")


ALERTS = T.StructType([
    T.StructField("update_seq", T.LongType()), T.StructField("bank_account_id", T.LongType()),
    T.StructField("old_balance", T.DecimalType(18, 2)), T.StructField("new_balance", T.DecimalType(18, 2)),
    T.StructField("delta", T.DecimalType(19, 2)), T.StructField("direction", T.StringType()),
])


def balance_alerts(spark: SparkSession, source: str, accounts: DataFrame, out: str, threshold: str = "10000.00",
                   as_of: Date = None, files_per_trigger: int | None = None) -> DataFrame:
    """Applied changes whose size reaches ``threshold``, appended to an alert table."""
    store, alerts = Store(spark, f"{out}/changes"), Store(spark, f"{out}/alerts")
    delta = F.col("new_balance") - F.col("old_balance")

    def publish(batch: DataFrame, epoch: int) -> None:
        name = _post(store, accounts, batch, epoch, as_of)
        if alerts.recorded(name) is None:
            large = store.batch("balance_posting", name, posting.POSTING).where(
                (F.col("outcome") == "changed") & (F.abs(delta) >= F.lit(threshold).cast("decimal(18,2)")))
            attempt = alerts.new_attempt(name)
            alerts.write_rows("alerts", attempt, large.select(
                *ALERTS.names[:4], delta.alias("delta"), F.when(delta > 0, "up").otherwise("down").alias("direction")))
            alerts.record(name, attempt, {"alerts": 1}, {})

    stream = read_stream(spark, source, "balance_update", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(publish), f"{out}/_checkpoint")
    return alerts.table("alerts", ALERTS)


#: Of an update's copies, the first in this order counts; nulls come first.
COPY_ORDER = ["received_at", "bank_account_id", "new_balance", "change_date"]


def append_first_copies(seen: Store, batch: DataFrame, epoch: int, partition_by: list[str] | None = None) -> None:
    """Append to table ``updates`` the first copy of each update that no earlier micro-batch had."""
    if seen.recorded(f"e{epoch}") is not None:
        return
    schema, attempt = S.SCHEMAS["balance_update"], seen.new_attempt(f"e{epoch}")
    first = batch.groupBy("update_seq").agg(F.min(F.struct(*COPY_ORDER)).alias("first")).select("update_seq", "first.*")
    new = first.join(seen.table("updates", schema).select("update_seq"), "update_seq", "left_anti")
    seen.write_rows("updates", attempt, new.select(*schema.names), partition_by)
    seen.record(f"e{epoch}", attempt, {"updates": 1}, {})


def dedupe_updates(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Every update once: the first received copy of each update_seq, appended to a table."""
    seen = Store(spark, f"{out}/updates")
    stream = read_stream(spark, source, "balance_update", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda batch, epoch: append_first_copies(seen, batch, epoch)),
                  f"{out}/_checkpoint")
    return seen.table("updates", S.SCHEMAS["balance_update"])


DAILY_COUNTS = T.StructType([
    T.StructField("change_date", T.DateType()), T.StructField("updates", T.LongType()),
    T.StructField("accounts", T.LongType()), T.StructField("late_updates", T.LongType()),
])


def daily_update_counts(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Distinct updates, accounts and late arrivals per business day, kept current per micro-batch.

    First copies are appended, partitioned by change_date, to a store of
    seen updates; each micro-batch then recounts only the days it touched
    (reading only those day partitions) and upserts their rows.
    """
    seen = Store(spark, f"{out}/seen")
    counts = KeyedTable(spark, f"{out}/counts", ["change_date"], DAILY_COUNTS)

    def publish(batch: DataFrame, epoch: int) -> None:
        append_first_copies(seen, batch, epoch, partition_by=["change_date"])
        dated = batch.where(F.col("change_date").isNotNull())
        days = [r.change_date for r in dated.select("change_date").distinct().collect()]
        if not days:
            return
        rows = seen.table("updates", S.SCHEMAS["balance_update"]).where(F.col("change_date").isin(days))
        # Microseconds since 1970 in UTC on both sides, so the session's time zone doesn't matter.
        late = F.unix_micros("received_at") > (F.unix_date("change_date").cast("long") + 2) * 86_400_000_000
        recount = rows.groupBy("change_date").agg(
            F.count(F.lit(1)).alias("updates"), F.countDistinct("bank_account_id").alias("accounts"),
            F.sum(late.cast("long")).alias("late_updates"))
        counts.upsert(epoch, recount)

    stream = read_stream(spark, source, "balance_update", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(publish), f"{out}/_checkpoint")
    return counts.read()


SNAPSHOT = T.StructType(S.SCHEMAS["bank_account_type"].fields + [T.StructField("last_update_seq", T.LongType())])


def account_snapshot(spark: SparkSession, source: str, accounts: DataFrame, out: str,
                     files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """The current balance of every account, upserted from the update stream each micro-batch.

    An update replaces a balance only if its update_seq is above the last
    applied one, so replays, late arrivals and copies change nothing.
    """
    snapshot = KeyedTable(spark, f"{out}/snapshot", ["bank_account_id"], SNAPSHOT, buckets)
    if not snapshot.has_epoch(-1):
        snapshot.upsert(-1, accounts.withColumn("last_update_seq", F.lit(None).cast("long")))

    def keep_latest(current: DataFrame, changed: DataFrame) -> DataFrame:
        later = (F.col("c.last_update_seq").isNull() & F.col("u.last_update_seq").isNotNull()) | (
            F.col("u.last_update_seq") > F.col("c.last_update_seq"))
        joined = current.alias("c").join(changed.alias("u"), "bank_account_id", "left")
        return joined.select(
            "bank_account_id", F.col("c.account_name").alias("account_name"),
            F.when(later, F.col("u.balance_amount")).otherwise(F.col("c.balance_amount")).alias("balance_amount"),
            F.when(later, F.col("u.last_update_seq")).otherwise(F.col("c.last_update_seq")).alias("last_update_seq"))

    def publish(batch: DataFrame, epoch: int) -> None:
        latest = (batch.where(F.col("new_balance").isNotNull()).groupBy("bank_account_id")
                  .agg(F.max_by("new_balance", "update_seq").alias("balance_amount"),
                       F.max("update_seq").alias("last_update_seq"))
                  .withColumn("account_name", F.lit(None).cast("string")))
        snapshot.upsert(epoch, latest, keep_latest)

    stream = read_stream(spark, source, "balance_update", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(publish), f"{out}/_checkpoint")
    return snapshot.read()


# Purchases and transfers ------------------------------------------------------------------

CATEGORY_TOTALS = T.StructType([
    T.StructField("_cat", T.StringType()), T.StructField("_null", T.BooleanType()),
    T.StructField("transaction_description", T.StringType()), T.StructField("sum_of_category", T.DecimalType(28, 2)),
    T.StructField("purchases", T.LongType()),
])


def category_spend(spark: SparkSession, source: str, transactions: DataFrame, users: DataFrame,
                   vendors: DataFrame, out: str, files_per_trigger: int | None = None) -> DataFrame:
    """Category totals over streamed purchases joined to static transactions, users and vendors."""
    txs = transactions.select("transaction_id", "user_id", "transaction_description").join(
        users.select("user_id"), "user_id", "left_semi")
    purchases = read_stream(spark, source, "purchase", files_per_trigger)
    rows = (purchases.join(vendors.select("vendor_id"), "vendor_id", "left_semi").join(txs, "transaction_id"))
    totals = rows.groupBy(F.coalesce(name_key("transaction_description"), F.lit("")).alias("_cat"),
                          F.col("transaction_description").isNull().alias("_null")).agg(
        F.min("transaction_description").alias("transaction_description"),
        F.sum("product_price").cast("decimal(28,2)").alias("sum_of_category"),
        F.count("product_price").alias("purchases"))
    table = KeyedTable(spark, f"{out}/totals", ["_cat", "_null"], CATEGORY_TOTALS, buckets=4)
    run_available(totals.writeStream.outputMode("update").foreachBatch(lambda b, e: table.upsert(e, b)),
                  f"{out}/_checkpoint")
    return table.read().drop("_cat", "_null")


USER_TOTALS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("spend", T.DecimalType(28, 2)),
                            T.StructField("purchases", T.LongType())])


def user_spend_totals(spark: SparkSession, source: str, transactions: DataFrame, out: str,
                      files_per_trigger: int | None = None, buckets: int = 32) -> DataFrame:
    """Running spend and purchase count per user, upserted for the users each micro-batch touched."""
    purchases = read_stream(spark, source, "purchase", files_per_trigger)
    rows = purchases.join(transactions.select("transaction_id", "user_id"), "transaction_id")
    totals = rows.groupBy("user_id").agg(F.sum("product_price").cast("decimal(28,2)").alias("spend"),
                                         F.count(F.lit(1)).alias("purchases"))
    table = KeyedTable(spark, f"{out}/totals", ["user_id"], USER_TOTALS, buckets)
    run_available(totals.writeStream.outputMode("update").foreachBatch(lambda b, e: table.upsert(e, b)),
                  f"{out}/_checkpoint")
    return table.read()


TRANSFER_TOTALS = T.StructType([
    T.StructField("transfer_date", T.DateType()), T.StructField("transfers", T.LongType()),
    T.StructField("credits", T.DecimalType(28, 2)), T.StructField("debits", T.DecimalType(28, 2)),
    T.StructField("net", T.DecimalType(28, 2)), T.StructField("accounts", T.LongType()),
])


def transfer_daily_totals(spark: SparkSession, source: str, out: str,
                          files_per_trigger: int | None = None) -> DataFrame:
    """Daily transfer volume; each micro-batch recounts only the days it touched, late days included."""
    seen = Store(spark, f"{out}/seen")
    totals = KeyedTable(spark, f"{out}/totals", ["transfer_date"], TRANSFER_TOTALS)

    def publish(batch: DataFrame, epoch: int) -> None:
        dated = batch.where(F.col("transfer_date").isNotNull())
        days = [r.transfer_date for r in dated.select("transfer_date").distinct().collect()]
        if not days:
            return
        if not seen.recorded(f"e{epoch}"):
            attempt = seen.new_attempt(f"e{epoch}")
            seen.write_rows("transfers", attempt, dated, partition_by=["transfer_date"])
            seen.record(f"e{epoch}", attempt, {"transfers": 1}, {})
        rows = seen.table("transfers", S.SCHEMAS["wire_transfer"]).where(F.col("transfer_date").isin(days))
        amount = F.col("transfer_amount")
        zero = F.lit(0).cast("decimal(28,2)")
        credits = F.coalesce(F.sum(F.when(amount > 0, amount)).cast("decimal(28,2)"), zero)
        debits = F.coalesce(F.sum(F.when(amount < 0, amount)).cast("decimal(28,2)"), zero)
        recount = rows.groupBy("transfer_date").agg(
            F.count(F.lit(1)).alias("transfers"), credits.alias("credits"), debits.alias("debits"),
            (credits + debits).cast("decimal(28,2)").alias("net"),
            F.countDistinct("bank_account_id").alias("accounts"))
        totals.upsert(epoch, recount)

    stream = read_stream(spark, source, "wire_transfer", files_per_trigger)
    run_available(stream.writeStream.foreachBatch(publish), f"{out}/_checkpoint")
    return totals.read()


def purchase_ingest(spark: SparkSession, source: str, transactions: DataFrame, vendors: DataFrame, out: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Validate streamed purchase rows; valid rows and quarantined rows (with reasons) go to one file sink.

    Exact copies of a row already ingested are dropped through the stream's
    deduplication state. Returns the valid rows.
    """
    purchases = read_stream(spark, source, "purchase", files_per_trigger)
    known_vendors = vendors.select(F.col("vendor_id").alias("_vid")).distinct()
    known_txs = transactions.select(F.col("transaction_id").alias("_tid")).distinct()
    checked = (purchases.dropDuplicates(S.SCHEMAS["purchase"].names)
               .join(known_vendors, F.col("vendor_id") == F.col("_vid"), "left")
               .join(known_txs, F.col("transaction_id") == F.col("_tid"), "left"))
    cols = S.SCHEMAS["purchase"].names
    not_null = F.exists(F.array(*[F.col(c).isNull() for c in cols]), lambda x: x)
    bounds = F.coalesce(exceeds_length("product_name", S.NAME_LENGTH)
                        | money_exceeds("product_price", S.PRICE_LIMIT)
                        | digits_exceed("purchase_id", S.ID_DIGITS) | digits_exceed("vendor_id", S.ID_DIGITS)
                        | digits_exceed("transaction_id", S.ID_DIGITS), F.lit(False))
    orphan = ((F.col("vendor_id").isNotNull() & F.col("_vid").isNull())
              | (F.col("transaction_id").isNotNull() & F.col("_tid").isNull()))
    reasons = F.filter(F.array(F.when(bounds, F.lit("bounds")), F.when(orphan, F.lit("foreign_key")),
                               F.when(not_null, F.lit("not_null"))), lambda x: x.isNotNull())
    rows = (checked.select(*cols, reasons.alias("reasons"))
            .withColumn("status", F.when(F.size("reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))))
    run_available(rows.writeStream.format("parquet").partitionBy("status").option("path", f"{out}/purchases"),
                  f"{out}/_checkpoint")
    if not _exists(spark, f"{out}/purchases"):  # nothing has arrived yet
        return spark.createDataFrame([], S.SCHEMAS["purchase"])
    return spark.read.schema(rows.schema).parquet(f"{out}/purchases").where(F.col("status") == "valid").select(*cols)
