"""Published tables with all-or-nothing batches.

Parquet has no multi-table transactions, so a load batch is published like
this: every table's rows for one attempt of a batch go to their own partition
``<root>/<table>/attempt=<batch_id>.<uuid>``; after all tables are written, one
row per table is appended to ``<root>/load_log``, recording the batch, the
attempt, the rows written and the last id drawn from every sequence.

Readers see only attempts named in the load log, so a batch that failed half
way is invisible, and its retry writes a fresh attempt instead of deleting
anything. A batch already in the log is not run again. A batch may replace a
table instead of adding to it; readers then start from that batch. This assumes
one writer per store at a time.

A full refresh is written to a new folder below the root, with a log of its
own, and becomes the store's content when its name is appended to
``<root>/refreshes``. What was there before is no longer read.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schema import SCHEMAS

#: Of the stored tables, which are written once and kept.
COMPRESSION = "zstd"

LOG_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("last_ids", T.MapType(T.StringType(), T.LongType())),
    T.StructField("number", T.LongType()),
    T.StructField("replaces", T.BooleanType()),
])

REFRESH_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Store:
    """A folder of published tables, readable while batches are being written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.base = self.root = root.rstrip("/")
        if _exists(spark, f"{self.base}/refreshes"):
            last = spark.read.schema(REFRESH_SCHEMA).parquet(f"{self.base}/refreshes").agg(
                F.max(F.struct("number", "folder")).alias("last")).first().last
            self.refresh, self.root = last.number, f"{self.base}/{last.folder}"
        else:
            self.refresh = 0

    # Full refresh ----------------------------------------------------------------

    def new_refresh(self) -> Store:
        """An empty store in a new folder below this one's root, which nobody reads before it is published."""
        return Store(self.spark, f"{self.base}/refresh-{uuid.uuid4().hex[:12]}")

    def publish_refresh(self, fresh: Store) -> None:
        """Make the content of ``fresh`` that of this store, in one small file."""
        row = (self.refresh + 1, os.path.basename(fresh.root))
        (self.spark.createDataFrame([row], REFRESH_SCHEMA).coalesce(1).write.mode("append")
         .parquet(f"{self.base}/refreshes"))
        self.refresh, self.root = row[0], fresh.root

    # Load log ------------------------------------------------------------------

    def log(self) -> DataFrame:
        path = f"{self.root}/load_log"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(path)

    def recorded(self, batch_id: str) -> DataFrame | None:
        """The log rows of a recorded batch, or None when it was never recorded."""
        rows = self.log().where(F.col("batch_id") == batch_id)
        return rows if rows.limit(1).count() else None

    def attempts(self, table: str) -> list[str]:
        """The recorded attempts that make up a table, since the last one that replaced it."""
        # One row per recorded batch and table: small, bounded by the number of batches.
        rows = self.log().where(F.col("table_name") == table).select("attempt", "rows_written", "number", "replaces").collect()
        first = max((r.number for r in rows if r.replaces), default=None)
        return sorted({r.attempt for r in rows if r.rows_written > 0 and (first is None or (r.number or 0) >= first)})

    def last_ids(self) -> dict[str, int]:
        """The last id drawn from every sequence over all recorded batches (0 for unused ones)."""
        row = (self.log().select(F.explode("last_ids").alias("seq", "last"))
               .groupBy("seq").agg(F.max("last").alias("last")).collect())
        return {r.seq: int(r.last) for r in row}

    # Tables --------------------------------------------------------------------

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The rows of ``name`` from recorded batches, typed by its declared (or the given) schema."""
        schema = schema or SCHEMAS[name]
        attempts = self.attempts(name)
        if not attempts:
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        # A filter on the partition column: only the recorded attempts' folders are listed and read.
        return (self.spark.read.schema(full).parquet(f"{self.root}/{name}")
                .where(F.col("attempt").isin(attempts)).select(*schema.names))

    def batch(self, name: str, batch_id: str, schema: T.StructType) -> DataFrame:
        """What one recorded batch wrote to ``name``."""
        own = self.log().where((F.col("batch_id") == batch_id) & (F.col("table_name") == name)).first()
        return self.attempt_rows(name, own.attempt if own else "", schema)

    def results(self, load: str, batch_id: str) -> DataFrame:
        """The per-request results (accepted and rejected) a recorded batch wrote for one load."""
        attempts = [r.attempt for r in self.log().where(F.col("batch_id") == batch_id)
                    .select("attempt").distinct().collect()]
        path = f"{self.root}/requests_{load}"
        if not attempts or not _exists(self.spark, path):
            raise KeyError(f"batch {batch_id} has no recorded results for {load}")
        return (self.spark.read.parquet(path).where(F.col("attempt").isin(attempts)).drop("attempt"))

    # Writing -------------------------------------------------------------------

    def new_attempt(self, batch_id: str) -> str:
        return f"{batch_id}.{uuid.uuid4().hex[:12]}"

    def write_rows(self, name: str, attempt: str, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write one attempt's rows of a table into the attempt's own, new partition folder."""
        writer = rows.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(self.root, name, f"attempt={attempt}"))

    def write_attempts(self, name: str, rows: DataFrame) -> None:
        """Write the rows of several new attempts, which the column ``attempt`` names, each to its own folder."""
        (rows.hint("rebalance", "attempt").write.mode("append").option("compression", COMPRESSION).partitionBy("attempt")
         .parquet(f"{self.root}/{name}"))

    def attempt_rows(self, name: str, attempt: str, schema: T.StructType) -> DataFrame:
        """What one attempt wrote to ``name`` (recorded or not), read back."""
        path = os.path.join(self.root, name, f"attempt={attempt}")
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def unpublished(self, name: str, run: str, schema: T.StructType) -> DataFrame:
        """What the attempts whose names end in ``run`` wrote to ``name``, with ``attempt``."""
        if not _exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema).withColumn("attempt", F.lit(""))
        full = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        return self.spark.read.schema(full).parquet(f"{self.root}/{name}").where(F.col("attempt").endswith(f".{run}"))

    def record(self, batch_id: str, attempt: str, counts: dict[str, int], last_ids: dict[str, int],
               replaces: set[str] = frozenset()) -> None:
        """Publish the attempt: append its log rows, as a single small file, after all tables are written.

        Its rows take the place of all earlier ones in the tables that ``replaces`` names.
        """
        self.record_all([(batch_id, attempt, counts)], last_ids, replaces)

    def record_all(self, batches: list[tuple[str, str, dict[str, int]]], last_ids: dict[str, int] | None = None,
                   replaces: set[str] = frozenset()) -> None:
        """Publish several batches, as (batch id, attempt, rows written per table), in this order and all at once."""
        number = self.log().agg(F.max("number")).first()[0] or 0
        rows = [(batch_id, attempt, table, int(n), dict(last_ids or {}), number + i, table in replaces)
                for i, (batch_id, attempt, counts) in enumerate(batches, 1) for table, n in counts.items()]
        (self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append")
         .parquet(f"{self.root}/load_log"))
