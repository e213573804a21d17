"""Stream sources and restart-safe sinks for Structured Streaming jobs.

* :func:`read_stream` reads a landing table (or a landing folder of files)
  as a file stream with the declared schema; files are taken in arrival
  order, optionally a few per micro-batch.
* :class:`KeyedTable` is an upsert table: rows are bucketed by a hash of
  their key, every micro-batch rewrites only the buckets it touched as new
  versions, and a small append-only log names the current version of each
  bucket. Replaying a micro-batch after a restart finds its epoch in the log
  and does nothing, so upserts are applied once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schema import SCHEMAS
from ledgerlake.sources.store import _exists


def read_stream(spark: SparkSession, source: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """``table`` as a stream: ``source`` is a folder of landing tables (``<table>.parquet``) or of its files.

    A landing table may be one file or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    own = os.path.join(source, f"{table}.parquet")
    if _is_folder(spark, own):
        return reader.parquet(own)
    if _exists(spark, own):
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    return reader.parquet(source)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is a folder of part files, in any file system that Spark reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(p) and files.getFileStatus(p).isDirectory()


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream that processes everything available now, in micro-batches, and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


_LOG_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("bucket", T.IntegerType()),
                            T.StructField("version", T.StringType())])


class KeyedTable:
    """A table of one row per key, upserted per micro-batch, rewriting only touched buckets."""

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], schema: T.StructType, buckets: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.schema = schema
        self.buckets = buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def _log(self) -> DataFrame:
        path = f"{self.root}/_log"
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(path)

    def _current(self, buckets: Sequence[int] | None = None) -> list[tuple[int, str]]:
        log = self._log()
        if buckets is not None:
            log = log.where(F.col("bucket").isin(list(buckets)))
        # At most one row per bucket: bounded by the bucket count.
        latest = log.groupBy("bucket").agg(F.max_by("version", "epoch").alias("version")).collect()
        return [(r.bucket, r.version) for r in latest]

    def has_epoch(self, epoch: int) -> bool:
        return self._log().where(F.col("epoch") == epoch).limit(1).count() > 0

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        paths = [f"{self.root}/versions/{v}/_bucket={b}" for b, v in self._current(buckets)]
        paths = [p for p in paths if _exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def upsert(self, epoch: int, changed: DataFrame,
               combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
        """Merge ``changed`` into the table as version ``epoch``; by default changed rows replace old ones."""
        if self.has_epoch(epoch):
            return
        changed = changed.select(*self.schema.names).withColumn("_bucket", self._bucket())
        touched = [r._bucket for r in changed.select("_bucket").distinct().collect()]
        if not touched:
            self._append_log([(epoch, -1, "")])
            return
        current = self.read(touched)
        new = changed.drop("_bucket")
        if combine is None:
            merged = current.join(new.select(*self.key), self.key, "left_anti").unionByName(new)
        else:
            merged = combine(current, new)
        version = f"{epoch}.{uuid.uuid4().hex[:12]}"
        (merged.withColumn("_bucket", self._bucket()).repartition("_bucket").write.mode("errorifexists")
         .partitionBy("_bucket").parquet(f"{self.root}/versions/{version}"))
        self._append_log([(epoch, b, version) for b in touched])

    def _append_log(self, rows: list[tuple[int, int, str]]) -> None:
        self.spark.createDataFrame(rows, _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
