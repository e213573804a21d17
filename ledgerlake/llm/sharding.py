"""Two-pass external shuffle of a table into shards, for reading training data in random order.

First pass: a seeded hash of its key gives each row its shard, and a second one its bucket within the shard.
There are as many buckets as keep one small enough for memory. Second pass: each bucket is put in a fixed
order, Fisher-Yates shuffled (Spark's ``shuffle``) and written; buckets follow each other in their shard.

A row's shard is the one whose hash with the key is the highest. It depends on the key and the number of
shards alone, and one more shard takes rows from the others without moving any between them.

Rows with a null key share a shard; a null text counts no bytes; repeated rows are all kept.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table
from ledgerlake.session import fresh_dir

SHARDS = 40
SEED = 20_011
#: Bytes of text that a bucket holds on average.
BUCKET_BYTES = 12 << 20
#: Counted for each row besides its text.
ROW_BYTES = 16


def shard_of(key: str, shards: int, seed: int = SEED) -> Column:
    """The number from 0 to ``shards`` - 1 whose seeded hash with the key is the highest."""
    draw = lambda s: F.struct(F.xxhash64(F.lit(seed), F.col(key), s.cast("int")).alias("draw"),
                              s.cast("int").alias("shard"))
    return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), draw)).shard


def text_bytes(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def write_shards(rows: DataFrame, key: str, text: str, path: str, shards: int = SHARDS,
                 bucket_bytes: int = BUCKET_BYTES, seed: int = SEED) -> DataFrame:
    """Write ``rows`` to ``path``, one folder for each shard, and return what is there.

    The result has ``shard``, ``bucket``, ``place`` (in the bucket) and ``row``, a struct of the columns of
    ``rows``; a shard's order is by bucket and place.
    """
    total = rows.agg(F.sum(text_bytes(text))).first()[0] or 0
    buckets = max(1, ceil(total / shards / bucket_bytes))
    placed = rows.select(shard_of(key, shards, seed).alias("shard"),
                         F.pmod(F.xxhash64(F.lit(seed + 1), F.col(key)), F.lit(buckets)).cast("int").alias("bucket"),
                         F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    (placed.repartition(shards * buckets, "shard", "bucket").groupBy("shard", "bucket")
     .agg(F.shuffle(F.sort_array(F.collect_list("row")), F.lit(seed)).alias("rows"))
     .select("shard", "bucket", F.posexplode("rows").alias("place", "row"))
     .write.partitionBy("shard").parquet(path))
    return rows.sparkSession.read.schema(
        placed.select("bucket", F.lit(0).alias("place"), "row", "shard").schema).parquet(path)


def with_slots(written: DataFrame, *columns: Column) -> DataFrame:
    """``columns`` of written shards, ``shard``, and ``slot``: the row's place in its shard, without gaps."""
    # One row for each bucket, and a shard's buckets are few next to its rows.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (written.groupBy("shard", "bucket").count()
               .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    chosen = written.select("shard", "bucket", "place", *columns)
    return (chosen.join(offsets, ["shard", "bucket"]).withColumn("slot", F.col("offset") + F.col("place"))
            .drop("bucket", "place", "offset"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards, and give each one's place, size and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    written = write_shards(docs, "doc_id", "text", fresh_dir(spark, "shards"))
    digest = with_slots(written, F.col("row.doc_id").alias("doc_id"), text_bytes("row.text").alias("size"),
                        F.crc32(F.coalesce(F.col("row.text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return digest.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         shard_of("doc_id", SHARDS + 1).alias("grown_shard"))
