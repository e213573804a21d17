"""From raw documents to token ids: the stages of a training corpus, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import bpe, decontamination, language, lines, simhash
from ledgerlake.llm.texts import read_table
from ledgerlake.session import stored


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those without a letter go. Without any label, only these go."""
    net = language.train_on(docs.where(~language.held_out("doc_id")), "text", "lang", "doc_id")
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.identify(docs, net, docs.columns).where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that repeat an earlier one."""
    cleaned = lines.without_repeated_lines(docs, "doc_id", count=None)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest id; rows without an id come last."""
    # Ids may be missing, or shared by different texts. Rows of equal keys are copies.
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text_hash"))
    keyed = docs.withColumn("_key", key)
    keys = simhash.near_duplicates(keyed, "_key").groupBy("_key", "component_id").count()
    first = F.col("_key") == F.col("component_id")
    # Only keys that lose rows: few, so that the texts need not move to meet them.
    losing = stored(keys.where(~first | (F.col("count") > 1)).select("_key", first.alias("_first")), "losing-keys")
    marked = keyed.join(losing, "_key", "left")
    copies = marked.where("_first").groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("_row"))
    return marked.where("_first is null").select(docs.columns).union(copies.select("_row.*"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.find_items(docs, read_table(spark, tables_dir, "benchmark"), docs.columns)
    return found.where(F.size("leaks") == 0).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with the token ids of their whole texts."""
    return bpe.tokenise(docs)


STAGES = [
    ("language", known_language),
    ("line dedup", unrepeated_lines),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of the folder; each result is stored in the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
