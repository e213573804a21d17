"""Shared pieces: reading a table of a folder, and scanning texts batch by batch next to their ids."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts are handed to a scan in groups of about this many bytes, whatever the batch holds.
GROUP_BYTES = 8 << 20

#: For each byte: itself in lower case if it is a digit, a letter or part of a non-ASCII character, else a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, through Spark's reader, so the folder may be in any store that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_blocks(df: DataFrame, most: int, weight: Callable = lambda row: 1) -> Iterator[list]:
    """The rows of ``df`` in lists of about ``most`` in weight; the driver holds one list and one partition."""
    block, held = [], 0
    for row in df.toLocalIterator():
        block.append(row)
        held += weight(row)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


#: What a scan keeps in its Python worker from one task to the next, by the scan's key; one scan's only.
_KEPT: dict[str, object] = {}


def kept(key: str | None, build: Callable[[], object] | None = None) -> object:
    """The object that this worker keeps for the scan ``key``, built if need be; those of other scans go."""
    if key not in _KEPT:
        _KEPT.clear()
        if build:
            _KEPT[key] = build()
    return _KEPT.get(key)


def scan_texts(docs: DataFrame, text: str, keep: list[str], fields: str,
               start: Callable[[], Callable[..., list[list]]], beside: str | None = None, key: str | None = None) -> DataFrame:
    """Run a text scan over all rows: the columns ``keep`` and those that the scan returns.

    ``start`` runs once per task and returns the scan. The scan gets whole texts as UTF-8 bytes (None for
    null), with the values of the kept column ``beside`` if one is named, and returns one list for each column
    that the DDL string ``fields`` names. A scan that uses ``kept`` gives its ``key``.
    """
    added = T.StructType.fromDDL(fields)
    # A text that is kept goes to the worker once.
    given_text = text if text in keep and docs.schema[text].dataType == T.StringType() else "_text"
    source = docs.select(*keep, *([F.col(text).cast("binary").alias("_text")] if given_text == "_text" else []))
    schema = T.StructType([source.schema[c] for c in keep] + added.fields)
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept(key)
        scan = start()
        for batch in batches:
            for part in _groups(batch, given_text):
                given = [part.column(given_text).cast(pa.binary()), *([part.column(beside)] if beside else [])]
                found = scan(*(values.to_pylist() for values in given))
                columns = [part.column(c) for c in keep] + [pa.array(v, t) for v, t in zip(found, types)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return source.mapInArrow(run, schema)


def _groups(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    sizes, first, held = pa.compute.binary_length(batch.column(text)).to_pylist(), 0, 0
    for i, size in enumerate(sizes):
        held += size or 0
        if held >= GROUP_BYTES:
            yield batch.slice(first, i + 1 - first)
            first, held = i + 1, 0
    if first < len(sizes):
        yield batch.slice(first)
