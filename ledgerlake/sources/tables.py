"""Reading landing tables with their declared schemas.

Every read passes an explicit schema (no inference), so column pruning and
filter pushdown reach the Parquet scan. :func:`conform_table` additionally
checks the file's own footer schema, because a schema-on-read silently yields
NULL for a column the file lacks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schema import LANDING_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A landing file lacks a declared column or holds an incompatible type."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def scan_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """All rows of one landing table, typed by its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


_WIDENING = {
    # file type -> declared types it can be read as without loss
    T.IntegerType: (T.LongType,),
    T.ShortType: (T.LongType,),
    T.ByteType: (T.LongType,),
    T.LongType: (T.LongType, T.DecimalType),
    T.TimestampNTZType: (T.TimestampType,),
}


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (found.scale <= declared.scale
                and found.precision - found.scale <= declared.precision - declared.scale)
    return any(isinstance(declared, d) for d in _WIDENING.get(type(found), ()))


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in declared order and types.

    Extra columns are dropped. A missing column or a type that cannot hold the
    declared values raises :class:`SchemaMismatch`; values are not trimmed,
    re-cased or normalised, and nulls and repeated rows pass through.
    """
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"{name}: missing columns {missing}")
    bad = [f"{f.name} is {found[f.name].simpleString()}, declared {f.dataType.simpleString()}"
           for f in declared.fields if not _compatible(found[f.name], f.dataType)]
    if bad:
        raise SchemaMismatch(f"{name}: " + "; ".join(bad))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_conformed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a landing file with its own footer schema and conform it."""
    return conform_table(spark.read.parquet(table_path(tables_dir, name)), name)


class Tables:
    """Lazy access to the landing tables of one folder: ``Tables(spark, d).purchase``."""

    def __init__(self, spark: SparkSession, tables_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        return scan_table(self.spark, self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables replaced by DataFrames."""
        merged = dict(self._overrides)
        merged.update(frames)
        return Tables(self.spark, self.tables_dir, merged)

    @staticmethod
    def names() -> list[str]:
        return list(LANDING_TABLES)
