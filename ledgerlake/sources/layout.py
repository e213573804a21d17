"""Physical layouts of stored tables, in place of indexes.

* Date-clustered tables are written partitioned by calendar month; a read of
  a date range filters on the month partition column, so only the matching
  month folders are listed and scanned.
* The vendor table is written range-partitioned and sorted by name, so each
  file covers a narrow name range and Parquet min/max statistics let an
  exact-name filter skip the other files and row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.schema import SCHEMAS

MONTH = "month"


def write_by_month(df: DataFrame, date_col: str, path: str, files: int | None = None) -> None:
    """Write ``df`` partitioned by the first day of its date's month (NULL dates in their own folder).

    Rows are range-partitioned by date first: each task holds a contiguous
    date range and writes into one or two month folders, and a busy month is
    split over several tasks instead of landing in one.
    """
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_month = df.repartitionByRange(n, F.col(date_col).asc_nulls_first()).withColumn(
        MONTH, F.trunc(date_col, "month"))
    with_month.write.mode("errorifexists").partitionBy(MONTH).parquet(path)


def read_by_month(spark: SparkSession, table: str, path: str, date_col: str, start: dt.date | str,
                  end: dt.date | str) -> DataFrame:
    """Rows whose date lies in ``[start, end]``, reading only the months that overlap the range."""
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField(MONTH, T.DateType())])
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    df = spark.read.schema(schema).parquet(path)
    return (df.where((F.col(MONTH) >= F.trunc(lo, "month")) & (F.col(MONTH) <= hi))
            .where(F.col(date_col).between(lo, hi))
            .drop(MONTH))


def write_clustered_by_name(df: DataFrame, name_col: str, path: str, files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``name_col`` (binary order, NULLs first)."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(name_col).asc_nulls_first()
    df.repartitionByRange(n, key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
