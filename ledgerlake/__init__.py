"""ledgerlake: personal-finance analytics on Apache Spark.

Users on free or paid tiers, their categorised spending with vendors, banks,
bank accounts, wire transfers and an audit trail of balance changes, held as
Parquet tables and processed with the DataFrame and Structured Streaming APIs.

Entry points that take ``(spark, tables_dir)`` live in :mod:`ledgerlake.jobs`;
the DataFrame-level building blocks live in the sub-packages.
"""

from ledgerlake.sources.tables import Tables

__all__ = ["Tables"]
