"""Small table sets built inside tests, and result comparison."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from ledgerlake.sources.schema import LANDING_TABLES, SCHEMAS
from ledgerlake.sources.tables import Tables


def made_up_tables(spark, **rows):
    """Tables whose landing data are the given row tuples (every other table empty)."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in [*LANDING_TABLES, "account_owner"]}
    return Tables(spark, "/nonexistent", frames)


def d(text):
    return dt.date.fromisoformat(text)


def m(text):
    return decimal.Decimal(text)


def ts(text):
    return dt.datetime.fromisoformat(text)


def norm(v):
    if v is None:
        return None
    if isinstance(v, (decimal.Decimal, float)) and not isinstance(v, bool):
        f = float(v)
        return "nan" if math.isnan(f) else float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*LANDING_TABLES, "account_owner"]:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
