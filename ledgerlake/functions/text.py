"""Name comparison.

Names and spending categories are compared ignoring case and trailing spaces,
as a case-insensitive, trailing-space-insensitive collation does. Leading spaces and Unicode
forms (composed versus decomposed accents) still distinguish. The comparison
key is an ordinary column, so grouping and joining on it stay inside
whole-stage codegen and hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(col: str | Column) -> Column:
    """Lower-cased text with trailing spaces removed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def exceeds_length(col: str | Column, limit: int) -> Column:
    """True when the text holds more than ``limit`` characters (code points)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c) > F.lit(limit)
