"""Money and date conversions and value limits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = "MM/dd/yyyy"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(col: str | Column) -> Column:
    """Two-place decimal; a value that does not fit gives NULL instead of failing."""
    return _c(col).try_cast("decimal(18,2)")


def parse_us_date(col: str | Column) -> Column:
    """Month-first text (``MM/dd/yyyy``) to a date; unparsable text gives NULL."""
    return F.try_to_date(_c(col), US_DATE)


def format_us_date(col: str | Column) -> Column:
    """A date as month-first text; NULL stays NULL."""
    return F.date_format(_c(col), US_DATE)


def balance_delta(old: str | Column, new: str | Column) -> Column:
    """Signed change ``new - old`` as decimal(19,2)."""
    return _c(new) - _c(old)


def stamp_date(as_of: dt.date | str | None = None) -> Column:
    """The change date to record: a given date, else today."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


def digits_exceed(col: str | Column, digits: int) -> Column:
    """True when an integer has more than ``digits`` decimal digits."""
    return F.abs(_c(col)) > F.lit(10 ** digits - 1)


def money_exceeds(col: str | Column, limit: str) -> Column:
    """True when the absolute amount is above the limit of its declared type."""
    return F.abs(_c(col)) > F.lit(limit).cast("decimal(18,2)")
