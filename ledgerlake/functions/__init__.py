"""Column expressions: name keys, money and date conversions."""

from ledgerlake.functions.text import name_key, exceeds_length
from ledgerlake.functions.values import (
    balance_delta, digits_exceed, money_exceeds, parse_us_date, stamp_date, to_money, format_us_date,
)

__all__ = [
    "name_key", "exceeds_length", "balance_delta", "digits_exceed", "money_exceeds", "parse_us_date",
    "stamp_date", "to_money", "format_us_date",
]
