"""Declared table schemas, keys and value limits.

Every table's first column is its primary key (``balance_update`` has none).
Parquet tables enforce neither keys nor NOT NULL, so these declarations drive
the integrity checks in :mod:`ledgerlake.operators.checks`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
ID = T.LongType()
TEXT = T.StringType()
DATE = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_account": _struct(("user_id", ID), ("user_first_name", TEXT), ("user_last_name", TEXT),
                            ("user_email", TEXT), ("user_phone_number", ID)),
    "free_account": _struct(("user_id", ID), ("free_indicator", TEXT)),
    "paid_account": _struct(("user_id", ID), ("paid_indicator", TEXT)),
    "vendor": _struct(("vendor_id", ID), ("vendor_name", TEXT), ("vendor_email", TEXT),
                      ("vendor_phone_number", ID)),
    "bank": _struct(("bank_id", ID), ("bank_name", TEXT), ("bank_phone_number", ID)),
    "user_transaction": _struct(("transaction_id", ID), ("user_id", ID), ("transaction_description", TEXT),
                                ("transaction_date", DATE)),
    "purchase": _struct(("purchase_id", ID), ("vendor_id", ID), ("transaction_id", ID),
                        ("product_name", TEXT), ("product_price", MONEY)),
    "bank_account_type": _struct(("bank_account_id", ID), ("account_name", TEXT), ("balance_amount", MONEY)),
    "bank_user_acc_link": _struct(("bank_user_link_id", ID), ("user_id", ID), ("bank_id", ID)),
    "bank_acc_link": _struct(("bank_account_link_id", ID), ("bank_id", ID), ("bank_account_id", ID)),
    "account_owner": _struct(("bank_account_id", ID), ("user_id", ID)),
    "wire_transfer": _struct(("wire_transfer_id", ID), ("bank_account_id", ID), ("transfer_amount", MONEY),
                             ("transfer_date", DATE)),
    "balance_update": _struct(("update_seq", ID), ("bank_account_id", ID), ("new_balance", MONEY),
                              ("change_date", DATE), ("received_at", T.TimestampType())),
    "balance_change_history": _struct(("balance_history_id", ID), ("bank_account_id", ID),
                                      ("old_balance", MONEY), ("new_balance", MONEY), ("change_date", DATE)),
}

# The twelve landing tables, in load order.
LANDING_TABLES = [
    "user_account", "free_account", "paid_account", "vendor", "bank", "user_transaction", "purchase",
    "bank_account_type", "bank_user_acc_link", "bank_acc_link", "wire_transfer", "balance_update",
]

# Tables whose first column is a declared primary key.
KEYED_TABLES = [name for name in LANDING_TABLES if name != "balance_update"]

# Columns allowed to be NULL; every other declared column is NOT NULL.
NULLABLE = {("balance_update", "change_date")}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str


# The nine declared foreign keys. Transfers and balance updates have none.
FOREIGN_KEYS = [
    ForeignKey("free_account", "user_id", "user_account", "user_id"),
    ForeignKey("paid_account", "user_id", "user_account", "user_id"),
    ForeignKey("user_transaction", "user_id", "user_account", "user_id"),
    ForeignKey("bank_user_acc_link", "user_id", "user_account", "user_id"),
    ForeignKey("purchase", "vendor_id", "vendor", "vendor_id"),
    ForeignKey("purchase", "transaction_id", "user_transaction", "transaction_id"),
    ForeignKey("bank_user_acc_link", "bank_id", "bank", "bank_id"),
    ForeignKey("bank_acc_link", "bank_id", "bank", "bank_id"),
    ForeignKey("bank_acc_link", "bank_account_id", "bank_account_type", "bank_account_id"),
]

# Value limits of the declared column types (digits, scale and length).
ID_DIGITS = 12          # DECIMAL(12) ids
PHONE_DIGITS = 15       # DECIMAL(15) phone numbers
PRICE_LIMIT = "9999.99"     # DECIMAL(6,2) product price
BALANCE_LIMIT = "99999.99"  # DECIMAL(7,2) balances and transfer amounts
NAME_LENGTH = 255       # VARCHAR(255)
DESCRIPTION_LENGTH = 1000   # VARCHAR(1000) transaction description
FLAG_LENGTH = 1         # CHAR(1) tier flag

MONEY_LIMITS = {
    ("purchase", "product_price"): PRICE_LIMIT,
    ("bank_account_type", "balance_amount"): BALANCE_LIMIT,
    ("wire_transfer", "transfer_amount"): BALANCE_LIMIT,
    ("balance_update", "new_balance"): BALANCE_LIMIT,
    ("balance_change_history", "old_balance"): BALANCE_LIMIT,
    ("balance_change_history", "new_balance"): BALANCE_LIMIT,
}


def key_column(table: str) -> str:
    """The first column, which is the primary key of keyed tables."""
    return SCHEMAS[table].fields[0].name


def is_id_column(table: str, column: str) -> bool:
    return column == key_column(table) or column.endswith("_id")


def is_phone_column(column: str) -> bool:
    return column.endswith("phone_number")


def string_limit(table: str, column: str) -> int:
    if column == "transaction_description":
        return DESCRIPTION_LENGTH
    if column in ("free_indicator", "paid_indicator"):
        return FLAG_LENGTH
    return NAME_LENGTH
