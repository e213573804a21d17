"""The core reports: balance history, tiers, purchases and category spend.

Each function takes :class:`~ledgerlake.sources.tables.Tables` and returns a
lazy DataFrame. Where a report can be stated in plain SQL, the SQL is kept next
to it as a module constant (over views named like the landing tables); the
tests run it on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.text import name_key
from ledgerlake.operators.balances import AUDIT_BALANCE_UPDATES_SQL, audit_balance_updates, balance_changes
from ledgerlake.operators.joins import (
    category_rows, label_groups, purchase_rows, split_join, with_tiers,
)
from ledgerlake.sources.tables import Tables

DEFAULT_CHANGE_DAY = "2021-02-24"
SMALL_PURCHASE_LIMIT = "25.00"
LOW_AVERAGE_LIMIT = "100.00"
PURCHASE_COLUMNS = ["user_first_name", "user_last_name", "transaction_description", "product_name",
                    "product_price", "vendor_name"]


def history(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """The balance change history derived from the stored updates."""
    return audit_balance_updates(t.bank_account_type, t.balance_update, as_of=as_of)


def changes(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """The same changes without ids, for reports that don't return them."""
    return balance_changes(t.bank_account_type, t.balance_update, as_of)


#: Pairs of a customer and a change that one part of a bank's join makes, about.
PAIRS_PER_PART = 16_000_000


def balance_history(t: Tables, as_of: dt.date | str | None = None, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """Every balance change with user names and banking details, joined through the bank.

    Account ownership is not stored, so the report joins through the bank: every
    customer of a bank is paired with every change on every account held at
    that bank; a user with two links to a bank appears twice. The output grows
    with (customers per bank) x (changes per bank). Both sides meet on
    ``bank_id``, a key with few values, so a bank with many pairs is split
    into parts of about ``pairs_per_part`` pairs.
    """
    customers = (t.user_account.select("user_id", "user_first_name", "user_last_name")
                 .join(t.bank_user_acc_link.select("bank_user_link_id", "user_id", "bank_id"), "user_id")
                 .join(t.bank.select("bank_id", "bank_name"), "bank_id")
                 .select("bank_id", "bank_user_link_id", "user_first_name", "user_last_name", "bank_name"))
    held = (t.bank_acc_link.select("bank_id", "bank_account_id")
               .join(t.bank_account_type.select("bank_account_id", "account_name"), "bank_account_id")
            .join(changes(t, as_of), "bank_account_id")
            .select("bank_id", "account_name", "update_seq", "old_balance", "new_balance", "change_date"))
    # Updates per bank, from a light scan, stand for its changes: they only decide how a bank is split.
    updates = (t.balance_update.groupBy("bank_account_id").count()
               .join(t.bank_acc_link.select("bank_id", "bank_account_id"), "bank_account_id")
               .groupBy("bank_id").agg(F.sum("count").alias("right_rows")))
    sizes = (t.bank_user_acc_link.groupBy("bank_id").agg(F.count("*").alias("left_rows"))
             .join(updates, "bank_id"))
    return (split_join(customers, held, "bank_id", sizes, pairs_per_part, "bank_user_link_id", "update_seq")
            .select("user_first_name", "user_last_name", "old_balance", "new_balance", "bank_name",
                    "account_name", "change_date"))


BALANCE_HISTORY_SQL = f"""
WITH history AS ({AUDIT_BALANCE_UPDATES_SQL})
SELECT u.user_first_name, u.user_last_name, h.old_balance, h.new_balance, b.bank_name, a.account_name, h.change_date
FROM user_account u JOIN bank_user_acc_link ul ON ul.user_id = u.user_id
JOIN bank b ON b.bank_id = ul.bank_id
JOIN bank_acc_link al ON al.bank_id = b.bank_id
JOIN bank_account_type a ON a.bank_account_id = al.bank_account_id
JOIN history h ON h.bank_account_id = a.bank_account_id
"""


def max_balance_change(t: Tables, day: dt.date | str = DEFAULT_CHANGE_DAY,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """The largest signed change recorded on ``day``; one row, NULL if none."""
    return largest_change(changes(t, as_of), day)


def largest_change(history: DataFrame, day: dt.date | str = DEFAULT_CHANGE_DAY) -> DataFrame:
    return history.where(F.col("change_date") == F.lit(day).cast("date")).agg(F.max(F.col("new_balance") - F.col("old_balance")).alias("difference_new_old_highest"))


MAX_BALANCE_CHANGE_SQL = f"""
WITH history AS ({AUDIT_BALANCE_UPDATES_SQL})
SELECT max(new_balance - old_balance) AS difference_new_old_highest
FROM history WHERE change_date = DATE '2021-02-24'
"""


def user_tiers(t: Tables) -> DataFrame:
    """Every user with contact details and both tier flags, users in neither tier kept."""
    return with_tiers(t).select("user_first_name", "user_last_name", "user_email", "user_phone_number",
                                "free_indicator", "paid_indicator")


USER_TIERS_SQL = """
SELECT u.user_first_name, u.user_last_name, u.user_email, u.user_phone_number, f.free_indicator, p.paid_indicator
FROM user_account u LEFT JOIN free_account f ON u.user_id = f.user_id
LEFT JOIN paid_account p ON u.user_id = p.user_id
"""


def tier_counts(t: Tables) -> DataFrame:
    """Users with a free flag and with a paid flag; always one row."""
    return with_tiers(t).agg(F.count("free_indicator").alias("free_acc_user_num"),
                             F.count("paid_indicator").alias("paid_acc_user_num"))


TIER_COUNTS_SQL = """
SELECT count(f.free_indicator) AS free_acc_user_num, count(p.paid_indicator) AS paid_acc_user_num
FROM user_account u LEFT JOIN free_account f ON u.user_id = f.user_id
LEFT JOIN paid_account p ON u.user_id = p.user_id
"""


def purchase_details(t: Tables) -> DataFrame:
    """All purchases with buyer, category, product, price and vendor, by buyer's last name.

    Last names compare ignoring case and trailing spaces. Transaction and
    purchase ids break ties inside the sort, so a common last name does not
    pin one range partition of the sort.
    """
    rows = purchase_rows(t, extra_purchase=["purchase_id"])
    return (rows.orderBy(name_key("user_last_name"), "transaction_id", "purchase_id")
            .select(*PURCHASE_COLUMNS))


PURCHASE_DETAILS_SQL = """
SELECT u.user_first_name, u.user_last_name, t.transaction_description, p.product_name, p.product_price, v.vendor_name
FROM user_account u JOIN user_transaction t ON u.user_id = t.user_id
JOIN purchase p ON t.transaction_id = p.transaction_id
JOIN vendor v ON v.vendor_id = p.vendor_id
"""


def small_purchases(t: Tables, below: str = SMALL_PURCHASE_LIMIT) -> DataFrame:
    """Purchases priced strictly below ``below``; unordered."""
    return (purchase_rows(t).where(F.col("product_price") < F.lit(below).cast("decimal(18,2)"))
            .select(*PURCHASE_COLUMNS))


SMALL_PURCHASES_SQL = PURCHASE_DETAILS_SQL + " WHERE p.product_price < 25.00"


def _category_totals(t: Tables) -> DataFrame:
    return label_groups(
        category_rows(t), "transaction_description",
        {"sum_of_category": F.col("tx_spend"), "purchases": F.col("tx_priced"), "joined_rows": F.col("tx_rows")})


def category_spend(t: Tables) -> DataFrame:
    """Total purchase spend per spending category (the pie chart's data)."""
    return _category_totals(t).select("transaction_description",
                                      F.col("sum_of_category").cast("decimal(28,2)").alias("sum_of_category"))


CATEGORY_SPEND_SQL = """
SELECT min(t.transaction_description) AS transaction_description,
       CAST(sum(p.product_price) AS DECIMAL(28,2)) AS sum_of_category
FROM user_account u JOIN user_transaction t ON u.user_id = t.user_id
JOIN purchase p ON t.transaction_id = p.transaction_id
JOIN vendor v ON v.vendor_id = p.vendor_id
GROUP BY lower(rtrim(t.transaction_description, ' '))
"""


def mean_price(total: str, count: str) -> F.Column:
    """Average as Spark computes ``avg`` of decimal(18,2): decimal(22,6), half up; NULL for no rows."""
    return F.when(F.col(count) > 0,
                  (F.col(total).cast("decimal(28,2)") / F.col(count).cast("decimal(20,0)"))
                  ).cast("decimal(22,6)")


def category_average(t: Tables) -> DataFrame:
    """Mean price per purchase row in each spending category."""
    return _category_totals(t).select("transaction_description",
                                      mean_price("sum_of_category", "purchases").alias("avg_of_category"))


CATEGORY_AVERAGE_SQL = """
SELECT min(t.transaction_description) AS transaction_description,
       CAST(CAST((2 * CAST(sum(p.product_price) * 1000000 AS HUGEINT) + count(p.product_price))
            // (2 * count(p.product_price)) AS DECIMAL(28,0)) * 0.000001 AS DECIMAL(22,6)) AS avg_of_category
FROM user_account u JOIN user_transaction t ON u.user_id = t.user_id
JOIN purchase p ON t.transaction_id = p.transaction_id
JOIN vendor v ON v.vendor_id = p.vendor_id
GROUP BY lower(rtrim(t.transaction_description, ' '))
"""


def low_average_categories(t: Tables, below: str = LOW_AVERAGE_LIMIT) -> DataFrame:
    """Categories whose mean purchase price is strictly below ``below``."""
    return category_average(t).where(F.col("avg_of_category") < F.lit(below).cast("decimal(22,6)"))


LOW_AVERAGE_CATEGORIES_SQL = f"SELECT * FROM ({CATEGORY_AVERAGE_SQL}) WHERE avg_of_category < 100.00"


def owner_balance_history(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Balance history limited to each account's owners, instead of every customer of the bank.

    One row per change, owner of the account and bank that holds it: the
    owner's names, old and new balance, bank name, account name and change
    date, plus the ids. Accounts without a known owner or bank have none.
    """
    owners = (t.account_owner.distinct()
              .join(t.user_account.select("user_id", "user_first_name", "user_last_name"), "user_id")
              .join(t.bank_acc_link.select("bank_account_id", "bank_id").distinct(), "bank_account_id")
              .join(t.bank.select("bank_id", "bank_name"), "bank_id"))
    return (history(t, as_of)
            .join(t.bank_account_type.select("bank_account_id", "account_name"), "bank_account_id")
            .join(owners, "bank_account_id")
            .select("user_id", "user_first_name", "user_last_name", "bank_account_id", "balance_history_id",
                    "old_balance", "new_balance", "bank_name", "account_name", "change_date"))


OWNER_BALANCE_HISTORY_SQL = f"""
WITH history AS ({AUDIT_BALANCE_UPDATES_SQL})
SELECT u.user_id, u.user_first_name, u.user_last_name, h.bank_account_id, h.balance_history_id,
       h.old_balance, h.new_balance, b.bank_name, a.account_name, h.change_date
FROM history h JOIN bank_account_type a ON a.bank_account_id = h.bank_account_id
JOIN (SELECT DISTINCT bank_account_id, user_id FROM account_owner) o ON o.bank_account_id = h.bank_account_id
JOIN user_account u ON u.user_id = o.user_id
JOIN (SELECT DISTINCT bank_account_id, bank_id FROM bank_acc_link) l ON l.bank_account_id = h.bank_account_id
JOIN bank b ON b.bank_id = l.bank_id
"""
