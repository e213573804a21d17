"""Bank, account and transfer analyses, and the balance-history reviews.

Several of these need a per-account or per-bank order (ranks, medians). They
use :func:`~ledgerlake.operators.ordering.rank_within`, which ranks through a
range-partitioned sort instead of one window task per bank or account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import balances
from ledgerlake.operators.ordering import rank_within
from ledgerlake.plans.reports import changes, history, mean_price
from ledgerlake.sources.tables import Tables


def set_balances(t: Tables) -> DataFrame:
    return balances.set_balances(t.bank_account_type, t.balance_update)


def diff_balances(t: Tables, as_of: dt.date | str | None = None, last_id: int = 0) -> DataFrame:
    return balances.diff_balances(t.bank_account_type, set_balances(t), as_of=as_of, last_id=last_id)


def balance_as_of(t: Tables, day: dt.date | str) -> DataFrame:
    return balances.balance_as_of(t.bank_account_type, t.balance_update, day)


def daily_balance_series(t: Tables) -> DataFrame:
    return balances.daily_balance_series(t.bank_account_type, t.balance_update)


def account_change_summary(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    return balances.account_change_summary(t.bank_account_type, changes(t, as_of), set_balances(t))


def post_transfers(t: Tables) -> DataFrame:
    return balances.post_transfers(t.bank_account_type, t.wire_transfer)


def reconcile_transfers(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    return balances.reconcile_transfers(t.wire_transfer, changes(t, as_of))


def bank_balance_totals(t: Tables) -> DataFrame:
    """Per bank: linked accounts, their total and mean balance, and linked customers."""
    accounts = (t.bank_acc_link.select("bank_id", "bank_account_id").distinct()
                .join(t.bank_account_type.select("bank_account_id", "balance_amount"), "bank_account_id"))
    per_bank = accounts.groupBy("bank_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("balance_amount").alias("_total"),
        F.count("balance_amount").alias("_priced"))
    customers = (t.bank_user_acc_link.groupBy("bank_id")
                 .agg(F.countDistinct("user_id").alias("customers")))
    zero = F.lit(0).cast("long")
    return (t.bank.select("bank_id", "bank_name")
            .join(per_bank, "bank_id", "left").join(customers, "bank_id", "left")
            .select("bank_id", "bank_name",
                    F.coalesce("accounts", zero).alias("accounts"),
                    F.col("_total").cast("decimal(28,2)").alias("total_balance"),
                    mean_price("_total", "_priced").alias("avg_balance"),
                    F.coalesce("customers", zero).alias("customers")))


def transfer_daily_totals(t: Tables) -> DataFrame:
    """Per transfer day: transfers, credits, debits, net and distinct accounts."""
    amount = F.col("transfer_amount")
    zero = F.lit(0).cast("decimal(28,2)")
    daily = (t.wire_transfer.where(F.col("transfer_date").isNotNull()).groupBy("transfer_date").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(amount > 0, amount)).alias("_credits"),
        F.sum(F.when(amount < 0, amount)).alias("_debits"),
        F.countDistinct("bank_account_id").alias("accounts")))
    credits = F.coalesce(F.col("_credits").cast("decimal(28,2)"), zero)
    debits = F.coalesce(F.col("_debits").cast("decimal(28,2)"), zero)
    return daily.select("transfer_date", "transfers", credits.alias("credits"), debits.alias("debits"),
                        (credits + debits).cast("decimal(28,2)").alias("net"), "accounts")


def account_balance_rank_in_bank(t: Tables) -> DataFrame:
    """Accounts ranked by balance within each bank, with their share of the bank's total."""
    pairs = (t.bank_acc_link.select("bank_id", "bank_account_id").distinct()
             .join(t.bank_account_type.select("bank_account_id", "balance_amount"), "bank_account_id")
             .where(F.col("balance_amount").isNotNull()))
    ranked = rank_within(pairs, ["bank_id"], [F.col("balance_amount").desc(), F.col("bank_account_id")],
                         rank_col="balance_rank")
    totals = pairs.groupBy("bank_id").agg(F.sum("balance_amount").alias("_bank_total"))
    share = F.when(F.col("_bank_total") != 0,
                   F.col("balance_amount").cast("double") / F.col("_bank_total").cast("double"))
    return (ranked.join(totals, "bank_id")
            .select("bank_id", "bank_account_id", "balance_amount", "balance_rank", share.alias("share")))


def multi_bank_users(t: Tables) -> DataFrame:
    """Known users with two or more bank links: links, distinct banks and repeated links."""
    links = t.bank_user_acc_link.join(t.user_account.select("user_id"), "user_id", "left_semi")
    return (links.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("links"), F.countDistinct("bank_id").alias("banks"))
            .where(F.col("links") >= 2)
            .withColumn("repeated_links", F.col("links") - F.col("banks")))


def exact_median(df: DataFrame, group: list[str], value: str, tiebreak: str, out: str) -> DataFrame:
    """Per group, the median of ``value`` (mean of the two middle values when even).

    Ranks come from :func:`rank_within`, so no group is sorted in one task.
    """
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(df, group, [F.col(value), F.col(tiebreak)], rank_col="_r").join(counts, group)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.where((F.col("_r") == lo) | (F.col("_r") == hi))
    return middle.groupBy(*group).agg((F.sum(value) / F.count(F.lit(1))).cast("decimal(22,6)").alias(out))


def unusual_balance_changes(t: Tables, as_of: dt.date | str | None = None, min_changes: int = 10,
                            spread_factor: int = 5) -> DataFrame:
    """History rows whose size is far above the account's usual change (median + 5 MAD).

    Only accounts with at least ``min_changes`` history rows are reviewed.
    """
    h = history(t, as_of).withColumn("change", (F.col("new_balance") - F.col("old_balance")))
    h = h.withColumn("_a", F.abs("change"))
    busy = h.groupBy("bank_account_id").agg(F.count(F.lit(1)).alias("_changes")) \
        .where(F.col("_changes") >= min_changes).select("bank_account_id")
    h = h.join(busy, "bank_account_id", "left_semi")
    med = exact_median(h, ["bank_account_id"], "_a", "balance_history_id", "typical_change")
    dev = (h.join(med, "bank_account_id")
           .withColumn("_dev", F.abs(F.col("_a") - F.col("typical_change"))))
    mad = exact_median(dev, ["bank_account_id"], "_dev", "balance_history_id", "spread")
    flagged = (dev.join(mad, "bank_account_id")
               .where((F.col("_a") > F.col("typical_change") + F.lit(spread_factor) * F.col("spread"))
                      & (F.col("_a") > 0)))
    return flagged.select("balance_history_id", "bank_account_id", F.col("change").cast("decimal(19,2)"),
                          "typical_change", "spread")


def half_up_mean_sql(total: str, count: str) -> str:
    """SQL for ``total / count`` as decimal(22,6), rounded half away from zero (money totals in cents)."""
    cents = f"CAST(round({total} * 100) AS HUGEINT)"
    return (f"CASE WHEN {count} > 0 THEN CAST(CAST(sign({cents}) * ((2 * abs({cents}) * 10000 + {count}) "
            f"// (2 * {count})) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(22,6)) END")


BANK_BALANCE_TOTALS_SQL = f"""
WITH accounts AS (
  SELECT l.bank_id, a.bank_account_id, a.balance_amount
  FROM (SELECT DISTINCT bank_id, bank_account_id FROM bank_acc_link) l
  JOIN bank_account_type a ON a.bank_account_id = l.bank_account_id),
per_bank AS (SELECT bank_id, count(*) AS accounts, sum(balance_amount) AS total,
                    count(balance_amount) AS priced FROM accounts GROUP BY bank_id),
customers AS (SELECT bank_id, count(DISTINCT user_id) AS customers FROM bank_user_acc_link GROUP BY bank_id)
SELECT b.bank_id, b.bank_name, coalesce(p.accounts, 0) AS accounts, CAST(p.total AS DECIMAL(28,2)) AS total_balance,
       {half_up_mean_sql('p.total', 'p.priced')} AS avg_balance, coalesce(c.customers, 0) AS customers
FROM bank b LEFT JOIN per_bank p ON p.bank_id = b.bank_id LEFT JOIN customers c ON c.bank_id = b.bank_id
"""

TRANSFER_DAILY_TOTALS_SQL = """
SELECT transfer_date, count(*) AS transfers,
       CAST(coalesce(sum(CASE WHEN transfer_amount > 0 THEN transfer_amount END), 0) AS DECIMAL(28,2)) AS credits,
       CAST(coalesce(sum(CASE WHEN transfer_amount < 0 THEN transfer_amount END), 0) AS DECIMAL(28,2)) AS debits,
       CAST(coalesce(sum(CASE WHEN transfer_amount > 0 THEN transfer_amount END), 0)
            + coalesce(sum(CASE WHEN transfer_amount < 0 THEN transfer_amount END), 0) AS DECIMAL(28,2)) AS net,
       count(DISTINCT bank_account_id) AS accounts
FROM wire_transfer WHERE transfer_date IS NOT NULL GROUP BY transfer_date
"""

ACCOUNT_BALANCE_RANK_IN_BANK_SQL = """
WITH pairs AS (
  SELECT l.bank_id, a.bank_account_id, a.balance_amount
  FROM (SELECT DISTINCT bank_id, bank_account_id FROM bank_acc_link) l
  JOIN bank_account_type a ON a.bank_account_id = l.bank_account_id
  WHERE a.balance_amount IS NOT NULL)
SELECT bank_id, bank_account_id, balance_amount,
       CAST(row_number() OVER (PARTITION BY bank_id ORDER BY balance_amount DESC, bank_account_id) AS INTEGER)
         AS balance_rank,
       CASE WHEN sum(balance_amount) OVER (PARTITION BY bank_id) <> 0
            THEN CAST(balance_amount AS DOUBLE) / CAST(sum(balance_amount) OVER (PARTITION BY bank_id) AS DOUBLE)
       END AS share
FROM pairs
"""

MULTI_BANK_USERS_SQL = """
SELECT user_id, count(*) AS links, count(DISTINCT bank_id) AS banks, count(*) - count(DISTINCT bank_id) AS repeated_links
FROM bank_user_acc_link WHERE user_id IN (SELECT user_id FROM user_account)
GROUP BY user_id HAVING count(*) >= 2
"""

UNUSUAL_BALANCE_CHANGES_SQL = f"""
WITH history AS ({balances.AUDIT_BALANCE_UPDATES_SQL}),
sized AS (SELECT *, new_balance - old_balance AS change, abs(new_balance - old_balance) AS a,
                 count(*) OVER (PARTITION BY bank_account_id) AS n FROM history),
busy AS (SELECT * FROM sized WHERE n >= 10),
med AS (SELECT bank_account_id, CAST(quantile_cont(CAST(a AS DOUBLE), 0.5) AS DECIMAL(22,6)) AS m
         FROM busy GROUP BY bank_account_id),
dev AS (SELECT b.*, m.m, abs(b.a - m.m) AS d FROM busy b JOIN med m USING (bank_account_id)),
mad AS (SELECT bank_account_id, CAST(quantile_cont(CAST(d AS DOUBLE), 0.5) AS DECIMAL(22,6)) AS s
         FROM dev GROUP BY bank_account_id)
SELECT d.balance_history_id, d.bank_account_id, d.change, CAST(d.m AS DECIMAL(22,6)) AS typical_change,
       CAST(x.s AS DECIMAL(22,6)) AS spread
FROM dev d JOIN mad x USING (bank_account_id)
WHERE d.a > d.m + 5 * x.s AND d.a > 0
"""


def owner_balance_totals(t: Tables) -> DataFrame:
    """Per account owner: accounts owned and their total current stored balance.

    A joint account counts for each of its owners. One row per known user
    owning at least one stored account: accounts, priced_accounts (non-null balances) and total_balance
    (NULL when no balance is known).
    """
    owned = (t.account_owner.distinct()
             .join(t.bank_account_type.select("bank_account_id", "balance_amount"), "bank_account_id")
             .join(t.user_account.select("user_id"), "user_id", "left_semi"))
    totals = owned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("balance_amount").alias("priced_accounts"),
        F.sum("balance_amount").cast("decimal(28,2)").alias("total_balance"))
    return (totals.join(t.user_account.select("user_id", "user_first_name", "user_last_name"), "user_id")
            .select("user_id", "user_first_name", "user_last_name", "accounts", "priced_accounts", "total_balance"))


OWNER_BALANCE_TOTALS_SQL = """
SELECT u.user_id, u.user_first_name, u.user_last_name, count(*) AS accounts, count(a.balance_amount) AS priced_accounts,
       CAST(sum(a.balance_amount) AS DECIMAL(28,2)) AS total_balance
FROM (SELECT DISTINCT bank_account_id, user_id FROM account_owner) l
JOIN bank_account_type a ON a.bank_account_id = l.bank_account_id
JOIN user_account u ON u.user_id = l.user_id
GROUP BY u.user_id, u.user_first_name, u.user_last_name
"""
