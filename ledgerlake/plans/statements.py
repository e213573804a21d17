"""Monthly account statements: balances carried forward to month ends, next to what was transferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.sources.tables import Tables


def account_months(updates: DataFrame, transfers: DataFrame) -> DataFrame:
    """One row per account and month with a transfer or a new balance: ``last`` update so far, and sums of transfers.

    ``last`` is the update of the month with the highest number, the first received of its copies.
    """
    dated = updates.where(F.col("new_balance").isNotNull() & F.col("change_date").isNotNull())
    order = F.struct("update_seq", (-F.unix_micros("received_at")).alias("received"), "new_balance")
    amount, money = F.col("transfer_amount"), "decimal(18,2)"
    sent = transfers.where(F.col("transfer_date").isNotNull()).dropDuplicates(["wire_transfer_id"])
    both = (dated.select("bank_account_id", F.trunc("change_date", "month").alias("month"), order.alias("last"),
                         F.lit(None).cast(money).alias("transfer_amount"))
            .union(sent.select("bank_account_id", F.trunc("transfer_date", "month"), F.lit(None), "transfer_amount")))
    total = lambda sign: F.coalesce(F.sum(F.when(sign, amount)), F.lit(0)).cast("decimal(28,2)")
    return both.groupBy("bank_account_id", "month").agg(
        F.max("last").alias("last"), total(amount > 0).alias("transfers_in"), total(amount < 0).alias("transfers_out"))


def monthly_statements(t: Tables) -> DataFrame:
    """A statement per owner, account and month in which something happened: opening and closing balance, transfers.

    A balance is that of the latest update by number among those dated up to then, or else the stored one. Every
    owner of a joint account gets its full statement. Transfers never change a balance.
    """
    owners = (t.account_owner.select("user_id", "bank_account_id").distinct()
              .join(t.user_account.select("user_id"), "user_id", "left_semi"))
    # The windows run over one row for each month of an account, however many updates it has.
    so_far = Window.partitionBy("bank_account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    months = account_months(t.balance_update, t.wire_transfer)
    carried = months.select("*", F.max("last").over(before).alias("_opening"), F.max("last").over(so_far).alias("_closing"))
    balance = lambda last: F.coalesce(F.col(last).new_balance, "balance_amount").cast("decimal(18,2)")
    return (carried.join(t.bank_account_type.select("bank_account_id", "balance_amount"), "bank_account_id")
            .join(owners, "bank_account_id")
            .select("user_id", "bank_account_id", "month", balance("_opening").alias("opening_balance"),
                    balance("_closing").alias("closing_balance"), "transfers_in", "transfers_out"))


MONTHLY_STATEMENTS_SQL = """
WITH sent AS (SELECT DISTINCT * FROM wire_transfer WHERE transfer_date IS NOT NULL),
moved AS (SELECT * FROM balance_update WHERE new_balance IS NOT NULL AND change_date IS NOT NULL),
months AS (SELECT bank_account_id, date_trunc('month', transfer_date)::DATE AS month FROM sent
           UNION SELECT bank_account_id, date_trunc('month', change_date)::DATE FROM moved),
opening AS (SELECT m.bank_account_id, m.month, arg_max(u.new_balance, u.update_seq) AS balance
            FROM months m JOIN moved u ON u.bank_account_id = m.bank_account_id AND u.change_date < m.month GROUP BY ALL),
closing AS (SELECT m.bank_account_id, m.month, arg_max(u.new_balance, u.update_seq) AS balance
            FROM months m JOIN moved u ON u.bank_account_id = m.bank_account_id
                 AND u.change_date < m.month + INTERVAL 1 MONTH GROUP BY ALL),
sums AS (SELECT bank_account_id, date_trunc('month', transfer_date)::DATE AS month,
                sum(transfer_amount) FILTER (transfer_amount > 0) AS inwards,
                sum(transfer_amount) FILTER (transfer_amount < 0) AS outwards FROM sent GROUP BY ALL)
SELECT o.user_id, m.bank_account_id, m.month, coalesce(b.balance, a.balance_amount) AS opening_balance,
       coalesce(e.balance, a.balance_amount) AS closing_balance,
       coalesce(s.inwards, 0)::DECIMAL(28,2) AS transfers_in, coalesce(s.outwards, 0)::DECIMAL(28,2) AS transfers_out
FROM months m JOIN bank_account_type a USING (bank_account_id)
JOIN (SELECT DISTINCT user_id, bank_account_id FROM account_owner) o USING (bank_account_id)
JOIN user_account u ON u.user_id = o.user_id
LEFT JOIN opening b ON b.bank_account_id = m.bank_account_id AND b.month = m.month
LEFT JOIN closing e ON e.bank_account_id = m.bank_account_id AND e.month = m.month
LEFT JOIN sums s ON s.bank_account_id = m.bank_account_id AND s.month = m.month
"""
