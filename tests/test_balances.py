"""Balance change capture on small made-up rows (all values are made up for the tests)."""

from helpers import d, m, made_up_tables, rows, ts
from ledgerlake.operators import balances
from ledgerlake.plans import banking, reports


def _accounts(spark, *accounts):
    return made_up_tables(spark, bank_account_type=list(accounts))


def _history(spark, accounts, updates, as_of="2024-06-30", last_id=0):
    t = made_up_tables(spark, bank_account_type=accounts, balance_update=updates)
    return balances.audit_balance_updates(t.bank_account_type, t.balance_update, as_of, last_id)


def test_round_trip_writes_two_rows_and_repeat_writes_none(spark):
    accounts = [(1, "Checking 1", m("100.00"))]
    updates = [(10, 1, m("150.00"), d("2021-01-02"), ts("2021-01-02 10:00:00")),
               (11, 1, m("150.00"), d("2021-01-03"), ts("2021-01-03 10:00:00")),
               (12, 1, m("100.00"), None, ts("2021-01-04 10:00:00"))]
    got = rows(_history(spark, accounts, updates))
    assert got == rows(spark.createDataFrame([
        (1, 1, m("100.00"), m("150.00"), d("2021-01-02")),
        (2, 1, m("150.00"), m("100.00"), d("2024-06-30"))], balances.HISTORY_SCHEMA))


def test_sequence_order_not_arrival_and_copies_act_once(spark):
    accounts = [(1, "Savings", m("0.00")), (2, "Card", None)]
    updates = [(5, 1, m("20.00"), d("2021-01-05"), ts("2021-01-01 00:00:00")),
               (3, 1, m("10.00"), d("2021-01-03"), ts("2021-01-09 00:00:00")),
               (3, 1, m("10.00"), d("2021-01-03"), ts("2021-01-02 00:00:00")),
               (4, 1, None, d("2021-01-04"), ts("2021-01-02 00:00:00")),
               (6, 9, m("99.00"), d("2021-01-06"), ts("2021-01-02 00:00:00")),
               (7, 2, m("5.00"), d("2021-01-07"), ts("2021-01-02 00:00:00")),
               (8, 2, m("6.00"), d("2021-01-08"), ts("2021-01-02 00:00:00"))]
    got = rows(_history(spark, accounts, updates, last_id=100))
    assert got == rows(spark.createDataFrame([
        (101, 1, m("0.00"), m("10.00"), d("2021-01-03")),
        (102, 1, m("10.00"), m("20.00"), d("2021-01-05")),
        (103, 2, m("5.00"), m("6.00"), d("2021-01-08"))], balances.HISTORY_SCHEMA))


def test_deltas_add_up_per_account(spark, data_root):
    from ledgerlake.sources.tables import Tables
    from pyspark.sql import functions as F
    t = Tables(spark, f"{data_root}/odd")
    h = reports.history(t, "2024-12-31")
    per = h.groupBy("bank_account_id").agg(
        F.sum(F.col("new_balance") - F.col("old_balance")).alias("s"),
        F.max_by("new_balance", "balance_history_id").alias("last_new"),
        F.min_by("old_balance", "balance_history_id").alias("first_old"))
    assert per.where(F.col("s") != F.col("last_new") - F.col("first_old")).count() == 0
    ids = h.agg(F.count("*"), F.countDistinct("balance_history_id"), F.min("balance_history_id"),
                F.max("balance_history_id")).first()
    assert ids[0] == ids[1] == ids[3] and ids[2] == 1


def test_diff_sees_only_net_change_and_set_balances_never_inserts(spark):
    t = made_up_tables(
        spark, bank_account_type=[(1, "A", m("100.00")), (2, "B", m("5.00")), (3, "C", None)],
        balance_update=[(1, 1, m("150.00"), None, ts("2021-01-01 00:00:00")),
                        (2, 1, m("100.00"), None, ts("2021-01-02 00:00:00")),
                        (3, 2, m("7.00"), None, ts("2021-01-02 00:00:00")),
                        (4, 2, None, None, ts("2021-01-03 00:00:00")),
                        (5, 42, m("1.00"), None, ts("2021-01-03 00:00:00"))])
    snap = rows(banking.set_balances(t))
    assert snap == rows(spark.createDataFrame([(1, "A", m("100.00")), (2, "B", m("7.00")), (3, "C", None)],
                                              "bank_account_id long, account_name string, balance_amount decimal(18,2)"))
    diff = banking.diff_balances(t, "2022-01-01").collect()
    assert [(r.bank_account_id, r.old_balance, r.new_balance, r.balance_history_id) for r in diff] == [
        (2, m("5.00"), m("7.00"), 1)]


def test_balance_as_of_ignores_undated_and_later_updates(spark):
    t = made_up_tables(
        spark, bank_account_type=[(1, "A", m("1.00"))],
        balance_update=[(1, 1, m("2.00"), d("2021-01-01"), ts("2021-01-01 00:00:00")),
                        (2, 1, m("3.00"), None, ts("2021-01-02 00:00:00")),
                        (3, 1, m("4.00"), d("2021-02-01"), ts("2021-02-01 00:00:00"))])
    assert [r.balance for r in banking.balance_as_of(t, "2021-01-31").collect()] == [m("2.00")]
