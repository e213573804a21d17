"""Runs of monthly payments and statements worked out by hand. All rows are made up."""

from helpers import d, m, made_up_tables, ts
from ledgerlake.plans import loyalty, statements


def test_a_run_ends_at_a_month_without_payment(spark):
    days = ["2021-11-30", "2021-12-01", "2022-01-31", "2022-03-01", "2022-04-01", "2022-05-01", "2022-05-20"]
    t = made_up_tables(
        spark, user_transaction=[(i, 1, "Rent", d(day)) for i, day in enumerate(days)] + [(9, 1, "Rent", d("2022-02-01"))],
        purchase=[(i, 7, i, "x", m("10.00")) for i in range(len(days))] + [(8, 7, 9, "refund", m("-5.00")), (6, 7, 6, "x", m("10.00"))])
    got = {tuple(r) for r in loyalty.recurring_payments(t).collect()}
    assert got == {(1, 7, d("2021-11-01"), d("2022-01-01"), 3, m("30.00")), (1, 7, d("2022-03-01"), d("2022-05-01"), 3, m("50.00"))}


def test_each_closing_balance_is_the_next_opening_balance(spark):
    at = ts("2021-06-01 00:00:00+00:00")
    t = made_up_tables(
        spark, user_account=[(1, "A", "B", "", 1), (2, "C", "D", "", 2)], account_owner=[(5, 1), (5, 2), (5, 1), (5, 3)],
        bank_account_type=[(5, "Joint", m("10.00"))],
        balance_update=[(1, 5, m("20.00"), d("2021-01-31"), at), (3, 5, m("30.00"), d("2021-01-05"), at),
                        (2, 5, m("99.00"), d("2021-03-01"), at), (4, 5, None, d("2021-04-01"), at)],
        wire_transfer=[(1, 5, m("7.00"), d("2021-02-10")), (1, 5, m("7.00"), d("2021-02-10")), (2, 5, m("-2.00"), d("2021-02-11"))])
    got = sorted(tuple(r) for r in statements.monthly_statements(t).collect())
    zero = m("0.00")
    months = [(d("2021-01-01"), m("10.00"), m("30.00"), zero, zero), (d("2021-02-01"), m("30.00"), m("30.00"), m("7.00"), m("-2.00")),
              (d("2021-03-01"), m("30.00"), m("30.00"), zero, zero)]
    assert got == [(user, 5, *month) for user in (1, 2) for month in months]
