"""Physical plans: filters and column pruning reach the scan, no cartesian products or Python in batch reports."""

import datetime as dt
import os
import re
from decimal import Decimal

import pytest

from helpers import made_up_tables
from ledgerlake import jobs
from ledgerlake.operators import joins
from ledgerlake.plans import loyalty, reports, spending


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_REPORTS = ["category_spend", "category_average", "purchase_details", "small_purchases", "user_tiers",
                 "tier_counts", "monthly_category_spend", "top_spenders", "bank_balance_totals",
                 "check_foreign_keys", "integrity_report", "vendor_chain_spend", "rolling_30d_user_spend",
                 "balance_history", "max_balance_change", "set_balances", "account_change_summary"]


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_cartesian_product_or_python(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, (name, bad)


def test_price_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.small_purchases(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(product_price), LessThan(product_price,25.00)" in plan


def test_category_spend_reads_only_needed_columns_and_hash_aggregates(spark, data_root):
    plan = _plan(jobs.category_spend(spark, os.path.join(data_root, "sf0.01")))
    assert "ReadSchema: struct<vendor_id:bigint,transaction_id:bigint,product_price:decimal(18,2)>" in plan
    assert "product_name" not in plan and "user_email" not in plan
    # The large aggregations use fixed-width hash buffers; only the per-spelling rows are sort-aggregated.
    assert plan.count("HashAggregate") >= 4


def test_month_layout_prunes_other_months(spark, data_root, out_dir):
    from ledgerlake.sources import layout
    from ledgerlake.sources.tables import Tables
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    layout.write_by_month(t.wire_transfer, "transfer_date", f"{out_dir}/wt")
    df = layout.read_by_month(spark, "wire_transfer", f"{out_dir}/wt", "transfer_date", "2022-02-03", "2022-02-20")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(month" in plan and "2022-02-01" in plan
    direct = t.wire_transfer.where("transfer_date between date'2022-02-03' and date'2022-02-20'")
    assert sorted(df.collect()) == sorted(direct.collect())


def _many_members(spark):
    """Made-up tables: more free members than are broadcast, of whom the last has no account and one comes twice."""
    members = spark.range(1, 2_000_001).selectExpr("id AS user_id", "'F' AS free_indicator")
    again = spark.createDataFrame([(7, "f")], members.schema)
    users = spark.range(1, 2_000_000).selectExpr("id AS user_id", "'A' AS user_first_name", "'B' AS user_last_name",
                                                 "'' AS user_email", "1L AS user_phone_number")
    return made_up_tables(spark).with_tables(free_account=members.union(again), user_account=users)


@pytest.mark.parametrize("report, keys", [(loyalty.recurring_payments, "user_id, vendor_id"), (spending.user_monthly_spend, "user_id")])
def test_more_rows_get_more_partitions(spark, monkeypatch, report, keys):
    monkeypatch.setattr(joins, "ROWS_PER_PART", 2)
    months = [dt.date(2022, m, 1) for m in range(1, 11)]
    t = made_up_tables(spark, user_transaction=[(i, 1, "Rent", day) for i, day in enumerate([*months, *months])],
                       purchase=[(i, 7, i, "x", Decimal("2.00")) for i in range(20)])
    plan = re.sub(r"#\d+L?", "", _plan(report(t)))
    assert "hashpartitioning(transaction_id, 10)" in plan and f"hashpartitioning({keys}, 10)" in plan
    assert sum(r.asDict().get("paid", r.asDict().get("spend")) for r in report(t).collect()) == 40


def test_purchases_move_once_to_meet_buyers_and_vendors(spark):
    # Made-up rows. Spark broadcasts nothing by itself here.
    t = made_up_tables(spark, user_account=[(1, "A", "B", "", 1)], vendor=[(7, "V", "", 1), (7, "W", "", 1)],
                       user_transaction=[(3, 1, "Rent", dt.date(2022, 1, 1))], purchase=[(5, 7, 3, "x", Decimal("2.00"))])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = joins.purchase_rows(t)
        assert "hashpartitioning(vendor_id" not in _plan(rows) and _plan(rows).count("hashpartitioning(user_id") == 2
        assert sorted((r.user_first_name, r.vendor_name, r.product_price) for r in rows.collect()) == [
            ("A", "V", Decimal("2.00")), ("A", "W", Decimal("2.00"))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_vendors_purchases_meet_their_transactions_once(spark):
    # Made-up rows: a category in two spellings, a transaction and a purchase stored twice, missing categories and prices,
    # vendors whose spend is nothing or unknown, and purchases of unknown vendors and transactions.
    t = made_up_tables(
        spark, vendor=[(i, "V", "", 1) for i in (1, 2, 3)],
        user_transaction=[(i, 1, text, None) for i, text in ((1, "rent"), (2, "Rent "), (3, None), (4, "Food"), (4, "Food"), (5, "RENT"))],
        purchase=[(i, vendor, tx, "x", price and Decimal(price)) for i, (vendor, tx, price) in enumerate(
            [(1, 1, "1.00"), (1, 2, "2.00"), (1, 3, "3.00"), (1, 4, "1.00"), (2, 1, "5.00"), (2, 4, "-2.50"), (3, 3, None), (9, 5, "1.00"),
             (1, 9, "1.00")])])
    report = spending.vendor_spend_by_category(t)
    assert "transaction_id" not in _plan(report)
    assert sorted(map(tuple, report.collect()), key=str) == [
        (1, "Food", Decimal("2.00"), 2, 0.25), (1, "Rent ", Decimal("3.00"), 2, 0.375), (1, None, Decimal("3.00"), 1, 0.375),
        (2, "Food", Decimal("-5.00"), 2, None), (2, "Rent ", Decimal("5.00"), 1, None), (3, None, None, 1, None)]


def test_a_task_that_joins_tiers_groups_once(spark):
    # Made-up users: in one tier, in both and in none; one is stored twice.
    t = made_up_tables(spark, user_account=[(i, "A", "B", "", 1) for i in (1, 2, 3, 3)], free_account=[(1, "F"), (2, "F"), (2, "F"), (9, "F")],
                       paid_account=[(2, "P")])
    tiers = joins.tier_memberships(t)
    assert sorted(map(tuple, tiers.collect())) == [(1, "free"), (2, "free"), (2, "paid"), (3, "none"), (3, "none")]
    assert "Join" not in _plan(tiers)
