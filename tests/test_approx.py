"""Approximate reports stay within their stated error bounds of the exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerlake import jobs
from ledgerlake.functions.text import name_key
from ledgerlake.operators.joins import category_rows
from ledgerlake.plans import reports
from ledgerlake.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_buyers_within_five_percent(spark, tables):
    t = Tables(spark, tables)
    exact = {r.k: r.n for r in category_rows(t).groupBy(name_key("transaction_description").alias("k"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    got = {r.transaction_description: r.buyers_estimate
           for r in jobs.approx_distinct_buyers_per_category(spark, tables).collect()}
    assert len(got) == len(exact)
    for label, est in got.items():
        key = label.rstrip(" ").lower() if label is not None else None
        assert abs(est - exact[key]) <= 0.05 * exact[key]


def _rank_ok(values, v, q, err=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= (q + err) * n and at_or_below >= (q - err) * n and v in values


def test_price_quantiles_rank_error(spark, tables):
    t = Tables(spark, tables)
    prices = {}
    for r in (t.purchase.join(t.user_transaction, "transaction_id").where(F.col("product_price").isNotNull())
              .select(name_key("transaction_description").alias("k"), "product_price").collect()):
        prices.setdefault(r.k, []).append(r.product_price)
    got = jobs.approx_price_quantiles(spark, tables).collect()
    assert len(got) == len(prices)
    for r in got:
        key = r.transaction_description.rstrip(" ").lower() if r.transaction_description is not None else None
        vals = prices[key]
        assert r.p50 <= r.p90 <= r.p99
        for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q)


def test_heavy_vendors_complete_and_accurate(spark, tables):
    t = Tables(spark, tables)
    n = t.purchase.count()
    shares = {r.vendor_id: r.c / n for r in t.purchase.groupBy("vendor_id").agg(F.count("*").alias("c")).collect()}
    got = {r.vendor_id: r.share_estimate for r in jobs.approx_heavy_vendors(spark, tables).collect()}
    assert {v for v, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[v] >= 0.009 and abs(est - shares[v]) <= 0.001 for v, est in got.items())


def test_daily_active_users_within_five_percent(spark, tables):
    t = Tables(spark, tables)
    exact = {r.transaction_date: (r.u, r.c) for r in t.user_transaction.where(F.col("transaction_date").isNotNull())
             .groupBy("transaction_date").agg(F.countDistinct("user_id").alias("u"), F.count("*").alias("c")).collect()}
    got = jobs.approx_daily_active_users(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        u, c = exact[r.transaction_date]
        assert r.transactions == c and abs(r.active_users_estimate - u) <= 0.05 * u


def test_balance_change_quantiles_rank_error(spark, tables):
    t = Tables(spark, tables)
    deltas = {}
    for r in reports.history(t, "2024-12-31").select(F.trunc("change_date", "month").alias("mo"),
                                                      (F.col("new_balance") - F.col("old_balance")).alias("x")).collect():
        deltas.setdefault(r.mo, []).append(r.x)
    got = jobs.approx_balance_change_quantiles(spark, tables, as_of="2024-12-31").collect()
    assert len(got) == len(deltas)
    for r in got:
        vals = deltas[r.month]
        assert r.changes == len(vals)
        for v, q in ((r.p05, 0.05), (r.p50, 0.5), (r.p95, 0.95)):
            assert _rank_ok(vals, v, q)
