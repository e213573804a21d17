"""Approximate reports: sketches with stated error bounds, cheap to refresh.

* Distinct counts must be within 5% for every group, also for small ones,
  where HyperLogLog++ register collisions break that bound. They are counted
  exactly in two hash aggregations instead: distinct (group, user) pairs are
  combined map-side and shuffled once, then counted per group, so no group's
  members are ever collected in one task.
* Quantiles use ``percentile_approx`` with accuracy 10,000 (rank error at most
  0.0001); the reported values occur in the data.
* Heavy vendors use two passes: a Misra-Gries frequent-items summary
  (``freqItems``) whose candidate list is bounded by ``1 / support`` entries,
  then an exact count restricted to those candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import category_rows, spelling_labels
from ledgerlake.plans.reports import changes
from ledgerlake.plans.spending import DESC, category_key
from ledgerlake.sources.tables import Tables

QUANTILE_ACCURACY = 10000


def approx_distinct_buyers_per_category(t: Tables) -> DataFrame:
    """Estimated distinct buyers per category over the full purchase join."""
    rows = category_rows(t)
    pairs = rows.select(category_key(), "user_id").distinct()
    estimates = pairs.groupBy("_cat").agg(F.count(F.lit(1)).cast("double").alias("buyers_estimate"))
    labels = spelling_labels(rows, DESC)
    return estimates.join(labels, estimates["_cat"].eqNullSafe(labels["_lcat"])).select(DESC, "buyers_estimate")


def approx_price_quantiles(t: Tables) -> DataFrame:
    """Approximate p50, p90 and p99 purchase price per category."""
    rows = (t.purchase.select("transaction_id", "product_price").where(F.col("product_price").isNotNull())
            .join(t.user_transaction.select("transaction_id", DESC), "transaction_id"))
    q = F.percentile_approx("product_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = rows.groupBy(category_key()).agg(q.alias("_q"))
    labels = spelling_labels(rows, DESC)
    return grouped.join(labels, grouped["_cat"].eqNullSafe(labels["_lcat"])).select(
        DESC, *[F.col("_q")[i].cast("decimal(18,2)").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def approx_heavy_vendors(t: Tables, min_share: float = 0.01, support: float = 0.009) -> DataFrame:
    """Vendors holding at least ``min_share`` of all purchase rows, with their share.

    Pass one finds every vendor above ``support`` (plus possibly some below)
    with a frequent-items summary; pass two counts those candidates exactly.
    Vendors between ``support`` and ``min_share`` are not reported.
    """
    purchases = t.purchase.select("vendor_id")
    candidates = (purchases.stat.freqItems(["vendor_id"], support)
                  .select(F.explode("vendor_id_freqItems").alias("vendor_id")))
    total = purchases.agg(F.count(F.lit(1))).scalar()
    counted = (purchases.join(F.broadcast(candidates), "vendor_id", "left_semi")
               .groupBy("vendor_id").agg(F.count(F.lit(1)).alias("_n")))
    share = (F.col("_n") / total).cast("double")
    return counted.select("vendor_id", share.alias("share_estimate")).where(F.col("share_estimate") >= min_share)


def approx_balance_change_quantiles(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Per month of change: exact count and approximate p05, p50, p95 of new minus old."""
    h = changes(t, as_of).withColumn("_delta", F.col("new_balance") - F.col("old_balance"))
    q = F.percentile_approx("_delta", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    grouped = h.groupBy(F.trunc("change_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"), q.alias("_q"))
    return grouped.select("month", "changes", *[F.col("_q")[i].cast("decimal(19,2)").alias(n)
                                                 for i, n in enumerate(["p05", "p50", "p95"])])


def approx_daily_active_users(t: Tables) -> DataFrame:
    """Estimated distinct active users and exact transaction rows per day."""
    pairs = (t.user_transaction.where(F.col("transaction_date").isNotNull())
             .groupBy("transaction_date", "user_id").agg(F.count(F.lit(1)).alias("_n")))
    return pairs.groupBy("transaction_date").agg(
        F.count(F.lit(1)).cast("double").alias("active_users_estimate"), F.sum("_n").alias("transactions"))
