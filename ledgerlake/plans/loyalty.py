"""What users come back for: merchants paid month after month, and users who stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import spread
from ledgerlake.sources.tables import Tables

MIN_MONTHS = 3


def months_since_zero(date: str) -> F.Column:
    """The month of a date as a number that grows by one each month."""
    return F.year(date) * 12 + F.month(date) - 1


def recurring_payments(t: Tables, min_months: int = MIN_MONTHS) -> DataFrame:
    """Runs of at least ``min_months`` months in a row in which a user paid a vendor, with what was paid.

    Refunds, free items and purchases without a date don't count; repeated rows count each time. A user and a
    vendor can have several runs, with a month without payment between them.
    """
    size = t.purchase.count()
    paid = (spread(t.purchase.where(F.col("product_price") > 0).select("transaction_id", "vendor_id", "product_price"),
                   size, "transaction_id")
            .join(t.user_transaction.where(F.col("transaction_date").isNotNull())
                  .select("transaction_id", "user_id", "transaction_date"), "transaction_id"))
    months = (spread(paid.select("user_id", "vendor_id", F.trunc("transaction_date", "month").alias("month"), "product_price"),
                     size, "user_id", "vendor_id")
              .groupBy("user_id", "vendor_id", "month").agg(F.sum("product_price").alias("paid")))
    # In a run, the month and the place of the row grow together. A window has one row for each month.
    place = F.row_number().over(Window.partitionBy("user_id", "vendor_id").orderBy("month"))
    return (months.withColumn("_run", months_since_zero("month") - place).groupBy("user_id", "vendor_id", "_run")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"),
                 F.sum("paid").cast("decimal(28,2)").alias("paid"))
            .where(F.col("months") >= min_months).drop("_run"))


RECURRING_PAYMENTS_SQL = """
WITH months AS (
  SELECT t.user_id, p.vendor_id, date_trunc('month', t.transaction_date)::DATE AS month, sum(p.product_price) AS paid
  FROM purchase p JOIN user_transaction t ON t.transaction_id = p.transaction_id
  WHERE t.transaction_date IS NOT NULL AND p.product_price > 0 GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN lag(month) OVER w = month - INTERVAL 1 MONTH THEN 0 ELSE 1 END AS is_start
  FROM months WINDOW w AS (PARTITION BY user_id, vendor_id ORDER BY month)),
runs AS (SELECT *, sum(is_start) OVER (PARTITION BY user_id, vendor_id ORDER BY month) AS run FROM starts)
SELECT user_id, vendor_id, min(month) AS first_month, max(month) AS last_month, count(*)::INTEGER AS months,
       sum(paid)::DECIMAL(28,2) AS paid
FROM runs GROUP BY user_id, vendor_id, run HAVING count(*) >= 3
"""


def cohort_retention(t: Tables) -> DataFrame:
    """By tier and month of first transaction, the share of users with a transaction in each later month.

    A user in both tiers counts in both, one in neither as ``none``. Mistyped dates count as stored.
    """
    active = (t.user_transaction.where(F.col("transaction_date").isNotNull())
              .groupBy("user_id", months_since_zero("transaction_date").alias("month"))
              .agg(F.trunc(F.min("transaction_date"), "month").alias("start"))
              .join(t.user_account.select("user_id"), "user_id", "left_semi"))
    # A window has one row for each month in which a user was active.
    first = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = active.select("user_id", (F.col("month") - F.min("month").over(first)).alias("months_after"),
                          F.min("start").over(first).alias("cohort_month"))
    member = lambda table, tier: table.select("user_id").distinct().withColumn(tier, F.lit(tier))
    tiers = F.array_compact(F.array("free", "paid"))
    placed = (since.join(member(t.free_account, "free"), "user_id", "left").join(member(t.paid_account, "paid"), "user_id", "left")
              .withColumn("tier", F.explode(F.when(F.size(tiers) == 0, F.array(F.lit("none"))).otherwise(tiers))))
    counts = placed.groupBy("tier", "cohort_month", "months_after").agg(F.count("*").alias("active_users"))
    # All users of a cohort are active in its own month. A window has one row for each later month.
    users = F.first("active_users").over(Window.partitionBy("tier", "cohort_month").orderBy("months_after"))
    return counts.select("tier", "cohort_month", F.col("months_after").cast("int").alias("months_after"),
                         users.alias("cohort_users"), "active_users", (F.col("active_users") / users).alias("retention"))


COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT t.user_id, date_trunc('month', t.transaction_date)::DATE AS month
  FROM user_transaction t JOIN user_account u ON u.user_id = t.user_id WHERE t.transaction_date IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
tiers AS (SELECT user_id, 'free' AS tier FROM free_account UNION SELECT user_id, 'paid' FROM paid_account
          UNION SELECT user_id, 'none' FROM user_account
          WHERE user_id NOT IN (SELECT user_id FROM free_account UNION SELECT user_id FROM paid_account)),
sizes AS (SELECT tier, cohort_month, count(*) AS cohort_users FROM cohorts JOIN tiers USING (user_id) GROUP BY ALL)
SELECT tier, cohort_month, datediff('month', cohort_month, month)::INTEGER AS months_after, cohort_users,
       count(*) AS active_users, count(*) / min(cohort_users) AS retention
FROM active JOIN cohorts USING (user_id) JOIN tiers USING (user_id) JOIN sizes USING (tier, cohort_month)
GROUP BY tier, cohort_month, month, cohort_users
"""
