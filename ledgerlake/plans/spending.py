"""Spending analyses: categories, vendors, users, months and tiers.

Most of these sum and count purchase prices. They pre-aggregate the purchase
table per transaction (or per vendor) before joining, so the largest table is
combined map-side and shuffled once. A spending category is the transaction
description compared ignoring case and trailing spaces; every row of a
category carries the category's label, its smallest raw spelling among the
rows the analysis reads (see :func:`with_category_label`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import name_key
from ledgerlake.operators.joins import (
    category_rows, spelling_labels, spelling_sums, spread, tier_memberships, transaction_spend,
)
from ledgerlake.operators.ordering import top_k
from ledgerlake.session import stored
from ledgerlake.sources.tables import Tables

DESC = "transaction_description"


def category_key(col: str = DESC) -> Column:
    return name_key(col).alias("_cat")


def with_category_label(grouped: DataFrame, sub_label: str = "_sub_label") -> DataFrame:
    """Replace per-group minimum spellings by the category-wide label.

    ``grouped`` holds one row per (category key ``_cat``, sub-group) with the
    sub-group's smallest spelling in ``sub_label``; the label table has one row
    per category, so joining it back is cheap.
    """
    labels = grouped.groupBy("_cat").agg(F.min(sub_label).alias(DESC))
    return grouped.join(labels, "_cat", "left").drop(sub_label)


def monthly_category_spend(t: Tables) -> DataFrame:
    """Spend and priced-purchase count per calendar month and category."""
    rows = category_rows(t, transaction_cols=["transaction_date"]).where(F.col("transaction_date").isNotNull())
    grouped = spelling_sums(rows, DESC, {"spend": F.col("tx_spend"), "purchases": F.col("tx_priced")},
                            [("month", F.trunc("transaction_date", "month"))])
    return with_category_label(grouped).select("month", DESC, F.col("spend").cast("decimal(28,2)"), "purchases")


def user_monthly_spend(t: Tables) -> DataFrame:
    """Per user and month: spend, purchase rows and distinct transactions (unknown users kept)."""
    rows = (t.user_transaction.select("transaction_id", "user_id", "transaction_date")
            .where(F.col("transaction_date").isNotNull())
            .join(transaction_spend(t, require_vendor=False), "transaction_id"))
    rows = spread(rows, t.user_transaction.count(), "user_id")
    return rows.groupBy("user_id", F.trunc("transaction_date", "month").alias("month")).agg(
        F.sum("tx_spend").cast("decimal(28,2)").alias("spend"),
        F.sum("tx_rows").alias("purchases"),
        F.countDistinct("transaction_id").alias("transactions"))


def vendor_totals(t: Tables) -> DataFrame:
    """Per vendor_id that exists: spend (non-null prices) and purchase rows."""
    per_vendor = t.purchase.groupBy("vendor_id").agg(
        F.sum("product_price").cast("decimal(28,2)").alias("spend"),
        F.count(F.lit(1)).alias("purchases"))
    return per_vendor.join(t.vendor.select("vendor_id", "vendor_name"), "vendor_id")


def vendor_spend_ranking(t: Tables, k: int = 20) -> DataFrame:
    """The top ``k`` vendors by spend (nulls last, ties by vendor_id)."""
    ranked = top_k(vendor_totals(t), [], [F.col("spend").desc_nulls_last(), F.col("vendor_id")], k,
                   rank_col="spend_rank")
    return ranked.select(F.col("spend_rank").cast("int"), "vendor_id", "vendor_name", "spend", "purchases")


def user_spend(t: Tables) -> DataFrame:
    """Per known user with purchases: spend over user, transaction and purchase (inner)."""
    rows = category_rows(t, require_user=True, require_vendor=False)
    return rows.groupBy("user_id").agg(F.sum("tx_spend").cast("decimal(28,2)").alias("spend"))


def top_spenders(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` largest spenders in each tier ('free', 'paid', 'none')."""
    spend = user_spend(t).join(tier_memberships(t), "user_id")
    ranked = top_k(spend, ["tier"], [F.col("spend").desc_nulls_last(), F.col("user_id")], k,
                   rank_col="spend_rank")
    names = t.user_account.select("user_id", "user_first_name", "user_last_name")
    return (ranked.join(names, "user_id")
            .select("tier", F.col("spend_rank").cast("int"), "user_id", "user_first_name", "user_last_name",
                    "spend"))


def category_spend_share(t: Tables) -> DataFrame:
    """Each category's spend, priced purchases and share of total spend."""
    grouped = (spelling_sums(category_rows(t), DESC, {"sum_of_category": F.col("tx_spend"),
                                                       "purchases": F.col("tx_priced")})
               .select(F.col("_sub_label").alias(DESC),
                       F.col("sum_of_category").cast("decimal(28,2)").alias("sum_of_category"), "purchases"))
    # One row per category: the window over all of them is small.
    total = F.sum("sum_of_category").over(Window.partitionBy())
    share = F.when((total != 0) & F.col("sum_of_category").isNotNull(),
                   F.col("sum_of_category").cast("double") / total.cast("double"))
    return grouped.select(DESC, "sum_of_category", "purchases", share.alias("share"))


def category_spend_by_tier(t: Tables) -> DataFrame:
    """Spend, priced purchases and distinct buyers per (tier, category)."""
    # Only users have a tier, so this join also leaves out transactions of unknown ones.
    bought = spread(category_rows(t, require_user=False), t.user_transaction.count(), "user_id")
    # One row for each user and spelling, stored because both the sums and the labels read them.
    rows = stored(bought.join(tier_memberships(t), "user_id").groupBy("user_id", "tier", DESC).agg(
        F.sum("tx_spend").alias("_spend"), F.sum("tx_priced").alias("_priced")), "tier-spend")
    grouped = rows.groupBy("tier", category_key()).agg(
        F.sum("_spend").cast("decimal(28,2)").alias("spend"),
        F.sum("_priced").alias("purchases"),
        F.countDistinct("user_id").alias("buyers"))
    labelled = grouped.join(spelling_labels(rows, DESC), grouped["_cat"].eqNullSafe(F.col("_lcat")))
    return labelled.select("tier", DESC, "spend", "purchases", "buyers")


def _vendor_category_rows(t: Tables) -> DataFrame:
    purchases = (t.purchase.select("transaction_id", "vendor_id", "product_price")
                 .join(t.vendor.select("vendor_id"), "vendor_id", "left_semi"))
    return purchases.join(t.user_transaction.select("transaction_id", DESC), "transaction_id")


def vendor_spend_by_category(t: Tables) -> DataFrame:
    """Each vendor's spend per category and the category's share of the vendor's spend."""
    sums = spelling_sums(_vendor_category_rows(t), DESC, {"spend": F.col("product_price"), "purchases": F.lit(1)},
                         [("vendor_id", F.col("vendor_id"))])
    # Stored because the result, the labels and the vendors' totals read them, so purchases meet their transactions once.
    grouped = stored(sums.withColumn("spend", F.col("spend").cast("decimal(28,2)")), "vendor-spend")
    totals = grouped.groupBy("vendor_id").agg(F.sum("spend").alias("_vendor_total"))
    share = F.when(F.col("_vendor_total") != 0,
                   F.col("spend").cast("double") / F.col("_vendor_total").cast("double"))
    return (with_category_label(grouped).join(totals, "vendor_id")
            .select("vendor_id", DESC, "spend", "purchases", share.alias("share")))


def vendor_primary_category(t: Tables) -> DataFrame:
    """Each vendor's most frequent category (ties to the smallest label) and its purity."""
    counts = spelling_sums(_vendor_category_rows(t).where(F.col(DESC).isNotNull()), DESC, {"n": F.lit(1)},
                           [("vendor_id", F.col("vendor_id"))])
    labelled = with_category_label(counts)
    best = labelled.groupBy("vendor_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(DESC).alias("label"))).alias("_best"),
        F.sum("n").alias("_rows"))
    return best.select("vendor_id", F.col("_best.label").alias(DESC),
                       (-F.col("_best.neg")).alias("category_purchases"),
                       ((-F.col("_best.neg")) / F.col("_rows")).cast("double").alias("purity"))


PRICE_BANDS = [  # (band, lower bound inclusive); prices below 0 are refunds
    ("under_10", "0"), ("10_to_25", "10"), ("25_to_100", "25"), ("100_to_1000", "100"), ("1000_plus", "1000"),
]


def price_band(price: str = "product_price") -> Column:
    p = F.col(price)
    band = F.when(p.isNull(), F.lit("unpriced")).when(p < 0, F.lit("refund"))
    for (name, _), (_, upper) in zip(PRICE_BANDS, PRICE_BANDS[1:]):
        band = band.when(p < F.lit(upper).cast("decimal(18,2)"), F.lit(name))
    return band.otherwise(F.lit(PRICE_BANDS[-1][0]))


def price_band_histogram(t: Tables) -> DataFrame:
    """Purchase count and spend per (category, price band)."""
    rows = (t.purchase.select("transaction_id", "product_price")
            .join(t.user_transaction.select("transaction_id", DESC), "transaction_id"))
    grouped = spelling_sums(rows, DESC, {"purchases": F.lit(1), "spend": F.col("product_price")},
                            [("band", price_band())])
    return with_category_label(grouped).select(DESC, "band", "purchases", F.col("spend").cast("decimal(28,2)"))


def user_activity_summary(t: Tables) -> DataFrame:
    """Per user: first and last active day, active days, mean gap and total spend."""
    txs = t.user_transaction.select("transaction_id", "user_id", "transaction_date")
    dates = (txs.where(F.col("transaction_date").isNotNull()).groupBy("user_id").agg(
        F.min("transaction_date").alias("first_day"),
        F.max("transaction_date").alias("last_day"),
        F.countDistinct("transaction_date").alias("active_days")))
    spend = (txs.join(transaction_spend(t, require_vendor=False), "transaction_id")
             .groupBy("user_id").agg(F.sum("tx_spend").alias("spend")))
    gap = F.when(F.col("active_days") >= 2,
                 F.datediff("last_day", "first_day").cast("double") / (F.col("active_days") - 1))
    return (t.user_account.select("user_id")
            .join(dates, "user_id", "left").join(spend, "user_id", "left")
            .select("user_id", "first_day", "last_day",
                    F.coalesce("active_days", F.lit(0).cast("long")).alias("active_days"),
                    gap.alias("mean_gap_days"),
                    F.coalesce(F.col("spend"), F.lit(0)).cast("decimal(28,2)").alias("spend")))


def largest_purchase_per_category(t: Tables) -> DataFrame:
    """The purchase rows at each category's highest price, ties kept, exact copies once."""
    rows = (t.purchase.select("transaction_id", "purchase_id", "vendor_id", "product_name", "product_price")
            .join(t.user_transaction.select("transaction_id", DESC), "transaction_id")
            .withColumn("_cat", name_key(DESC)))
    tops = rows.groupBy("_cat").agg(F.max("product_price").alias("_max"), F.min(DESC).alias("_label"))
    best = (rows.join(tops, rows["_cat"].eqNullSafe(tops["_cat"]))
            .where(F.col("product_price") == F.col("_max"))
            .select(F.col("_label").alias(DESC), "purchase_id", "transaction_id", "vendor_id", "product_name",
                    "product_price")
            .distinct())  # on the whole purchase: only exact copies merge
    return (best.join(t.vendor.select("vendor_id", "vendor_name"), "vendor_id", "left")
            .select(DESC, "purchase_id", "product_name", "product_price", "vendor_name"))


def category_yearly_growth(t: Tables) -> DataFrame:
    """Spend per category and year with the change against the previous year."""
    rows = category_rows(t, transaction_cols=["transaction_date"]).where(F.col("transaction_date").isNotNull())
    grouped = spelling_sums(rows, DESC, {"spend": F.col("tx_spend")}, [("year", F.year("transaction_date"))])
    yearly = with_category_label(grouped).withColumn("spend", F.col("spend").cast("decimal(28,2)"))
    prev = yearly.select(F.col("_cat").alias("_pcat"), (F.col("year") + 1).alias("_pyear"),
                         F.col("spend").alias("prev_spend"))
    joined = yearly.join(prev, yearly["_cat"].eqNullSafe(prev["_pcat"]) & (yearly["year"] == prev["_pyear"]),
                         "left")
    growth = F.when(F.col("prev_spend").isNotNull() & (F.col("prev_spend") != 0),
                    F.col("spend").cast("double") / F.col("prev_spend").cast("double") - 1)
    return joined.select(DESC, F.col("year").cast("int"), "spend", "prev_spend", growth.alias("growth"))


def vendor_chain_spend(t: Tables) -> DataFrame:
    """Spend per merchant name, merging vendor rows whose names match ignoring case and trailing spaces."""
    per_vendor = t.purchase.groupBy("vendor_id").agg(
        F.sum("product_price").alias("spend"), F.count(F.lit(1)).alias("purchases"))
    rows = per_vendor.join(t.vendor.select("vendor_id", "vendor_name"), "vendor_id")
    return rows.groupBy(name_key("vendor_name").alias("_key")).agg(
        F.min("vendor_name").alias("vendor_name"),
        F.countDistinct("vendor_id").alias("vendor_rows"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("purchases").alias("purchases")).drop("_key")


def rolling_30d_user_spend(t: Tables) -> DataFrame:
    """Per user and purchase day: that day's spend and the trailing 30-day spend and count.

    Rows are first reduced to one per (user, day); the range window then
    holds at most one row per calendar day of a user, however active.
    """
    rows = (t.user_transaction.select("transaction_id", "user_id", "transaction_date")
            .where(F.col("transaction_date").isNotNull())
            .join(t.purchase.select("transaction_id", "product_price").where(F.col("product_price").isNotNull()),
                  "transaction_id"))
    daily = rows.groupBy("user_id", F.col("transaction_date").alias("day")).agg(
        F.sum("product_price").alias("day_spend"), F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(-29, 0))
    return daily.select("user_id", "day", F.col("day_spend").cast("decimal(28,2)"),
                        F.sum("day_spend").over(w).cast("decimal(28,2)").alias("spend_30d"),
                        F.sum("_n").over(w).alias("purchases_30d"))


def transactions_without_purchase(t: Tables) -> DataFrame:
    """Transactions no purchase row references, each transaction_id once."""
    return (t.user_transaction.join(t.purchase.select("transaction_id"), "transaction_id", "left_anti")
            .dropDuplicates(["transaction_id"]))



# Reference SQL over views named like the landing tables. The purchase join is
# user, transaction, purchase and vendor, inner throughout; a category is the
# description lower-cased with trailing spaces removed, labelled by the
# smallest raw spelling.
_PURCHASE_JOIN_SQL = """
SELECT u.user_id, u.user_first_name, u.user_last_name, t.transaction_id, t.transaction_description,
       t.transaction_date, p.purchase_id, p.vendor_id, p.product_name, p.product_price, v.vendor_name
FROM user_account u JOIN user_transaction t ON u.user_id = t.user_id
JOIN purchase p ON t.transaction_id = p.transaction_id
JOIN vendor v ON v.vendor_id = p.vendor_id
"""
_CATEGORY_KEY_SQL = "lower(rtrim(transaction_description, ' '))"

MONTHLY_CATEGORY_SPEND_SQL = f"""
WITH j AS ({_PURCHASE_JOIN_SQL}),
labels AS (SELECT {_CATEGORY_KEY_SQL} AS k, min(transaction_description) AS label FROM j
           WHERE transaction_date IS NOT NULL GROUP BY 1)
SELECT date_trunc('month', j.transaction_date)::DATE AS month, l.label AS transaction_description,
       CAST(sum(j.product_price) AS DECIMAL(28,2)) AS spend, count(j.product_price) AS purchases
FROM j JOIN labels l ON l.k IS NOT DISTINCT FROM lower(rtrim(j.transaction_description, ' '))
WHERE j.transaction_date IS NOT NULL
GROUP BY 1, 2
"""

USER_MONTHLY_SPEND_SQL = """
SELECT t.user_id, date_trunc('month', t.transaction_date)::DATE AS month,
       CAST(sum(p.product_price) AS DECIMAL(28,2)) AS spend, count(*) AS purchases,
       count(DISTINCT t.transaction_id) AS transactions
FROM user_transaction t JOIN purchase p ON p.transaction_id = t.transaction_id
WHERE t.transaction_date IS NOT NULL
GROUP BY 1, 2
"""

VENDOR_SPEND_RANKING_SQL = """
WITH totals AS (
  SELECT p.vendor_id, v.vendor_name, CAST(sum(p.product_price) AS DECIMAL(28,2)) AS spend, count(*) AS purchases
  FROM purchase p JOIN vendor v ON v.vendor_id = p.vendor_id GROUP BY 1, 2),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY spend DESC NULLS LAST, vendor_id) AS INTEGER) AS spend_rank, *
           FROM totals)
SELECT spend_rank, vendor_id, vendor_name, spend, purchases FROM ranked WHERE spend_rank <= 20
"""

TOP_SPENDERS_SQL = """
WITH spend AS (
  SELECT u.user_id, u.user_first_name, u.user_last_name, CAST(sum(p.product_price) AS DECIMAL(28,2)) AS spend
  FROM user_account u JOIN user_transaction t ON u.user_id = t.user_id
  JOIN purchase p ON p.transaction_id = t.transaction_id GROUP BY 1, 2, 3),
tiers AS (
  SELECT user_id, 'free' AS tier FROM free_account WHERE user_id IN (SELECT user_id FROM user_account)
  UNION SELECT user_id, 'paid' FROM paid_account WHERE user_id IN (SELECT user_id FROM user_account)
  UNION SELECT user_id, 'none' FROM user_account
    WHERE user_id NOT IN (SELECT user_id FROM free_account) AND user_id NOT IN (SELECT user_id FROM paid_account)),
ranked AS (
  SELECT t.tier, CAST(row_number() OVER (PARTITION BY t.tier ORDER BY s.spend DESC NULLS LAST, s.user_id) AS INTEGER)
           AS spend_rank, s.user_id, s.user_first_name, s.user_last_name, s.spend
  FROM spend s JOIN tiers t ON t.user_id = s.user_id)
SELECT * FROM ranked WHERE spend_rank <= 10
"""

CATEGORY_SPEND_SHARE_SQL = f"""
WITH j AS ({_PURCHASE_JOIN_SQL}),
g AS (SELECT min(transaction_description) AS transaction_description,
             CAST(sum(product_price) AS DECIMAL(28,2)) AS sum_of_category, count(product_price) AS purchases
      FROM j GROUP BY {_CATEGORY_KEY_SQL})
SELECT transaction_description, sum_of_category, purchases,
       CASE WHEN sum(sum_of_category) OVER () <> 0 AND sum_of_category IS NOT NULL
            THEN CAST(sum_of_category AS DOUBLE) / CAST(sum(sum_of_category) OVER () AS DOUBLE) END AS share
FROM g
"""

CATEGORY_SPEND_BY_TIER_SQL = f"""
WITH j AS ({_PURCHASE_JOIN_SQL}),
labels AS (SELECT {_CATEGORY_KEY_SQL} AS k, min(transaction_description) AS label FROM j GROUP BY 1),
tiers AS (
  SELECT user_id, 'free' AS tier FROM free_account
  UNION SELECT user_id, 'paid' FROM paid_account
  UNION SELECT user_id, 'none' FROM user_account
    WHERE user_id NOT IN (SELECT user_id FROM free_account) AND user_id NOT IN (SELECT user_id FROM paid_account))
SELECT t.tier, l.label AS transaction_description, CAST(sum(j.product_price) AS DECIMAL(28,2)) AS spend,
       count(j.product_price) AS purchases, count(DISTINCT j.user_id) AS buyers
FROM j JOIN tiers t ON t.user_id = j.user_id
JOIN labels l ON l.k IS NOT DISTINCT FROM lower(rtrim(j.transaction_description, ' '))
GROUP BY 1, 2
"""

_VENDOR_CATEGORY_JOIN_SQL = """
SELECT p.*, t.transaction_description FROM purchase p
JOIN user_transaction t ON t.transaction_id = p.transaction_id
JOIN vendor v ON v.vendor_id = p.vendor_id
"""

VENDOR_SPEND_BY_CATEGORY_SQL = f"""
WITH j AS ({_VENDOR_CATEGORY_JOIN_SQL}),
labels AS (SELECT {_CATEGORY_KEY_SQL} AS k, min(transaction_description) AS label FROM j GROUP BY 1),
g AS (SELECT j.vendor_id, l.label AS transaction_description, CAST(sum(j.product_price) AS DECIMAL(28,2)) AS spend,
             count(*) AS purchases
      FROM j JOIN labels l ON l.k IS NOT DISTINCT FROM lower(rtrim(j.transaction_description, ' '))
      GROUP BY 1, 2)
SELECT vendor_id, transaction_description, spend, purchases,
       CASE WHEN sum(spend) OVER (PARTITION BY vendor_id) <> 0
            THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER (PARTITION BY vendor_id) AS DOUBLE) END AS share
FROM g
"""

VENDOR_PRIMARY_CATEGORY_SQL = f"""
WITH j AS (SELECT * FROM ({_VENDOR_CATEGORY_JOIN_SQL}) WHERE transaction_description IS NOT NULL),
labels AS (SELECT {_CATEGORY_KEY_SQL} AS k, min(transaction_description) AS label FROM j GROUP BY 1),
g AS (SELECT j.vendor_id, l.label, count(*) AS n
      FROM j JOIN labels l ON l.k = lower(rtrim(j.transaction_description, ' ')) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY n DESC, label) AS pos,
             sum(n) OVER (PARTITION BY vendor_id) AS total FROM g)
SELECT vendor_id, label AS transaction_description, n AS category_purchases, CAST(n AS DOUBLE) / total AS purity
FROM r WHERE pos = 1
"""

PRICE_BAND_HISTOGRAM_SQL = f"""
WITH j AS (SELECT p.*, t.transaction_description FROM purchase p
           JOIN user_transaction t ON t.transaction_id = p.transaction_id),
labels AS (SELECT {_CATEGORY_KEY_SQL} AS k, min(transaction_description) AS label FROM j GROUP BY 1)
SELECT l.label AS transaction_description,
       CASE WHEN product_price IS NULL THEN 'unpriced' WHEN product_price < 0 THEN 'refund'
            WHEN product_price < 10 THEN 'under_10' WHEN product_price < 25 THEN '10_to_25'
            WHEN product_price < 100 THEN '25_to_100' WHEN product_price < 1000 THEN '100_to_1000'
            ELSE '1000_plus' END AS band,
       count(*) AS purchases, CAST(sum(product_price) AS DECIMAL(28,2)) AS spend
FROM j JOIN labels l ON l.k IS NOT DISTINCT FROM lower(rtrim(j.transaction_description, ' '))
GROUP BY 1, 2
"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH d AS (SELECT user_id, min(transaction_date) AS first_day, max(transaction_date) AS last_day,
                  count(DISTINCT transaction_date) AS active_days
           FROM user_transaction WHERE transaction_date IS NOT NULL GROUP BY user_id),
s AS (SELECT t.user_id, sum(p.product_price) AS spend
      FROM user_transaction t JOIN purchase p ON p.transaction_id = t.transaction_id GROUP BY t.user_id)
SELECT u.user_id, d.first_day, d.last_day, coalesce(d.active_days, 0) AS active_days,
       CASE WHEN d.active_days >= 2 THEN CAST(d.last_day - d.first_day AS DOUBLE) / (d.active_days - 1) END
         AS mean_gap_days,
       CAST(coalesce(s.spend, 0) AS DECIMAL(28,2)) AS spend
FROM user_account u LEFT JOIN d ON d.user_id = u.user_id LEFT JOIN s ON s.user_id = u.user_id
"""

LARGEST_PURCHASE_PER_CATEGORY_SQL = f"""
WITH j AS (SELECT p.*, t.transaction_description, {_CATEGORY_KEY_SQL} AS k FROM purchase p
           JOIN user_transaction t ON t.transaction_id = p.transaction_id),
tops AS (SELECT k, max(product_price) AS top, min(transaction_description) AS label FROM j GROUP BY k)
SELECT tops.label AS transaction_description, j.purchase_id, j.product_name, j.product_price, v.vendor_name
FROM (SELECT DISTINCT purchase_id, vendor_id, transaction_id, product_name, product_price, k
      FROM j) j
JOIN tops ON tops.k IS NOT DISTINCT FROM j.k AND j.product_price = tops.top
LEFT JOIN vendor v ON v.vendor_id = j.vendor_id
"""

CATEGORY_YEARLY_GROWTH_SQL = f"""
WITH j AS (SELECT * FROM ({_PURCHASE_JOIN_SQL}) WHERE transaction_date IS NOT NULL),
labels AS (SELECT {_CATEGORY_KEY_SQL} AS k, min(transaction_description) AS label FROM j GROUP BY 1),
y AS (SELECT l.k, l.label, CAST(year(j.transaction_date) AS INTEGER) AS year,
             CAST(sum(j.product_price) AS DECIMAL(28,2)) AS spend
      FROM j JOIN labels l ON l.k IS NOT DISTINCT FROM lower(rtrim(j.transaction_description, ' '))
      GROUP BY 1, 2, 3)
SELECT a.label AS transaction_description, a.year, a.spend, b.spend AS prev_spend,
       CASE WHEN b.spend IS NOT NULL AND b.spend <> 0 THEN CAST(a.spend AS DOUBLE) / CAST(b.spend AS DOUBLE) - 1 END
         AS growth
FROM y a LEFT JOIN y b ON b.k IS NOT DISTINCT FROM a.k AND b.year = a.year - 1
"""

VENDOR_CHAIN_SPEND_SQL = """
SELECT min(v.vendor_name) AS vendor_name, count(DISTINCT v.vendor_id) AS vendor_rows,
       CAST(sum(p.product_price) AS DECIMAL(28,2)) AS spend, count(*) AS purchases
FROM purchase p JOIN vendor v ON v.vendor_id = p.vendor_id
GROUP BY lower(rtrim(v.vendor_name, ' '))
"""

ROLLING_30D_USER_SPEND_SQL = """
WITH daily AS (
  SELECT t.user_id, t.transaction_date AS day, sum(p.product_price) AS day_spend, count(*) AS n
  FROM user_transaction t JOIN purchase p ON p.transaction_id = t.transaction_id
  WHERE t.transaction_date IS NOT NULL AND p.product_price IS NOT NULL GROUP BY 1, 2)
SELECT a.user_id, a.day, CAST(a.day_spend AS DECIMAL(28,2)) AS day_spend,
       CAST(sum(b.day_spend) AS DECIMAL(28,2)) AS spend_30d, sum(b.n) AS purchases_30d
FROM daily a JOIN daily b ON b.user_id = a.user_id AND b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day
GROUP BY a.user_id, a.day, a.day_spend
"""

TRANSACTIONS_WITHOUT_PURCHASE_SQL = """
SELECT DISTINCT t.transaction_id, t.user_id, t.transaction_description, t.transaction_date
FROM user_transaction t WHERE t.transaction_id NOT IN (SELECT transaction_id FROM purchase)
"""
