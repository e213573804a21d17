"""Runnable jobs: each takes a SparkSession and the folder of landing tables.

These are the entry points a scheduler calls. Every job reads the landing
tables of ``tables_dir`` with their declared schemas and returns a lazy
DataFrame; jobs that must write something first (layouts, deduplicated
tables, quarantines) write under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import balances, checks
from ledgerlake.plans import approx, banking, loyalty, posting, quality, reports, spending, statements
from ledgerlake.session import fresh_dir
from ledgerlake.sources.tables import Tables

Date = dt.date | str | None


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


# Core reports -------------------------------------------------------

def balance_history(spark: SparkSession, tables_dir: str, as_of: Date = None) -> DataFrame:
    return reports.balance_history(_t(spark, tables_dir), as_of)


def max_balance_change(spark: SparkSession, tables_dir: str, day: Date = reports.DEFAULT_CHANGE_DAY,
                       as_of: Date = None) -> DataFrame:
    return reports.max_balance_change(_t(spark, tables_dir), day, as_of)


def user_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_tiers(_t(spark, tables_dir))


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_counts(_t(spark, tables_dir))


def purchase_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.purchase_details(_t(spark, tables_dir))


def small_purchases(spark: SparkSession, tables_dir: str, below: str = reports.SMALL_PURCHASE_LIMIT) -> DataFrame:
    return reports.small_purchases(_t(spark, tables_dir), below)


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_spend(_t(spark, tables_dir))


def category_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.category_average(_t(spark, tables_dir))


def low_average_categories(spark: SparkSession, tables_dir: str,
                           below: str = reports.LOW_AVERAGE_LIMIT) -> DataFrame:
    return reports.low_average_categories(_t(spark, tables_dir), below)


# Balance changes ----------------------------------------------------------------

def audit_balance_updates(spark: SparkSession, tables_dir: str, as_of: Date = None, last_id: int = 0,
                          out_dir: str | None = None) -> DataFrame:
    """Balance history of all stored updates, written with the updated account snapshot.

    Writes ``balance_change_history`` and ``bank_account_type`` (the snapshot
    after all updates) under ``out_dir`` (a fresh folder by default) and
    returns the history read back.
    """
    t = _t(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "audit")
    hist = balances.audit_balance_updates(t.bank_account_type, t.balance_update, as_of, last_id)
    hist.write.mode("errorifexists").parquet(f"{out}/balance_change_history")
    banking.set_balances(t).write.mode("errorifexists").parquet(f"{out}/bank_account_type")
    return spark.read.parquet(f"{out}/balance_change_history")


def set_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The account snapshot after all updates, published as a new snapshot folder."""
    out = out_dir or fresh_dir(spark, "accounts")
    banking.set_balances(_t(spark, tables_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def diff_balances(spark: SparkSession, tables_dir: str, as_of: Date = None, last_id: int = 0) -> DataFrame:
    return banking.diff_balances(_t(spark, tables_dir), as_of, last_id)


def balance_as_of(spark: SparkSession, tables_dir: str, day: Date = "2022-12-31") -> DataFrame:
    return banking.balance_as_of(_t(spark, tables_dir), day)


def daily_balance_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.daily_balance_series(_t(spark, tables_dir))


def account_change_summary(spark: SparkSession, tables_dir: str, as_of: Date = None) -> DataFrame:
    return banking.account_change_summary(_t(spark, tables_dir), as_of)


def post_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.post_transfers(_t(spark, tables_dir))


def reconcile_transfers(spark: SparkSession, tables_dir: str, as_of: Date = None) -> DataFrame:
    return banking.reconcile_transfers(_t(spark, tables_dir), as_of)


def unusual_balance_changes(spark: SparkSession, tables_dir: str, as_of: Date = None) -> DataFrame:
    return banking.unusual_balance_changes(_t(spark, tables_dir), as_of)


# Banks, accounts and transfers ---------------------------------------------------

def bank_balance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.bank_balance_totals(_t(spark, tables_dir))


def transfer_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.transfer_daily_totals(_t(spark, tables_dir))


def account_balance_rank_in_bank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.account_balance_rank_in_bank(_t(spark, tables_dir))


def multi_bank_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.multi_bank_users(_t(spark, tables_dir))


# Spending ----------------------------------------------------------------------

def monthly_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.monthly_category_spend(_t(spark, tables_dir))


def user_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.user_monthly_spend(_t(spark, tables_dir))


def vendor_spend_ranking(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return spending.vendor_spend_ranking(_t(spark, tables_dir), k)


def top_spenders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return spending.top_spenders(_t(spark, tables_dir), k)


def category_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.category_spend_share(_t(spark, tables_dir))


def category_spend_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.category_spend_by_tier(_t(spark, tables_dir))


def vendor_spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.vendor_spend_by_category(_t(spark, tables_dir))


def vendor_primary_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.vendor_primary_category(_t(spark, tables_dir))


def price_band_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.price_band_histogram(_t(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.user_activity_summary(_t(spark, tables_dir))


def largest_purchase_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.largest_purchase_per_category(_t(spark, tables_dir))


def category_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.category_yearly_growth(_t(spark, tables_dir))


def vendor_chain_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.vendor_chain_spend(_t(spark, tables_dir))


def rolling_30d_user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.rolling_30d_user_spend(_t(spark, tables_dir))


def transactions_without_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spending.transactions_without_purchase(_t(spark, tables_dir))


# Approximate reports ---------------------------------------------------------------

def approx_distinct_buyers_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_per_category(_t(spark, tables_dir))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_price_quantiles(_t(spark, tables_dir))


def approx_heavy_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_heavy_vendors(_t(spark, tables_dir))


def approx_balance_change_quantiles(spark: SparkSession, tables_dir: str, as_of: Date = None) -> DataFrame:
    return approx.approx_balance_change_quantiles(_t(spark, tables_dir), as_of)


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(_t(spark, tables_dir))


# Integrity and quality ---------------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(_t(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_primary_key(_t(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_t(spark, tables_dir))


def check_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_bounds(_t(spark, tables_dir))


def integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.integrity_report(_t(spark, tables_dir))


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return quality.quarantine_invalid_rows(_t(spark, tables_dir), out_dir or fresh_dir(spark, "quarantine"))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_rows(_t(spark, tables_dir))


def tier_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.tier_anomalies(_t(spark, tables_dir))


def name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.name_collisions(_t(spark, tables_dir))


def duplicate_user_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_user_clusters(_t(spark, tables_dir))


# Table-level jobs ----------------------------------------------------------------------

def assign_ids(spark: SparkSession, tables_dir: str, last_id: int = 0) -> DataFrame:
    """Every purchase row with a dense ``seq_id`` in (purchase_id, transaction_id, vendor_id, price, name) order."""
    from ledgerlake.operators.ordering import dense_ids
    from pyspark.sql import functions as F
    order = [F.col(c).asc_nulls_first() for c in
             ("purchase_id", "transaction_id", "vendor_id", "product_price", "product_name")]
    return dense_ids(_t(spark, tables_dir).purchase, order, id_col="seq_id", start=last_id).select(
        "seq_id", "purchase_id", "vendor_id", "transaction_id", "product_name", "product_price")


def conform_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landing table read with its own footer schema and conformed to the declared one; a summary per table."""
    return quality.conform_summary(spark, tables_dir)


def dedupe_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every landing table without exact copies and report rows before and after."""
    return quality.dedupe_tables(_t(spark, tables_dir), out_dir or fresh_dir(spark, "deduped"))


def cluster_by_date(spark: SparkSession, tables_dir: str, start: Date = "2022-01-01", end: Date = "2022-03-31",
                    out_dir: str | None = None) -> DataFrame:
    """Write transactions and transfers laid out by month, then read the rows of ``[start, end]`` back."""
    from ledgerlake.sources import layout
    from pyspark.sql import functions as F
    t = _t(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "by-month")
    layout.write_by_month(t.user_transaction, "transaction_date", f"{out}/user_transaction")
    layout.write_by_month(t.wire_transfer, "transfer_date", f"{out}/wire_transfer")
    txs = layout.read_by_month(spark, "user_transaction", f"{out}/user_transaction", "transaction_date", start, end)
    wires = layout.read_by_month(spark, "wire_transfer", f"{out}/wire_transfer", "transfer_date", start, end)
    return (txs.select(F.lit("transaction").alias("source"), F.col("transaction_id").alias("row_id"),
                       F.col("user_id").alias("account_or_user"), F.col("transaction_date").alias("day"))
            .unionByName(wires.select(F.lit("transfer").alias("source"), F.col("wire_transfer_id").alias("row_id"),
                                      F.col("bank_account_id").alias("account_or_user"),
                                      F.col("transfer_date").alias("day"))))


def cluster_by_name(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the vendor table range-clustered by name and return what was written."""
    from ledgerlake.sources import layout
    from ledgerlake.sources.schema import SCHEMAS
    out = out_dir or fresh_dir(spark, "vendor-by-name")
    layout.write_clustered_by_name(_t(spark, tables_dir).vendor, "vendor_name", out)
    return spark.read.schema(SCHEMAS["vendor"]).parquet(out)


ASSIGN_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY purchase_id NULLS FIRST, transaction_id NULLS FIRST, vendor_id NULLS FIRST,
                                        product_price NULLS FIRST, product_name NULLS FIRST) AS BIGINT) AS seq_id,
       purchase_id, vendor_id, transaction_id, product_name, product_price
FROM purchase
"""

CLUSTER_BY_DATE_SQL = """
SELECT 'transaction' AS source, transaction_id AS row_id, user_id AS account_or_user, transaction_date AS day
FROM user_transaction WHERE transaction_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
UNION ALL
SELECT 'transfer', wire_transfer_id, bank_account_id, transfer_date
FROM wire_transfer WHERE transfer_date BETWEEN DATE '2022-01-01' AND DATE '2022-03-31'
"""

CLUSTER_BY_NAME_SQL = "SELECT vendor_id, vendor_name, vendor_email, vendor_phone_number FROM vendor"


# Statements, loyalty and posted updates ------------------------------------------------------

def apply_balance_batches(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Post the update feed month by month to the stored accounts; published months are left out."""
    t = _t(spark, tables_dir)
    return posting.apply_balance_batches(spark, t.bank_account_type, t.balance_update, store_dir)


def monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return statements.monthly_statements(_t(spark, tables_dir))


def recurring_payments(spark: SparkSession, tables_dir: str, min_months: int = loyalty.MIN_MONTHS) -> DataFrame:
    return loyalty.recurring_payments(_t(spark, tables_dir), min_months)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loyalty.cohort_retention(_t(spark, tables_dir))


# Streaming jobs: the landing table is read as a stream to its end --------------------------

def stream_balance_changes(spark: SparkSession, tables_dir: str, as_of: Date = None, out_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Balance history kept current from the update stream; stale updates go to rejects."""
    from ledgerlake.streaming import feeds
    out = out_dir or fresh_dir(spark, "stream-changes")
    feeds.balance_changes(spark, tables_dir, _t(spark, tables_dir).bank_account_type, out, as_of, files_per_trigger)
    return feeds.history_written(spark, out)


def stream_balance_alerts(spark: SparkSession, tables_dir: str, threshold: str = "10000.00", as_of: Date = None,
                          out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    return feeds.balance_alerts(spark, tables_dir, _t(spark, tables_dir).bank_account_type,
                                out_dir or fresh_dir(spark, "stream-alerts"), threshold, as_of)


def stream_dedupe_balance_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    return feeds.dedupe_updates(spark, tables_dir, out_dir or fresh_dir(spark, "stream-dedupe"))


def stream_daily_update_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    return feeds.daily_update_counts(spark, tables_dir, out_dir or fresh_dir(spark, "stream-daily"))


def stream_account_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    return feeds.account_snapshot(spark, tables_dir, _t(spark, tables_dir).bank_account_type,
                                  out_dir or fresh_dir(spark, "stream-snapshot"))


def stream_category_spend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    t = _t(spark, tables_dir)
    return feeds.category_spend(spark, tables_dir, t.user_transaction, t.user_account, t.vendor,
                                out_dir or fresh_dir(spark, "stream-category"))


def stream_user_spend_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    return feeds.user_spend_totals(spark, tables_dir, _t(spark, tables_dir).user_transaction,
                                   out_dir or fresh_dir(spark, "stream-users"))


def stream_transfer_daily_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    return feeds.transfer_daily_totals(spark, tables_dir, out_dir or fresh_dir(spark, "stream-transfers"))


def stream_purchase_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from ledgerlake.streaming import feeds
    t = _t(spark, tables_dir)
    return feeds.purchase_ingest(spark, tables_dir, t.user_transaction, t.vendor,
                                 out_dir or fresh_dir(spark, "stream-ingest"))


# The final result of each stream, stated as SQL over the whole table.
_ARRIVALS_SQL = """
WITH u AS (
  SELECT b.update_seq, b.bank_account_id, b.new_balance, coalesce(b.change_date, current_date) AS change_date,
         b.received_at, a.balance_amount
  FROM balance_update b JOIN bank_account_type a ON a.bank_account_id = b.bank_account_id
  WHERE b.new_balance IS NOT NULL),
m AS (SELECT *, max(update_seq) OVER (PARTITION BY bank_account_id ORDER BY received_at, update_seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM u),
ap AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN balance_amount ELSE lag(new_balance) OVER w END AS old_balance
       FROM m WHERE prev_max IS NULL OR update_seq > prev_max
       WINDOW w AS (PARTITION BY bank_account_id ORDER BY received_at, update_seq))
SELECT * FROM ap WHERE old_balance IS NOT NULL AND old_balance <> new_balance
"""

STREAM_BALANCE_CHANGES_SQL = f"""
SELECT update_seq, update_seq AS balance_history_id, bank_account_id, old_balance, new_balance, change_date
FROM ({_ARRIVALS_SQL})
"""

STREAM_BALANCE_ALERTS_SQL = f"""
SELECT update_seq, bank_account_id, old_balance, new_balance, new_balance - old_balance AS delta,
       CASE WHEN new_balance > old_balance THEN 'up' ELSE 'down' END AS direction
FROM ({_ARRIVALS_SQL}) WHERE abs(new_balance - old_balance) >= 10000.00
"""

_FIRST_COPIES_SQL = """
SELECT update_seq, bank_account_id, new_balance, change_date, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY update_seq ORDER BY received_at, bank_account_id NULLS FIRST,
                               new_balance NULLS FIRST, change_date NULLS FIRST) AS copy_rank
  FROM balance_update) WHERE copy_rank = 1
"""

STREAM_DEDUPE_BALANCE_UPDATES_SQL = _FIRST_COPIES_SQL

STREAM_DAILY_UPDATE_COUNTS_SQL = f"""
SELECT change_date, count(*) AS updates, count(DISTINCT bank_account_id) AS accounts,
       CAST(sum(CASE WHEN received_at > CAST(change_date + INTERVAL 2 DAY AS TIMESTAMPTZ) THEN 1 ELSE 0 END)
            AS BIGINT) AS late_updates
FROM ({_FIRST_COPIES_SQL}) WHERE change_date IS NOT NULL GROUP BY change_date
"""

STREAM_ACCOUNT_SNAPSHOT_SQL = """
SELECT a.bank_account_id, a.account_name, coalesce(l.new_balance, a.balance_amount) AS balance_amount,
       l.last_update_seq
FROM bank_account_type a LEFT JOIN (
  SELECT bank_account_id, arg_max(new_balance, update_seq) AS new_balance, max(update_seq) AS last_update_seq
  FROM balance_update WHERE new_balance IS NOT NULL GROUP BY bank_account_id) l
ON a.bank_account_id = l.bank_account_id
"""

STREAM_CATEGORY_SPEND_SQL = """
SELECT min(t.transaction_description) AS transaction_description,
       CAST(sum(p.product_price) AS DECIMAL(28,2)) AS sum_of_category, count(p.product_price) AS purchases
FROM user_account u JOIN user_transaction t ON u.user_id = t.user_id
JOIN purchase p ON t.transaction_id = p.transaction_id
JOIN vendor v ON v.vendor_id = p.vendor_id
GROUP BY lower(rtrim(t.transaction_description, ' '))
"""

STREAM_USER_SPEND_TOTALS_SQL = """
SELECT t.user_id, CAST(sum(p.product_price) AS DECIMAL(28,2)) AS spend, count(*) AS purchases
FROM purchase p JOIN user_transaction t ON t.transaction_id = p.transaction_id GROUP BY t.user_id
"""

STREAM_PURCHASE_INGEST_SQL = """
SELECT DISTINCT p.* FROM purchase p
WHERE p.purchase_id IS NOT NULL AND p.vendor_id IS NOT NULL AND p.transaction_id IS NOT NULL
  AND p.product_name IS NOT NULL AND p.product_price IS NOT NULL
  AND length(p.product_name) <= 255 AND abs(p.product_price) <= 9999.99
  AND abs(p.purchase_id) <= 999999999999 AND abs(p.vendor_id) <= 999999999999
  AND abs(p.transaction_id) <= 999999999999
  AND p.vendor_id IN (SELECT vendor_id FROM vendor)
  AND p.transaction_id IN (SELECT transaction_id FROM user_transaction)
"""


# Models and owner history ------------------------------------------------------------------

def spending_segments(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    from ledgerlake.plans import models
    return models.spending_segments(_t(spark, tables_dir), k)


def paid_tier_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlake.plans import models
    return models.paid_tier_propensity(_t(spark, tables_dir))


def category_spend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ledgerlake.plans import models
    return models.category_spend_forecast(_t(spark, tables_dir))


def owner_balance_history(spark: SparkSession, tables_dir: str, as_of: Date = None) -> DataFrame:
    return reports.owner_balance_history(_t(spark, tables_dir), as_of)


def owner_balance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return banking.owner_balance_totals(_t(spark, tables_dir))
