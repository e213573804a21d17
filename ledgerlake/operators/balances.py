"""Balance updates and change capture.

A balance history row is recorded per updated account row whenever the
balance actually changes, as an after-update trigger would. Here the
updates arrive as a table (or a stream, see :mod:`ledgerlake.streaming`) and
the same history is derived set-wise:

* :func:`dedupe_updates` collapses redelivered copies of an update.
* :func:`audit_balance_updates` replays every update in ``update_seq`` order
  per account and keeps one row per real change (the trigger's semantics).
* :func:`set_balances` computes the account snapshot after all updates.
* :func:`post_updates` applies a batch of updates to accounts that earlier batches have changed.
* :func:`diff_balances` compares two snapshots (net change only).

Every per-account ordering goes through the skew-safe operators of
:mod:`ledgerlake.operators.ordering`, since a single account may own a large
share of all updates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.values import stamp_date
from ledgerlake.operators.ordering import dense_ids, largest_before, previous_value, running_sum

HISTORY_COLUMNS = ["balance_history_id", "bank_account_id", "old_balance", "new_balance", "change_date"]
HISTORY_SCHEMA = ("balance_history_id long, bank_account_id long, old_balance decimal(18,2), "
                  "new_balance decimal(18,2), change_date date")


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per account and ``update_seq``: the earliest received copy that holds a balance.

    A copy without a balance can't be applied, so it never stands in for one
    that can. Ties on ``received_at`` go to the smallest (new_balance,
    change_date), nulls first. Implemented as an aggregation, so copies are
    collapsed map-side before the shuffle however many there are.
    """
    first = F.min(F.struct("received_at", "new_balance", "change_date"))
    return (updates.where(F.col("new_balance").isNotNull())
            .groupBy("bank_account_id", "update_seq").agg(first.alias("_u"))
            .select("update_seq", "bank_account_id", "_u.new_balance", "_u.change_date", "_u.received_at"))


def replay_updates(accounts: DataFrame, updates: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every applicable update with the balance it replaced.

    Updates for accounts absent from ``accounts`` and updates with a NULL
    ``new_balance`` are ignored; an account's copies of an ``update_seq`` act as one.
    Columns: update_seq, bank_account_id, old_balance, new_balance, change_date.
    """
    applicable = dedupe_updates(updates)
    opening = accounts.select("bank_account_id", F.col("balance_amount").alias("new_balance"))
    with_prev = previous_value(applicable, ["bank_account_id"], "update_seq", ["new_balance"],
                               initial=opening)
    return with_prev.select(
        "update_seq", "bank_account_id",
        F.col("prev_new_balance").alias("old_balance"),
        "new_balance",
        F.coalesce(F.col("change_date"), stamp_date(as_of)).alias("change_date"),
    )


def changed(old: str | Column = "old_balance", new: str | Column = "new_balance") -> Column:
    """The trigger's guard: both balances known and different."""
    o = F.col(old) if isinstance(old, str) else old
    n = F.col(new) if isinstance(new, str) else new
    return o.isNotNull() & n.isNotNull() & (o != n)


def balance_changes(accounts: DataFrame, updates: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every real change, without the ids that only the stored history needs (they cost a global sort)."""
    return replay_updates(accounts, updates, as_of).where(changed())


def audit_balance_updates(accounts: DataFrame, updates: DataFrame, as_of: dt.date | str | None = None,
                          last_id: int = 0) -> DataFrame:
    """Balance history: one row per update that changed a balance.

    ``balance_history_id`` numbers the rows ``last_id + 1..`` in
    ``update_seq`` order; ``change_date`` falls back to ``as_of`` (today when
    not given) for updates without a business date.
    """
    written = balance_changes(accounts, updates, as_of)
    return (dense_ids(written, ["update_seq", "bank_account_id"], id_col="balance_history_id", start=last_id)
            .select(*HISTORY_COLUMNS))


def post_updates(accounts: DataFrame, updates: DataFrame, batch: str, by_arrival: bool = False,
                 as_of: dt.date | str | None = None, width: int | None = None) -> DataFrame:
    """All ``updates`` with their ``outcome`` and ``old_balance``, applied to ``accounts`` as earlier batches left them.

    Batches apply in the order of column ``batch``, all in one pass.
    ``accounts`` has ``balance_amount`` and ``last_update_seq``, that of the last applied update (null if none). In a
    batch, an account's updates are taken by ``update_seq``, or as they were received. One is ``ignored`` if its account is
    unknown or its balance null, and ``stale`` unless its ``update_seq`` exceeds that of the last one applied; else
    it sets the balance, and its outcome is ``changed`` or ``unchanged``. ``width`` is how much of the order, as
    update numbers or microseconds, one window spans.
    """
    received, money = F.unix_micros("received_at"), "decimal(18,2)"
    # The last applied update has the largest number so far; of copies it is the first, so later is smaller here.
    seen = lambda seq, at, balance: F.struct(seq.alias("seq"), (-at).alias("at"), (-balance).cast(money).alias("balance"))
    update = F.when(F.col("new_balance").isNotNull(), seen(F.col("update_seq"), received, F.col("new_balance")))
    known = accounts.select("bank_account_id", seen(F.coalesce("last_update_seq", F.lit(-1 << 63)), F.lit(0).cast("long"),
                                                    F.col("balance_amount")).alias("_last"))
    first, width = ("received_at", width or 3_600_000_000) if by_arrival else ("update_seq", width or 1 << 20)
    order = [batch, first, "update_seq", "received_at", "new_balance", "change_date"]
    place = received if by_arrival else F.col("update_seq")
    bucket = F.struct(batch, F.floor(place / F.lit(width)).alias("part"))
    placed = largest_before(updates, "bank_account_id", order, update, "_last", bucket, known)
    old, new = (-F.col("_last.balance")).cast(money), F.col("new_balance")
    outcome = (F.when(F.col("_last").isNull() | new.isNull(), "ignored")
               .when(F.col("update_seq") <= F.col("_last.seq"), "stale")
               .when(changed(old, new), "changed").otherwise("unchanged"))
    return placed.select(batch, "update_seq", "bank_account_id", old.alias("old_balance"), "new_balance",
                         F.coalesce("change_date", stamp_date(as_of)).alias("change_date"), outcome.alias("outcome"))


def latest_balances(updates: DataFrame, where: Column | None = None) -> DataFrame:
    """Per account, ``new_balance`` and ``update_seq`` of its highest-sequence update.

    Only updates with a non-NULL ``new_balance`` (and matching ``where``)
    count; copies of one ``update_seq`` resolve to the earliest received.
    """
    rows = updates.where(F.col("new_balance").isNotNull())
    if where is not None:
        rows = rows.where(where)
    order = F.struct(F.col("update_seq"), (-F.unix_micros("received_at")).alias("r"))
    return (rows.groupBy("bank_account_id")
            .agg(F.max_by(F.struct("new_balance", "update_seq"), order).alias("_last"))
            .select("bank_account_id", F.col("_last.new_balance").alias("latest_balance"),
                    F.col("_last.update_seq").alias("latest_seq")))


def set_balances(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """The account snapshot after all updates; accounts are never inserted."""
    latest = latest_balances(updates)
    return (accounts.join(latest, "bank_account_id", "left")
            .select("bank_account_id", "account_name",
                    F.coalesce("latest_balance", "balance_amount").cast("decimal(18,2)").alias("balance_amount")))


def diff_balances(before: DataFrame, after: DataFrame, as_of: dt.date | str | None = None,
                  last_id: int = 0) -> DataFrame:
    """History rows for accounts whose balance differs between two snapshots.

    Only the net change is seen: an account that moved away and back yields
    nothing. Ids follow ``bank_account_id`` order.
    """
    pairs = (before.select("bank_account_id", F.col("balance_amount").alias("old_balance"))
             .join(after.select("bank_account_id", F.col("balance_amount").alias("new_balance")),
                   "bank_account_id")
             .where(changed())
             .withColumn("change_date", stamp_date(as_of)))
    return (dense_ids(pairs, ["bank_account_id"], id_col="balance_history_id", start=last_id)
            .select(*HISTORY_COLUMNS))


def balance_as_of(accounts: DataFrame, updates: DataFrame, day: dt.date | str) -> DataFrame:
    """Each account's balance at the end of ``day`` (stored balance if no update by then)."""
    latest = latest_balances(updates, where=F.col("change_date") <= F.lit(day).cast("date"))
    return (accounts.join(latest, "bank_account_id", "left")
            .select("bank_account_id",
                    F.coalesce("latest_balance", "balance_amount").cast("decimal(18,2)").alias("balance")))


def daily_balance_series(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """End-of-day balance per account and update day, with the change since the previous such day."""
    dated = updates.where(F.col("change_date").isNotNull())
    days = (dated.where(F.col("new_balance").isNotNull())
            .groupBy("bank_account_id", "change_date")
            .agg(F.max_by(F.col("new_balance"),
                          F.struct(F.col("update_seq"), (-F.unix_micros("received_at")).alias("r")))
                 .alias("end_balance"))
            .withColumn("_day", F.unix_date("change_date").cast("long")))
    opening = accounts.select("bank_account_id", F.col("balance_amount").alias("end_balance"))
    with_prev = previous_value(days, ["bank_account_id"], "_day", ["end_balance"], width=4096,
                               initial=opening)
    return with_prev.select(
        "bank_account_id", "change_date", "end_balance",
        F.col("prev_end_balance").alias("prev_balance"),
        (F.col("end_balance") - F.col("prev_end_balance")).alias("day_change"),
    )


def account_change_summary(accounts: DataFrame, history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per account: changes, total increases and decreases, largest drop, opening and closing."""
    delta = F.col("new_balance") - F.col("old_balance")
    per_account = history.groupBy("bank_account_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.when(delta > 0, delta)).alias("increases"),
        F.sum(F.when(delta < 0, delta)).alias("decreases"),
        F.min(F.when(delta < 0, delta)).alias("largest_drop"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return (accounts.select("bank_account_id", F.col("balance_amount").alias("opening"))
            .join(per_account, "bank_account_id", "left")
            .join(snapshot.select("bank_account_id", F.col("balance_amount").alias("closing")),
                  "bank_account_id", "left")
            .select("bank_account_id",
                    F.coalesce("changes", F.lit(0).cast("long")).alias("changes"),
                    F.coalesce(F.col("increases").cast("decimal(28,2)"), zero).alias("increases"),
                    F.coalesce(F.col("decreases").cast("decimal(28,2)"), zero).alias("decreases"),
                    F.col("largest_drop").cast("decimal(19,2)").alias("largest_drop"),
                    "opening", "closing"))


def post_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Wire transfers as balance updates: stored balance plus the running sum of amounts.

    Exact copies count once; transfers on unknown accounts or without date or
    amount are skipped. Per account the order is (transfer_date,
    wire_transfer_id); the running sum is computed per calendar month and the
    month totals are carried forward, so a busy account never fills one task.
    """
    kept = (transfers.distinct()
            .where(F.col("transfer_date").isNotNull() & F.col("transfer_amount").isNotNull())
            .join(accounts.select("bank_account_id", "balance_amount"), "bank_account_id"))
    summed = running_sum(kept, ["bank_account_id"], ["transfer_date", "wire_transfer_id"],
                         "transfer_amount", "_run",
                         bucket=[F.trunc("transfer_date", "month")])
    return summed.select("wire_transfer_id", "bank_account_id", "transfer_date", "transfer_amount",
                         (F.col("balance_amount") + F.col("_run")).cast("decimal(28,2)").alias("new_balance"))


def reconcile_transfers(transfers: DataFrame, history: DataFrame) -> DataFrame:
    """Accounts whose recorded balance changes differ from their transfer totals."""
    zero = F.lit(0).cast("decimal(28,2)")
    sent = (transfers.distinct().groupBy("bank_account_id")
            .agg(F.sum("transfer_amount").alias("transfer_total")))
    changes = (history.groupBy("bank_account_id")
               .agg(F.sum(F.col("new_balance") - F.col("old_balance")).alias("change_total")))
    both = (sent.join(changes, "bank_account_id", "full_outer")
            .select("bank_account_id",
                    F.coalesce(F.col("transfer_total").cast("decimal(28,2)"), zero).alias("transfer_total"),
                    F.coalesce(F.col("change_total").cast("decimal(28,2)"), zero).alias("change_total")))
    return (both.where(F.col("transfer_total") != F.col("change_total"))
            .withColumn("difference", (F.col("change_total") - F.col("transfer_total")).cast("decimal(29,2)")))


# The balance history in plain SQL over views named like the landing tables:
# updates for unknown accounts or without a balance are dropped, an account's
# copies of an update_seq collapse to the earliest received, and each update
# is compared with the one before it (the stored balance for the first).
AUDIT_BALANCE_UPDATES_SQL = """
WITH updates_once AS (
  SELECT update_seq, bank_account_id, new_balance, change_date FROM (
    SELECT *, row_number() OVER (PARTITION BY bank_account_id, update_seq ORDER BY received_at, new_balance,
                                 change_date NULLS FIRST) AS copy_rank
    FROM balance_update WHERE new_balance IS NOT NULL) WHERE copy_rank = 1),
applied AS (
  SELECT u.update_seq, u.bank_account_id, u.new_balance, u.change_date,
         CASE WHEN row_number() OVER (PARTITION BY u.bank_account_id ORDER BY u.update_seq) = 1
              THEN a.balance_amount
              ELSE lag(u.new_balance) OVER (PARTITION BY u.bank_account_id ORDER BY u.update_seq) END AS old_balance
  FROM updates_once u JOIN bank_account_type a ON a.bank_account_id = u.bank_account_id
  WHERE u.new_balance IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY update_seq, bank_account_id) AS BIGINT) AS balance_history_id, bank_account_id,
       old_balance, new_balance, coalesce(change_date, current_date) AS change_date
FROM applied
WHERE old_balance IS NOT NULL AND old_balance <> new_balance
"""

SET_BALANCES_SQL = """
SELECT a.bank_account_id, a.account_name, coalesce(l.new_balance, a.balance_amount) AS balance_amount
FROM bank_account_type a LEFT JOIN (
  SELECT bank_account_id, arg_max(new_balance, update_seq) AS new_balance
  FROM balance_update WHERE new_balance IS NOT NULL GROUP BY bank_account_id) l
ON a.bank_account_id = l.bank_account_id
"""

DIFF_BALANCES_SQL = f"""
WITH after AS ({SET_BALANCES_SQL})
SELECT CAST(row_number() OVER (ORDER BY b.bank_account_id) AS BIGINT) AS balance_history_id, b.bank_account_id,
       b.balance_amount AS old_balance, a.balance_amount AS new_balance, current_date AS change_date
FROM bank_account_type b JOIN after a ON a.bank_account_id = b.bank_account_id
WHERE b.balance_amount IS NOT NULL AND a.balance_amount IS NOT NULL AND b.balance_amount <> a.balance_amount
"""

BALANCE_AS_OF_SQL = """
SELECT a.bank_account_id, coalesce(l.new_balance, a.balance_amount) AS balance
FROM bank_account_type a LEFT JOIN (
  SELECT bank_account_id, arg_max(new_balance, update_seq) AS new_balance
  FROM balance_update WHERE new_balance IS NOT NULL AND change_date <= DATE '2022-12-31'
  GROUP BY bank_account_id) l
ON a.bank_account_id = l.bank_account_id
"""

DAILY_BALANCE_SERIES_SQL = """
WITH days AS (
  SELECT u.bank_account_id, u.change_date, arg_max(u.new_balance, u.update_seq) AS end_balance
  FROM balance_update u JOIN bank_account_type a ON a.bank_account_id = u.bank_account_id
  WHERE u.change_date IS NOT NULL AND u.new_balance IS NOT NULL
  GROUP BY u.bank_account_id, u.change_date),
paired AS (
  SELECT d.bank_account_id, d.change_date, d.end_balance,
         CASE WHEN row_number() OVER (PARTITION BY d.bank_account_id ORDER BY d.change_date) = 1
              THEN a.balance_amount
              ELSE lag(d.end_balance) OVER (PARTITION BY d.bank_account_id ORDER BY d.change_date) END AS prev_balance
  FROM days d JOIN bank_account_type a ON a.bank_account_id = d.bank_account_id)
SELECT bank_account_id, change_date, end_balance, prev_balance, end_balance - prev_balance AS day_change
FROM paired
"""

ACCOUNT_CHANGE_SUMMARY_SQL = f"""
WITH history AS ({AUDIT_BALANCE_UPDATES_SQL}),
closing AS ({SET_BALANCES_SQL}),
per_account AS (
  SELECT bank_account_id, count(*) AS changes,
         sum(CASE WHEN new_balance > old_balance THEN new_balance - old_balance END) AS increases,
         sum(CASE WHEN new_balance < old_balance THEN new_balance - old_balance END) AS decreases,
         min(CASE WHEN new_balance < old_balance THEN new_balance - old_balance END) AS largest_drop
  FROM history GROUP BY bank_account_id)
SELECT a.bank_account_id, coalesce(p.changes, 0) AS changes,
       CAST(coalesce(p.increases, 0) AS DECIMAL(28,2)) AS increases,
       CAST(coalesce(p.decreases, 0) AS DECIMAL(28,2)) AS decreases,
       p.largest_drop, a.balance_amount AS opening, c.balance_amount AS closing
FROM bank_account_type a LEFT JOIN per_account p ON p.bank_account_id = a.bank_account_id
LEFT JOIN closing c ON c.bank_account_id = a.bank_account_id
"""

POST_TRANSFERS_SQL = """
WITH kept AS (
  SELECT DISTINCT w.* FROM wire_transfer w JOIN bank_account_type a ON a.bank_account_id = w.bank_account_id
  WHERE w.transfer_date IS NOT NULL AND w.transfer_amount IS NOT NULL)
SELECT k.wire_transfer_id, k.bank_account_id, k.transfer_date, k.transfer_amount,
       CAST(a.balance_amount + sum(k.transfer_amount) OVER (
            PARTITION BY k.bank_account_id ORDER BY k.transfer_date, k.wire_transfer_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS new_balance
FROM kept k JOIN bank_account_type a ON a.bank_account_id = k.bank_account_id
"""

RECONCILE_TRANSFERS_SQL = f"""
WITH history AS ({AUDIT_BALANCE_UPDATES_SQL}),
sent AS (SELECT bank_account_id, sum(transfer_amount) AS transfer_total
         FROM (SELECT DISTINCT * FROM wire_transfer) GROUP BY bank_account_id),
changes AS (SELECT bank_account_id, sum(new_balance - old_balance) AS change_total
            FROM history GROUP BY bank_account_id),
both_sides AS (
  SELECT coalesce(s.bank_account_id, c.bank_account_id) AS bank_account_id,
         CAST(coalesce(s.transfer_total, 0) AS DECIMAL(28,2)) AS transfer_total,
         CAST(coalesce(c.change_total, 0) AS DECIMAL(28,2)) AS change_total
  FROM sent s FULL OUTER JOIN changes c ON s.bank_account_id = c.bank_account_id)
SELECT bank_account_id, transfer_total, change_total,
       CAST(change_total - transfer_total AS DECIMAL(29,2)) AS difference
FROM both_sides WHERE transfer_total <> change_total
"""
