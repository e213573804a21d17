"""Streaming jobs give the whole-stream result however the feed is split, stopped and resumed.

The update feed is made up for the tests and written as several landing files
with increasing modification times, so arrival order is the file order.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from helpers import m
from ledgerlake.sources.schema import SCHEMAS
from ledgerlake.streaming import feeds

UPDATE_TYPE = pa.schema([("update_seq", pa.int64()), ("bank_account_id", pa.int64()),
                         ("new_balance", pa.decimal128(18, 2)), ("change_date", pa.date32()),
                         ("received_at", pa.timestamp("us", tz="UTC"))])


def _feed(n=400, seed=9):
    rng = random.Random(seed)
    base = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for seq in range(1, n + 1):
        account = 1 if rng.random() < 0.35 else rng.randint(2, 12)  # account 1 is hot; 12 is unknown
        bal = m(f"{rng.choice([100, 100, 120, 95, 300]) + rng.randint(0, 3)}.00")
        arrive = base + dt.timedelta(hours=seq + (rng.randint(0, 200) if rng.random() < 0.1 else 0))
        day = (base + dt.timedelta(hours=seq)).date() if rng.random() > 0.05 else None
        rows.append((seq, account, bal if rng.random() > 0.02 else None, day, arrive))
        if rng.random() < 0.05:  # a redelivered copy, days later
            rows.append((seq, account, bal, day, arrive + dt.timedelta(days=rng.randint(1, 9))))
    return sorted(rows, key=lambda r: (r[4], r[0]))


def _write_files(folder, rows, start, pieces):
    os.makedirs(folder, exist_ok=True)
    chunk = max(1, len(rows) // pieces)
    for i in range(0, len(rows), chunk):
        path = os.path.join(folder, f"part-{start + i:06d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(UPDATE_TYPE.names, r)) for r in rows[i:i + chunk]],
                                            UPDATE_TYPE), path)
        stamp = 1_700_000_000 + start + i
        os.utime(path, (stamp, stamp))


def _accounts(spark):
    return spark.createDataFrame([(a, f"Acct {a}", m("100.00") if a != 5 else None) for a in range(1, 12)],
                                 SCHEMAS["bank_account_type"])


def _expected_changes(rows, as_of):
    opening = {a: (m("100.00") if a != 5 else None) for a in range(1, 12)}
    last_seq, balance, out = {}, dict(opening), set()
    for seq, account, new, day, _ in rows:
        if account not in opening or new is None:
            continue
        if account in last_seq and seq <= last_seq[account]:
            continue
        last_seq[account] = seq
        old = balance[account]
        if old is not None and old != new:
            out.add((seq, seq, account, old, new, day or as_of))
        balance[account] = new
    return out


def _run_in_two_parts(tmp_path, job):
    rows = _feed()
    folder = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    half = len(rows) // 2
    _write_files(folder, rows[:half], 0, 3)
    job(folder, out)
    _write_files(folder, rows[half:], half, 4)
    return rows, job(folder, out)


def test_change_capture_survives_restart_and_micro_batching(spark, tmp_path):
    as_of = dt.date(2024, 1, 1)
    rows, _ = _run_in_two_parts(
        tmp_path, lambda src, out: feeds.balance_changes(spark, src, _accounts(spark), out, as_of, 1))
    got = {tuple(r) for r in feeds.history_written(spark, str(tmp_path / "out")).collect()}
    assert got == _expected_changes(rows, as_of)
    stale = feeds.changes_written(spark, str(tmp_path / "out")).where("status = 'rejected'").collect()
    assert stale and all(r.reason == "stale" for r in stale)


def test_dedupe_keeps_first_arrival_across_restart(spark, tmp_path):
    rows, got = _run_in_two_parts(tmp_path, lambda src, out: feeds.dedupe_updates(spark, src, out, 1))
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    # collect() returns naive local-time datetimes; compare as UTC instants.
    got_rows = sorted((*r[:4], r[4].astimezone(dt.timezone.utc)) for r in got.collect())
    assert got_rows == sorted(first.values())


def test_snapshot_equals_latest_sequence_per_account(spark, tmp_path):
    rows, got = _run_in_two_parts(
        tmp_path, lambda src, out: feeds.account_snapshot(spark, src, _accounts(spark), out, 1, buckets=4))
    latest = {}
    for seq, account, new, _, _ in rows:
        if new is not None and account < 12 and (account not in latest or seq > latest[account][0]):
            latest[account] = (seq, new)
    want = {(a, f"Acct {a}", latest[a][1] if a in latest else (m("100.00") if a != 5 else None),
             latest[a][0] if a in latest else None) for a in range(1, 12)}
    assert {tuple(r) for r in got.collect()} == want


def test_daily_counts_include_late_updates(spark, tmp_path):
    rows, got = _run_in_two_parts(tmp_path, lambda src, out: feeds.daily_update_counts(spark, src, out, 1))
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    want = {}
    for seq, account, _, day, arrive in first.values():
        if day is None:
            continue
        late = arrive > dt.datetime.combine(day + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
        n, accounts, lates = want.get(day, (0, set(), 0))
        want[day] = (n + 1, accounts | {account}, lates + int(late))
    assert {(r.change_date, r.updates, r.accounts, r.late_updates) for r in got.collect()} == {
        (day, n, len(a), lt) for day, (n, a, lt) in want.items()}
