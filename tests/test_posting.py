"""Batches of balance updates against a plain loop, and what a failed or repeated batch leaves. Updates are made up."""

import random
import re

import pytest
from pyspark.sql import functions as F

from helpers import d, m, ts
from ledgerlake.operators.balances import post_updates
from ledgerlake.sources.schema import SCHEMAS


def made_up(spark, count=500):
    draw = random.Random(8)
    accounts = [(a, f"Acct {a}", None if a == 3 else m("100.00")) for a in range(1, 9)]
    rows = []
    for seq in range(count):
        account = 1 if draw.random() < 0.4 else draw.randint(1, 10)  # 9 and 10 are unknown
        balance = None if draw.random() < 0.03 else m(f"{draw.randint(90, 110)}.00")
        day = 1 + seq * 80 // count + (draw.randint(0, 30) if draw.random() < 0.1 else 0)
        received = ts(f"2021-{1 + day // 28:02d}-{1 + day % 28:02d} {draw.randint(0, 23):02d}:00:00+00:00")
        rows.append((seq, account, balance, None, received))
        if draw.random() < 0.1:
            rows.append((seq, account, m("1.00"), None, received))
    return (accounts, rows, spark.createDataFrame(accounts, SCHEMAS["bank_account_type"]),
            spark.createDataFrame(rows, SCHEMAS["balance_update"]))


def plainly(accounts, rows, by_arrival):
    balance, last, months = {a: b for a, _, b in accounts}, {}, {}
    place = (lambda r: (r[4], r[0], r[2] or 0)) if by_arrival else (lambda r: (r[4].month, r[0], r[4], r[2] or 0))
    for seq, account, new, _, received in sorted(rows, key=place):
        counts = months.setdefault(received.month, [0, 0, 0, 0, 0])
        if account not in balance or new is None:
            counts[0] += 1
        elif seq <= last.get(account, -1):
            counts[1] += 1
        else:
            counts[2] += 1
            counts[3] += balance[account] is not None and balance[account] != new
            balance[account], last[account] = new, seq
        counts[4] = sum(b for b in balance.values() if b is not None)
    return [tuple(months[k]) for k in sorted(months)], balance


@pytest.mark.parametrize("by_arrival, width", [(True, 3_600_000_000), (False, 16)])
def test_one_busy_account_spreads_over_windows_without_python(spark, by_arrival, width):
    accounts, rows, stored, updates = made_up(spark)
    start = stored.withColumn("last_update_seq", F.lit(None).cast("long"))
    month = updates.withColumn("batch", F.lit("") if by_arrival else F.month("received_at"))
    posted = post_updates(start, month, "batch", by_arrival, width=width)
    want, _ = plainly(accounts, rows, by_arrival)
    got = {r.outcome: r["count"] for r in posted.groupBy("outcome").count().collect()}
    assert (got["ignored"], got["stale"], got["changed"] + got["unchanged"], got["changed"]) == tuple(
        sum(w[i] for w in want) for i in range(4))
    plan = posted._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert re.search(r"hashpartitioning\(bank_account_id#\d+L, _bucket#", plan)
