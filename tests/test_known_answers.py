"""Small made-up tables with results worked out by hand."""

import re

from ledgerlake.operators import joins
from ledgerlake.plans import reports, spending
from ledgerlake.streaming import feeds
from ledgerlake.streaming.tables import read_stream
from ledgerlake.sources.schema import SCHEMAS
from helpers import d, m, made_up_tables, ts


def _history(t):
    return [(r.balance_history_id, r.bank_account_id, r.old_balance, r.new_balance)
            for r in reports.history(t, "2024-01-01").orderBy("balance_history_id").collect()]


def test_an_unusable_first_copy_does_not_hide_a_usable_one(spark):
    t = made_up_tables(
        spark, bank_account_type=[(1, "A", m("100.00")), (2, "B", m("50.00"))],
        balance_update=[(1, 1, None, None, ts("2021-01-01 00:00:00")),        # first copy without a balance
                        (1, 1, m("120.00"), None, ts("2021-01-02 00:00:00")),
                        (2, 99, m("7.00"), None, ts("2021-01-01 00:00:00")),  # first copy for an unknown account
                        (2, 1, m("130.00"), None, ts("2021-01-02 00:00:00")),
                        (3, 1, m("140.00"), None, ts("2021-01-03 00:00:00")),  # one sequence number, two accounts
                        (3, 2, m("60.00"), None, ts("2021-01-04 00:00:00")),
                        (3, 2, m("61.00"), None, ts("2021-01-05 00:00:00"))])
    assert _history(t) == [(1, 1, m("100.00"), m("120.00")), (2, 1, m("120.00"), m("130.00")),
                           (3, 1, m("130.00"), m("140.00")), (4, 2, m("50.00"), m("60.00"))]


def test_balance_history_pairs_meet_once_however_a_bank_is_split(spark):
    t = made_up_tables(
        spark, user_account=[(i, f"U{i}", "L", None, None) for i in range(6)], bank=[(1, "Big", None), (2, "Small", None)],
        bank_user_acc_link=[(i, i, 1) for i in range(5)] + [(5, 5, 2)], bank_acc_link=[(1, 1, 1), (2, 2, 2)],
        bank_account_type=[(1, "A", m("0.00")), (2, "B", m("0.00"))],
        balance_update=[(i, 1, m(f"{i}.00"), None, ts("2021-01-01 00:00:00")) for i in range(1, 9)]
        + [(9, 2, m("5.00"), None, ts("2021-01-01 00:00:00"))])
    whole = sorted(map(str, reports.balance_history(t, "2024-01-01").collect()))
    split = sorted(map(str, reports.balance_history(t, "2024-01-01", pairs_per_part=4).collect()))
    assert whole == split and len(whole) == 5 * 8 + 1


def test_splitting_a_key_copies_no_row_to_every_part(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_LIST", 2)
    left = spark.range(40).selectExpr("1L AS k", "id AS a", "id % 3 AS x")  # rows that repeat but for their id
    right = spark.range(10).selectExpr("1L AS k", "id AS b", "id AS y")
    sizes = spark.createDataFrame([(1, 40, 10)], "k long, left_rows long, right_rows long")
    pairs = joins.split_join(left, right, "k", sizes, 4, "a", "b")  # 100 parts, 10 wide
    got = pairs.groupBy("x", "y").count().collect()
    assert {(r.x, r.y): r["count"] for r in got} == {(x, y): 14 - (x > 0) for x in range(3) for y in range(10)}
    copies = re.findall(r"Generate explode\(sequence\(0, \(_width", pairs._jdf.queryExecution().executedPlan().toString())
    assert len(copies) == 2  # both sides are copied along one edge of the square


def test_owner_history_has_owners_only(spark):
    t = made_up_tables(
        spark, user_account=[(1, "Ann", "A", None, None), (2, "Bo", "B", None, None)], bank=[(1, "Bank", None)],
        bank_user_acc_link=[(1, 1, 1), (2, 2, 1)], bank_acc_link=[(1, 1, 7)], bank_account_type=[(7, "A", m("1.00"))],
        balance_update=[(1, 7, m("2.00"), None, ts("2021-01-01 00:00:00"))])
    t = t.with_tables(account_owner=spark.createDataFrame([(7, 2), (7, 2)], SCHEMAS["account_owner"]))
    assert [(r.user_first_name, r.new_balance) for r in reports.owner_balance_history(t).collect()] == [("Bo", m("2.00"))]


def test_largest_purchases_keep_ties_that_differ_only_in_their_transaction(spark):
    t = made_up_tables(
        spark, user_transaction=[(1, 1, "Food", None), (2, 1, "food ", None)], vendor=[(1, "V", None, None)],
        purchase=[(5, 1, 1, "X", m("9.00")), (5, 1, 2, "X", m("9.00")), (5, 1, 2, "X", m("9.00")), (6, 1, 1, "Y", m("1.00"))])
    assert [r.purchase_id for r in spending.largest_purchase_per_category(t).collect()] == [5, 5]


def test_streams_read_folders_of_part_files_in_any_time_zone(spark, out_dir):
    rows = [(i, i % 3, m(f"{i}.00"), d("2021-01-01"), ts(f"2021-01-0{2 + i % 3} 02:00:00")) for i in range(1, 10)]
    updates = spark.createDataFrame(rows, SCHEMAS["balance_update"])
    updates.repartition(3).write.parquet(f"{out_dir}/folder/balance_update.parquet")
    assert read_stream(spark, f"{out_dir}/folder", "balance_update").isStreaming
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got = feeds.daily_update_counts(spark, f"{out_dir}/folder", f"{out_dir}/{zone[:3]}").collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        found.append([(str(r.change_date), r.updates, r.accounts, r.late_updates) for r in got])
    assert found[0] == found[1] == [("2021-01-01", 9, 3, 6)]
