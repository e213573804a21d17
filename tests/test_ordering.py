"""Skew-safe ordering operators agree with a plain window on random made-up rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import ordering
from ledgerlake.operators.graph import connected_components
from ledgerlake.operators.ordering import dense_ids, gapless_start, previous_value, rank_within, running_sum, top_k


def _random_rows(n, seed):
    rng = random.Random(seed)
    # Key 0 is hot (about a third of the rows), as in skewed production data; made up for the test.
    return [(i, 0 if rng.random() < 0.33 else rng.randint(1, 20), rng.randint(-50, 50), rng.choice(["a", "b", None]))
            for i in range(n)]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_random_rows(3000, 1), "id long, k long, v long, s string")
    results = []
    for parts in (1, 3, 17):
        ids = dense_ids(df.repartition(parts), ["k", "v", "id"], start=10, num_partitions=parts)
        results.append(sorted((r.id, r.seq_id) for r in ids.collect()))
    assert results[0] == results[1] == results[2]
    expected = sorted((r.id, r.rn + 10) for r in df.select(
        "id", F.row_number().over(Window.orderBy("k", "v", "id")).alias("rn")).collect())
    assert results[0] == expected


def test_columns_that_only_order_rows_are_not_stored_with_them(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "id long, s string")
    ids = dense_ids(df, ["id"], keep=["s"])
    assert ids.columns == ["s", "seq_id"]
    assert sorted(ids.collect()) == [("a", 1), ("b", 2), ("c", 3)]


def test_rank_within_matches_row_number(spark):
    df = spark.createDataFrame(_random_rows(2000, 2), "id long, k long, v long, s string")
    ranked = rank_within(df, ["k"], [F.col("v").desc(), F.col("id")], rank_col="r")
    plain = df.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(F.col("v").desc(), "id")))
    assert sorted(ranked.select("id", "r").collect()) == sorted(plain.select("id", "r").collect())


def test_previous_value_carries_across_buckets(spark):
    df = spark.createDataFrame(_random_rows(1500, 3), "id long, k long, v long, s string")
    seed = spark.createDataFrame([(k, 1000 + k) for k in range(0, 21)], "k long, v long")
    got = previous_value(df, ["k"], "id", ["v"], width=7, initial=seed)
    w = Window.partitionBy("k").orderBy("id")
    want = df.join(seed.withColumnRenamed("v", "v0"), "k").withColumn(
        "prev_v", F.coalesce(F.lag("v").over(w), F.when(F.row_number().over(w) == 1, F.col("v0"))))
    assert sorted(got.select("id", "prev_v").collect()) == sorted(want.select("id", "prev_v").collect())


def test_running_sum_matches_cumulative_sum(spark):
    df = spark.createDataFrame(_random_rows(1500, 4), "id long, k long, v long, s string")
    got = running_sum(df, ["k"], ["id"], "v", "run", bucket=[F.floor(F.col("id") / 50)])
    w = Window.partitionBy("k").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.select("id", "run").collect()) == sorted(want.select("id", "run").collect())


def test_top_k_keeps_k_per_group_in_order(spark):
    df = spark.createDataFrame(_random_rows(800, 5), "id long, k long, v long, s string")
    got = top_k(df, ["k"], [F.col("v").desc(), F.col("id")], 3, rank_col="r")
    rows = {}
    for r in df.collect():
        rows.setdefault(r.k, []).append((-r.v, r.id))
    want = sorted((k, i + 1, idv[1]) for k, vals in rows.items() for i, idv in enumerate(sorted(vals)[:3]))
    assert sorted((r.k, r.r, r.id) for r in got.collect()) == want


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for node, attr in pairs:
        find(node)
        by_attr.setdefault(attr, []).append(node)
    for nodes in by_attr.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), set()).add(node)
    return {n: min(g) for g in groups.values() if len(g) > 1 for n in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(6)
    # A long chain (diameter about 60) plus random sharing; made up for the test.
    pairs = [(i, f"c{i // 2}") if i % 2 == 0 else (i, f"c{(i - 1) // 2}") for i in range(60)]
    pairs += [(i, f"d{(i + 1) // 2}") for i in range(60)]
    pairs += [(rng.randint(100, 400), f"r{rng.randint(0, 80)}") for _ in range(300)]
    df = spark.createDataFrame(pairs, "node long, attr string")
    got = {r.node: r.component for r in connected_components(df, "node", "attr").collect()}
    assert got == _union_find(pairs)


def test_gapless_start_needs_every_value_once(spark):
    start = lambda *values: gapless_start(spark.createDataFrame([(v,) for v in values], "v long"), "v")
    assert start(7, 5, 6) == 5 and start(*range(-70, 200)) == -70
    assert [start(1, 1, 3), start(1, 2, 4), start(1, None, 2), start(None), start(), start(-(1 << 63), (1 << 63) - 1)] == [None] * 6


def test_only_busy_keys_have_their_largest_value_carried_from_window_to_window(spark, monkeypatch):
    # Made-up rows: key 0 has over half of them; some keys and values are missing, and keys from 80 are unknown.
    draw = random.Random(5)
    given = [(draw.choice([None, *range(90)]) if i % 2 else 0, i, draw.choice([None, draw.randint(0, 400)])) for i in range(400)]
    known = spark.createDataFrame([(k, k) for k in range(80)], "k long, most long")
    df = spark.createDataFrame(given, "k long, place long, v long")
    want, so_far = [], {k: k for k in range(80)}
    for k, place, v in given:
        want.append((place, k, so_far.get(k)))
        if k in so_far and v is not None:
            so_far[k] = max(so_far[k], v)
    for share in (0.0005, 0.4):
        monkeypatch.setattr(ordering, "BUSY_SHARE", share)
        got = ordering.largest_before(df, "k", ["place"], F.col("v"), "most", F.floor(F.col("place") / 50), known)
        assert sorted(((r.place, r.k, r.most) for r in got.collect()), key=lambda r: r[0]) == want
        carried = "IN (cast(0 as bigint))" in got._jdf.queryExecution().analyzed().toString()
        assert carried == (share > 0.1)  # of key 0 only
