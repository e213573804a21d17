"""Manifests against digests of nested lists, worked out in plain Python. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import manifest

H = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def plainly(leaves):
    """The root of a list of digests, and for each one the digests beside its path."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8:place // 8 * 8 + 8]
            proofs[i].append(("".join(run[:place % 8]), "".join(run[place % 8 + 1:])))
            at[i] = place // 8
        nodes = [H(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 1, "b": 64, "é": 65, "z": 700}, {f"g{i}": 1 for i in range(10)}])
def test_roots_and_proofs_equal_nested_digests(spark, sizes):
    rows = [(f"{g}-{i}", g, i, H(str(g), str(i)), "odd") for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "id string, kind string, nr long, d string, root string")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plainly([r[3] for r in rows if r[1] == g]) for g in groups}
    root, top = plainly([trees[g][0] for g in groups])
    made = manifest.manifest(table, "kind", "nr", "d", ["id", "kind", "nr", "root"])
    got = made.withColumn("folds", manifest.folded("leaf", "proof") == F.col("root")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = trees[r.kind][1][r.nr] + top[groups.index(r.kind)]
        assert [tuple(s) for s in r.proof] == want and r.root == root and r.subroot == trees[r.kind][0] and r.folds


def test_null_keys_repeated_rows_and_empty_tables(spark):
    rows = [(None, None, "x"), (None, None, "x"), (1, "a", "y"), (1, "a", "z")]
    table = spark.createDataFrame(rows, "nr long, kind string, d string")
    got = manifest.manifest(table, "kind", "nr", "d", ["nr"]).select(manifest.folded("leaf", "proof"), "root").distinct().collect()
    assert [tuple(r) for r in got] == [(H(H("x", "x"), H("y", "z")),) * 2]
    assert manifest.manifest(table.where("nr = 5"), "kind", "nr", "d", ["nr"]).count() == 0


def test_row_digests_tell_null_from_empty(spark):
    row = spark.createDataFrame([(12, None, "é", "")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == H("2:12", "-", "2:é", "0:")
