"""Suggested names against a comparison with every stored name. All names are made up."""

import random

from helpers import made_up_tables
from ledgerlake.plans import names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_a_comparison_with_all_names(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("abé") for _ in range(draw.choice([1, 2, 3, 5, 9, 20])))
    stored = [word() for _ in range(120)] + ["Long name " * 30, "", "Anna", "ANNA ", "anne"]

    def wrong(name):
        for _ in range(draw.randint(0, 4)):
            at = draw.randint(0, len(name))
            name = name[:at] + draw.choice(["", "x", "b"]) + name[at + draw.randint(0, 1):]
        return name

    asked = [wrong(draw.choice(stored)) for _ in range(300)] + [None, "anny", "long name " * 29 + "lng nam"]
    t = made_up_tables(spark, vendor=[(i, n, None, None) for i, n in enumerate(stored)], bank=[(1, "anny", None)])
    got = {tuple(r)[1:] for r in names.suggest_names(spark.createDataFrame([("vendor", n) for n in asked], "kind string, name string"), t).collect()}
    key = lambda name: name.rstrip(" ").lower()
    counts = {}
    for name in map(key, stored):
        counts[name] = counts.get(name, 0) + 1
    want = set()
    for name in {key(n) for n in asked if n is not None} - counts.keys():
        near = {s: distance(name, s) for s in counts}
        low = min(near.values())
        want |= {(name, s, low, counts[s]) for s, d in near.items() if d == low <= 2}
    assert got == want and ("anny", "anna", 1, 2) in got and ("anny", "anne", 1, 1) in got
