"""Overlapping documents against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
import pytest

from ledgerlake.llm import overlap


def plainly(rows, words, percent):
    """By document, the size of its set and the smallest number reachable through links."""
    sets = []
    for text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label, moved = list(range(len(rows))), True
    near = [[j for j, t in enumerate(sets) if s and t and 100 * len(s & t) >= percent * len(s | t)] for s in sets]
    while moved:
        moved = False
        for i, partners in enumerate(near):
            low = min([label[i], *(label[j] for j in partners)])
            moved, label[i] = moved or low < label[i], low
    return [(len(s), c) for s, c in zip(sets, label)]


def made_up(draw, count, longest):
    rows = []
    for _ in range(count):
        words = [f"w{draw.randrange(3000)}é" for _ in range(draw.choice([2, 9, 12, 25, 60, longest]))]
        rows.append(" ".join(words))
        for _ in range(draw.randint(0, 6)):  # copies with more and more edits, so that links form chains
            at = draw.randrange(len(words) + 1)
            words[at:at + draw.randint(0, 2)] = [draw.choice(["THE", "new", "word"])] * draw.randint(0, 2)
            rows.append(" \n".join(words).upper() if draw.random() < 0.2 else " ".join(words))
    draw.shuffle(rows)
    return rows + [None, "", " \t", rows[0], "a", "A", "a b", "b a", "a  B\n"]


@pytest.mark.parametrize("words, percent, share", [(3, 90, 1 << 20), (5, 80, 1 << 20), (3, 90, 300)])
def test_components_equal_a_comparison_of_all_pairs(texts, monkeypatch, words, percent, share):
    monkeypatch.setattr(overlap.matching_links, "__defaults__", (share,))
    monkeypatch.setattr(overlap, "LANDMARKS", 1)
    rows = made_up(random.Random(percent + share), 60, 300)
    want = plainly(rows, words, percent)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.overlapping(texts(*rows), "doc_id", words=words, percent=percent).collect()}
    assert len({c for _, c in want}) < len(rows) - 40
    assert [got[i] for i in range(len(rows))] == want


def test_matching_sets_share_a_signature():
    rng, enumerate_parts = np.random.default_rng(1), overlap.Signatures(90)
    for size in [*range(9, 60), 100, 333, 1000]:
        whole = np.unique(rng.integers(0, 2 ** 63, size).astype("u8"))
        for _ in range(8):
            other, gone = whole, 0
            while True:
                less = np.delete(other, rng.integers(len(other)))
                changed = np.unique(np.append(less, rng.integers(0, 2 ** 63, 1).astype("u8"))) if rng.random() < 0.7 else less
                common = len(np.intersect1d(whole, changed))
                if 100 * common < 90 * (len(whole) + len(changed) - common):
                    break
                other, gone = changed, gone + 1
            if gone:
                a, b = enumerate_parts(np.concatenate((whole, other)), np.array([len(whole), len(other)]))
                assert set(np.concatenate(a).tolist()) & set(np.concatenate(b).tolist())


def test_rows_without_id_and_empty_tables(spark):
    rows = [(None, "some words that are here", 1), (None, "some words that are here", 2), (7, "Some words that are here", 3), (None, "other", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = overlap.overlapping(docs, "doc_id", docs.columns).collect()
    assert sorted((r.text, r.n_shingles, r.component_id) for r in got) == [
        ("Some words that are here", 3, 7), ("other", 1, None), ("some words that are here", 3, 7), ("some words that are here", 3, 7)]
    assert overlap.overlapping(docs.where("doc_id = 0"), "doc_id").count() == 0
