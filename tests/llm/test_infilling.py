"""Rearranged texts against a plain cut of the same text, and back. All texts are made up."""

import hashlib
import random
import re

from ledgerlake.llm import infilling


def plainly(text, key):
    """What a text becomes, by slicing its list of units."""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
    n = len(units)
    a, b = sorted(x % (n + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", text or "", n, None, None
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 20
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return "spm" if spm else "psm", out, n, len(prefix), len(middle)


def test_texts_are_cut_and_restored_as_by_slicing(texts, monkeypatch):
    monkeypatch.setattr(infilling, "BLOCK_BYTES", 90)
    draw = random.Random(3)
    parts = ["word", " ", "é", "中文", "\n", "A1b", "<", "S>", "🙂", "́", "<P", "\r\n", "  "]
    rows = ["".join(draw.choices(parts, k=draw.randint(0, 20))) for _ in range(300)]
    rows += [None, "", "a <M> b", "same", "same", "long text " * 3000]
    made = infilling.fill_in_middle(texts(*rows), "doc_id", ["doc_id", "size"])
    got = {r.doc_id: r for r in infilling.restore(made, ["doc_id", "output", "form", "n", "prefix_chars", "middle_chars"]).collect()}
    assert len(got) == len(rows) and {r.form for r in got.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(rows):
        r = got[i]
        assert (r.form, r.output, r.n, r.prefix_chars, r.middle_chars) == plainly(text, i)
        assert r.restored == (text or "")


def test_rows_without_id_and_columns_of_the_same_name(spark):
    rows = [(None, "some text here", "x"), (None, "some text here", "y"), (5, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = infilling.fill_in_middle(docs, "doc_id", docs.columns).collect()
    assert sorted((r.form, r.output) for r in got) == sorted(plainly(t, k)[:2] for k, t, _ in rows)
    assert infilling.restore(infilling.fill_in_middle(docs.where("doc_id = 0"), "doc_id", ["doc_id"]), ["doc_id"]).count() == 0
