"""Corpus operations against brute force, round trips and results worked out by hand. All texts are made up."""

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import archives, bpe, decontamination, language, licenses, lines, sharding, simhash, topk, toxicity
from ledgerlake.llm.texts import scan_texts

LINE = "one two three four five six seven eight nine ten eleven"


def test_licences_exact_edited_and_absent(texts):
    docs = texts("Under the MIT License. Not the limit license", "the gnu genral public license", None, "", "cc by cc by")
    got = {r.doc_id: r for r in licenses.find_notices(docs, ["doc_id"]).collect()}
    places = {i: [(f.label, f.base, f.first_word, f.edits) for f in r.found] for i, r in got.items()}
    assert places == {0: [("mit", True, 2, 0)], 1: [("gpl", False, 1, 1)], 2: [], 3: [],
                      4: [("cc-by", True, 0, 0), ("cc-by", True, 2, 0)]}
    assert [got[i].n_words for i in range(5)] == [8, 5, 0, 0, 4]


def test_tokens_equal_tiktoken_and_survive_edits():
    ranks, rng = bpe.read_ranks(bpe.vocabulary_path()), random.Random(1)
    reference = tiktoken.Encoding("reference", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = bpe.Encoder(ranks)
    parts = ["a", " ", "  ", "\n", "é", "the", "'s", " word", "12", "!", "\t", "中", "x" * 60, " " * 9]
    for _ in range(2000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        ids = encoder.encode(text)
        assert list(memoryview(ids).cast("I")) == reference.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()
    table = bpe.PrefixTable(encoder.vocabulary, b"hello thereabouts " * 20)
    for _ in range(100):
        at = rng.randrange(len(table.data))
        table.replace(at, min(len(table.data), at + rng.randrange(5)), rng.choice([b"", b"xy", b"the"]))
        assert table.last == bpe.PrefixTable(encoder.vocabulary, table.data.encode("latin-1")).last


def test_close_fingerprints_are_linked_as_by_brute_force(spark):
    rng = np.random.default_rng(3)
    values = [0, 1, 31]
    for x in rng.integers(0, 2 ** 63, 60).tolist():
        values += [x, *(x ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)) for _ in range(3))]
    values = np.unique(np.array(values, "u8"))
    label = np.arange(len(values))
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    for _ in values:
        label = np.where(close, label, len(values)).min(axis=1)
    prints = spark.createDataFrame([(int(x),) for x in values.view("i8")], "fingerprint long")
    links = simhash.close_links(prints, cell_rows=5)
    found = {r.node: r.component for r in simhash.linked_components(links, "a", "b").collect()}
    groups = {}
    for value, of in zip(values.view("i8").tolist(), label.tolist()):
        groups.setdefault(of, set()).add(value)
    for group in groups.values():
        assert len({found.get(x, x) for x in group}) == 1 and {found.get(x, x) for x in group} <= group


def test_near_duplicates_keep_every_row(texts):
    docs = texts(LINE, LINE.upper(), None, "", "quite another text with other words in it")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs.drop("fingerprint"), "doc_id").collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4}


def test_repeated_lines_equal_a_comparison_of_all_lines(texts, monkeypatch):
    monkeypatch.setattr(lines, "BROADCAST_LINES", 3)
    draw = random.Random(5)
    vocabulary = [f"w{i}é" for i in range(400)] + ["THE", "the", "of", "ß"]
    made = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 30))) for _ in range(60)]
    for line in made[:40]:  # near copies of each, and copies in another order
        for _ in range(draw.randint(1, 6)):
            words = line.split(" ")
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            made += [" ".join(words), "  ".join(sorted(words))]
    draw.shuffle(made)
    rows = ["\n".join(made[i:i + 7]) for i in range(0, len(made), 7)] + [None, "", "\n\n"]
    sets, gone = [], set()
    for doc, text in enumerate(rows):
        for number, line in enumerate((text or "").split("\n")):
            words = set(line.lower().split())
            if words:
                if any(len(words & s) >= 0.8 * len(words | s) for s in sets):
                    gone.add((doc, number))
                sets.append(words)
    found = lines.repeated_lines(texts(*rows), "doc_id", "text").collect()
    assert len(gone) > 50 and {tuple(r) for r in found} == gone


def test_repeated_lines_keep_clashing_columns_and_run_without_python(texts):
    docs = texts(LINE, f"{LINE}\nother words").withColumns({c: F.lit(7) for c in ("lines", "gone", "doc", "row", "lines_removed")})
    kept = lines.without_repeated_lines(docs, "doc_id", count=None)
    assert kept.columns == docs.columns
    assert [(r.text, r.lines, r.gone, r.doc, r.row, r.lines_removed) for r in kept.orderBy("doc_id").collect()] == [
        (LINE, 7, 7, 7, 7, 7), ("other words", 7, 7, 7, 7, 7)]
    assert {r.lines_removed for r in lines.without_repeated_lines(docs, "doc_id").collect()} == {0, 1}
    plan = lines.line_prefixes(docs.select("doc", "text"))._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan


def test_repeated_lines_go_and_first_ones_stay(texts):
    near = LINE.replace("eleven", "twelve")
    docs = texts(f"{LINE}\nYes.\nfresh words that nobody else has", None, f"Yes.\n{near}\nother words are here to stay now", "", LINE)
    got = {r.doc_id: (r.text, r.lines_removed) for r in lines.without_repeated_lines(docs, "doc_id").collect()}
    assert got == {0: (f"{LINE}\nYes.\nfresh words that nobody else has", 0), 1: (None, 0), 3: ("", 0), 4: ("", 1),
                   2: ("other words are here to stay now", 2)}


def test_texts_stay_in_place_if_few_lose_lines(texts, spark):
    docs = texts(LINE, f"{LINE}\nother words")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = lines.without_repeated_lines(docs, "doc_id")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert {r.text for r in kept.collect()} == {LINE, "other words"}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_short_lines_and_lines_without_spaces_are_compared(texts):
    chinese = "这是一行没有空格的文字"
    docs = texts(f"All rights reserved.\n\n{chinese}\r\n\r\n\t\none two three four", f"{chinese}\n\n\r\n\t\nAll rights",
                 "all rights  reserved.\none two three four five\none two three")
    got = {r.doc_id: r.text for r in lines.without_repeated_lines(docs, "doc_id").collect()}
    assert got == {0: f"All rights reserved.\n\n{chinese}\r\n\r\n\t\none two three four", 1: "\n\r\n\t\nAll rights", 2: "one two three"}


def test_lines_of_one_word_meet_in_no_window(texts, monkeypatch):
    plans, stored = [], lines.stored

    def noted(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(lines, "stored", noted)
    assert lines.repeated_lines(texts(LINE, LINE.replace("eleven", "twelve")), "doc_id", "text").count() == 1
    assert plans and not any("Window" in plan for plan in plans)


def test_benchmark_items_are_found_with_edits(texts, spark):
    item = "the quick brown fox jumps over the lazy dog while the cat sleeps in the warm sun"
    items = spark.createDataFrame([(1, item), (2, None), (3, "the")], "item_id long, text string")
    docs = texts(f"Before. {item.title()}! After", f"x {item.replace('jumps', 'jump')} y", item[:50], None, "")
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in decontamination.find_items(docs, items, ["doc_id"]).collect()}
    assert got == {0: [(1, 0), (3, 0)], 1: [(1, 1), (3, 0)], 2: [(3, 0)], 3: [], 4: []}


def test_items_without_their_beginning_are_found_at_the_start_of_a_text(texts, spark):
    item = "the quick brown fox jumps over the lazy dog while the cat sleeps in the warm sun"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = texts(item[1:], f"{item[4:]} and more", f"{item[5:]} and more")
    got = {r.doc_id: [(x.edits, x.end) for x in r.leaks] for r in decontamination.find_items(docs, items, ["doc_id"]).collect()}
    assert got == {0: [(1, len(item) - 1)], 1: [(4, len(item) - 4)], 2: []}


def test_short_items_are_found_as_whole_words(texts, spark):
    items = spark.createDataFrame([(1, "Who wrote the book?"), (2, "!"), (3, None)], "item_id long, text string")
    docs = texts("who wrote the book", "So: who wrote the bookshelf? Who wrote the book!", "who wrote the bok", "who wrote the books")
    got = {r.doc_id: [(x.item_id, x.edits, x.end) for x in r.leaks] for r in decontamination.find_items(docs, items, ["doc_id"]).collect()}
    assert got == {0: [(1, 0, 18)], 1: [(1, 0, 45)], 2: [], 3: []}


def test_items_with_room_for_one_edit_are_found_with_it(texts, spark):
    items = spark.createDataFrame([(1, "name the largest ocean"), (2, "name the deep sea")], "item_id long, text string")
    docs = texts("so: name the largst ocean", "name the lrgst ocean", "name the deep se", "Name the largest ocean!")
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in decontamination.find_items(docs, items, ["doc_id"]).collect()}
    assert got == {0: [(1, 1)], 1: [], 2: [], 3: [(1, 0)]}


def test_shards_hold_every_row_once_without_gaps(texts, out_dir):
    docs = texts(*(f"text {i % 50}" if i % 9 else None for i in range(300)))
    written = sharding.write_shards(docs, "doc_id", "text", f"{out_dir}/shards", shards=7, bucket_bytes=100)
    rows = sharding.with_slots(written, written.row.doc_id.alias("doc_id")).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    for shard in range(7):
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [s for s, _ in own] == list(range(len(own))) and [i for _, i in own] != sorted(i for _, i in own)
    more = {r.doc_id: r.s for r in docs.select("doc_id", sharding.shard_of("doc_id", 8).alias("s")).collect()}
    assert all(more[r.doc_id] in (r.shard, 7) for r in rows)


def test_archives_of_both_versions_become_warc(spark, out_dir):
    v1 = b"1 0 me\nURL IP-address Archive-date Content-type Archive-length\n"
    v2 = b"2 0 me\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    body = b"HTTP/1.0 200 OK\r\n\r\nhi \xff\r\n\r\nWARC/1.0\r\n"
    first = b"filedesc://a 0 2020 text/plain %d\n%b\nhttp://a/1 1.2.3.4 20200102030405 text/html %d\n%b\n" % (len(v1), v1, len(body), body)
    second = b"filedesc://b 0 2020 text/plain %d\n%b\nhttp://a/2 1.2.3.4 2021 text/html 200 - - 0 b %d\n%b\n" % (len(v2), v2, len(body), body)
    files = spark.createDataFrame([(first,), (second,), (None,), (b"",)], "content binary")
    records = archives.parse_archives(files)
    archives.write_warc(records, f"{out_dir}/warc", prefer=records.url)
    got = {r.url: r for r in archives.read_warc(spark, f"{out_dir}/warc").collect()}
    payload = body.partition(b"\r\n\r\n")[2]
    assert got["http://a/2"].record_type == "response" and got["http://a/1"].record_type == "revisit"
    assert got["http://a/1"].refers_to_url == "http://a/2" and got["http://a/1"].date == "2020-01-02T03:04:05Z"
    assert {(r.payload_bytes, r.payload_digest) for r in got.values()} == {(len(payload), archives.sha1(payload))}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.integers(-3, 4, 6).tolist()) for i in range(900)]
    rows = spark.createDataFrame(vectors, "id long, vector array<long>")
    got = [tuple(r) for r in topk.top_k(rows, rows.where("id % 100 = 0"), 5, query_block=4).orderBy("query_id", "rank").collect()]
    want = []
    for q, v in vectors[::100]:
        best = sorted((-int(np.dot(v, x)), i) for i, x in vectors if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_top_k_of_queries_that_are_no_rows(spark):
    rows = spark.createDataFrame([(i, [i % 7, 1]) for i in range(50)], "id long, vector array<long>")
    queries = spark.createDataFrame([(100 + i, [90, i]) for i in range(8)], "id long, vector array<long>")
    got = [tuple(r) for r in topk.top_k(rows, queries, 2).orderBy("query_id", "rank").collect()]
    assert got == [(100 + i, n + 1, x, 540 + i) for i in range(8) for n, x in enumerate((6, 13))]


def test_languages_are_told_apart(texts):
    rng = random.Random(2)
    words = {"aa": "the and with this that from".split(), "bb": "und der nicht mit eine auch".split()}
    make = lambda k: " ".join(rng.choice(words[k]) for _ in range(20))
    data = [(make(k).encode(), k) for _ in range(40) for k in words]
    net = language.train(*map(list, zip(*data)), rounds=60)
    long = " ".join(make("bb") for _ in range(300))
    got = [(r.lang_pred, r.score > 0.5) for r in language.identify(texts(make("aa"), long, None, "", "12 !"), net, ["doc_id"]).orderBy("doc_id").collect()]
    assert got == [("aa", True), ("bb", True), *[("und", False)] * 3]


def test_toxic_texts_score_higher(spark, texts):
    rng = random.Random(4)
    common = "you are here today with all the good people of this town".split()
    make = lambda bad: " ".join(rng.choice(common) for _ in range(25)) + (" awful monster you" if bad else "")
    rows = [(i, make(i % 3 == 0), int(i % 3 == 0)) for i in range(240)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scorer = toxicity.Scorer(known, "text", "toxic", "doc_id")
    got = [r.score for r in scorer.score(texts(make(True), make(False), None, ""), "text", "doc_id").orderBy("doc_id").collect()]
    assert got[0] > 0.7 and max(got[1:]) < 0.3
    none = toxicity.Scorer(known.where("toxic = 0"), "text", "toxic", "doc_id")
    assert [r.score for r in none.score(texts(None), "text", "doc_id").collect()] == [0.0]


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    other, third = "quite another text with other words in it", "nothing here is like any of the rest at all"
    rows = [(1, LINE), (1, LINE), (2, LINE), (2, other), (None, LINE), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.distinct_documents(spark, docs, "").collect()]
    assert sorted(got, key=str) == [(1, LINE), (2, other), (None, third)]


def test_texts_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


@pytest.mark.parametrize("scan", [
    lambda e, s: licenses.find_notices(e, ["doc_id"]), lambda e, s: simhash.near_duplicates(e.drop("fingerprint"), "doc_id"),
    lambda e, s: lines.without_repeated_lines(e, "doc_id"), lambda e, s: language.identify(e, None, ["doc_id"]),
    lambda e, s: bpe.tokenise(e), lambda e, s: decontamination.find_items(e, e, ["doc_id"], item_id="doc_id")])
def test_empty_tables_give_empty_results(texts, spark, scan):
    assert scan(texts("x").where("doc_id < 0"), spark).count() == 0


def test_a_text_that_is_kept_goes_to_the_worker_once(spark):
    docs = spark.createDataFrame([(1, "caf\u00e9"), (2, None), (3, "")], "doc_id long, text string")
    sizes = lambda: lambda texts: [[None if t is None else len(t) for t in texts]]
    found = scan_texts(docs, "text", ["doc_id", "text"], "size long", sizes)
    assert "cast(text" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(found.collect()) == [(1, "caf\u00e9", 5), (2, None, None), (3, "", 0)]


def test_an_encoder_remembers_a_limited_number_of_short_words(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 40)
    encoder = bpe.Encoder({bytes([b]): b for b in range(256)})
    for i in range(100):
        text = f"w{i} v{i} {'long' * 20}{i}"  # made-up words
        assert encoder.decode(encoder.encode(text)) == text.encode()
        assert encoder.encode(text) == encoder.encode(text)
    words = {**encoder._known, **encoder._older}
    assert len(words) <= 50 and max(map(len, words)) <= bpe.REMEMBERED_LENGTH
