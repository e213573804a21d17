"""Find short licence notices in texts, exactly and with a few edits.

Texts are lower-cased (A-Z) and reduced to words of digits, a-z and non-ASCII characters. A notice with an
error budget of k is split into k + 1 pieces: an occurrence with at most k edits leaves one piece intact, so
exact piece hits locate every candidate. Candidates that are not exact are verified by the ``regex``
library's bounded-error matching, which also gives their span. Edits are counted in UTF-8 bytes.

A null or empty text has no words and no finding. Equal texts give equal findings; rows are never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import WORD_BYTES, read_table, scan_texts

#: Notice phrases whose exact occurrences are counted, with their labels.
BASE_NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices; their findings only add labels.
MORE_NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "boost",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
#: One edit is allowed for so many characters of a notice's longer words.
CHARACTERS_PER_EDIT = 7


@dataclass
class Notice:
    """One phrase to look for: up to ``edits`` edits in it, none in its words of up to three letters."""

    phrase: bytes
    label: str
    base: bool
    edits: int

    def __post_init__(self):
        size, n = len(self.phrase), self.edits + 1
        cuts = [size * i // n for i in range(n + 1)]
        self.seeds = [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.padded = b" " + self.phrase + b" "
        words = self.phrase.split()
        short = [regex.escape(w, special_only=True) for w in words if len(w) <= 3]
        inner = b" (?:" + self.phrase + b"){e<=%d} " % self.edits
        must = b"".join(b"(?=.* " + w + b" )" for w in short)
        self.pattern = regex.compile(b"(?b)" + must + inner, regex.DOTALL)


def notices(characters_per_edit: int = CHARACTERS_PER_EDIT) -> list[Notice]:
    out = []
    for base, table in ((True, BASE_NOTICES), (False, MORE_NOTICES)):
        for phrase, label in table.items():
            long_words = sum(len(w) for w in phrase.split() if len(w) > 3)
            out.append(Notice(phrase.encode(), label, base, long_words // characters_per_edit))
    return out


def find_in_words(words: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, edits) of the notice in space-joined words that begin and end with a space."""
    starts = set()
    for offset, piece in notice.seeds:
        at = words.find(piece)
        while at >= 0:
            starts.add(at - offset)
            at = words.find(piece, at + 1)
    size, found = len(notice.phrase), []
    exact = sorted(s for s in starts if s > 0 and words.startswith(notice.padded, s - 1))
    found += [(s, s + size, 0) for s in exact]
    if notice.edits:
        taken = set(exact)
        past = 0
        for s in sorted(starts):
            if s < past or any(x in taken for x in range(s - size, s + size)):
                continue
            window = words[max(0, s - 1 - notice.edits):s + size + 1 + notice.edits]
            if m := notice.pattern.search(window):
                begin = max(0, s - 1 - notice.edits) + m.start() + 1
                past = begin + m.end() - m.start() - 2
                found.append((begin, past, sum(m.fuzzy_counts)))
    return sorted(found)


def find_notices(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep``, n_words, and ``found``: each notice's label, first word, word count, edits and similarity."""
    def start():
        wanted = notices()

        def scan(texts):
            n_words, found = [], []
            for raw in texts:
                parts = (raw or b"").translate(WORD_BYTES).split()
                words = b" " + b" ".join(parts) + b" "
                n_words.append(len(parts))
                found.append([
                    {"label": n.label, "base": n.base and not edits, "first_word": words.count(b" ", 0, a) - 1,
                     "n_words": words.count(b" ", a, b) + 1, "edits": edits,
                     "similarity": 1 - edits / len(n.phrase)}
                    for n in wanted for a, b, edits in find_in_words(words, n)])
            return [n_words, found]
        return scan

    return scan_texts(docs, text, keep, "n_words long, found array<struct<label:string,base:boolean,"
                      "first_word:long,n_words:long,edits:int,similarity:double>>", start)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its word count, exact places of the base notices, and the labels of all findings."""
    found = find_notices(read_table(spark, tables_dir, "documents"), ["doc_id"])
    base = F.filter("found", lambda x: x.base)
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(F.transform(x, lambda y: y.label))), ",")
    first = F.transform(base, lambda x: x.first_word)
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x.similarity)), F.lit(0.0)).alias("score"))
