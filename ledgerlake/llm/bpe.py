"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a piece of text, its BPE encoding ends in exactly one token. That token is the only one
that (a) ends the prefix, (b) survives merging on its own, and (c) forms a valid pair with the last token of
the prefix before it. Storing only this last token per prefix gives the encoding of every prefix at once:
appending bytes extends the table without touching what is there, and an edit recomputes entries from the
edit on, until they agree again with the old ones.

Tokens are never trained here; the ranks come from a file in tiktoken's format. A null or empty text has no
tokens. Text is encoded whole, and ids never depend on neighbouring rows.
"""

from __future__ import annotations

import base64
import hashlib
import os
import uuid
from array import array

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.texts import kept, read_table, scan_texts

#: Splits text before encoding: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words that a worker remembers, about. After half of them it starts anew, and keeps those used since then.
REMEMBERED = 300_000
#: Characters of the longest word that is remembered. Longer ones, as in scripts without spaces, hardly ever come again.
REMEMBERED_LENGTH = 24
#: Pairs of tokens whose validity a worker remembers.
REMEMBERED_PAIRS = 600_000
#: Stands before the first token.
START = -1
#: Parts pieces of text that are encoded together; bytes are held as characters below it.
BREAK = "\u0100"


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """Ranks with what prefix encoding needs: which tokens survive merging, and which pairs are valid."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.never = max(self.tokens) + 1
        self._edges: dict[int, tuple | None] = {}
        #: By left token and right token: whether both stay when their bytes are merged together.
        self.valid: dict[tuple[int, int], bool] = {}
        #: Finds all tokens that end at each position; bytes are held as characters of the same number.
        self.matches = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if self.edges(rank):
                self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()

    def merge(self, data: bytes, until: int = 1) -> list[bytes]:
        """BPE as defined: merge the adjacent pair of lowest rank, the leftmost first, down to ``until`` parts."""
        parts, rank_of = [data[i:i + 1] for i in range(len(data))], self.ranks.get
        while len(parts) > until:
            rank, i = min((rank_of(a + b, self.never), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == self.never:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edges(self, token: int) -> tuple[list, list] | None:
        """The parts that touch the token's left and right end while it is merged, each with the rank of the
        merge that ends it; None if merging the token's bytes doesn't give the token."""
        if token not in self._edges:
            data = self.tokens[token]
            if len(data) == 1:
                self._edges[token] = ([(data, self.never)],) * 2
            elif len(halves := self.merge(data, 2)) != 2:
                self._edges[token] = None
            else:
                left, right = (self.edges(self.ranks[half]) for half in halves)
                whole = (data, self.never)
                self._edges[token] = ([*left[0][:-1], (halves[0], token), whole],
                                      [*right[1][:-1], (halves[1], token), whole])
        return self._edges[token]

    def check(self, left: int, right: int) -> bool:
        """Whether no merge across the boundary comes before those that build the two tokens."""
        ends, starts = self.edges(left)[1], self.edges(right)[0]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = ends[i], starts[j]
            across = self.ranks.get(a + b, self.never)
            if across < a_ends and across <= b_ends and across < self.never:
                return False
            if a_ends == b_ends == self.never:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def is_valid(self, left: int, right: int) -> bool:
        if len(self.valid) > REMEMBERED_PAIRS:
            self.valid.clear()
        found = self.valid[left, right] = left == START or self.check(left, right)
        return found

    def fill(self, data: str, last: list, first: int, stop: int) -> None:
        """Set the missing entries of ``last``, the last token of each prefix, from ``first`` up to ``stop``."""
        valid, is_valid = self.valid.get, self.is_valid
        for at, (token, size) in self.matches.iter(data, max(0, first - self.longest), stop):
            if last[at + 1] is None:
                pair = last[at + 1 - size], token
                ok = valid(pair)
                if ok or ok is None and is_valid(*pair):
                    last[at + 1] = token


class PrefixTable:
    """The last token of every prefix of some bytes, kept up to date under appends and edits."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, "", [START]
        self.append(data)

    def _fill(self, first: int, stop: int) -> None:
        """Find the last token of each prefix that ends after ``first`` and not after ``stop``."""
        self.last += [None] * (stop - first)
        self.vocabulary.fill(self.data, self.last, first, stop)

    def append(self, more: bytes) -> None:
        first = len(self.data)
        self.data += more.decode("latin-1")
        self._fill(first, len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes start to stop; returns how many prefixes were encoded again.

        An entry depends on the bytes and entries of one longest token before it and on no others, so the old
        entries hold again once so many in a row have come out the same.
        """
        longest, old = self.vocabulary.longest, self.last[stop:]
        self.data = self.data[:start] + new.decode("latin-1") + self.data[stop:]
        del self.last[start + 1:]
        shift, end = start + len(new), start
        while end < len(self.data):
            first, end = end, min(len(self.data), max(end, shift) + longest)
            self._fill(first, end)
            if end - shift > longest and self.last[end - longest:] == old[end - shift - longest:end - shift + 1][1:]:
                self.last += old[end - shift + 1:]
                break
        return end - start

    def tokens(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes (all, if None)."""
        end, out = len(self.data) if end is None else end, []
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[self.last[end]])
        return out[::-1]


class Encoder:
    """Encodes whole texts to ids as little-endian 32-bit integers, and decodes them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.vocabulary = Vocabulary(ranks)
        self._split = regex.compile(SPLIT_PATTERN).findall
        # A space between white space and white space or the end belongs to a longer run.
        self._has_runs = regex.compile(r"\s (?!\S)").search
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _forgotten(self, words: set[str]) -> list[str]:
        """Those of the words whose ids aren't known; ids that were known longer ago are kept anew."""
        known, older, out = self._known, self._older.get, []
        for word in words.difference(known):
            if ids := older(word):
                known[word] = ids
            else:
                out.append(word)
        return out

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces, all in one table: after a break, which no token holds, prefixes start anew."""
        rank_of, known, whole = self.vocabulary.ranks.get, self._known, []
        for piece in pieces:
            data = piece.encode()
            if (rank := rank_of(data)) is None:
                whole.append((piece, data.decode("latin-1")))
            else:
                known[piece] = array("I", (rank,)).tobytes()
        data, last, end, sizes = BREAK.join([d for _, d in whole]), [START], 0, self.vocabulary.sizes
        for _, d in whole:
            last += [None] * len(d)
            last.append(START)
        self.vocabulary.fill(data, last, 0, len(data))
        for piece, d in whole:
            start, at, ids = end, end + len(d), []
            end = at + 1
            while at > start:
                ids.append(last[at])
                at -= sizes[last[at]]
            ids.reverse()
            known[piece] = array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text. A single space after a non-space always starts a new piece, so words repeat."""
        if not text:
            return b""
        if self._has_runs(text):
            words = self._split(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *(" " + w for w in rest)]
        if len(self._known) > REMEMBERED // 2:
            self._known, self._older = {}, self._known
        known, cuts = self._known, {}
        new = self._forgotten(set(words))
        for word in new:  # letters are one piece, with a space before them or not
            cuts[word] = (word,) if word.isascii() and word.removeprefix(" ").isalpha() else self._split(word)
        pieces = self._forgotten({piece for cut in cuts.values() for piece in cut})
        self._learn(pieces)
        for word, cut in cuts.items():
            if len(cut) != 1:  # none, if the text starts with a space
                known[word] = b"".join([known[piece] for piece in cut])
        ids = b"".join(map(known.__getitem__, words))
        for word in {*new, *pieces}:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, memoryview(ids).cast("I")))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], keep: list[str], fields: str, summarise,
                 text: str = "text") -> DataFrame:
    """``keep`` and the columns ``fields`` that ``summarise(ids, decoded)`` gives for each text.

    ``ranks`` is broadcast: a vocabulary has a fixed size.
    """
    shared, key = docs.sparkSession.sparkContext.broadcast(ranks), uuid.uuid4().hex

    def start():
        encoder = kept(key, lambda: Encoder(shared.value))

        def scan(texts):
            rows = []
            for raw in texts:
                ids = encoder.encode((raw or b"").decode("utf-8", "replace"))
                rows.append(summarise(ids, encoder.decode(ids)))
            return list(zip(*rows)) or [[] for _ in fields.split(",")]
        return scan

    return scan_texts(docs, text, keep, fields, start, key=key)


def _digests(ids: bytes, decoded: bytes) -> tuple:
    return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()


def _ids(ids: bytes, decoded: bytes) -> tuple:
    return np.frombuffer(ids, "<i4"), len(decoded)


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenise(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The documents with ``token_ids`` and ``decoded_bytes``, the length of what these decode to."""
    kept = docs.drop("token_ids", "decoded_bytes")
    return encode_texts(kept, read_ranks(vocabulary or vocabulary_path()), kept.columns,
                        "token_ids array<int>, decoded_bytes long", _ids)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the bytes that they decode to."""
    return encode_texts(read_table(spark, tables_dir, "documents"), read_ranks(vocabulary_path()), ["doc_id"],
                        "n_tokens long, ids_sha256 string, decoded_sha256 string", _digests)
