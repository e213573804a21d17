"""Documents with nearly the same word shingles: an exact Jaccard join by PartEnum signatures.

A document is the set of its shingles of ``WORDS`` words (all words, if it has fewer). Two sets match if their
intersection is at least ``PERCENT`` hundredths of their union, which bounds how many shingles only one of them has.

Sets are banded by size, so that matching sets are in the same band or in neighbouring ones. For each pair of
neighbouring bands the domain of shingles is cut into parts, and each part into smaller ones. Two matching sets
differ so little that in one part all differences lie in a few of the smaller ones: without these, the rest is equal.
A signature is such a rest, for each choice of what to leave out, so matching sets share a signature.

Sets that share signatures, directly or through others, are a family; most families are two or three near copies.
Sets are compared inside their family only: first by a bitmap of their shingles, which loses no match, then shingle by
shingle. The links found join what is connected and never list all pairs. A large family is dealt out: each share is
linked up by itself and with a few landmarks of the family, and only what is not in the family's largest group then
meets all the others.

Null and empty texts have no shingle and match nothing. Equal sets are one from the start, so repeated rows cost
nothing more and all come back. The component of rows whose ids are all null is null. Shingles and sets are known by
64-bit hashes.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, scan_texts
from ledgerlake.operators.graph import linked_components
from ledgerlake.session import stored

WORDS, PERCENT = 3, 90
#: A signature should cover so many shingles on average; of fewer, it would say too little.
COVERED = 9
#: Shingles of a family that one task compares; a larger family is dealt out.
SHARE = 1 << 20
#: About so many sets of a large family are in each of its shares.
LANDMARKS = 16
#: Up to so many sets (some 50 MB) go to the texts that hold them; of more, the texts are shuffled to them.
BROADCAST_SETS = 1_000_000
#: Bits of the bitmap that sets are first compared by.
BITMAP = 2048
#: Bytes of text that are hashed at a time; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20
#: An odd number and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    for shift in (32, 29, 32):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


CODES = mixed(np.arange(1, 257, dtype="u8"))


@cache
def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate((np.ones(1, "u8"), np.full(n, base, "u8"))))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, text by text and in order, and how many each text has."""
    data = np.frombuffer(b" ".join(texts).lower(), np.uint8)  # of bytes, this lower-cases A-Z only
    apart = np.concatenate(([True], (data == 32) | (data - np.uint8(9) < 5), [True]))
    edges = np.flatnonzero(apart[1:] != apart[:-1])
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(len(data), BLOCK_BYTES).bit_length()
    # A word's hash is the sum of its bytes' codes times powers of the base: the difference of two running sums.
    sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(CODES[data] * powers(BASE, size)[:len(data)])))
    word = mixed((sums[ends] - sums[starts]) * powers(INVERSE, size)[starts])
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
    count = np.bincount(text, minlength=len(texts))
    # Words after the end of a text count as zero, so a short text is one shingle of all its words.
    place = np.arange(len(word)) - (np.cumsum(count) - count)[text]
    hashes = np.zeros(len(word), "u8")
    for i in range(words):
        after = np.zeros(len(word), "u8")
        after[:len(word) - i] = word[i:] * (place + i < count[text])[:len(word) - i]
        hashes = mixed(hashes + after + np.uint64(1))
    full = (place == 0) | (place + words <= count[text])
    hashes, text = hashes[full], text[full]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(texts))


class Signatures:
    """PartEnum for sets that have at least ``percent`` hundredths of their union in common."""

    def __init__(self, percent: int):
        self.percent, self.first = percent, [1]

    def band(self, sizes: np.ndarray) -> np.ndarray:
        """The band of each size; the largest size of a band matches no smaller one than its first."""
        while self.first[-1] <= sizes.max(initial=0):
            self.first.append(self.first[-1] * 100 // self.percent + 1)
        return np.searchsorted(self.first, sizes, "right") - 1

    @cache
    def cut(self, band: int) -> tuple[int, int, list[tuple[int, ...]]] | None:
        """Parts, smaller parts in each, and the choices of these to keep, for sets of this band and the one below.

        Of all cuts that cover enough shingles the one with the fewest signatures; None if only equal sets match.
        """
        least, most = self.first[max(0, band - 1)], self.first[band] * 100 // self.percent
        differ = 2 * most * (100 - self.percent) // (100 + self.percent)
        if not differ:
            return None
        found = []
        for left_out in range(4):
            parts = differ // (left_out + 1) + 1
            for small in range(left_out + 1, left_out + 5):
                covered = least / parts * (small - left_out) / small
                found.append((-min(covered, COVERED), parts * comb(small, left_out), parts, small, left_out))
        _, _, parts, small, left_out = min(found)
        return parts, small, [*combinations(range(small), small - left_out)]

    def __call__(self, hashes: np.ndarray, counts: np.ndarray) -> list[list[np.ndarray]]:
        """The signatures of each set, in one or two arrays."""
        bands, out = self.band(counts), [[] for _ in counts]
        starts = np.concatenate(([0], np.cumsum(counts)))
        for band in np.unique([bands[counts > 0], bands[counts > 0] + 1]).tolist():
            if (cut := self.cut(band)) is None:
                continue
            parts, small, choices = cut
            sets = np.flatnonzero((counts > 0) & ((bands == band) | (bands == band - 1)))
            own = np.concatenate([hashes[starts[s]:starts[s + 1]] for s in sets])
            at = np.repeat(np.arange(len(sets)), counts[sets]) * (parts * small)
            sums = np.zeros(len(sets) * parts * small, "u8")
            np.add.at(sums, at + ((own >> np.uint64(20)) % np.uint64(parts * small)).astype(np.int64), mixed(own))
            sums = sums.reshape(len(sets), parts, small)
            kept = np.stack([sums[:, :, list(choice)].sum(axis=2, dtype="u8") for choice in choices], axis=2)
            label = np.arange(parts * len(choices), dtype="u8").reshape(parts, -1) + np.uint64(band << 40)
            for s, row in zip(sets.tolist(), mixed(kept + mixed(label)).reshape(len(sets), -1)):
                out[s].append(row)
        return out


def described(docs: DataFrame, keep: list[str], text: str, words: int, percent: int) -> DataFrame:
    """``keep``, ``n_shingles``, ``set`` (its hash, null if it is empty), ``signatures`` and ``met``.

    Of the sets in one group of texts that share a signature, the first gives it, and the others have met the first.
    So a signature is given once a group, however many sets have it.
    """
    def start():
        enumerate_parts = Signatures(percent)

        def scan(texts):
            sizes, sets, signatures = [], [], []
            for part in blocks([t or b"" for t in texts]):
                hashes, counts = shingle_sets(part, words)
                ends = np.cumsum(counts)
                sums = np.concatenate((np.zeros(1, "u8"), np.cumsum(mixed(hashes ^ np.uint64(BASE)))))
                sets.append(mixed(sums[ends] - sums[ends - counts] + counts.astype("u8")).view("i8"))
                signatures += [np.concatenate(x) if x else np.empty(0, "u8") for x in enumerate_parts(hashes, counts)]
                sizes += counts.tolist()
            sets, given = np.concatenate(sets), np.concatenate(signatures).view("i8")
            owner = np.repeat(np.arange(len(sets)), [len(x) for x in signatures])
            _, first, same = np.unique(given, return_index=True, return_inverse=True)
            new, before = first[same] == np.arange(len(given)), owner[first[same]]
            part = lambda values, owners: np.split(values, np.searchsorted(owners, np.arange(1, len(sets))))
            pairs = np.unique(np.stack((owner, before), 1)[sets[owner] != sets[before]], axis=0)
            return [sizes, [s if n else None for s, n in zip(sets.tolist(), sizes)], part(given[new], owner[new]),
                    part(sets[pairs[:, 1]], pairs[:, 0])]
        return scan

    return scan_texts(docs, text, keep, "n_shingles long, set long, signatures array<long>, met array<long>", start)


def blocks(texts: list[bytes]):
    first = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= BLOCK_BYTES or i == len(texts):
            yield texts[first:i]
            first, held = i, 0


def families(rows: DataFrame) -> DataFrame:
    """(set, family): sets that share signatures, directly or through others."""
    signatures = rows.select("set", F.explode("signatures").alias("signature"))
    # At most one row for each group of texts.
    first = F.min("set").over(Window.partitionBy("signature"))
    links = signatures.select("set", first.alias("first")).where("set != first")
    links = links.union(rows.select("set", F.explode("met"))).distinct()
    return linked_components(links, "set", "first").toDF("set", "family")


def members(docs: DataFrame, text: str, rows: DataFrame, family: DataFrame, words: int) -> DataFrame:
    """(family, set, shingles) of all sets that are in a family."""
    # The texts are found by their hashes, as ids may be missing or shared.
    wanted = stored(rows.join(family, "set").groupBy("set").agg(F.min("family").alias("family"), F.min("text_hash").alias("text_hash")),
                    "family-texts")
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_SETS else wanted
    texts = docs.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")).join(wanted, "text_hash")

    def start():
        def scan(texts):
            found = []
            for part in blocks(texts):
                hashes, counts = shingle_sets(part, words)
                found += np.split(hashes.view("i8"), np.cumsum(counts)[:-1])
            return [found]
        return scan

    first = texts.groupBy("family", "set").agg(F.min("text").alias("text"))
    return scan_texts(first, "text", ["family", "set"], "shingles array<long>", start)


def link_sets(sets: np.ndarray, shingles: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join whatever is connected through matches of a set with a true ``side`` and any other set.

    Breadth first: what is reached is not compared again, so there are fewer links than sets.
    """
    count = np.array([len(s) for s in shingles])
    row = np.repeat(np.arange(len(sets)), count)
    bits = np.zeros((len(sets), BITMAP), np.uint8)
    every = np.concatenate(shingles)
    np.bitwise_xor.at(bits, (row, (every.view("u8") % BITMAP).astype(np.int64)), 1)
    maps, starts = np.packbits(bits, axis=1).view("u8"), np.cumsum(count) - count
    rest, links = np.arange(len(sets)), []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            a = queue.pop()
            total = count[a] + count[rest]
            near = np.bitwise_count(maps[rest] ^ maps[a]).sum(axis=1) * (100 + percent) <= total * (100 - percent)
            if not side[a]:
                near &= side[rest]
            if not near.any():
                continue
            close, own = rest[near], shingles[a]
            held = np.concatenate([every[starts[b]:starts[b] + count[b]] for b in close])
            found = own[np.minimum(np.searchsorted(own.view("u8"), held.view("u8")), len(own) - 1)] == held
            common = np.add.reduceat(found, np.cumsum(count[close]) - count[close], dtype=np.int64)
            reached = close[100 * common >= percent * (total[near] - common)]
            links += [(int(sets[a]), int(sets[b])) for b in reached]
            queue += reached.tolist()
            rest = np.setdiff1d(rest, reached, assume_unique=True)
    return links


def links_inside(shares: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """(a, b) from the rows (set, shingles, side) of each share."""
    def compare(share: pa.Table) -> pa.Table:
        share = share.combine_chunks()
        lists = share.column("shingles").chunk(0)
        shingles = np.split(lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:-1] - lists.offsets[0].as_py())
        links = link_sets(share.column("set").to_numpy(), shingles, share.column("side").to_numpy(), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return shares.groupBy(*keys).applyInArrow(compare, "a long, b long")


def matching_links(sets: DataFrame, percent: int, share: int = SHARE) -> DataFrame:
    """(a, b): links that connect all matching sets; ``sets`` is stored."""
    sized = sets.groupBy("family").agg(F.sum(F.size("shingles")).alias("all"), F.count("*").alias("sets"))
    sized = stored(sized.where("sets > 1").select("family", "sets", F.ceil(F.col("all") / share).alias("shares")), "families")
    dealt = sets.join(sized, "family")
    drawn = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "set"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = F.when(drawn(1, "sets") < LANDMARKS, every("shares")).otherwise(F.array(drawn(2, "shares")))
    links = stored(links_inside(dealt.select("family", "set", "shingles", F.explode(own).alias("i"), F.lit(True).alias("side")),
                                ["family", "i"], percent), "set-links")
    large = dealt.where("shares > 1")
    if large.isEmpty():
        return links
    group = linked_components(links, "a", "b").toDF("set", "group")
    grouped = large.select("family", "set", F.size("shingles").alias("n")).join(group, "set", "left").withColumn(
        "group", F.coalesce("group", "set"))
    counted = grouped.groupBy("family", "group").agg(F.count("*").alias("n"))
    largest = counted.groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("largest"))
    apart = stored(grouped.join(largest, "family").where("group != largest").select("family", "set", "n"), "sets-apart")
    pieces = stored(apart.groupBy("family").agg(F.ceil(F.sum("n") / share).alias("pieces")), "families-apart")
    large = large.join(pieces, "family")
    side = (large.join(apart.select("set"), "set", "left_semi")
            .select("family", "set", "shingles", drawn(3, "pieces").alias("i"), F.explode(every("shares")).alias("j"), F.lit(True).alias("side")))
    others = large.select("family", "set", "shingles", F.explode(every("pieces")).alias("i"), drawn(2, "shares").alias("j"), F.lit(False).alias("side"))
    return links.union(links_inside(side.union(others), ["family", "i", "j"], percent))


def overlapping(docs: DataFrame, id_column: str, keep: list[str] | None = None, text: str = "text", words: int = WORDS,
                percent: int = PERCENT) -> DataFrame:
    """``keep`` (by default the id), ``n_shingles``, and ``component_id``: the smallest id that links lead to."""
    keep = [c for c in keep or [id_column] if c not in ("n_shingles", "component_id")]
    given = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row"), F.col(id_column).alias("id"), text,
                        F.xxhash64(text).alias("text_hash"))
    rows = stored(described(given, ["row", "id", "text_hash"], text, words, percent), "shingle-sets")
    family = stored(families(rows), "set-families")
    links = matching_links(stored(members(docs, text, rows, family, words), "family-sets"), percent)
    names = rows.where("set is not null").groupBy("set").agg(F.min("id").alias("first_id"))
    roots = linked_components(links, "a", "b").toDF("set", "root")
    named = stored(names.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set")), "named-sets")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "root").select("set", "component_id")
    return rows.join(components, "set", "left").select(
        *(F.col(f"row.`{c}`") for c in keep), "n_shingles",
        F.when(F.col("set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def document_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the number of its shingles, and its component of documents with nearly the same ones."""
    return overlapping(read_table(spark, tables_dir, "documents"), "doc_id")
