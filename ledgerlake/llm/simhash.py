"""SimHash near-duplicates: fingerprints within a few bits of each other, linked through anchor points.

The fingerprint's 64 bits are cut into parts; two fingerprints within the maximum distance differ by at most
``distance // parts`` bits (the slack) in one part. The anchors of a part are the words of the binary Golay
code: every value is within 3 bits of exactly one anchor, its home. Each fingerprint is copied to all anchors
within 3 bits plus the slack, so both fingerprints of any close pair meet at the home of either one, where
whole fingerprints are compared.

Equal fingerprints are one node from the start. Inside an anchor the links form a spanning forest, never all
pairs, and anchors with many fingerprints are cut into a grid of cells of bounded size.

Null and empty texts have no shingle and fingerprint zero, which is linked like any other. Rows are never
dropped: repeated rows come back repeated. The component of rows whose ids are all null is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, scan_texts
from ledgerlake.operators.graph import linked_components
from ledgerlake.session import stored

#: Words in a shingle, and the largest number of differing bits that links two fingerprints.
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
HASH_SEED = 42
PARTS = 3
#: Fingerprints of either side in one cell; an anchor with more is cut into several.
CELL_ROWS = 16_384
#: Generator polynomial of the binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY, GOLAY_BITS, GOLAY_RADIUS = 0b101011100011, 23, 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it; repeated shingles count again."""
    words = text.lower().split()  # bytes: lower-cases A-Z only, and splits at ASCII white space only
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, keep: list[str], text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``keep`` and ``fingerprint``, the 64 bits as a signed long."""
    def start():
        return lambda texts: [np.array([fingerprint(t or b"", shingle_words) for t in texts], "u8").view("i8")]

    return scan_texts(docs, text, keep, "fingerprint long", start)


def syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders of the values by the Golay polynomial; equal for values that differ by a code word."""
    rest = values.copy()
    for bit in range(GOLAY_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


def error_patterns(radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All patterns of up to ``radius`` bits by syndrome: the patterns, and where each syndrome's begin and end.

    The first pattern of a syndrome is the one of up to 3 bits that leads to the home.
    """
    found = np.array([sum(1 << b for b in bits) for n in range(radius + 1)
                      for bits in combinations(range(GOLAY_BITS), n)], np.int64)
    syndrome = syndromes(found)
    order = np.argsort(syndrome, kind="stable")
    bounds = np.searchsorted(syndrome[order], np.arange(2049))
    return found[order], bounds[:-1], bounds[1:]


def to_anchors(prints: DataFrame, max_distance: int = MAX_DISTANCE, parts: int = PARTS) -> DataFrame:
    """(fingerprint, anchor, home): each fingerprint at every anchor that a close one may have as its home."""
    cuts = [64 * i // parts for i in range(parts + 1)]
    if max(b - a for a, b in zip(cuts, cuts[1:])) > GOLAY_BITS:
        raise ValueError(f"a part may have {GOLAY_BITS} bits at most")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns, first, last = error_patterns(GOLAY_RADIUS + max_distance // parts)
        for batch in batches:
            signed = batch.column(0).to_numpy(zero_copy_only=False)
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                value = (signed.view("u8") >> np.uint64(a) & np.uint64((1 << b - a) - 1)).astype(np.int64)
                s = syndromes(value)
                n = last[s] - first[s]
                row = np.repeat(np.arange(len(value)), n)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                anchor = value[row] ^ patterns[first[s][row] + nth]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(signed[row]), pa.array(anchor | part << GOLAY_BITS), pa.array(nth == 0)],
                    names=["fingerprint", "anchor", "home"])

    return prints.select("fingerprint").mapInArrow(run, "fingerprint long, anchor long, home boolean")


def spanning_links(home: np.ndarray, others: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever is connected through close pairs of one of ``home`` and one of ``others``.

    Breadth first: what is reached leaves its side, so there are fewer links than fingerprints.
    """
    near = lambda value, side: np.bitwise_count(side ^ value) <= max_distance
    left, right = [], []
    while len(home):
        queue, home = [(home[0], True)], home[1:]
        while queue:
            value, is_home = queue.pop()
            side = others if is_home else home
            if (hit := near(value, side)).any():
                reached = side[hit]
                if is_home:
                    others = others[~hit]
                else:
                    home = home[~hit]
                left.append(np.full(len(reached), value))
                right.append(reached)
                queue += [(x, not is_home) for x in reached]
    join = lambda x: np.concatenate(x) if x else np.empty(0, "u8")
    return join(left), join(right)


def close_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(a, b): links between distinct fingerprints, enough to connect all that are within the distance."""
    placed = to_anchors(prints, max_distance)
    # One row for each anchor: the code has 4096 words, so this table has a fixed size.
    sizes = (placed.groupBy("anchor").agg(F.count(F.when(F.col("home"), 1)).alias("homes"), F.count("*").alias("all"))
             .select("anchor", *(F.ceil(F.col(c) / cell_rows).alias(c) for c in ("homes", "all"))))
    spread = lambda count: F.pmod(F.xxhash64("fingerprint"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    placed = placed.join(F.broadcast(sizes), "anchor").where("homes > 0")
    as_home = placed.where("home").select("anchor", spread("homes").alias("i"), every("all").alias("j"),
                                          "fingerprint", F.lit(True).alias("home"))
    as_other = placed.select("anchor", every("homes").alias("i"), spread("all").alias("j"),
                             "fingerprint", F.lit(False).alias("home"))

    def compare(cell: pa.Table) -> pa.Table:
        value = cell.column("fingerprint").to_numpy().view("u8")
        home = cell.column("home").to_numpy()
        a, b = spanning_links(np.sort(value[home]), np.sort(value[~home]), max_distance)
        differ = a != b
        return pa.table({"a": a[differ].view("i8"), "b": b[differ].view("i8")})

    return as_home.unionByName(as_other).groupBy("anchor", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str, keep: list[str] | None = None, text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``keep`` (by default the id), ``fingerprint`` as a long, and ``component_id``: the smallest id of all
    rows that are reachable through links."""
    keep = keep or [id_column]
    rows = stored(fingerprints(docs, keep, text, shingle_words), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "distinct-fingerprints")
    roots = linked_components(close_links(prints, max_distance), "a", "b")
    named = (prints.join(roots, prints.fingerprint == roots.node, "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = stored(named.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return rows.join(components, "fingerprint").select(*keep, "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its component of near-duplicates."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
