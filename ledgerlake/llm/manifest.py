"""Merkle manifest of a table: a digest for every row, for every group and for the whole, with inclusion proofs.

Rows are leaves of one tree for each group, in the order of their key; the groups' roots are the leaves of a last
tree. While a tree has several nodes, every ``FAN_OUT`` neighbours (the last ones may be fewer) become the digest
of their joined digests. A proof lists, from the leaf up, the digests to the left and right of its path.

Digests travel by time-forward processing. A node's message is its digest, addressed to its parent; a queue
ordered by label hands each parent all of its children's digests at once, level by level. Spark keeps the large
part of the queue outside memory: it deals the messages out by subtree, and writes those that leave a subtree to a
table for the next sweep. Then the sweeps run in reverse, and parents send their children what follows in their
proofs. A subtree has a fixed size, so no task holds a whole tree, and the sweeps grow with the logarithm of the
rows.

Null values are told from empty ones. A null group is a group of its own and comes first. Rows without a key come
first in their group; rows that share a key are ordered by their digest, so repeated rows get different places. An
empty table has no root and gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table
from ledgerlake.operators.ordering import dense_ids
from ledgerlake.session import stored

FAN_OUT = 8
#: Levels that one task goes through, so a subtree has up to 8^3 = 512 leaves.
LEVELS = 3
SUBTREE = FAN_OUT ** LEVELS
#: The digests beside a path at one level, in hexadecimal and joined.
STEP = "struct<left:string,right:string>"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and the value, or ``-`` if it is null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def sweep(first: int, digests: list[str], levels: int) -> Iterator[tuple[int, int, list[str]]]:
    """Send the digests of neighbouring nodes up ``levels`` levels; gives each parent's level, place and children.

    ``first`` is the place of the first node in its level. Labels are (level, place), so parents come in the order
    in which all of their children's digests are known.
    """
    queue = [((1, (first + i) // FAN_OUT), first + i, d) for i, d in enumerate(digests)] if levels else []
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        level, place = label
        yield level, place, children
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FAN_OUT), place, digest(children)))


def send_up(subtree: pa.Table) -> pa.Table:
    """The node that a subtree's digests meet in, ``LEVELS`` higher or at the top."""
    subtree = subtree.sort_by("place")
    tree, place, left = (subtree.column(c)[0].as_py() for c in ("tree", "place", "levels_left"))
    top, levels = subtree.column("digest")[0].as_py(), min(LEVELS, left)
    for *_, children in sweep(place, subtree.column("digest").to_pylist(), levels):
        top = digest(children)
    return pa.table({"tree": [tree], "place": [place // FAN_OUT ** levels], "digest": [top], "levels_left": [left - levels]},
                    schema=pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("digest", pa.string()),
                                      ("levels_left", pa.int32())]))


def send_down(subtree: pa.Table, above: pa.Table) -> pa.Table:
    """The subtree's nodes with their proofs: the steps inside it, then those of the node they meet in."""
    subtree = subtree.sort_by("place")
    first, levels = subtree.column("place")[0].as_py(), min(LEVELS, subtree.column("levels_left")[0].as_py())
    suffixes = {(levels, first // FAN_OUT ** levels): above.column("proof")[0].as_py()}
    for level, place, children in reversed([*sweep(first, subtree.column("digest").to_pylist(), levels)]):
        suffix = suffixes.pop((level, place))
        for i in range(len(children)):
            step = {"left": "".join(children[:i]), "right": "".join(children[i + 1:])}
            suffixes[level - 1, place * FAN_OUT + i] = [step, *suffix]
    proofs = [suffixes[0, first + i] for i in range(len(subtree))]
    kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return subtree.drop(["subtree"]).append_column("proof", pa.array(proofs, kind))


def levels_above(nodes: Column) -> Column:
    """How many levels lie above the leaves of a tree: the smallest power of ``FAN_OUT`` that holds them."""
    powers = F.array(*(F.lit(FAN_OUT ** n) for n in range(21)))
    return F.size(F.filter(powers, lambda power: power < nodes)).cast("int")


def by_subtree(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("subtree", F.floor(F.col("place") / SUBTREE))


def all_levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes that each sweep up starts from, and at last the roots: ``tree``, ``place``, ``digest``, ``levels_left``."""
    levels, left = [leaves], leaves.agg(F.max("levels_left")).first()[0]
    while left or len(levels) == 1:
        nodes = by_subtree(levels[-1].select("tree", "place", "digest", "levels_left"))
        up = nodes.groupBy("tree", "subtree").applyInArrow(send_up, nodes.drop("subtree").schema)
        levels.append(stored(up, "tree-nodes"))
        left = max(0, (left or 0) - LEVELS)
    return levels


def with_proofs(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The rows of the lowest level with their proofs; ``proofs`` has those of the roots, by ``tree``."""
    above = proofs.select("tree", F.lit(0).cast("long").alias("place"), "proof")
    for below in reversed(levels[:-1]):
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in below.schema)
        above = (by_subtree(below).groupBy("tree", "subtree")
                 .cogroup(above.select("tree", F.col("place").alias("subtree"), "proof").groupBy("tree", "subtree"))
                 .applyInArrow(send_down, f"{fields}, proof array<{STEP}>"))
    return above


def manifest(rows: DataFrame, group: str, key: str, digest: str, keep: list[str]) -> DataFrame:
    """``keep`` of each row, with ``leaf`` (its digest), ``subroot`` of its group, ``root``, and ``proof``.

    These take the place of kept columns of the same names.
    """
    keep = [c for c in keep if c not in ("leaf", "subroot", "root", "proof")]
    rows = stored(rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                              F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")), "leaves")
    first_nulls = [F.col(c).asc_nulls_first() for c in ("group", "key", "digest")]
    numbered = dense_ids(rows, first_nulls, "number")
    groups = stored(numbered.groupBy(F.col("group").alias("_group"))
                    .agg(F.min("number").alias("tree"), F.count("*").alias("nodes")), "trees")
    leaves = stored(numbered.join(groups, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "digest",
        levels_above(F.col("nodes")).alias("levels_left"), "row"), "tree-leaves")
    levels = all_levels(leaves)
    subroots = levels[-1].select("tree", F.col("digest").alias("subroot"))
    count = groups.count()
    top = all_levels(stored(dense_ids(subroots, ["tree"], "number").select(
        F.lit(0).cast("long").alias("tree"), (F.col("number") - 1).alias("place"), F.col("subroot").alias("digest"),
        levels_above(F.lit(count)).alias("levels_left"), F.col("tree").alias("of")), "subroots"))
    root = top[-1].first()
    no_steps = F.array().cast(f"array<{STEP}>").alias("proof")
    proofs = with_proofs(top, top[-1].select("tree", no_steps)).select(F.col("of").alias("tree"), "proof")
    levels[0] = leaves.join(subroots, "tree")
    return with_proofs(levels, proofs).select(
        *(F.col(f"row.`{c}`") for c in keep), F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root.digest).alias("root"), "proof")


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest of the documents by language, and whether each one's proof holds.

    A third of the documents are verified with their text in lower case, which the proof must reveal.
    """
    docs = read_table(spark, tables_dir, "documents")
    given = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select("doc_id", "lang", given(F.col("text")).alias("digest"),
                         F.when(altered, given(F.translate("text", UPPER, LOWER))).alias("altered"))
    made = manifest(leaves, "lang", "doc_id", "digest", ["doc_id", "altered"])
    beside = F.array_join(F.transform("proof", lambda step: F.concat(step.left, step.right)), "")
    return (made.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
                        folded(F.coalesce("altered", "leaf"), "proof").alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
