"""Exact top-k search by integer inner product, with ball trees and branch and bound.

Each task builds ball trees over its own rows. A ball of centre c and radius r bounds every inner product
with a query q by q.c + |q| r. Nodes whose bound is below the query's current k-th best score are cut; the
remaining leaves are visited in the order of their bounds, and the k-th score is shared by all trees of a
task. If the queries are rows too, it starts from the k-th best score among them, so tasks prune from their first leaf.

Queries are handled in blocks of bounded size, each broadcast to all rows. Vectors that are null or hold null
or non-finite components, and rows without an id, take no part; shorter vectors count as padded with zeros.
Rows with the query's own id are no candidates. Ties go to the smaller id. Scores are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import read_table, row_blocks
from ledgerlake.session import fresh_dir

SCALE = 1024
QUERY_BLOCK = 4096
TREE_ROWS, LEAF_ROWS = 32_768, 256


def whole_vectors(df: DataFrame, id_column: str, vector: str, scale: int = SCALE) -> DataFrame:
    """(id, vector): components turned into floor(scale * x), for rows that can take part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (df.where(F.col(id_column).isNotNull() & usable)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def matrix(vectors: list, width: int = 0) -> np.ndarray:
    """Rows of equal width, padded with zeros."""
    width = max([width, *map(len, vectors)])
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


class BallTree:
    """A balanced tree; level i has 2**i balls over equal shares of the rows."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
        order, cuts, self.levels = np.arange(len(ids)), [0, len(ids)], []
        for level in range(depth + 1):
            centres, radii, finer = [], [], [0]
            for a, b in zip(cuts, cuts[1:]):
                part = rows[order[a:b]]
                centre = part.mean(axis=0)
                away = np.linalg.norm(part - centre, axis=1)
                centres.append(centre)
                radii.append(away.max())
                middle = (a + b) // 2
                if level < depth:
                    pole = part[away.argmax()]
                    axis = part[np.linalg.norm(part - pole, axis=1).argmax()] - pole
                    order[a:b] = order[a:b][np.argpartition(part @ axis, middle - a)]
                finer += [middle, b]
            self.levels.append((np.array(centres), np.array(radii)))
            self.leaves, cuts = list(zip(cuts, cuts[1:])), finer
        self.ids, self.rows = ids[order], rows[order]


class Best:
    """The best k candidates of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray):
        self.ids, self.queries, self.k, self.kth = ids, queries, k, least.copy()
        self.norms = np.linalg.norm(queries, axis=1)
        self.found = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.float64))  # query, id, score

    def add(self, new: list[tuple]) -> None:
        query, ids, score = (np.concatenate(x) for x in zip(self.found, *new))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first
        last = rank == self.k - 1
        self.kth[query[last]] = np.maximum(self.kth[query[last]], score[last])
        keep = rank < self.k
        self.found = query[keep], ids[keep], score[keep]

    def search(self, tree: BallTree) -> None:
        bound = np.full((len(self.ids), 1), np.inf)
        for level, (centres, radii) in enumerate(tree.levels):
            own = self.queries @ centres.T + self.norms[:, None] * radii
            bound = np.minimum(np.repeat(bound, 2, axis=1) if level else bound, own * (1 + 1e-12) + 0.5)
            bound[bound < self.kth[:, None]] = -np.inf
        order = np.argsort(-bound, axis=1)
        everyone = np.arange(len(self.ids))
        for nth in range(order.shape[1]):
            leaf = order[:, nth]
            top = bound[everyone, leaf]
            active = (top >= self.kth) & (top > -np.inf)
            if not active.any():
                break
            new = []
            for x in np.unique(leaf[active]):
                a, b = tree.leaves[x]
                who = np.flatnonzero(active & (leaf == x))
                score = self.queries[who] @ tree.rows[a:b].T
                q, c = np.nonzero((score >= self.kth[who, None]) & (tree.ids[a:b] != self.ids[who, None]))
                new.append((who[q], tree.ids[a:b][c], score[q, c]))
            self.add(new)


def top_k(rows: DataFrame, queries: DataFrame, k: int, query_block: int = QUERY_BLOCK,
          queries_are_rows: bool = False) -> DataFrame:
    """(query_id, rank, id, score) of the k best rows for each query; both tables are (id, vector).

    ``queries_are_rows`` promises that ``rows`` holds every query, which only makes the search faster.
    """
    spark = rows.sparkSession
    path, schema = fresh_dir(spark, "top-k"), "query_id long, id long, score long"
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    for n, block in enumerate(row_blocks(queries, query_block)):
        ids, vectors = np.array([r.id for r in block]), matrix([r.vector for r in block])
        least = np.full(len(ids), -np.inf)
        if queries_are_rows and len(ids) > k:
            # The k-th best of any candidates is a lower bound for the k-th best of all.
            among = vectors @ vectors.T
            np.fill_diagonal(among, -np.inf)
            least = -np.partition(-among, k - 1, axis=1)[:, k - 1]
        shared = spark.sparkContext.broadcast((ids, vectors, least))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, vectors, least = shared.value
            best, held = None, []

            def look() -> None:
                nonlocal best
                own = matrix([v for _, part in held for v in part.to_pylist()], vectors.shape[1])
                if best is None or own.shape[1] > best.queries.shape[1]:
                    found = best and (best.found, best.kth)
                    best = Best(ids, matrix(list(vectors), own.shape[1]), k, least)
                    if found:
                        best.found, best.kth = found
                elif own.shape[1] < best.queries.shape[1]:
                    own = matrix(list(own), best.queries.shape[1])
                best.search(BallTree(np.concatenate([x for x, _ in held]), own))
                held.clear()

            for batch in batches:
                for start in range(0, batch.num_rows, TREE_ROWS):
                    part = batch.slice(start, TREE_ROWS)
                    held.append((part.column("id").to_numpy(), part.column("vector")))
                    if sum(len(x) for x, _ in held) >= TREE_ROWS:
                        look()
            if held:
                look()
            if best is not None:
                query, found, score = best.found
                yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score.astype("i8"))],
                                                 names=["query_id", "id", "score"])

        rows.mapInArrow(search, schema).write.parquet(f"{path}/block={n}")
        shared.destroy()
    if len(queries.take(1)) == 0:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (spark.read.schema(schema).parquet(f"{path}/block=*").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "id", "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    rows = whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return top_k(rows, rows.where(F.col("id") % 100 == 0), 10, queries_are_rows=True).withColumnRenamed("id", "vec_id")
