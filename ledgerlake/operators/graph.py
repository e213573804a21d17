"""Connected components of a bipartite membership graph, as iterated joins.

Nodes (such as users) are linked when they share an attribute (an email, a
phone number). Each round sends every node's label to its attributes (minimum
per attribute) and back to the nodes (minimum per node); labels stop changing
after a number of rounds bounded by the graph's diameter, and each component
ends up labelled with its smallest node id. Every round is two joins and two
aggregations, combined map-side, so an attribute shared by a third of all
nodes costs one partial aggregate per partition. Each round's labels are
checkpointed to cut the lineage, so a lost executor recomputes one round, not
the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_root


def connected_components(memberships: DataFrame, node: str, attribute: str,
                         max_rounds: int | None = None) -> DataFrame:
    """(node, component) for every node that shares an attribute with another node.

    ``memberships`` holds one row per (node, attribute); ``component`` is the
    smallest node id of the node's component. ``max_rounds`` only guards
    against a runaway loop: reaching it raises instead of returning a partial
    answer.
    """
    checkpoint_root(memberships.sparkSession)
    edges = memberships.select(F.col(node).alias("n"), F.col(attribute).alias("a")).distinct()
    shared = (edges.groupBy("a").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2).select("a"))
    edges = edges.join(shared, "a", "left_semi").checkpoint()
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"components did not converge in {max_rounds} rounds")
        per_attr = edges.join(labels, "n").groupBy("a").agg(F.min("label").alias("alabel"))
        proposed = edges.join(per_attr, "a").groupBy("n").agg(F.min("alabel").alias("proposed"))
        updated = (labels.join(proposed, "n", "left")
                   .select("n", F.least("label", F.coalesce("proposed", "label")).alias("label"),
                           (F.col("proposed") < F.col("label")).alias("_moved"))
                   .checkpoint())
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            break
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node that ``links`` names; ``component`` is its component's smallest node.

    Alternates two contractions until every node hangs from its smallest one: first each node's larger
    neighbours move to its smallest neighbour, then its smaller ones do. Paths shrink by a factor each time, so
    the rounds grow with the logarithm of a component's size, and no round makes more links than it found.
    Links of a node with itself name it but join nothing.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest(a, b).alias("n"), F.least(a, b).alias("m")).distinct().checkpoint()
    alone = links.where("n = m").select(F.col("n").alias("node"))
    links, before = links.where("n > m"), None
    while True:
        both = links.union(links.select("m", "n"))
        least = both.groupBy("n").agg(F.min("m").alias("low")).select("n", F.least("n", "low").alias("low"))
        links = both.join(least, "n").where("m > n").select(F.col("m").alias("n"), F.col("low").alias("m")).distinct()
        least = links.groupBy("n").agg(F.min("m").alias("low"))
        links = (links.join(least, "n").select(F.explode(F.array(
                    F.struct("n", F.col("low").alias("m")), F.struct(F.col("m").alias("n"), F.col("low").alias("m")))))
                 .select("col.*").where("n > m").distinct().checkpoint())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("n", "m").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = links.union(links.select("m", "m")).union(alone.select("node", "node")).toDF("node", "component")
    return nodes.groupBy("node").agg(F.min("component").alias("component"))
