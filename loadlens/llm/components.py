"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.staging import Workspace


#: Up to so many edges, the smallest neighbour of every node (16 bytes each) is sent to all executors, so
#: that no task has to gather the edges of a hub. Beyond it, adaptive execution splits the hubs of a shuffled join.
BROADCAST_EDGES = 1_000_000


def _large_star(edges: DataFrame, few: bool) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.where("b > a").join(F.broadcast(least) if few else least, "a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    )


def _small_star(edges: DataFrame, few: bool) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(F.broadcast(least) if few else least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def components(work: Workspace, edges: DataFrame, name: str) -> DataFrame:
    """``node, component`` for every node with an edge; a component is named by its smallest node.

    ``edges`` has the columns ``a`` and ``b``; repeated edges and loops do no
    harm. Each round is written to the job's shared folder. Rounds grow with
    the logarithm of the longest path.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before, k = None, 0
    edges = work.save(edges, f"{name}-0")
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, k = state, k + 1
        few = state[0] <= BROADCAST_EDGES
        edges = work.save(_small_star(_large_star(edges, few), few), f"{name}-{k}")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
