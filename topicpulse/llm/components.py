"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicpulse.llm.frames import saved


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``larger_only``, each node moves only its larger neighbours; otherwise it
    moves its smaller neighbours and itself. Only the smallest neighbour is
    aggregated per node, so a node with very many neighbours needs no list.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.where("b < a")
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("node", "least"))
    moved = both.where("b > a") if larger_only else both
    out = moved.join(least, moved.a == least.node).select(F.col("b").alias("x"), "least")
    if not larger_only:
        out = out.union(least.select(F.col("node").alias("x"), "least"))
    return out.where("x != least").select(F.col("x").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(edges: DataFrame, rounds: int = 50) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (columns ``a``, ``b``); a component is its smallest node.

    Alternates two star steps until every node hangs directly under the smallest
    node of its component. The number of steps grows with the logarithm of the
    longest path. Edges from a node to itself and NULL ends are ignored.
    """
    now = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    for _ in range(rounds):
        now = saved(_stars(_stars(now, larger_only=True), larger_only=False), "links")
        seen = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if seen == state:
            roots = now.select(F.col("b").alias("node")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component")))
        state = seen
    raise RuntimeError(f"components did not settle in {rounds} steps")
