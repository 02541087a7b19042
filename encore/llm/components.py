"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def _linked_to_least(edges: DataFrame, towards_smaller: bool) -> DataFrame:
    """Replace each node's edges to larger (or smaller) nodes by edges to its least neighbour."""
    if towards_smaller:  # each edge is stored once, as (larger, smaller)
        both = edges
    else:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.withColumn("least", F.least("a", "least"))
    moved = both.join(least, "a")
    if towards_smaller:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the least node it can reach.

    Returns ``node, component``.  Large-star and small-star steps alternate
    until nothing changes; each joins a node's edges with one row per node, so
    a node with very many neighbours is never gathered in one place, and the
    number of edges never grows.  Self-links are ignored.
    """
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now, before = cut_lineage(now), None
    while True:
        now = cut_lineage(_linked_to_least(_linked_to_least(now, False), True))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
