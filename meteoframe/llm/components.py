"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it is connected to.

    ``edges`` has two bigint columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Returns ``node`` and ``component``. An empty table gives an empty table.

    Each round hangs every node's larger neighbours on its smallest one, then does the same with
    the smaller ones, until nothing moves: the graph becomes one star per component in a number of
    rounds that grows with the logarithm of its size. Every round is written to the session's
    checkpoint folder, so a lost executor costs one round at most.
    """
    edges = _larger_first(edges).checkpoint()
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        large = (
            both.join(smallest, "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("root").alias("b"))
        )
        large = _larger_first(large)
        below = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = _larger_first(small.union(below)).checkpoint()
        previous, state = state, _fingerprint(edges)
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _larger_first(edges: DataFrame) -> DataFrame:
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return pairs.where(F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal when a round changed nothing."""
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    )
