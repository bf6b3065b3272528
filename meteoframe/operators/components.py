"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.sources.tables import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first``: every node that has a link, with the smallest node of its group.

    ``links`` has two columns ``a`` and ``b`` of one type; direction and repeats don't matter. In each round all larger
    neighbours of a node move to its smallest one, then all smaller ones do, until nothing changes. The number
    of rounds grows with the logarithm of a group's length. Each round is written, so it is never computed twice.
    """
    links = stored(_downward(links), "links")
    state = None
    while state != (state := _state(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = _downward(both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(_downward(smaller.unionByName(lowest.select("a", F.col("low").alias("b")))), "links")
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("first"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("first")).unionByName(tops).distinct()


def _downward(links: DataFrame) -> DataFrame:
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ordered.filter("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
