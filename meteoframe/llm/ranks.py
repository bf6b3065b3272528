"""Places of rows within their group, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.sources.tables import stored


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, a row's place from 0 in its group by ``order``, and ``size``, the group's row count.

    ``group`` must not be null. The rows are range-partitioned by group and order, so a group that
    holds most of the table is spread over many tasks; counts per partition give the places before each.
    """
    keys = [group, *order]
    dealt = stored(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_id")),
        "ranks",
    )
    pieces = dealt.groupBy(group, "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(
        group, "_part", "_first",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(whole).alias("size"),
    )
    placed = dealt.join(pieces, [group, "_part"])
    return placed.select(*rows.columns, (F.col("_id") - F.col("_first") + F.col("_before")).alias("rank"), "size")
