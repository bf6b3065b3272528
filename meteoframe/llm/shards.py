"""Cut a corpus into contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Deal all documents, in order of ``doc_id``, into shards of nearly equal size in bytes.

    A document's size is its UTF-8 length plus one; a null text has length 0. Returns ``doc_id``,
    ``size``, ``text_crc32`` (of the UTF-8 bytes), ``shard`` (from 0) and ``slot``, its place within
    the shard, without gaps from 0. Rows with equal ids are ordered by checksum; rows without an id come first.

    The rows are range-partitioned once and written. Each partition's total then gives the
    bytes before it, a running sum inside the partition gives the rest, and a document goes to the
    shard in whose equal part of all bytes its middle lies. Shards differ by about one document.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", (F.length(text).cast("bigint") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    order = ["doc_id", "text_crc32", "size"]
    dealt = rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()

    parts = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # One row per partition, so a single task can sum them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        dealt.select("*", F.sum("size").over(inside).alias("bytes_so_far"), F.count("*").over(inside).alias("rows_so_far"))
        .join(parts, "part")
        .withColumn("middle", 2 * (F.col("bytes_before") + F.col("bytes_so_far")) - F.col("size"))
        .withColumn("shard", F.expr(f"int((middle * {shards}) div (2 * all_bytes))"))
        .withColumn("position", F.col("rows_before") + F.col("rows_so_far") - 1)
        .select("doc_id", "size", "text_crc32", "shard", "position")
        .checkpoint()
    )
    starts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
