"""Deterministic, bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def bounded_sample(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows in all, dealt evenly over the values of ``group``; smaller groups stay whole.

    Rows are chosen by a hash of ``key``, so the same table gives the same sample. ``group`` must have few values.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(group).count().collect() if r[0] is not None}
    if not counts:
        return rows.where("false")
    share = size / len(counts)
    parts = F.create_map(*[x for value, n in counts.items() for x in (F.lit(value), F.lit(min(1.0, share / n)))])
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(group).isNotNull() & (draw < parts[F.col(group)]))
