"""Equi-joins that stay balanced when a few keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT_PARTS, RIGHT_PARTS = "_left_parts", "_right_parts"


def hot_keys(counts: DataFrame, keys: Sequence[str], left_rows: str, right_rows: str, hot_pairs: int) -> DataFrame:
    """Keys whose join output exceeds ``hot_pairs`` rows, and into how many parts to cut each side.

    ``counts`` has one row per key with the rows of both sides. Parts hold about the square root of
    ``hot_pairs`` rows, so a part of the left side and one of the right give about ``hot_pairs`` pairs.
    """
    part_rows = F.lit(max(1.0, hot_pairs**0.5))
    left, right = F.col(left_rows), F.col(right_rows)
    return counts.where(left * right > F.lit(hot_pairs)).select(
        *keys, F.ceil(left / part_rows).cast("int").alias(LEFT_PARTS), F.ceil(right / part_rows).cast("int").alias(RIGHT_PARTS)
    )


def salted_equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot: DataFrame, spread: Sequence[str] = ()
) -> DataFrame:
    """Inner equi-join on ``keys`` that splits the keys in ``hot`` over many tasks.

    ``hot`` comes from :func:`hot_keys` and should be a stored table, so that Spark knows its size; if it
    is empty, this is a plain join. Otherwise both sides of a hot key are cut into parts by a hash of
    their rows, and every part of one side meets every part of the other in a task of its own. A task
    that is run again after an executor is lost finds the same parts.

    ``spread`` names columns that both sides have only to tell equal rows apart. They count for the
    parts and are not returned.
    """
    keys = list(keys)
    if hot.isEmpty():
        return left.drop(*spread).join(right.drop(*spread), keys)

    def cut(side: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*[F.col(c) for c in side.columns]), _parts(own)).cast("int")
        copies = F.explode(F.sequence(F.lit(0), _parts(other) - 1))
        columns = side.drop(*spread).columns
        return side.join(hot, keys, "left").select(*columns, part.alias(own), copies.alias(other))

    salts = [LEFT_PARTS, RIGHT_PARTS]
    joined = cut(left, LEFT_PARTS, RIGHT_PARTS).join(cut(right, RIGHT_PARTS, LEFT_PARTS), keys + salts)
    return joined.drop(*salts)


def _parts(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(1))
