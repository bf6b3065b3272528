"""Joins on the latest earlier row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, others: DataFrame, by: str, at: str, carry: Sequence[str], unit: str = "day") -> DataFrame:
    """Add to each row what the latest strictly earlier row of ``others`` with the same ``by`` says.

    ``at`` names the time column of both tables. ``carry`` names the columns of ``others`` to add, NULL if no row is earlier;
    of rows with the same time the largest values count. No row is lost or repeated. Rows without a key or a time match nothing.

    Both tables are cut into periods of one ``unit``, so a key with very many rows is spread over tasks. Rows are matched inside
    their period first. The last row of each period, one per key and period, is handed on to the periods after it.
    """
    period = F.date_trunc(unit, at)
    found = F.struct(F.col(at), *carry)
    known = others.filter(F.col(by).isNotNull() & F.col(at).isNotNull())
    latest = known.groupBy(by, at).agg(F.max(found).alias("_found")).withColumn("_period", period)
    events = rows.select(F.struct(*rows.columns).alias("_row"), by, F.col(at), F.lit(None).cast(latest.schema["_found"].dataType).alias("_found"), period.alias("_period"))
    both = events.unionByName(latest.select(F.lit(None).cast(events.schema["_row"].dataType).alias("_row"), by, at, "_found", "_period"))
    # By range, rows of the same time are left out, so only strictly earlier ones count.
    inside = Window.partitionBy(by, "_period").orderBy(F.unix_micros(F.col(at).cast("timestamp"))).rangeBetween(Window.unboundedPreceding, -1)
    matched = both.withColumn("_inside", F.last("_found", ignorenulls=True).over(inside)).filter("_row IS NOT NULL")

    ends = latest.groupBy(by, "_period").agg(F.max("_found").alias("_last"))
    marks = ends.unionByName(events.filter(F.col(by).isNotNull()).select(by, "_period").distinct().withColumn("_last", F.lit(None).cast(ends.schema["_last"].dataType)))
    periods = marks.groupBy(by, "_period").agg(F.max("_last").alias("_last"))
    before = Window.partitionBy(by).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    handed = periods.select(by, "_period", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    joined = matched.join(handed, [by, "_period"], "left")

    def said(name: str) -> Column:
        return F.coalesce("_inside", "_earlier")[name]

    return joined.select("_row.*", *[said(c).alias(c) for c in carry])
