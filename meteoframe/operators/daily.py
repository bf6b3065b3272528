"""Statistics over the typed days (see :mod:`meteoframe.sources.daily_text`).

Ties among equally hot days are broken by an explicit order, by default
``(year, doy, source_file, line_no)``, so results never depend on how Spark
partitioned the input.  Whole-table results come from one aggregation with a
map-side partial step, so a single pass over the days computes all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.temperature import is_rainy
from meteoframe.sources.tables import stored

DAY_ORDER = ("year", "doy", "source_file", "line_no")
DAY_COLUMNS = (
    "source_file",
    "line_no",
    "day",
    "doy",
    "month",
    "site",
    "year",
    "precip",
    "snow",
    "tave",
    "tmax",
    "tmin",
)


def project_measures(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select measures, widened to double."""
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols])


def max_temperature(days: DataFrame, measure: str = "tmax") -> DataFrame:
    """One row: ``max_<measure>``, NULL when there are no days."""
    return days.agg(F.max(measure).alias(f"max_{measure}"))


def hottest_days(days: DataFrame, measure: str = "tmax") -> DataFrame:
    """Every day whose ``measure`` equals the overall maximum, without deduplication.

    The maximum is an uncorrelated scalar subquery: Spark computes it once and
    filters the days against the constant, with no join and no driver round trip.
    """
    top = days.agg(F.max(measure)).scalar()
    return days.filter(F.col(measure) == top).select("site", "year", "doy", measure)


def hottest_days_by_site(days: DataFrame, measure: str = "tmax") -> DataFrame:
    """Every day whose ``measure`` equals its own site's maximum.

    The per-site maxima are stored first, so Spark knows their size: it broadcasts them when they are
    small, and the days are then filtered without a shuffle.
    """
    tops = stored(days.groupBy("site").agg(F.max(measure).alias("_top")), "site-maxima")
    return (
        days.join(tops, "site")
        .filter(F.col(measure) == F.col("_top"))
        .select("site", "year", "doy", measure)
    )


def _extreme_struct(measure: str, order: Sequence[str], first: bool, carry: Sequence[str]) -> Column:
    """min/max over a struct that sorts by the measure, then by ``order``.

    For the earliest hottest row the measure is negated and the minimum taken;
    for the latest the maximum is taken directly.
    """
    lead = (-F.col(measure)) if first else F.col(measure)
    fields = [lead.alias("_k")] + [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(c) for c in carry]
    s = F.struct(*fields)
    valid = F.when(F.col(measure).isNotNull() & ~F.isnan(F.col(measure)), s)
    return F.min(valid) if first else F.max(valid)


def hottest_day(days: DataFrame, first: bool = True, measure: str = "tmax", order: Sequence[str] = DAY_ORDER) -> DataFrame:
    """The whole record at the maximum ``measure``; ties go to the first (or last) by ``order``.

    One aggregation over a struct, so a single pass finds the row.  No row when
    there are no days.
    """
    cols = list(days.columns)
    best = days.agg(_extreme_struct(measure, order, first, cols).alias("_best"))
    return best.filter(F.col("_best").isNotNull()).select(*[F.col("_best").getField(c).alias(c) for c in cols])


def hottest_day_first(days: DataFrame, measure: str = "tmax", order: Sequence[str] = DAY_ORDER) -> DataFrame:
    return hottest_day(days, True, measure, order)


def hottest_day_last(days: DataFrame, measure: str = "tmax", order: Sequence[str] = DAY_ORDER) -> DataFrame:
    return hottest_day(days, False, measure, order)


def rainy_days(days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Days with ``precip >= threshold``; NULL and NaN precipitation are never rainy."""
    return days.filter(is_rainy("precip", threshold))


def rainy_day_highs(days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """The ``tmax`` of each rainy day."""
    return rainy_days(days, threshold).select("tmax")


def _share_columns(threshold: float) -> list[Column]:
    rainy = is_rainy("precip", threshold)
    n_rainy = F.count_if(rainy)
    total = F.count(F.lit(1))
    return [
        n_rainy.alias("rainy_days"),
        total.alias("total_days"),
        F.try_divide(n_rainy * F.lit(100.0), total).cast("double").alias("rainy_pct"),
    ]


def rainy_day_share(days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """One row: rainy days, all days and the rainy percentage (NULL with no days)."""
    return days.agg(*_share_columns(threshold))


def rainy_high_totals(days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """One row: sum (0.0 if none) and count of the rainy-day highs, found together."""
    rainy = is_rainy("precip", threshold)
    return days.agg(
        F.coalesce(F.sum(F.when(rainy, F.col("tmax"))), F.lit(0.0)).alias("tmax_sum"),
        F.count_if(rainy).alias("rainy_days"),
    )


def rainy_high_mean(days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """One row: mean rainy-day high, NULL when no day is rainy."""
    return days.agg(F.avg(F.when(is_rainy("precip", threshold), F.col("tmax"))).alias("tmax_mean"))


def _spread_columns(measures: Sequence[str]) -> list[Column]:
    return [F.stddev_pop(m).alias(f"{m}_stddev") for m in measures]


def temperature_spread(days: DataFrame, measures: Sequence[str] = ("tmax", "tmin", "tave")) -> DataFrame:
    """One row of population standard deviations (dividing by N) over all days."""
    return days.agg(*_spread_columns(measures))


def temperature_spread_by_site(days: DataFrame, measures: Sequence[str] = ("tmax", "tmin", "tave")) -> DataFrame:
    return days.groupBy("site").agg(*_spread_columns(measures))


def monthly_mean_high(days: DataFrame) -> DataFrame:
    """``month, mean_tmax`` with all years and sites pooled."""
    return days.groupBy("month").agg(F.avg("tmax").alias("mean_tmax"))


def monthly_mean_low(days: DataFrame) -> DataFrame:
    """``month, mean_tmin`` with all years and sites pooled."""
    return days.groupBy("month").agg(F.avg("tmin").alias("mean_tmin"))


def monthly_means(days: DataFrame) -> DataFrame:
    """``month, mean_tmax, mean_tmin`` from one aggregation."""
    return days.groupBy("month").agg(F.avg("tmax").alias("mean_tmax"), F.avg("tmin").alias("mean_tmin"))


def sort_by_month(monthly: DataFrame) -> DataFrame:
    """Monthly rows in ascending month order."""
    return monthly.orderBy(F.col("month").asc_nulls_first())


def monthly_means_by_site(days: DataFrame) -> DataFrame:
    return days.groupBy("site", "month").agg(
        F.avg("tmax").alias("mean_tmax"),
        F.avg("tmin").alias("mean_tmin"),
        F.count(F.lit(1)).alias("days"),
    )


def _yearly(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        days.groupBy(*keys)
        .agg(F.sum("tmax").alias("tmax_sum"), F.count(F.lit(1)).alias("day_count"))
        .withColumn("tmax_mean", F.col("tmax_sum") / F.col("day_count"))
    )


def yearly_high_totals(days: DataFrame) -> DataFrame:
    """``year, tmax_sum, day_count, tmax_mean`` with sites pooled."""
    return _yearly(days, ["year"])


def yearly_high_totals_by_site(days: DataFrame) -> DataFrame:
    return _yearly(days, ["site", "year"])


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in an explicit order (a top-n, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def temperature_histogram(
    days: DataFrame, measure: str = "tmax", lo: float = -20.0, hi: float = 107.0, width: float = 1.0
) -> DataFrame:
    """Counts of ``measure`` in equal buckets from ``lo`` to ``hi``, empty buckets included.

    Buckets are half-open except the last, which also takes ``hi``.  Values
    outside [lo, hi] and NaN are not counted.  Columns
    ``bucket_start, bucket_end, day_count``.
    """
    n = int(round((hi - lo) / width))
    if n <= 0:
        raise ValueError("hi must be above lo")
    x = F.col(measure)
    idx = F.when(x == F.lit(hi), F.lit(n - 1)).otherwise(F.floor((x - F.lit(lo)) / F.lit(width))).cast("int")
    counts = (
        days.filter((x >= F.lit(lo)) & (x <= F.lit(hi)) & ~F.isnan(x))
        .groupBy(idx.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("day_count"))
    )
    spark = days.sparkSession
    buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    start = F.lit(float(lo)) + F.col("bucket").cast("double") * F.lit(float(width))
    return buckets.join(counts, "bucket", "left").select(
        start.alias("bucket_start"),
        (start + F.lit(float(width))).alias("bucket_end"),
        F.coalesce(F.col("day_count"), F.lit(0)).cast("bigint").alias("day_count"),
    )


def _report_columns(days: DataFrame, threshold: float) -> list[Column]:
    rainy = is_rainy("precip", threshold)
    first = _extreme_struct("tmax", DAY_ORDER, True, ["site", "year", "doy"]).alias("_first")
    last = _extreme_struct("tmax", DAY_ORDER, False, ["site", "year", "doy"]).alias("_last")
    return [
        F.max("tmax").alias("max_tmax"),
        first,
        last,
        *_share_columns(threshold),
        F.coalesce(F.sum(F.when(rainy, F.col("tmax"))), F.lit(0.0)).alias("rainy_tmax_sum"),
        F.avg(F.when(rainy, F.col("tmax"))).alias("rainy_tmax_mean"),
        *_spread_columns(("tmax", "tmin", "tave")),
    ]


REPORT_TAIL = (
    "total_days",
    "rainy_days",
    "rainy_pct",
    "rainy_tmax_sum",
    "rainy_tmax_mean",
    "tmax_stddev",
    "tmin_stddev",
    "tave_stddev",
)


def daily_weather_report(days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Whole-table statistics in exactly one row, from a single aggregation.

    ``max_tmax``; ``first_*``/``last_*`` are the site, year and doy of the first and
    last hottest day by ``(year, doy, source_file, line_no)``; rainy-day counts,
    percentage, sum (0.0 if none) and mean; population standard deviations of
    ``tmax``, ``tmin`` and ``tave``.
    """
    agg = days.agg(*_report_columns(days, threshold))
    return agg.select(
        "max_tmax",
        F.col("_first.site").alias("first_site"),
        F.col("_first.year").alias("first_year"),
        F.col("_first.doy").alias("first_doy"),
        F.col("_last.site").alias("last_site"),
        F.col("_last.year").alias("last_year"),
        F.col("_last.doy").alias("last_doy"),
        *REPORT_TAIL,
    )


def daily_weather_report_by_site(days: DataFrame, threshold: float = 1.0) -> DataFrame:
    """The daily weather report per site, one row per site with at least one day."""
    agg = days.groupBy("site").agg(*_report_columns(days, threshold))
    return agg.select(
        "site",
        "max_tmax",
        F.col("_first.year").alias("first_year"),
        F.col("_first.doy").alias("first_doy"),
        F.col("_last.year").alias("last_year"),
        F.col("_last.doy").alias("last_doy"),
        *REPORT_TAIL,
    )
