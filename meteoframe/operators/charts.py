"""Chart-ready tables: point series, bands and colour scales computed on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions.bands import band_edges, nice_step
from meteoframe.functions.colour import CLUSTER_STOPS, TEMPERATURE_STOPS, ColourStop, colour_channels
from meteoframe.operators.daily import monthly_mean_low, monthly_means

# Declared names and types of the monthly point series.
_MONTH_TEMPS = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("temps", T.DoubleType())])


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Give a result declared names and types, by position."""
    renamed = df.toDF(*schema.names)
    return renamed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def monthly_low_series(days: DataFrame) -> DataFrame:
    """``month int, temps double``: the monthly mean lows as a point series."""
    return conform_schema(monthly_mean_low(days), _MONTH_TEMPS)


def monthly_high_low_series(days: DataFrame) -> DataFrame:
    """``month, series, temps``: monthly mean highs (``'high'``) and lows (``'low'``) in one table."""
    wide = monthly_means(days).select("month", F.col("mean_tmax").alias("high"), F.col("mean_tmin").alias("low"))
    return wide.unpivot("month", ["high", "low"], "series", "temps")


def temperature_bands(df: DataFrame, measure: str = "tave", max_bins: int = 5) -> DataFrame:
    """Adds ``bin_start, bin_end``: at most ``max_bins`` equal bands with round edges.

    The extent (min, max) and the step come from one scalar subquery over the
    non-NULL values, evaluated once and used as a constant by every task.  A NULL
    value has no band.
    """
    x = F.col(measure).cast("double")
    extent = df.filter(x.isNotNull()).agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    packed = extent.select(
        F.struct("lo", "hi", nice_step(F.col("lo"), F.col("hi"), max_bins).alias("step")).alias("e")
    ).scalar()
    start, end = band_edges(x, packed.getField("lo"), packed.getField("hi"), packed.getField("step"))
    return df.withColumn("bin_start", start).withColumn("bin_end", end)


def colour_scale(df: DataFrame, measure: str, stops: tuple[ColourStop, ...]) -> DataFrame:
    """Adds ``red, green, blue`` from ``measure`` on a piecewise-linear colour scale."""
    r, g, b = colour_channels(measure, stops)
    return df.withColumn("red", r).withColumn("green", g).withColumn("blue", b)


def temperature_colours(station_map: DataFrame) -> DataFrame:
    """The station map coloured by ``tave``: 0 blue, 50 green, 100 red (Fahrenheit)."""
    return colour_scale(station_map, "tave", TEMPERATURE_STOPS)


def cluster_points(assigned: DataFrame) -> DataFrame:
    """``lon, lat, prediction, red, green, blue``: a scatter table of clustered points.

    One projection keeps each point's values together.
    """
    return colour_scale(assigned.select("lon", "lat", "prediction"), "prediction", CLUSTER_STOPS)
