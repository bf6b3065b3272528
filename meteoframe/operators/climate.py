"""Climate statistics over station means and site days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.parsing import parse_decimal

UNKNOWN_ELEVATION = -999.9


def global_monthly_temperature(monthly: DataFrame, catalogue: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """``month, tave, cells, station_rows``: the mean over grid cells, weighted by their area.

    ``monthly`` has ``sid, month, tave``.  A cell's temperature is the mean of its
    stations, so a dense network weighs no more than a lone station.  A cell's area
    goes with the cosine of its middle latitude.  Latitude 90 belongs to the cell
    below it, longitude 180 counts as -180, and positions off the globe are left out.
    """
    size = F.lit(cell_degrees)
    placed = monthly.filter("tave IS NOT NULL").join(
        catalogue.filter("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180").select("sid", "lat", "lon"), "sid"
    )
    cells = placed.groupBy(
        "month",
        F.least(F.floor(F.col("lat") / size), F.lit(90 // cell_degrees - 1)).alias("row"),
        F.floor(F.when(F.col("lon") == 180, F.lit(-180.0)).otherwise(F.col("lon")) / size).alias("column"),
    ).agg(F.avg("tave").alias("cell_tave"), F.count(F.lit(1)).alias("stations"))
    weight = F.cos(F.radians((F.col("row") + F.lit(0.5)) * size))
    return cells.groupBy("month").agg(
        (F.sum(F.col("cell_tave") * weight) / F.sum(weight)).alias("tave"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("stations").alias("station_rows"),
    )


def station_temperature_residuals(means: DataFrame, catalogue: DataFrame) -> DataFrame:
    """How far each station's mean lies from what its latitude and elevation suggest.

    Fits ``tave = a + b * |lat| + c * elev`` by least squares over all stations with a
    mean and a known elevation.  Only the means, variances and covariances of the three
    columns come to the Spark driver.  Where stations don't tell latitude and elevation
    apart, the smallest coefficients are taken; the fitted values are the same.
    """
    elevation = parse_decimal("elev")
    rows = (
        means.filter("tave IS NOT NULL")
        .join(catalogue.select(F.col("id").alias("sid"), "lat", "lon", elevation.alias("elev")), "sid")
        .filter(F.col("elev").isNotNull() & (F.col("elev") != UNKNOWN_ELEVATION))
    )
    north, up, warm = F.abs("lat"), F.col("elev"), F.col("tave")
    found = rows.agg(
        F.avg(north), F.avg(up), F.avg(warm),
        F.var_pop(north), F.var_pop(up), F.covar_pop(north, up), F.covar_pop(north, warm), F.covar_pop(up, warm),
    ).first()
    mean_north, mean_up, mean_warm, var_north, var_up, both, north_warm, up_warm = (x or 0.0 for x in found)
    # Both columns are scaled to a spread of one, so that metres and degrees count alike.
    scale = np.array([var_north**0.5 or 1.0, var_up**0.5 or 1.0])
    spread = np.array([[var_north, both], [both, var_up]]) / np.outer(scale, scale)
    slopes = np.linalg.pinv(spread, rcond=1e-10, hermitian=True) @ (np.array([north_warm, up_warm]) / scale) / scale
    expected = F.lit(mean_warm) + F.lit(float(slopes[0])) * (north - F.lit(mean_north)) + F.lit(float(slopes[1])) * (up - F.lit(mean_up))
    return rows.select(
        "sid", "lat", "lon", "elev", "tave", F.round(expected, 6).alias("expected"), F.round(warm - expected, 6).alias("residual")
    )


def site_heat_waves(days: DataFrame, threshold: float = 90.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive dates whose high reaches ``threshold``, per site.

    A date follows from ``year`` and ``doy``; impossible ones are left out.  Several
    lines for one date count as one, with the largest high.
    """
    possible = F.col("year").between(1, 9999) & F.col("doy").between(1, 366)
    date = F.when(possible, F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("doy") - 1))
    hot = (
        days.filter(F.col("tmax") >= threshold)
        .select("site", "year", "tmax", date.alias("date"))
        .filter(F.year("date") == F.col("year"))
        .groupBy("site", "date")
        .agg(F.max("tmax").alias("tmax"))
    )
    # Consecutive dates minus their row number all give the same day.
    number = F.row_number().over(Window.partitionBy("site").orderBy("date"))
    runs = hot.withColumn("number", number).groupBy("site", F.date_sub("date", F.col("number")).alias("run")).agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.max("tmax").alias("max_tmax"),
    )
    return runs.filter(F.col("days") >= min_days).drop("run")


def site_temperature_trends(days: DataFrame) -> DataFrame:
    """``site, days, first_year, last_year, trend`` with the trend in degrees per decade.

    The trend is the least-squares slope of the days' anomalies against the year.  An
    anomaly is the difference from the site's mean of the same calendar month, so the
    seasons don't matter.  It is NULL if no month was seen in two years.  Days are first
    added up per site, month and year, which is all that the slope needs.
    """
    yearly = days.groupBy("site", "month", "year").agg(F.count(F.lit(1)).alias("n"), F.sum("tave").alias("total"))
    monthly = yearly.groupBy("site", "month").agg(
        (F.sum("total") / F.sum("n")).alias("usual"), (F.min("year") < F.max("year")).alias("spans_years")
    )
    known = yearly.join(monthly, ["site", "month"])
    # Years are counted from 2000 to keep the sums of squares exact.
    year, n = F.col("year") - F.lit(2000.0), F.col("n")
    anomaly = F.col("total") - n * F.col("usual")
    sums = known.groupBy("site").agg(
        F.sum(n).alias("days"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.max("spans_years").alias("spans_years"),
        F.sum(n * year).alias("years"),
        F.sum(n * year * year).alias("squares"),
        F.sum(anomaly).alias("anomalies"),
        F.sum(year * anomaly).alias("products"),
    )
    slope = (F.col("products") - F.col("years") * F.col("anomalies") / F.col("days")) / (
        F.col("squares") - F.col("years") * F.col("years") / F.col("days")
    )
    return sums.select("site", "days", "first_year", "last_year", F.when(F.col("spans_years"), F.round(slope * 10, 6)).alias("trend"))
