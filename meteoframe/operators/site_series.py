"""Statistics that look at a site's days as a series: normals, indices, shifts, extremes and forecasts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.sources.tables import stored

YEAR_DAYS = 365


def dated_days(days: DataFrame) -> DataFrame:
    """One row per site and date with its largest ``tmax``, smallest ``tmin`` and largest ``precip``.

    A date follows from ``year`` and ``doy``; impossible ones are left out. So repeated lines change nothing.
    """
    possible = F.col("year").between(1, 9999) & F.col("doy").between(1, 366)
    date = F.when(possible, F.date_add(F.make_date("year", F.lit(1), F.lit(1)), F.col("doy") - 1))
    dated = days.select("site", "year", "tmax", "tmin", "precip", date.alias("date")).filter(F.year("date") == F.col("year"))
    return dated.groupBy("site", "date").agg(F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin"), F.max("precip").alias("precip"))


def site_daily_normals(daily: DataFrame, reach: int = 7, shares: tuple[int, ...] = (10, 50, 90)) -> DataFrame:
    """The usual range of the high per site and day of the year, from all years' highs at most ``reach`` days away.

    The year's end and start are neighbours, and day 366 counts as 365. ``p10``, ``p50`` and ``p90`` are the smallest highs
    that at least so many percent of the window don't exceed.

    Each high belongs to many windows. Copying it to all of them would fill a task's memory, so a task
    takes one site at a time and sorts one window after the other. A site has at most one row per date.
    """

    def normals(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        site, own = days["site"].iloc[0], days["day"].to_numpy()
        # The year stands three times in a row, so windows reach across its ends.
        day, tmax = np.r_[own - YEAR_DAYS, own, own + YEAR_DAYS], np.tile(days["tmax"].to_numpy(), 3)
        rows = []
        for doy in range(1, YEAR_DAYS + 1):
            start, end = np.searchsorted(day, [doy - reach, doy + reach + 1])
            if start < end:
                rows.append((site, doy, end - start, *smallest_reaching(tmax[start:end], shares)))
        return pd.DataFrame(rows, columns=["site", "doy", "highs", *names])

    names = [f"p{share}" for share in shares]
    doy = F.least(F.dayofyear("date"), F.lit(YEAR_DAYS))
    schema = ", ".join(["site string", "doy int", "highs bigint", *(f"{name} double" for name in names)])
    return daily.select("site", doy.alias("day"), "tmax").groupBy("site").applyInPandas(normals, schema)


def smallest_reaching(values: np.ndarray, shares: tuple[int, ...]) -> list[float]:
    """For each share the smallest value that at least so many percent of ``values`` don't exceed.

    Missing values count as the lowest, but are not returned unless there are no others.
    """
    ordered = np.sort(values) + 0.0  # missing ones come last, and -0.0 becomes 0.0
    missing = np.count_nonzero(np.isnan(ordered))
    return [ordered[max(math.ceil(len(ordered) * share / 100) - 1 - missing, 0)] for share in shares]


def site_climate_indices(daily: DataFrame) -> DataFrame:
    """The usual climate indices per site and year, in degrees Fahrenheit.

    A spell is a run of successive dates in one year that are all rainy, or all not; a date without a line ends it.
    ``max_5day_precip`` adds up a date and the four before it.
    """
    rainy = F.col("precip") >= 1.0
    dated = daily.withColumn("year", F.year("date")).withColumn("number", F.datediff("date", F.lit("1970-01-01").cast("date")))
    own = Window.partitionBy("site", "year")
    place = F.row_number().over(Window.partitionBy("site", "year", "rainy").orderBy("date"))
    runs = (
        dated.withColumn("rainy", F.coalesce(rainy, F.lit(False)))
        .withColumn("five_days", F.sum("precip").over(own.orderBy("number").rangeBetween(-4, 0)))
        .withColumn("run", F.col("number") - place)
        .withColumn("spell", F.count(F.lit(1)).over(Window.partitionBy("site", "year", "rainy", "run")))
    )
    frost, spring = F.col("tmin") < 32, F.month("date") < 7

    def longest(kind: Column) -> Column:
        return F.coalesce(F.max(F.when(kind, F.col("spell"))), F.lit(0))

    return runs.groupBy("site", "year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(frost).alias("frost_days"),
        F.count_if(F.col("tmax") < 32).alias("ice_days"),
        F.count_if(F.col("tmax") > 77).alias("summer_days"),
        F.count_if(F.col("tmin") > 68).alias("tropical_nights"),
        F.count_if("rainy").alias("rainy_days"),
        F.max("five_days").alias("max_5day_precip"),
        longest(~F.col("rainy")).alias("longest_dry_spell"),
        longest(F.col("rainy")).alias("longest_wet_spell"),
        F.max(F.when(frost & spring, F.col("date"))).alias("last_spring_frost"),
        F.min(F.when(frost & ~spring, F.col("date"))).alias("first_autumn_frost"),
    )


def site_temperature_breaks(days: DataFrame, min_days: int = 20) -> DataFrame:
    """Cut each site's monthly temperatures into periods of a steady level, to find a moved or replaced sensor.

    Months with fewer than ``min_days`` days are left out. What is cut are the anomalies: a month's mean minus the
    site's mean of that calendar month. The cuts minimise the squared distances to the periods' means, plus a price per cut
    that grows with the noise between successive months and the series' length. ``shift`` is the step from the period before.

    Days are added up to months first, so a site's series has at most twelve rows a year when it reaches its task.
    """
    months = days.groupBy("site", "year", "month").agg(F.avg("tave").alias("mean"), F.count(F.lit(1)).alias("days"))
    usual = F.avg("mean").over(Window.partitionBy("site", "month"))
    series = months.filter(F.col("days") >= min_days).select("site", "year", "month", (F.col("mean") - usual).alias("anomaly"))
    schema = "site string, first_year int, first_month int, last_year int, last_month int, months bigint, level double, shift double"
    return series.groupBy("site").applyInPandas(_periods, schema)


def _periods(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values(["year", "month"], ignore_index=True)
    starts = best_cuts(series["anomaly"].to_numpy())
    ends = [*starts[1:], len(series)]
    first, last = series.loc[starts], series.loc[[e - 1 for e in ends]]
    levels = np.array([series["anomaly"][a:b].mean() for a, b in zip(starts, ends)])
    shifts = np.r_[np.nan, np.diff(levels)]
    return pd.DataFrame(
        {
            "site": first["site"].to_numpy(),
            "first_year": first["year"].to_numpy(), "first_month": first["month"].to_numpy(),
            "last_year": last["year"].to_numpy(), "last_month": last["month"].to_numpy(),
            "months": np.subtract(ends, starts), "level": levels.round(6) + 0.0,
            "shift": [None if np.isnan(s) else round(s, 6) + 0.0 for s in shifts],
        }
    )


def best_cuts(values: np.ndarray) -> list[int]:
    """Where the periods start that cost least; of equal costs the fewest periods are taken."""
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0.0
    total, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values**2)]
    slack = 1e-9 * max(squares[-1], 1e-12)
    cost, cuts, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -price, -1
    for end in range(1, n + 1):
        length = end - np.arange(end)
        inside = squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / length
        ways = cost[:end] + price + np.maximum(inside, 0)
        near = np.flatnonzero(ways <= ways.min() + slack)
        start[end] = near[np.argmin(cuts[near])]
        cost[end], cuts[end] = ways[start[end]], cuts[start[end]] + 1
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def hundred_year_highs(daily: DataFrame, min_dates: int = 330, min_years: int = 10) -> DataFrame:
    """The high per site that is reached or passed once in a hundred years on average.

    A generalised extreme value distribution is fitted to the yearly maxima by their L-moments, which outliers move
    little. Only years with highs on at least ``min_dates`` dates count, and only sites with ``min_years`` of them.
    """
    yearly = daily.groupBy("site", F.year("date").alias("year")).agg(F.max("tmax").alias("top"), F.count("tmax").alias("dates"))
    site = Window.partitionBy("site")
    ranked = yearly.filter(F.col("dates") >= min_dates).select(
        "site", "top", (F.row_number().over(site.orderBy("top")) - 1).alias("i"), F.count(F.lit(1)).over(site).alias("n")
    )
    n, i, x = F.col("n"), F.col("i"), F.col("top")
    moments = ranked.filter(n >= min_years).groupBy("site").agg(
        F.count(F.lit(1)).alias("years"),
        F.max("top").alias("record_high"),
        F.min("top").alias("lowest"),
        F.avg(x).alias("b0"),
        F.avg(x * i / (n - 1)).alias("b1"),
        F.avg(x * i * (i - 1) / ((n - 1) * (n - 2))).alias("b2"),
    )

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            levels = [
                r.record_high if r.record_high == r.lowest else extreme_level(r.b0, r.b1, r.b2) for r in rows.itertuples()
            ]
            yield rows[["site", "years", "record_high"]].assign(hundred_year_high=np.array(levels, float))

    return moments.mapInPandas(fitted, "site string, years bigint, record_high double, hundred_year_high double")


def extreme_level(b0: float, b1: float, b2: float, share: float = 0.99) -> float:
    """The level that a year's maximum stays below with probability ``share``, from probability-weighted moments."""
    l2, l3 = 2 * b1 - b0, 6 * b2 - 6 * b1 + b0
    c = 2 / (3 + l3 / l2) - math.log(2) / math.log(3)
    shape = 7.8590 * c + 2.9554 * c * c
    reduced = -math.log(share)
    if abs(shape) < 1e-9:
        scale = l2 / math.log(2)
        return b0 - np.euler_gamma * scale - scale * math.log(reduced)
    gamma = math.gamma(1 + shape)
    scale = l2 * shape / ((1 - 2**-shape) * gamma)
    return b0 - scale * (1 - gamma) / shape + scale * (1 - reduced**shape) / shape


# What the forecast looks at besides the season.
_MEMORY = ("previous_tmax", "second_tmax", "recent")


def next_day_high_forecast(daily: DataFrame, first_year: int = 2010, recent_days: int = 30) -> DataFrame:
    """Forecast each site's high one day ahead, with a linear model learned from the dates before ``first_year``.

    The model sees the site's last two highs, the mean of its ``recent_days`` last ones and the season of the date, and nothing
    of the date itself. So it also serves sites that start later. ``previous_tmax`` is the site's latest earlier high,
    which is the forecast too if there is nothing to learn from.
    """
    site = Window.partitionBy("site").orderBy("date")
    turn = F.dayofyear("date") * F.lit(2 * math.pi / 365.25)
    season = {"sine": F.sin(turn), "cosine": F.cos(turn), "sine_twice": F.sin(2 * turn), "cosine_twice": F.cos(2 * turn)}
    earlier = daily.filter("tmax IS NOT NULL").select("site", "date", "tmax").withColumns(
        {
            "previous_tmax": F.lag("tmax").over(site),
            "second_tmax": F.coalesce(F.lag("tmax", 2).over(site), F.lag("tmax").over(site)),
            "recent": F.avg("tmax").over(site.rowsBetween(-recent_days, -1)),
            **season,
        }
    )
    known = stored(earlier.filter("previous_tmax IS NOT NULL"), "highs")
    past, ahead = known.filter(F.year("date") < first_year), known.filter(F.year("date") >= first_year)
    if past.isEmpty():
        return ahead.select("site", "date", "tmax", "previous_tmax", F.col("previous_tmax").alias("forecast"))
    gather = VectorAssembler(inputCols=[*_MEMORY, *season], outputCol="features")
    model = LinearRegression(labelCol="tmax", solver="normal", regParam=1e-6).fit(gather.transform(past))
    forecast = F.lit(float(model.intercept))
    for name, weight in zip([*_MEMORY, *season], model.coefficients):
        forecast = forecast + F.lit(float(weight)) * F.col(name)
    return ahead.select("site", "date", "tmax", "previous_tmax", forecast.alias("forecast"))
