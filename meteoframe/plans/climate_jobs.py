"""Jobs on the climate of stations and sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.operators import climate, site_series, spatial
from meteoframe.operators.audits import daily_values
from meteoframe.operators.sphere import located_stations
from meteoframe.plans.audit_jobs import latest_observation_values
from meteoframe.plans.daily_jobs import days
from meteoframe.plans.observation_jobs import (
    read_station_catalogue,
    read_station_lines,
    station_mean_temperature,
    station_monthly_mean_temperature,
)


def global_monthly_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature of the observed world per calendar month, weighted by area."""
    return climate.global_monthly_temperature(
        station_monthly_mean_temperature(spark, data_dir), read_station_lines(spark, data_dir)
    )


def station_temperature_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each station lies from the temperature that its latitude and elevation suggest."""
    return climate.station_temperature_residuals(
        station_mean_temperature(spark, data_dir), read_station_catalogue(spark, data_dir)
    )


def site_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of at least three consecutive days of 90 degrees or more per site."""
    return climate.site_heat_waves(days(spark, data_dir, match="field"))


def site_temperature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warming or cooling per site in degrees per decade, free of the seasons."""
    return climate.site_temperature_trends(days(spark, data_dir))


def complete_daily_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily high for every station and date of its period, gaps filled from the five nearest stations that reported."""
    highs = daily_values(latest_observation_values(spark, data_dir), "TMAX", "tmax")
    return spatial.complete_daily_highs(highs, located_stations(read_station_lines(spark, data_dir)))


def rain_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms: heavy rain (10 mm or more) at stations up to 100 km apart on the same or successive days."""
    rain = daily_values(latest_observation_values(spark, data_dir), "PRCP", "value").filter("value >= 100")
    return spatial.rain_storms(rain, located_stations(read_station_lines(spark, data_dir)))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_series.dated_days(days(spark, data_dir, match="field"))


def site_daily_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual range of the high per site and day of the year."""
    return site_series.site_daily_normals(_daily(spark, data_dir))


def site_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frost, heat and rain days, spells and the frost-free season per site and year."""
    return site_series.site_climate_indices(_daily(spark, data_dir))


def site_temperature_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of a steady temperature level per site, and the shifts between them."""
    return site_series.site_temperature_breaks(days(spark, data_dir))


def hundred_year_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high that each site reaches or passes once in a hundred years on average."""
    return site_series.hundred_year_highs(_daily(spark, data_dir))


def next_day_high_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of every high from 2010 on, one day ahead, beside what came."""
    return site_series.next_day_high_forecast(_daily(spark, data_dir))
