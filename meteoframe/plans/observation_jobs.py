"""Jobs over the observation records and the station catalogue.

The flagship is :func:`station_temperature_map`: the mean daily midpoint
temperature (Fahrenheit) of every station with its coordinates and name, ready
for a map.  Its plan reads only ``sid, obs_date, element, value`` from the
observations with ``element IN ('TMAX', 'TMIN')`` pushed to the Parquet scan,
aggregates to one row per station-day and then per station, and only then joins
the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators import charts
from meteoframe.operators import observations as ops
from meteoframe.sources import observations as obs_src
from meteoframe.sources import stations as st_src
from meteoframe.sources.tables import OBSERVATIONS_TABLE, STATIONS_TABLE, new_folder, read_table

CAP = 100_000


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS_TABLE)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS_TABLE)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation records under the declared schema."""
    return obs_src.observations_from_records(_records(spark, data_dir))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All high-low pairs; batch and delivery time help to split the rows of a busy station-day."""
    records = _records(spark, data_dir)
    return ops.pair_measurements(obs_src.observations_from_records(records, keep=["batch_id", "ingest_ts"]))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations under the declared schema ``sid, date, mtype, value``."""
    return observations(spark, data_dir)


def invalid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation records whose date or value could not be read, with the reason.

    They are written next to the loaded observations in the work folder and read back.
    """
    folder = new_folder(spark, "observations")
    obs_src.write_observations(_records(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/invalid_records")


def read_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as ``sid, lat, lon, name``."""
    return st_src.read_station_lines(_lines(spark, data_dir))


def read_station_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as ``id, lat, lon, elev, name``."""
    return st_src.read_station_catalogue(_lines(spark, data_dir))


def invalid_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that cannot be parsed, with the reason.

    They are written next to the parsed catalogue in the work folder and read back.
    """
    folder = new_folder(spark, "catalogue")
    st_src.write_catalogue(_lines(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/invalid_lines")


def filter_measurement(spark: SparkSession, data_dir: str, mtype: str = ops.HIGH) -> DataFrame:
    """Observations of one measurement type (default TMAX), matched exactly."""
    return ops.filter_measurement(observations(spark, data_dir), mtype)


def name_measurement(spark: SparkSession, data_dir: str, mtype: str = ops.HIGH) -> DataFrame:
    """``sid, date, tmax`` (or the type's lower-case name) for one measurement type."""
    return ops.name_measurement(observations(spark, data_dir), mtype)


def cap_measurements(spark: SparkSession, data_dir: str, n: int = CAP) -> DataFrame:
    """The first ``n`` TMAX rows ordered by sid, date and value, NULLs first."""
    return ops.cap_measurements(ops.name_measurement(observations(spark, data_dir), ops.HIGH, "tmax"), n)


def pair_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated high paired with every low of the same station and date."""
    return _pairs(spark, data_dir)


def pair_on_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairing as an explicit two-key condition, keeping both sides' keys."""
    records = _records(spark, data_dir)
    return ops.pair_on_condition(obs_src.observations_from_records(records, keep=["batch_id", "ingest_ts"]))


def daily_mean_fahrenheit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Fahrenheit midpoint of every high-low pair."""
    return ops.daily_mean_fahrenheit(_pairs(spark, data_dir))


def day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station-day totals of highs and lows (counts, non-NULL counts, sums)."""
    return ops.measurement_day_totals(observations(spark, data_dir))


def station_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean midpoint temperature per station over all its pairs."""
    return ops.station_mean_temperature(day_totals(spark, data_dir))


def station_monthly_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean midpoint temperature per station and calendar month."""
    return ops.station_monthly_mean_temperature(day_totals(spark, data_dir))


def station_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: high rows, low rows, pairs and days with a pair."""
    return ops.station_pair_counts(day_totals(spark, data_dir))


def attach_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily midpoint with its station's coordinates and name."""
    daily = ops.daily_mean_fahrenheit(_pairs(spark, data_dir))
    return ops.attach_stations(daily, read_station_lines(spark, data_dir))


def station_temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: ``sid, tave, lat, lon, name`` for every station with a high-low pair."""
    return ops.station_temperature_map(day_totals(spark, data_dir), read_station_lines(spark, data_dir))


def station_temperature_map_capped(spark: SparkSession, data_dir: str, n: int = CAP) -> DataFrame:
    """The station map with the highs and the lows each capped at their first ``n`` rows before pairing."""
    sides = observations(spark, data_dir).filter(F.col("mtype").isin(ops.HIGH, ops.LOW))
    capped = ops.first_rows(sides, n, ("sid", "date", "value"), group="mtype")
    return ops.station_temperature_map(ops.measurement_day_totals(capped), read_station_lines(spark, data_dir))


def station_temperature_bands_map(spark: SparkSession, data_dir: str, max_bins: int = 5) -> DataFrame:
    """The station map with each station's mean put in one of at most ``max_bins`` round bands."""
    return charts.temperature_bands(station_temperature_map(spark, data_dir), "tave", max_bins)


def temperature_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station map coloured by mean temperature on a blue-green-red scale."""
    return charts.temperature_colours(station_temperature_map(spark, data_dir))
