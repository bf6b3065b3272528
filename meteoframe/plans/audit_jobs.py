"""Jobs that audit the deliveries and build on the corrected or screened observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.operators import audits
from meteoframe.operators import observations as ops
from meteoframe.operators import twins
from meteoframe.plans.observation_jobs import observations, read_station_lines
from meteoframe.sources import daily_text, observation_files
from meteoframe.sources.observations import observations_from_records
from meteoframe.sources.tables import DAILY_TABLE, OBSERVATION_FILES_TABLE, OBSERVATIONS_TABLE, new_folder, read_table


def latest_observation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value delivered last per station, date and element, so corrections replace what they correct."""
    return audits.latest_observation_values(read_table(spark, data_dir, OBSERVATIONS_TABLE))


def quality_screened_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station map without observations that failed a quality check."""
    passed = read_table(spark, data_dir, OBSERVATIONS_TABLE).filter(audits.passed_quality_check())
    totals = ops.measurement_day_totals(observations_from_records(passed))
    return ops.station_temperature_map(totals, read_station_lines(spark, data_dir))


def station_catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that the catalogue lists at more than one position."""
    return audits.station_catalogue_conflicts(read_station_lines(spark, data_dir))


def duplicate_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation rows that were delivered several times, with their count."""
    return audits.duplicate_rows(read_table(spark, data_dir, OBSERVATIONS_TABLE))


def site_file_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines that the weather report counts twice because their file came again under a second name."""
    lines = daily_text.clean_daily_lines(read_table(spark, data_dir, DAILY_TABLE))
    return audits.site_file_overlap(daily_text.valid_daily_lines(lines))


def station_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period, number of days and longest gap per station and element."""
    return audits.station_inventory(observations(spark, data_dir))


def load_observation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw observation files as one typed table; unreadable lines are written next to it."""
    lines = read_table(spark, data_dir, OBSERVATION_FILES_TABLE)
    folder = new_folder(spark, "observation-files")
    observation_files.load_observation_files(lines).write.parquet(f"{folder}/observations")
    observation_files.unreadable_lines(lines).write.parquet(f"{folder}/unreadable_lines")
    return spark.read.parquet(f"{folder}/observations")


def station_temperature_map_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station map straight from the raw files, with corrected and repeated deliveries counted once."""
    loaded = observation_files.load_observation_files(read_table(spark, data_dir, OBSERVATION_FILES_TABLE))
    totals = ops.measurement_day_totals(loaded.filter("current"))
    return ops.station_temperature_map(totals, read_station_lines(spark, data_dir))


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily highs and lows that can hardly be right, with the checks they fail."""
    return audits.suspect_temperatures(latest_observation_values(spark, data_dir))


def highs_known_at_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temperature at observation time beside the station's high that was known when it came in."""
    return audits.highs_known_at_observation(read_table(spark, data_dir, OBSERVATIONS_TABLE))


def stations_under_two_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that report under two ids, recognised by their daily highs."""
    return twins.stations_under_two_ids(audits.daily_values(latest_observation_values(spark, data_dir), "TMAX", "tmax"))
