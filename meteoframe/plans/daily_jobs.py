"""Jobs over the daily weather text and the area code list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.operators import charts
from meteoframe.operators import daily as ops
from meteoframe.sources import areas as area_src
from meteoframe.sources import daily_text as src
from meteoframe.sources.tables import AREAS_TABLE, DAILY_TABLE, new_folder, read_table

PREVIEW_DAYS = 5
PREVIEW_YEARS = 10


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAILY_TABLE)


def days(spark: SparkSession, data_dir: str, match: str = "substring") -> DataFrame:
    """The typed days: headers and missing-marked lines dropped, bad lines set aside."""
    return src.read_days(_text(spark, data_dir), match)


def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines without header lines."""
    return src.drop_header_lines(_text(spark, data_dir))


def drop_missing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines without headers and without any '.' character."""
    return src.drop_missing_lines(src.drop_header_lines(_text(spark, data_dir)))


def drop_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines without headers and without a whole '.' field."""
    return src.drop_missing_fields(src.drop_header_lines(_text(spark, data_dir)))


def parse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed days."""
    return days(spark, data_dir)


def invalid_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned daily lines that cannot be parsed.

    They are written next to the parsed days in the work folder and read back.
    """
    folder = new_folder(spark, "days")
    src.write_days(_text(spark, data_dir), folder)
    return spark.read.parquet(f"{folder}/invalid_lines")


def project_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of year and temperatures of every day as doubles, ready for statistics."""
    return ops.project_measures(days(spark, data_dir), ("doy", "tmax", "tmin", "tave"))


def read_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area code list."""
    return area_src.read_area_codes(read_table(spark, data_dir, AREAS_TABLE))


def daily_weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table daily statistics in one row, from one pass over the days."""
    return ops.daily_weather_report(days(spark, data_dir))


def daily_weather_report_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily weather report per site."""
    return ops.daily_weather_report_by_site(days(spark, data_dir))


def daily_weather_report_field_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report when only whole '.' fields mark missing values."""
    return ops.daily_weather_report(days(spark, data_dir, match="field"))


def max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest daily high."""
    return ops.max_temperature(days(spark, data_dir))


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day at the overall highest high."""
    return ops.hottest_days(days(spark, data_dir))


def hottest_day_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest day at the highest high, as a whole record."""
    return ops.hottest_day_first(days(spark, data_dir))


def hottest_day_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest day at the highest high, as a whole record."""
    return ops.hottest_day_last(days(spark, data_dir))


def hottest_days_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day at its own site's highest high."""
    return ops.hottest_days_by_site(days(spark, data_dir))


def rainy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with at least 1.0 of precipitation."""
    return ops.rainy_days(days(spark, data_dir))


def rainy_day_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rainy days, all days and the rainy percentage."""
    return ops.rainy_day_share(days(spark, data_dir))


def rainy_day_highs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high of each rainy day."""
    return ops.rainy_day_highs(days(spark, data_dir))


def rainy_high_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and count of the rainy-day highs."""
    return ops.rainy_high_totals(days(spark, data_dir))


def rainy_high_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rainy-day high."""
    return ops.rainy_high_mean(days(spark, data_dir))


def temperature_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviations of high, low and mean temperature."""
    return ops.temperature_spread(days(spark, data_dir))


def temperature_spread_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population standard deviations per site."""
    return ops.temperature_spread_by_site(days(spark, data_dir))


def monthly_mean_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean high per calendar month."""
    return ops.monthly_mean_high(days(spark, data_dir))


def monthly_mean_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean low per calendar month."""
    return ops.monthly_mean_low(days(spark, data_dir))


def monthly_means_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean highs and lows in ascending month order."""
    return ops.sort_by_month(ops.monthly_means(days(spark, data_dir)))


def monthly_means_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean high and low per site and month, with the day count."""
    return ops.monthly_means_by_site(days(spark, data_dir))


def yearly_high_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of the highs per year."""
    return ops.yearly_high_totals(days(spark, data_dir))


def yearly_high_totals_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of the highs per site and year."""
    return ops.yearly_high_totals_by_site(days(spark, data_dir))


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of highs in 127 one-degree buckets from -20 to 107."""
    return ops.temperature_histogram(days(spark, data_dir))


def preview_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five days in file order."""
    return ops.preview_rows(days(spark, data_dir), PREVIEW_DAYS, ["source_file", "line_no"])


def preview_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly totals of the ten earliest years."""
    return ops.preview_rows(ops.yearly_high_totals(days(spark, data_dir)), PREVIEW_YEARS, ["year"])


def monthly_low_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean lows as a ``month, temps`` point series."""
    return charts.monthly_low_series(days(spark, data_dir))


def monthly_high_low_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean highs and lows as one long table with a series label."""
    return charts.monthly_high_low_series(days(spark, data_dir))


def temperature_bands(spark: SparkSession, data_dir: str, max_bins: int = 5) -> DataFrame:
    """Each day's high in one of at most ``max_bins`` round bands."""
    d = days(spark, data_dir).select("source_file", "line_no", "tmax")
    return charts.temperature_bands(d, "tmax", max_bins)
