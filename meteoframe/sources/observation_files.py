"""Raw observation files: comma-separated lines without a header, delivered file by file.

A file may be delivered again under another name, and a later file may correct
an observation that an earlier one reported.  The loaded table tells these cases
apart from genuine repeats, which lie within one delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.parsing import parse_decimal, parse_yyyymmdd
from meteoframe.sources.observations import RECORD_FIELDS

# What makes two lines reports of the same observation.
OBSERVATION_KEYS = ("sid", "date", "mtype", "obs_time")
# A window holds all reports of an observation in one task's memory, at about 250 bytes each; larger groups are joined.
WINDOW_REPORTS = 100_000


def _field(name: str) -> Column:
    return F.coalesce(F.get(F.split("line", ","), RECORD_FIELDS.index(name)), F.lit(""))


def _is_readable() -> Column:
    date, value = parse_yyyymmdd(_field("obs_date")), parse_decimal(_field("value"))
    return date.isNotNull() & value.isNotNull()


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """The lines without a readable date and value, unchanged."""
    return lines.filter(~_is_readable())


def load_observation_files(lines: DataFrame) -> DataFrame:
    """One typed row per readable line, with its ``status`` and whether it is ``current``.

    ``lines`` has ``source_file, line_no, delivered_ts, line``.  Deliveries are
    ordered by time, then by file name.  A row is a ``duplicate`` if an earlier
    delivery holds the same line, a ``correction`` if an earlier one reports the
    same station, date, element and time, else ``new``.  It is current unless a
    later delivery reports that observation again.

    Both comparisons look at reports of one observation only, so each line is shuffled once, unless some
    observation has very many reports. These are counted first. Values are read from the lines after
    the shuffle, to keep its rows small.
    """
    reports = lines.filter(_is_readable()).select(
        "line_no",
        "line",
        F.struct("delivered_ts", "source_file").alias("delivery"),
        _field("sid").alias("sid"),
        parse_yyyymmdd(_field("obs_date")).alias("date"),
        _field("element").alias("mtype"),
        _field("obs_time").alias("obs_time"),
    )
    groups = reports.groupBy(F.xxhash64(*OBSERVATION_KEYS)).agg(F.count(F.lit(1)).alias("reports"))
    largest = groups.agg(F.max("reports")).first()[0] or 0
    known = _deliveries_by_window(reports) if largest <= WINDOW_REPORTS else _deliveries_by_join(reports)
    status = (
        F.when(F.col("first_of_line") < F.col("delivery"), "duplicate")
        .when(F.col("first_report") < F.col("delivery"), "correction")
        .otherwise("new")
    )
    return known.select(
        "delivery.source_file",
        "line_no",
        "sid",
        "date",
        "mtype",
        parse_decimal(_field("value")).alias("value"),
        "obs_time",
        status.alias("status"),
        F.col("delivery").eqNullSafe(F.col("last_report")).alias("current"),
    )


def _deliveries_by_window(reports: DataFrame) -> DataFrame:
    """``reports`` with the first delivery of their line, and the first and last one of their observation."""
    # The order by line changes no result, but lets one sort serve both windows.
    observation = Window.partitionBy(*OBSERVATION_KEYS).orderBy("line")
    all_reports = observation.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_line = Window.partitionBy(*OBSERVATION_KEYS, "line")
    return reports.select(
        "*",
        F.min("delivery").over(same_line).alias("first_of_line"),
        F.min("delivery").over(all_reports).alias("first_report"),
        F.max("delivery").over(all_reports).alias("last_report"),
    )


def _deliveries_by_join(reports: DataFrame) -> DataFrame:
    """The same as :func:`_deliveries_by_window`, without holding the reports of an observation together."""
    by_line = reports.groupBy(*OBSERVATION_KEYS, "line").agg(
        F.min("delivery").alias("first_of_line"), F.max("delivery").alias("last_of_line")
    )
    by_observation = by_line.groupBy(*OBSERVATION_KEYS).agg(
        F.min("first_of_line").alias("first_report"), F.max("last_of_line").alias("last_report")
    )
    return reports.join(by_line.drop("last_of_line"), [*OBSERVATION_KEYS, "line"]).join(by_observation, [*OBSERVATION_KEYS])
