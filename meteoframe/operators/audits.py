"""Checks of what was delivered: corrections, double deliveries, gaps and conflicting stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.functions.parsing import parse_decimal, parse_yyyymmdd
from meteoframe.operators.asof import latest_before
from meteoframe.sources.tables import stored

RESENT_ENDING = "_resent.txt"
# Stands for a missing value in either direction.
MISSING_VALUES = (9999.0, -9999.0)
# The world's records in tenths of a degree Celsius.
RECORD_HIGH, RECORD_LOW = 567, -892
# So many hashes, at about 50 bytes each, are sent to every executor; longer lists are joined by a shuffle.
SENT_HASHES = 2_000_000


def latest_observation_values(records: DataFrame) -> DataFrame:
    """``sid, date, mtype, value, ingest_ts`` of the report delivered last per station, date and element.

    Reports without a readable date and value replace nothing.  Of reports delivered
    at the same time the larger ``batch_id`` wins, then the larger value.
    """
    typed = records.select(
        "sid",
        parse_yyyymmdd("obs_date").alias("date"),
        F.col("element").alias("mtype"),
        F.struct("ingest_ts", "batch_id", parse_decimal("value").alias("value")).alias("report"),
    ).filter(F.col("date").isNotNull() & F.col("report.value").isNotNull())
    latest = typed.groupBy("sid", "date", "mtype").agg(F.max("report").alias("report"))
    return latest.select("sid", "date", "mtype", "report.value", "report.ingest_ts")


def passed_quality_check(flag: str = "qflag") -> Column:
    """True where no quality flag is set: it is NULL or blank."""
    return F.coalesce(F.trim(F.col(flag)), F.lit("")) == ""


def duplicate_rows(records: DataFrame) -> DataFrame:
    """Rows that occur more than once, with their number of ``copies``; NULL equals NULL.

    Most rows occur once, and grouping them whole would hold a task's entire input in memory. So hashes
    are counted first, and only rows whose hash occurs again are compared in all their columns.
    """
    row_hash = F.xxhash64(*records.columns).alias("row_hash")
    counted = records.select(row_hash).groupBy("row_hash").agg(F.count(F.lit(1)).alias("rows"))
    again = stored(counted.filter(F.col("rows") > 1).select("row_hash"), "repeated-hashes")
    if again.count() <= SENT_HASHES:
        again = F.broadcast(again)
    alike = records.select("*", row_hash).join(again, "row_hash", "left_semi")
    return alike.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")


def station_catalogue_conflicts(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows of stations that are listed at more than one position.

    ``listings`` counts equal rows and ``positions`` the station's different coordinates.
    """
    listed = catalogue.groupBy("sid", "lat", "lon", "name").agg(F.count(F.lit(1)).alias("listings"))
    positions = listed.select("sid", "lat", "lon").distinct().groupBy("sid").agg(F.count(F.lit(1)).alias("positions"))
    return listed.join(positions.filter("positions > 1"), "sid").select("sid", "lat", "lon", "name", "listings", "positions")


def site_file_overlap(day_lines: DataFrame) -> DataFrame:
    """Lines that a file and its second delivery (``..._resent.txt``) both hold, with their counts.

    ``day_lines`` has the ``source_file`` and ``line`` of every line that counts as a day.
    """
    counted = day_lines.groupBy("source_file", "line").agg(F.count(F.lit(1)).alias("original_rows"))
    name = F.col("source_file")
    resent = counted.filter(name.endswith(RESENT_ENDING)).select(
        F.concat(F.left(name, F.length(name) - F.lit(len(RESENT_ENDING))), F.lit(".txt")).alias("source_file"),
        name.alias("resent_file"),
        "line",
        F.col("original_rows").alias("resent_rows"),
    )
    return counted.join(resent, ["source_file", "line"]).select(
        "source_file",
        "resent_file",
        "line",
        "original_rows",
        "resent_rows",
        F.least("original_rows", "resent_rows").alias("counted_twice"),
    )


def station_inventory(obs: DataFrame) -> DataFrame:
    """Per station and element: first and last date, number of days and the longest gap between them.

    Only observations with a date and a value count. They are summed up by month before they are shuffled.
    """
    dates = obs.filter("date IS NOT NULL AND value IS NOT NULL").select("sid", "mtype", "date", F.trunc("date", "month").alias("month"))
    # A month's days are the digits of a binary number: 1 where there is an observation, with the first day on the right.
    months = dates.groupBy("sid", "mtype", "month").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.bit_or(F.expr("shiftleft(1, day(date) - 1)")).alias("reported"),
    )
    # The zeros on the right lie before the month's first date. The others are cut into runs, of which the longest is the largest text.
    runs = F.split(F.rtrim(F.bin("reported"), F.lit("0")), "1")
    before = F.lag("last_date").over(Window.partitionBy("sid", "mtype").orderBy("first_date"))
    gaps = months.withColumn("gap", F.greatest(F.length(F.array_max(runs)), F.datediff("first_date", before) - 1))
    return gaps.groupBy("sid", "mtype").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum(F.bit_count("reported")).alias("days"),
        F.max("gap").cast("bigint").alias("longest_gap"),
    )


def daily_values(latest: DataFrame, mtype: str, name: str) -> DataFrame:
    """``sid, date, <name>`` of one element from the latest observation values, without those that mean missing."""
    wanted = (F.col("mtype") == mtype) & ~F.col("value").isin(*MISSING_VALUES)
    return latest.filter(wanted).select("sid", "date", F.col("value").alias(name))


def suspect_temperatures(latest: DataFrame, spike: float = 150.0) -> DataFrame:
    """Daily highs and lows that can hardly be right, with the checks they fail.

    ``latest`` has one row per station, date and element. A value is ``impossible`` beyond the world's records,
    ``crossed`` when the day's high is below its low, and a ``spike`` when it lies more than ``spike`` tenths of a degree above or
    below both its neighbours in time. Impossible values are set apart first, so they don't spoil the other checks.

    All windows share a station's rows, so these are shuffled once.
    """
    value = F.col("value")
    rows = latest.filter(F.col("mtype").isin("TMAX", "TMIN")).select("sid", "date", "mtype", "value").repartition("sid")
    rows = rows.withColumn("impossible", (value > RECORD_HIGH) | (value < RECORD_LOW))
    series = Window.partitionBy("sid", "mtype", "impossible").orderBy("date")
    day = Window.partitionBy("sid", "date", "impossible")
    high, low = (F.max(F.when(F.col("mtype") == m, value)).over(day) for m in ("TMAX", "TMIN"))
    before, after = value - F.lag("value").over(series), value - F.lead("value").over(series)
    jumps = ((before > spike) & (after > spike)) | ((before < -spike) & (after < -spike))
    possible = ~F.col("impossible")
    checked = rows.withColumns({"crossed": possible & F.coalesce(high < low, F.lit(False)), "spike": possible & F.coalesce(jumps, F.lit(False))})
    return checked.filter("impossible OR crossed OR spike").select("sid", "date", "mtype", "value", "impossible", "crossed", "spike")


def highs_known_at_observation(records: DataFrame) -> DataFrame:
    """For every temperature at observation time, the station's high that had been delivered last before it came in.

    ``sid, date, tobs, ingest_ts`` of each readable ``TOBS`` report, with ``known_date`` and ``known_tmax`` of that high, NULL if there
    was none yet. Of highs delivered at the same moment the latest date counts, then the largest value.
    """
    typed = records.select(
        "sid", parse_yyyymmdd("obs_date").alias("date"), F.col("element").alias("mtype"), parse_decimal("value").alias("value"), "ingest_ts"
    ).filter(F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.col("value").isin(*MISSING_VALUES))
    reports = typed.filter("mtype = 'TOBS'").select("sid", "date", F.col("value").alias("tobs"), "ingest_ts")
    highs = typed.filter("mtype = 'TMAX'").select("sid", "ingest_ts", F.col("date").alias("known_date"), F.col("value").alias("known_tmax"))
    return latest_before(reports, highs, "sid", "ingest_ts", ["known_date", "known_tmax"])
