"""Readers on hand-written inputs, including the awkward cases."""

import os

from pyspark.sql import functions as F

from meteoframe.operators import observations as obs_ops
from meteoframe.sources import (
    drop_header_lines,
    drop_missing_fields,
    drop_missing_lines,
    invalid_daily_lines,
    invalid_observations,
    invalid_station_lines,
    parse_daily,
    read_area_codes,
    read_observation_csv,
    read_station_catalogue,
    read_station_lines,
    scan_lines,
)
from meteoframe.sources.observations import observations_from_records
from tests import fixtures


def daily_df(spark, lines=fixtures.DAILY_LINES):
    rows = [("f1.txt", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def test_daily_cleaning_chain(spark):
    text = daily_df(spark)
    no_header = drop_header_lines(text)
    assert no_header.count() == 6
    assert drop_missing_lines(no_header).count() == 4
    assert drop_missing_fields(no_header).count() == 5
    days = parse_daily(drop_missing_fields(no_header))
    assert days.agg(F.max("tmax")).first()[0] == 100.0
    assert days.filter(F.col("doy") == 184).first()["precip"] == 0.5


def test_header_after_byte_order_mark_is_dropped(spark):
    text = daily_df(spark, ["﻿Day ,Doy,Month,Site,Year,Precip,Snow,Tave,Tmax,Tmin", "", "1,1,1,S1,2000,0,0,20,30,10"])
    kept = drop_header_lines(text)
    assert [r.line for r in kept.orderBy("line_no").collect()] == ["", "1,1,1,S1,2000,0,0,20,30,10"]


def test_parse_daily_sets_aside_bad_lines(spark):
    # Made-up daily lines, some deliberately malformed.
    lines = [
        "1,1,1,S1,2000,0,0,20,30,10",
        " 2, 2,1,S1,2000,1,2,30,40,20",  # leading blanks are stripped
        "3,3,1,S1,2000,NA,0,25,35,15",  # not a number
        "4,4,1,S1,2000,0,0,25,35",  # nine fields
        "5,5,1,S1,2000,0,0,25,35,15,extra",  # an eleventh field is ignored
        "",
        "6,6,1,S1,99999999999,0,0,25,35,15",  # year out of range
    ]
    text = daily_df(spark, lines)
    good = parse_daily(text)
    bad = invalid_daily_lines(text)
    assert sorted(r.line_no for r in good.collect()) == [1, 2, 5]
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 6, 7]
    assert bad.columns == ["source_file", "line_no", "line"]
    row = good.filter(F.col("line_no") == 2).first()
    assert (row.day, row.doy, row.site) == (2, 2, "S1")


def test_observation_csv_reader(spark, scratch):
    path = os.path.join(scratch, "obs.csv")
    with open(path, "w") as f:
        f.write(fixtures.OBSERVATION_CSV)
    obs = read_observation_csv(spark, path)
    assert obs.count() == 15
    assert obs.filter(F.col("date").isNull()).count() == 2
    assert obs.filter(F.col("value").isNull()).count() == 1
    pairs = obs_ops.pair_measurements(obs)
    assert pairs.count() == 6


def test_observation_values_and_dates(spark):
    # Made-up observation records with deliberately unreadable dates and values.
    rows = [
        ("S", "20190101", "TMAX", " 47"),
        ("S", "20190230", "TMAX", "1"),
        ("S", "2019-06-15", "TMAX", "1"),
        ("S", "2019061", "TMAX", "1"),
        ("S", "", "TMAX", "1"),
        ("S", "20190101", "TMAX", "M"),
        ("S", "20190101", "TMAX", ""),
        ("S", "20190101", "TMAX", None),
        ("S", "20190101", "tmax", "-9999"),
    ]
    raw = spark.createDataFrame(rows, "sid string, obs_date string, element string, value string")
    typed = observations_from_records(raw).collect()
    assert typed[0].value == 47.0 and str(typed[0].date) == "2019-01-01"
    assert all(r.date is None for r in typed[1:5])
    assert [r.value for r in typed[5:8]] == [None, None, None]
    assert typed[8].value == -9999.0 and typed[8].mtype == "tmax"
    bad = invalid_observations(raw).collect()
    assert [r.reason for r in bad] == ["date", "date", "date", "date", "value"]


def test_station_readers(spark):
    lines = fixtures.STATION_LINES + [fixtures.CUT_LINE, fixtures.BAD_LAT_LINE, fixtures.SHORT_LINE, "", fixtures.STATION_LINES[0]]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    cat = read_station_catalogue(df)
    assert cat.count() == 6
    first = cat.filter(F.col("id") == "STN00000001").first()
    assert first.elev == "  12.5" and len(first.name) == 30 and first.name.startswith("ALPHA")
    cut = read_station_lines(df).filter(F.col("sid") == "STN00000005").first()
    assert cut.name == fixtures.CUT_LINE[41:] and len(cut.name) == 60 - 41
    bad = {(r.line, r.reason) for r in invalid_station_lines(df).collect()}
    assert bad == {(fixtures.BAD_LAT_LINE, "coordinates"), (fixtures.SHORT_LINE, "short"), ("", "short")}


def test_station_text_files(spark, scratch):
    path = os.path.join(scratch, "stations.txt")
    with open(path, "w") as f:
        f.write("\n".join(fixtures.STATION_LINES) + "\n")
    cat = read_station_lines(scan_lines(spark, path))
    assert sorted(r.sid for r in cat.collect()) == ["STN00000001", "STN00000002", "STN00000003", "STN00000004"]


def test_area_codes(spark):
    df = spark.createDataFrame([(x,) for x in fixtures.AREA_LINES], "line string")
    rows = read_area_codes(df).orderBy("sort_sequence").collect()
    assert [r.area_code for r in rows] == ["ST0000000000001", "ST0000000000002"]
    assert rows[0].area_text == "Springfield, Northern Part"
    assert rows[1].area_text == "Åland Borough" and rows[1].selectable == "T" and rows[1].display_level == 0


def test_strict_readers_fail_on_bad_lines(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.errors.exceptions.captured import CapturedException

    from meteoframe.sources.stations import CATALOGUE_LAYOUT, parse_fixed_width

    good = daily_df(spark, ["1,1,1,S1,2000,0,0,20,30,10"])
    assert parse_daily(good, on_error="fail").count() == 1
    bad = daily_df(spark, ["1,1,1,S1,2000,0,0,20,30,10", "2,2,1,S1,2000,NA,0,20,30,10"])
    with pytest.raises((CapturedException, PySparkException)):
        parse_daily(bad, on_error="fail").collect()
    lines = spark.createDataFrame([(fixtures.BAD_LAT_LINE,)], "line string")
    with pytest.raises((CapturedException, PySparkException)):
        parse_fixed_width(lines, CATALOGUE_LAYOUT, on_error="fail").collect()


def test_observation_csv_round_trip(spark, scratch):
    """The delivered records written as CSV text read back to the same observations."""
    from meteoframe.plans import observation_jobs
    from tests.support import data_dir

    folder = data_dir("odd")
    records = spark.read.parquet(f"{folder}/weather_obs.parquet").select(
        "sid", "obs_date", "element", "value", "mflag", "qflag", "sflag", "obs_time"
    )
    out = f"{scratch}/obs_csv"
    records.write.option("nullValue", None).option("emptyValue", "").option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(out)
    back = read_observation_csv(spark, out, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    expected = observation_jobs.read_observations(spark, folder)
    from tests.support import assert_same_rows

    got = back.select("sid", "date", "mtype", "value")
    assert got.count() == expected.count()
    assert_same_rows(got.filter(F.col("value").isNotNull()).collect(), expected.filter(F.col("value").isNotNull()).collect())


def test_numbered_lines_from_text_files(spark, scratch):
    from meteoframe.sources import read_days, scan_numbered_lines

    folder = os.path.join(scratch, "daily")
    os.makedirs(folder)
    with open(os.path.join(folder, "S1_2000_2001.txt"), "w", newline="") as f:
        f.write("\r\n".join(fixtures.DAILY_LINES) + "\r\n")
    lines = scan_numbered_lines(spark, folder).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == list(range(1, len(fixtures.DAILY_LINES) + 1))
    assert [r.line for r in lines] == fixtures.DAILY_LINES
    days = read_days(scan_numbered_lines(spark, folder)).orderBy("line_no").collect()
    assert [r.line_no for r in days] == [2, 3, 5, 6]


def test_area_file_with_crlf(spark, scratch):
    from meteoframe.sources import read_area_file

    path = os.path.join(scratch, "areas.tsv")
    with open(path, "w", newline="") as f:
        f.write("\n".join(fixtures.AREA_LINES[:3]) + "\n")
    rows = read_area_file(spark, path).orderBy("sort_sequence").collect()
    assert [r.area_code for r in rows] == ["ST0000000000001", "ST0000000000002"]
    assert rows[1].sort_sequence == 2 and rows[1].selectable == "T"


def test_other_date_format(spark):
    # Made-up records with dashed dates.
    raw = spark.createDataFrame([("S", "2019-06-15", "TMAX", "1"), ("S", "2019-02-30", "TMAX", "1")],
                                "sid string, obs_date string, element string, value string")
    got = [r.date for r in observations_from_records(raw, "yyyy-MM-dd").collect()]
    assert str(got[0]) == "2019-06-15" and got[1] is None


def test_quarantine_is_written_next_to_the_parsed_rows(spark, scratch):
    from meteoframe.sources.daily_text import write_days
    from meteoframe.sources.observations import write_observations
    from meteoframe.sources.stations import write_catalogue
    from tests.support import data_dir

    folder = data_dir("odd")
    records = spark.read.parquet(f"{folder}/weather_obs.parquet")
    write_observations(records, f"{scratch}/obs")
    assert spark.read.parquet(f"{scratch}/obs/observations").count() == records.count()
    assert spark.read.parquet(f"{scratch}/obs/invalid_records").count() == invalid_observations(records).count()
    lines = spark.read.parquet(f"{folder}/station_text.parquet")
    write_catalogue(lines, f"{scratch}/stations")
    n_good = spark.read.parquet(f"{scratch}/stations/catalogue").count()
    n_bad = spark.read.parquet(f"{scratch}/stations/invalid_lines").count()
    assert n_good + n_bad == lines.count() and n_bad > 0
    text = spark.read.parquet(f"{folder}/daily_text.parquet")
    write_days(text, f"{scratch}/daily")
    kept = drop_missing_lines(drop_header_lines(text)).count()
    assert spark.read.parquet(f"{scratch}/daily/days").count() + spark.read.parquet(f"{scratch}/daily/invalid_lines").count() == kept


def test_numbered_lines_across_many_splits(spark, scratch):
    from meteoframe.sources import scan_numbered_lines

    folder = os.path.join(scratch, "many")
    os.makedirs(folder)
    # Made-up text files of numbered lines.
    sizes = {"big.txt": 400, "a.txt": 3, "b.txt": 1, "c.txt": 17}
    for name, n in sizes.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(f"{name} line {i:05d} of {n}" for i in range(1, n + 1)) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_open = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "64")
    try:
        raw = spark.read.text(folder)
        assert raw.rdd.getNumPartitions() > 10
        rows = scan_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        spark.conf.set("spark.sql.files.openCostInBytes", old_open)
    assert len(rows) == sum(sizes.values())
    for r in rows:
        name = os.path.basename(r.source_file)
        assert r.line == f"{name} line {r.line_no:05d} of {sizes[name]}"


def test_numbers_with_line_terminators_are_not_numbers(spark):
    from meteoframe.functions.parsing import parse_decimal, parse_integer, parse_yyyymmdd

    # Made-up field values with stray line terminators.
    df = spark.createDataFrame([("12\n", "3.5\r", "20190101\n")], "i string, d string, t string")
    row = df.select(parse_integer("i").alias("i"), parse_decimal("d").alias("d"), parse_yyyymmdd(F.col("t")).alias("t")).first()
    assert (row.i, row.d, row.t) == (None, None, None)
