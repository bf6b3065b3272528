"""Audits and climate statistics on hand-worked rows; every value is made up for the tests."""

import datetime
import re

import pytest

from meteoframe.operators import audits, climate
from meteoframe.operators.asof import latest_before
from meteoframe.plans import climate_jobs, daily_jobs, observation_jobs
from meteoframe.sources import observation_files
from tests.support import data_dir


def day(text):
    return datetime.date.fromisoformat(text)


def test_later_deliveries_are_told_apart(spark):
    rows = [
        ("a.csv", 1, "2020-01-02 01:00:00", "S1,20200101,TMAX,10,,,N,"),
        ("a.csv", 2, "2020-01-02 01:00:00", "S1,20200101,TMAX,10,,,N,"),
        ("a.csv", 3, "2020-01-02 01:00:00", "S1,20200101,TMIN,M,,,N,"),
        ("a_resent.csv", 1, "2020-01-02 05:00:00", "S1,20200101,TMAX,10,,,N,"),
        ("b.csv", 1, "2020-01-03 01:00:00", "S1,20200101,TMAX,12,,,N,"),
        ("b.csv", 2, "2020-01-03 01:00:00", "S1,20200101"),
        ("b.csv", 3, "2020-01-03 01:00:00", "S2,20200101,TMAX,5"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, delivered_ts string, line string")
    lines = lines.withColumn("delivered_ts", lines.delivered_ts.cast("timestamp"))
    got = {(r.source_file, r.line_no): (r.status, r.current) for r in observation_files.load_observation_files(lines).collect()}
    assert got == {
        ("a.csv", 1): ("new", False),
        ("a.csv", 2): ("new", False),
        ("a_resent.csv", 1): ("duplicate", False),
        ("b.csv", 1): ("correction", True),
        ("b.csv", 3): ("new", True),
    }
    assert observation_files.unreadable_lines(lines).count() == 2


@pytest.mark.parametrize("window_reports", [observation_files.WINDOW_REPORTS, 0])
def test_deliveries_without_a_time_come_first(spark, monkeypatch, window_reports):
    monkeypatch.setattr(observation_files, "WINDOW_REPORTS", window_reports)
    rows = [
        ("b.csv", 1, None, ",20200101,,1"),
        ("a.csv", 1, None, ",20200101,,1"),
        ("a.csv", 2, None, ",20200101,,2,,,,,ignored"),
        ("a.csv", 3, None, None),
        ("a.csv", 4, None, ""),
        ("a.csv", 5, 7, ",20200101,,2"),
        (None, 6, 7, ",20200101,,2"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, seconds bigint, line string")
    lines = lines.withColumn("delivered_ts", lines.seconds.cast("timestamp")).drop("seconds")
    loaded = observation_files.load_observation_files(lines)
    assert ("Window" in loaded._jdf.queryExecution().executedPlan().toString()) == (window_reports > 0)
    assert observation_files.load_observation_files(lines.limit(0)).count() == 0
    assert {r.line_no if r.source_file != "b.csv" else 0: (r.status, r.current) for r in loaded.collect()} == {
        0: ("duplicate", False), 1: ("new", False), 2: ("new", False), 5: ("duplicate", True), 6: ("correction", False),
    }


def test_lines_are_shuffled_once(spark):
    lines = spark.createDataFrame([("a.csv", 1, None, "S1,20200101,TMAX,10")], "source_file string, line_no bigint, delivered_ts timestamp, line string")
    plan = observation_files.load_observation_files(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_only_rows_with_a_repeated_hash_are_compared_whole(spark, monkeypatch):
    # The rows ("a", None) and (None, "a") have one hash but differ.
    rows = [("a", None, 1), (None, "a", 1), ("b", "c", 2), ("b", "c", 2), ("b", "", 2), (None, None, None), (None, None, None), (None, None, None)]
    records = spark.createDataFrame(rows, "x string, y string, n int")
    for sent in (audits.SENT_HASHES, 0):
        monkeypatch.setattr(audits, "SENT_HASHES", sent)
        repeated = audits.duplicate_rows(records)
        assert {tuple(r) for r in repeated.collect()} == {("b", "c", 2, 2), (None, None, None, 3)}
        assert "LeftSemi" in repeated._jdf.queryExecution().optimizedPlan().toString()


def test_inventory_finds_the_longest_gap_anywhere(spark):
    dates = {
        ("A", "TMAX"): ["2019-01-31", "2019-01-31", "2019-01-01", "2019-02-01"],
        ("A", "tmax"): ["2020-02-29", "2020-03-01", "2020-03-05", "2020-03-31"],
        ("B", "TMAX"): ["2018-12-30", "2020-01-02", "2020-01-20", "2020-01-21"],
        ("C", "TMAX"): ["0001-01-01"],
        (None, "TMAX"): [f"2019-05-{d:02d}" for d in range(1, 32)],
        ("A", None): ["2019-12-31", "2020-01-01", "2020-01-03"],
    }
    rows = [(*key, day(d), 1.0) for key, found in dates.items() for d in found]
    rows += [("A", "TMAX", day("2019-03-01"), None), ("A", "TMAX", None, 1.0), ("D", "TMAX", None, None)]
    obs = spark.createDataFrame(rows, "sid string, mtype string, date date, value double")
    got = {(r.sid, r.mtype): (str(r.first_date), str(r.last_date), r.days, r.longest_gap) for r in audits.station_inventory(obs).collect()}
    assert got == {
        ("A", "TMAX"): ("2019-01-01", "2019-02-01", 3, 29),
        ("A", "tmax"): ("2020-02-29", "2020-03-31", 4, 25),
        ("B", "TMAX"): ("2018-12-30", "2020-01-21", 4, 367),
        ("C", "TMAX"): ("0001-01-01", "0001-01-01", 1, 0),
        (None, "TMAX"): ("2019-05-01", "2019-05-31", 31, 0),
        ("A", None): ("2019-12-31", "2020-01-03", 3, 1),
    }
    assert audits.station_inventory(obs.limit(0)).count() == 0


def test_inventory_shuffles_months_instead_of_dates(spark):
    obs = spark.createDataFrame([("A", "TMAX", day("2019-01-01"), 1.0)], "sid string, mtype string, date date, value double")
    plan = audits.station_inventory(obs)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert keys and not any("date#" in k for k in keys)


def test_heat_waves_cross_the_year_and_end_at_gaps(spark):
    days = [("A", 1999, 364, 90.0), ("A", 1999, 365, 95.0), ("A", 1999, 365, 80.0), ("A", 2000, 1, 91.0)]
    days += [("A", 2000, 3, 99.0), ("A", 2000, 4, 99.0), ("A", 1999, 366, 99.0), ("B", 0, 1, 99.0), ("B", 2001, 5, 89.9)]
    table = spark.createDataFrame(days, "site string, year int, doy int, tmax double")
    got = [tuple(r) for r in climate.site_heat_waves(table).collect()]
    assert got == [("A", day("1999-12-30"), day("2000-01-01"), 3, 95.0)]


def test_trends_ignore_the_seasons(spark):
    # Site A warms by half a degree a year; site B never sees a month twice.
    days = [("A", m, y, 10.0 * m + 0.5 * y) for m in (1, 7) for y in (1990, 1991, 1995)] + [("B", 1, 1990, 5.0), ("B", 2, 1991, 9.0)]
    table = spark.createDataFrame(days, "site string, month int, year int, tave double")
    got = {r.site: (r.days, r.first_year, r.last_year, r.trend) for r in climate.site_temperature_trends(table).collect()}
    assert got == {"A": (6, 1990, 1995, 5.0), "B": (2, 1990, 1991, None)}


def test_residuals_of_an_exact_plane_are_zero(spark):
    places = [("S1", 10.0, 100.0), ("S2", -20.0, 500.0), ("S3", 40.0, 0.0), ("S4", 60.0, 900.0)]
    means = spark.createDataFrame([(s, 90 - abs(lat) - 0.01 * up) for s, lat, up in places] + [("S5", 1.0)], "sid string, tave double")
    listed = [(s, lat, 0.0, f"{up:6.1f}") for s, lat, up in places] + [("S5", 0.0, 0.0, "-999.9")]
    catalogue = spark.createDataFrame(listed, "id string, lat double, lon double, elev string")
    got = climate.station_temperature_residuals(means, catalogue).collect()
    assert len(got) == 4 and all(abs(r.residual) < 1e-6 for r in got)


def test_residuals_sum_to_zero_on_real_stations(spark):
    rows = climate_jobs.station_temperature_residuals(spark, data_dir("sf0.01")).collect()
    assert rows and abs(sum(r.residual for r in rows)) < 1e-5 * len(rows)


def test_conflicts_need_two_positions(spark):
    rows = [("S1", 1.0, 2.0, "A"), ("S1", 1.0, 2.0, "A"), ("S1", 1.5, 2.0, "A"), ("S2", 0.0, 1.0, "B"), ("S2", -0.0, 1.0, "C")]
    catalogue = spark.createDataFrame(rows, "sid string, lat double, lon double, name string")
    got = sorted(tuple(r) for r in audits.station_catalogue_conflicts(catalogue).collect())
    assert got == [("S1", 1.0, 2.0, "A", 2, 2), ("S1", 1.5, 2.0, "A", 1, 2)]


def test_rows_set_aside_are_written_next_to_the_loaded_ones(spark):
    folder = data_dir("odd")
    for job, loaded, aside in (
        (observation_jobs.invalid_observations, "observations", "invalid_records"),
        (observation_jobs.invalid_station_lines, "catalogue", "invalid_lines"),
        (daily_jobs.invalid_daily_lines, "days", "invalid_lines"),
    ):
        set_aside = job(spark, folder)
        written = set_aside.inputFiles()[0].rsplit(f"/{aside}/", 1)[0]
        assert spark.read.parquet(f"{written}/{loaded}").count() > 0
        assert spark.read.parquet(f"{written}/{aside}").count() == set_aside.count()


def test_latest_earlier_rows_across_periods(spark):
    def table(rows, columns):
        frame = spark.createDataFrame(rows, columns.replace("at timestamp", "at string"))
        return frame.withColumn("at", frame["at"].cast("timestamp"))

    rows = table(
        [("A", "2020-01-01 05:00:00", 1), ("A", "2020-01-01 05:00:00", 1), ("A", "2020-01-03 00:00:00", 2), ("A", "2020-01-03 07:00:00", 3), ("B", "2020-01-09 00:00:00", 4), (None, "2020-01-09 00:00:00", 5), ("A", None, 6)],
        "key string, at timestamp, id int",
    )
    others = table(
        [("A", "2020-01-01 05:00:00", 10), ("A", "2020-01-01 04:00:00", 20), ("A", "2020-01-03 07:00:00", 30), ("A", "2020-01-03 06:59:59", 40), ("A", "2020-01-03 06:59:59", 41), ("C", "2020-01-01 00:00:00", 50)],
        "key string, at timestamp, value int",
    )
    got = sorted((r.id, r.value) for r in latest_before(rows, others, "key", "at", ["value"]).collect())
    assert got == [(1, 20), (1, 20), (2, 10), (3, 41), (4, None), (5, None), (6, None)]
