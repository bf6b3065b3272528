"""Jobs over a folder of tiny tables whose results were worked out by hand; all rows are made up for the tests."""

import math
import statistics
import tempfile

import pytest

from meteoframe.operators.audits import site_file_overlap
from meteoframe.plans import audit_jobs, daily_jobs, observation_jobs
from tests.fixtures import station_line
from tests.support import assert_same_rows

DAILY = {
    "a.txt": [
        "Day ,Doy,Month,Site,Year,Precip,Snow,Tave,Tmax,Tmin",
        "1,1,1,S1,2000,0,0,20,30,10",
        "2,2,1,S1,2000,1,2,30,40,20",
        "2,2,1,S1,2000,1,2,30,40,20",
        "1,182,7,S1,2001,0,0,80,90,70",
        "3,184,7,S1,2001,0.5,0,85,95,75",
    ],
    "b.txt": ["2,183,7,S2,2001,3,0,80,90,60", "3,184,7,S2,2001,0,0,.,90,60", "1,1,1,S2,2001,0,0,10,20,0"],
}
# Station, date, element, value, quality flag and hour of delivery; the last row was delivered twice.
OBSERVATIONS = [
    ("A", "20190101", "TMAX", "100", None, 1), ("A", "20190101", "TMAX", "200", None, 2), ("A", "20190101", "TMIN", "0", None, 1),
    ("A", "20190202", "TMAX", "300", None, 3), ("A", "20190202", "TMIN", "100", None, 3), ("A", "20190230", "TMAX", "900", None, 3),
    ("B", "20190101", "TMAX", "120", "", 1), ("B", "20190101", "TMIN", "100", None, 1),
    ("C", "20190101", "TMAX", "0", "X", 1), ("C", "20190101", "TMIN", "0", None, 1), ("C", "20190101", "TMIN", "0", None, 1),
]
STATIONS = {"A": ("10.0000", "20.0000"), "B": ("12.0000", "22.0000"), "C": ("-60.0000", "-120.0000")}
FILES = [("a.csv", 1, "A,20190101,TMAX,100,,,W,"), ("a.csv", 2, "A,20190101,TMIN,0"), ("b.csv", 1, "A,20190101,TMAX,200,,,W,"), ("b.csv", 2, "A,20190101")]

PLACES = {s: (float(a), float(b), "STATION".ljust(30)) for s, (a, b) in STATIONS.items()}
NORTH, SOUTH = math.cos(math.radians(12.5)), math.cos(math.radians(57.5))


def sid(letter):
    return letter.ljust(11, "0")


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="meteoframe-worked-")
    lines = [(name, i + 1, line) for name, text in DAILY.items() for i, line in enumerate(text)]
    spark.createDataFrame(lines, "source_file string, line_no bigint, line string").write.parquet(f"{path}/daily_text.parquet")
    rows = [(sid(s), d, e, v, None, q, None, None, f"2019-03-01 0{h}:00:00", h) for s, d, e, v, q, h in OBSERVATIONS]
    columns = "sid string, obs_date string, element string, value string, mflag string, qflag string, sflag string, obs_time string, ingest_ts string, batch_id bigint"
    obs = spark.createDataFrame(rows, columns)
    obs.withColumn("ingest_ts", obs.ingest_ts.cast("timestamp")).write.parquet(f"{path}/weather_obs.parquet")
    catalogue = [(station_line(sid(s), *place, "1.0", "STATION"),) for s, place in STATIONS.items()]
    spark.createDataFrame(catalogue, "line string").write.parquet(f"{path}/station_text.parquet")
    files = spark.createDataFrame([(f, n, f"2019-03-0{1 + (f > 'a.csv')} 00:00:00", line.replace("A,", f"{sid('A')},", 1)) for f, n, line in FILES], "source_file string, line_no bigint, delivered_ts string, line string")
    files.withColumn("delivered_ts", files.delivered_ts.cast("timestamp")).write.parquet(f"{path}/obs_files.parquet")
    return path


def spread(*groups):
    return tuple(statistics.pstdev(g) for g in groups)


def stations(**means):
    return [(sid(s), mean, *PLACES[s]) for s, mean in means.items()]


DAYS = {
    "project_measures": [(1, 30, 10, 20), (2, 40, 20, 30), (2, 40, 20, 30), (182, 90, 70, 80), (183, 90, 60, 80), (1, 20, 0, 10)],
    "monthly_mean_high": [(1, 32.5), (7, 90)],
    "monthly_mean_low": [(1, 12.5), (7, 65)],
    "monthly_low_series": [(1, 12.5), (7, 65)],
    "monthly_high_low_series": [(1, "high", 32.5), (1, "low", 12.5), (7, "high", 90), (7, "low", 65)],
    "monthly_means_by_site": [("S1", 1, 110 / 3, 50 / 3, 3), ("S1", 7, 90, 70, 1), ("S2", 1, 20, 0, 1), ("S2", 7, 90, 60, 1)],
    "yearly_high_totals_by_site": [("S1", 2000, 110, 3, 110 / 3), ("S1", 2001, 90, 1, 90), ("S2", 2001, 110, 2, 55)],
    "preview_yearly_totals": [(2000, 110, 3, 110 / 3), (2001, 200, 3, 200 / 3)],
    "preview_daily_rows": [
        ("a.txt", 2, 1, 1, 1, "S1", 2000, 0, 0, 20, 30, 10), ("a.txt", 3, 2, 2, 1, "S1", 2000, 1, 2, 30, 40, 20),
        ("a.txt", 4, 2, 2, 1, "S1", 2000, 1, 2, 30, 40, 20), ("a.txt", 5, 1, 182, 7, "S1", 2001, 0, 0, 80, 90, 70),
        ("b.txt", 1, 2, 183, 7, "S2", 2001, 3, 0, 80, 90, 60),
    ],
    "hottest_days_by_site": [("S1", 2001, 182, 90), ("S2", 2001, 183, 90)],
    "temperature_spread_by_site": [
        ("S1", *spread((30, 40, 40, 90), (10, 20, 20, 70), (20, 30, 30, 80))), ("S2", *spread((90, 20), (60, 0), (80, 10))),
    ],
    "daily_weather_report_by_site": [
        ("S1", 90, 2001, 182, 2001, 182, 4, 2, 50, 80, 40, *spread((30, 40, 40, 90), (10, 20, 20, 70), (20, 30, 30, 80))),
        ("S2", 90, 2001, 183, 2001, 183, 2, 1, 50, 90, 90, *spread((90, 20), (60, 0), (80, 10))),
    ],
    "daily_weather_report_field_match": [
        (95, "S1", 2001, 184, "S1", 2001, 184, 7, 3, 300 / 7, 170, 170 / 3,
         *spread((30, 40, 40, 90, 95, 90, 20), (10, 20, 20, 70, 75, 60, 0), (20, 30, 30, 80, 85, 80, 10))),
    ],
}


@pytest.mark.parametrize("name", DAYS)
def test_daily_jobs(spark, folder, name):
    assert_same_rows([tuple(r) for r in getattr(daily_jobs, name)(spark, folder).collect()], DAYS[name])


def test_pairs_keep_the_keys_of_both_sides(spark, folder):
    pairs = [("A", "2019-01-01", 100, 0), ("A", "2019-01-01", 200, 0), ("A", "2019-02-02", 300, 100), ("B", "2019-01-01", 120, 100)]
    pairs += [("C", "2019-01-01", 0, 0)] * 2
    got = observation_jobs.pair_on_condition(spark, folder).collect()
    assert_same_rows(got, [(sid(s), d, high, sid(s), d, low) for s, d, high, low in pairs])


def test_station_means(spark, folder):
    monthly = observation_jobs.station_monthly_mean_temperature(spark, folder).collect()
    assert_same_rows(monthly, [(sid("A"), 1, 45.5), (sid("A"), 2, 68.0), (sid("B"), 1, 51.8), (sid("C"), 1, 32.0)])
    # The first two highs are that of an unreadable date and 100, so a single pair is left.
    capped = observation_jobs.station_temperature_map_capped(spark, folder, n=2).collect()
    assert_same_rows(capped, stations(A=41.0))
    bands = {"A": (50.0, 55.0), "B": (50.0, 55.0), "C": (30.0, 35.0)}
    wanted = [(*row, *bands[row[0][0]]) for row in stations(A=53.0, B=51.8, C=32.0)]
    assert_same_rows(observation_jobs.station_temperature_bands_map(spark, folder).collect(), wanted)
    assert_same_rows(audit_jobs.quality_screened_station_map(spark, folder).collect(), stations(A=53.0, B=51.8))
    # The correction in the second file replaces the high of the first.
    assert_same_rows(audit_jobs.station_temperature_map_from_files(spark, folder).collect(), stations(A=50.0))


def test_audits(spark, folder):
    latest = audit_jobs.latest_observation_values(spark, folder).filter("sid LIKE 'A%'").drop("ingest_ts").collect()
    a = sid("A")
    assert_same_rows(latest, [(a, "2019-01-01", "TMAX", 200.0), (a, "2019-01-01", "TMIN", 0.0), (a, "2019-02-02", "TMAX", 300.0), (a, "2019-02-02", "TMIN", 100.0)])
    doubled = audit_jobs.duplicate_delivery_rows(spark, folder).select("sid", "element", "copies").collect()
    assert_same_rows(doubled, [(sid("C"), "TMIN", 2)])
    inventory = audit_jobs.station_inventory(spark, folder).filter("mtype = 'TMAX'").collect()
    assert_same_rows(inventory, [(a, "TMAX", "2019-01-01", "2019-02-02", 2, 31)] + [(sid(s), "TMAX", "2019-01-01", "2019-01-01", 1, 0) for s in "BC"])
    lines = [("x.txt", "same"), ("x.txt", "same"), ("x_resent.txt", "same"), ("x.txt", "only here"), ("y_resent.txt", "same")]
    overlap = site_file_overlap(spark.createDataFrame(lines, "source_file string, line string")).collect()
    assert_same_rows(overlap, [("x.txt", "x_resent.txt", "same", 2, 1, 1)])
