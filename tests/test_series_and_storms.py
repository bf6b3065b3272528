"""Gap filling, storms, breaks, normals, extremes and forecasts on hand-worked rows; every value is made up for the tests."""

import datetime
import math
import random

import numpy as np
import pytest

from meteoframe.operators import audits, site_series, spatial, sphere
from meteoframe.operators.components import linked_groups
from meteoframe.plans import climate_jobs
from tests.support import data_dir


def day(text):
    return datetime.date.fromisoformat(text)


def km(a, b):
    """The great-circle distance by the law of cosines on the unit vectors."""
    x, y = (np.array([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))]) for p, q in (a, b))
    return 6371 * math.atan2(np.linalg.norm(np.cross(x, y)), x @ y)


@pytest.mark.parametrize("radius", [100, 900, 9000, sphere.WHOLE_EARTH_KM])
def test_neighbours_equal_all_distances(spark, radius):
    draw = random.Random(4)
    places = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.1, 179.9), (89.5, -170.0)]
    places += [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(120)]
    stations = spark.createDataFrame([(f"S{i:03d}", *p) for i, p in enumerate(places)], "sid string, lat double, lon double")
    got = {(r.sid, r.other_sid): r.km for r in sphere.neighbours(stations, stations, radius).collect()}
    wanted = {(f"S{i:03d}", f"S{j:03d}"): km(p, q) for i, p in enumerate(places) for j, q in enumerate(places)}
    assert got.keys() == {k for k, d in wanted.items() if d <= radius}
    assert all(abs(d - wanted[k]) < 1e-3 for k, d in got.items())


def test_gaps_are_filled_from_the_nearest(spark):
    # One degree of longitude on the equator is 111.19 km; F lies on the other side of the earth.
    places = {"A": 0.0, "B": 1.0, "C": -1.0, "D": 30.0, "E": 40.0, "F": 180.0}
    stations = spark.createDataFrame([(s, 0.0, x) for s, x in places.items()], "sid string, lat double, lon double")
    first = [(s, day("2019-03-01"), 100.0) for s in "ABCDEF"] + [("A", day("2019-03-04"), 110.0), ("X", day("2019-03-02"), 999.0)]
    second = [(s, day("2019-03-02"), v) for s, v in zip("BCDEF", (10.0, 20.0, 30.0, 40.0, 50.0))]
    highs = spark.createDataFrame(first + second, "sid string, date date, tmax double")
    got = {(r.sid, str(r.date)[8:]): tuple(r)[2:5] for r in spatial.complete_daily_highs(highs, stations, wanted=3).collect()}
    assert got["A", "02"] == (20.0, True, 3) and got["A", "03"] == (None, True, 0) and got["A", "04"] == (110.0, False, 0)
    assert len(got) == 4 + 5 * 2
    far = spatial.complete_daily_highs(highs, stations, wanted=5).filter("sid = 'A' and date = '2019-03-02'").first()
    assert (far.tmax, far.neighbours) == (30.0, 5) and abs(far.farthest_km - math.pi * 6371) < 1e-6


def test_dense_stations_search_small_rings(spark):
    # A dense network of 20 by 20 stations and twelve far ones; every station misses one of four days.
    draw = random.Random(8)
    places = [(50 + i / 20 + draw.uniform(0, 0.01), 10 + j / 20) for i in range(20) for j in range(20)]
    places += [(-80.0 + 13 * i, draw.uniform(-180, 180)) for i in range(12)]
    stations = spark.createDataFrame([(f"S{i:03d}", *p) for i, p in enumerate(places)], "sid string, lat double, lon double").cache()
    rings = spatial.first_rings(stations, 10)
    assert rings.count() == 412 and sphere.neighbours_in_rings(rings, stations, spatial.RINGS_KM).count() < 412 * 200

    values = {(i, d): float(draw.randrange(400)) for i in range(412) for d in (1, 2, 3, 4) if d in (1, 4) or d != 2 + i % 2}
    rows = [(f"S{i:03d}", day(f"2019-03-0{d}"), v) for (i, d), v in values.items()]
    highs = spark.createDataFrame(rows, "sid string, date date, tmax double")
    got = {(r.sid, r.date.day): r for r in spatial.complete_daily_highs(highs, stations, few=0).filter("filled").collect()}
    assert len(got) == 412
    for i in (0, 57, 210, 399, *range(400, 412)):
        d = 2 + i % 2
        nearest = sorted((km(places[i], places[j]), j) for j in range(412) if (j, d) in values)[:5]
        row = got[f"S{i:03d}", d]
        assert row.neighbours == 5 and abs(row.farthest_km - nearest[-1][0]) < 1e-3
        assert abs(row.tmax - sum(values[j, d] for _, j in nearest) / 5) < 1e-9


def test_storms_link_days_and_neighbours(spark):
    stations = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.0, 0.8), ("C", 0.0, 1.6), ("D", 50.0, 0.0)], "sid string, lat double, lon double")
    rain = [("B", 1, 100.0), ("A", 2, 150.0), ("A", 3, 120.0), ("C", 2, 300.0), ("A", 5, 110.0), ("D", 2, 200.0), ("X", 2, 500.0), ("C", 4, 101.0)]
    reports = spark.createDataFrame([(s, day(f"2019-03-0{d}"), v) for s, d, v in rain], "sid string, date date, value double")
    got = sorted((str(r.start_date)[8:], r.first_sid, str(r.end_date)[8:], r.stations, r.reports, r.wettest) for r in spatial.rain_storms(reports, stations).collect())
    # C lies 178 km from A, so only B joins them; what falls on the 4th and 5th is linked to nothing.
    assert got == [("01", "B", "03", 3, 4, 300.0), ("02", "D", "02", 1, 1, 200.0), ("04", "C", "04", 1, 1, 101.0), ("05", "A", "05", 1, 1, 110.0)]


def test_long_chains_form_one_group(spark):
    steps = list(range(300))
    random.Random(2).shuffle(steps)
    chain = [(f"{a:04d}", f"{b:04d}") for a, b in zip(steps, steps[1:])] + [("9001", "9000")]
    got = {r.node: r.first for r in linked_groups(spark.createDataFrame(chain, "a string, b string")).collect()}
    assert got == {f"{i:04d}": "0000" for i in range(300)} | {"9000": "9000", "9001": "9000"}


def test_breaks_of_a_moved_sensor(spark):
    # Twelve days are too few for January 2003; from 2002 on the sensor reads ten degrees more.
    noise = random.Random(1)
    rows = [("A", y, m, 50.0 + 3 * m + (10 if y >= 2002 else 0) + noise.uniform(-1, 1)) for y in range(2000, 2004) for m in range(1, 13) for _ in range(21)]
    rows = [r for r in rows if r[1:3] != (2003, 1)] + [("A", 2003, 1, 50.0)] * 12 + [("B", 2000, 5, 7.0)] * 20
    found = site_series.site_temperature_breaks(spark.createDataFrame(rows, "site string, year int, month int, tave double")).orderBy("site", "first_year").collect()
    assert [tuple(r)[:6] for r in found] == [("A", 2000, 1, 2001, 12, 24), ("A", 2002, 1, 2003, 12, 23), ("B", 2000, 5, 2000, 5, 1)]
    assert found[0].shift is None and abs(found[1].shift - 10) < 0.7 and (found[2].level, found[2].shift) == (0.0, None)


def test_best_cuts_equal_a_search_over_all_cuts():
    draw = np.random.default_rng(3)
    for _ in range(60):
        values = np.round(np.r_[draw.normal(0, 1, 4), draw.normal(draw.integers(0, 5), 1, 5)], 1)
        n, price = len(values), np.mean(np.diff(values) ** 2) * math.log(len(values))
        ways = []
        for mask in range(1 << (n - 1)):
            starts = [0, *[i for i in range(1, n) if mask >> (i - 1) & 1]]
            parts = np.split(values, starts[1:])
            ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (len(parts) - 1), 9), len(parts), starts))
        assert site_series.best_cuts(values) == min(ways)[2]
    assert site_series.best_cuts(np.zeros(5)) == [0]


def test_normals_cross_the_year(spark):
    daily = [("A", day("2000-12-31"), 10.0), ("A", day("2001-12-31"), 20.0), ("A", day("2002-01-05"), 30.0), ("A", day("2002-06-01"), 90.0)]
    table = spark.createDataFrame(daily, "site string, date date, tmax double")
    got = {r.doy: tuple(r)[2:] for r in site_series.site_daily_normals(table).collect()}
    assert got[1] == (3, 10.0, 20.0, 30.0) and got[358] == (2, 10.0, 10.0, 20.0) and got[12] == (1, 30.0, 30.0, 30.0)
    assert got[152] == (1, 90.0, 90.0, 90.0) and len(got) == 12 + 8 + 15


def test_normals_shuffle_no_copies_of_a_high(spark):
    table = spark.createDataFrame([("A", day("2000-12-31"), 10.0)], "site string, date date, tmax double")
    plan = site_series.site_daily_normals(table)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(site") == plan.count("Exchange") == 1 and "Generate" not in plan


def test_normals_of_missing_and_negative_values(spark):
    # Missing highs count as the lowest, rows without a site form one of their own, and -0.0 reads 0.0.
    daily = [("A", day(f"200{y}-06-01"), high) for y, high in enumerate([None, None, None, 5.0, -0.0, -3.0])]
    daily += [(None, day("2000-12-31"), 7.0), (None, day("2001-12-31"), 8.0), ("B", day("2001-03-01"), None)]
    table = spark.createDataFrame(daily, "site string, date date, tmax double")
    got = {(r.site, r.doy): tuple(r)[2:] for r in site_series.site_daily_normals(table).collect()}
    assert got["A", 152] == (6, -3.0, -3.0, 5.0)
    assert got[None, 365] == got[None, 7] == (2, 7.0, 7.0, 8.0) and got["B", 60] == (1, None, None, None)
    assert len(got) == 16 + 15 + 15 and str(site_series.smallest_reaching(np.array([-0.0]), (50,))[0]) == "0.0"
    assert site_series.site_daily_normals(table.limit(0)).count() == 0


def test_indices_of_a_short_year(spark):
    rows = [
        ("2001-01-01", 30.0, 20.0, 2.0), ("2001-01-02", 40.0, 31.9, 0.0), ("2001-01-05", 50.0, 32.0, 1.0), ("2001-01-06", 50.0, 40.0, 3.0),
        ("2001-07-01", 80.0, 69.0, 0.0), ("2001-07-02", 77.0, 31.0, 0.0), ("2001-07-03", 77.0, 68.0, 0.9), ("2002-01-01", 60.0, 50.0, 5.0),
    ]
    table = spark.createDataFrame([("A", day(d), *v) for d, *v in rows], "site string, date date, tmax double, tmin double, precip double")
    first, second = site_series.site_climate_indices(table).orderBy("year").collect()
    assert tuple(first) == ("A", 2001, 7, 3, 1, 1, 1, 3, 4.0, 3, 2, day("2001-01-02"), day("2001-07-02"))
    assert tuple(second) == ("A", 2002, 1, 0, 0, 0, 0, 1, 5.0, 0, 1, None, None)


def test_hundred_year_level_of_known_moments():
    # For a Gumbel distribution with scale 1 the third L-moment ratio is 0.1699, and the level has a closed form.
    scale, centre = 3.0, 80.0
    moments = [(centre + scale * (np.euler_gamma + math.log(r + 1))) / (r + 1) for r in range(3)]
    level = centre - scale * math.log(-math.log(0.99))
    assert abs(site_series.extreme_level(*moments) - level) < 0.01


def test_equal_maxima_are_their_own_level(spark):
    daily = [("A", datetime.date(2000 + y, 1, 1) + datetime.timedelta(i), 70.0) for y in range(10) for i in range(330)]
    daily += [("B", datetime.date(2000 + y, 1, 1), 70.0) for y in range(10)]
    table = spark.createDataFrame(daily, "site string, date date, tmax double")
    assert [tuple(r) for r in site_series.hundred_year_highs(table).collect()] == [("A", 10, 70.0, 70.0)]


def test_suspect_values_fail_the_right_checks(spark):
    rows = [
        ("TMAX", 1, 100.0), ("TMAX", 2, 600.0), ("TMAX", 3, 300.0), ("TMAX", 9, 120.0), ("TMIN", 1, 101.0), ("TMIN", 2, 90.0),
        ("TMIN", 3, -9999.0), ("TMIN", 9, 119.0), ("TMAX", 10, -100.0), ("PRCP", 1, 9999.0),
    ]
    latest = spark.createDataFrame([("S", day(f"2019-01-{d:02d}"), m, v) for m, d, v in rows], "sid string, date date, mtype string, value double")
    got = {(r.mtype, r.date.day): tuple(r)[4:] for r in audits.suspect_temperatures(latest).collect()}
    assert got == {
        ("TMAX", 1): (False, True, False), ("TMIN", 1): (False, True, False), ("TMAX", 2): (True, False, False),
        ("TMIN", 3): (True, False, False), ("TMAX", 3): (False, False, True),
    }


def test_forecasts_beat_the_day_before_and_see_no_future(spark):
    job = climate_jobs.next_day_high_forecast(spark, data_dir("sf0.1"))
    ours, before = job.selectExpr("avg(abs(forecast - tmax))", "avg(abs(previous_tmax - tmax))").first()
    assert ours <= 0.9 * before
    start = day("2009-12-20")
    known = [("A", start + datetime.timedelta(i), 20.0 + i % 7) for i in range(40)]
    columns = "site string, date date, tmax double"
    later = [(s, d, 99.0 if d >= day("2010-01-15") else t) for s, d, t in known]
    first, second = ({r.date: r.forecast for r in site_series.next_day_high_forecast(spark.createDataFrame(x, columns).selectExpr("*", "0D AS tmin", "0D AS precip")).collect()} for x in (known, later))
    assert all(abs(first[d] - second[d]) < 1e-9 for d in first if d <= day("2010-01-15")) and len(first) == 28
    young = site_series.next_day_high_forecast(spark.createDataFrame([("A", day("2012-01-01"), 5.0), ("A", day("2012-01-04"), 6.0)], columns)).collect()
    assert [tuple(r)[2:] for r in young] == [(6.0, 5.0, 5.0)]
