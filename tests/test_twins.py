"""Stations that report under two ids; every reading is made up for the tests."""

import datetime
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.operators.audits import daily_values
from meteoframe.operators.twins import _signs, equal_series, stations_under_two_ids
from meteoframe.plans import audit_jobs
from tests.support import data_dir

START = datetime.date(2019, 1, 1)


def series(sid, values, first=0):
    return [(sid, START + datetime.timedelta(first + i), float(v)) for i, v in enumerate(values) if v is not None]


@pytest.mark.parametrize("tile_stations", [2, 500])
def test_pairs_need_enough_common_and_equal_dates(spark, tile_stations):
    draw = random.Random(6)
    base = [draw.randrange(-100, 300) for _ in range(60)]
    rows = series("A", base)
    rows += series("B", [v + (i < 3) for i, v in enumerate(base[:30])])  # 27 of 30 are equal
    rows += series("C", [v + (i < 4) for i, v in enumerate(base[:30])])  # 26 of 30
    rows += series("D", base[:29])  # too few dates
    rows += series("E", [v if i % 2 else None for i, v in enumerate(base)])  # every other date
    rows += series("F", base, first=1)  # the same values a day later
    table = spark.createDataFrame(rows, "sid string, date date, tmax double").repartition(3)
    got = sorted(tuple(r) for r in stations_under_two_ids(table, tile_stations=tile_stations).collect())
    # B and C share all 30 dates, and differ on the fourth only.
    assert got == [("A", "B", 30, 27), ("A", "E", 30, 30), ("B", "C", 30, 29)]
    assert stations_under_two_ids(table.filter("sid = 'X'")).count() == 0


def test_a_copied_station_is_found(spark):
    latest = audit_jobs.latest_observation_values(spark, data_dir("sf0.01"))
    highs = daily_values(latest, "TMAX", "tmax")
    sid = highs.groupBy("sid").count().orderBy(F.desc("count"), "sid").first()["sid"]
    copied = highs.filter(F.col("sid") == sid).withColumn("sid", F.lit("ZZ_COPY"))
    found = stations_under_two_ids(highs.unionByName(copied), tile_stations=20)
    assert found.filter((F.col("sid") == sid) & (F.col("other_sid") == "ZZ_COPY")).count() == 1


def test_products_of_signs_miss_no_pair_and_rule_out_most_others():
    draw = np.random.default_rng(4)
    first = draw.integers(-3, 300, (700, 90)).astype(float)
    first[draw.random(first.shape) < 0.3] = np.nan
    second = np.where(draw.random(first.shape) < 0.08, first + 1, first)
    second[0] = np.where(second[0] == 0, -0.0, second[0])
    common = ~np.isnan(first)[:, None] & ~np.isnan(second)[None]
    shared, equal = common.sum(axis=2), (first[:, None] == second[None]).sum(axis=2)
    expected = {(i, j, shared[i, j], equal[i, j]) for i, j in np.argwhere((shared >= 30) & (equal >= 0.9 * shared - 1e-6))}
    assert len(expected) > 300
    assert set(equal_series(first, second, 30, 0.9)) == expected
    reached = _signs(first) @ _signs(second).T >= 0.8 * shared - 0.01
    assert reached.sum() < 2 * len(first)
