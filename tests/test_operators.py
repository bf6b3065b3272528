"""Operators on the hand-written inputs, with values worked out by hand."""

import os

import pytest

from pyspark.sql import functions as F

from meteoframe.operators import charts, daily
from meteoframe.operators import observations as ops
from meteoframe.sources import read_days, read_observation_csv, read_station_lines
from tests import fixtures
from tests.test_readers import daily_df


@pytest.fixture()
def days(spark):
    return read_days(daily_df(spark))


def test_hottest_day_statistics(days):
    assert daily.max_temperature(days).first()[0] == 90.0
    assert sorted(r.doy for r in daily.hottest_days(days).collect()) == [182, 183]
    assert daily.hottest_day_first(days).first().doy == 182
    assert daily.hottest_day_last(days).first().doy == 183


def test_rainy_statistics(days):
    share = daily.rainy_day_share(days).first()
    assert (share.rainy_days, share.total_days, share.rainy_pct) == (2, 4, 50.0)
    assert sorted(r.tmax for r in daily.rainy_day_highs(days).collect()) == [40.0, 90.0]
    totals = daily.rainy_high_totals(days).first()
    assert (totals.tmax_sum, totals.rainy_days) == (130.0, 2)
    assert daily.rainy_high_mean(days).first()[0] == 65.0


def test_rainy_threshold_ignores_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (0.99,)], "precip double")
    assert daily.rainy_days(df).count() == 1


def test_monthly_yearly_and_spread(days):
    monthly = {r.month: (r.mean_tmax, r.mean_tmin) for r in daily.monthly_means(days).collect()}
    assert monthly == {1: (35.0, 15.0), 7: (90.0, 65.0)}
    sorted_months = [r.month for r in daily.sort_by_month(daily.monthly_means(days)).collect()]
    assert sorted_months == [1, 7]
    yearly = {r.year: (r.tmax_sum, r.day_count, r.tmax_mean) for r in daily.yearly_high_totals(days).collect()}
    assert yearly == {2000: (70.0, 2, 35.0), 2001: (180.0, 2, 90.0)}
    spread = daily.temperature_spread(days).first()
    assert round(spread.tmax_stddev, 6) == 27.726341
    assert round(spread.tmin_stddev, 6) == 25.495098
    assert round(spread.tave_stddev, 6) == 26.545951


def test_report_in_one_row(days):
    r = daily.daily_weather_report(days).first()
    assert (r.max_tmax, r.first_doy, r.last_doy, r.total_days, r.rainy_days) == (90.0, 182, 183, 4, 2)
    assert (r.rainy_pct, r.rainy_tmax_sum, r.rainy_tmax_mean) == (50.0, 130.0, 65.0)


def test_report_on_no_days(days):
    r = daily.daily_weather_report(days.limit(0)).first()
    assert (r.total_days, r.rainy_days, r.rainy_tmax_sum) == (0, 0, 0.0)
    assert r.max_tmax is None and r.first_site is None and r.rainy_pct is None and r.tmax_stddev is None
    assert daily.hottest_day_first(days.limit(0)).count() == 0


def test_histogram_edges(spark):
    # Made-up highs around the bucket edges.
    values = [(-21.0,), (-20.0,), (106.0,), (107.0,), (108.0,), (30.0,), (float("nan"),)]
    df = spark.createDataFrame(values, "tmax double")
    h = {r.bucket_start: r.day_count for r in daily.temperature_histogram(df).collect()}
    assert len(h) == 127 and h[-20.0] == 1 and h[106.0] == 2 and h[30.0] == 1
    assert sum(h.values()) == 4


def test_bands_round_edges(spark):
    df = spark.createDataFrame([(-3.2,), (10.0,), (80.7,), (None,)], "tave double")
    rows = {r.tave: (r.bin_start, r.bin_end) for r in charts.temperature_bands(df, "tave").collect()}
    assert rows[-3.2] == (-50.0, 0.0) and rows[80.7] == (50.0, 100.0) and rows[None] == (None, None)
    exact = spark.createDataFrame([(0.0,), (50.0,), (100.0,)], "x double")
    got = {r.x: (r.bin_start, r.bin_end) for r in charts.temperature_bands(exact, "x").collect()}
    assert got[100.0] == (80.0, 100.0) and got[0.0] == (0.0, 20.0)
    flat = spark.createDataFrame([(7.0,), (7.0,)], "x double")
    assert {(r.bin_start, r.bin_end) for r in charts.temperature_bands(flat, "x").collect()} == {(7.0, 7.0)}


def test_colour_scales(spark):
    df = spark.createDataFrame([(-5.0,), (0.0,), (25.0,), (50.0,), (75.0,), (100.0,), (130.0,), (None,)], "tave double")
    got = {r.tave: (r.red, r.green, r.blue) for r in charts.temperature_colours(df).collect()}
    assert got[-5.0] == (0, 0, 255) and got[25.0] == (0, 128, 128) and got[50.0] == (0, 255, 0)
    assert got[75.0] == (128, 128, 0) and got[130.0] == (255, 0, 0) and got[None] == (None, None, None)
    pts = spark.createDataFrame([(1.0, 2.0, 100), (1.0, 2.0, 1500), (1.0, 2.0, 2500)], "lon double, lat double, prediction int")
    colours = {r.prediction: (r.red, r.green, r.blue) for r in charts.cluster_points(pts).collect()}
    assert colours == {100: (26, 0, 230), 1500: (128, 128, 0), 2500: (0, 255, 0)}


def flagship_inputs(spark, scratch):
    path = os.path.join(scratch, "obs.csv")
    with open(path, "w") as f:
        f.write(fixtures.OBSERVATION_CSV)
    obs = read_observation_csv(spark, path)
    lines = spark.createDataFrame([(x,) for x in fixtures.STATION_LINES], "line string")
    return obs, read_station_lines(lines)


def test_station_temperature_map(spark, scratch):
    obs, catalogue = flagship_inputs(spark, scratch)
    got = {r.sid: r.tave for r in ops.station_temperature_map(ops.measurement_day_totals(obs), catalogue).collect()}
    assert got == {"STN00000001": 50.0, "STN00000002": 18.5, "STN00000003": None}
    means = sorted(
        (r.sid, r.tave) for r in ops.daily_mean_fahrenheit(ops.pair_measurements(obs)).collect() if r.tave is not None
    )
    assert means == [("STN00000001", 41.0), ("STN00000001", 59.0), ("STN00000002", 14.0), ("STN00000002", 23.0), ("STN00000009", 77.0)]
    counts = {r.sid: tuple(r)[1:] for r in ops.station_pair_counts(ops.measurement_day_totals(obs)).collect()}
    assert counts["STN00000002"] == (2, 1, 2, 1)
    assert counts["STN00000001"] == (3, 2, 2, 2)


def test_salted_pairing_equals_plain_join(spark, scratch):
    obs, _ = flagship_inputs(spark, scratch)
    plain = ops.pair_measurements(obs)
    salted = ops.pair_measurements(obs, hot_pairs=1)
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_capped_sides(spark, scratch):
    obs, catalogue = flagship_inputs(spark, scratch)
    highs = ops.cap_measurements(ops.name_measurement(obs, "TMAX", "tmax"), 2)
    assert [r.sid for r in highs.collect()] == ["STN00000001", "STN00000001"]


def test_results_do_not_depend_on_partitioning(days):
    once = daily.daily_weather_report(days).first()
    spread = daily.daily_weather_report(days.repartition(7)).first()
    assert once == spread


def test_salted_join_with_uneven_hot_keys(spark):
    from meteoframe.operators.skew import hot_keys, salted_equi_join

    # A key with 40 x 30 rows, one with 5 x 4, one with 1 x 50, and keys without a partner.
    left = [("a", i) for i in range(40)] + [("b", i) for i in range(5)] + [("c", 1), ("e", 1)]
    right = [("a", -i) for i in range(30)] + [("b", -i) for i in range(4)] + [("d", 1)] + [("e", i) for i in range(50)]
    counts = spark.createDataFrame([("a", 40, 30), ("b", 5, 4), ("c", 1, 0), ("e", 1, 50)], "k string, l int, r int")
    l_df = spark.createDataFrame(left, "k string, x int")
    r_df = spark.createDataFrame(right, "k string, y int")
    plain = sorted(map(tuple, l_df.join(r_df, "k").collect()))
    for hot_pairs in (1, 10, 100, 10_000):
        salted = salted_equi_join(l_df, r_df, ["k"], hot_keys(counts, ["k"], "l", "r", hot_pairs))
        assert salted.columns == ["k", "x", "y"]
        assert sorted(map(tuple, salted.collect())) == plain


def test_a_busy_day_of_equal_values_is_split(spark):
    """Rows that differ only in their delivery time still go to many tasks."""
    from meteoframe.operators.observations import pair_measurements

    rows = spark.range(600).selectExpr(
        "'S1' AS sid", "DATE'2020-07-01' AS date", "IF(id % 2 = 0, 'TMAX', 'TMIN') AS mtype", "100D AS value", "id AS delivered"
    )
    pairs = pair_measurements(rows, hot_pairs=400)
    assert pairs.columns == ["sid", "date", "tmax", "tmin"]
    per_task = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in per_task) == 300 * 300
    assert len(per_task) > 4


def test_pairing_shuffles_each_side_once_when_no_day_is_busy(spark):
    from meteoframe.plans import observation_jobs
    from tests.support import data_dir

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = observation_jobs.pair_measurements(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2


def test_statistics_agree_with_each_other(spark):
    """The hottest day and rainy-day figures found in different ways agree."""
    from meteoframe.plans import daily_jobs
    from tests.support import data_dir

    folder = data_dir("sf0.01")
    top = daily_jobs.max_temperature(spark, folder).first()[0]
    hottest = {(r.site, r.year, r.doy) for r in daily_jobs.hottest_days(spark, folder).collect()}
    for row in (daily_jobs.hottest_day_first(spark, folder).first(), daily_jobs.hottest_day_last(spark, folder).first()):
        assert row.tmax == top and (row.site, row.year, row.doy) in hottest
    totals = daily_jobs.rainy_high_totals(spark, folder).first()
    mean = daily_jobs.rainy_high_mean(spark, folder).first()[0]
    share = daily_jobs.rainy_day_share(spark, folder).first()
    assert totals.rainy_days == share.rainy_days
    assert abs(totals.tmax_sum / totals.rainy_days - mean) < 1e-9
