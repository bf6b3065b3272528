"""Every batch job against its result SQL run by DuckDB on the same tables."""

import pytest

from meteoframe.plans import  observation_jobs
from meteoframe.plans.result_sql import available, result_sql
from tests.support import assert_same_rows, data_dir, duck_rows

# SQL files that only serve as building blocks of other statements.
HELPERS = {"station_line_status", "daily_line_fields", "field_match_days", "capped_sides", "map_extent", "located_latest", "site_days", "timed_temperatures"}
# Jobs whose row order is part of the result.
ORDERED = {"monthly_means_sorted"}
# Jobs checked elsewhere because they are not plain batch jobs.
ELSEWHERE = {"incremental_station_means", "rain_spells"}

JOBS = sorted(set(available()) - HELPERS - ELSEWHERE)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_caps_that_cut(spark, folder):
    """The caps cut nothing at 100000 rows here, so check them at 500 rows."""
    path = data_dir(folder)
    capped = observation_jobs.cap_measurements(spark, path, n=500)
    names, expected = duck_rows(path, result_sql("cap_measurements").replace("LIMIT 100000", "LIMIT 500"))
    assert capped.columns == names
    assert_same_rows(capped.collect(), expected)
    station_map = observation_jobs.station_temperature_map_capped(spark, path, n=500)
    names, expected = duck_rows(path, result_sql("station_temperature_map_capped").replace("LIMIT 100000", "LIMIT 500"))
    assert_same_rows(station_map.collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_salted_pairing_on_real_tables(spark, folder):
    """With a tiny hot threshold most busy station-days are salted; the pairs stay the same."""
    from meteoframe.operators import observations as ops

    path = data_dir(folder)
    obs = observation_jobs.observations(spark, path)
    names, expected = duck_rows(path, result_sql("pair_measurements"))
    assert_same_rows(ops.pair_measurements(obs, hot_pairs=5).collect(), expected)
    names, expected = duck_rows(path, result_sql("pair_on_condition"))
    assert_same_rows(ops.pair_on_condition(obs, hot_pairs=5).collect(), expected)
