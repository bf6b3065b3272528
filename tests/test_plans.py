"""Physical plans of the headline jobs: pruned, pushed down and free of Python."""

import pytest

from meteoframe.plans import daily_jobs, observation_jobs
from tests.support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        observation_jobs.station_temperature_map,
        observation_jobs.pair_measurements,
        daily_jobs.daily_weather_report,
        daily_jobs.temperature_bands,
    ],
)
def test_no_python_in_plans(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_flagship_scan_is_pruned_and_filtered(spark):
    text = plan_text(observation_jobs.station_temperature_map(spark, data_dir("sf0.001")))
    assert "PushedFilters: [In(element, [TMAX,TMIN])" in text or "In(element, [TMAX,TMIN])" in text
    assert "ReadSchema: struct<sid:string,obs_date:string,element:string,value:string>" in text
    assert "SinglePartition" not in text


def test_daily_report_is_one_aggregation(spark):
    text = plan_text(daily_jobs.daily_weather_report(spark, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1


def test_flagship_shuffles_only_station_days_and_stations(spark):
    """One exchange on (sid, date) and one on sid; the catalogue is joined without a shuffle here."""
    df = observation_jobs.station_temperature_map(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("HashAggregate") == 4
    final = plan_text(df)
    assert final.count("Exchange hashpartitioning(sid#") + final.count("Exchange hashpartitioning(sid,") <= 2
    assert "SortMergeJoin" not in final


def test_capped_map_reads_the_observations_once_more_after_two_counts(spark):
    """Two count jobs find the cutoffs of both sides; the map itself then scans observations and catalogue once."""
    text = plan_text(observation_jobs.station_temperature_map_capped(spark, data_dir("sf0.001"), n=500))
    assert text.count("FileScan parquet") == 2
