"""Properties checked against plain-Python versions over many generated inputs."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meteoframe.functions.bands import nice_step
from meteoframe.plans import observation_jobs
from meteoframe.operators import observations as ops
from meteoframe.sources.tables import read_table
from meteoframe.sources.observations import observations_from_records
from tests.support import assert_same_rows, data_dir


def brute_force_step(lo: float, hi: float, max_bins: int) -> float:
    best = None
    for n in range(-12, 14):
        for m in (1.0, 2.0, 5.0):
            s = m * 10.0**n if n >= 0 else m / 10.0 ** (-n)
            if math.ceil(hi / s) - math.floor(lo / s) <= max_bins and (best is None or s < best):
                best = s
    return best


extents = st.tuples(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.floats(min_value=1e-3, max_value=1e6, allow_nan=False)
).map(lambda t: (t[0], t[0] + t[1]))


@settings(max_examples=5, deadline=None)
@given(st.lists(extents, min_size=20, max_size=60), st.sampled_from([2, 5, 10]))
def test_band_step_is_the_smallest_round_step(spark, cases, max_bins):
    df = spark.createDataFrame(cases, "lo double, hi double")
    got = df.select("lo", "hi", nice_step(F.col("lo"), F.col("hi"), max_bins).alias("step")).collect()
    for r in got:
        assert r.step == brute_force_step(r.lo, r.hi, max_bins)


def test_station_map_does_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    records = read_table(spark, folder, "weather_obs")
    shuffled = observations_from_records(records.repartition(13))
    catalogue = observation_jobs.read_station_lines(spark, folder)
    got = ops.station_temperature_map(ops.measurement_day_totals(shuffled), catalogue)
    assert_same_rows(got.collect(), observation_jobs.station_temperature_map(spark, folder).collect())


def test_first_rows_against_a_full_sort(spark):
    """The cutoff search gives the same rows as sorting everything, for many n."""
    from meteoframe.operators.observations import first_rows, name_measurement

    named = name_measurement(observation_jobs.observations(spark, data_dir("odd")), "TMAX", "tmax")
    rows = [tuple(r) for r in named.collect()]

    def key(r):
        return tuple((v is not None, v) for v in r)

    ordered = sorted(rows, key=key)
    assert any(r[1] is None for r in rows) and any(r[2] is None for r in rows)
    for n in (1, 2, 7, 100, 1234, len(rows) - 1, len(rows), len(rows) + 5):
        got = [tuple(r) for r in first_rows(named, n, ["sid", "date", "tmax"]).collect()]
        assert sorted(got, key=key) == ordered[:n]
