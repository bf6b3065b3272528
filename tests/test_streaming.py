"""Streaming and incremental jobs: final results equal the batch jobs, across restarts."""

import json
import os

from pyspark.sql import functions as F

from meteoframe.operators import observations as ops
from meteoframe.plans import daily_jobs, observation_jobs
from meteoframe.sources.observations import observations_from_records
from meteoframe.plans.result_sql import result_sql
from meteoframe.streaming import daily_stream, incremental, observation_stream, rain_stream
from meteoframe.streaming.store import DayTotalsStore
from tests.support import assert_same_rows, data_dir, duck_rows

SMALL = "sf0.001"


def stage_deliveries(spark, folder, first_half: bool | None):
    """Write the observation table as one file per group of delivery batches."""
    obs = spark.read.parquet(os.path.join(data_dir(SMALL), "weather_obs.parquet"))
    obs = obs.withColumn("delivery", F.floor((F.col("batch_id") - F.lit(10_000_000)) / F.lit(250)))
    if first_half is not None:
        obs = obs.filter((F.col("delivery") < 4) if first_half else (F.col("delivery") >= 4))
    obs.repartition("delivery").write.mode("append").partitionBy("delivery").parquet(folder)


def test_station_map_stream_resumes_without_double_counting(spark, scratch):
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    stage_deliveries(spark, landing, first_half=True)
    observation_stream.start_station_map_stream(spark, landing, store, ckpt, max_files_per_trigger=2).awaitTermination()
    stage_deliveries(spark, landing, first_half=False)
    query = observation_stream.start_station_map_stream(spark, landing, store, ckpt, max_files_per_trigger=2)
    query.awaitTermination()
    # The store knows the stream by the id that it keeps across restarts, not by its place.
    assert {r.stream for r in spark.read.parquet(f"{store}/commits").collect()} == {query.id}
    catalogue = observation_jobs.read_station_lines(spark, data_dir(SMALL))
    got = observation_stream.station_map(spark, store, catalogue)
    expected = observation_jobs.station_temperature_map(spark, data_dir(SMALL))
    assert_same_rows(got.collect(), expected.collect())


def test_daily_means_stream_emits_each_pair_once(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    stage_deliveries(spark, landing, first_half=True)
    observation_stream.start_daily_means_stream(spark, landing, out, ckpt, max_files_per_trigger=3).awaitTermination()
    stage_deliveries(spark, landing, first_half=False)
    observation_stream.start_daily_means_stream(spark, landing, out, ckpt, max_files_per_trigger=3).awaitTermination()
    got = observation_stream.daily_means(spark, out)
    expected = observation_jobs.daily_mean_fahrenheit(spark, data_dir(SMALL))
    assert_same_rows(got.collect(), expected.collect())


def test_daily_means_stream_keeps_its_state_on_disk_in_a_partition_per_core(spark, scratch):
    stage_deliveries(spark, f"{scratch}/landing", first_half=True)
    names = ("spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass")
    before = [spark.conf.get(n, None) for n in names]
    spark.conf.set(names[0], "50")
    try:
        observation_stream.start_daily_means_stream(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
        assert spark.conf.get(names[0]) == "50"
    finally:
        spark.conf.set(names[0], before[0])
    assert spark.conf.get(names[1], None) == before[1]
    with open(f"{scratch}/ckpt/offsets/0") as f:
        kept = json.loads(f.read().splitlines()[1])["conf"]
    assert int(kept[names[0]]) == spark.sparkContext.defaultParallelism
    assert kept[names[1]].endswith("RocksDBStateStoreProvider")


def test_daily_report_stream(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    text = spark.read.parquet(os.path.join(data_dir(SMALL), "daily_text.parquet"))
    text.repartition(3, "source_file").write.parquet(landing)
    q1, q2 = daily_stream.start_daily_report_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    q1.awaitTermination()
    q2.awaitTermination()
    got = daily_stream.current_report(spark, out)
    assert_same_rows(got.collect(), daily_jobs.daily_weather_report(spark, data_dir(SMALL)).collect())
    bad = spark.read.parquet(f"{out}/invalid_lines")
    assert_same_rows(bad.collect(), daily_jobs.invalid_daily_lines(spark, data_dir(SMALL)).collect())


def test_incremental_batches_apply_once(spark, scratch):
    records = spark.read.parquet(os.path.join(data_dir(SMALL), "weather_obs.parquet"))
    store = DayTotalsStore(spark, f"{scratch}/store")
    ids = sorted(r[0] for r in records.select("batch_id").distinct().collect())
    first = records.filter(F.col("batch_id") <= ids[len(ids) // 2])
    assert incremental.apply_in_order(store, first, batches_per_commit=400) > 0
    before = incremental.station_means(store).collect()
    # Applying the same batches again changes nothing.
    assert store.apply_batches(first) == 0
    assert_same_rows(incremental.station_means(store).collect(), before)
    # Resuming applies only the rest.
    incremental.apply_in_order(store, records, batches_per_commit=400)
    expected = ops.station_means_with_pairs(observation_jobs.day_totals(spark, data_dir(SMALL)))
    assert_same_rows(incremental.station_means(store).collect(), expected.collect())


def test_table_can_be_read_after_any_batch(spark, scratch):
    """Late lows, a batch without pairs and a second commit: each state equals the batch job so far."""
    records = spark.read.parquet(os.path.join(data_dir(SMALL), "weather_obs.parquet"))
    ids = sorted(r[0] for r in records.select("batch_id").distinct().collect())
    store = DayTotalsStore(spark, f"{scratch}/store")
    assert incremental.apply_in_order(store, records, batches_per_commit=len(ids) // 2 + 1) == len(ids)
    assert store.latest_version() == 2
    for batch in (ids[0], ids[len(ids) // 3], ids[-len(ids) // 4], ids[-1]):
        upto = observations_from_records(records.where(F.col("batch_id") <= batch))
        expected = ops.station_means_with_pairs(ops.measurement_day_totals(upto))
        assert_same_rows(store.stations_after(batch).collect(), expected.collect())


def test_listed_batches_are_applied_alone(spark, scratch):
    # Rows without a batch id are one batch; batch 2 lies between the listed ones but isn't listed.
    rows = [(s, "20200101", m, "100", b) for s, b in (("A", 1), ("B", 2), ("C", 3), ("D", None)) for m in ("TMAX", "TMIN")]
    records = spark.createDataFrame(rows, "sid string, obs_date string, element string, value string, batch_id long")
    store = DayTotalsStore(spark, f"{scratch}/store")
    ids = [spark.createDataFrame([(b,) for b in listed], "batch_id long") for listed in ([1, 3], [None], [3, None, 2])]
    known = []
    for listed, new in zip(ids, (2, 1, 1)):
        assert store.apply_batches(records, listed) == new
        known.append("".join(sorted(r.sid for r in store.stations().collect())))
    assert known == ["AC", "ACD", "ABCD"] and store.apply_batches(records) == 0


def test_a_late_low_changes_the_batch_that_brings_it(spark, scratch):
    rows = [("A", "20200101", "TMAX", "100", 1), ("A", "20200101", "TMIN", "0", 3), ("A", "20200101", "TMAX", "200", 4), ("B", "20200101", "TMIN", "0", 2)]
    store = DayTotalsStore(spark, f"{scratch}/store")
    assert store.apply_batches(spark.createDataFrame(rows, "sid string, obs_date string, element string, value string, batch_id long")) == 4
    assert store.stations_after(2).collect() == []
    assert [tuple(r) for r in store.stations_after(3).collect()] == [("A", 41.0, 1)]
    assert [tuple(r) for r in store.stations_after(4).collect()] == [("A", 45.5, 2)]


def test_replayed_epoch_is_skipped(spark, scratch):
    records = spark.read.parquet(os.path.join(data_dir(SMALL), "weather_obs.parquet"))
    store = DayTotalsStore(spark, f"{scratch}/store")
    store.apply_epoch(records, 0, "first-stream")
    store.apply_epoch(records, 0, "first-stream")
    assert store.latest_version() == 1
    expected = ops.station_means_with_pairs(observation_jobs.day_totals(spark, data_dir(SMALL)))
    assert_same_rows(store.stations().collect(), expected.collect())


def test_half_written_commit_is_ignored(spark, scratch):
    """A version written without its commit (as if the job died) leaves no trace in the results."""
    records = spark.read.parquet(os.path.join(data_dir(SMALL), "weather_obs.parquet"))
    store = DayTotalsStore(spark, f"{scratch}/store")
    orphan = store._write_version(None, records)
    assert os.path.isdir(orphan.replace("file:", ""))
    assert store.latest_version() == 0
    assert store.apply_batches(records) > 0
    assert store.latest_version() == 1
    expected = ops.station_means_with_pairs(observation_jobs.day_totals(spark, data_dir(SMALL)))
    assert_same_rows(store.stations().collect(), expected.collect())


def test_commit_rewrites_only_the_months_it_touches(spark, scratch):
    records = spark.read.parquet(os.path.join(data_dir(SMALL), "weather_obs.parquet"))
    store = DayTotalsStore(spark, f"{scratch}/store")
    winter = F.substring("obs_date", 5, 2).isin("01", "02")
    # Micro-batches, unlike delivered batches, may split a delivery by date.
    store.apply_epoch(records.filter(~winter | F.col("obs_date").isNull()), 0, "s")
    first = store.month_folders(store.latest())
    store.apply_epoch(records.filter(winter), 1, "s")
    latest = store.month_folders(store.latest())
    rewritten = {m for m in latest if latest[m] != first.get(m)}
    assert rewritten and all(m % 100 in (1, 2) for m in rewritten)
    assert len(latest.keys() - rewritten) >= 9
    expected = ops.station_means_with_pairs(observation_jobs.day_totals(spark, data_dir(SMALL)))
    assert_same_rows(store.stations().collect(), expected.collect())


def test_commit_leaves_the_same_month_of_other_years_alone(spark, scratch):
    store = DayTotalsStore(spark, f"{scratch}/store")
    fields = "sid string, obs_date string, element string, value string"
    old = [("A", "20180105", "TMAX", "100"), ("A", "20180105", "TMIN", "0"), ("A", "20190105", "TMAX", "200")]
    store.apply_epoch(spark.createDataFrame(old, fields), 0, "s")
    before = store.month_folders(store.latest())
    store.apply_epoch(spark.createDataFrame([("A", "20190105", "TMIN", "100")], fields), 1, "s")
    after = store.month_folders(store.latest())
    assert before.keys() == after.keys() == {201801, 201901}
    assert before[201801] == after[201801] and before[201901] != after[201901]
    # Midpoints of 5 and 15 degrees Celsius.
    assert [tuple(r) for r in store.stations().collect()] == [("A", 50.0, 2)]


def test_commit_writes_only_the_station_days_that_it_brings(spark, scratch):
    store = DayTotalsStore(spark, f"{scratch}/store")
    fields = "sid string, obs_date string, element string, value string"
    # Made-up readings of twenty stations on one day; a single low comes later.
    highs = [(f"S{i:02}", "20190105", "TMAX", "100") for i in range(20)]
    store.apply_epoch(spark.createDataFrame(highs, fields), 0, "s")
    store.apply_epoch(spark.createDataFrame([("S07", "20190105", "TMIN", "0")], fields), 1, "s")
    assert spark.read.parquet(f"{store.latest().location}/day_totals").count() == 1
    assert [tuple(r) for r in store.stations().collect()] == [("S07", 41.0, 1)]


def test_delivery_without_temperatures(spark, scratch):
    """A delivery holding no highs or lows (for example only precipitation) changes nothing."""
    records = spark.read.parquet(os.path.join(data_dir(SMALL), "weather_obs.parquet"))
    store = DayTotalsStore(spark, f"{scratch}/store")
    rain = records.filter(F.col("element") == "PRCP")
    first_ids = [r[0] for r in rain.select("batch_id").distinct().limit(3).collect()]
    assert store.apply_batches(rain.filter(F.col("batch_id").isin(first_ids))) == 3
    assert store.stations().count() == 0
    store.apply_epoch(rain, 0, "rain-only")
    assert store.stations().count() == 0


def test_running_stream_keeps_the_map_current(spark, scratch):
    """A stream with a processing-time trigger picks up files as they land."""
    landing, store, ckpt = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ckpt"
    stage_deliveries(spark, landing, first_half=True)
    query = observation_stream.start_station_map_stream(spark, landing, store, ckpt, available_now=False)
    try:
        query.processAllAvailable()
        stage_deliveries(spark, landing, first_half=False)
        query.processAllAvailable()
    finally:
        query.stop()
    catalogue = observation_jobs.read_station_lines(spark, data_dir(SMALL))
    got = observation_stream.station_map(spark, store, catalogue)
    assert_same_rows(got.collect(), observation_jobs.station_temperature_map(spark, data_dir(SMALL)).collect())


def test_rain_spells_are_joined_by_late_rows(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    stage_deliveries(spark, landing, first_half=False)
    rain_stream.start_rain_stream(spark, landing, out, ckpt, max_files_per_trigger=2).awaitTermination()
    early = {(r.sid, r.start_date) for r in rain_stream.current_rain_spells(spark, out).collect()}
    stage_deliveries(spark, landing, first_half=True)
    rain_stream.start_rain_stream(spark, landing, out, ckpt, max_files_per_trigger=2).awaitTermination()
    final = rain_stream.current_rain_spells(spark, out)
    names, expected = duck_rows(data_dir(SMALL), result_sql("rain_spells"))
    assert final.columns == names
    assert_same_rows(final.collect(), expected)
    assert early - {(r.sid, r.start_date) for r in final.collect()}


def test_rain_spells_by_hand(spark):
    # Made up for the test: a gap on the 4th, a repeated date, and two stations.
    rows = [("A", 1, 10.0), ("A", 3, 30.0), ("A", 2, 20.0), ("A", 2, 50.0), ("A", 5, 11.0), ("B", 2, 12.0)]
    reports = spark.createDataFrame([(s, f"2019-01-0{d}", v) for s, d, v in rows], "sid string, date string, value double")
    got = sorted((r.sid, str(r.start_date), str(r.end_date), r.days, r.wettest) for r in rain_stream.rain_spells(reports.withColumn("date", F.to_date("date"))).collect())
    assert got == [("A", "2019-01-01", "2019-01-03", 3, 50.0), ("A", "2019-01-05", "2019-01-05", 1, 11.0), ("B", "2019-01-02", "2019-01-02", 1, 12.0)]
