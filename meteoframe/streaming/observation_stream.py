"""Observation deliveries as a stream.

Delivered files land in a folder as they arrive; Spark's file source picks up
new files and records which it has read in the query's checkpoint, so a stopped
query resumes where it left off.  No watermark is set anywhere: a high that
arrives months after its low must still pair, so no row is ever dropped as late.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoframe.functions.temperature import fahrenheit_midpoint
from meteoframe.operators.observations import HIGH, LOW, attach_stations
from meteoframe.sources.observations import observations_from_records
from meteoframe.streaming.store import DayTotalsStore

# Schema of a delivered observation file: the record's text fields plus delivery metadata.
DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("sid", T.StringType()),
        T.StructField("obs_date", T.StringType()),
        T.StructField("element", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obs_time", T.StringType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_deliveries(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered observation records from Parquet files landing in ``landing``."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_station_map_stream(
    spark: SparkSession,
    landing: str,
    store_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep station-day totals current as observation files arrive.

    Each micro-batch is merged into a :class:`DayTotalsStore` exactly once (the
    store records the epochs it has merged), and the station means are rebuilt
    from the merged totals.  Read the current map with :func:`station_map`.
    """
    store = DayTotalsStore(spark, store_path)

    def merge(batch: DataFrame, epoch: int) -> None:
        # The query's own id lasts as long as its checkpoint, so a new stream in the same place isn't taken for the old one.
        store.apply_epoch(batch, epoch, batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"))

    stream = read_deliveries(spark, landing, max_files_per_trigger).select("sid", "obs_date", "element", "value")
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def station_map(spark: SparkSession, store_path: str, catalogue: DataFrame) -> DataFrame:
    """The current station map ``sid, tave, lat, lon, name`` from the stream's store."""
    means = DayTotalsStore(spark, store_path).stations().select("sid", "tave")
    return attach_stations(means, catalogue).select("sid", "tave", "lat", "lon", "name")


@contextmanager
def join_state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their join state in RocksDB, one partition per core.

    A micro-batch then looks up and writes only the keys it brings, and a partition may outgrow memory, so more
    partitions than cores would only add files to every commit. A stream keeps these settings in its checkpoint; the
    session gets its own back.
    """
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


DAILY_MEANS_SCHEMA = "sid string, date date, tave double"


def daily_means(spark: SparkSession, output: str) -> DataFrame:
    """The pairs' midpoints emitted so far by :func:`start_daily_means_stream`."""
    return spark.read.schema(DAILY_MEANS_SCHEMA).parquet(output)


def start_daily_means_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``sid, date, tave`` for every high-low pair as soon as both have arrived.

    A stream-stream inner join on station and date: each side keeps every dated
    row in the join state (no watermark, so nothing is dropped as late), and a
    new row pairs with all rows of the other side seen so far.  Each pair is
    emitted once and never retracted; the Parquet sink and the checkpoint make
    the output exactly once across restarts.  See :func:`join_state_on_disk` for
    how the state stays cheap to keep.
    """
    def side(mtype: str, name: str) -> DataFrame:
        obs = observations_from_records(read_deliveries(spark, landing, max_files_per_trigger))
        return obs.filter((F.col("mtype") == F.lit(mtype)) & F.col("date").isNotNull()).select(
            F.col("sid").alias(f"{name}_sid"), F.col("date").alias(f"{name}_date"), F.col("value").alias(name)
        )

    highs = side(HIGH, "tmax")
    lows = side(LOW, "tmin")
    pairs = highs.join(
        lows, (F.col("tmax_sid") == F.col("tmin_sid")) & (F.col("tmax_date") == F.col("tmin_date")), "inner"
    )
    out = pairs.select(
        F.col("tmax_sid").alias("sid"), F.col("tmax_date").alias("date"), fahrenheit_midpoint("tmax", "tmin").alias("tave")
    )
    writer = out.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode(
        "append"
    )
    with join_state_on_disk(spark):
        return _trigger(writer, available_now).start()
