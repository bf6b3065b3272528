"""Rain spells per station, kept current while observations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoframe.operators.audits import MISSING_VALUES
from meteoframe.sources.observations import observations_from_records
from meteoframe.streaming.observation_stream import _trigger, read_deliveries

RAIN_SCHEMA = "sid string, date date, value double"
# A day is rainy from one millimetre on; values are tenths of a millimetre.
RAINY = 10.0


def rain_spells(reports: DataFrame) -> DataFrame:
    """Runs of successive rainy dates per station: ``sid, start_date, end_date, days, wettest``.

    ``reports`` has ``sid, date, value`` of every report of rain; a date counts once, with its largest value. So a busy
    station is reduced to one row a date before anything is shuffled or sorted.
    """
    daily = reports.groupBy("sid", "date").agg(F.max("value").alias("value"))
    number = F.row_number().over(Window.partitionBy("sid").orderBy("date"))
    runs = daily.withColumn("run", F.date_sub("date", number)).groupBy("sid", "run")
    return runs.agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"), F.max("value").alias("wettest")
    ).drop("run")


def start_rain_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every report of rain to ``output`` as observation files arrive.

    Only rainy reports are kept, a small part of what arrives. There is no watermark, since any late row may lengthen
    a spell or join two. The file sink and the checkpoint write each row exactly once across restarts.
    """
    obs = observations_from_records(read_deliveries(spark, landing, max_files_per_trigger))
    rainy = (F.col("mtype") == "PRCP") & (F.col("value") >= RAINY) & ~F.col("value").isin(*MISSING_VALUES) & F.col("date").isNotNull()
    rain = obs.filter(rainy).select("sid", "date", "value")
    writer = rain.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now).start()


def current_rain_spells(spark: SparkSession, output: str) -> DataFrame:
    """The spells that follow from everything that has arrived; spells that a late row joined are gone."""
    return rain_spells(spark.read.schema(RAIN_SCHEMA).parquet(output))
