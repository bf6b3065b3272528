"""The whole-table daily weather report kept current while daily text files arrive.

The report is one streaming aggregation over all days seen so far.  Its
statistics (maximum, counts, sums, population variances and the first and last
hottest day by an explicit order) all merge across micro-batches, so Spark's
state store holds one small row and arrival order never matters.  The complete
result is written out after every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteoframe.operators.daily import daily_weather_report
from meteoframe.sources.daily_text import clean_daily_lines, invalid_daily_lines, parse_daily

# Schema of delivered daily text: one row per line, with its file and line number.
DAILY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_daily_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DAILY_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def start_daily_report_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the report stream and the quarantine stream for lines that do not parse.

    Returns both queries.  After each micro-batch the complete one-row report is
    appended to ``<output>/report`` with its micro-batch number (nothing is
    overwritten; :func:`current_report` reads the newest); ``<output>/invalid_lines``
    collects the quarantined lines exactly once.
    """
    cleaned = clean_daily_lines(read_daily_lines(spark, landing, max_files_per_trigger))
    report = daily_weather_report(parse_daily(cleaned))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("epoch", F.lit(epoch).cast("bigint")).coalesce(1).write.mode("append").parquet(f"{output}/report")

    w = report.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{checkpoint}/report")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q_report = w.start()

    bad = invalid_daily_lines(cleaned)
    wb = bad.writeStream.format("parquet").option("path", f"{output}/invalid_lines").option(
        "checkpointLocation", f"{checkpoint}/invalid_lines"
    )
    wb = wb.trigger(availableNow=True) if available_now else wb.trigger(processingTime="10 seconds")
    return q_report, wb.start()


def current_report(spark: SparkSession, output: str) -> DataFrame:
    """The newest published report, exactly one row.

    A micro-batch replayed after a failure publishes its report again, and the copy may
    differ in a last digit because sums were added up in another order; one is taken.
    """
    reports = spark.read.parquet(f"{output}/report")
    newest = reports.agg(F.max("epoch")).scalar()
    return reports.filter(F.col("epoch") == newest).dropDuplicates(["epoch"]).drop("epoch")
