"""Observation records: one measurement of one station on one day, in long format.

Deliveries carry the eight fields of a headerless CSV record as text
(``sid, obs_date, element, value, mflag, qflag, sflag, obs_time``).  The typed
table keeps four of them under the declared schema
``sid string, date date, mtype string, value double``.  Loading is permissive:
an unreadable date or value becomes NULL and the row stays, and
:func:`invalid_observations` lists those rows so the load can be audited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions.parsing import parse_decimal, parse_yyyymmdd, strip_blanks

# Declared schema of the typed observations.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("sid", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("mtype", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)

DEFAULT_DATE_FORMAT = "yyyyMMdd"

# The eight text fields of one delivered CSV record, in file order.
RECORD_FIELDS = ("sid", "obs_date", "element", "value", "mflag", "qflag", "sflag", "obs_time")
RECORD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RECORD_FIELDS])


def _date(text, date_format: str):
    if date_format == DEFAULT_DATE_FORMAT:
        return parse_yyyymmdd(text)
    return F.try_to_date(text, date_format)


def observations_from_records(
    records: DataFrame, date_format: str = "yyyyMMdd", keep: Sequence[str] = ()
) -> DataFrame:
    """Apply the declared schema to text records (columns ``sid, obs_date, element, value``).

    ``date`` is ``obs_date`` read as ``yyyyMMdd`` when it is eight digits forming a
    real calendar date, else NULL (another ``date_format`` is read with Spark's
    datetime patterns, unreadable text again giving NULL).  ``value`` is the blank-stripped text read as a
    decimal number, else NULL; sentinels such as -9999 stay numbers.  ``sid`` and
    ``mtype`` are copied unchanged (case and padding kept).  ``keep`` names further
    columns to copy, such as the delivery batch.
    """
    return records.select(
        F.col("sid").cast("string").alias("sid"),
        _date(F.col("obs_date"), date_format).alias("date"),
        F.col("element").cast("string").alias("mtype"),
        parse_decimal(F.col("value")).alias("value"),
        *keep,
    )


def read_observations(spark: SparkSession, path: str, keep: Sequence[str] = ()) -> DataFrame:
    """Typed observations from a Parquet table of delivered text records, with the columns in ``keep``."""
    return observations_from_records(spark.read.parquet(path), keep=keep)


def read_observation_csv(
    spark: SparkSession, path: str, date_format: str = "yyyyMMdd", **options: str
) -> DataFrame:
    """Typed observations from headerless CSV files of eight-field records.

    Every field is first read as text, so the same validation applies as for the
    Parquet deliveries; extra fields beyond the eighth are ignored.  ``options``
    go to Spark's CSV reader (for example ``sep``).
    """
    records = spark.read.schema(RECORD_SCHEMA).options(**options).csv(path)
    return observations_from_records(records, date_format)


def invalid_observations(records: DataFrame) -> DataFrame:
    """Records whose date or value could not be read, with a ``reason``.

    ``reason`` is ``'date'`` when ``obs_date`` is not a real ``yyyyMMdd`` date, else
    ``'value'`` when the blank-stripped value is non-empty but not a decimal number.
    A NULL or blank value is missing, not invalid.
    """
    bad_date = parse_yyyymmdd(F.col("obs_date")).isNull()
    stripped = strip_blanks(F.col("value"))
    bad_value = (F.coalesce(F.length(stripped), F.lit(0)) > 0) & parse_decimal(
        F.col("value")
    ).isNull()
    reason = F.when(bad_date, F.lit("date")).when(bad_value, F.lit("value"))
    return (
        records.select("sid", "obs_date", "element", "value", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def write_observations(records: DataFrame, out_dir: str, mode: str = "errorifexists") -> None:
    """Write the typed observations and the set-aside records side by side under ``out_dir``."""
    observations_from_records(records).write.mode(mode).parquet(f"{out_dir}/observations")
    invalid_observations(records).write.mode(mode).parquet(f"{out_dir}/invalid_records")
