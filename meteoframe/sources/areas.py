"""Tab-separated area code list with a header line and carriage-return line ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions.parsing import parse_integer

# Declared schema of the area code list; selectable stays text ('T'), not a boolean.
AREA_SCHEMA = T.StructType(
    [
        T.StructField("area_type_code", T.StringType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("area_text", T.StringType()),
        T.StructField("display_level", T.IntegerType()),
        T.StructField("selectable", T.StringType()),
        T.StructField("sort_sequence", T.IntegerType()),
    ]
)
HEADER_PREFIX = "area_type_code"


def read_area_codes(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Area codes from a table of raw lines.

    One trailing carriage return is removed, header lines (starting with
    ``area_type_code``) are skipped, and lines with exactly six tab-separated
    fields become rows.  Text fields are kept unchanged; the two integer fields
    are parsed strictly.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    fields = F.split(text, "\t")
    body = lines.select(text.alias("text"), fields.alias("f")).filter(
        ~F.col("text").startswith(HEADER_PREFIX) & (F.size("f") == F.lit(6))
    )
    return body.select(
        F.get("f", 0).alias("area_type_code"),
        F.get("f", 1).alias("area_code"),
        F.get("f", 2).alias("area_text"),
        parse_integer(F.get("f", 3)).alias("display_level"),
        F.get("f", 4).alias("selectable"),
        parse_integer(F.get("f", 5)).alias("sort_sequence"),
    )


def read_area_file(spark: SparkSession, path: str) -> DataFrame:
    """Area codes straight from tab-separated files with a header line."""
    return (
        spark.read.schema(AREA_SCHEMA)
        .option("sep", "\t")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
