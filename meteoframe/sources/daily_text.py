"""Daily weather text: comma-separated lines of ten fields, one file per site and run of years.

The cleaning chain is

    lines -> drop_header_lines -> drop_missing_lines (or drop_missing_fields) -> parse_daily

and its result, the *days*, feeds every daily statistic.  Lines are identified by
``source_file`` and ``line_no``, which also give the file order used to break ties.
Lines that survive the filters but cannot be parsed are set aside by
:func:`invalid_daily_lines`, so together the two outputs cover every kept line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions.parsing import parse_decimal, parse_integer

# Field names and types of a daily line, in file order.
DAILY_FIELDS: tuple[tuple[str, str], ...] = (
    ("day", "int"),
    ("doy", "int"),
    ("month", "int"),
    ("site", "string"),
    ("year", "int"),
    ("precip", "double"),
    ("snow", "double"),
    ("tave", "double"),
    ("tmax", "double"),
    ("tmin", "double"),
)

# The header line starts with "Day ,Doy,..."; the marker ends in a space.
HEADER_MARKER = "Day "
# A single dot marks a missing value.
MISSING_MARKER = "."
LINE_KEYS = ("source_file", "line_no")


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``source_file, line`` rows, one per line."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )


def scan_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``source_file, line_no, line`` rows, numbering lines from 1.

    Files are read split by split as usual, so a very large file is still read
    by many tasks.  Within a split, rows keep file order, and
    ``monotonically_increasing_id`` counts them; a small table of the split
    pieces of each file (first id and row count per file and split) gives the
    number of lines before each piece.  Only that table, one row per piece, is
    ordered per file.  The text reader ends lines at ``\\n``, ``\\r`` or ``\\r\\n``.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("value").alias("line"),
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_id"),
    )
    pieces = raw.groupBy("source_file", "_part").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    earlier = Window.partitionBy("source_file").orderBy("_part", "_first").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = raw.join(pieces, ["source_file", "_part"])
    return numbered.select(
        "source_file",
        (F.col("_id") - F.col("_first") + F.col("_before") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER, line_col: str = "line") -> DataFrame:
    """Drop every line containing the header marker, wherever it occurs (case-sensitive).

    A header preceded by a byte-order mark still contains the marker.  Empty
    lines are kept.
    """
    return lines.filter(~F.coalesce(F.col(line_col).contains(marker), F.lit(False)))


# Characters with a meaning in Java regular expressions.
_REGEX_META = set(".$|()[]{}^?*+\\")


def split_pattern(sep: str) -> str:
    """The ``split`` pattern for a literal separator.

    ``split`` takes a Java regular expression.  A single plain character, or a
    backslash-escaped metacharacter, takes Java's fast path that splits without
    compiling a pattern for every row; longer separators are quoted.
    """
    if len(sep) == 1:
        return "\\" + sep if sep in _REGEX_META else sep
    return "\\Q" + sep + "\\E"


def _split(line: Column, sep: str) -> Column:
    return F.split(line, split_pattern(sep))


def drop_missing_lines(
    lines: DataFrame, marker: str = MISSING_MARKER, match: str = "substring", sep: str = ",", line_col: str = "line"
) -> DataFrame:
    """Drop lines holding the missing-value marker.

    ``match="substring"`` drops a line that contains the marker anywhere, so a
    valid decimal such as ``0.5`` drops the line too.  ``match="field"`` drops a
    line only when some whole ``sep``-separated field, stripped of blanks, is the
    marker.
    """
    line = F.col(line_col)
    if match == "substring":
        return lines.filter(~F.coalesce(line.contains(marker), F.lit(False)))
    if match == "field":
        has_marker = F.exists(_split(line, sep), lambda f: F.trim(f) == F.lit(marker))
        return lines.filter(~F.coalesce(has_marker, F.lit(False)))
    raise ValueError(f"match must be 'substring' or 'field', not {match!r}")


def drop_missing_fields(lines: DataFrame, marker: str = MISSING_MARKER, sep: str = ",", line_col: str = "line") -> DataFrame:
    """Drop lines where a whole field is the missing-value marker; decimals stay."""
    return drop_missing_lines(lines, marker, "field", sep, line_col)


def _typed_fields(parts: Column, fields) -> list[Column]:
    out = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(parts, i)
        if kind == "int":
            out.append(parse_integer(raw).alias(name))
        elif kind == "double":
            out.append(parse_decimal(raw).alias(name))
        elif kind == "string":
            out.append(raw.alias(name))
        else:
            raise ValueError(f"unknown field type {kind!r}")
    return out


def _parsed_rows(lines: DataFrame, fields, sep: str, line_col: str, keep_line: bool) -> tuple[DataFrame, list[str]]:
    """Each line split once, with its typed fields and field count packed in a struct ``_row``."""
    keys = [k for k in LINE_KEYS if k in lines.columns]
    carried = keys + ([line_col] if keep_line and line_col not in keys else [])
    # The split sits in its own projection, so each line is split only once.
    split = lines.select(*carried, _split(F.col(line_col), sep).alias("_fields"))
    parts = F.col("_fields")
    row = F.struct(
        *[F.col(c) for c in carried], *_typed_fields(parts, fields), F.size(parts).alias("_n")
    )
    return split.select(row.alias("_row")), carried


def _is_valid(row: Column, fields) -> Column:
    ok = row["_n"] >= F.lit(len(fields))
    for name, kind in fields:
        if kind != "string":
            ok = ok & row[name].isNotNull()
    return ok


def _keep_or_fail(ok: Column, on_error: str, what: Column) -> Column:
    """The keep condition for ``on_error="drop"``; for ``"fail"`` a bad row raises instead."""
    if on_error == "drop":
        return ok
    if on_error == "fail":
        return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("cannot parse line: "), what)))
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def parse_daily(
    lines: DataFrame, fields=DAILY_FIELDS, sep: str = ",", line_col: str = "line", on_error: str = "drop"
) -> DataFrame:
    """Typed days from cleaned lines; lines that cannot be parsed are left out.

    A line is valid when it has at least as many fields as declared and every
    numeric field, stripped of blanks, reads as its type (integers for ``int``,
    decimal numbers for ``double``).  Extra fields are ignored and text fields are
    kept unchanged.  ``source_file`` and ``line_no`` are carried along when present.

    Each line becomes a one-element array holding its parsed struct, filtered on
    the struct's own fields and exploded, so every field is parsed exactly once
    (a plain filter would be pushed below the parsing and repeat it).

    ``on_error="fail"`` stops the job at the first line that cannot be parsed
    instead of leaving it out.
    """
    keys = [k for k in LINE_KEYS if k in lines.columns]
    rows, _ = _parsed_rows(lines, fields, sep, line_col, keep_line=on_error == "fail")

    def keep(r: Column) -> Column:
        return _keep_or_fail(_is_valid(r, fields), on_error, r[line_col] if on_error == "fail" else None)

    kept = rows.select(F.inline(F.filter(F.array("_row"), keep)))
    return kept.select(*keys, *[name for name, _ in fields])


def invalid_daily_lines(lines: DataFrame, fields=DAILY_FIELDS, sep: str = ",", line_col: str = "line") -> DataFrame:
    """The cleaned lines that :func:`parse_daily` leaves out, copied unchanged."""
    return _lines_where(lines, fields, sep, line_col, lambda r: ~_is_valid(r, fields))


def valid_daily_lines(lines: DataFrame, fields=DAILY_FIELDS, sep: str = ",", line_col: str = "line") -> DataFrame:
    """The cleaned lines that :func:`parse_daily` turns into days, copied unchanged."""
    return _lines_where(lines, fields, sep, line_col, lambda r: _is_valid(r, fields))


def _lines_where(lines: DataFrame, fields, sep: str, line_col: str, keep) -> DataFrame:
    rows, _ = _parsed_rows(lines, fields, sep, line_col, keep_line=True)
    return rows.select(F.inline(F.filter(F.array("_row"), keep))).select(*lines.columns)


def read_days(daily_text: DataFrame, match: str = "substring") -> DataFrame:
    """The days of a daily text table: headers and missing-marked lines dropped, then parsed."""
    return parse_daily(drop_missing_lines(drop_header_lines(daily_text), match=match))


def clean_daily_lines(daily_text: DataFrame, match: str = "substring") -> DataFrame:
    """Daily lines with headers and missing-marked lines dropped, before parsing."""
    return drop_missing_lines(drop_header_lines(daily_text), match=match)


def write_days(daily_text: DataFrame, out_dir: str, match: str = "substring", mode: str = "errorifexists") -> None:
    """Write the parsed days and the quarantined lines side by side under ``out_dir``."""
    cleaned = clean_daily_lines(daily_text, match)
    parse_daily(cleaned).write.mode(mode).parquet(f"{out_dir}/days")
    invalid_daily_lines(cleaned).write.mode(mode).parquet(f"{out_dir}/invalid_lines")
