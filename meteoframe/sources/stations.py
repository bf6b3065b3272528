"""Fixed-width station catalogue lines.

Positions are 1-based and count characters.  A line is valid when it has at
least 30 characters and its latitude (13-20) and longitude (22-30) fields,
stripped of blanks, are decimal numbers.  Text fields are kept exactly as they
stand (padding included) and are shorter, or empty, when the line ends early.
Invalid lines never stop a job: :func:`invalid_station_lines` sets them aside
with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions.parsing import is_decimal_text, parse_decimal


@dataclass(frozen=True)
class Field:
    """One fixed-width field: 1-based first and last character, and how to read it."""

    name: str
    first: int
    last: int
    kind: str = "text"  # "text" keeps the characters as they stand, "number" parses a decimal

    def column(self, line: Column) -> Column:
        raw = F.substring(line, self.first, self.last - self.first + 1)
        if self.kind == "number":
            return parse_decimal(raw).alias(self.name)
        return raw.alias(self.name)


# Catalogue layout used by the temperature map: id, latitude, longitude, name.
STATION_LINE_LAYOUT = (
    Field("sid", 1, 11),
    Field("lat", 13, 20, "number"),
    Field("lon", 22, 30, "number"),
    Field("name", 42, 71),
)

# Catalogue layout used by clustering: id, latitude, longitude, elevation text, name.
CATALOGUE_LAYOUT = (
    Field("id", 1, 11),
    Field("lat", 13, 20, "number"),
    Field("lon", 22, 30, "number"),
    Field("elev", 32, 37),
    Field("name", 42, 71),
)

MIN_LINE_LENGTH = 30
LAT_FIELD = (13, 20)
LON_FIELD = (22, 30)


def station_line_problem(line: Column | str = "line") -> Column:
    """``'short'``, ``'coordinates'`` or NULL (valid) for a catalogue line."""
    line = F.col(line) if isinstance(line, str) else line
    length = F.coalesce(F.length(line), F.lit(0))
    lat_ok = is_decimal_text(F.substring(line, LAT_FIELD[0], LAT_FIELD[1] - LAT_FIELD[0] + 1))
    lon_ok = is_decimal_text(F.substring(line, LON_FIELD[0], LON_FIELD[1] - LON_FIELD[0] + 1))
    return F.when(length < MIN_LINE_LENGTH, F.lit("short")).when(
        ~(F.coalesce(lat_ok, F.lit(False)) & F.coalesce(lon_ok, F.lit(False))),
        F.lit("coordinates"),
    )


def parse_fixed_width(
    lines: DataFrame, layout: tuple[Field, ...], line_col: str = "line", on_error: str = "drop"
) -> DataFrame:
    """One row per valid line, with the layout's fields.

    Invalid lines are left out (``on_error="drop"``) or stop the job with an
    error naming the line (``on_error="fail"``).
    """
    line = F.col(line_col)
    ok = station_line_problem(line).isNull()
    if on_error == "fail":
        ok = F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit("cannot parse catalogue line: "), line)))
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")
    return lines.filter(ok).select(*[f.column(line) for f in layout])


def read_station_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The catalogue as ``sid, lat, lon, name`` for the temperature map."""
    return parse_fixed_width(lines, STATION_LINE_LAYOUT, line_col)


def read_station_catalogue(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The catalogue as ``id, lat, lon, elev, name`` for clustering."""
    return parse_fixed_width(lines, CATALOGUE_LAYOUT, line_col)


def invalid_station_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The catalogue lines the readers leave out, unchanged, with their ``reason``."""
    return (
        lines.select(F.col(line_col).alias("line"), station_line_problem(F.col(line_col)).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def write_catalogue(lines: DataFrame, out_dir: str, line_col: str = "line", mode: str = "errorifexists") -> None:
    """Write the parsed catalogue and its quarantined lines side by side under ``out_dir``."""
    read_station_lines(lines, line_col).write.mode(mode).parquet(f"{out_dir}/catalogue")
    invalid_station_lines(lines, line_col).write.mode(mode).parquet(f"{out_dir}/invalid_lines")
