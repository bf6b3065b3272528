"""Column expressions shared by the readers and operators."""

from meteoframe.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_yyyymmdd,
    is_decimal_text,
    is_integer_text,
)
from meteoframe.functions.colour import colour_channels, CLUSTER_STOPS, TEMPERATURE_STOPS
from meteoframe.functions.bands import nice_step

__all__ = [
    "parse_decimal",
    "parse_integer",
    "parse_yyyymmdd",
    "is_decimal_text",
    "is_integer_text",
    "colour_channels",
    "CLUSTER_STOPS",
    "TEMPERATURE_STOPS",
    "nice_step",
]
