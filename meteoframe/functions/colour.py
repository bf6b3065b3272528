"""Linear colour scales evaluated as Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColourStop = tuple[float, tuple[int, int, int]]

# Cluster colour stops (value -> red, green, blue): 0 blue, 1000 red, 2000 green.
CLUSTER_STOPS: tuple[ColourStop, ...] = (
    (0.0, (0, 0, 255)),
    (1000.0, (255, 0, 0)),
    (2000.0, (0, 255, 0)),
)

# Temperature colour stops in degrees Fahrenheit: 0 blue, 50 green, 100 red.
TEMPERATURE_STOPS: tuple[ColourStop, ...] = (
    (0.0, (0, 0, 255)),
    (50.0, (0, 255, 0)),
    (100.0, (255, 0, 0)),
)


def _channel(x: Column, stops: Sequence[ColourStop], channel: int) -> Column:
    values = [(float(v), float(rgb[channel])) for v, rgb in stops]
    first_v, first_c = values[0]
    last_v, last_c = values[-1]
    expr = F.when(x <= F.lit(first_v), F.lit(first_c))
    for (v0, c0), (v1, c1) in zip(values, values[1:]):
        # Multiply before dividing so that exact half-way points stay exact.
        step = (x - F.lit(v0)) * F.lit(c1 - c0) / F.lit(v1 - v0)
        expr = expr.when(x <= F.lit(v1), F.lit(c0) + step)
    expr = expr.otherwise(F.lit(last_c))
    return F.when(x.isNotNull(), F.floor(expr + F.lit(0.5)).cast("int"))


def colour_channels(
    value: str | Column, stops: Sequence[ColourStop]
) -> tuple[Column, Column, Column]:
    """Red, green and blue (0-255 ints) of ``value`` on a piecewise-linear colour scale.

    Each channel is interpolated between the two stops around the value and clamped
    to the end stops outside their range, then rounded as ``floor(x + 0.5)``.
    A NULL value gives NULL colours.  ``stops`` must be sorted by value.
    """
    if len(stops) < 2:
        raise ValueError("a colour scale needs at least two stops")
    if any(a[0] >= b[0] for a, b in zip(stops, stops[1:])):
        raise ValueError("colour stops must be strictly increasing")
    x = (F.col(value) if isinstance(value, str) else value).cast("double")
    return _channel(x, stops, 0), _channel(x, stops, 1), _channel(x, stops, 2)
