"""Round band widths for binning a numeric column, as chart axes pick them."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band widths are 1, 2 or 5 times a power of ten.
STEP_MANTISSAS = (1.0, 2.0, 5.0)


def band_count(lo: Column, hi: Column, step: Column) -> Column:
    """Number of bands of width ``step`` with round edges that cover [lo, hi]."""
    return F.ceil(hi / step) - F.floor(lo / step)


def nice_step(lo: Column, hi: Column, max_bins: int = 5) -> Column:
    """Smallest step of the form {1, 2, 5} x 10^n whose round bands cover [lo, hi]
    in at most ``max_bins`` bands.  NULL when lo = hi or either is NULL.

    Any valid step is at least (hi - lo) / max_bins, and every step of at least
    hi - lo is valid, so only a few decades of candidates need to be tried.  Steps
    below one are written as m / 10^k so that 0.2 or 0.05 are the closest doubles.
    """
    if max_bins < 2:
        raise ValueError("max_bins must be at least 2")
    span = hi - lo
    first_exp = F.floor(F.log10(span / F.lit(float(max_bins)))).cast("int") - F.lit(1)
    decades = int(math.ceil(math.log10(max_bins))) + 3
    exps = F.sequence(first_exp, first_exp + F.lit(decades))

    def candidates(n: Column) -> Column:
        return F.array(
            *[
                F.when(n >= 0, F.lit(m) * F.pow(F.lit(10.0), n)).otherwise(
                    F.lit(m) / F.pow(F.lit(10.0), -n)
                )
                for m in STEP_MANTISSAS
            ]
        )

    cands = F.flatten(F.transform(exps, candidates))
    valid = F.filter(cands, lambda s: band_count(lo, hi, s) <= F.lit(max_bins))
    return F.when(hi > lo, F.array_min(valid))


def band_edges(x: Column, lo: Column, hi: Column, step: Column) -> tuple[Column, Column]:
    """(bin_start, bin_end) of ``x`` for bands of width ``step`` over [lo, hi].

    Bands are half-open except the last: a value equal to ``hi`` that falls on an
    edge goes into [hi - step, hi].  When lo = hi every value is its own band.
    """
    start = F.floor(x / step) * step
    start = F.when((x == hi) & (start == hi), hi - step).otherwise(start)
    bin_start = F.when(x.isNull(), F.lit(None)).when(lo == hi, x).otherwise(start)
    bin_end = F.when(x.isNull(), F.lit(None)).when(lo == hi, x).otherwise(start + step)
    return bin_start.cast("double"), bin_end.cast("double")
