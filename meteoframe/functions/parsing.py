"""Strict text-to-number and text-to-date expressions.

Spark's own casts are lenient (they accept ``NaN``, ``Infinity``, ``1d`` and
padded text), so every reader validates text with a regular expression first
and only then casts.  All expressions stay JVM-side and inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z, not $: in Java, $ also matches before a final line
# terminator, which would let "12\n" pass as a number.
# Optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Exactly eight digits, as in 20190615.
DATE_DIGITS_PATTERN = r"^[0-9]{8}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing blanks (spaces)."""
    return F.trim(_col(c))


def is_decimal_text(c: str | Column) -> Column:
    """True when the blank-stripped text is a plain decimal number; NULL for NULL."""
    return strip_blanks(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: str | Column) -> Column:
    """True when the blank-stripped text is an integer that fits in 32 bits."""
    s = strip_blanks(c)
    return s.rlike(INTEGER_PATTERN) & s.try_cast("int").isNotNull()


def parse_decimal(c: str | Column) -> Column:
    """Blank-stripped decimal text as a double; NULL when it is not a decimal number."""
    s = strip_blanks(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_integer(c: str | Column) -> Column:
    """Blank-stripped integer text as an int; NULL when not an integer or out of range."""
    s = strip_blanks(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def parse_yyyymmdd(c: str | Column) -> Column:
    """Eight-digit ``yyyyMMdd`` text as a date; NULL unless it is a real calendar date."""
    s = _col(c)
    return F.when(s.rlike(DATE_DIGITS_PATTERN), F.try_to_date(s, "yyyyMMdd"))
