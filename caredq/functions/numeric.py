"""Numeric helpers shared by scores and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column | str, digits: int) -> Column:
    """``floor(x * 10^d + 0.5) / 10^d`` in doubles.

    Scores are rounded this way everywhere so that the same input always gives
    the same digits; null stays null.
    """
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale) + F.lit(0.5)).cast("double") / F.lit(scale)


def to_double(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def finite_or_zero(c: Column) -> Column:
    """A double that is null, NaN or infinite reads as 0."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)


def id_number(c: Column | str) -> Column:
    """The digits of an identifier read as a whole number (``B00000000042`` gives 42)."""
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(digits == "", F.lit(None)).otherwise(digits.try_cast("decimal(38,0)"))
