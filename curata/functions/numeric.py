"""Numeric helpers: finite checks, half-away-from-zero rounding and weighted sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(col: Column) -> Column:
    """True for a finite double; false for NaN, infinities and null."""
    return F.coalesce(~F.isnan(col) & (F.abs(col) != F.lit(float("inf"))), F.lit(False))


def sanitize(col: Column, default: float = 0.0) -> Column:
    """Finite values pass; NaN, +/-infinity and null become ``default``."""
    return F.when(is_finite(col), col).otherwise(F.lit(default))


def round_half_up(col: Column, places: int = 4) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Spark's ``round`` on a double rounds the value's shortest decimal form half-up
    (away from zero), which is what a printed score suggests.  NaN and infinities
    pass through unchanged; null stays null.
    """
    return F.when(is_finite(col), F.round(col, places)).otherwise(col)


def weighted_sum(parts: list[tuple[Column, float]]) -> Column:
    """Sum of ``weight * value`` in the given order (constant weights fold at plan time)."""
    total = None
    for value, weight in parts:
        term = F.lit(weight) * value
        total = term if total is None else total + term
    return total
