"""Numeric helpers for report columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` places: scale, round half to even, unscale.

    The scaling happens on the binary double, so 0.125 -> 0.12 and
    1.015 -> 1.01 (1.015 * 100 is 101.49999...). Spark's ``round`` and
    ``bround`` work in decimal and disagree with this on many inputs.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double, null when ``whole`` is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
