"""Numeric expressions that safely handle nulls, NaN and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Adding and then subtracting this offset rounds a value to the nearest multiple of 2**-24.
_ROUNDING_OFFSET = 1.5 * 2**28


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite; null stays null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates ignore it."""
    return F.when(~F.isnan(value), value)


def stable_sum(value: Column) -> Column:
    """Return a floating-point sum aggregate that does not depend on row order.

    Each value is split into a rounded part and a small residual; at typical magnitudes both sum without rounding error.
    A plain sum varies with partitioning, which is enough to change decision tree splits between runs.
    """
    rounded = (value + _ROUNDING_OFFSET) - _ROUNDING_OFFSET
    return F.sum(rounded) + F.nanvl(F.sum(value - rounded), F.lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part * 100.0, total)


def rounded_percent(part: Column, total: Column, decimals: int) -> Column:
    """Return a percentage from two counts, rounded half to even. Scaling before dividing keeps ties exact."""
    scale = 10.0**decimals
    return F.rint(percent(part * scale, total)) / scale


def gain_pct(error: Column, baseline_error: Column) -> Column:
    """Return the percentage error reduction relative to the baseline, or null if the baseline error is 0."""
    return percent(baseline_error - error, baseline_error)
