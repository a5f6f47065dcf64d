"""Arithmetic helpers that return null for undefined results instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-6


def finite(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def finite_or_zero(value: Column) -> Column:
    """Return ``value``, or 0 if it is null, NaN or infinite."""
    return finite(value).otherwise(0.0)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward positive infinity."""
    return floor_div(value + (divisor - 1), divisor)


def relative_change(value: Column, baseline: Column) -> Column:
    """Return ``value - baseline`` as a fraction of ``baseline``."""
    return F.try_divide(value - baseline, baseline)


def relative_deviation(value: Column, mean: Column) -> Column:
    """Return ``value - mean`` as a fraction of ``value`` (not of ``mean``)."""
    return F.try_divide(value - mean, value)


def diff_beyond_tolerance(value: Column, expected: Column) -> Column:
    """Return the absolute difference, or 0 if it is within rounding tolerance or either input is null."""
    abs_diff = F.abs(value - expected)
    return F.when(
        abs_diff > _ROUNDING_TOLERANCE * F.greatest(F.abs(expected), F.lit(1.0)),
        abs_diff,
    ).otherwise(0.0)


def truncate_to_long(value: Column) -> Column:
    """Truncate a double to a long. Return 0 for null input and null on 64-bit overflow."""
    filled = F.coalesce(value, F.lit(0.0))
    # Without this check, the cast would saturate exactly 2**63 to the maximum long value.
    return F.when(filled < 2.0**63, filled.try_cast("long"))
