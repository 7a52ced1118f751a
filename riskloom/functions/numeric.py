"""Numeric expressions that return the same results with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import log1p, rint, try_divide, when


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def safe_ratio(numerator: Column, denominator: Column, default: float = 0.0) -> Column:
    """Divide, returning `default` whenever the denominator is 0. Otherwise nulls propagate."""
    return when(denominator == 0, default).otherwise(try_divide(numerator, denominator))


def log_magnitude(value: Column, offset: float = 1.0) -> Column:
    """Compute ln(1 + |value| + offset) to compress long tails, treating credits like debits."""
    return log1p(F.abs(value.cast("double")) + offset)


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even like NumPy. Much cheaper than `bround`, which converts via strings."""
    scale = float(10**decimals)
    return rint(value * scale) / scale


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total` (2 decimals, half to even); null if `total` is 0."""
    return rint(try_divide(part * 10_000.0, total)) / 100.0


def has_multiple_values(value: Column) -> Column:
    """Aggregate: return whether the group has multiple distinct values, or null if it has none.

    Merging partial aggregates introduces floating-point error into the variance of a constant
    column, so comparing min and max is more reliable than testing for zero variance.
    """
    return F.min(value) < F.max(value)


def zero_if_constant(dispersion: Column, value: Column) -> Column:
    """Aggregate: force a standard deviation or variance to exactly 0 if `value` is constant."""
    return dispersion * has_multiple_values(value).cast("double")
