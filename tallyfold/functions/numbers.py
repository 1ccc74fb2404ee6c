"""Numeric expressions that handle nulls, NaN, infinity and division by zero."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for treating floating-point values as equal, or as zero.
TOLERANCE = 1e-9


def is_present(value: Column) -> Column:
    """Check that a value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < low, float(low)).when(value > high, float(high)).otherwise(value)
    )


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with exactly 0."""
    return F.when(F.abs(value) <= TOLERANCE, 0.0).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two values, returning 0 if the denominator is zero or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def amount_to_double(amount: Column | str) -> Column:
    """Cast an exact sum to double for output, replacing null (an empty sum) with 0."""
    return F.coalesce(amount, F.lit(0)).cast("double")
