"""Sums, ratios and means. Monetary amounts stay decimal, so results do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of ``value``, or zero if there are no non-null values."""
    return null_to_zero(F.sum(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is zero."""
    numerator, denominator = (
        F.col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as an unrounded double, or null if ``denominator`` is zero."""
    return safe_divide(
        (F.col(numerator) if isinstance(numerator, str) else numerator) * 100,
        denominator,
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two amounts or counts, rounding half away from zero to ``scale`` decimals; null on a zero divisor.

    Spark's decimal division already rounds its result, and double rounding can push up a value just below the
    midpoint. Subtracting the remainder first makes the division exact.
    """
    dividend, divisor = (
        F.abs(value.cast(DecimalType(38, 2))) for value in (numerator, denominator)
    )
    scaled_dividend = dividend * (2 * 10**scale) + divisor
    scaled_quotient = F.try_divide(
        scaled_dividend - F.try_mod(scaled_dividend, divisor * 2), divisor * 2
    )
    sign = F.when((numerator < 0) != (denominator < 0), -1).otherwise(1)
    return (scaled_quotient * sign / 10**scale).cast(DecimalType(30, scale))


def rounded_mean(value: Column | str, scale: int = 2) -> Column:
    """Aggregate function: return the exact mean of the non-null values, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(F.sum(value), F.count(value), scale)
