"""Rounding and comparisons that are robust to floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are computed from integers with at most four roundings, so a score mathematically equal to
# a limit is within this relative tolerance of it. Unequal headway ratios differ by far more.
_FLOAT_TOLERANCE = 1e-15


def least_reaching(limit: Column | float) -> Column | float:
    """Return the minimum score that meets the positive `limit` within tolerance."""
    return limit * (1 - _FLOAT_TOLERANCE)


def meets_threshold(score: Column, limit: Column | float) -> Column:
    """Check `score >= limit` for a positive `limit`, treating values within tolerance as equal."""
    return score >= least_reaching(limit)


def exceeds_threshold(score: Column, limit: Column | float) -> Column:
    """Check `score > limit` for a positive `limit`, treating values within tolerance as equal."""
    return score > limit * (1 + _FLOAT_TOLERANCE)


def round_exact(value: Column, digits: int) -> Column:
    """Round a double by its exact binary value, ties to even, as Python's `round` does.

    Spark's `round` and `bround` use the shortest decimal representation instead, so they treat 0.15
    as a tie although its stored value is slightly lower. Splitting the value into its leading 24
    bits and the remainder lets each part be scaled without rounding error.
    """
    scale = 10.0**digits
    high_part = value.cast("float").cast("double")
    scaled_floor = F.rint(value * scale - 0.5)
    midpoint_diff = (high_part * scale - (scaled_floor + 0.5)) + (
        value - high_part
    ) * scale
    nearest = F.when(midpoint_diff > 0, scaled_floor + 1).when(
        midpoint_diff < 0, scaled_floor
    )
    return (
        F.signum(value) * F.abs(F.coalesce(nearest, F.rint(scaled_floor + 0.5))) / scale
    )


def format_one_decimal(value: Column) -> Column:
    """Format `value` to one decimal place, returning "nan" for null."""
    text = F.format_string("%.1f", round_exact(value, 1))
    return F.when(value.isNull(), "nan").otherwise(text)
