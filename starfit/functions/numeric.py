"""Numeric expressions for ratings, counts and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, length, lit, rint, when, xxhash64

# Minimum and maximum star rating of a clamped prediction.
STAR_RANGE = (1.0, 5.0)
# Scores that are equal to this many decimal places are ranked as ties.
RANKING_DECIMALS = 9


def double(value: float | None) -> Column:
    """Return a literal typed as double even if the value is None, such as the mean of no rows."""
    return lit(value).cast("double")


def clamp(value: Column, bounds: tuple[float, float] = STAR_RANGE) -> Column:
    """Clamp a value to the bounds. Nulls are preserved so missing predictions are never masked."""
    low, high = bounds
    return (
        when(value > high, float(high)).when(value < low, float(low)).otherwise(value)
    )


def round_for_ranking(score: Column) -> Column:
    """Round off floating-point noise so that tied scores are ordered by the tie-breaker."""
    return F.round(score, RANKING_DECIMALS)


def floor_divide(value: Column, divisor: float) -> Column:
    """Divide and round down. Negative results differ from SQL's ``div``, which truncates."""
    return floor(value / divisor)


def is_whole_number(value: Column) -> Column:
    """Check whether a value has no fractional part."""
    return value % 1 == 0


def is_valid_rating(rating: Column) -> Column:
    """Check whether a rating is one of 0.5, 1, ..., 5."""
    return rating.between(0.5, 5.0) & is_whole_number(rating * 2)


def round_to_multiple(value: Column, width: Column | int) -> Column:
    """Round a value to the nearest multiple of ``width``, using half-even rounding."""
    return rint(value / width).cast("bigint") * width


def power_of_ten_floor(count: Column) -> Column:
    """Round a positive count down to a power of ten."""
    return F.pow(10.0, length(count.cast("string")) - 1).cast("bigint")


def signed_noise(seed: int, *cols: Column) -> Column:
    """Hash the seed and columns to a pseudo-random value in [-1, 1] that is stable across retries."""
    return xxhash64(lit(seed), *cols) / 2.0**63
