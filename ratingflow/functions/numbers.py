"""Column expressions for missing and non-finite values, percentages and deterministic sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingflow.functions.columns import as_column

_MANTISSA_BITS = 53


def is_finite(number: Column | str) -> Column:
    """Return true for finite values and false for null, NaN or infinity."""
    # Spark orders NaN above infinity, so one comparison covers both.
    return F.isnotnull(number) & (F.abs(number) < float("inf"))


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), as_column(number))


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.when(~F.isnan(number), as_column(number))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage to two decimal places using half-even rounding."""
    return F.bround(percentage(numerator, denominator), 2)


def round_to_stars(rating: Column | str) -> Column:
    """Round a predicted rating to whole stars using half-even rounding."""
    return F.rint(rating)


def shuffle_key(key: Column | str, seed: int) -> Column:
    """Hash the row key and seed to a deterministic pseudo-random 64-bit integer.

    Unlike ``rand``, this is independent of row order and partitioning, so task retries produce the same values.
    """
    return F.xxhash64(F.lit(seed), key)


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Map ``shuffle_key`` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(shuffle_key(key, seed), 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )
