"""Column expressions for HTTP status codes and latency histograms."""

from collections.abc import Sequence
from itertools import pairwise
from math import isfinite

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingflow.functions.columns import as_column
from ratingflow.functions.numbers import is_finite

# Upper bounds of the service's latency buckets in seconds, and the label of the overflow bucket.
BUCKET_BOUNDS = (0.1, 0.5, 1.0)
OVERFLOW_LABEL = "+Inf"

# Quantiles shown on the service dashboard, keyed by column name.
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def status_class(status: Column | str) -> Column:
    """Return the HTTP status class (``1xx`` to ``5xx``), or ``none`` for a null or out-of-range status."""
    status = as_column(status)
    return F.when(
        status.between(100, 599), F.concat(F.floor(status / 100), F.lit("xx"))
    ).otherwise("none")


def is_valid_duration(seconds: Column | str) -> Column:
    """Check whether a logged duration is finite and non-negative."""
    return is_finite(seconds) & (as_column(seconds) >= 0)


def bucket_labels(bounds: Sequence[float]) -> list[str]:
    """Return the ``le`` label of each bucket, ending with the overflow bucket."""
    if (
        not bounds
        or not isfinite(bounds[-1])
        or any(low >= high for low, high in pairwise((0, *bounds)))
    ):
        raise ValueError(
            f"bucket bounds must be finite, positive and ascending, not {bounds}"
        )
    return [*(str(float(bound)) for bound in bounds), OVERFLOW_LABEL]


def histogram_quantile(
    quantile: float, bounds: Sequence[float], counts: Sequence[Column]
) -> Column:
    """Estimate a quantile from cumulative bucket counts (one per bound, followed by the total).

    Interpolates linearly within the first bucket that reaches the target rank. The overflow bucket is
    unbounded, so it yields the last finite bound. Returns null if any count is null or the histogram is empty.
    """
    rank = counts[-1] * quantile
    edges = pairwise(zip((0.0, *bounds), (F.lit(0), *counts)))
    estimates = [
        F.when(
            high_count >= rank,
            low + (high - low) * F.try_divide(rank - low_count, high_count - low_count),
        )
        for (low, low_count), (high, high_count) in edges
    ]
    is_valid = sum(counts[1:], counts[0]).isNotNull() & (counts[-1] != 0)
    return F.when(is_valid, F.coalesce(*estimates, F.lit(float(bounds[-1]))))


def quantile_columns(bounds: Sequence[float], counts: Sequence[Column]) -> list[Column]:
    """Return an aliased column for each dashboard latency quantile, in milliseconds."""
    return [
        (1000 * histogram_quantile(quantile, bounds, counts)).alias(name)
        for name, quantile in LATENCY_QUANTILES.items()
    ]
