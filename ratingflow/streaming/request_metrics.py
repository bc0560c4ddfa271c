"""Rate and latency metrics from the request log.

Each function accepts a batch or streaming DataFrame and returns the same rows for both. See
``deduplicate_events`` for the ``lateness`` parameter.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.latency import (
    BUCKET_BOUNDS,
    LATENCY_QUANTILES,
    bucket_labels,
    is_valid_duration,
    quantile_columns,
    status_class,
)
from ratingflow.functions.times import timestamp_to_ntz
from ratingflow.operators.traffic import (
    WINDOW_SECONDS,
    filter_recommend_route,
    sliding_minute_window,
)
from ratingflow.streaming.events import EVENT_TIME, deduplicate_events

PERCENTILE_ACCURACY = 2_000


def _aggregate_by_sliding_minute(
    requests: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    aggregated = requests.groupBy(sliding_minute_window(EVENT_TIME), *group_keys).agg(
        *aggregates
    )
    return aggregated.select(
        timestamp_to_ntz("window.start").alias("window_start"), *aggregated.columns[1:]
    )


def _select_timed_requests(
    log: DataFrame, *columns: str, lateness: str | None
) -> DataFrame:
    return deduplicate_events(
        log.filter(is_valid_duration("duration_s")),
        "request_id",
        "duration_s",
        *columns,
        lateness=lateness,
    )


def _count_latency_buckets(
    log: DataFrame, bounds: Sequence[float], lateness: str | None
) -> DataFrame:
    bucket_counts = [
        F.count_if(F.col("duration_s") <= float(label))
        for label in bucket_labels(bounds)
    ]
    return _aggregate_by_sliding_minute(
        _select_timed_requests(filter_recommend_route(log), lateness=lateness),
        [],
        F.array(*bucket_counts).alias("counts"),
    )


def request_rate(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Compute recommendation request counts and per-second rates by sliding minute, instance and status class."""
    requests = deduplicate_events(
        filter_recommend_route(log),
        "request_id",
        "instance",
        "status",
        lateness=lateness,
    )
    return _aggregate_by_sliding_minute(
        requests.withColumn("status_class", status_class("status")),
        ["instance", "status_class"],
        F.count("*").alias("n_requests"),
        (F.count("*") / WINDOW_SECONDS).alias("rps"),
    )


def error_rate(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Compute client (4xx) and server (5xx) errors per second for each one-minute sliding window."""
    requests = deduplicate_events(
        filter_recommend_route(log), "request_id", "status", lateness=lateness
    )
    error_counts = {
        error_class: F.count_if(status_class("status") == error_class)
        for error_class in ("4xx", "5xx")
    }
    return _aggregate_by_sliding_minute(
        requests,
        [],
        *(
            (n / WINDOW_SECONDS).alias(f"rps_{error_class}")
            for error_class, n in error_counts.items()
        ),
    )


def mean_latency(log: DataFrame, lateness: str | None = None) -> DataFrame:
    """Compute mean request latency in milliseconds per instance and one-minute sliding window."""
    requests = _select_timed_requests(
        filter_recommend_route(log), "instance", lateness=lateness
    )
    return _aggregate_by_sliding_minute(
        requests,
        ["instance"],
        F.count("*").alias("n_requests"),
        (1000 * F.avg("duration_s")).alias("mean_ms"),
    )


def latency_buckets(
    log: DataFrame, bounds: Sequence[float] = BUCKET_BOUNDS, lateness: str | None = None
) -> DataFrame:
    """Count requests that took at most ``le`` seconds, per histogram bucket and one-minute sliding window."""
    buckets = F.map_from_arrays(F.lit(bucket_labels(bounds)), "counts")
    return _count_latency_buckets(log, bounds, lateness).select(
        "window_start", F.explode(buckets).alias("le", "n_requests")
    )


def latency_quantiles(
    log: DataFrame, bounds: Sequence[float] = BUCKET_BOUNDS, lateness: str | None = None
) -> DataFrame:
    """Estimate latency percentiles from the histogram buckets of each one-minute sliding window."""
    bucket_counts = [F.col("counts")[i] for i in range(len(bounds) + 1)]
    metric_columns = [
        bucket_counts[-1].alias("n_requests"),
        *quantile_columns(bounds, bucket_counts),
    ]
    return _count_latency_buckets(log, bounds, lateness).select(
        "window_start", *metric_columns
    )


def hourly_latency_percentiles(
    log: DataFrame, accuracy: int = PERCENTILE_ACCURACY, lateness: str | None = None
) -> DataFrame:
    """Compute approximate latency percentiles per hour and handler from the raw durations.

    The relative rank error is about ``1 / accuracy``.
    """
    requests = _select_timed_requests(
        log.filter(F.col("handler").isNotNull()), "handler", lateness=lateness
    )
    percentiles = F.percentile_approx(
        "duration_s", list(LATENCY_QUANTILES.values()), accuracy
    )
    return (
        requests.groupBy(F.window(EVENT_TIME, "1 hour"), "handler")
        .agg(F.count("*").alias("n_requests"), percentiles.alias("seconds"))
        .select(
            timestamp_to_ntz("window.start").alias("hour_start"),
            "handler",
            "n_requests",
            *(
                (1000 * F.col("seconds")[i]).alias(name)
                for i, name in enumerate(LATENCY_QUANTILES)
            ),
        )
    )
