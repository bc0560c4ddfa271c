"""Service traffic reports: counter rates, dashboard time series, SLOs and retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingflow.functions.latency import (
    BUCKET_BOUNDS,
    bucket_labels,
    is_valid_duration,
    quantile_columns,
)
from ratingflow.functions.numbers import is_finite, percentage
from ratingflow.functions.times import hour_start, week_start
from ratingflow.operators.distributions import cumulative_counts, exact_quantile
from ratingflow.sources.scratch import materialize

RECOMMEND_HANDLER = "/recommend"

# Rates are computed over a one-minute window that slides by the scrape interval.
WINDOW_SECONDS = 60
SLIDE_SECONDS = 15
_WINDOWS_PER_SEGMENT = 40

# The service's counters.
REQUESTS_METRIC = "http_requests_total"
DURATION_METRIC = "http_request_duration_seconds"
SERIES_KEYS = ("metric", "job", "instance", "handler", "status", "le")

# The service's SLOs: p95 latency within 50 ms, and at most one failure per thousand requests.
P95_TARGET_MS = 50
REQUESTS_PER_ALLOWED_FAILURE = 1000


def filter_recommend_route(df: DataFrame) -> DataFrame:
    """Keep the log rows or counter samples for the recommendation route."""
    return df.filter(F.col("handler") == RECOMMEND_HANDLER)


def sliding_minute_window(time_column: str) -> Column:
    """Build a sliding one-minute ``window`` column. Selecting it repeats a row for each window containing it."""
    return F.window(
        time_column, f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
    )


def sliding_rates(samples: DataFrame) -> DataFrame:
    """Compute the increase and per-second rate per series and sliding window with at least two samples.

    A decrease in value is treated as a counter reset to zero. The rate covers the time from the
    first sample to the last and is not extrapolated to the window boundaries.
    """
    deduplicated = (
        samples.filter(is_finite("value"))
        .select(*SERIES_KEYS, "ts", "value")
        .distinct()
    )
    segment_start = sliding_segment_window("ts", _WINDOWS_PER_SEGMENT).start
    return compute_rates_per_segment(
        deduplicated.withColumn("stretch", segment_start), _WINDOWS_PER_SEGMENT
    )


def sliding_segment_window(time_column: str, n_windows: int) -> Column:
    """Build a window column of overlapping segments that each fully cover ``n_windows`` one-minute windows."""
    stride = n_windows * SLIDE_SECONDS
    return F.window(
        time_column,
        f"{stride + WINDOW_SECONDS - SLIDE_SECONDS} seconds",
        f"{stride} seconds",
    )


def compute_rates_per_segment(samples: DataFrame, n_windows: int) -> DataFrame:
    """Compute ``sliding_rates`` for deduplicated samples that appear once per segment.

    The ``stretch`` column must hold the start of the sample's ``sliding_segment_window``.
    Samples are sorted once per segment before being exploded into their windows.
    """
    slide = f"INTERVAL {SLIDE_SECONDS} SECONDS"
    last_index = F.expr(f"(ts - stretch) DIV {slide}")
    first_index = last_index - WINDOW_SECONDS // SLIDE_SECONDS + 1
    window_indices = F.sequence(
        F.greatest(first_index, F.lit(0)), F.least(last_index, F.lit(n_windows - 1))
    )
    windowed = _add_counter_deltas(samples).withColumn("i", F.explode(window_indices))
    return _aggregate_counter_deltas(
        windowed.withColumn("window_start", F.expr(f"stretch + i * {slide}"))
    ).drop("stretch")


def _add_counter_deltas(samples: DataFrame) -> DataFrame:
    series_window = Window.partitionBy("stretch", *SERIES_KEYS).orderBy("ts")
    value = F.col("value")
    prev_value = F.lag("value").over(series_window)
    delta = F.when(value >= prev_value, value - prev_value).otherwise(value)
    return samples.withColumns(
        {"rise": delta, "since": F.lag("ts").over(series_window)}
    )


def _aggregate_counter_deltas(deltas: DataFrame) -> DataFrame:
    increase = F.sum(F.when(F.col("since") >= F.col("window_start"), F.col("rise")))
    elapsed_seconds = (F.max("ts") - F.min("ts")).cast("decimal(18, 6)").cast("double")
    return (
        deltas.groupBy("stretch", "window_start", *SERIES_KEYS)
        .agg(
            F.count("*").alias("n_samples"),
            increase.alias("increase"),
            F.try_divide(increase, elapsed_seconds).alias("rate"),
        )
        .filter(F.col("n_samples") >= 2)
    )


def dashboard_series(
    rates: DataFrame, bounds: Sequence[float] = BUCKET_BOUNDS
) -> DataFrame:
    """Compute request rate, 4xx and 5xx rates, mean latency and three percentiles per window and instance."""

    def sum_rates(metric: str, **labels: str) -> Column:
        matches = F.col("metric") == metric
        for name, value in labels.items():
            matches &= F.col(name) == value
        return F.sum(F.when(matches, F.col("rate")))

    bucket_rates = [
        sum_rates(f"{DURATION_METRIC}_bucket", le=label)
        for label in bucket_labels(bounds)
    ]
    return rates.groupBy("window_start", "instance").agg(
        sum_rates(REQUESTS_METRIC).alias("rps"),
        sum_rates(REQUESTS_METRIC, status="4xx").alias("rps_4xx"),
        sum_rates(REQUESTS_METRIC, status="5xx").alias("rps_5xx"),
        F.try_divide(
            1000 * sum_rates(f"{DURATION_METRIC}_sum"),
            sum_rates(f"{DURATION_METRIC}_count"),
        ).alias("mean_ms"),
        *quantile_columns(bounds, bucket_rates),
    )


def hourly_service_levels(requests: DataFrame) -> DataFrame:
    """Compute hourly availability and exact p95 latency, and flag whether each met its SLO."""
    duration = F.when(is_valid_duration("duration_s"), F.col("duration_s"))
    duration_counts = requests.groupBy(
        hour_start("ts").alias("hour_start"), duration.alias("value")
    ).agg(
        F.count("*").alias("weight"),
        F.count_if(F.col("status").between(500, 599)).alias("failed"),
    )
    duration_counts = materialize(duration_counts, "hourly-durations")
    latency = (
        cumulative_counts(
            duration_counts.filter(F.col("value").isNotNull()), ["hour_start"]
        )
        .groupBy("hour_start")
        .agg((1000 * exact_quantile(0.95)).alias("p95_ms"))
    )
    n_requests = F.col("n_requests")
    n_failed = F.col("n_failed")
    return (
        duration_counts.groupBy("hour_start")
        .agg(F.sum("weight").alias("n_requests"), F.sum("failed").alias("n_failed"))
        .join(latency, "hour_start", "left")
        .select(
            "hour_start",
            n_requests,
            n_failed,
            percentage(n_requests - n_failed, n_requests).alias("availability_pct"),
            (REQUESTS_PER_ALLOWED_FAILURE * n_failed <= n_requests).alias(
                "availability_met"
            ),
            "p95_ms",
            (F.col("p95_ms") <= P95_TARGET_MS).alias("latency_met"),
        )
    )


def weekly_retention(requests: DataFrame) -> DataFrame:
    """Count each week's requests, users, new users and users retained in the following week."""
    user_weeks = (
        requests.dropna(subset="user_id")
        .groupBy("user_id", week_start("ts").alias("week_start"))
        .count()
    )
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    return (
        user_weeks.withColumns(
            {
                "is_new": F.lag("week_start").over(user_window).isNull(),
                "came_back": F.lead("week_start").over(user_window)
                == F.date_add("week_start", 7),
            }
        )
        .groupBy("week_start")
        .agg(
            F.sum("count").alias("n_requests"),
            F.count("*").alias("n_users"),
            F.count_if("is_new").alias("n_new_users"),
            F.count_if("came_back").alias("n_retained"),
        )
        .withColumn("retention", F.col("n_retained") / F.col("n_users"))
    )
