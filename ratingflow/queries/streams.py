"""Streaming monitoring queries. Each processes the available input files and returns its result table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratingflow.functions.latency import BUCKET_BOUNDS
from ratingflow.queries.sql_parts import WINDOW_STARTS_EXPR
from ratingflow.queries.traffic import COUNTER_RATES_SQL
from ratingflow.sources.scratch import scratch_path
from ratingflow.sources.tables import stream_table
from ratingflow.streaming import prediction_metrics, request_metrics
from ratingflow.streaming.service_monitor import monitor_service
from ratingflow.streaming.sinks import start_upsert_stream

_WINDOWED_REQUESTS_CTE = f"""
requests AS (SELECT *, {WINDOW_STARTS_EXPR} FROM (SELECT DISTINCT * FROM request_log WHERE handler = '/recommend')),
timed AS (FROM requests WHERE isfinite(duration_s) AND duration_s >= 0),
buckets AS (
    SELECT window_start, count(*) FILTER (duration_s <= 0.1) AS upto_100,
        count(*) FILTER (duration_s <= 0.5) AS upto_500, count(*) FILTER (duration_s <= 1) AS upto_1000,
        count(*) AS total
    FROM timed GROUP BY window_start
)"""

_BUCKET_QUANTILE_EXPRS = ",".join(f"""
    CASE WHEN upto_100 + upto_500 + upto_1000 + total IS NULL OR total = 0 THEN NULL
        WHEN upto_100 >= {p} / 100 * total THEN 100 * ({p} / 100 * total) / upto_100
        WHEN upto_500 >= {p} / 100 * total THEN 100 + 400 * ({p} / 100 * total - upto_100) / (upto_500 - upto_100)
        WHEN upto_1000 >= {p} / 100 * total THEN 500 + 500 * ({p} / 100 * total - upto_500) / (upto_1000 - upto_500)
        ELSE 1000 END AS p{p}_ms""" for p in (50, 95, 99))


def _run_stream_to_completion(stream_df: DataFrame, *key_columns: str) -> DataFrame:
    return start_upsert_stream(
        stream_df, key_columns, scratch_path(stream_df.sparkSession, "stream")
    ).result()


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendation requests per second by instance and status class over a one-minute sliding window."""
    rates = request_metrics.request_rate(stream_table(spark, data_dir, "request_log"))
    return _run_stream_to_completion(rates, "window_start", "instance", "status_class")


STREAM_REQUEST_RATE_SQL = f"""
WITH {_WINDOWED_REQUESTS_CTE}
SELECT window_start, instance, if(status BETWEEN 100 AND 599, (status // 100) || 'xx', 'none') AS status_class,
    count(*) AS n_requests, count(*) / 60 AS rps
FROM requests GROUP BY ALL
"""


def stream_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client (4xx) and server (5xx) errors per second over a one-minute sliding window."""
    return _run_stream_to_completion(
        request_metrics.error_rate(stream_table(spark, data_dir, "request_log")),
        "window_start",
    )


STREAM_ERROR_RATE_SQL = f"""
WITH {_WINDOWED_REQUESTS_CTE}
SELECT window_start, count(*) FILTER (status BETWEEN 400 AND 499) / 60 AS rps_4xx,
    count(*) FILTER (status BETWEEN 500 AND 599) / 60 AS rps_5xx
FROM requests GROUP BY window_start
"""


def stream_mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean request latency per instance over a one-minute sliding window."""
    mean_latencies = request_metrics.mean_latency(
        stream_table(spark, data_dir, "request_log")
    )
    return _run_stream_to_completion(mean_latencies, "window_start", "instance")


STREAM_MEAN_LATENCY_SQL = f"""
WITH {_WINDOWED_REQUESTS_CTE}
SELECT window_start, instance, count(*) AS n_requests, 1000 * avg(duration_s) AS mean_ms FROM timed GROUP BY ALL
"""


def stream_latency_buckets(
    spark: SparkSession, data_dir: str, bounds: Sequence[float] = BUCKET_BOUNDS
) -> DataFrame:
    """Compute a cumulative request latency histogram over a one-minute sliding window."""
    buckets = request_metrics.latency_buckets(
        stream_table(spark, data_dir, "request_log"), bounds
    )
    return _run_stream_to_completion(buckets, "window_start", "le")


STREAM_LATENCY_BUCKETS_SQL = f"""
WITH {_WINDOWED_REQUESTS_CTE}
SELECT window_start, unnest(['0.1', '0.5', '1.0', '+Inf']) AS le,
    unnest([upto_100, upto_500, upto_1000, total]) AS n_requests
FROM buckets
"""


def stream_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency from histogram buckets over a one-minute sliding window."""
    return _run_stream_to_completion(
        request_metrics.latency_quantiles(stream_table(spark, data_dir, "request_log")),
        "window_start",
    )


STREAM_LATENCY_QUANTILES_SQL = f"""
WITH {_WINDOWED_REQUESTS_CTE}
SELECT window_start, total AS n_requests, {_BUCKET_QUANTILE_EXPRS} FROM buckets
"""


def stream_latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly latency percentiles per handler from raw request durations."""
    percentiles = request_metrics.hourly_latency_percentiles(
        stream_table(spark, data_dir, "request_log")
    )
    return _run_stream_to_completion(percentiles, "hour_start", "handler")


def stream_prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily prediction distribution per model version, in half-star bins."""
    bin_counts = prediction_metrics.prediction_distribution(
        stream_table(spark, data_dir, "prediction_log")
    )
    return _run_stream_to_completion(bin_counts, "day", "model_version", "bin")


STREAM_PREDICTION_DISTRIBUTION_SQL = """
SELECT ts::DATE AS day, model_version,
    CASE WHEN prediction < 0 THEN 0 WHEN prediction > 5 THEN 11
        ELSE least(10, floor(2 * prediction) + 1)::INT END AS bin,
    count(DISTINCT prediction_id) AS n_predictions
FROM prediction_log WHERE isfinite(prediction) GROUP BY ALL
"""


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily RMSE and MAE per model version from incoming user ratings."""
    daily_errors = prediction_metrics.model_error(
        stream_table(spark, data_dir, "prediction_log")
    )
    return _run_stream_to_completion(daily_errors, "day", "model_version")


STREAM_MODEL_ERROR_SQL = """
SELECT ts::DATE AS day, model_version, count(*) AS n_scored,
    sqrt(avg((prediction - stars) ** 2)) AS rmse, avg(abs(prediction - stars)) AS mae
FROM (SELECT DISTINCT * FROM prediction_log) WHERE isfinite(prediction) AND isfinite(stars) GROUP BY ALL
"""


def monitor_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service dashboard's seven time series per instance from streamed counter samples."""
    return monitor_service(
        stream_table(spark, data_dir, "metric_samples"),
        scratch_path(spark, "dashboard"),
    ).result()


MONITOR_SERVICE_METRICS_SQL = f"""
WITH series AS (
    SELECT window_start, instance,
        sum(rate) FILTER (metric = 'http_requests_total') AS rps,
        sum(rate) FILTER (metric = 'http_requests_total' AND status = '4xx') AS rps_4xx,
        sum(rate) FILTER (metric = 'http_requests_total' AND status = '5xx') AS rps_5xx,
        sum(rate) FILTER (metric = 'http_request_duration_seconds_sum') AS time_spent,
        sum(rate) FILTER (metric = 'http_request_duration_seconds_count') AS timed,
        sum(rate) FILTER (metric = 'http_request_duration_seconds_bucket' AND le = '0.1') AS upto_100,
        sum(rate) FILTER (metric = 'http_request_duration_seconds_bucket' AND le = '0.5') AS upto_500,
        sum(rate) FILTER (metric = 'http_request_duration_seconds_bucket' AND le = '1.0') AS upto_1000,
        sum(rate) FILTER (metric = 'http_request_duration_seconds_bucket' AND le = '+Inf') AS total
    FROM ({COUNTER_RATES_SQL}) WHERE handler = '/recommend' GROUP BY ALL
)
SELECT window_start, instance, rps, rps_4xx, rps_5xx, 1000 * time_spent / nullif(timed, 0) AS mean_ms,
    {_BUCKET_QUANTILE_EXPRS}
FROM series
"""
