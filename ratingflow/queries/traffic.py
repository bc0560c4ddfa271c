"""Batch reports on request traffic and counter metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import traffic
from ratingflow.queries.inputs import load_stored_factors
from ratingflow.queries.sql_parts import STORED_FACTORS_CTE, WINDOW_STARTS_EXPR
from ratingflow.recommend.responses import classify_requests
from ratingflow.sources.tables import read_table


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests and classify each as ``ok``, ``unknown_user`` or ``invalid``."""
    requests = (
        read_table(spark, data_dir, "rec_requests")
        .select("request_id", "ts", "user_id", "k")
        .distinct()
    )
    return classify_requests(
        requests, load_stored_factors(spark, data_dir).users
    ).select(*requests.columns, "status")


RESOLVE_REQUESTS_SQL = f"""
WITH {STORED_FACTORS_CTE}
SELECT DISTINCT request_id, ts, user_id, k,
    CASE WHEN user_id IS NULL OR k < 0 THEN 'invalid' WHEN user_vector IS NULL THEN 'unknown_user'
        ELSE 'ok' END AS status
FROM rec_requests LEFT JOIN user_factors USING (user_id)
"""


def request_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct users by day and request status."""
    return (
        resolve_requests(spark, data_dir)
        .groupBy(F.col("ts").cast("date").alias("day"), "status")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("user_id").alias("n_users"),
        )
    )


REQUEST_OUTCOMES_DAILY_SQL = f"""
SELECT ts::DATE AS day, status, count(*) AS n_requests, count(DISTINCT user_id) AS n_users
FROM ({RESOLVE_REQUESTS_SQL}) GROUP BY ALL
"""


def weekly_user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly active users and next-week retention from recommendation requests."""
    requests = (
        read_table(spark, data_dir, "rec_requests")
        .select("request_id", "ts", "user_id")
        .distinct()
    )
    return traffic.weekly_retention(requests)


WEEKLY_USER_RETENTION_SQL = """
WITH user_weeks AS (
    SELECT user_id, date_trunc('week', ts)::DATE AS week_start, count(DISTINCT request_id) AS n
    FROM rec_requests WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT week_start, sum(n)::BIGINT AS n_requests, count(*) AS n_users,
    count(*) FILTER (week_start = list_min(active)) AS n_new_users,
    count(*) FILTER (list_contains(active, week_start + 7)) AS n_retained, n_retained / n_users AS retention
FROM (SELECT *, list(week_start) OVER (PARTITION BY user_id) AS active FROM user_weeks) GROUP BY week_start
"""


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's increase and per-second rate over a one-minute sliding window.

    Null labels are filled with ``none``.
    """
    rates = traffic.sliding_rates(read_table(spark, data_dir, "metric_samples"))
    return rates.fillna("none", subset=list(traffic.SERIES_KEYS))


COUNTER_RATES_SQL = f"""
WITH steps AS (
    SELECT *, lag(value) OVER (PARTITION BY window_start, metric, job, instance, handler, status, le ORDER BY ts)
        AS earlier
    FROM (SELECT *, {WINDOW_STARTS_EXPR} FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(value)))
),
rates AS (
    SELECT window_start, metric, job, instance, handler, status, le, count(*) AS n_samples,
        sum(if(value < earlier, value, value - earlier)) AS increase,
        increase / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate
    FROM steps GROUP BY window_start, metric, job, instance, handler, status, le HAVING count(*) >= 2
)
SELECT * REPLACE (coalesce(handler, 'none') AS handler, coalesce(status, 'none') AS status, coalesce(le, 'none') AS le)
FROM rates
"""


def service_level_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate hourly recommendation traffic against the latency and availability SLOs."""
    requests = traffic.filter_recommend_route(
        read_table(spark, data_dir, "request_log")
    )
    return traffic.hourly_service_levels(
        requests.select("request_id", "ts", "status", "duration_s").distinct()
    )


SERVICE_LEVEL_REPORT_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_requests,
    count(*) FILTER (status BETWEEN 500 AND 599) AS n_failed,
    100 * (n_requests - n_failed) / n_requests AS availability_pct, 1000 * n_failed <= n_requests AS availability_met,
    1000 * quantile_cont(duration_s, 0.95) FILTER (isfinite(duration_s) AND duration_s >= 0) AS p95_ms,
    p95_ms <= 50 AS latency_met
FROM (SELECT DISTINCT * FROM request_log WHERE handler = '/recommend') GROUP BY hour_start
"""
