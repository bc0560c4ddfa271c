"""Compute the service dashboard's time series from a stream of counter samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratingflow.functions.numbers import is_finite
from ratingflow.functions.times import timestamp_to_ntz, ntz_to_timestamp
from ratingflow.operators.traffic import (
    SERIES_KEYS,
    dashboard_series,
    compute_rates_per_segment,
    filter_recommend_route,
    sliding_segment_window,
)
from ratingflow.sources.keyed_table import KeyedTable
from ratingflow.streaming.events import EVENT_TIME, apply_watermark
from ratingflow.streaming.sinks import LiveTable, start_table_stream

# Longer segments overlap less, but every new sample rewrites its entire segment.
_WINDOWS_PER_SEGMENT = 12
_DASHBOARD_SCHEMA = (
    "window_start timestamp_ntz, instance string, rps double, rps_4xx double, rps_5xx double, "
    "mean_ms double, p50_ms double, p95_ms double, p99_ms double"
)


def monitor_service(
    samples: DataFrame,
    path: str,
    lateness: str | None = None,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Stream upserts into the dashboard table at ``path``, one row per one-minute sliding window and instance.

    A late sample can reveal a counter reset between two existing samples, so running sums are not enough.
    The state holds the distinct samples per instance and three-minute segment, and a segment's rows are
    recomputed whenever its samples change. Each sample is stored once, or twice where segments overlap.
    """
    valid_samples = (
        filter_recommend_route(samples)
        .filter(is_finite("value"))
        .withColumn(EVENT_TIME, ntz_to_timestamp("ts"))
    )
    sample_struct = F.struct(
        *(name for name in SERIES_KEYS if name != "instance"), "ts", "value"
    )
    segments = (
        apply_watermark(valid_samples, lateness)
        .groupBy(sliding_segment_window(EVENT_TIME, _WINDOWS_PER_SEGMENT), "instance")
        .agg(F.collect_set(sample_struct).alias("readings"))
        .select(
            timestamp_to_ntz("window.start").alias("stretch"),
            "instance",
            F.inline("readings"),
        )
    )
    table = KeyedTable(
        samples.sparkSession,
        path,
        ["window_start", "instance"],
        StructType.fromDDL(_DASHBOARD_SCHEMA),
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            dashboard_series(compute_rates_per_segment(batch_df, _WINDOWS_PER_SEGMENT)),
            batch_id,
        )

    return start_table_stream(segments, table, upsert_batch, trigger_interval)
