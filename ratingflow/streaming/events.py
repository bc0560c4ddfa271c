"""Event deduplication for batch and streaming logs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingflow.functions.times import ntz_to_timestamp

EVENT_TIME = "event_time"


def deduplicate_events(
    log: DataFrame, id_column: str, *columns: str, lateness: str | None = None
) -> DataFrame:
    """Return deduplicated events with the integer id, the given columns and ``event_time``.

    :param lateness: the watermark delay for a stream, such as ``"2 days"``. It allows old state to be
        evicted, but rows older than the watermark may be dropped. If unset, all late rows are processed.
    """
    events = log.select(id_column, *columns, ntz_to_timestamp("ts").alias(EVENT_TIME))
    if not events.isStreaming:
        return events.distinct()
    # Unlike an aggregation, streaming deduplication has no map-side combine, so every duplicate of a
    # hot key would be shuffled to the same task.
    events = events.mapInArrow(_deduplicate_within_batches, events.schema)
    return apply_watermark(events, lateness).dropDuplicates([id_column, EVENT_TIME])


def apply_watermark(events: DataFrame, lateness: str | None) -> DataFrame:
    """Add a watermark on ``event_time`` if ``lateness`` is set."""
    return events.withWatermark(EVENT_TIME, lateness) if lateness else events


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            np.unique(
                batch.column(0).to_numpy(zero_copy_only=False), return_index=True
            )[1]
        )
