"""Streaming table sinks that can stop and resume without data loss or duplicates."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratingflow.session import temporary_defaults
from ratingflow.sources.keyed_table import KeyedTable

# The state partition count is fixed when a stream first starts, and each partition costs one commit per batch.
STATE_PARTITIONS = 8

# Deduplication state for every request id does not fit on the heap, so it is stored on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A table, the streaming query that writes to it, and the stream's startup metrics."""

    table: KeyedTable
    query: StreamingQuery
    report: dict = field(default_factory=dict)

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table. Raise if the query failed."""
        self.query.awaitTermination()
        return self.table.read()


def use_rocksdb_state_store(
    spark: SparkSession, num_partitions: int = STATE_PARTITIONS
) -> AbstractContextManager:
    """Return a context manager in which new streams use the RocksDB state store.

    :param num_partitions: the number of state partitions, unless the session sets
        ``spark.sql.shuffle.partitions``. It cannot be changed later, so size it for the expected load.
    """
    return temporary_defaults(
        spark, {**_STATE_SETTINGS, "spark.sql.shuffle.partitions": str(num_partitions)}
    )


def start_table_stream(
    stream: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> LiveTable:
    """Start a query that calls ``process_batch`` on each micro-batch and checkpoints under the table's directory.

    :param every: a trigger interval such as ``"15 seconds"``. If omitted, the query processes all available
        data and stops; the next call resumes from the checkpoint.
    """
    table.save_layout()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with use_rocksdb_state_store(stream.sparkSession):
        return LiveTable(
            table,
            writer.option("checkpointLocation", f"{table.path}/checkpoint").start(),
        )


def start_upsert_stream(
    results: DataFrame, keys: Sequence[str], path: str, every: str | None = None
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregate into the table at ``path``."""
    table = KeyedTable(results.sparkSession, path, keys, results.schema)
    return start_table_stream(results, table, table.upsert, every)
