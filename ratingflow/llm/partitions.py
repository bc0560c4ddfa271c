"""Reduce the partition count of small intermediate results in a large job."""

from math import ceil

from pyspark.sql import DataFrame

from ratingflow.session import get_shuffle_partitions

# Below this partition size, the overhead of opening a file or starting a Python task exceeds the processing cost.
PARTITION_BYTES = 4 * 2**20
# An extra shuffle is only worthwhile if it reduces the partition count by at least this factor.
_MIN_REDUCTION_FACTOR = 4


def compact_partitions(df: DataFrame, n_bytes: float) -> DataFrame:
    """Repartition a shuffle result of size ``n_bytes`` evenly into fewer partitions if they are nearly empty.

    A session's shuffle partition count is tuned for its largest table, but later steps of an iterative job hold only
    a small fraction of that data. Upstream joins and aggregations still use all partitions, and a large result is
    returned unchanged. Sort any collected arrays first: round-robin partitioning is only deterministic if a retried
    task produces identical rows.
    """
    n_partitions = max(ceil(n_bytes / PARTITION_BYTES), 1)
    return (
        df.repartition(n_partitions)
        if n_partitions * _MIN_REDUCTION_FACTOR
        <= get_shuffle_partitions(df.sparkSession)
        else df
    )
