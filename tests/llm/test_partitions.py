"""Tests that small results are compacted into fewer partitions and large results are unchanged."""

import pytest

from ratingflow.llm.partitions import PARTITION_BYTES, compact_partitions
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("n_bytes", "expected"),
    [(0, 1), (2.5 * PARTITION_BYTES, 3), (11 * PARTITION_BYTES, 40)],
)
def test_compaction_scales_partition_count_with_size_and_preserves_rows(
    spark, configure, n_bytes, expected
):
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    counts = compact_partitions(
        spark.range(1000).selectExpr("id % 100 AS key").groupBy("key").count(), n_bytes
    )
    assert counts.rdd.getNumPartitions() == expected
    assert collect_sorted_rows(counts) == [(key, 10) for key in range(100)]
