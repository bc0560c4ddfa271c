"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.joins import ROW_OVERHEAD_BYTES, skew_lookup_join
from ratingflow.llm.partitions import compact_partitions
from ratingflow.sources.scratch import materialize, materialize_with_metrics

EDGES_PER_TASK = 1_000_000
EDGE_BYTES = 16 + ROW_OVERHEAD_BYTES

_STAR_SCHEMA = "node bigint, centre bigint"


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each index pair (union-find). Each label is the smallest index in its component."""
    labels = labels.copy()
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
    return labels


def connected_components(
    edges: DataFrame, n_edges: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the edge list with its ``component``, the smallest node ID in that component.

    Each task contracts its edges into star graphs. A node seen by several tasks links the centres of their stars,
    and the resulting smaller graph is solved recursively. With randomly ordered node IDs, such as hashes, this takes
    a logarithmic number of rounds. The recursion stops once at most ``edges_per_task`` edges remain.

    :param edges: materialized DataFrame with two bigint columns.
    :param n_edges: row count of ``edges``.
    """
    oriented_edges = edges.toDF("a", "b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    if n_edges <= edges_per_task:
        return materialize(
            oriented_edges.coalesce(1)
            .mapInArrow(_stars, _STAR_SCHEMA)
            .toDF("node", "component"),
            "components",
        )
    # A star's centre is its smallest node, so partitioning by the other endpoint avoids skew from large stars.
    partitioned_edges = oriented_edges.repartition(
        ceil(n_edges / edges_per_task), "high"
    )
    stars, metrics = materialize_with_metrics(
        partitioned_edges.mapInArrow(_stars, _STAR_SCHEMA), "stars"
    )
    components = (
        label_stars(stars, metrics["rows"], edges_per_task)
        .select("node", "component")
        .distinct()
    )
    return materialize(
        compact_partitions(components, metrics["rows"] * EDGE_BYTES), "components"
    )


def label_stars(
    stars: DataFrame, n_rows: int, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add a ``component`` column to a DataFrame of overlapping star graphs.

    :param stars: materialized DataFrame of ``node`` and ``centre``, the smallest node in its star. Each node has at
        most one row per task that processed it.
    :param n_rows: row count of ``stars``.
    """
    centres = (
        stars.groupBy("node")
        .agg(F.collect_set("centre").alias("centres"))
        .filter(F.size("centres") > 1)
    )
    centre_edges = centres.select(
        F.array_min("centres").alias("least"), F.explode("centres").alias("centre")
    )
    centre_edges = compact_partitions(
        centre_edges.filter("centre != least").distinct(), n_rows * EDGE_BYTES
    )
    centre_edges, metrics = materialize_with_metrics(centre_edges, "bridges")
    if not metrics["rows"]:
        return stars.withColumn("component", F.col("centre"))
    components = connected_components(
        centre_edges, metrics["rows"], edges_per_task
    ).withColumnRenamed("node", "centre")
    return skew_lookup_join(stars, components, "centre", "left").withColumn(
        "component", F.coalesce("component", "centre")
    )


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.array(batch.columns) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        centres = nodes[
            merge_labels(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "centre": centres})
