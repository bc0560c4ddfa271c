"""Chosen Path search for candidate similar sets (Christiani, Pagh and Sivertsen, 2018).

Each set is tokenized by the positions of its MinHash signature. A run starts with all sets in one bucket. Each bucket
samples about ``1 / threshold`` positions and assigns every set to one child bucket per sampled token. Similar sets
share most tokens, so they tend to stay together on at least one path as the buckets shrink:

* Small buckets are searched by brute force, using compact sketches.
* In a large bucket, sets that are very similar to the pivot would never be separated. They exit the recursion and
  are compared with every set that the triangle inequality cannot rule out. The remaining sets are split again.

Runs are repeated until a pair at the threshold is found with the target probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratingflow.joins import ROW_OVERHEAD_BYTES, broadcast_if_small, lookup_join
from ratingflow.llm.batches import concat_bytes
from ratingflow.llm.components import merge_labels
from ratingflow.llm.partitions import compact_partitions
from ratingflow.llm.shingles import SIGNATURE_LENGTH
from ratingflow.llm.words import splitmix64
from ratingflow.sources.scratch import materialize, materialize_with_metrics

# Path depth assumed when planning the initial runs. More runs are added if the paths turn out to be deeper.
_EXPECTED_DEPTH = 6
# A set exits the recursion if its similarity to the pivot is at least this fraction of the threshold.
_CORE_FRACTION = 0.9
_MEMBER_BYTES = 56 + ROW_OVERHEAD_BYTES


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path search.

    :param threshold: minimum Jaccard similarity of a pair.
    :param target_recall: minimum probability of finding a pair at the threshold. More similar pairs have higher recall.
    :param bucket_limit: maximum bucket size for brute-force search. Larger buckets are split.
    """

    threshold: float = 0.8
    target_recall: float = 0.999
    bucket_limit: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.target_recall < 1 - 2 * self._distance_odds()[-1]
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], and the recall be one that signatures can reach"
            )

    @property
    def radius(self) -> int:
        """Maximum Hamming distance between a pair's sketches. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._distance_odds()), 1 - (1 - self.target_recall) / 10
            )
        )

    def recall(self, depths: Sequence[int]) -> float:
        """Return the recall at the threshold, assuming a pair must share a path for the full depth of a run."""
        match_prob = 1 - np.arange(SIGNATURE_LENGTH + 1) / SIGNATURE_LENGTH
        min_children, extra_child_prob = divmod(1 / self.threshold, 1)
        survival_probs = [np.ones_like(match_prob)]
        for _ in range(max(depths, default=0)):
            child_survival = match_prob * survival_probs[-1]
            survival_probs.append(
                1
                - (1 - child_survival) ** min_children
                * (1 - extra_child_prob * child_survival)
            )
        miss_prob = np.prod([1 - survival_probs[depth] for depth in depths], axis=0)
        return float(
            np.sum((self._distance_odds() * (1 - miss_prob))[: self.radius + 1])
        )

    def _distance_odds(self) -> np.ndarray:
        n, match_prob = SIGNATURE_LENGTH, self.threshold
        return np.array(
            [
                comb(n, k) * (1 - match_prob) ** k * match_prob ** (n - k)
                for k in range(n + 1)
            ]
        )


def find_clusters(
    signatures: DataFrame, n_sets: int, config: ChosenPathConfig
) -> tuple[DataFrame, int]:
    """Find overlapping clusters such that a similar pair shares a cluster, with at least one set in its core.

    :param signatures: materialized DataFrame of ``node``, ``signature`` (four bytes per position) and ``sketch``
        (one byte per position).
    :param n_sets: row count of ``signatures``.
    :return: a materialized DataFrame of ``cluster``, ``node``, ``core`` and ``hub`` (a label that overlapping
        clusters tend to share), and its row count.
    """
    small_buckets, dense_clusters, depths = [], [], []
    n_small = n_dense = 0
    while config.recall(depths) < config.target_recall:
        expected_depth = max(depths, default=_EXPECTED_DEPTH)
        n_runs = next(
            n
            for n in count(1)
            if config.recall([*depths, *[expected_depth] * n]) >= config.target_recall
        )
        active_runs = range(len(depths), len(depths) + n_runs)
        depths += [0] * n_runs
        roots = signatures.withColumn(
            "run", F.explode(F.sequence(F.lit(active_runs[0]), F.lit(active_runs[-1])))
        )
        paths = F.explode(_child_paths(F.xxhash64(F.lit(config.seed), "run"), config))
        frontier = roots.select(
            "run", "node", F.xxhash64("sketch").alias("rank"), paths.alias("path")
        )
        n_parents = n_sets * n_runs
        while active_runs:
            for run in active_runs:
                depths[run] += 1
            members, metrics = _build_buckets(frontier, n_parents, config)
            n_parents = metrics["crowded"]
            active_runs = metrics["runs"]
            n_small += metrics["rows"] - n_parents
            n_dense += n_parents
            small_buckets.append(
                members.filter("NOT large").select("path", "node", "rank")
            )
            if active_runs:
                pivot_clusters, frontier = _split_large_buckets(
                    members.filter("large"), n_parents, signatures, config
                )
                dense_clusters.append(pivot_clusters)
    clusters = reduce(
        DataFrame.unionByName,
        dense_clusters,
        _cluster_small_buckets(
            reduce(DataFrame.union, small_buckets), n_small, signatures, config
        ),
    )
    clusters, metrics = materialize_with_metrics(
        compact_partitions(clusters, (n_small + n_dense) * _MEMBER_BYTES), "clusters"
    )
    return clusters, metrics["rows"]


def _child_paths(path: Column, config: ChosenPathConfig) -> Column:
    """Return a set's child paths, one for its token at each signature position sampled by the bucket."""
    min_children, extra_child_prob = divmod(1 / config.threshold, 1)
    children = []
    for child_idx in range(int(min_children) + 1):
        position = F.pmod(F.hash(path, F.lit(child_idx)), F.lit(SIGNATURE_LENGTH))
        children.append(
            F.xxhash64(
                path, F.lit(child_idx), F.substring("signature", 4 * position + 1, 4)
            )
        )
    has_extra_child = F.pmod(F.xxhash64(path), F.lit(2**32)) < extra_child_prob * 2**32
    return F.when(has_extra_child, F.array(*children)).otherwise(
        F.array(*children[:-1])
    )


def _build_buckets(
    frontier: DataFrame, n_parents: int, config: ChosenPathConfig
) -> tuple[DataFrame, dict]:
    """Bucket sets by path, drop singleton buckets, and return the remaining members with their metrics.

    ``crowded`` counts the members of large buckets, and ``runs`` lists the runs that have large buckets.
    """
    buckets = frontier.groupBy("path").agg(
        F.count("*").alias("size"),
        F.min_by("node", "rank").alias("pivot"),
        F.min("rank").alias("hub"),
    )
    non_singletons = (
        buckets.filter("size > 1")
        .withColumn("large", F.col("size") > config.bucket_limit)
        .drop("size")
    )
    return materialize_with_metrics(
        compact_partitions(
            lookup_join(frontier, non_singletons, "path"),
            n_parents / config.threshold * _MEMBER_BYTES,
        ),
        "buckets",
        crowded=F.count_if("large"),
        runs=F.collect_set(F.when(F.col("large"), F.col("run"))),
    )


def _split_large_buckets(
    members: DataFrame, n_members: int, signatures: DataFrame, config: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the cluster around each large bucket's pivot, and the child paths of the sets outside its core."""
    pivot_bytes = n_members // config.bucket_limit * (SIGNATURE_LENGTH + _MEMBER_BYTES)
    sketches = signatures.select(
        F.col("node").alias("pivot"), F.col("sketch").alias("pivot_sketch")
    )
    pivots = sketches.join(
        broadcast_if_small(members.select("pivot").distinct(), pivot_bytes), "pivot"
    )
    member_signatures = signatures.join(
        broadcast_if_small(members, n_members * _MEMBER_BYTES), "node"
    )
    mismatches = F.filter(
        F.sequence(F.lit(1), F.lit(SIGNATURE_LENGTH)),
        lambda position: F.substring("sketch", position, 1)
        != F.substring("pivot_sketch", position, 1),
    )
    pivot_distances = lookup_join(
        member_signatures, broadcast_if_small(pivots, pivot_bytes), "pivot"
    ).select(
        *members.columns,
        F.size(mismatches).alias("distance"),
        _child_paths(F.col("path"), config).alias("children")
    )
    pivot_distances = materialize(
        compact_partitions(pivot_distances, n_members * _MEMBER_BYTES), "large-buckets"
    )

    core_radius = int(SIGNATURE_LENGTH * (1 - _CORE_FRACTION * config.threshold))
    is_core = F.col("distance") <= core_radius
    candidates = pivot_distances.filter(
        F.col("distance") <= core_radius + config.radius
    )
    return (
        candidates.select(
            F.col("path").alias("cluster"), "node", is_core.alias("core"), "hub"
        ),
        pivot_distances.filter(~is_core).select(
            "run", "node", "rank", F.explode("children").alias("path")
        ),
    )


def _cluster_small_buckets(
    members: DataFrame, n_members: int, signatures: DataFrame, config: ChosenPathConfig
) -> DataFrame:
    """Find connected components of similar sketches within small buckets, deduplicated across runs."""
    radius = config.radius

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ranks, sketches = batch["members"].flatten().flatten()
            nodes, ranks = nodes.to_numpy(), ranks.to_numpy()
            sketches = concat_bytes(sketches)[0].reshape(-1, SIGNATURE_LENGTH)
            labels = _label_similar_sketches(
                sketches, batch["members"].value_lengths().to_numpy(), radius
            )
            cluster_ids = np.zeros(len(labels), np.uint64)
            hubs = ranks.copy()
            np.add.at(cluster_ids, labels, splitmix64(nodes))
            np.minimum.at(hubs, labels, ranks)
            assignments = pa.record_batch(
                {
                    "cluster": cluster_ids.view(np.int64)[labels],
                    "node": nodes,
                    "hub": hubs[labels],
                }
            )
            yield assignments.filter(np.bincount(labels)[labels] > 1)

    member_sketches = members.join(signatures.select("node", "sketch"), "node")
    sorted_members = F.sort_array(
        F.collect_list(F.struct("node", "rank", "sketch"))
    ).alias("members")
    n_bytes = n_members * (SIGNATURE_LENGTH + _MEMBER_BYTES)
    buckets = compact_partitions(
        member_sketches.groupBy("path").agg(sorted_members).select("members"), n_bytes
    )
    clusters = buckets.mapInArrow(
        cluster_batches, "cluster bigint, node bigint, hub bigint"
    )
    return clusters.distinct().withColumn("core", F.lit(True))


def _label_similar_sketches(
    sketches: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> np.ndarray:
    """Label sketches by connected component within each contiguous bucket, skipping already connected pairs."""
    labels = left = np.arange(len(sketches))
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    for offset in range(1, bucket_sizes.max()):
        left = left[left + offset < bucket_end[left]]
        unconnected = left[labels[left] != labels[left + offset]]
        mismatch_bits = (sketches[unconnected] != sketches[unconnected + offset]).view(
            np.uint64
        )
        within_radius = unconnected[
            np.bitwise_count(mismatch_bits).sum(axis=1) <= radius
        ]
        if len(within_radius):
            labels = merge_labels(labels, within_radius, within_radius + offset)
    return labels
