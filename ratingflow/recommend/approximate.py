"""Approximate top-k for catalogues that are too large to score exhaustively.

A user's ranking depends only on the direction of their vector. Users are clustered into cells by
cosine similarity, each cell gets a shortlist of the top-scoring items for its centroid, and a user is
scored against that shortlist only. The shortlists grow until an audit sample of users reaches the
target recall, measured against exact search. The results are deterministic.
"""

import logging
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.functions.vectors import dot
from ratingflow.joins import lookup_join
from ratingflow.matrices import to_matrix
from ratingflow.operators.profile import sample_rows
from ratingflow.recommend.top_k import Catalogue, open_catalogue
from ratingflow.sources.scratch import materialize, materialize_with_metrics
from ratingflow.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

TARGET_RECALL = 0.95
AUDIT_USERS = 1_000

_KMEANS_ITERATIONS = 3
_SHORTLIST_GROWTH_FACTOR = 4
_CELL_SEED, _AUDIT_SEED = 1, 2


class ApproximateTopKResult(NamedTuple):
    """Ranked recommendations, with the cell count, shortlist length and recall on the audit sample."""

    rows: DataFrame
    cells: int
    depth: int
    recall: float


def approximate_top_k(
    users: DataFrame,
    items: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    audit_users: int = AUDIT_USERS,
) -> ApproximateTopKResult:
    """Rank k items per ``(user_id, vector)`` with exact scores, using the same algorithm at any input size.

    Recall is the fraction of returned items that score at least as high as the user's exact k-th best. Computing it
    for all users would require an exhaustive search, so it is estimated on a uniform sample of size ``audit_users``.
    """
    if not 0 < target_recall <= 1:
        raise ValueError("the target recall must lie above 0 and be at most 1")
    users, metrics = materialize_with_metrics(users, "users")
    items = materialize(items, "items")
    full_catalogue = open_catalogue(items)
    if not metrics["rows"]:
        return ApproximateTopKResult(full_catalogue.ranked(users, k), 0, 0, 1.0)

    centroids = _fit_centroids(users, isqrt(metrics["rows"]))
    cells = create_small_dataframe(
        users.sparkSession,
        enumerate(centroids.tolist()),
        "cell int, vector array<float>",
    )
    users = _assign_cells(users, centroids)
    audit_sample = sample_rows(users, "user_id", audit_users, _AUDIT_SEED).withColumn(
        "own_vector", F.col("vector")
    )
    audit_sample = full_catalogue.lists(audit_sample, k).withColumn(
        "kth", F.array_min("scores")
    )
    audit_sample = materialize(
        audit_sample.select("cell", F.col("own_vector").alias("vector"), "kth"), "audit"
    )

    depth, recall = _SHORTLIST_GROWTH_FACTOR * k, 0.0
    while recall < target_recall:
        depth = min(_SHORTLIST_GROWTH_FACTOR * depth, full_catalogue.size)
        candidates = full_catalogue.ranked(cells, depth).select("cell", "business_id")
        shortlists = open_catalogue(
            lookup_join(candidates, items, "business_id"), scope="cell"
        )
        recall = _compute_recall(shortlists, audit_sample, k)
        log.info(
            "shortlists of %d of %d items reach a recall of %.3f",
            depth,
            full_catalogue.size,
            recall,
        )
    return ApproximateTopKResult(
        shortlists.ranked(users, k).drop("cell"), len(centroids), depth, recall
    )


def _compute_recall(shortlists: Catalogue, audit_sample: DataFrame, k: int) -> float:
    hits_per_user = F.size(F.filter("scores", lambda score: score >= F.col("kth")))
    n_hits, n_returned = (
        shortlists.lists(audit_sample, k)
        .agg(F.sum(hits_per_user), F.sum(F.size("scores")))
        .first()
    )
    return n_hits / n_returned if n_returned else 1.0


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // 1024 + 1)
    return np.concatenate([np.argmax(chunk @ centroids.T, axis=1) for chunk in chunks])


def _fit_centroids(users: DataFrame, n_cells: int) -> np.ndarray:
    """Fit spherical k-means on all users, initialized from a sample. Prepend a zero centroid for zero vectors."""
    centroids = _l2_normalize(
        to_matrix(
            sample_rows(users, "user_id", n_cells, _CELL_SEED).toArrow()["vector"]
        )
    )
    norm = F.sqrt(dot("vector", "vector", centroids.shape[1]))
    unit_vector_sum = F.array(
        *(
            F.sum(F.col("vector")[i] / F.col("length"))
            for i in range(centroids.shape[1])
        )
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = (
            _assign_cells(users, centroids)
            .withColumn("length", norm)
            .filter("length > 0")
        )
        sums = np.zeros_like(centroids)
        for cell, cell_sum in (
            assignments.groupBy("cell").agg(unit_vector_sum).collect()
        ):
            sums[cell] = cell_sum
        # Round away floating-point differences caused by the merge order of partial sums.
        centroids = _l2_normalize(sums).round(6)
    return np.vstack([np.zeros_like(centroids[0]), centroids[centroids.any(axis=1)]])


def _assign_cells(users: DataFrame, centroids: np.ndarray) -> DataFrame:
    def add_cell_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(
                    _find_nearest_centroids(to_matrix(batch["vector"]), centroids),
                    pa.int32(),
                ),
            )

    return users.select("user_id", "vector").mapInArrow(
        add_cell_column, "user_id string, vector array<float>, cell int"
    )
