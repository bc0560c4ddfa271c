"""Find cliques of provably similar texts without pairwise comparisons.

Jaccard distance is a metric, so any two sets within half the maximum distance of a common centroid meet the
threshold. Each block's centroid consists of the shingles found in a majority of its texts. Blocks are random subsets
of a family of texts, so they independently compute the same centroid, whose hash is the clique ID. If their
centroids differ, the family is simply split into several cliques.
"""

from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratingflow.llm.batches import segment_ids, split_batches
from ratingflow.llm.shingles import shingle_sets

# Prevents floating-point rounding from admitting a set just outside the allowed distance from the centroid.
_MARGIN = 1e-9


def majority_clique(
    sets: Sequence[np.ndarray], threshold: float
) -> tuple[int, np.ndarray]:
    """Return the centroid's hash and a mask of the sets close enough to it that every pair meets the threshold."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles, inverse, doc_freq = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    in_centroid = 2 * doc_freq > len(sets)
    intersection_sizes = np.bincount(
        segment_ids(sizes), in_centroid[inverse], len(sets)
    )
    similarity = intersection_sizes / (sizes + in_centroid.sum() - intersection_sizes)
    clique_id = int.from_bytes(
        blake2b(shingles[in_centroid], digest_size=8).digest(), signed=True
    )
    return clique_id, similarity >= (1 + threshold) / 2 + _MARGIN


def find_cliques(blocks: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Return ``node`` and ``clique`` for each node in the ``majority_clique`` of its block.

    :param blocks: one row per block, with a ``texts`` array of (``node``, ``text``) structs.
    """

    def assign_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in batch["texts"]:
                rows = pa.RecordBatch.from_struct_array(texts.values)
                sets = [
                    shingles
                    for chunk in split_batches([rows])
                    for shingles in shingle_sets(chunk["text"], shingle_words)
                ]
                clique_id, in_clique = majority_clique(sets, threshold)
                yield pa.record_batch(
                    {"node": rows["node"], "clique": np.full(len(rows), clique_id)}
                ).filter(in_clique)

    return blocks.select("texts").mapInArrow(
        assign_cliques, "node bigint, clique bigint"
    )
