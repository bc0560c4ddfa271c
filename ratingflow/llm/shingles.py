"""Hashed word shingle sets, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratingflow.llm.batches import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
)
from ratingflow.llm.words import Words, splitmix64

SIGNATURE_LENGTH = 128

# Multiplication by an odd number is a permutation of fixed-width integers.
_PERMUTATIONS = splitmix64(np.arange(SIGNATURE_LENGTH)).astype(np.uint32) | np.uint32(1)
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_PRODUCT = 4096


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_size`` words.

    Text is lowercased and split on ASCII whitespace. A text with too few words, or none, yields one shingle.
    """
    words = Words.of(pc.utf8_lower(texts))
    offsets = lengths_to_offsets(np.maximum(words.per_text, shingle_size))
    padded_hashes = np.zeros(offsets[-1], np.uint64)
    padded_hashes[concat_ranges(offsets[:-1], words.per_text)] = words.hashes()
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        rolling_hashes *= _ROLLING_HASH_MULTIPLIER
        rolling_hashes += padded_hashes[i : i + len(rolling_hashes)]
    hashes = splitmix64(rolling_hashes)
    sorted_hashes = (
        np.sort(hashes[start : end - shingle_size + 1])
        for start, end in zip(offsets, offsets[1:])
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute one MinHash signature per set. The fraction of matching positions estimates Jaccard similarity."""
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    permuted = np.empty_like(hashes)
    return np.column_stack(
        [
            np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
            for factor in _PERMUTATIONS
        ]
    )


def jaccard_matrix(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the sets indexed by ``left`` and ``right``."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(run_starts(shingles[order]), append=len(order))
    is_shared = doc_freqs > 1
    rows = segment_ids(sizes)[order[np.repeat(is_shared, doc_freqs)]]
    columns = segment_ids(doc_freqs[is_shared])

    intersection_sizes = np.zeros((len(left), len(right)))
    for block_start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(
                columns, [block_start, block_start + _SHINGLES_PER_PRODUCT]
            )
        )
        incidence = np.zeros(
            (len(sets), columns[block][-1] - block_start + 1), np.float32
        )
        incidence[rows[block], columns[block] - block_start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    intersection_sizes = np.where(
        left[:, None] == right, sizes[right], intersection_sizes
    )
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
