"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratingflow.llm.batches import concat_bytes, lengths_to_offsets, segment_ids

# Lookup tables of the bytes that count as part of a word. Non-ASCII bytes always do.
NOT_WHITE_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 output function."""
    values = values.astype(np.uint64)
    values += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order: word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_WHITE_SPACE) -> "Words":
        """Split texts into maximal runs of ``word_bytes``. Requires at least one text and no nulls."""
        # Padding terminates each text's last word and lets ``hashes`` read eight bytes from any offset in it.
        data, offsets = concat_bytes(texts, b" " * 8)
        boundaries = np.flatnonzero(np.diff(word_bytes.take(data), prepend=False))
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed by summing the hashes of all its eight-byte blocks."""
        lengths = self.ends - self.starts
        n_blocks = (lengths + 7) // 8
        word_idx = segment_ids(n_blocks)
        block_offsets = lengths_to_offsets(n_blocks)
        remaining_bytes = lengths[word_idx] - 8 * (
            np.arange(len(word_idx)) - block_offsets[word_idx]
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        blocks = (
            uint64_view[self.ends[word_idx] - remaining_bytes]
            & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        )
        prefix_sums = np.cumsum(
            splitmix64(splitmix64(blocks) + remaining_bytes.view(np.uint64))
        )
        return np.diff(prefix_sums[block_offsets[1:] - 1], prepend=np.uint64(0))
