"""Process Arrow text columns as NumPy arrays, in size-limited batches to bound task memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BATCH_BYTES = 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with at most ``max_bytes`` of ``column`` data, plus one value."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        for start, end in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


def concat_bytes(
    values: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate values, appending ``terminator`` to each, and return the byte buffer and value offsets."""
    values = values.cast(pa.large_binary())
    if terminator:
        values = pc.binary_join_element_wise(
            values, pa.scalar(b"", values.type), pa.scalar(terminator, values.type)
        )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the segments delimited by ``offsets``, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
