"""Convert between Arrow vector columns and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to matrix rows. Null elements become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    widths = vectors.value_lengths().unique().to_pylist()
    if len(widths) != 1 or None in widths:
        raise ValueError(f"vectors must all have one width, not {widths}")
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(dtype)
        .reshape(len(vectors), *widths)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
