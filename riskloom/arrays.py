"""Executor-side conversions between Arrow list columns and NumPy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_CELLS = 1 << 18


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_chunks(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    """Yield row slices that limit the size of temporary arrays with `cells_per_row` values per row."""
    chunk_size = max(1, CHUNK_CELLS // max(1, cells_per_row))
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    max_exponent = np.log(np.finfo(margin.dtype).max) - 1
    return 1 / (1 + np.exp(np.minimum(-margin, max_exponent)))
