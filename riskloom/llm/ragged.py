"""NumPy helpers for ragged arrays: many short lists stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or zero if it is empty. For boolean input, count the true values."""
    if values.dtype == bool:
        return np.diff(
            np.searchsorted(np.flatnonzero(values), lengths_to_offsets(lengths))
        )
    sums = np.zeros(len(lengths), values.dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty]
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element, or matrix row, of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    changed = values[1:] != values[:-1]
    is_run_start[1:] = changed if values.ndim == 1 else changed.any(axis=1)
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    """Return the length of each run, given a mask of run starts."""
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def row_keys(*columns: np.ndarray) -> np.ndarray:
    """Encode each row of non-negative integers as one integer key, preserving equality and lexicographic order."""
    keys = columns[0].astype(np.int64)
    for values in columns[1:]:
        radix = int(values.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >> 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + values
    return keys


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over `(key, indices)` for each distinct key in ascending order. Keys must be non-negative."""
    # Downcast the keys, since NumPy uses radix sort for narrow integer types.
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices that total at most `max_weight` or hold a single element. Always yields at least one."""
    offsets, start = lengths_to_offsets(weights), 0
    while True:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        if stop >= len(weights):
            return
        start = stop


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_blobs(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Convert a ragged array to an Arrow binary array. Spark transfers raw bytes far more cheaply than arrays."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
