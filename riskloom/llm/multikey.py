"""Multikey quicksort (Bentley and Sedgewick, 1997) for byte strings stored in a single buffer."""

from __future__ import annotations

import numpy as np

from riskloom.llm.ragged import lengths_to_offsets, concat_ranges
from riskloom.llm.texts import sliding_uint64


def multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    width: int,
    group_sizes: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the `width`-byte strings at offsets `starts`. `width` must be at least 8.

    Returns the sort indices and a mask marking the start of each run of equal strings in sorted order. If
    `group_sizes` is given, each consecutive group of strings is sorted independently.

    Each range is three-way partitioned around an 8-byte pivot key. Only the equal partition advances to the next
    8 bytes, so a common prefix is never compared twice. Each step is vectorised across all active ranges.
    """
    windows = sliding_uint64(data, ">")
    rng = np.random.default_rng(0)
    order = np.empty(len(starts), np.int64)
    is_run_start = np.zeros(len(starts), bool)
    indices = np.arange(len(starts))
    sizes = np.array([len(starts)]) if group_sizes is None else group_sizes
    out_offsets, depths = lengths_to_offsets(sizes)[:-1], np.zeros(len(sizes), np.int64)
    while True:
        is_active = (sizes > 1) & (depths < width)
        finished = np.flatnonzero(~is_active & (sizes > 0))
        keep_mask = np.repeat(is_active, sizes)
        is_run_start[out_offsets[finished]] = True
        order[concat_ranges(out_offsets[finished], sizes[finished])] = indices.compress(
            ~keep_mask
        )
        indices = indices.compress(keep_mask)
        out_offsets, sizes, depths = (
            values.compress(is_active) for values in (out_offsets, sizes, depths)
        )
        if not len(indices):
            return order, is_run_start

        range_starts = lengths_to_offsets(sizes)[:-1]
        keys = windows[
            starts[indices] + np.repeat(np.minimum(depths, width - 8), sizes)
        ].astype(np.uint64)
        pivots = np.repeat(
            keys[range_starts + (rng.random(len(sizes)) * sizes).astype(np.int64)],
            sizes,
        )
        partition_masks = (keys < pivots, keys == pivots, keys > pivots)
        less_cts, equal_cts = (
            np.add.reduceat(mask, range_starts, dtype=np.int64)
            for mask in partition_masks[:2]
        )
        indices = np.concatenate([indices.compress(mask) for mask in partition_masks])
        out_offsets = np.concatenate(
            [out_offsets, out_offsets + less_cts, out_offsets + less_cts + equal_cts]
        )
        sizes = np.concatenate([less_cts, equal_cts, sizes - less_cts - equal_cts])
        depths = np.concatenate([depths, depths + 8, depths])
