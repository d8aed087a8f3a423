"""Multikey quicksort of byte strings, vectorised in numpy across all partitions at each recursion level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from fenscope.llm import texts as tx


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of ``keys`` lexicographically.

    Each partition is split three ways around a pivot in one column. Only rows equal to the pivot advance
    to the next column, so a long common prefix is read once rather than once per comparison.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    columns = np.array([0])
    while (unsorted := (sizes > 1) & (columns < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        columns = columns[unsorted]
        positions = tx.ranges(starts, sizes)
        partition_ids = tx.parent_indices(tx.sizes_to_offsets(sizes))
        values = keys[order[positions], columns[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], columns][partition_ids]
        bucket_ids = 3 * partition_ids + (values >= pivots) + (values > pivots)
        order[positions] = order[positions[np.argsort(bucket_ids, kind="stable")]]
        sizes = np.bincount(bucket_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + sizes.cumsum(axis=1) - sizes).ravel()
        sizes = sizes.ravel()
        columns = (columns[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort indices and the LCP array of ``strings``, zero-padded to ``width``.

    LCP entry ``i`` is the length of the longest common prefix of sorted strings ``i`` and ``i + 1``.
    """
    padded = (
        tx.as_objects(strings)
        .astype(f"S{width // 8 * 8 + 8}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    order = multikey_quicksort(padded.view(">u8"))
    padded = padded[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, width] = True
    return order, mismatches.argmax(axis=1)
