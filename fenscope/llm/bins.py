"""Bin packing within one task: best fit decreasing, improved by swaps between underfull bins."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

from fenscope.llm import texts as tx

_MAX_STALLED_ROUNDS = 60


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, assigning items largest first to the fullest bin that has room."""
    bins = np.zeros(len(sizes), np.int64)
    open_bins = []
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        index = bisect_left(open_bins, (size, 0))
        if index == len(open_bins):
            open_bins.append((capacity, n_bins))
            n_bins += 1
        free_space, bin_id = open_bins.pop(index)
        bins[item] = bin_id
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def _build_swap_candidates(
    bins: np.ndarray, is_underfull: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the swap candidates of underfull bins as rows of a bin and two items, where -1 means no item.

    A bin's candidates are the empty set, each single item, and each item paired with another, resampled on every call.
    """
    items = rng.permutation(np.flatnonzero(is_underfull[bins]))
    items = items[np.argsort(bins[items], kind="stable")]
    bin_ids = np.flatnonzero(is_underfull)
    same_bin = bins[items[1:]] == bins[items[:-1]]
    candidate_groups = [(bin_ids, -1, -1), (bins[items], items, -1)]
    candidate_groups.append(
        (bins[items[1:]][same_bin], items[1:][same_bin], items[:-1][same_bin])
    )
    return np.concatenate(
        [np.column_stack(np.broadcast_arrays(*group)) for group in candidate_groups]
    )


def run_swap_round(
    sizes: np.ndarray, bins: np.ndarray, capacity: int, rng: np.random.Generator
) -> bool:
    """Apply swaps in place that each increase the sum of squared bin loads; return whether any was made.

    Swapping sets of up to two items covers moves as well as one-for-one and two-for-one swaps. The gain is
    twice the difference in the candidates' sizes times the difference in the two bins' remaining loads.
    """
    loads = np.bincount(bins, sizes).astype(np.int64)
    candidates = _build_swap_candidates(bins, (loads > 0) & (loads < capacity), rng)
    weights = np.append(sizes, 0)[candidates[:, 1:]].sum(axis=1)
    order = np.argsort(weights, kind="stable")
    candidates, weights = candidates[order], weights[order]
    source_bins = candidates[:, 0]
    remaining_loads = loads[source_bins] - weights
    # Pair each candidate with a random larger candidate that would fit in its place.
    lower, upper = (
        np.searchsorted(weights, bound, "right")
        for bound in (weights, capacity - remaining_loads)
    )
    small = np.flatnonzero(upper > lower)
    large = rng.integers(lower[small], upper[small])
    gains = (weights[large] - weights[small]) * (
        remaining_loads[small] - remaining_loads[large]
    )
    improving = np.flatnonzero((gains > 0) & (source_bins[small] != source_bins[large]))
    swaps = np.column_stack([small, large])[
        improving[np.argsort(-gains[improving], kind="stable")]
    ]
    # Apply a swap only if it is the best one for both of its bins.
    is_best = (
        tx.is_first_occurrence(tx.factorize_rows(source_bins[swaps].ravel()))
        .reshape(-1, 2)
        .all(axis=1)
    )
    items = candidates[swaps[is_best].ravel(), 1:]
    target_bins = source_bins[swaps[is_best, ::-1].ravel(), None]
    bins[items[items >= 0]] = np.broadcast_to(target_bins, items.shape)[items >= 0]
    return bool(is_best.any())


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin, using as few bins as the local search can find.

    Increasing the squared loads concentrates the free space in fewer bins, until some are empty. The
    search ends when at most one underfull bin is left, or when the number of underfull bins stops falling.
    """
    bins = best_fit_decreasing(sizes, capacity)
    rng = np.random.default_rng(0)
    n_underfull, stalled_rounds = len(sizes), 0
    while n_underfull > 1 and stalled_rounds < _MAX_STALLED_ROUNDS:
        run_swap_round(sizes, bins, capacity, rng)
        prev_underfull = n_underfull
        n_underfull = np.count_nonzero(np.bincount(bins, sizes) % capacity)
        stalled_rounds = 0 if n_underfull < prev_underfull else stalled_rounds + 1
    return np.unique(bins, return_inverse=True)[1]
