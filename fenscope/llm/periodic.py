"""Detect and collapse periodic repetition in text, such as looping generator output or repeated scraped lists.

A *run* (maximal repetition) is a word span with minimal period ``period`` that cannot be extended in
either direction. Runs are derived from a dictionary of basic factors (Karp, Miller and Rosenberg 1972),
which assigns IDs to the spans of 1, 2, 4, ... words so that equal spans share an ID.

The occurrences of a factor within a window of twice its length form an arithmetic progression, whose
step is the minimal period of the words they cover. The distance to a factor's next occurrence is therefore
a candidate period. In a run of at least three periods, all factors of the first length that reaches the
period yield that candidate, so merging adjacent candidates recovers the full run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fenscope.llm import texts as tx
from fenscope.llm.tables import ColumnBatch, with_kernel_columns

_COLLAPSE_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class _RepeatedFactors(NamedTuple):
    """Factors of ``size`` words that occur more than once in their text.

    ``starts`` is sorted ascending. ``steps`` holds the distance to each factor's next occurrence, or 0 for the last.
    """

    size: int
    starts: np.ndarray
    steps: np.ndarray


def _iter_basic_factors(
    doc_indices: np.ndarray, codes: np.ndarray
) -> Iterator[_RepeatedFactors]:
    """Yield each level of the factor dictionary, given every word's document index and code.

    Unique factors are pruned because they cannot be part of a longer repeated factor, so
    iteration ends after a few levels on non-repetitive text.
    """
    size = 1
    starts = np.arange(len(codes))
    factor_ids = tx.factorize_rows(doc_indices, codes)
    while len(starts):
        sorted_ids, order = np.divmod(
            np.sort(factor_ids * len(factor_ids) + np.arange(len(factor_ids))),
            len(factor_ids),
        )
        repeat_indices = np.flatnonzero(sorted_ids[1:] == sorted_ids[:-1])
        steps = np.zeros(len(starts), np.int64)
        steps[order[repeat_indices]] = (
            starts[order[repeat_indices + 1]] - starts[order[repeat_indices]]
        )
        is_repeated = np.bincount(factor_ids)[factor_ids] > 1
        starts = starts[is_repeated]
        factor_ids = factor_ids[is_repeated]
        yield _RepeatedFactors(size, starts, steps[is_repeated])

        right_half = np.searchsorted(starts, starts + size).clip(max=len(starts) - 1)
        can_extend = (starts[right_half] == starts + size) & (
            doc_indices[starts[right_half]] == doc_indices[starts]
        )
        size = 2 * size
        starts = starts[can_extend]
        factor_ids = tx.factorize_rows(
            factor_ids[can_extend], factor_ids[right_half[can_extend]]
        )


def _extend_to_runs(factors: _RepeatedFactors) -> np.ndarray:
    """Return the candidate runs for one dictionary level as (start, period, length) rows."""
    is_candidate = (factors.steps > 0) & (factors.steps <= factors.size)
    starts = factors.starts[is_candidate]
    steps = factors.steps[is_candidate]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) != 1) | (np.diff(steps) != 0)
    first = starts[is_boundary[:-1]]
    last = starts[is_boundary[1:]]
    period = steps[is_boundary[:-1]]
    return np.column_stack([first, period, last + period + factors.size - first])


def _find_runs(
    doc_indices: np.ndarray, codes: np.ndarray, min_words: int, min_periods: int
) -> np.ndarray:
    """Return starts, periods and lengths of qualifying runs, deduplicated across levels and sorted by start and period."""
    runs_by_level = [np.empty((0, 3), np.int64)]
    for runs in map(_extend_to_runs, _iter_basic_factors(doc_indices, codes)):
        runs_by_level.append(
            runs[runs[:, 2] >= np.maximum(min_words, min_periods * runs[:, 1])]
        )
    return np.unique(np.concatenate(runs_by_level), axis=0).T


def _range_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions inside any of the ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:-1]
        > 0
    )


def _disjoint_range_mask(
    size: int, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Like ``_range_mask`` for sorted, non-overlapping ranges, using only one byte per position."""
    lengths = np.diff(np.column_stack([starts, stops]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _collapse_batch(
    texts: pa.Array, min_words: int, min_periods: int, single_spaced: bool
) -> ColumnBatch:
    data, bounds = tx.flatten(texts)
    starts, stops = tx.word_spans(data, bounds)
    word_bounds = np.searchsorted(starts, bounds)
    doc_indices = tx.parent_indices(word_bounds)
    run_starts, periods, lengths = _find_runs(
        doc_indices,
        tx.dictionary_encode_words(data, starts, stops)[1],
        min_words,
        min_periods,
    )
    is_dropped = _range_mask(len(starts), run_starts + periods, run_starts + lengths)

    if single_spaced:
        has_separator = np.diff(doc_indices, prepend=-1) == 0
        keep_mask = _disjoint_range_mask(
            len(data), (starts - has_separator)[~is_dropped], stops[~is_dropped]
        )
        data = np.where(tx.is_space(data), np.uint8(0x20), data)
    else:
        dropped_indices = np.flatnonzero(is_dropped)
        keep_mask = ~_disjoint_range_mask(
            len(data), stops[dropped_indices - 1], stops[dropped_indices]
        )
    relative_starts = run_starts - word_bounds[doc_indices[run_starts]]
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], ["start", "length", "period"]
    )
    return {
        "n_words": np.diff(word_bounds),
        "n_dropped": tx.sums(is_dropped, word_bounds),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(run_starts, word_bounds).astype(np.int32), runs
        ),
        "collapsed": tx.to_binary_array(
            data[keep_mask], tx.sizes_to_offsets(tx.sums(keep_mask, bounds))
        ).view(pa.large_string()),
    }


def collapse_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_periods: int = 3,
    single_spaced: bool = False,
) -> DataFrame:
    """Collapse runs of at least ``min_words`` words and ``min_periods`` periods in ``text``, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Adds ``n_words``, ``runs``
    (``start``, ``length`` and ``period``, sorted by start and then period), ``n_dropped`` and ``collapsed``:
    the text with the words after each run's first period dropped. The whitespace preceding a dropped word
    is also removed. With ``single_spaced``, the remaining words are joined by a single space.

    Null or empty text has no runs and collapses to an empty string. A text of n words takes O(n) memory
    and O(n log^2 n) time, regardless of its periods. Rows are processed independently, so duplicate rows get
    identical results and empty input returns no rows. Other columns are preserved unless they share a name
    with an output column.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be 3 or more")

    def collapse(texts: pa.Array) -> ColumnBatch:
        return _collapse_batch(texts, min_words, min_periods, single_spaced)

    return with_kernel_columns(docs, lambda: collapse, _COLLAPSE_SCHEMA, "text")
