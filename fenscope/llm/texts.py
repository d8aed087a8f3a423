"""Executor-side helpers for processing text batches as flat numpy arrays. Null text is treated as empty.

Variable-length values are stored contiguously in one array; value ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, which caps the row count in a slice of very short texts.
_ROW_BYTES = 128


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert value sizes to offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the value that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sums(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the elements of each segment delimited by ``offsets``."""
    totals = np.zeros(
        len(offsets) - 1, elements.dtype if elements.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(
        elements, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, small enough that callers can allocate several numbers per input byte."""
    return slices_by_size(byte_lengths(texts) + _ROW_BYTES, SLICE_BYTES)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from concatenated bytes and their offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert Arrow binary values to a numpy array of Python objects."""
    return values.to_numpy(zero_copy_only=False)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each value that is deterministic across tasks."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign each distinct row of the integer-coded ``columns`` a 0-based code, in order of first appearance."""

    def factorize(keys: np.ndarray) -> np.ndarray:
        return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)

    keys = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base >= 1 << 63:
            keys = factorize(keys)
        keys = keys * base + column
    return factorize(keys)


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code produced by ``factorize_rows``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``codes`` index ``vocabulary``, and ``bounds`` holds each text's offsets in ``codes``."""

    vocabulary: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each word. Words end at ASCII whitespace and at text boundaries."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def dictionary_encode_words(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the words found by ``word_spans``, returning the vocabulary and each span's code."""
    words = to_binary_array(
        data[~is_space(data)], sizes_to_offsets(stops - starts)
    ).dictionary_encode()
    return words.dictionary, words.indices.to_numpy().astype(np.int64)


def split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    starts, stops = word_spans(data, offsets)
    vocabulary, codes = dictionary_encode_words(data, starts, stops)
    return TokenizedTexts(
        as_objects(vocabulary), codes, np.searchsorted(starts, offsets)
    )
