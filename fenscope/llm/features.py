"""Hashed n-gram features of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from fenscope.llm.texts import sizes_to_offsets, hash_values, sums

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Characters and features are processed in chunks of this size, even within one word.
_CHUNK_SIZE = 1 << 16


def to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map 64-bit hashes to ``2 ** bits`` buckets."""
    return (hashes >> (64 - bits)).astype(np.int32)


class SparseVector(NamedTuple):
    """A sparse vector with ``values`` at the indices ``buckets`` and zeros elsewhere."""

    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def total(cls, vectors: Iterable[tuple[np.ndarray, np.ndarray]]) -> SparseVector:
        """Sum ``(buckets, values)`` pairs into one vector with unique buckets."""
        buckets, values = map(
            np.concatenate, zip((np.empty(0, np.int32), np.empty(0)), *vectors)
        )
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        return cls(
            unique_buckets,
            np.bincount(inverse, values, len(unique_buckets)).astype(np.float32),
        )


def _iter_chunks(offsets: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield each chunk's element slice, the slice of rows that overlap it, and their chunk-relative offsets."""
    for start in range(0, offsets[-1], _CHUNK_SIZE):
        stop = min(start + _CHUNK_SIZE, offsets[-1])
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        yield slice(start, stop), slice(first, last), offsets[first : last + 1].clip(
            start, stop
        ) - start


class SubwordFeatures(NamedTuple):
    """The feature buckets of each word in a vocabulary, precomputed so that a word is hashed once per batch."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str], max_ngram: int, bits: int) -> SubwordFeatures:
        """Hash each whole word, plus the character n-grams of length 2 to ``max_ngram`` of the space-padded word.

        An empty word has no features.
        """
        padded_text = f" {'  '.join(filter(None, words))} " + " " * max_ngram
        lengths = np.fromiter(map(len, words), np.int64)
        padded_lengths = lengths + 2 * (lengths > 0)
        word_hashes = hash_values(map(str.encode, words))
        offsets = sizes_to_offsets(padded_lengths)
        feature_counts = (padded_lengths > 0) + sum(
            np.maximum(padded_lengths - shift, 0) for shift in range(1, max_ngram)
        )
        buckets = np.empty(feature_counts.sum(), np.int32)
        n_written = 0
        for char_slice, word_slice, chunk_offsets in _iter_chunks(offsets):
            word_ids = np.repeat(
                np.arange(word_slice.start, word_slice.stop), np.diff(chunk_offsets)
            )
            positions = np.arange(char_slice.start, char_slice.stop)
            code_points = np.frombuffer(
                padded_text[char_slice.start : char_slice.stop + max_ngram].encode(
                    "utf-32-le"
                ),
                np.uint32,
            )
            chunk_buckets = np.empty((len(positions), max_ngram), np.int32)
            is_valid = np.empty((len(positions), max_ngram), bool)
            chunk_buckets[:, 0], is_valid[:, 0] = (
                to_buckets(word_hashes[word_ids], bits),
                positions == offsets[word_ids],
            )
            rolling_hash = code_points[: len(positions)] * _HASH_MULTIPLIER
            remaining_chars = offsets[word_ids + 1] - positions
            for shift in range(1, max_ngram):
                rolling_hash = (
                    rolling_hash + code_points[shift : shift + len(positions)]
                ) * _HASH_MULTIPLIER
                chunk_buckets[:, shift], is_valid[:, shift] = (
                    to_buckets(rolling_hash, bits),
                    remaining_chars > shift,
                )
            valid_buckets = chunk_buckets[is_valid]
            buckets[n_written : n_written + len(valid_buckets)], n_written = (
                valid_buckets,
                n_written + len(valid_buckets),
            )
        return cls(buckets, sizes_to_offsets(feature_counts))

    def totals(
        self, weights: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """For each text, sum the bucket ``weights`` over all features of its ``word_ids``."""
        word_totals = np.zeros(len(self.bounds) - 1)
        for feature_slice, word_slice, chunk_offsets in _iter_chunks(self.bounds):
            word_totals[word_slice] += sums(
                weights.take(self.buckets[feature_slice]).astype(float), chunk_offsets
            )
        return sums(word_totals[word_ids], offsets)

    def counted(self, word_counts: np.ndarray) -> SparseVector:
        """Return the bucket counts of a text with the given ``word_counts``."""
        bucket_counts = SparseVector.total([])
        for feature_slice, word_slice, chunk_offsets in _iter_chunks(self.bounds):
            bucket_counts = SparseVector.total(
                [
                    bucket_counts,
                    (
                        self.buckets[feature_slice],
                        np.repeat(word_counts[word_slice], np.diff(chunk_offsets)),
                    ),
                ]
            )
        return bucket_counts
