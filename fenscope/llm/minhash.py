"""b-bit MinHash sketches of word shingles, with exact Jaccard verification of candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fenscope.llm import texts as tx
from fenscope.llm.tables import ColumnBatch

NUM_HASHES = 256
PARITY_BITS = 2048
SKETCH_SCHEMA = "n_shingles long, signature array<long>, bands array<long>"


def symmetric_difference_lower_bound(left: str, right: str) -> Column:
    """Return a lower bound on the symmetric difference size of two shingle sets, given their parity columns."""
    return F.expr(
        " + ".join(
            f"bit_count({left}[{word}] ^ {right}[{word}])"
            for word in range(PARITY_BITS // 64)
        )
    )


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme that matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``shingle_words`` consecutive words, after ASCII lowercasing and splitting on ASCII whitespace;
    a shorter text forms a single shingle. Signatures store ``bits`` bits of each MinHash value. The LSH banding
    and the estimate cutoff are each chosen to have a false negative rate of at most ``miss`` for pairs exactly
    at the threshold. The rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 2
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or not 10 <= self.percent <= 100
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, percent from 10 to 100 and shingle_words positive"
            )

    def banding(self) -> tuple[int, int]:
        """Return ``(num_bands, rows_per_band)``, using the most rows and then the fewest bands that meet ``miss``."""
        return next(
            (num_bands, rows_per_band)
            for rows_per_band in range(NUM_HASHES, 0, -1)
            for num_bands in range(1, NUM_HASHES // rows_per_band + 1)
            if (1 - (self.percent / 100) ** rows_per_band) ** num_bands <= self.miss
        )

    def _corrected(self, num_matches):
        """Estimate Jaccard similarity from the number of matching MinHash values, correcting for b-bit collisions."""
        collision_prob = 0.5**self.bits
        return (num_matches / NUM_HASHES - collision_prob) / (1 - collision_prob)

    def cutoff(self) -> float:
        """Return the minimum similarity estimate for a pair to be verified, derived from the binomial tail."""
        match_prob = 1 - (1 - self.percent / 100) * (1 - 0.5**self.bits)
        pmf = (
            math.comb(NUM_HASHES, n)
            * match_prob**n
            * (1 - match_prob) ** (NUM_HASHES - n)
            for n in range(NUM_HASHES + 1)
        )
        return self._corrected(
            sum(tail_prob <= self.miss for tail_prob in accumulate(pmf)) - 0.5
        )

    def estimate(self, left: str, right: str) -> Column:
        """Estimate the Jaccard similarity of two signature columns by counting mismatched b-bit fields."""
        low_bit_mask = np.uint64(sum(1 << bit for bit in range(0, 64, self.bits))).view(
            np.int64
        )
        mismatch_exprs = []
        for word in range(NUM_HASHES * self.bits // 64):
            shifted_xors = (
                f"shiftrightunsigned({left}[{word}] ^ {right}[{word}], {bit})"
                for bit in range(self.bits)
            )
            mismatch_exprs.append(
                f"bit_count(({' | '.join(shifted_xors)}) & {low_bit_mask}L)"
            )
        return self._corrected(NUM_HASHES - F.expr(" + ".join(mismatch_exprs)))

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets into that array."""
        data, offsets = tx.flatten(texts)
        words = tx.split_words(np.frombuffer(data.tobytes().lower(), np.uint8), offsets)
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = tx.ranges(words.bounds[:-1], shingle_counts)
        text_indices = tx.parent_indices(tx.sizes_to_offsets(shingle_counts))
        ends = words.bounds[1:][text_indices]
        pad_code = len(words.vocabulary)
        positions = (starts + offset for offset in range(self.shingle_words))
        columns = [
            np.where(pos < ends, words.codes.take(pos, mode="clip"), pad_code)
            for pos in positions
        ]
        is_first = tx.is_first_occurrence(tx.factorize_rows(text_indices, *columns))
        word_hashes = tx.hash_values([*words.vocabulary, b""])
        hashes = np.uint64(0)
        for column in columns:
            hashes = tx.mix64(hashes + word_hashes[column[is_first]])
        return hashes, np.searchsorted(text_indices[is_first], np.arange(len(offsets)))

    def sketch(self, texts: pa.Array) -> ColumnBatch:
        """Compute the ``SKETCH_SCHEMA`` columns for each text: shingle count, packed signature and LSH band keys."""
        hashes, offsets = self._shingles(texts)
        hashes = hashes.astype(np.uint32)
        seeds = tx.mix64(np.arange(1, NUM_HASHES + 1, dtype=np.uint64))
        has_shingles = np.diff(offsets) > 0
        min_hashes = np.zeros((len(texts), NUM_HASHES), np.uint64)
        permuted = np.empty_like(hashes)
        for hash_index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(hashes, multiplier, out=permuted)
            min_hashes[has_shingles, hash_index] = np.minimum.reduceat(
                permuted, offsets[:-1][has_shingles]
            )
        # Rehash so that low-bit collisions between unequal MinHash values are independent.
        min_hashes = tx.mix64(min_hashes + seeds)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        signature = (
            (min_hashes & (1 << self.bits) - 1).reshape(len(texts), -1, len(shifts))
            << shifts
        ).sum(axis=2)
        num_bands, rows_per_band = self.banding()
        band_keys = (
            min_hashes[:, : num_bands * rows_per_band]
            .reshape(len(texts), num_bands, rows_per_band)
            .sum(axis=2)
        )
        return {
            "n_shingles": np.diff(offsets),
            "signature": list(signature.view(np.int64)),
            "bands": list(band_keys.view(np.int64)),
        }

    def parity(self, texts: pa.Array) -> ColumnBatch:
        """Compute a ``parity`` bitmap for each text, in which each distinct shingle toggles one bit."""
        hashes, offsets = self._shingles(texts)
        bitmaps = np.zeros((len(texts), PARITY_BITS // 64), np.uint64)
        bit_indices = hashes % PARITY_BITS
        np.bitwise_xor.at(
            bitmaps,
            (tx.parent_indices(offsets), bit_indices // 64),
            np.uint64(1) << bit_indices % 64,
        )
        return {"parity": list(bitmaps.view(np.int64))}

    def shingle_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Explode ``(node, text)`` rows into one ``(node, shingle)`` row per distinct shingle hash."""
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in tx.iter_text_slices(batch["text"])
        ):
            hashes, offsets = self._shingles(rows["text"])
            yield {
                "node": rows["node"].take(tx.parent_indices(offsets)),
                "shingle": hashes.view(np.int64),
            }

    def _shingle_set(self, text: bytes) -> set[bytes]:
        """Return the exact shingle set of a text containing at least one word."""
        words = text.lower().split()
        windows = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(self.shingle_words, len(words)))
            )
        )
        return set(map(b" ".join, windows))

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Filter to pairs whose ``text_a`` and ``text_b`` meet the threshold by exact Jaccard similarity.

        Rows with the same ``text_b`` should be adjacent so that its cached shingle set is reused.
        """
        cached_shingle_set = lru_cache(1)(self._shingle_set)

        def is_match(text_a: bytes, text_b: bytes) -> bool:
            set_b = cached_shingle_set(text_b)
            set_a = self._shingle_set(text_a)
            return (100 + self.percent) * sum(
                map(set_b.__contains__, set_a)
            ) >= self.percent * (len(set_a) + len(set_b))

        for batch in batches:
            texts = (tx.as_objects(batch[name]) for name in ("text_a", "text_b"))
            yield batch.select(["a", "b"]).filter(
                pa.array(map(is_match, *texts), pa.bool_())
            )
