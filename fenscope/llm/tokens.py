"""Fast byte-level tokenization that encodes each distinct word only once.

Token ids are packed into a binary column as little-endian unsigned 32-bit integers, which is
the format that training data loaders read.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa

from fenscope.llm import texts as tx

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 96 << 20
_ENTRY_BYTES = 130


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of token ids and the row offsets into it."""
    data, offsets = tx.flatten(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token ids into a binary column. This is the inverse of ``unpack_ids``."""
    return tx.to_binary_array(
        ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which texts can safely be split into words.

    Splits fall where whitespace follows non-whitespace, and where a period or comma follows a lowercase
    letter. The standard byte-level pre-tokenizer regex never matches or looks across these boundaries, so
    the pieces can be encoded independently. No split follows a character that shares its UTF-8 lead byte
    with a Unicode space.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = tx.is_space(data)
    positions = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    second_last = data.take(positions - 2, mode="clip")
    third_last = data.take(positions - 3, mode="clip")
    is_boundary[positions] = (second_last != 0xC2) & (
        (third_last < 0xE1) | (third_last > 0xE3)
    )
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[positions] = (data[positions - 1] >= ord("a")) & (
        data[positions - 1] <= ord("z")
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """A text encoder with a per-word cache. ``encode_words`` supplies the packed token ids for cache misses."""

    def __init__(
        self, encode_words: Callable[[Sequence[str]], Iterable[bytes]]
    ) -> None:
        self._encode_words = encode_words
        self._known = {}
        self._held = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._held > _CACHE_BYTES:
            self._known, self._held = {}, 0
        data, text_offsets = tx.flatten(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = tx.to_binary_array(data, word_offsets).dictionary_encode()
        vocabulary = tx.as_objects(words.dictionary)
        packed = np.fromiter(map(self._known.get, vocabulary), object, len(vocabulary))
        if len(misses := np.flatnonzero(~packed.astype(bool))):
            uncached_words = [
                word.decode(errors="replace") for word in vocabulary[misses]
            ]
            packed[misses] = np.fromiter(
                self._encode_words(uncached_words), object, len(misses)
            )
            self._known.update(zip(vocabulary[misses], packed[misses]))
            self._held += (
                _ENTRY_BYTES * len(misses)
                + sum(map(len, uncached_words))
                + sum(map(len, packed[misses]))
            )
        id_bytes, id_offsets = tx.flatten(
            pa.array(packed, pa.large_binary()).take(words.indices)
        )
        return tx.to_binary_array(
            id_bytes, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )
