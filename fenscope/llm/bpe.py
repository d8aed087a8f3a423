"""Byte-level BPE encoding and decoding, using a sentencepiece model built from a table of ranks.

sentencepiece merges the adjacent pair whose concatenation scores highest, leftmost first. Mapping each
byte to a character and using the negated rank as the score makes this byte-pair encoding by rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from fenscope.llm import texts as tx
from fenscope.llm.tables import ColumnBatch, with_kernel_columns
from fenscope.llm.tokens import WordEncoder, pack_ids, unpack_ids

# Splits a text into pre-tokens; tokens never cross a pre-token boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to the character U+0100 + b, a range with no special meaning to sentencepiece.
_FIRST_CODE_POINT = 0x100
_BYTE_MAP = {byte: _FIRST_CODE_POINT + byte for byte in range(256)}

# Enum values of sentencepiece's model format.
_UNKNOWN_PIECE = _BPE_MODEL = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_MAP)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _encode_protobuf_field(field_number: int, value: float | bytes) -> bytes:
    """Encode one protobuf field: an integer, a float, or a string or nested message."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a vocabulary as a sentencepiece model. It must contain all 256 single-byte tokens."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    if max(ranks.values()) > 1 << 24:
        raise ValueError("ranks above 2 ** 24 cannot be stored exactly as scores")
    pieces = [
        _encode_protobuf_field(1, b"<unk>") + _encode_protobuf_field(3, _UNKNOWN_PIECE)
    ]
    pieces += [
        _encode_protobuf_field(1, _token_to_piece(token).encode())
        + _encode_protobuf_field(2, -float(ranks[token]))
        for token in ranks
        if token
    ]
    trainer_spec = _encode_protobuf_field(3, _BPE_MODEL)
    # Disable fields 3 to 5, which would add a leading space, collapse spaces and escape them.
    normaliser_spec = (
        _encode_protobuf_field(1, b"identity")
        + _encode_protobuf_field(3, False)
        + _encode_protobuf_field(4, False)
        + _encode_protobuf_field(5, False)
    )
    return (
        b"".join(_encode_protobuf_field(1, piece) for piece in pieces)
        + _encode_protobuf_field(2, trainer_spec)
        + _encode_protobuf_field(3, normaliser_spec)
    )


class BpeCodec:
    """Encoder and decoder for a model from ``serialise_model``, for use inside a task."""

    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        # This engine matches the same Unicode letters and digits as tiktoken; the regex module also matches newer ones.
        self._splitter = Split(Regex(SPLIT_PATTERN), "isolated")
        piece_ids = list(range(1, self._processor.get_piece_size()))
        pieces = self._processor.id_to_piece(piece_ids)
        self._whole = dict(zip(pieces, piece_ids))
        self._ranks = -np.array([0, *self._processor.get_score(piece_ids)]).astype(
            np.int64
        )
        tokens = np.full(self._ranks.max() + 2, b"", object)
        inverse_byte_map = {code_point: byte for byte, code_point in _BYTE_MAP.items()}
        for rank, piece in zip(self._ranks[1:], pieces):
            tokens[rank] = piece.translate(inverse_byte_map).encode("latin-1")
        self._tokens = pa.array(tokens, pa.large_binary())

    def _pre_tokens(self, word: str) -> list[str]:
        if word.removeprefix(" ").isalpha():
            return [word]
        return [pre_token for pre_token, _ in self._splitter.pre_tokenize_str(word)]

    def encode_words(self, words: Sequence[str]) -> Iterator[bytes]:
        """Return the packed token ids of each word. A pre-token that is in the vocabulary is never split."""
        pre_tokens = list(map(self._pre_tokens, words))
        pieces = [
            _token_to_piece(pre_token.encode())
            for pre_token in chain.from_iterable(pre_tokens)
        ]
        piece_ids = self._processor.encode(pieces, num_threads=1)
        piece_ids = [
            [self._whole[piece]] if piece in self._whole else ids
            for piece, ids in zip(pieces, piece_ids)
        ]
        offsets = tx.sizes_to_offsets(list(map(len, piece_ids)))[
            tx.sizes_to_offsets(list(map(len, pre_tokens)))
        ]
        ranks = self._ranks[np.fromiter(chain.from_iterable(piece_ids), np.int64)]
        return iter(tx.as_objects(pack_ids(ranks, offsets)))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of packed token ids to bytes."""
        ids, offsets = unpack_ids(packed_ids)
        data, token_offsets = tx.flatten(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        return tx.to_binary_array(data, token_offsets[offsets])


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenise each ``text`` in full, adding the packed ``token_ids`` and their count, ``n_tokens``.

    No special tokens are added. Null and empty texts have no tokens. Rows are encoded independently,
    without a shuffle, so duplicate rows get identical results and empty input gives empty output. Other
    columns pass through, unless they share a name with a result column.
    """

    def make_kernel():
        encoder = WordEncoder(BpeCodec(model).encode_words)

        def kernel(texts: pa.Array) -> ColumnBatch:
            packed_ids = encoder(texts)
            return {
                "token_ids": packed_ids,
                "n_tokens": np.diff(unpack_ids(packed_ids)[1]),
            }

        return kernel

    return with_kernel_columns(
        docs, make_kernel, "token_ids binary, n_tokens long", "text"
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The column is binary because an arbitrary token sequence may end mid-character. Null ids and
    out-of-vocabulary ids, such as special tokens, decode to empty bytes.
    """

    def make_kernel():
        codec = BpeCodec(model)
        return lambda packed_ids: {"decoded": codec.decode(packed_ids)}

    return with_kernel_columns(encoded, make_kernel, "decoded binary", "token_ids")
