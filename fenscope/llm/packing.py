"""Pack documents into training sequences, splitting only those that exceed the maximum sequence length."""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fenscope.llm import bins
from fenscope.llm import texts as tx
from fenscope.llm.tables import ColumnBatch, map_batches, save
from fenscope.llm.tokens import WordEncoder, pack_ids, unpack_ids
from fenscope.operators.frames import project, summarise

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
# This byte never occurs in valid UTF-8, so no BPE merge can span it.
_SEPARATOR_BYTE = 0xFF

_WORDS_PER_CALL = 64
_SLICE_BYTES = 4 << 20
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "piece_id long, length long, sequence_id long, offset long, emptiest boolean"
)


def _read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition, validating that per-word and whole-text encoding give the same ids."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    added_tokens_supported = all(
        re.fullmatch(r"[<\[][\w|/]+[>\]]", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config.get("added_tokens", [])
    )
    if (
        not (is_byte_level and added_tokens_supported)
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition


def _build_word_encoder(definition: str, special_tokens: bool) -> WordEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = not special_tokens
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    bpe_tokenizer = Tokenizer(tokenizer.model)
    separator_id = vocabulary[_BYTE_LEVEL_ALPHABET[_SEPARATOR_BYTE]]

    def encode_general(words: np.ndarray) -> list[int]:
        return tokenizer.encode_batch_fast(
            [[word.decode() for word in words]], True, add_special_tokens=False
        )[0].ids

    def encode_alphabetic(words: np.ndarray) -> list[int]:
        """Encode alphabetic words, skipping the expensive pre-tokenizer since each is already a single pre-token."""
        byte_level_text, _ = codecs.charmap_decode(
            bytes([_SEPARATOR_BYTE]).join(words), "strict", _BYTE_LEVEL_ALPHABET
        )
        return bpe_tokenizer.encode_batch_fast(
            [byte_level_text], add_special_tokens=False
        )[0].ids

    def encode_words(words: Sequence[str]) -> np.ndarray:
        word_bytes = np.fromiter(map(str.encode, words), object)
        packed_ids = np.empty(len(words), object)
        is_alphabetic = np.fromiter(
            (word.removeprefix(" ").isalpha() for word in words), bool
        )
        for mask, encode in (
            (is_alphabetic, encode_alphabetic),
            (~is_alphabetic, encode_general),
        ):
            if len(selected := word_bytes[mask]):
                word_batches = (
                    selected[start : start + _WORDS_PER_CALL]
                    for start in range(0, len(selected), _WORDS_PER_CALL)
                )
                ids = np.fromiter(
                    chain.from_iterable(map(encode, word_batches)), np.int64
                )
                ids = ids[ids != separator_id]
                offsets = np.searchsorted(
                    tx.sizes_to_offsets(token_lengths[ids]),
                    tx.sizes_to_offsets(list(map(len, selected))),
                )
                packed_ids[mask] = tx.as_objects(pack_ids(ids, offsets))
        return packed_ids

    return WordEncoder(encode_words)


def _cut(
    batches: Iterator[pa.RecordBatch],
    definition: str,
    capacity: int,
    end_id: int,
    special_tokens: bool,
) -> Iterator[ColumnBatch]:
    encoder = _build_word_encoder(definition, special_tokens)
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in tx.slices_by_size(tx.byte_lengths(batch["text"]), _SLICE_BYTES)
    )
    for docs in sub_batches:
        ids, offsets = unpack_ids(encoder(docs["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = tx.parent_indices(tx.sizes_to_offsets(piece_counts))
        piece_indices = tx.ranges(np.zeros_like(piece_counts), piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": ends - lengths,
            "length": lengths,
            "token_ids": pack_ids(ids, tx.sizes_to_offsets(lengths)),
        }


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    special_tokens: bool = False,
) -> DataFrame:
    """Tokenise each full ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and packed ``token_ids``. Only a document's first piece can be shorter than ``capacity``. Null
    or empty text produces just ``end_id``. Special token strings are encoded as ordinary text unless
    ``special_tokens`` is true. Each row is a separate document, even with a null or duplicate ``doc_id``.
    Empty input gives empty output. Other columns are ignored.
    """
    texts = project(docs, doc_id="bigint(doc_id)", text="text")
    definition = _read_tokenizer(tokenizer_path)
    return map_batches(
        texts, _cut, _PIECE_SCHEMA, definition, capacity, end_id, special_tokens
    )


def _place(
    batches: Iterator[pa.RecordBatch], capacity: int, first_shard: int
) -> Iterator[ColumnBatch]:
    if not (buffered_batches := list(batches)):
        return
    shard = pa.Table.from_batches(buffered_batches).sort_by("piece_id")
    lengths = shard["length"].to_numpy()
    if lengths.max() > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} tokens does not fit in {capacity}"
        )
    sequence_ids = bins.pack(lengths, capacity)
    order = np.argsort(sequence_ids, kind="stable")
    offsets = np.zeros_like(lengths)
    prefix_sums = tx.sizes_to_offsets(lengths[order])
    offsets[order] = (
        prefix_sums[:-1]
        - prefix_sums[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    yield {
        "piece_id": shard["piece_id"],
        "length": lengths,
        "sequence_id": sequence_ids
        + 2**32 * (first_shard + TaskContext.get().partitionId()),
        "offset": offsets,
        "emptiest": sequence_ids == np.bincount(sequence_ids, lengths).argmin(),
    }


def _compute_placements(
    piece_lengths: DataFrame, capacity: int, shard_rows: int, first_shard: int = 0
) -> DataFrame:
    """Bin-pack each shard, then repack the pieces from every shard's least-filled sequence in a second pass."""
    num_shards = piece_lengths.count() // shard_rows + 1
    repartitioned = piece_lengths.select("piece_id", "length").repartition(num_shards)
    placements = save(
        map_batches(repartitioned, _place, _PLACEMENT_SCHEMA, capacity, first_shard)
    )
    if num_shards == 1 or first_shard:
        return placements
    return placements.filter("NOT emptiest").union(
        _compute_placements(
            placements.filter("emptiest"), capacity, shard_rows, num_shards
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_rows: int = 25_000
) -> DataFrame:
    """Bin-pack pieces by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset`` in that sequence.

    Pieces are repartitioned round-robin into shards of about ``shard_rows`` rows, so shards have a similar length
    distribution regardless of input order or skew. Packing concentrates each shard's free space in a few sequences,
    and the least-filled sequences from all shards are then repacked together. A null length is treated as 0, and a
    length above ``capacity`` raises an error. Empty input gives empty output. Other columns are preserved unless
    they share a name with an output column.
    """
    columns = {
        "piece_id": "monotonically_increasing_id()",
        "length": "bigint(coalesce(length, 0))",
    }
    keyed_pieces = save(
        project(pieces.drop("sequence_id", "offset"), **columns, piece="struct(*)")
    )
    placements = _compute_placements(keyed_pieces, capacity, shard_rows).select(
        "piece_id", "sequence_id", "offset"
    )
    return keyed_pieces.join(placements, "piece_id").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``token_ids``, ``doc_ids`` and piece ``offsets``."""
    grouped = summarise(
        packed_pieces,
        ["sequence_id"],
        parts="sort_array(collect_list(struct(offset, doc_id, token_ids)))",
    )
    return project(
        grouped,
        "sequence_id",
        token_ids="aggregate(parts.token_ids, X'', (whole, part) -> concat(whole, part))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )
