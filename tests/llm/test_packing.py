"""Tests for document chunking and sequence packing."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fenscope.llm import bins
from fenscope.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from fenscope.llm.queries import PACKING_TOKENIZER
from fenscope.llm.tokens import ID_TYPE, tokenizer_file
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    with_extra_columns,
)

TOKENIZER = tokenizer_file(PACKING_TOKENIZER)


@pytest.mark.parametrize("special_tokens", [False, True])
def test_sequences_preserve_all_document_tokens(spark, special_tokens):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (63, 64, 127)),
        make_prose(0, 160_000),
        *(make_prose(n, n) for n in range(40)),
    ]
    texts.append("a  <|endoftext|>  b<|endoftext|>'s.<|endoftext")
    reference_tokenizer = Tokenizer.from_file(TOKENIZER)
    reference_tokenizer.encode_special_tokens = not special_tokens
    pieces_df = chunk_documents(
        make_documents_df(spark, texts), TOKENIZER, 64, special_tokens=special_tokens
    )
    packed_df = pack_pieces(pieces_df, 64, shard_rows=3000)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "token_ids")
    )
    reconstructed = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed_df.drop("token_ids")
    ):
        assert (
            start == len(reconstructed[doc_id])
            and piece == -(-start // 64)
            and (length == 64 or piece == 0)
        )
        reconstructed[doc_id] += np.frombuffer(sequences[sequence_id], ID_TYPE)[
            offset : offset + length
        ].tolist()
    assert reconstructed == [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == 4 * 64
    assert sum(map(len, sequences.values())) == 4 * sum(map(len, reconstructed))


def test_duplicate_rows_are_distributed_across_shards_and_all_packed(spark):
    docs_df = with_extra_columns(
        make_documents_df(spark, ["a"] * 120, [7] * 60 + [None] * 60), "piece", "length"
    )
    pieces_df = with_extra_columns(
        chunk_documents(docs_df, TOKENIZER), "offset", "sequence_id", "other"
    )
    packed_df = pack_pieces(pieces_df, shard_rows=40)
    piece_counts = [
        count
        for _, count in collect_sorted_rows(packed_df.groupBy("sequence_id").count())
    ]
    assert (
        sum(piece_counts) == 120
        and max(piece_counts) <= 40
        and packed_df.first().other == "other"
    )


def test_underfilled_sequences_are_merged_across_shards(spark):
    packed_df = pack_pieces(
        spark.range(35, numPartitions=1).selectExpr("2 AS length"), 10, shard_rows=8
    )
    assert [
        offset for _, offset in collect_sorted_rows(packed_df, "sequence_id", "offset")
    ] == [0, 2, 4, 6, 8] * 7


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(chunk_documents(make_documents_df(spark, []), TOKENIZER))
    ).isEmpty()


def test_null_length_is_treated_as_zero(spark):
    packed_df = pack_pieces(
        spark.createDataFrame([(None,), (0,), (8,)], "length int"), 9
    )
    assert collect_sorted_rows(packed_df, "sequence_id", "offset") == [(0, 0)] * 3


def test_rejects_context_dependent_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        chunk_documents(
            make_documents_df(spark, []), tokenizer_file("word_bpe_49k.json")
        )


def test_swaps_use_one_fewer_bin_than_best_fit():
    sizes = np.array([5, 4, 3, 3, 3, 2])
    assert (bins.best_fit_decreasing(sizes, 10).max(), bins.pack(sizes, 10).max()) == (
        2,
        1,
    )


def test_swaps_close_most_of_optimality_gap_on_hard_instance():
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, 600)
    second = rng.integers(250, 260, 600)
    sizes = np.concatenate([first, second, 1000 - first - second])
    assert (
        bins.best_fit_decreasing(sizes, 1000).max() > 670
        and bins.pack(sizes, 1000).max() < 630
    )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=60))
def test_swaps_respect_capacity_and_increase_sum_of_squared_loads(values):
    sizes = np.array(values)
    bin_ids = np.arange(len(values))
    rng = np.random.default_rng(0)
    for _ in range(15):
        loads_before = np.bincount(bin_ids, sizes)
        changed = bins.run_swap_round(sizes, bin_ids, 30, rng)
        loads_after = np.bincount(bin_ids, sizes)
        assert (
            loads_after.max() <= 30
            and np.sign(loads_after @ loads_after - loads_before @ loads_before)
            == changed
        )


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum number of bins, using dynamic programming over item subsets."""
    best = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        candidates = (
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        )
        best.append(
            min(
                (
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
                for num_bins, load, size in candidates
            )
        )
    return best[-1][0]


def test_swaps_close_most_of_optimality_gap_on_random_instances():
    cases = np.random.default_rng(0).integers(18, 50, (150, 10))
    optimal = np.array([optimal_bin_count(sizes.tolist(), 100) for sizes in cases])
    greedy, local_search = (
        np.array([len(set(pack_fn(sizes, 100))) for sizes in cases])
        for pack_fn in (bins.best_fit_decreasing, bins.pack)
    )
    assert (optimal <= local_search).all() and (local_search <= greedy).all()
    assert 2 * (local_search - optimal).sum() < (greedy - optimal).sum()
