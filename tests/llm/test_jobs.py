"""End-to-end tests for the corpus jobs and pipeline, run against data directories."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import struct
import zlib
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fenscope import cli
from fenscope.llm import definitions, queries
from fenscope.llm.tables import save
from fenscope.llm.tokens import tokenizer_file
from fenscope.runtime import get_shared_folder
from tests.builders import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    make_low_quality_text,
    make_prose,
    with_extra_columns,
)
from tests.llm.test_bpe import expected_ids

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("job", "definition"),
    [
        (queries.nearest_vectors, definitions.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["nearest_vectors", "near_duplicate_groups"],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, definition):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        assert_same_rows(job(spark, sample_dir), conn.sql(definition).to_arrow_table())


@pytest.mark.parametrize(
    ("job", "table", "label", "predicted", "fold", "folds"),
    [
        (queries.quality_scores, "labels", "quality", "predicted", 0, 5),
        (queries.predicted_languages, "documents", "lang", "lang_pred", 1, 3),
    ],
)
def test_held_out_labels_are_predicted_without_leakage(
    spark, sample_dir, tmp_path, job, table, label, predicted, fold, folds
):
    predictions_df = save(job(spark, sample_dir))
    labels_df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
    held_out_ids = [
        doc_id
        for doc_id, held_out in collect_sorted_rows(
            predictions_df, "doc_id", "held_out"
        )
        if held_out
    ]
    assert held_out_ids == [
        doc_id
        for (doc_id,) in collect_sorted_rows(predictions_df, "doc_id")
        if zlib.crc32(b"%d" % doc_id) % folds == fold
    ]
    assert (
        predictions_df.filter("held_out")
        .join(labels_df, "doc_id")
        .selectExpr(f"avg(int({label} = {predicted}))")
        .first()[0]
        > 0.9
    )

    masked_df = labels_df.withColumn(
        label, F.when(~F.col("doc_id").isin(held_out_ids), F.col(label))
    )
    for name in ("documents", "labels"):
        df = (
            masked_df
            if name == table
            else spark.read.parquet(f"{sample_dir}/{name}.parquet")
        )
        df.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), predictions_df.toArrow())


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        (queries.quality_verdicts, "documents", "doc_id"),
        (queries.repeated_passages, "documents", "doc_id"),
        (queries.token_digests, "documents", "doc_id"),
        (queries.collapsed_texts, "documents", "doc_id"),
        (queries.archived_pages, "pages", "page_id"),
        (queries.url_verdicts, "pages", "page_id"),
    ],
)
def test_jobs_return_every_row(spark, sample_dir, job, table, key):
    input_df = spark.read.parquet(f"{sample_dir}/{table}.parquet")
    assert collect_sorted_rows(
        save(job(spark, sample_dir)), key
    ) == collect_sorted_rows(input_df, key)


def test_likelihoods_match_reference_sql_and_beat_count_baseline_on_held_out_texts(
    spark, sample_dir
):
    likelihoods_df = save(queries.text_likelihoods(spark, sample_dir))
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_same_rows(
            likelihoods_df.drop("score", "perplexity"),
            conn.sql(definitions.COUNT_LIKELIHOODS_SQL).to_arrow_table(),
        )
    assert (
        likelihoods_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.2
    )


def test_repaired_conversations_alternate_roles(spark, sample_dir):
    role_initials = {}
    for conv_id, _, _, role in collect_sorted_rows(
        queries.repaired_conversations(spark, sample_dir),
        "conv_id",
        "part",
        "place",
        "role",
    ):
        role_initials[conv_id] = role_initials.get(conv_id, "") + role[0]
    assert role_initials and all(
        re.fullmatch("s?(ua)+", initials) for initials in role_initials.values()
    )


def _sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_digests_and_checksums_match_reference(spark, tmp_path):
    passage = make_prose(1, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        f"é{passage}é {make_prose(2)} {passage}",
        f"©{passage}è",
        make_prose(3, 1500),
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    encoded = [(text or "").encode() for text in texts]

    window_counts = Counter(
        text[pos : pos + 400] for text in encoded for pos in range(len(text) - 399)
    )
    expected_cleaned = []
    for n, text in enumerate(encoded):
        removed_positions = {
            pos + offset
            for pos in range(len(text))
            if window_counts[text[pos : pos + 400]] > 1
            for offset in range(400)
        }
        retained_bytes = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed_positions
        )
        n_spans = sum(pos - 1 not in removed_positions for pos in removed_positions)
        expected_cleaned.append(
            (
                n,
                len(text),
                len(removed_positions),
                n_spans,
                _sha256(retained_bytes),
                retained_bytes.decode(errors="replace"),
            )
        )
    assert (
        collect_sorted_rows(queries.repeated_passages(spark, str(tmp_path)))
        == expected_cleaned
        and expected_cleaned[-3][3] == 2
    )

    expected_digests = [
        (n, len(ids) // 4, _sha256(ids), _sha256(encoded[n]))
        for n, ids in enumerate(map(expected_ids, texts))
    ]
    assert (
        collect_sorted_rows(queries.token_digests(spark, str(tmp_path)))
        == expected_digests
    )

    reference_tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    pieces = collect_sorted_rows(
        queries.packed_pieces(spark, str(tmp_path)),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    for n, start, length, checksum in pieces:
        ids = [
            *reference_tokenizer.encode(texts[n] or "", add_special_tokens=False).ids,
            0,
        ][start : start + length]
        assert checksum == zlib.crc32(struct.pack(f"<{length}I", *ids))


def test_archived_pages_match_reference_deduplication_and_are_readable_with_gzip(
    spark, tmp_path
):
    rng = random.Random(0)
    pages = {
        n: rng.choice([None, "", *(make_prose(seed, 9) for seed in range(25))])
        for n in rng.sample(range(999), 80)
    }
    rows = [(n, f"http://a.example/{n}", html) for n, html in pages.items()]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    payloads = {n: (html or "").encode() for n, html in sorted(pages.items())}
    expected = []
    for n, payload in payloads.items():
        canonical_id = max(
            page_id for page_id in payloads if payloads[page_id] == payload
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                n,
                len(payload),
                digest,
                *(
                    ("response", None)
                    if n == canonical_id
                    else ("revisit", canonical_id)
                ),
            )
        )
    assert (
        collect_sorted_rows(
            queries.archived_pages(spark, str(tmp_path), f"{tmp_path}/out")
        )
        == expected
    )
    archive = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("out/records/*.warc.gz")
    )
    assert archive.count(b"WARC/1.1\r\n") == 80 and all(
        archive.count(content) == 1 for content in payloads.values() if content
    )


def test_host_serving_low_quality_documents_is_blocked(spark, tmp_path):
    urls = [
        (
            500 - n,
            f"http://{'spam' if n % 4 == 0 else f'site{n % 4}'}.example/en/{n}.html",
        )
        for n in range(160)
    ]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    spark.range(100).selectExpr(
        "id AS doc_id", "int(id % 4 > 0) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    verdict_counts = Counter(
        collect_sorted_rows(
            queries.url_verdicts(spark, str(tmp_path)), "host", "rule", "verdict"
        )
    )
    assert verdict_counts == {
        ("spam.example", None, "block"): 40,
        **{(f"site{n}.example", None, "allow"): 40 for n in (1, 2, 3)},
    }


def test_cli_runs_job_with_options(spark, sample_dir, tmp_path):
    cli.main(
        ["archived_pages", sample_dir, "--out-dir", str(tmp_path)],
        cli.discover_jobs(queries),
    )
    assert list(tmp_path.glob("records/*.warc.gz")) and list(
        tmp_path.glob("index/*.parquet")
    )


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    num_sequences, lower_bound = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "ceil(sum(length) / 2048)"
    ).first()
    assert num_sequences == lower_bound


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    passage = make_prose(500, 51)
    languages = ["aa", "bb"]
    clean_texts = {n: make_prose(n, 150, languages[n % 2]) for n in range(60)}
    dirty_texts = {
        100: None,
        101: "12 34",
        102: clean_texts[0],
        103: apply_random_edits(clean_texts[2], 1, 0),
    }
    dirty_texts |= {
        104: f"{make_prose(104)}\n{passage}",
        106: f"{passage}\n{make_prose(106)}",
    }
    texts = (
        clean_texts
        | dirty_texts
        | {n: make_low_quality_text(n) for n in range(200, 260, 2)}
    )
    rows = [
        (n, text, "aa" if n >= 100 else languages[n % 2], None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_extra_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "rejected", "doc"
    )
    docs_df.selectExpr("doc_id", "int(doc_id < 200) AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    input_dtypes, remaining_ids = docs_df.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, set(range(200, 260)), {102, 103}, set()]
    ):
        docs_df, remaining_ids = (
            save(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == input_dtypes and collect_sorted_rows(
            docs_df, "doc_id"
        ) == [(n,) for n in sorted(remaining_ids)]
    expected = clean_texts | {104: f"{make_prose(104)}\n", 106: f"\n{make_prose(106)}"}
    assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected.items()
    ]
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(pieces_df, "doc_id", "piece") == [
        (n, 0) for n in expected
    ]


def test_stages_handle_long_text_duplicate_and_null_ids_and_missing_labels(
    spark, tmp_path
):
    rows = [
        (1, make_prose(1, 150_000)),
        (2, make_prose(2)),
        (2, make_prose(3)),
        (None, make_prose(4)),
        (5, make_prose(5)),
    ]
    rows_to_drop = [(5, make_prose(5)), (None, make_prose(2)), (6, ""), (None, None)]
    docs_df = spark.createDataFrame(
        [(n, text, n and "aa", None, None) for n, text in rows + rows_to_drop],
        DOCUMENTS_SCHEMA,
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = save(stage(spark, docs_df, str(tmp_path)))
    assert Counter(
        collect_sorted_rows(docs_df, "doc_id", "text", "n_chars")
    ) == Counter((n, text, len(text)) for n, text in rows)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(pieces_df.filter("piece = 0"), "doc_id") == [
        (1,),
        (2,),
        (2,),
        (5,),
        (None,),
    ]


def test_pipeline_handles_empty_tables_and_cleans_up_intermediate_outputs(
    spark, tmp_path
):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    outputs_before = set(shared_dir.glob("output-*"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert (
        len(set(shared_dir.glob("output-*")) ^ outputs_before) == 1
        and (tmp_path / "documents.parquet").exists()
    )
