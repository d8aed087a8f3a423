"""Jobs that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenscope.llm import (
    bpe,
    language,
    packing,
    quality_rules,
    rule_ensemble,
    top_k,
    warc,
    word_model,
)
from fenscope.llm.conversations import repair_conversations, explode_repaired_turns
from fenscope.llm.minhash import MinHash
from fenscope.llm.near_duplicates import find_near_duplicates
from fenscope.llm.periodic import collapse_runs
from fenscope.llm.repeats import find_repeats
from fenscope.llm.tables import join_null_safe
from fenscope.llm.tokens import tokenizer_file
from fenscope.llm.training import quality_labels
from fenscope.llm.url_filter import UrlRule, filter_urls, split_url
from fenscope.operators.frames import project
from fenscope.runtime import new_scratch_folder
from fenscope.sources.tables import get_table_path

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
PACKING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes deterministically to ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules and n-gram model."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_rules.train_ngram_model(docs, _read(spark, data_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, model).drop("text")


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to an indexed WARC archive with deduplicated payloads, and read it back."""
    archive_dir = out_dir or new_scratch_folder(spark)
    records = warc.read_records(
        warc.write_archive(_read(spark, data_dir, "pages"), archive_dir), archive_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose ID is divisible by 100."""
    vectors = top_k.quantise(_read(spark, data_dir, "embeddings"))
    return top_k.top_k(vectors.filter("vec_id % 100 = 0"), vectors)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of up to 2,048 tokens and return each chunk's position and checksum."""
    docs = _read(spark, data_dir, "documents")
    chunks = packing.chunk_documents(
        docs, tokenizer or tokenizer_file(PACKING_TOKENIZER), special_tokens=True
    )
    return packing.pack_pieces(
        project(
            chunks, "doc_id", "piece", "start", "length", ids_crc32="crc32(token_ids)"
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a rule ensemble trained with one of five label folds held out."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, 5)
    model = rule_ensemble.train_rule_ensemble(
        docs, _read(spark, data_dir, "labels").filter(~held_out)
    )
    scored = rule_ensemble.classify_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of three folds held out."""
    docs = _read(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    Each page inherits the quality label of the document whose ID appears at the end of its URL path.
    """
    pages = _read(spark, data_dir, "pages").select("page_id", "url")
    labels = _read(spark, data_dir, "labels")
    doc_id = F.regexp_extract(
        split_url(pages["url"])["path"], r"/(\d+)(\.\w+|/)?$", 1
    ).try_cast("long")
    labelled_urls = project(
        join_null_safe(pages, {"doc_id": doc_id}, quality_labels(labels), "inner"),
        "url",
        good="label = 1",
    )
    verdicts = filter_urls(pages, labelled_urls, URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "reputation", "reputation_bound"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated substrings of at least 400 bytes and return removal statistics and the remaining text.

    The digest covers the raw remaining bytes. In the text, a partially removed character becomes U+FFFD.
    """
    repeats = find_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    summary_exprs = {
        "n_spans": "bigint(size(spans))",
        "kept_sha256": "sha2(kept_bytes, 256)",
    }
    return project(
        repeats,
        "doc_id",
        "n_bytes",
        "n_removed",
        **summary_exprs,
        text="make_valid_utf8(string(kept_bytes))",
    )


def token_digests(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token IDs and decoded text."""
    model = bpe.serialise_model(
        bpe.read_ranks(ranks or tokenizer_file(MULTILINGUAL_RANKS))
    )
    round_tripped = bpe.decode(
        bpe.encode(_read(spark, data_dir, "documents"), model), model
    )
    digests = {
        "ids_sha256": "sha2(token_ids, 256)",
        "decoded_sha256": "sha2(decoded, 256)",
    }
    return project(round_tripped, "doc_id", "n_tokens", **digests)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicates(
        _read(spark, data_dir, "documents"), MinHash(shingle_words=3, percent=85)
    )


def collapsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's runs of at least 24 words and three periods, and its text with each collapsed to one period."""
    collapsed = collapse_runs(
        _read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return project(
        collapsed, "doc_id", "n_words", "n_dropped", "runs", text="collapsed"
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under count-based and neural models, with one of seven folds held out."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, 7)
    model = word_model.train_word_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    score_columns = ("base_score", "score", "perplexity")
    return word_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        *score_columns,
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make user and assistant roles alternate."""
    return explode_repaired_turns(
        repair_conversations(_read(spark, data_dir, "conversations"))
    )
