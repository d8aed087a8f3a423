"""Turn raw documents into packed training sequences: filter, deduplicate, tokenise and pack.

Each stage takes the session, the previous stage's output documents, and the data folder. Its result is
written as Parquet and read back, so a lost executor costs at most part of one stage. Once the result is
written, the intermediate tables that produced it are deleted.

All stages process full texts of any length and return an empty table for empty input. All but the last
pass through every column, regardless of its name and with nulls preserved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fenscope import cli
from fenscope.llm.language import identify_language, train_language_model
from fenscope.llm.near_duplicates import drop_near_duplicates
from fenscope.llm.packing import chunk_documents, pack_pieces
from fenscope.llm.queries import PACKING_TOKENIZER
from fenscope.llm.repeats import remove_repeats
from fenscope.llm.rule_ensemble import classify_quality, train_rule_ensemble
from fenscope.llm.tables import save
from fenscope.llm.tokens import tokenizer_file
from fenscope.operators.frames import project
from fenscope.runtime import path_exists, new_scratch_folder, scratch_scope
from fenscope.sources.tables import get_table_path

# Fifty words of prose, including whitespace, rarely take fewer bytes than this.
PASSAGE_BYTES = 240


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the text plus the full row as a struct, so columns added by operators cannot overwrite the originals."""
    return project(docs, "text", doc="struct(*)")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or whose language cannot be identified with confidence.

    Null and empty texts are dropped, as are ties between two languages. A null ``lang`` only excludes a row from
    training. Duplicate rows are either all kept or all dropped.
    """
    return (
        identify_language(_wrap_rows(docs), train_language_model(docs))
        .filter("NOT rejected")
        .select("doc.*")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality by a rule ensemble trained on the folder's ``labels`` table.

    If that table is missing or labels none of the documents, all are kept. A null text is treated as empty, a score
    exactly at the threshold is kept, and duplicate rows are either all kept or all dropped.
    """
    if not path_exists(spark, get_table_path(sf_dir, "labels")):
        return docs
    model = train_rule_ensemble(
        docs, spark.read.parquet(get_table_path(sf_dir, "labels"))
    )
    return (
        classify_quality(_wrap_rows(docs), model)
        .filter("predicted = 1")
        .select("doc.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates, linked by 80% overlap in five-word shingles.

    A null ``doc_id`` sorts last, and ties on it are broken by a hash of the text. Null and empty texts
    never match other documents. Rows with the same id and text are deduplicated to one.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of about fifty words or more, and drop documents that become empty.

    Every occurrence is removed, so no copy of a duplicate row survives. Null and empty texts are left unchanged.
    ``n_chars`` is set to the length of the remaining text.
    """
    return remove_repeats(docs, PASSAGE_BYTES).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of up to 2,048 tokens.

    A null or empty text becomes one end token, and a long text is split into several chunks. Every row is packed,
    including duplicates, and chunks of equal length are interchangeable. Only ``doc_id`` is carried over.
    """
    chunks = chunk_documents(docs, tokenizer_file(PACKING_TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def _run_stages(stages: Sequence[tuple], spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last stage's output. Earlier stages run inside its scratch scope, so only that table remains."""
    if not stages:
        return spark.read.parquet(get_table_path(sf_dir, "documents"))
    (_, stage), output_dir = stages[-1], new_scratch_folder(spark)
    with scratch_scope(spark):
        return save(
            stage(spark, _run_stages(stages[:-1], spark, sf_dir), sf_dir), output_dir
        )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder and return the packed chunks."""
    return _run_stages(STAGES, spark, sf_dir)


if __name__ == "__main__":
    cli.main(jobs={"run": run})
