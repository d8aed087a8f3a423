"""DataFrame plumbing that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenscope.llm.texts import iter_text_slices
from fenscope.runtime import FORCE_OPTIMIZE_SKEWED_JOIN, new_scratch_folder, set_default

ColumnBatch = Mapping[str, object]

ROW_KEY_COLUMNS = ["key_id", "key_hash"]
ROW_KEY_SCHEMA = "key_id long, key_hash long"

_ARROW_BATCH_BYTES_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(
    rows: DataFrame, folder: str | None = None, by: str | None = None
) -> DataFrame:
    """Write ``rows`` as a table, by default in the shared folder, and read them from there.

    The table outlives any executor, so the shuffle files behind it are released at once. Each value
    of the column ``by`` gets a folder of its own.
    """
    spark = rows.sparkSession
    folder = folder or new_scratch_folder(spark)
    unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(folder, partitionBy=by)
    finally:
        if unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
    return spark.read.schema(rows.schema).parquet(folder)


def row_key(docs: DataFrame) -> dict[str, Column]:
    """Two numbers that tell documents apart even where ``doc_id`` is null or used twice."""
    doc_id = docs["doc_id"].cast("long")
    return {
        "key_id": F.coalesce(doc_id, F.lit(-1)),
        "key_hash": F.xxhash64(docs["text"], doc_id),
    }


def join_null_safe(
    rows: DataFrame, keys: Mapping[str, Column], table: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the columns of ``table``, which has one row per key; ``keys`` computes a row's key.

    The match is null-safe, which gives either side an exchange of its own. In that shape adaptive
    execution deals the rows of a hot key over many tasks.
    """
    set_default(rows.sparkSession, FORCE_OPTIMIZE_SKEWED_JOIN, "true")
    added = [name for name in table.columns if name not in keys]
    other = table.select(*(F.col(name).alias(name) for name in table.columns)).alias(
        "added"
    )
    matches = [value.eqNullSafe(F.col(f"added.{name}")) for name, value in keys.items()]
    joined = rows.drop(*added).alias("given").join(other, matches, how)
    return joined.select("given.*", *(f"added.{name}" for name in added))


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns. It is computed once, however they are used later."""
    fields = F.inline(F.array(struct))
    return rows.drop(*rows.select(fields).columns).select("*", fields)


def arrow_schema(fields: str) -> pa.Schema:
    """The Arrow form of a list of columns in SQL notation."""
    return to_arrow_schema(StructType.fromDDL(fields))


def to_record_batch(columns: ColumnBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Named lists, numpy arrays or Arrow arrays as one batch of ``schema``."""
    values = [columns[name] for name in schema.names]
    whole = [
        value.combine_chunks() if isinstance(value, pa.ChunkedArray) else value
        for value in values
    ]
    return pa.record_batch(whole, schema=schema)


def with_kernel_columns(
    rows: DataFrame, make_kernel: Callable[[], Callable], fields: str, *inputs: str
) -> DataFrame:
    """Add the columns ``fields``, computed from the columns ``inputs`` in Arrow batches.

    Each task calls ``make_kernel`` once. The kernel gets about a megabyte of the first input at a
    time, or one longer value, and returns its results by name. Other columns stay in the JVM.
    """
    set_default(rows.sparkSession, *_ARROW_BATCH_BYTES_CONF)
    schema = arrow_schema(fields)

    def annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for part in iter_text_slices(batch.field(0)):
                yield to_record_batch(
                    kernel(*batch[part].flatten()), schema
                ).to_struct_array()

    return with_struct_fields(rows, F.arrow_udf(annotations, fields)(F.struct(*inputs)))


def map_batches(
    rows: DataFrame, step: Callable[..., Iterator[ColumnBatch]], fields: str, *arguments
) -> DataFrame:
    """Run ``step(batches, *arguments)`` on each partition; it yields the columns ``fields`` by name."""
    set_default(rows.sparkSession, *_ARROW_BATCH_BYTES_CONF)
    schema = arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(columns, schema) for columns in step(batches, *arguments)
        )

    run.__name__ = step.__name__
    return rows.mapInArrow(run, fields)
