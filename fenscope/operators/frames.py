"""DataFrame helpers that wrap ``select``, ``withColumns``, ``agg`` and ``join``.

New columns are passed as keyword arguments, each either a Column or a SQL expression string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fenscope.runtime import (
    FORCE_OPTIMIZE_SKEWED_JOIN,
    checkpoint,
    set_default,
    tasks_for,
)

ColumnOrSql = Column | str

# Row limit for broadcasting a table of keys and aggregates, equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def as_column(expression: ColumnOrSql) -> Column:
    """Parse a SQL expression string into a Column, or return a Column unchanged."""
    return F.expr(expression) if isinstance(expression, str) else expression


def _aliased_columns(expressions: dict[str, ColumnOrSql]) -> list[Column]:
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def derive_columns(df: DataFrame, /, **columns: ColumnOrSql) -> DataFrame:
    """Add or replace columns. An expression may reference new columns defined before it."""
    return df.withColumns({name: as_column(value) for name, value in columns.items()})


def project(df: DataFrame, /, *kept: Column | str, **columns: ColumnOrSql) -> DataFrame:
    """Select the ``kept`` columns followed by the derived ``columns``."""
    return df.select(*kept, *_aliased_columns(columns))


def summarise(
    df: DataFrame, keys: Sequence[Column | str], /, **aggregates: ColumnOrSql
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates."""
    return df.groupBy(*keys).agg(*_aliased_columns(aggregates))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key.

    This is an aggregation, so each task shuffles only one row per key, and it also works on streams.
    """
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    max_rows = summarise(
        df, keys, winner=f"max_by(struct({value_cols}), struct({', '.join(order)}))"
    )
    return max_rows.select(*keys, "winner.*")


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.where(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Use it to join a group's aggregate back to its rows even when the keys cannot be null. Each side
    of a null-safe join gets its own exchange, which is the only plan shape in which adaptive query
    execution (AQE) can split a skewed key across several tasks.
    """
    set_default(left.sparkSession, FORCE_OPTIMIZE_SKEWED_JOIN, "true")
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), F.expr(condition), how)
    return joined.drop(*right_aliases.values())


def key_table(
    spark: SparkSession,
    column: str,
    values: Iterable[str | None],
    for_each: DataFrame | None = None,
) -> DataFrame:
    """Explode a short list of string ``values`` into ``column``, once per row of ``for_each`` if given."""
    base_df = spark.range(1, numPartitions=1).select() if for_each is None else for_each
    return base_df.withColumn(
        column, F.explode(F.lit(list(values)).cast("array<string>"))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame, and add a broadcast hint if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    checkpointed = checkpoint(df)
    return (
        F.broadcast(checkpointed)
        if checkpointed.count() <= MAX_BROADCAST_ROWS
        else checkpointed
    )


def split_by_ids(
    df: DataFrame, ids: DataFrame, key: str = "row_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose integer ``key`` appears in ``ids`` and all other rows.

    The ids are packed into bitmaps of 1,024 consecutive values. These usually remain small enough to broadcast
    when a plain id list would not, which avoids shuffling wide rows.
    """
    page = f"shiftright({key}, 10)"
    word = f"int(shiftright({key}, 6) & 15)"
    bit = f"int({key} & 63)"
    word_aggs = ", ".join(
        f"bit_or(IF({word} = {i}, shiftleft(1L, {bit}), 0L))" for i in range(16)
    )
    bitmaps = summarise(
        derive_columns(ids, _page=page), ["_page"], _words=f"array({word_aggs})"
    )
    joined = derive_columns(df, _page=page).join(
        broadcast_if_small(bitmaps), "_page", "left"
    )
    is_match = F.expr(f"coalesce(getbit(_words[{word}], {bit}) = 1, false)")
    return joined.where(is_match).drop("_page", "_words"), joined.where(~is_match).drop(
        "_page", "_words"
    )


def filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once."""
    return null_safe_join(
        df, summarise(df, [key], _n="count(*)").where("_n > 1"), [key], "left_semi"
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def repartition_by_hash(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Hash-partition by ``keys`` across all tasks before work that is expensive relative to its input size.

    AQE sizes partitions by bytes and would otherwise coalesce such work into only a few tasks.
    ``n_rows`` is the number of rows that work will produce; the partition count scales with it.
    """
    return df.repartition(tasks_for(df.sparkSession, n_rows), *keys)


def repartition_by_range(
    df: DataFrame, *order: Column | str, n_rows: int = 0
) -> DataFrame:
    """Like ``repartition_by_hash``, but range-partition by ``order``, so trailing columns split a large group."""
    return df.repartitionByRange(tasks_for(df.sparkSession, n_rows), *order)


def repartition_scan_if_needed(df: DataFrame, *keys: str) -> DataFrame:
    """Like ``repartition_by_hash``, but skip the shuffle if the scan already has a partition for every core."""
    has_enough_partitions = (
        df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism
    )
    return df if has_enough_partitions else repartition_by_hash(df, *keys)


def array_udf(func: Callable[..., tuple], fields: str) -> Callable[..., Column]:
    """Wrap a NumPy function of one row's values, usually bounded-size arrays, as a Pandas UDF.

    ``func`` returns one value for each field in the ``fields`` schema, and the UDF returns them as a struct.
    """

    def apply_to_batch(*columns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([func(*row) for row in zip(*columns)])

    return F.pandas_udf(apply_to_batch, fields)
