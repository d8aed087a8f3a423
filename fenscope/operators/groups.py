"""Skew-tolerant window calculations that stay distributed when one group dominates a table.

A Spark window sends each group to a single task. That is optimal for normal groups but fails on
hot keys, such as a blank site name or a row duplicated a billion times. :class:`Grouping` detects
the skewed groups, and runs a calculation with :class:`GroupWindows` on the normal rows and with
:class:`SlicedGroupWindows` on the rest. Both give the same exact results.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    repartition_by_hash,
    summarise,
)
from fenscope.runtime import checkpoint, get_max_group_rows, get_shuffle_partitions

SortOrder = Sequence[Column | str]

# Number of largest groups to track. If all of them are oversized, every row takes the sliced path.
_TRACKED_GROUPS = 2048

# SQL to merge each supported running aggregate with the result from earlier slices.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


@dataclass(frozen=True)
class GroupWindows:
    """Window calculations over groups that each fit in one task. Chained calls share one shuffle."""

    keys: tuple[str, ...]

    def within(self, *keys: str) -> Self:
        """Return a copy with ``keys`` appended to the grouping keys."""
        return replace(self, keys=(*self.keys, *keys))

    def gather(self, df: DataFrame, n_rows: int = 0) -> DataFrame:
        """Repartition by the grouping keys for later windows and aggregates, before ``df`` expands to ``n_rows``."""
        return (
            repartition_by_hash(df, *self.keys, n_rows=n_rows)
            if n_rows
            else df.repartition(*self.keys)
        )

    def with_totals(self, df: DataFrame, /, **aggregates: str) -> DataFrame:
        """Add group-level aggregates to every row."""
        over_clause = f"OVER (PARTITION BY {', '.join(self.keys)})"
        return derive_columns(
            df, **{name: f"{sql} {over_clause}" for name, sql in aggregates.items()}
        )

    def with_preceding(
        self, df: DataFrame, order: SortOrder, /, **aggregates: tuple[str, str]
    ) -> DataFrame:
        """Add running aggregates over the group's preceding rows, null where there are none.

        Each aggregate is ``name=(function, value)``, with function ``sum``, ``min`` or ``max``. To get
        the previous row, take the ``max`` of a struct that starts with the order columns.
        """
        values = derive_columns(
            df, **{name: value for name, (_, value) in aggregates.items()}
        )
        return self._fold(
            values,
            order,
            {name: function for name, (function, _) in aggregates.items()},
        )

    def with_position(self, df: DataFrame, order: SortOrder, name: str) -> DataFrame:
        """Add a 1-based row number within each group, in the given order."""
        counted = self.with_preceding(df, order, **{name: ("sum", "1L")})
        return derive_columns(counted, **{name: f"coalesce({name}, 0) + 1"})

    def medians(self, df: DataFrame, /, **columns: str) -> DataFrame:
        """Return one row per group with the exact median of each non-null column."""
        return summarise(
            df,
            self.keys,
            **{name: f"median({column})" for name, column in columns.items()},
        )

    def _fold(
        self, df: DataFrame, order: SortOrder, functions: Mapping[str, str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*self.keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumns(
            {
                name: F.expr(f"{function}({name})").over(window)
                for name, function in functions.items()
            }
        )


class SlicedGroupWindows(GroupWindows):
    """Window calculations for groups of any size, without collecting a whole group in one task."""

    def gather(self, df: DataFrame, n_rows: int = 0) -> DataFrame:
        return df

    def with_totals(self, df: DataFrame, /, **aggregates: str) -> DataFrame:
        return null_safe_join(
            df, broadcast_if_small(summarise(df, self.keys, **aggregates)), self.keys
        )

    def medians(self, df: DataFrame, /, **columns: str) -> DataFrame:
        unpivoted = F.posexplode(F.array(*columns.values())).alias("_column", "_value")
        column_windows = self.within("_column")
        counts = summarise(
            df.select(*self.keys, unpivoted),
            (*column_windows.keys, "_value"),
            _n="count(*)",
        )
        counts = column_windows.with_totals(checkpoint(counts), _total="sum(_n)")
        counts = column_windows.with_preceding(counts, ["_value"], _below=("sum", "_n"))
        middle_values = counts.filter(
            "_total - 2 * coalesce(_below, 0) BETWEEN 0 AND 2 * _n"
        )
        median_exprs = {
            name: f"avg(_value) FILTER (WHERE _column = {i})"
            for i, name in enumerate(columns)
        }
        return summarise(middle_values, self.keys, **median_exprs)

    def _fold(
        self, df: DataFrame, order: SortOrder, functions: Mapping[str, str]
    ) -> DataFrame:
        """Range-partition into slices, compute running aggregates in each, then merge in earlier slices' totals."""
        n_slices = get_shuffle_partitions(df.sparkSession)
        partitioned = df.repartitionByRange(n_slices, *self.keys, *order)
        # Spark picks new range bounds on each evaluation, so both consumers must read one checkpoint.
        sliced = checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))
        slice_keys = (*self.keys, "_slice")

        slice_totals = summarise(
            sliced,
            slice_keys,
            **{name: f"{fn}({name})" for name, fn in functions.items()},
        )
        carry_over = (
            super()
            ._fold(slice_totals, ["_slice"], functions)
            .filter(" OR ".join(f"{name} IS NOT NULL" for name in functions))
            .select(*slice_keys, F.struct(*functions).alias("_carried"))
        )
        partials = GroupWindows(slice_keys)._fold(
            sliced.repartitionById(n_slices, "_slice"), order, functions
        )
        # Only a slice's first group can continue from an earlier slice, so this broadcasts at most one row per slice.
        joined = null_safe_join(partials, F.broadcast(carry_over), slice_keys, "left")
        merge_exprs = {
            name: _MERGE_TEMPLATES[fn].format(name, f"_carried.{name}")
            for name, fn in functions.items()
        }
        return derive_columns(joined, **merge_exprs).drop("_slice", "_carried")


@dataclass(frozen=True)
class Groups:
    """Grouping keys and the sizes of the largest groups, indexed by the hash of their ``measured`` keys."""

    keys: tuple[str, ...]
    measured: tuple[str, ...]
    sizes: Mapping[int, int]
    limit: int

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> Groups:
        """Collect the sizes of the largest groups. Triggers a job that shuffles only hashes and counts."""
        counts = df.groupBy(F.xxhash64(*keys)).count()
        sizes = dict(counts.orderBy(F.desc("count")).limit(_TRACKED_GROUPS).collect())
        return cls(tuple(keys), tuple(keys), sizes, get_max_group_rows(df.sparkSession))

    @property
    def largest(self) -> int:
        """An upper bound on the row count of any group."""
        return max(self.sizes.values(), default=0)

    @property
    def crowded(self) -> bool:
        """Whether any group may be too large for one task."""
        return self.largest > self.limit

    @property
    def oversized(self) -> str:
        """A SQL predicate matching rows whose group may be too large for one task."""
        hashes = [f"{key}L" for key, size in self.sizes.items() if size > self.limit]
        if len(hashes) in (0, _TRACKED_GROUPS):
            return "true" if hashes else "false"
        return f"xxhash64({', '.join(self.measured)}) IN ({', '.join(hashes)})"

    def within(self, *keys: str) -> Groups:
        """Return a copy with ``keys`` appended to the grouping keys; the measured sizes remain upper bounds."""
        return replace(self, keys=(*self.keys, *keys))

    def grown(self, size_fn: Callable[[int], int]) -> Groups:
        """Return a copy with sizes adjusted for a step that expands a group of n rows to at most ``size_fn(n)``."""
        return replace(
            self, sizes={key: size_fn(size) for key, size in self.sizes.items()}
        )

    def apply(
        self, df: DataFrame, transform: Callable[[GroupWindows, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a per-group ``transform``, using sliced windows for skewed groups and plain windows for the rest."""
        if not self.crowded:
            return transform(GroupWindows(self.keys), df)
        if (is_skewed := self.oversized) == "true":
            return transform(SlicedGroupWindows(self.keys), checkpoint(df))
        unskewed = transform(GroupWindows(self.keys), df.filter(f"NOT {is_skewed}"))
        return unskewed.unionByName(
            transform(SlicedGroupWindows(self.keys), checkpoint(df.filter(is_skewed)))
        )


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], size: int, n_rows: str = "count(*)"
) -> DataFrame:
    """Return the groups of more than ``size`` rows, with the number of blocks of that size each needs (``n_blocks``).

    ``n_rows`` is the aggregate expression for a group's size; override it for pre-aggregated input.
    """
    return broadcast_if_small(
        summarise(df, keys, n_blocks=f"ceil({n_rows} / {size})").filter("n_blocks > 1")
    )


def with_salt_blocks(
    df: DataFrame, keys: Sequence[str], size: int, salt_columns: Sequence[str]
) -> DataFrame:
    """Add a ``block`` salt that splits each group into ``n_blocks`` of at most about ``size`` rows.

    The lookup table holds only multi-block groups, so joining to it rarely requires shuffling ``df``.
    """
    return derive_columns(
        _with_block_count(df, keys, find_skewed_groups(df, keys, size)),
        block=_salt_expr(salt_columns),
    )


def salt_for_join(
    df: DataFrame,
    shared: DataFrame,
    keys: Sequence[str],
    skewed_groups: DataFrame,
    salt_columns: Sequence[str],
    n_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``df`` as :func:`with_salt_blocks` does, and replicate each group's ``shared`` row to all its blocks.

    Here ``block`` is a struct that includes the group keys, and is the only key on the replicated side. Both
    outputs are co-partitioned, with enough partitions for ``n_rows``, so neither joining on ``block`` nor grouping
    within it shuffles again. ``skewed_groups`` is the result of :func:`find_skewed_groups` for ``df``.
    """

    def partition_by_block(side: DataFrame, block_expr: str) -> DataFrame:
        salted = derive_columns(
            _with_block_count(side, keys, skewed_groups), block=block_expr
        )
        keyed = salted.withColumn("block", F.struct(*keys, "block"))
        # The join would cast structs whose fields differ in nullability, causing another shuffle.
        keyed = keyed.withColumn(
            "block", F.col("block").cast(keyed.schema["block"].dataType.toNullable())
        )
        return repartition_by_hash(
            keyed.drop("n_blocks", *keys), "block", n_rows=n_rows
        )

    salted_df = derive_columns(
        partition_by_block(df, _salt_expr(salt_columns)),
        **{key: f"block.{key}" for key in keys},
    )
    return salted_df, partition_by_block(shared, "explode(sequence(0L, n_blocks - 1))")


def _with_block_count(
    df: DataFrame, keys: Sequence[str], skewed_groups: DataFrame
) -> DataFrame:
    return null_safe_join(df, skewed_groups, keys, "left").fillna({"n_blocks": 1})


def _salt_expr(salt_columns: Sequence[str]) -> str:
    return f"pmod(xxhash64({', '.join(salt_columns)}), n_blocks)"
