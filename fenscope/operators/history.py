"""Row-level version history (SCD Type 2) of the master sheet, with a validity interval per version."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    union_all,
)
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint
from fenscope.schema import SHEET_SCHEMA

VERSION_COLUMNS = (
    "row_id",
    "version",
    "revision_id",
    "action",
    "valid_from",
    "valid_to",
    "changed_columns",
)


def visit_history(sheet: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return ``VERSION_COLUMNS`` and the sheet columns for each original row and each of its revisions.

    Revisions are deduplicated by ``revision_id`` and applied after the original row, ordered by ``revised_ts``
    and ``revision_id``. ``valid_from`` never decreases between versions, so a backdated revision produces an
    empty validity interval. Only revised rows go through window functions; the rest pass straight through.
    """
    change_log = checkpoint(revisions.dropDuplicates(["revision_id"]))
    revised_ids = broadcast_if_small(change_log.select("row_id").distinct())
    originals = project(sheet, "row_id", *SHEET_SCHEMA, stamp="received_ts")
    versions = union_all(
        [
            derive_columns(
                null_safe_join(originals, revised_ids, ["row_id"], "left_semi"),
                is_revision="false",
                deleted="false",
            ),
            derive_columns(
                change_log,
                is_revision="true",
                deleted="change_kind = 'delete'",
                stamp="revised_ts",
            ),
        ]
    )

    def add_validity_intervals(windows: GroupWindows, df: DataFrame) -> DataFrame:
        order = ["is_revision", "stamp", "revision_id"]
        running_aggregates = {
            "n_earlier": ("sum", "1"),
            "latest": ("max", "stamp"),
            "previous": (
                "max",
                f"struct({', '.join([*order, 'deleted', *SHEET_SCHEMA])})",
            ),
        }
        versioned = derive_columns(
            windows.with_preceding(df, order, **running_aggregates),
            version="int(coalesce(n_earlier, 0)) + 1",
            valid_from="greatest(latest, stamp)",
        )
        return windows.with_preceding(
            versioned, [F.desc("version")], valid_to=("min", "valid_from")
        )

    diff_sql = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, '{name}')"
        for name in sorted(SHEET_SCHEMA)
    )
    revised_history = derive_columns(
        Groups.measure(change_log, ["row_id"]).apply(versions, add_validity_intervals),
        action="CASE WHEN deleted THEN 'delete' WHEN NOT previous.deleted THEN 'update' ELSE 'insert' END",
        changed_columns=f"IF(action = 'update', concat_ws(',', {diff_sql}), NULL)",
    )
    unrevised = project(
        null_safe_join(originals, revised_ids, ["row_id"], "left_anti"),
        *("row_id", *SHEET_SCHEMA),
        version="1",
        action="'insert'",
        valid_from="stamp",
    )
    value_exprs = {name: f"IF(deleted, NULL, {name})" for name in SHEET_SCHEMA}
    return union_all(
        [project(revised_history, *VERSION_COLUMNS, **value_exprs), unrevised]
    )


def sheet_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the master sheet at ``timestamp``."""
    is_current = (F.col("valid_from") <= timestamp) & F.coalesce(
        F.col("valid_to") > timestamp, F.lit(True)
    )
    return (
        history.filter(is_current)
        .filter("action != 'delete'")
        .select("row_id", "revision_id", *SHEET_SCHEMA)
    )
