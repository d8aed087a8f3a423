"""Clean the manually maintained master sheet for reporting, recording an outcome for every row."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    split_by_ids,
    union_all,
)
from fenscope.operators.linkage import link_reentries
from fenscope.operators.numbering import propose_survey_numbers
from fenscope.operators.quality import with_rule_violations
from fenscope.operators.revisions import winning_revisions
from fenscope.operators.spelling import unambiguous_region_matches
from fenscope.operators.tidy import was_visited
from fenscope.runtime import checkpoint, scratch_table
from fenscope.schema import SURVEY_KEY, TABLE_SCHEMAS

# A visit without a position cannot be mapped, but still counts in the statistics.
TOLERATED_RULES = ("no_position",)

_COLUMNS = tuple(TABLE_SCHEMAS["site_visits"])


class CleaningResult(NamedTuple):
    """The clean ``visits``, the ``quarantined`` rows, the corrected values (``mended``) and per-row ``outcomes``."""

    visits: DataFrame
    quarantined: DataFrame
    mended: DataFrame
    outcomes: DataFrame


def _with_corrected_keys(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Apply unambiguous corrections to regions, then survey numbers, keeping the originals in ``typed_`` columns."""
    with_originals = derive_columns(
        sheet, **{f"typed_{name}": name for name in SURVEY_KEY}
    )
    region_matches = broadcast_if_small(unambiguous_region_matches(sheet, catalog))
    renamed = derive_columns(
        null_safe_join(with_originals, region_matches, ["region"], "left"),
        region="coalesce(listed_region, region)",
    )
    proposals = checkpoint(
        propose_survey_numbers(renamed)
        .filter("NOT clash")
        .select("row_id", "proposed_number")
    )
    to_renumber, unchanged = split_by_ids(renamed, proposals)
    renumbered = derive_columns(
        to_renumber.join(proposals, "row_id"), survey_number="proposed_number"
    ).drop("proposed_number")
    return unchanged.unionByName(renumbered).drop("listed_region")


def clean_sheet(
    sheet: DataFrame, revisions: DataFrame, catalog: DataFrame
) -> CleaningResult:
    """Apply revisions, correct regions and survey numbers, and filter out unvisited, invalid and duplicate rows.

    Each step runs on the output of the previous one. A row's ``outcome`` is ``deleted``, ``unvisited``,
    ``quarantined``, ``reentered`` or ``kept``; the last two also have a ``kept_row_id``. Kept visits have the
    same schema as the sheet, and a revised visit's ``received_ts`` is set to its ``revised_ts``.
    """
    effective_revisions = checkpoint(winning_revisions(revisions))
    upserts = derive_columns(
        effective_revisions.filter("change_kind != 'delete'"), received_ts="revised_ts"
    ).select(*_COLUMNS)
    revised = split_by_ids(sheet.select(*_COLUMNS), effective_revisions)[1].unionByName(
        upserts
    )
    validated = derive_columns(
        with_rule_violations(_with_corrected_keys(revised, catalog), catalog),
        visited=was_visited(),
    )
    classified = derive_columns(
        derive_columns(
            validated,
            broken_rules=F.array_except("broken_rules", F.lit(list(TOLERATED_RULES))),
        ),
        set_aside="CASE WHEN NOT visited THEN 'unvisited' WHEN size(broken_rules) > 0 THEN 'quarantined' END",
        mended=" OR ".join(
            f"{name} IS DISTINCT FROM typed_{name}" for name in SURVEY_KEY
        ),
    )
    classified = scratch_table(classified)
    valid_visits = classified.filter("set_aside IS NULL")
    duplicate_groups = checkpoint(
        project(link_reentries(valid_visits), "row_id", kept_row_id="visit_id")
    )

    active_outcomes = derive_columns(
        classified.select("row_id", "set_aside", *SURVEY_KEY, "mended").join(
            duplicate_groups, "row_id", "left"
        ),
        outcome="coalesce(set_aside, IF(row_id = kept_row_id, 'kept', 'reentered'))",
    )
    deleted_outcomes = project(
        effective_revisions.filter("change_kind = 'delete'"),
        "row_id",
        outcome="'deleted'",
        mended="false",
    )
    stack_args = ", ".join(
        f"'{name}', string(typed_{name}), string({name})" for name in SURVEY_KEY
    )
    corrections = classified.filter("mended").selectExpr(
        "row_id", f"stack(2, {stack_args}) AS (column_name, old_value, new_value)"
    )
    return CleaningResult(
        split_by_ids(
            valid_visits.select(*_COLUMNS),
            duplicate_groups.filter("row_id != kept_row_id"),
        )[1],
        classified.filter("set_aside = 'quarantined'").select(
            *_COLUMNS, "broken_rules"
        ),
        corrections.filter("old_value IS DISTINCT FROM new_value"),
        union_all([active_outcomes, deleted_outcomes]).select(
            "row_id", "outcome", "kept_row_id", *SURVEY_KEY, "mended"
        ),
    )
