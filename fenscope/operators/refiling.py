"""Infer a visit's region from its location and date.

Fuzzy matching is not enough: region codes differ by single digits, so a typo often gives another valid code, and a
null code matches nothing. However, crews survey a region in a day or two, so a visit inside its outline, on a day when
other rows were recorded there, almost certainly belongs to it. Those supporting rows are counted as ``witnesses``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.operators.catalog import latest_catalog_entries
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.spelling import MAX_EDIT_DISTANCE, edit_distance
from fenscope.runtime import scratch_table

_FIELD_DAY_KEYS = ("outline_name", "visit_date")


def propose_region_corrections(
    visits: DataFrame,
    containing_outlines: DataFrame,
    catalog: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Propose a region for each visit outside its own region's outline with supporting rows in another catalog region.

    ``containing_outlines`` pairs each ``row_id`` with every ``outline_name`` that contains it. The ``proposed_region``
    is chosen from ``n_candidates`` regions by lowest edit distance, then most ``witnesses``, then name. ``finding``
    classifies the code as ``missing``, ``misspelt`` (not in the catalog and within ``max_distance``) or else ``misfiled``.

    A proposal is ``sure`` if there is one candidate and the code is null, differs only in case or surrounding spaces,
    or was used within that outline on no other day. This leaves sites on a neighbour's boundary for manual review.
    """
    region_outlines = project(
        latest_catalog_entries(catalog),
        "region",
        own_outline="outline_name",
        listed="true",
    )
    dated_visits = drop_null_rows(visits, "visit_date").select(
        "row_id", "region", "visit_date"
    )
    located = scratch_table(
        null_safe_join(
            dated_visits.join(containing_outlines, "row_id"),
            region_outlines,
            ["region"],
            "left",
        )
    )
    in_region = located.filter("outline_name = own_outline")
    out_of_region = scratch_table(
        located.join(in_region.select("row_id"), "row_id", "left_anti")
    )

    # Rank candidates once per distinct region code, outline and day, then join the result back to the rows.
    distinct_keys = out_of_region.select("region", *_FIELD_DAY_KEYS).distinct()
    day_counts = summarise(distinct_keys, ["region", "outline_name"], n_days="count(*)")
    support_counts = summarise(
        derive_columns(in_region, candidate="region"),
        ("candidate", *_FIELD_DAY_KEYS),
        n="count(*)",
    )
    best_per_key = summarise(
        null_safe_join(
            null_safe_join(distinct_keys, support_counts, _FIELD_DAY_KEYS),
            day_counts,
            ["region", "outline_name"],
        ),
        ("region", *_FIELD_DAY_KEYS),
        choice=f"min(struct({edit_distance('region', 'candidate')} AS distance, -n AS fewer, candidate, n_days))",
        options="count(*)",
    )
    best_per_visit = summarise(
        null_safe_join(out_of_region, best_per_key, ("region", *_FIELD_DAY_KEYS)),
        ("row_id", "region", "visit_date", "listed"),
        best="min(choice)",
        n_candidates="sum(options)",
    )
    return project(
        best_per_visit,
        "row_id",
        "visit_date",
        "region",
        "n_candidates",
        proposed_region="best.candidate",
        distance="best.distance",
        witnesses="-best.fewer",
        finding=f"""CASE WHEN region IS NULL THEN 'missing'
            WHEN listed IS NULL AND best.distance <= {max_distance} THEN 'misspelt' ELSE 'misfiled' END""",
        sure="n_candidates = 1 AND (region IS NULL OR best.distance = 0 OR best.n_days = 1)",
    )
