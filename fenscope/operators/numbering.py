"""Correct manually entered survey numbers so they follow date order, changing as few rows as possible.

Each field day of a region gets one number, and numbers never decrease. The unchanged rows therefore form the
maximum-weight monotone chain through the region's row counts per day and number. Rows are aggregated to those
counts before being collected, so the data per region is bounded by its number of days and surveys.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.dates import visit_date
from fenscope.operators.frames import (
    array_udf,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.groups import SlicedGroupWindows
from fenscope.schema import SHEET_SCHEMA, SITE

FIELD_DAY_KEYS = ("region", "visit_date")


def max_weight_monotone_chain(
    days: np.ndarray, numbers: np.ndarray, weights: np.ndarray
) -> list[int]:
    """Return the indices of the maximum-weight chain with increasing days and non-decreasing numbers.

    Ties prefer the lowest number, then the latest day. Days are processed in reverse order. A Fenwick tree over
    the numbers, in descending order, stores the best chain starting at or above each number. Within a day, lower
    numbers are processed first, so a chain never contains two entries from the same day.
    """
    unique_numbers, ranks = np.unique(-numbers.astype(np.int64), return_inverse=True)
    empty_chain = (0, 0, 0, -1)
    tree = [empty_chain] * (len(unique_numbers) + 1)
    successors = {}
    best = empty_chain
    for i in np.lexsort((numbers, -days)).tolist():
        rank = node = int(ranks[i]) + 1
        best_suffix = empty_chain
        while node:
            best_suffix = max(best_suffix, tree[node])
            node = node & (node - 1)
        chain, successors[i] = (
            best_suffix[0] + int(weights[i]),
            rank,
            int(days[i]),
            i,
        ), best_suffix[-1]
        best, node = max(best, chain), rank
        while node < len(tree):
            tree[node], node = max(tree[node], chain), node + (node & -node)
    path = [best[-1]]
    while path[-1] >= 0:
        path.append(successors[path[-1]])
    return path[:-1]


def label_days(
    field_days: np.ndarray, days: np.ndarray, numbers: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray]:
    """Forward-fill the chain's numbers over ``field_days``; days before the chain get the lowest number overall."""
    chain = max_weight_monotone_chain(days, numbers, weights)
    return (
        np.append(numbers.min(), numbers[chain])[
            np.searchsorted(days[chain], field_days, "right")
        ],
    )


def propose_day_numbers(dated_visits: DataFrame) -> DataFrame:
    """Return the ``proposed_number`` of each field day, for regions with at least one survey number."""
    counts = derive_columns(
        summarise(dated_visits, (*FIELD_DAY_KEYS, "survey_number"), n="count(*)"),
        day="unix_date(visit_date)",
    )
    regions = summarise(
        counts,
        ["region"],
        days="collect_set(day)",
        tallies="collect_list(struct(day, survey_number, n)) FILTER (WHERE survey_number IS NOT NULL)",
    )
    labels = array_udf(label_days, "numbers array<int>")(
        "days", "tallies.day", "tallies.survey_number", "tallies.n"
    )
    labelled = derive_columns(regions.filter("size(tallies) > 0"), found=labels)
    days = labelled.selectExpr(
        "region", "inline(arrays_zip(days, found.numbers)) AS (day, proposed_number)"
    )
    return project(
        days, "region", "proposed_number", visit_date="date_from_unix_date(day)"
    )


def propose_survey_numbers(sheet: DataFrame) -> DataFrame:
    """Return the sheet rows whose survey number is null or differs from their day's ``proposed_number``.

    Rows without a region or timestamp are ignored. Ties go to the numbering that is lower on the first day
    where they differ. ``clash`` flags rows for manual review when their site already has a row with the
    proposed number, for example because two surveys share a day or the date itself is wrong.
    """
    dated_visits = drop_null_rows(sheet, "region", "visit_ts").select(
        "row_id", *SITE, visit_date().alias("visit_date"), "survey_number"
    )
    mismatched = null_safe_join(
        dated_visits, propose_day_numbers(dated_visits), FIELD_DAY_KEYS
    ).filter("survey_number IS DISTINCT FROM proposed_number")
    existing_numbers = project(
        drop_null_rows(dated_visits, "site", "survey_number"),
        *SITE,
        proposed_number="survey_number",
        clash="true",
    )
    return null_safe_join(
        mismatched, existing_numbers.distinct(), (*SITE, "proposed_number"), "left"
    ).fillna({"clash": False})


def proposals_to_revisions(
    sheet: DataFrame, proposals: DataFrame, first_id: int, **column_mapping: str
) -> DataFrame:
    """Convert proposals to upserts for the revision log, numbered from ``first_id`` in ``row_id`` order.

    ``column_mapping`` maps a sheet column to the ``proposals`` column that replaces it, by default the survey number.
    Each upsert is timestamped with its row's ``received_ts``, so any later manual revision takes precedence.
    """
    column_mapping = column_mapping or {"survey_number": "proposed_number"}
    numbered = SlicedGroupWindows(("change_kind",)).with_position(
        project(proposals, "row_id", *column_mapping.values(), change_kind="'upsert'"),
        ["row_id"],
        "place",
    )
    revisions = derive_columns(
        sheet.join(numbered, "row_id"),
        revision_id=F.col("place") + (first_id - 1),
        revised_ts="received_ts",
        **column_mapping,
    )
    return revisions.select(
        "revision_id", "row_id", "change_kind", "revised_ts", *SHEET_SCHEMA
    )
