"""Record linkage: group sheet rows that describe the same visit, allowing for a typo in a re-entry.

Rows are linked if their timestamps are equal and they differ in at most one other column. This needs no pairwise
comparison. Exact duplicates are collapsed into one *version*. Two versions that differ in one column must match
on one whole half of their columns, which prunes most candidates. The rest get one blocking key per column, a
fingerprint of all the other columns, and each is linked to the first version that shares a key. The cost is linear
in the row count, regardless of how many rows share a timestamp or a visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    filter_duplicate_keys,
    split_by_ids,
    summarise,
)
from fenscope.operators.graphs import connected_components
from fenscope.operators.tidy import cover_null_to_zero, fingerprint
from fenscope.runtime import checkpoint
from fenscope.schema import SHEET_SCHEMA, SPECIES

COMPARED_COLUMNS = tuple(name for name in SHEET_SCHEMA if name != "visit_ts")

# Alternate the columns so that each half includes a name, a coordinate and some readings.
_HALF_FINGERPRINTS = {
    f"{name}_{half}": expr
    for half in (0, 1)
    for name, expr in fingerprint(("visit_ts", *COMPARED_COLUMNS[half::2])).items()
}


def group_exact_duplicates(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``version`` (the lowest ``row_id`` of its exact duplicates) and each version's ``n_copies``."""
    fingerprints = checkpoint(project(visits, "row_id", **_HALF_FINGERPRINTS))
    # Prefilter on one short hash, so that full fingerprints are shuffled only for likely duplicates.
    hashes = project(
        fingerprints, "row_id", short=f"xxhash64({', '.join(_HALF_FINGERPRINTS)})"
    )
    candidates, singletons = split_by_ids(
        fingerprints, filter_duplicate_keys(hashes, "short")
    )
    versions = checkpoint(
        summarise(
            candidates,
            list(_HALF_FINGERPRINTS),
            version="min(row_id)",
            n_copies="count(*)",
        )
    )
    row_versions = checkpoint(
        null_safe_join(candidates, versions, list(_HALF_FINGERPRINTS)).select(
            "row_id", "version"
        )
    )
    singletons = derive_columns(singletons, version="row_id", n_copies="1L")
    return row_versions.union(singletons.select(row_versions.columns)), versions.union(
        singletons.select(versions.columns)
    )


def assign_visit_ids(
    row_versions: DataFrame, versions: DataFrame, linked: DataFrame
) -> DataFrame:
    """Return each row's ``visit_id`` and ``n_entries``, plus any other ``linked`` columns for its ``version``."""
    clustered = derive_columns(
        versions.select("version", "n_copies").join(linked, "version", "left"),
        visit_id="coalesce(visit_id, version)",
    )
    with_counts = null_safe_join(
        clustered,
        summarise(clustered, ["visit_id"], n_entries="sum(n_copies)"),
        ["visit_id"],
    )
    extra_columns = linked.drop("version", "visit_id").columns
    return null_safe_join(row_versions, with_counts, ["version"]).select(
        "row_id", "visit_id", "n_entries", *extra_columns
    )


def _filter_half_matches(versions: DataFrame) -> DataFrame:
    """Return the versions that may match another on half their columns; hash collisions create no false links."""
    half_hashes = project(
        versions, row_id="version", half="explode(array(print_high_0, print_low_1))"
    )
    return filter_duplicate_keys(half_hashes, "half")


def _near_duplicate_links(candidates: DataFrame) -> DataFrame:
    """Return edges from each candidate to the first candidate that matches it in all but one column."""
    column_hash_exprs = {
        name: f"array({', '.join(f'xxhash64({seed}, {i}, {c} IS NULL, {c})' for i, c in enumerate(COMPARED_COLUMNS))})"
        for seed, name in enumerate(("highs", "lows"))
    }
    row_hash_exprs = {
        f"all_{name}": f"aggregate({name}, 0L, (total, cell) -> total ^ cell)"
        for name in column_hash_exprs
    }
    cell_hashes = project(
        candidates, "row_id", "visit_ts", **column_hash_exprs, **row_hash_exprs
    ).selectExpr(
        "row_id",
        "visit_ts",
        *row_hash_exprs,
        "inline(arrays_zip(highs, lows)) AS (own_high, own_low)",
    )
    blocking_key = ("visit_ts", "high", "low")
    keyed = project(
        cell_hashes,
        "visit_ts",
        a="row_id",
        high="all_highs ^ own_high",
        low="all_lows ^ own_low",
    )
    duplicate_keys = summarise(keyed, blocking_key, b="min(a)", n="count(*)").filter(
        "n > 1"
    )
    return null_safe_join(keyed, duplicate_keys, blocking_key).select("a", "b")


def link_reentries(visits: DataFrame) -> DataFrame:
    """Return each row's ``visit_id`` (the first row of its connected component) and that component's ``n_entries``.

    ``differing_columns`` lists the columns in which the row differs from that first row. A null score is treated as 0;
    all other comparisons, including the timestamp, are null-safe. A revisit at a different time is never linked.
    """
    filled = cover_null_to_zero(visits.select("row_id", *SHEET_SCHEMA), SPECIES)
    row_versions, versions = group_exact_duplicates(filled)
    candidates = checkpoint(split_by_ids(filled, _filter_half_matches(versions))[0])
    components = project(
        connected_components(_near_duplicate_links(candidates)),
        version="node",
        visit_id="root",
    )

    values_struct = f"struct({', '.join(COMPARED_COLUMNS)})"
    pairs = components.join(
        project(candidates, version="row_id", own=values_struct), "version"
    )
    pairs = null_safe_join(
        pairs,
        project(candidates, visit_id="row_id", original=values_struct),
        ["visit_id"],
    )
    diff_sql = ", ".join(
        f"IF(own.{name} <=> original.{name}, NULL, '{name}')"
        for name in sorted(COMPARED_COLUMNS)
    )
    linked = project(
        pairs, "version", "visit_id", differing_columns=f"concat_ws(',', {diff_sql})"
    )
    return assign_visit_ids(row_versions, versions, linked).fillna(
        {"differing_columns": ""}
    )
