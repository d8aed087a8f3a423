"""Operators for the manually maintained catalog of reported regions, their display names and outlines.

The catalog grows with the number of regions, so it never gets a broadcast hint. Spark broadcasts it
automatically when it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.tidy import was_visited


def latest_catalog_entries(catalog: DataFrame) -> DataFrame:
    """Return the latest entry for each listed region. A null display name defaults to the region code.

    The result can be used in place of the catalog wherever superseded entries are not needed.
    """
    if "entry_id" not in catalog.columns:
        return catalog
    return summarise(
        drop_null_rows(catalog, "region"),
        ["region"],
        outline_name="trim(max_by(outline_name, entry_id))",
        display_name="coalesce(max_by(display_name, entry_id), region)",
        n_entries="count(*)",
    )


def attach_catalog(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows of listed regions and add ``outline_name`` and ``display_name``."""
    return null_safe_join(
        df, latest_catalog_entries(catalog).drop("n_entries"), ["region"]
    )


def attach_catalog_to_summaries(summaries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like :func:`attach_catalog`, but for per-survey or per-panel rows, which are not skewed by region.

    A plain join reuses the catalog's partitioning and preserves it for downstream windows over regions.
    """
    return summaries.join(latest_catalog_entries(catalog).drop("n_entries"), "region")


def listed_outline_names(catalog: DataFrame) -> DataFrame:
    """Return the distinct outline names in the catalog, including those of superseded entries."""
    return project(
        drop_null_rows(catalog, "outline_name"), outline_name="trim(outline_name)"
    ).distinct()


def outline_sizes(catalog: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the latest catalog entries with the vertex count of each entry's outline."""
    vertex_counts = summarise(outlines, ["outline_name"], n_vertices="count(*)")
    return (
        latest_catalog_entries(catalog)
        .join(vertex_counts, "outline_name", "left")
        .fillna(0, ["n_vertices"])
    )


def catalog_coverage_audit(
    raw: DataFrame, catalog: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Report for every known region what, if anything, prevents its figures and maps from being generated."""
    visit_counts = summarise(
        drop_null_rows(raw, "region"), ["region"], n_visits=F.count_if(was_visited())
    )
    regions = visit_counts.join(
        outline_sizes(catalog, outlines), "region", "full"
    ).fillna(0)
    return derive_columns(
        regions.select("region", "n_visits", "n_entries", "outline_name", "n_vertices"),
        finding="""CASE WHEN n_entries = 0 THEN 'not_listed'
                        WHEN n_visits = 0 THEN 'no_visits'
                        WHEN n_vertices = 0 THEN 'no_outline'
                        ELSE 'ok' END""",
    )
