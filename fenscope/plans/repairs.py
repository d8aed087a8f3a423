"""Jobs that detect and correct data entry errors in manually maintained sheets, lists and outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fenscope.geo import intersections, overlaps, polygons, rings
from fenscope.geo.outlines import build_outlines
from fenscope.geo.overlay import find_containing_outlines
from fenscope.models import reentries
from fenscope.operators import cleaning, linkage, numbering, refiling, spelling
from fenscope.operators.frames import (
    derive_columns,
    drop_null_rows,
    summarise,
    union_all,
)
from fenscope.operators.tidy import drop_unvisited, tidy_survey
from fenscope.runtime import checkpoint, run_concurrently, path_exists, scratch_table
from fenscope.schema import SURVEY_KEY, VERTEX_KEY
from fenscope.sources.outline_workbooks import load_outlines
from fenscope.sources.store import Store
from fenscope.sources.tables import (
    read_catalog,
    read_files,
    read_outlines,
    read_sheet,
    read_table,
    get_table_path,
)

CLEAN_VISITS = "clean_visits"


def _load_delivered_outlines(spark: SparkSession, source: str) -> DataFrame:
    return load_outlines(read_files(spark, source, "outline_workbooks"))[0]


def _next_revision_id(spark: SparkSession, data_dir: str) -> int:
    if not path_exists(spark, get_table_path(data_dir, "visit_revisions")):
        return 1
    return (
        read_table(spark, data_dir, "visit_revisions")
        .selectExpr("max(revision_id)")
        .first()[0]
        or 0
    ) + 1


def match_misspelt_names(
    spark: SparkSession, data_dir: str, max_distance: int = spelling.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Suggest the closest known names, by edit distance, for unmatched region codes and outline names."""
    inputs = (
        reader(spark, data_dir) for reader in (read_sheet, read_catalog, read_outlines)
    )
    return spelling.misspelt_names(*inputs, max_distance)


def refile_visits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_distance: int = spelling.MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Propose corrections for missing, misspelt or incorrect region codes, based on visit location and date.

    Writes high-confidence proposals to ``region_revisions``, with IDs that continue from the revision log so
    they can be appended to it. Writes the remaining proposals to ``regions_to_review``.
    """
    sheet = read_sheet(spark, data_dir)
    visits = drop_null_rows(tidy_survey(sheet), "lat_dd", "long_dd")
    containing_outlines = find_containing_outlines(
        visits, read_outlines(spark, data_dir)
    )
    catalog = read_catalog(spark, data_dir)
    proposals = scratch_table(
        refiling.propose_region_corrections(
            visits, containing_outlines, catalog, max_distance
        )
    )
    first_revision_id = _next_revision_id(spark, data_dir)
    upserts = numbering.proposals_to_revisions(
        sheet, proposals.filter("sure"), first_revision_id, region="proposed_region"
    )
    with Store(spark, out_dir).transaction() as store:
        run_concurrently(
            spark,
            lambda: store.write("region_revisions", upserts),
            lambda: store.write("regions_to_review", proposals.filter("NOT sure")),
        )
    return proposals


def repair_survey_numbers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Propose the minimal set of corrections that puts each region's survey numbers in date order.

    Writes non-conflicting proposals to ``survey_number_revisions``, with IDs that continue from the revision log
    so they can be appended to it. Proposals that conflict with another row go to ``survey_numbers_to_review``.
    """
    sheet = read_sheet(spark, data_dir)
    proposals = checkpoint(numbering.propose_survey_numbers(sheet))
    upserts = numbering.proposals_to_revisions(
        sheet, proposals.filter("NOT clash"), _next_revision_id(spark, data_dir)
    )
    with Store(spark, out_dir).transaction() as store:
        run_concurrently(
            spark,
            lambda: store.write("survey_number_revisions", upserts),
            lambda: store.write(
                "survey_numbers_to_review",
                proposals.filter("clash"),
                by=numbering.FIELD_DAY_KEYS,
            ),
        )
    return proposals


def link_reentered_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group duplicate records of the same visit, tolerating one typo. Writes ``visit_groups``."""
    groups = linkage.link_reentries(drop_unvisited(read_sheet(spark, data_dir)))
    return Store(spark, out_dir).write("visit_groups", groups)


def probable_reentries(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_probability: float = reentries.MIN_PROBABILITY,
) -> DataFrame:
    """Group likely duplicate visits using probabilistic record linkage, tolerating multiple typos.

    Writes ``probable_visit_groups``, the fitted ``linkage_weights``, and ``reentry_links`` with match probabilities.
    Linked rows with different times may be a revisit, so those links are left for manual review and not used to group.
    """
    linkage_result = reentries.link_by_probability(
        drop_unvisited(read_sheet(spark, data_dir)), min_probability
    )
    with Store(spark, out_dir).transaction() as store:
        groups, *_ = run_concurrently(
            spark,
            lambda: store.write("probable_visit_groups", linkage_result.groups),
            lambda: store.write("reentry_links", linkage_result.links),
            lambda: store.write("linkage_weights", linkage_result.weights),
        )
    return groups


def clean_master_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the master sheet for reporting and return the outcome of each row.

    Writes ``clean_visits``, which can be used as input to ``region_report``, plus ``quarantined_visits``,
    ``mended_values`` and ``row_outcomes``. All four are committed atomically, so an interrupted run leaves
    the previous versions intact.
    """
    revisions = read_table(spark, data_dir, "visit_revisions")
    cleaned = cleaning.clean_sheet(
        read_sheet(spark, data_dir), revisions, read_catalog(spark, data_dir)
    )
    with Store(spark, out_dir).transaction() as store:
        outcomes, *_ = run_concurrently(
            spark,
            lambda: store.write("row_outcomes", cleaned.outcomes),
            lambda: store.write(CLEAN_VISITS, cleaned.visits, by=SURVEY_KEY),
            lambda: store.write("quarantined_visits", cleaned.quarantined),
            lambda: store.write("mended_values", cleaned.mended),
        )
    return outcomes


def outline_crossings(
    spark: SparkSession, data_dir: str, workbooks: str | None = None
) -> DataFrame:
    """Find all points where stored or delivered outlines self-intersect or cross each other.

    ``workbooks`` is the directory of delivered outlines and defaults to ``data_dir``.
    """
    stored_outlines = derive_columns(read_outlines(spark, data_dir), source="'stored'")
    delivered_outlines = derive_columns(
        _load_delivered_outlines(spark, workbooks or data_dir),
        source="'delivered'",
        feature_id="0L",
        ring_id="0L",
    )
    columns = ("source", *VERTEX_KEY, "lon", "lat")
    return intersections.find_outline_crossings(
        stored_outlines.select(*columns).union(
            checkpoint(delivered_outlines.select(*columns))
        )
    )


def outline_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap area of each pair of stored outlines or GIS layers, even where no edges cross.

    Overlaps within a source reveal regions that cover the same area. Overlaps across sources match each layer to
    its stored outline, regardless of name.
    """
    layers, _ = build_outlines(read_table(spark, data_dir, "boundary_features"))
    tagged_vertices = union_all(
        derive_columns(
            df, outline_name=f"struct('{source}' AS source, outline_name AS outline)"
        )
        for source, df in {
            "stored": read_outlines(spark, data_dir),
            "layer": layers,
        }.items()
    ).select(*VERTEX_KEY, "lon", "lat")
    name_exprs = (
        f"{side}.{field} AS {field}_{side}"
        for side in "ab"
        for field in ("source", "outline")
    )
    return overlaps.outline_overlaps(scratch_table(tagged_vertices)).selectExpr(
        *name_exprs, "shared_ha", "share_a", "share_b"
    )


def repair_outlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild unclosed, reversed, degenerate and self-intersecting outlines as valid polygons.

    Writes ``repaired_outlines``, organised for lookup by name in vertex order, and ``outlines_without_ground``.
    Returns the area, perimeter and bounding box of each repaired ring.
    """
    stored_outlines = read_outlines(spark, data_dir)
    vertices, ring_metrics = polygons.repair_outlines(stored_outlines)
    empty_outlines = summarise(
        stored_outlines, ["outline_name"], n_vertices="count(*)"
    ).join(ring_metrics, "outline_name", "left_anti")
    with Store(spark, out_dir).transaction() as store:
        run_concurrently(
            spark,
            lambda: store.write("repaired_outlines", vertices, by=VERTEX_KEY),
            lambda: store.write("outlines_without_ground", empty_outlines),
        )
    return ring_metrics


def recover_outline_rings(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Reconstruct the rings and holes that vertex workbooks do not preserve.

    Writes ``open_rings`` and ``recovered_outlines``, which has the layout of the stored outlines with one
    feature per exterior ring and its holes. Returns every vertex with its assigned ring.
    """
    ring_vertices = checkpoint(
        rings.recover_rings(_load_delivered_outlines(spark, source))
    )
    with Store(spark, out_dir).transaction() as store:
        run_concurrently(
            spark,
            lambda: store.write(
                "recovered_outlines",
                rings.rings_to_features(ring_vertices),
                by=VERTEX_KEY,
            ),
            lambda: store.write("open_rings", rings.open_rings(ring_vertices)),
        )
    return ring_vertices
