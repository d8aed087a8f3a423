"""Jobs that write the data for each region's figures to ``figures/<name>`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fenscope.functions.dates import (
    DAY_LABEL_FORMAT,
    ISO_DATE_FORMAT,
    MONTH_LABEL_FORMAT,
)
from fenscope.geo.markers import place_markers
from fenscope.geo.rings import rings_to_features, recover_rings
from fenscope.operators import (
    dominance,
    figures,
    layout,
    manifests,
    revisions,
    statistics,
)
from fenscope.operators.figures import Figure
from fenscope.operators.frames import broadcast_if_small, derive_columns, key_table
from fenscope.operators.tidy import filter_region, tidy_survey
from fenscope.plans.repairs import CLEAN_VISITS
from fenscope.reporting import MANIFEST, MAP_OUTLINES, OUTLINE_PATHS, Report
from fenscope.runtime import checkpoint, run_concurrently
from fenscope.sources import outline_workbooks
from fenscope.sources.store import Store
from fenscope.sources.survey_workbooks import read_delivery
from fenscope.sources.tables import (
    read_catalog,
    read_files,
    read_outlines,
    read_sheet,
    read_table,
    read_visits,
)


def _read_report_inputs(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[str] | None,
    clean_dir: str | None = None,
) -> list[DataFrame]:
    sheet = (
        Store(spark, clean_dir).read(CLEAN_VISITS)
        if clean_dir
        else read_sheet(spark, data_dir)
    )
    filtered_inputs = (
        filter_region(df, regions)
        for df in (tidy_survey(sheet), read_catalog(spark, data_dir))
    )
    return [*filtered_inputs, read_outlines(spark, data_dir)]


def _build_region_filter(
    spark: SparkSession, regions: Sequence[str] | None
) -> DataFrame | None:
    return None if regions is None else key_table(spark, "region", regions)


def region_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] | None = None,
    pattern: str = ISO_DATE_FORMAT,
    clean_dir: str | None = None,
) -> DataFrame:
    """Write all six figures for every catalogued region, or only for ``regions``, and return the manifest.

    Also writes their titles, legend and outlines, and ``regions_without_outline``. ``pattern`` is the
    date format for bar labels. A run overwrites only the selected regions. All tables are committed
    atomically, so an interrupted run leaves the previous report intact. If ``clean_dir`` is set to the
    output directory of ``clean_master_sheet``, the cleaned visits are used instead of the master sheet.
    """
    with Store(spark, out_dir).transaction() as store:
        report = Report(
            store,
            _build_region_filter(spark, regions),
            labels=dict.fromkeys(figures.BAR_CHARTS, pattern),
        )
        return report.write(*_read_report_inputs(spark, data_dir, regions, clean_dir))


def drawable_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    regions: Sequence[str] | None = None,
    figure_names: Sequence[str] | None = None,
    abundance_pattern: str = ISO_DATE_FORMAT,
    frequency_pattern: str = DAY_LABEL_FORMAT,
    presence_pattern: str = DAY_LABEL_FORMAT,
    coverage_pattern: str = MONTH_LABEL_FORMAT,
    file_format: str = "parquet",
) -> DataFrame:
    """Export a report for a plotting tool and return a list of its bars and map panels.

    Writes the ``region_report`` tables as Parquet or CSV, with a separate date format for each bar chart,
    and writes the list to ``bars_and_panels``. A run overwrites only the selected regions and figures.
    """
    selected_figures = [
        figures.get_figure(name) for name in dict.fromkeys(figure_names or ())
    ] or figures.FIGURES
    patterns = (
        abundance_pattern,
        frequency_pattern,
        presence_pattern,
        coverage_pattern,
    )
    with Store(spark, out_dir).transaction() as store:
        report = Report(
            store,
            _build_region_filter(spark, regions),
            selected_figures,
            dict(zip(figures.BAR_CHARTS, patterns)),
            file_format,
        )
        report.write(*_read_report_inputs(spark, data_dir, regions))
        outline_paths = (
            report.read(OUTLINE_PATHS)
            if set(selected_figures) & set(figures.MAPS)
            else None
        )
        return report.publish(
            "bars_and_panels", manifests.bars_and_panels(report.marks(), outline_paths)
        )


def refresh_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Incrementally update a stored report from the revision log and identify the figures to redraw.

    Runs a full ``region_report`` first if the report in ``out_dir`` is missing or incomplete. Only regions
    that a revised row has ever belonged to are recomputed, and their tables are committed atomically. Changes
    are relative to the stored report, so a rerun reports none. See ``region_report`` for ``pattern``.
    """
    output_store = Store(spark, out_dir)
    catalog = read_catalog(spark, data_dir)
    expected_artifacts = figures.artifact_names(catalog)
    if (
        not output_store.exists(MANIFEST)
        or not expected_artifacts.subtract(
            output_store.read(MANIFEST).select(expected_artifacts.columns)
        ).isEmpty()
    ):
        region_report(spark, data_dir, output_store.folder, pattern=pattern)

    sheet = read_sheet(spark, data_dir)
    revision_log = read_table(spark, data_dir, "visit_revisions")
    affected_regions, latest_revisions = run_concurrently(
        spark,
        lambda: broadcast_if_small(
            revisions.touched_surveys(sheet, revision_log).select("region").distinct()
        ),
        lambda: checkpoint(revisions.winning_revisions(revision_log)),
    )
    revised_visits = tidy_survey(
        revisions.revision_change(latest_revisions).apply_to(revisions.unrevised(sheet))
    )
    with output_store.transaction() as store:
        report = Report(
            store, affected_regions, labels=dict.fromkeys(figures.BAR_CHARTS, pattern)
        )
        old_marks = report.marks()
        old_outlines = report.read(MAP_OUTLINES)
        report.write(
            report.within(revised_visits),
            report.within(catalog),
            read_outlines(spark, data_dir),
        )
    return manifests.figure_changes(
        output_store.read(MANIFEST),
        old_marks,
        report.marks(),
        old_outlines,
        report.read(MAP_OUTLINES),
    )


def workbooks_to_report(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    outline_source: str | None = None,
    rings: str = "single",
) -> DataFrame:
    """Build all figures from survey, catalog and outline workbooks and return the manifest with control totals.

    ``outline_source`` is the directory of the lists and vertex workbooks and defaults to ``source``. The report
    is committed atomically with ``delivered_tidy_visits``, ``rejected_workbooks``, ``unreadable_lists``,
    ``unreadable_outlines`` and ``outlines_without_file``. Invalid files do not fail the job.
    ``rings="single"`` draws each outline as one ring; ``rings="recovered"`` reconstructs its separate rings
    so that no line connects its islands.
    """
    if rings not in ("single", "recovered"):
        raise ValueError("rings must be 'single' or 'recovered'")
    outline_files = read_files(spark, outline_source or source, "outline_workbooks")
    with Store(spark, out_dir).transaction() as store:

        def ingest_visits() -> DataFrame:
            delivery = read_delivery(read_files(spark, source, "survey_workbooks"))
            store.write("rejected_workbooks", delivery.rejected)
            return store.write(
                "delivered_tidy_visits", tidy_survey(delivery.numbered_visits())
            )

        def ingest_catalog() -> DataFrame:
            entries, unreadable_files = outline_workbooks.read_region_catalog(
                outline_files
            )
            store.write("unreadable_lists", unreadable_files)
            return derive_columns(entries, entry_id="0L")

        def ingest_outlines() -> DataFrame:
            vertices, missing_outlines, unreadable_files = (
                outline_workbooks.load_outlines(outline_files)
            )
            store.write("outlines_without_file", missing_outlines)
            store.write("unreadable_outlines", unreadable_files)
            if rings == "recovered":
                return checkpoint(
                    rings_to_features(checkpoint(recover_rings(vertices)))
                )
            return checkpoint(derive_columns(vertices, feature_id="0L", ring_id="0L"))

        report = Report(store)
        manifest = report.write(
            *run_concurrently(spark, ingest_visits, ingest_catalog, ingest_outlines)
        )
    return manifests.with_value_sums(manifest, report.marks())


def _write_bar_chart_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    figure: Figure,
    pattern: str,
) -> DataFrame:
    series = figures.figure_data(
        figure, read_visits(spark, data_dir), read_catalog(spark, data_dir), pattern
    )
    return Store(spark, out_dir).write(figure.table, series, figure.order)


def _write_map_data(
    spark: SparkSession, data_dir: str, out_dir: str | None, figure: Figure
) -> DataFrame:
    points = figures.figure_data(
        figure, read_visits(spark, data_dir), read_catalog(spark, data_dir)
    )
    return Store(spark, out_dir).write(figure.table, points, figure.order)


def abundance_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Write bar chart data for abundance, stacked by species for each survey date."""
    return _write_bar_chart_data(spark, data_dir, out_dir, figures.ABUNDANCE, pattern)


def frequency_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Write bar chart data for frequency of occurrence, stacked by species for each survey date."""
    return _write_bar_chart_data(spark, data_dir, out_dir, figures.FREQUENCY, pattern)


def frequency_with_presence_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Write stacked bar chart data for frequency, with a marker for the frequency of any vegetation."""
    return _write_bar_chart_data(
        spark, data_dir, out_dir, figures.FREQUENCY_WITH_PRESENCE, pattern
    )


def relative_coverage_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Write bar chart data for cover as a percentage of the maximum possible, stacked by species."""
    return _write_bar_chart_data(
        spark, data_dir, out_dir, figures.RELATIVE_COVERAGE, pattern
    )


def codominant_map_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write map markers for each site's dominant species, with one panel per survey month."""
    return _write_map_data(spark, data_dir, out_dir, figures.DOMINANCE_MAP)


def total_cover_map_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write map markers for total cover, using one scale per region."""
    return _write_map_data(spark, data_dir, out_dir, figures.TOTAL_COVER_MAP)


def place_map_markers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Offset overlapping markers on the dominant-species map. Writes ``placed_markers`` by region."""
    figure = figures.DOMINANCE_MAP
    points = figures.figure_data(
        figure, read_visits(spark, data_dir), read_catalog(spark, data_dir)
    )
    placed_markers = Store(spark, out_dir).write(
        "placed_markers",
        place_markers(points, figures.PANEL_KEYS, figure.key),
        figure.order,
    )
    return placed_markers.select(
        *figure.key, *figures.PANEL_KEYS, "x", "y", "placed_x", "placed_y"
    )


def map_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the panel grid and marker sizes for both maps.

    Writes ``map_layout`` with the markers' coordinates, values and titles, by region and figure.
    """
    visits = read_visits(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    dominance_points, total_cover_points = run_concurrently(
        spark,
        lambda: checkpoint(figures.figure_data(figures.DOMINANCE_MAP, visits, catalog)),
        lambda: checkpoint(
            figures.figure_data(figures.TOTAL_COVER_MAP, visits, catalog)
        ),
    )
    layout_df = layout.map_layout(dominance_points, total_cover_points, visits)
    stored_df = Store(spark, out_dir).write(
        "map_layout", layout_df, ("region", "figure", "facet_position")
    )
    return stored_df.select(
        "region",
        "figure",
        "display_date",
        "site",
        "row_id",
        "species",
        *layout.LAYOUT_COLUMNS,
    )


def map_outline_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the outline layer of both maps as line segments for each panel."""
    visits, catalog, outlines = _read_report_inputs(spark, data_dir, None)
    outline_paths = figures.map_outline_paths(
        figures.vegetated_surveys(visits), catalog, figures.outline_segments(outlines)
    )
    return Store(spark, out_dir).write(OUTLINE_PATHS, outline_paths, ["region"])


def facet_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate each region's outline for every survey shown on its maps."""
    markers = dominance.top_species_per_site(
        read_visits(spark, data_dir), "lowest", ["survey_number"]
    )
    return figures.facet_outlines(
        markers, read_catalog(spark, data_dir), read_outlines(spark, data_dir)
    )


def species_legend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legend entries for each region's charts, flagging the species ever recorded there."""
    return figures.species_legend(
        statistics.survey_statistics(read_visits(spark, data_dir))
    )


def dominant_species(
    spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Find the species with the highest cover at each vegetated site in each survey month."""
    return dominance.dominant_species(
        filter_region(read_visits(spark, data_dir), regions), "highest"
    )


def weakest_species(
    spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Find the species with the lowest cover among those present at each site in each survey month."""
    return dominance.dominant_species(
        filter_region(read_visits(spark, data_dir), regions), "lowest"
    )


def codominant_species(
    spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Find all species tied for a site's highest cover, offsetting their markers to avoid overlap."""
    return dominance.codominant_species(
        filter_region(read_visits(spark, data_dir), regions)
    )


def site_cover_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all species by cover at each site in each survey month."""
    return dominance.site_cover_ranks(read_visits(spark, data_dir))
