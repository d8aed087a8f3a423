"""Individual pipeline steps behind the figures, each runnable standalone on the full master sheet.

Use these to debug an incorrect bar or marker by inspecting any intermediate DataFrame between the
master sheet and the figure. Steps are listed in the order the report applies them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fenscope.functions import dates
from fenscope.geo import outlines, projection
from fenscope.operators import catalog, dominance, figures, statistics, tidy
from fenscope.operators.dominance import SITE_MONTH
from fenscope.operators.frames import project
from fenscope.schema import SITE_SURVEY_KEY, SPECIES, SURVEY_KEY, VERTEX_KEY
from fenscope.sources.store import Store
from fenscope.sources.tables import (
    read_catalog,
    read_outlines,
    read_sheet,
    read_table,
    read_visits,
)

_VISIT_COLUMNS = ("row_id", *SITE_SURVEY_KEY)
_SCORE_COLUMNS = (*SITE_MONTH, "row_id", "species", "cover")
_SERIES_KEY = (*SURVEY_KEY, "species")


def _read_species_scores(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SPECIES
) -> DataFrame:
    visits_df = read_visits(spark, data_dir).select("row_id", *columns)
    return tidy.species_long(visits_df, columns).drop("species_ord")


def _compute_survey_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.survey_statistics(read_visits(spark, data_dir))


def _read_features_with_crs(spark: SparkSession, data_dir: str) -> DataFrame:
    return projection.with_crs(read_table(spark, data_dir, "boundary_features"))


def drop_unvisited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out unvisited rows and return the remaining rows with their status."""
    return tidy.drop_unvisited(read_sheet(spark, data_dir)).select(
        *_VISIT_COLUMNS, "sav_status"
    )


def visit_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's timestamp and its UTC date."""
    return read_visits(spark, data_dir).select("row_id", "visit_ts", "visit_date")


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's calendar year, month and day."""
    return project(read_visits(spark, data_dir), "row_id", **dates.date_parts())


def date_label(
    spark: SparkSession, data_dir: str, pattern: str = dates.DAY_LABEL_FORMAT
) -> DataFrame:
    """Return each visit's date formatted with ``pattern``."""
    label_col = dates.date_label("visit_date", pattern)
    return project(read_visits(spark, data_dir), "row_id", date_label=label_col)


def cell_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable cell name of each visited region."""
    return read_visits(spark, data_dir).select("region", "cell_name").distinct()


def filter_region(
    spark: SparkSession, data_dir: str, regions: Sequence[str] | None = None
) -> DataFrame:
    """Return the visits in ``regions``, defaulting to the region with the most rows in the sheet."""
    sheet_df = read_sheet(spark, data_dir)
    selected_regions = [tidy.busiest_region(sheet_df)] if regions is None else regions
    return tidy.filter_region(tidy.drop_unvisited(sheet_df), selected_regions).select(
        *_VISIT_COLUMNS
    )


def attach_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join visits to the region catalog for outline and display names, dropping unmatched visits."""
    visits_df = read_visits(spark, data_dir).select("row_id", "region")
    return catalog.attach_catalog(visits_df, read_catalog(spark, data_dir))


def filter_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that have a latitude and can therefore be mapped."""
    return tidy.filter_located(read_visits(spark, data_dir)).select(
        *_VISIT_COLUMNS, "lat_dd", "long_dd"
    )


def select_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the visit columns used by the maps."""
    return tidy.select_observations(read_visits(spark, data_dir))


def exclude_species(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ("TOTAL_SAV",)
) -> DataFrame:
    """Return the submerged vegetation scores in long format, excluding the species in ``names``."""
    return tidy.exclude_species(
        _read_species_scores(spark, data_dir, (*SPECIES, "total_sav")), names
    )


def cover_null_to_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cover scores with nulls replaced by 0, as used to compare duplicates."""
    return tidy.cover_null_to_zero(_read_species_scores(spark, data_dir))


def cover_zero_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cover scores with 0 replaced by null, as used for counting and ranking."""
    return tidy.cover_zero_to_null(_read_species_scores(spark, data_dir))


def presence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each visit recorded any vegetation."""
    return tidy.with_presence_flag(read_visits(spark, data_dir)).select(
        *_VISIT_COLUMNS, "present"
    )


def presence_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey's distinct visit count and the proportion of those visits with vegetation."""
    return statistics.presence_frequency(read_visits(spark, data_dir))


def species_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of each survey's rows in which each species is present."""
    frequency_columns = ("survey_date", "n_visits", "n_present", "frequency")
    return _compute_survey_statistics(spark, data_dir).select(
        *_SERIES_KEY, *frequency_columns
    )


def species_abundance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of cover scores per survey and species."""
    return _compute_survey_statistics(spark, data_dir).select(*_SERIES_KEY, "abundance")


def relative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' abundance as a percentage of the maximum possible."""
    return _compute_survey_statistics(spark, data_dir).select(
        *_SERIES_KEY, "relative_coverage"
    )


def attach_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each species' frequency to its survey's overall vegetation frequency."""
    frequency_df = _compute_survey_statistics(spark, data_dir).select(
        *_SERIES_KEY, "frequency"
    )
    return statistics.attach_presence(frequency_df, presence_frequency(spark, data_dir))


def survey_axis_order(
    spark: SparkSession, data_dir: str, pattern: str = dates.ISO_DATE_FORMAT
) -> DataFrame:
    """Return each survey's label and position on its region's date axis."""
    surveys_df = (
        _compute_survey_statistics(spark, data_dir)
        .select(*SURVEY_KEY, "survey_date")
        .distinct()
    )
    return figures.survey_axis_order(surveys_df, pattern)


def stack_offsets(
    spark: SparkSession, data_dir: str, value: str = "abundance"
) -> DataFrame:
    """Return the lower and upper bounds of each species' stacked bar segment, for all regions."""
    bars_df = figures.stack_offsets(
        figures.survey_axis_order(_compute_survey_statistics(spark, data_dir)), value
    )
    return bars_df.select(*_SERIES_KEY, "x_position", value, "ymin", "ymax")


def display_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month label used for each visit on the maps."""
    labelled_df = dominance.display_date(read_visits(spark, data_dir))
    return labelled_df.select(*_VISIT_COLUMNS, "visit_date", "display_date")


def site_total_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total cover per site and month label, including unvegetated sites."""
    return dominance.site_total_cover(read_visits(spark, data_dir))


def cover_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row number of each present species within its site and month, ordered by cover."""
    return dominance.site_cover_ranks(read_visits(spark, data_dir)).select(
        *_SCORE_COLUMNS, "cover_order"
    )


def cover_min_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank of each cover score within its site and month, with ties sharing a rank."""
    return dominance.site_cover_ranks(read_visits(spark, data_dir)).select(
        *_SCORE_COLUMNS, "cover_rank"
    )


def top_species_per_site(
    spark: SparkSession, data_dir: str, pick: str = "highest"
) -> DataFrame:
    """Return one cover score per vegetated site and month, selected according to ``pick``."""
    top_species_df = dominance.top_species_per_site(
        read_visits(spark, data_dir), pick, details=()
    )
    return top_species_df.select(*_SCORE_COLUMNS)


def top_species_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked cover scores per site and month, including ties."""
    return dominance.top_species_with_ties(read_visits(spark, data_dir)).select(
        *_SCORE_COLUMNS
    )


def tie_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tied markers per site and month."""
    top_species_df = dominance.top_species_with_ties(read_visits(spark, data_dir))
    return top_species_df.filter("tie_order = 1").select(*SITE_MONTH, "tie_count")


def tie_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement order of each site's tied markers."""
    return dominance.top_species_with_ties(read_visits(spark, data_dir)).select(
        *_SCORE_COLUMNS, "tie_order"
    )


def snap_coordinates(
    spark: SparkSession, data_dir: str, digits: int = dominance.MAP_DIGITS
) -> DataFrame:
    """Return the original and rounded map coordinates of each visit that has a location."""
    located_df = tidy.select_observations(
        tidy.filter_located(read_visits(spark, data_dir))
    )
    return dominance.snap_coordinates(located_df.select("row_id", "lon", "lat"), digits)


def tie_offsets(
    spark: SparkSession, data_dir: str, step: float = dominance.TIE_STEP_DEGREES
) -> DataFrame:
    """Return each marker's coordinates after offsetting tied markers by ``step`` degrees."""
    markers_df = dominance.codominant_species(read_visits(spark, data_dir), step=step)
    return markers_df.select("row_id", "species", "tie_count", "tie_order", "x", "y")


def survey_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surveys that appear on the maps, with their facet labels."""
    return figures.survey_facets(figures.site_markers(read_visits(spark, data_dir)))


def facet_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order of each region's facets on the total cover map."""
    return figures.facet_order(figures.site_markers(read_visits(spark, data_dir)))


def outline_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the GIS layers into one row per vertex, with drawing order and source CRS coordinates."""
    features_df = read_table(spark, data_dir, "boundary_features")
    return outlines.explode_vertices(features_df).select(*VERTEX_KEY, "x", "y")


def vertex_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex of the GIS layers with its coordinate reference system (CRS)."""
    return project(
        outlines.explode_vertices(_read_features_with_crs(spark, data_dir)),
        *VERTEX_KEY,
        "x",
        "y",
        crs_kind="CASE crs.geographic WHEN true THEN 'geographic' WHEN false THEN 'transverse_mercator' END",
        central_meridian="crs.central_meridian",
        unit_m="crs.unit_m",
    )


def reproject_to_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject all vertices with a supported CRS to longitude/latitude, including uncatalogued outlines."""
    vertices_df, _ = outlines.build_outlines(
        read_table(spark, data_dir, "boundary_features")
    )
    return vertices_df


def artifact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output name and title of each figure for each catalogued region."""
    return figures.artifact_names(read_catalog(spark, data_dir))


def write_outlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the stored outlines to ``exports/outlines``, sorted in drawing order."""
    outlines_df = read_outlines(spark, data_dir)
    return Store(spark, out_dir).write(
        "exports/outlines", outlines_df, VERTEX_KEY, file_format
    )


def write_figure_data(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chart: str = figures.ABUNDANCE.name,
    file_format: str = "csv",
    pattern: str = dates.ISO_DATE_FORMAT,
) -> DataFrame:
    """Export the data for one of the six figures to ``exports/<chart>`` for use in a spreadsheet."""
    figure = figures.get_figure(chart)
    figure_df = figures.figure_data(
        figure, read_visits(spark, data_dir), read_catalog(spark, data_dir), pattern
    )
    return Store(spark, out_dir).write(
        f"exports/{chart}", figure_df, figure.order, file_format
    )
