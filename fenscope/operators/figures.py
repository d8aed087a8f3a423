"""Plot-ready tables for four stacked bar charts and two faceted maps per region.

Stacking, axis order, panel order and scales are all precomputed here, so any plotting tool can
render a figure directly from its rows. Window functions run over a region's surveys, never its visits.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from fenscope.functions.dates import ISO_DATE_FORMAT, date_label
from fenscope.functions.labels import (
    legend_position,
    species_colour,
    format_species_label,
)
from fenscope.functions.scores import IS_PRESENT_SQL, join_species_sql
from fenscope.geo.outlines import build_ring_segments
from fenscope.operators import dominance
from fenscope.operators.catalog import (
    latest_catalog_entries,
    attach_catalog_to_summaries,
)
from fenscope.operators.frames import (
    ColumnOrSql,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.statistics import abundance_and_frequency, survey_statistics
from fenscope.runtime import checkpoint
from fenscope.schema import SURVEY_KEY, VERTEX_KEY

PANEL_KEYS = ("region", "display_date")


@dataclass(frozen=True)
class Figure:
    """Specification of a per-region figure: its name, heading and the ``value`` column it plots.

    ``key`` uniquely identifies its rows within a region. Bar charts also set the ``stacked`` column
    and the axis titles in ``axes``.
    """

    name: str
    heading: str
    value: str
    stacked: str | None = None
    axes: tuple[str, str] | None = None
    key: tuple[str, ...] = ("survey_number", "species")
    titled_by: str = "display_name"

    @property
    def title(self) -> str:
        """SQL expression for the figure's title. Requires the region's catalog columns."""
        return f"concat('{self.heading} ', {self.titled_by})"

    @property
    def axis_titles(self) -> dict[str, str]:
        """SQL expressions for ``x_title`` and ``y_title``."""
        titles = (
            [f"'{title}'" for title in self.axes] if self.axes else ["string(NULL)"] * 2
        )
        return dict(zip(("x_title", "y_title"), titles))

    @property
    def overlay(self) -> tuple[str, ...]:
        """Columns that a bar chart overlays on its bars."""
        return () if self.value == self.stacked else (self.value,)

    @property
    def table(self) -> str:
        """Name of the report table that stores the figure's rows."""
        return f"figures/{self.name}"

    @property
    def order(self) -> tuple[str, str]:
        """Sort columns for the stored rows."""
        return "region", "x_position" if self.stacked else "facet_position"


# Output names, headings and axis titles of the six figures.
ABUNDANCE = Figure(
    "Abundance",
    "SAV Abundance by Species in",
    "abundance",
    "abundance",
    ("Survey Date", "Abundance"),
)
FREQUENCY = Figure(
    "Frequency",
    "SAV Frequency by Species in",
    "frequency",
    "frequency",
    ("Date", "Frequency of SAV Occurrence"),
)
FREQUENCY_WITH_PRESENCE = replace(
    FREQUENCY,
    name="Frequency_with_total_SAV",
    value="presence_frequency",
    titled_by="region",
)
RELATIVE_COVERAGE = Figure(
    "Relative_SAV",
    "Relative SAV Coverage by Species in",
    "relative_coverage",
    "relative_coverage",
    ("Survey Date", "Relative SAV Coverage (%)"),
)
DOMINANCE_MAP = Figure(
    "SAV_Over_Time", "Dominant SAV Over Time in", "cover", key=("row_id", "species")
)
TOTAL_COVER_MAP = Figure(
    "Total_SAV_Over_Time",
    "Vegetation Over Time in",
    "total_cover",
    key=("site", "display_date"),
)

BAR_CHARTS = (ABUNDANCE, FREQUENCY, FREQUENCY_WITH_PRESENCE, RELATIVE_COVERAGE)
MAPS = (DOMINANCE_MAP, TOTAL_COVER_MAP)
FIGURES = (*BAR_CHARTS, *MAPS)


def get_figure(name: str) -> Figure:
    """Look up a figure by its output name."""
    for figure in FIGURES:
        if figure.name == name:
            return figure
    raise ValueError(
        f"no figure is named {name!r}; choose from {', '.join(f.name for f in FIGURES)}"
    )


def figure_titles(catalog: DataFrame, figures: Sequence[Figure] = FIGURES) -> DataFrame:
    """Return the output name, title and axis titles of each figure for each region in the catalog."""
    stack_args = (
        f"'{f.name}', concat(region, '_{f.name}'), {f.title}, {', '.join(f.axis_titles.values())}"
        for f in figures
    )
    stack_sql = f"stack({len(figures)}, {', '.join(stack_args)}) AS (figure, artifact, title, x_title, y_title)"
    return latest_catalog_entries(catalog).selectExpr("region", stack_sql)


def artifact_names(
    catalog: DataFrame, figures: Sequence[Figure] = FIGURES
) -> DataFrame:
    """Return the output name and title of each figure for each region in the catalog."""
    return figure_titles(catalog, figures).drop("x_title", "y_title")


def survey_axis_order(
    statistics: DataFrame, date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Add ``date_label`` and ``x_position``, which orders a region's labels by their mean date."""
    labelled = derive_columns(
        statistics.repartition("region"),
        date_label=date_label("survey_date", date_format),
    )
    with_mean_day = derive_columns(
        labelled,
        mean_day="avg(unix_date(survey_date)) OVER (PARTITION BY region, date_label)",
    )
    position_sql = "dense_rank() OVER (PARTITION BY region ORDER BY mean_day NULLS LAST, date_label)"
    return derive_columns(with_mean_day, x_position=position_sql).drop("mean_day")


def stack_offsets(bars: DataFrame, value_col: str) -> DataFrame:
    """Add each segment's ``ymin`` and ``ymax``. Species are stacked in legend order, alphabetically from the top."""
    preceding_sum = f"""sum({value_col}) OVER (
        PARTITION BY region, x_position ORDER BY species DESC, survey_number NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return derive_columns(
        derive_columns(bars, ymin=f"coalesce({preceding_sum}, 0D)"),
        ymax=f"ymin + {value_col}",
    )


def bar_series(
    statistics: DataFrame,
    catalog: DataFrame,
    figure: Figure,
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Build one bar segment per survey and species. Surveys with the same label share a bar."""
    bars = survey_axis_order(
        attach_catalog_to_summaries(statistics, catalog), date_format
    )
    segments = derive_columns(stack_offsets(bars, figure.stacked), title=figure.title)
    segment_cols = ("date_label", "x_position", figure.stacked, "ymin", "ymax")
    return segments.select(
        *SURVEY_KEY, "species", *segment_cols, "title", *figure.overlay
    )


def facet_order(markers: DataFrame, **aggregates: ColumnOrSql) -> DataFrame:
    """Return one row per panel with ``facet_position``, its position when sorted by mean survey number."""
    panels = summarise(
        markers, PANEL_KEYS, mean_survey="avg(survey_number)", **aggregates
    )
    position_sql = """row_number() OVER (
        PARTITION BY region ORDER BY display_date IS NULL, mean_survey NULLS LAST, display_date)"""
    return derive_columns(panels, facet_position=position_sql).drop("mean_survey")


def codominant_map_points(visits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build markers for each site's dominant species. Unvegetated sites affect panel order but are not plotted."""
    marker_cols = ("site", "row_id", "species", "cover", "x", "y")
    tied = dominance.tie_offsets(
        dominance.snap_coordinates(dominance.top_species_with_ties(visits))
    )
    markers = checkpoint(tied.select(*PANEL_KEYS, "survey_number", *marker_cols))
    panels = derive_columns(
        attach_catalog_to_summaries(facet_order(markers), catalog),
        title=DOMINANCE_MAP.title,
    )
    joined = null_safe_join(drop_null_rows(markers, "cover"), panels, PANEL_KEYS)
    return joined.select(*PANEL_KEYS, "facet_position", *marker_cols, "title")


def site_markers(visits: DataFrame) -> DataFrame:
    """Return one marker per vegetated site and month, located at the visit with the lowest nonzero cover."""
    lowest_cover = dominance.top_species_per_site(
        visits, "lowest", ("survey_number", "lat", "lon")
    )
    output_cols = (*dominance.SITE_MONTH, "survey_number", "total_cover", "x", "y")
    return dominance.snap_coordinates(lowest_cover).select(*output_cols)


def total_cover_map_points(markers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add panel positions to :func:`site_markers` and min-max scale total cover to [0, 1] per region."""
    panels = derive_columns(
        facet_order(markers, low="min(total_cover)", high="max(total_cover)"),
        low="min(low) OVER (PARTITION BY region)",
        high="max(high) OVER (PARTITION BY region)",
    )
    panels = derive_columns(
        attach_catalog_to_summaries(panels, catalog), title=TOTAL_COVER_MAP.title
    )
    scaled = derive_columns(
        null_safe_join(markers, panels, PANEL_KEYS),
        scaled_cover="coalesce(try_divide(total_cover - low, high - low), 0.5D)",
    )
    marker_cols = ("site", "total_cover", "scaled_cover", "x", "y")
    return scaled.select(*PANEL_KEYS, "facet_position", *marker_cols, "title")


def figure_data(
    figure: Figure,
    visits: DataFrame,
    catalog: DataFrame,
    date_format: str = ISO_DATE_FORMAT,
) -> DataFrame:
    """Build the plot data for ``figure`` from tidy visits. Bar labels use ``date_format``."""
    if figure == DOMINANCE_MAP:
        return codominant_map_points(visits, catalog)
    if figure == TOTAL_COVER_MAP:
        return total_cover_map_points(checkpoint(site_markers(visits)), catalog)
    compute_statistics = (
        abundance_and_frequency if figure.overlay else survey_statistics
    )
    return bar_series(compute_statistics(visits), catalog, figure, date_format)


def survey_facets(markers: DataFrame) -> DataFrame:
    """Return the distinct surveys that have a marker, with their panel labels."""
    return markers.select(*SURVEY_KEY, "display_date").distinct()


def facet_outlines(
    markers: DataFrame, catalog: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Replicate each region's outline vertices for every survey on its maps."""
    facets = drop_null_rows(
        attach_catalog_to_summaries(survey_facets(markers), catalog), "outline_name"
    )
    replicated = null_safe_join(outlines, facets, ["outline_name"])
    return replicated.select(*SURVEY_KEY, "display_date", *VERTEX_KEY, "lon", "lat")


def vegetated_surveys(visits: DataFrame) -> DataFrame:
    """Return the mapped surveys that recorded at least one species, with their panel labels."""
    return dominance.survey_months(
        visits, vegetated=f"bool_or({join_species_sql(IS_PRESENT_SQL, ' OR ')})"
    ).filter("vegetated")


def outline_segments(outlines: DataFrame) -> DataFrame:
    """Build the line segments of each outline.

    ``aspect`` is the height-to-width ratio of a degree that avoids distortion at the outline's latitude.
    """
    aspect_ratios = summarise(
        outlines, ["outline_name"], aspect="1 / cos(radians((min(lat) + max(lat)) / 2))"
    )
    return null_safe_join(
        build_ring_segments(outlines), aspect_ratios, ["outline_name"]
    )


def map_outline_paths(
    markers: DataFrame, catalog: DataFrame, segments: DataFrame
) -> DataFrame:
    """Replicate each region's :func:`outline_segments` for every panel in ``markers``."""
    panels = attach_catalog_to_summaries(
        markers.select(*PANEL_KEYS).distinct(), catalog
    )
    paths = null_safe_join(segments, panels, ["outline_name"])
    return paths.select(
        *PANEL_KEYS, *VERTEX_KEY[1:], "lon", "lat", "lon_end", "lat_end", "aspect"
    )


def species_legend(statistics: DataFrame) -> DataFrame:
    """Build each region's legend entries, flagging whether its survey statistics ever record the species."""
    return project(
        summarise(statistics, ("region", "species"), found="max(n_present) > 0"),
        "region",
        "species",
        legend_position=legend_position(),
        label=format_species_label(),
        colour=species_colour(),
        recorded="found",
    )
