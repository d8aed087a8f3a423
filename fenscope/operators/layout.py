"""Compute panel grid positions and marker sizes for faceted maps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.operators import dominance, figures
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    summarise,
    union_all,
)

# Minimum and maximum marker size. Size scales with the square root of the normalised value.
MARKER_SIZE_RANGE = (1, 6)

# Up to this many panels are laid out in one row; more are arranged in a near-square grid.
MAX_SINGLE_ROW_PANELS = 3

LAYOUT_COLUMNS = (
    "facet_position",
    "grid_rows",
    "grid_columns",
    "panel_row",
    "panel_column",
    "marker_size",
)


def with_layout(markers: DataFrame, panels: DataFrame, value_column: str) -> DataFrame:
    """Add ``LAYOUT_COLUMNS`` to the markers of one map, sized by ``value_column`` on a per-region scale.

    ``panels`` has at least one row for each panel in the grid, including panels without markers.
    """
    grids = project(
        summarise(
            panels.select(*figures.PANEL_KEYS).distinct(), ["region"], n="count(*)"
        ),
        "region",
        grid_columns=f"int(IF(n <= {MAX_SINGLE_ROW_PANELS}, n, ceil(sqrt(n))))",
        grid_rows="int(ceil(n / grid_columns))",
    )
    region_layouts = summarise(
        markers, ["region"], low=f"min({value_column})", high=f"max({value_column})"
    ).join(grids, "region")
    min_size, max_size = MARKER_SIZE_RANGE
    return derive_columns(
        null_safe_join(markers, region_layouts, ["region"]),
        panel_row="int((facet_position - 1) DIV grid_columns) + 1",
        panel_column="(facet_position - 1) % grid_columns + 1",
        marker_size=f"{min_size} + {max_size - min_size} * sqrt(coalesce(try_divide({value_column} - low, high - low), 0.5D))",
    ).drop("low", "high")


def map_layout(
    dominant: DataFrame, total_cover: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return the markers of both maps in one table, with their ``figure`` and ``LAYOUT_COLUMNS``.

    A month in which every site was bare gets an empty panel on the dominant species map, and no panel
    on the total cover map.
    """
    map_specs = (
        (figures.DOMINANCE_MAP, dominant, dominance.survey_months(visits)),
        (figures.TOTAL_COVER_MAP, total_cover, total_cover),
    )
    return union_all(
        derive_columns(
            with_layout(markers, panels, figure.value), figure=f"'{figure.name}'"
        )
        for figure, markers, panels in map_specs
    )
