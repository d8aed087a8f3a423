"""Distances from visits to their region's outline and to the nearest occurrence of a species in the previous survey."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fenscope.functions.plane import segment_distance, z_order
from fenscope.functions.scores import presence_mask, explode_species, total_cover
from fenscope.functions.sphere import (
    METRES_PER_DEGREE,
    VALID_COORDINATES_SQL,
    chord_to_arc_m,
    to_cartesian,
)
from fenscope.geo.nearest import nearest_candidates
from fenscope.geo.outlines import EDGE_ENDPOINT_COLUMNS, OUTLINE_KEYS, build_ring_edges
from fenscope.operators.catalog import attach_catalog
from fenscope.operators.frames import (
    broadcast_if_small,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.groups import Groups, SlicedGroupWindows, GroupWindows
from fenscope.operators.succession import presence_transitions
from fenscope.schema import SITE, SITE_SURVEY_KEY, SPECIES, SURVEY_KEY, VERTEX_KEY


def distance_to_outline(
    visits: DataFrame, catalog: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Return each visit's distance in metres to the nearest edge of its region, with its total cover.

    Edges of holes are included, and the visit may lie inside or outside the outline.
    """
    queries = project(
        attach_catalog(visits.filter(VALID_COORDINATES_SQL), catalog),
        "row_id",
        "region",
        "outline_name",
        total_cover=total_cover(),
        q_lon="long_dd",
        q_lat="lat_dd",
        lon_weight="pow(cos(radians(lat_dd)), 2)",
    )
    grouping = Groups.measure(outlines, OUTLINE_KEYS)
    # Duplicate edges would all tie for nearest, so deduplicate them and keep the first in vertex order.
    min_vertex_key = f"min(struct({', '.join(VERTEX_KEY[1:])}))"
    edges = summarise(
        build_ring_edges(outlines, grouping),
        (*OUTLINE_KEYS, *EDGE_ENDPOINT_COLUMNS),
        drawn=min_vertex_key,
    )
    candidates = nearest_candidates(
        drop_null_rows(queries, "outline_name"),
        ["row_id"],
        edges,
        grouping,
        order=["drawn"],
        axes=("lon", "lat"),
        weights={"lon": "lon_weight"},
    )
    offsets = derive_columns(
        drop_null_rows(candidates, "lon"),
        shrink="cos(radians(q_lat))",
        px="(q_lon - lon) * shrink",
        py="q_lat - lat",
        dx="(lon_end - lon) * shrink",
        dy="lat_end - lat",
    )
    min_distance = (
        f"min({segment_distance('px', 'py', 'dx', 'dy')}) * {METRES_PER_DEGREE}"
    )
    return summarise(
        offsets,
        ("row_id", "region"),
        distance_m=min_distance,
        total_cover="max(total_cover)",
    )


def colonisation_distance(visits: DataFrame) -> DataFrame:
    """For each species new at a site, return the distance to its nearest occurrence in the region's previous survey.

    A species is new if the site was visited in that survey and the species was absent. The distance is
    null if the species was absent from the whole region in that survey.
    """
    valid_visits = drop_null_rows(visits, *SITE_SURVEY_KEY).filter(
        VALID_COORDINATES_SQL
    )
    sightings = project(
        valid_visits,
        "row_id",
        *SITE_SURVEY_KEY,
        "lat_dd",
        "long_dd",
        mask=presence_mask(),
    )
    n_scores = sightings.count() * len(SPECIES)
    previous_survey_key = ("region", "previous_number")

    def explode_present_species(df: DataFrame) -> DataFrame:
        species_generator = explode_species(found="getbit(mask, {i}) = 1")
        return (
            df.select("*", species_generator)
            .filter("found")
            .drop("found", "species_ord", "mask")
        )

    def build_source_locations(
        survey_windows: GroupWindows, df: DataFrame
    ) -> DataFrame:
        partitioned = survey_windows.gather(df, n_scores)
        positions = summarise(
            partitioned,
            (*previous_survey_key, "lat_dd", "long_dd"),
            mask="bit_or(mask)",
        )
        z_order_key = z_order(["long_dd / 360 + 0.5D", "lat_dd / 360 + 0.5D"])
        return explode_present_species(
            project(
                positions,
                *previous_survey_key,
                "mask",
                curve=z_order_key,
                **to_cartesian(),
            )
        )

    colonisations = project(
        _find_new_sightings(sightings, n_scores),
        "row_id",
        *SITE_SURVEY_KEY,
        "previous_number",
        "mask",
        **{f"q_{axis}": value for axis, value in to_cartesian().items()},
    )
    sources = (
        sightings.filter("mask != 0")
        .withColumnRenamed("survey_number", "previous_number")
        .drop("row_id", "site")
    )
    candidates = nearest_candidates(
        explode_present_species(colonisations),
        ("row_id", "species"),
        sources,
        Groups.measure(sources, previous_survey_key).within("species"),
        order=["curve"],
        axes=("x", "y", "z"),
        prepare=build_source_locations,
    )
    group_keys = ("row_id", "species", *SURVEY_KEY, "previous_number", "site")
    squared_distance = " + ".join(
        f"({axis} - q_{axis}) * ({axis} - q_{axis})" for axis in "xyz"
    )
    nearest = summarise(candidates, group_keys, chord=f"sqrt(min({squared_distance}))")
    return project(nearest, *group_keys, distance_m=chord_to_arc_m("chord"))


def _find_new_sightings(sightings: DataFrame, n_rows: int) -> DataFrame:
    """Find sightings of species absent from the site in the region's previous survey; ``mask`` keeps only those."""

    def find_gained_species(site_windows: GroupWindows, df: DataFrame) -> DataFrame:
        if isinstance(site_windows, SlicedGroupWindows):
            with_transitions = null_safe_join(
                df,
                broadcast_if_small(presence_transitions(df, "mask")),
                SITE_SURVEY_KEY,
            )
        else:
            # Carry the sightings through the aggregation to avoid joining them back to the site's history.
            sightings_agg = "collect_list(struct(row_id, lat_dd, long_dd, mask))"
            with_transitions = presence_transitions(
                site_windows.gather(df, n_rows), "mask", seen=sightings_agg
            ).selectExpr("*", "inline(seen)")
        return (
            derive_columns(with_transitions, mask="mask & ~before")
            .filter("mask != 0")
            .drop("now", "before", "seen")
        )

    # Surveys that follow a gap in the numbering. For all others, the previous survey is survey_number - 1.
    surveys_after_gaps = derive_columns(
        sightings.select(*SURVEY_KEY).distinct(),
        follows="lag(survey_number) OVER (PARTITION BY region ORDER BY survey_number)",
    ).filter("follows < survey_number - 1L")
    gained_species = Groups.measure(sightings, SITE).apply(
        sightings, find_gained_species
    )
    with_predecessor = null_safe_join(
        gained_species, broadcast_if_small(surveys_after_gaps), SURVEY_KEY, "left"
    )
    return with_predecessor.filter(
        "previous_number = coalesce(follows, survey_number - 1L)"
    ).drop("follows")
