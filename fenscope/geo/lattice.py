"""Shared inputs for surface interpolation: one point per visited site, and a tiled lattice over each outline.

Surfaces are computed per survey and tile. The points of a dense tile are salted into blocks, whose
partial results are then combined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fenscope.functions.scores import CLAMPED_SQL, join_species_sql
from fenscope.functions.sphere import (
    METRES_PER_DEGREE,
    NO_GPS_FIX_SQL,
    VALID_COORDINATES_SQL,
)
from fenscope.geo.outlines import OUTLINE_KEYS
from fenscope.geo.scanlines import EdgeIndex
from fenscope.operators.catalog import attach_catalog
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.groups import with_salt_blocks
from fenscope.runtime import get_max_group_rows
from fenscope.schema import SITE_SURVEY_KEY, SURVEY_KEY

TILE_KEYS = ("tile_x", "tile_y")

# Visits with the same site name count as repeats only if they also round to the same cell of about 50 m.
_REPEAT_TOLERANCE_DEGREES = 0.0005
_BLOCK_POINTS = 1024


def build_support_points(visits: DataFrame) -> DataFrame:
    """Aggregate visits per survey and site into ``n_visits``, mean position (``lon``, ``lat``) and mean total ``cover``.

    Distinct sites are never merged, however close they are, and visits with a null site are merged only at
    identical coordinates. Scores are clamped to their valid range so one data entry error cannot distort a map.
    """
    valid_visits = drop_null_rows(visits, *SURVEY_KEY).filter(
        f"{VALID_COORDINATES_SQL} AND NOT {NO_GPS_FIX_SQL}"
    )
    location_keys = {
        f"place_{name}": f"IF(site IS NULL, {name}, rint({name} / {_REPEAT_TOLERANCE_DEGREES}D))"
        for name in ("long_dd", "lat_dd")
    }
    return summarise(
        derive_columns(valid_visits, **location_keys),
        (*SITE_SURVEY_KEY, *location_keys),
        n_visits="count(*)",
        lon="avg(long_dd)",
        lat="avg(lat_dd)",
        cover=f"avg({join_species_sql(CLAMPED_SQL, ' + ')})",
    ).drop(*location_keys)


@dataclass(frozen=True)
class Lattice:
    """A grid of nodes at integer multiples of ``step`` degrees, split into square tiles of ``tile_nodes`` steps.

    Local coordinates are measured in steps from each outline's origin, a node just south-west of it,
    so that a small outline is never split by a tile boundary.
    """

    step: float
    tile_nodes: int

    def regions(
        self, points: DataFrame, catalog: DataFrame, outlines: DataFrame
    ) -> DataFrame:
        """Return regions that have points and an outline, with the origin node (``origin_*``) and last local node (``last_*``)."""
        origins = summarise(
            outlines,
            OUTLINE_KEYS,
            origin_x=f"floor(min(lon) / {self.step}D) - 1",
            origin_y=f"floor(min(lat) / {self.step}D) - 1",
            last_x=f"ceil((max(lon) - min(lon)) / {self.step}D) + 2",
            last_y=f"ceil((max(lat) - min(lat)) / {self.step}D) + 2",
        )
        surveyed_regions = attach_catalog(
            points.select("region").distinct(), catalog
        ).drop("display_name")
        return null_safe_join(surveyed_regions, origins, OUTLINE_KEYS)

    def localise(self, df: DataFrame) -> DataFrame:
        """Convert ``lon`` and ``lat`` to local coordinates. Requires ``origin_x`` and ``origin_y`` columns."""
        return derive_columns(
            df,
            lon=f"lon / {self.step}D - origin_x",
            lat=f"lat / {self.step}D - origin_y",
        )

    def local_outlines(self, outlines: DataFrame, regions: DataFrame) -> DataFrame:
        """Filter outlines to the given regions and convert them to local coordinates."""
        return self.localise(
            null_safe_join(outlines, regions.drop("region").distinct(), OUTLINE_KEYS)
        )

    def runs(self, index: EdgeIndex) -> DataFrame:
        """Return the interior spans that contain a node, per lattice row ``y``. ``index`` must use local coordinates."""
        scanlines = project(
            index.frames,
            *index.shapes.keys,
            "band_height",
            y="explode(sequence(floor(lat_min), ceil(lat_max)))",
        )
        return index.spans(scanlines).filter("ceil(west) < east")

    def tiles_between(self, low: str, high: str) -> str:
        """Return SQL that explodes a range of local coordinates into the tile indices it overlaps."""
        return f"explode(sequence(floor(({low}) / {self.tile_nodes}), floor(({high}) / {self.tile_nodes})))"

    def points_by_tile(self, points: DataFrame, margin_m: str) -> DataFrame:
        """Collect, per survey and tile, the support points in the tile or within ``margin_m`` (a SQL expression) of it.

        Each tile is split into ``n_blocks`` rows, each holding a ``points`` array of bounded length.
        """
        margins = {"margin_y": f"({margin_m}) / {METRES_PER_DEGREE * self.step}D"}
        local_points = self.localise(
            derive_columns(points, **margins, margin_x="margin_y / cos(radians(lat))")
        )
        for axis, name in (("x", "lon"), ("y", "lat")):
            low = f"greatest({name} - margin_{axis}, 0)"
            high = f"least({name} + margin_{axis}, last_{axis})"
            local_points = derive_columns(
                local_points.filter(f"{low} <= {high}"),
                **{f"tile_{axis}": self.tiles_between(low, high)},
            )
        keys = (*SURVEY_KEY, *TILE_KEYS)
        block_size = min(_BLOCK_POINTS, get_max_group_rows(points.sparkSession))
        salted = with_salt_blocks(
            local_points, keys, block_size, ("site", "lon", "lat")
        )
        points_expr = "sort_array(collect_list(struct(lon, lat, cover, n_visits)))"
        return summarise(salted, (*keys, "n_blocks", "block"), points=points_expr)

    @property
    def metres_per_step(self) -> tuple[str, str]:
        """SQL for the east and north step lengths in metres, evaluated at the centre of each row's tile."""
        north_m = f"{self.step * METRES_PER_DEGREE}D"
        latitude = f"(origin_y + (tile_y + 0.5D) * {self.tile_nodes}) * {self.step}D"
        return f"{north_m} * cos(radians({latitude}))", north_m
