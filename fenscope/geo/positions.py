"""Clean site positions: impute missing coordinates, detect drift and resolve site aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.sphere import (
    NO_GPS_FIX_SQL,
    VALID_COORDINATES_SQL,
    haversine_distance_m,
)
from fenscope.geo.clusters import with_clusters
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.runtime import checkpoint
from fenscope.schema import SITE


def fill_missing_coordinates(visits: DataFrame) -> DataFrame:
    """Impute missing coordinates from the same site's nearest visit in time that has valid ones.

    This is a bidirectional as-of join, implemented as two running aggregates over each site's
    timeline. Ties go to the earlier visit, then the lower ``row_id``.
    """
    flagged_visits = project(
        visits,
        "row_id",
        *SITE,
        "lat_dd",
        "long_dd",
        time="unix_micros(visit_ts)",
        lacking="lat_dd IS NULL OR long_dd IS NULL",
    )
    has_site_and_time = "region IS NOT NULL AND site IS NOT NULL AND time IS NOT NULL"
    timeline = flagged_visits.filter(
        f"{has_site_and_time} AND (lacking OR {VALID_COORDINATES_SQL} AND NOT {NO_GPS_FIX_SQL})"
    )

    def donor_struct_sql(tie_breaker: str) -> str:
        return f"IF(lacking, NULL, struct(time, {tie_breaker} AS tie, row_id, lat_dd, long_dd))"

    def with_adjacent_donors(windows: GroupWindows, df: DataFrame) -> DataFrame:
        df = windows.with_preceding(
            df, ["time", "lacking"], earlier=("max", donor_struct_sql("~row_id"))
        )
        return windows.with_preceding(
            df, [F.desc("time")], later=("min", donor_struct_sql("row_id"))
        )

    missing_with_donors = (
        Groups.measure(timeline, SITE)
        .apply(timeline, with_adjacent_donors)
        .filter("lacking")
    )
    later_is_nearer = "earlier IS NULL OR later.time - time < time - earlier.time"
    filled = project(
        derive_columns(
            missing_with_donors, donor=f"IF({later_is_nearer}, later, earlier)"
        ),
        "row_id",
        *SITE,
        donor_row_id="donor.row_id",
        lat="donor.lat_dd",
        lon="donor.long_dd",
    )
    unfillable = flagged_visits.filter(f"lacking AND NOT ({has_site_and_time})").select(
        "row_id", *SITE
    )
    return filled.unionByName(unfillable, allowMissingColumns=True)


def compute_median_positions(located_visits: DataFrame) -> DataFrame:
    """Compute each site's exact median latitude and longitude, which are robust to outliers."""
    return Groups.measure(located_visits, SITE).apply(
        located_visits.select(*SITE, "lat_dd", "long_dd"),
        lambda windows, df: windows.medians(
            df, usual_lat="lat_dd", usual_lon="long_dd"
        ),
    )


def site_position_drift(visits: DataFrame, tolerance_m: float = 100) -> DataFrame:
    """Return visits recorded more than ``tolerance_m`` from their site's median position."""
    located_visits = (
        drop_null_rows(visits, *SITE)
        .filter(VALID_COORDINATES_SQL)
        .select("row_id", *SITE, "lat_dd", "long_dd")
    )
    distances = derive_columns(
        null_safe_join(located_visits, compute_median_positions(located_visits), SITE),
        distance_m=haversine_distance_m("lat_dd", "long_dd", "usual_lat", "usual_lon"),
    )
    return distances.filter(f"distance_m > {tolerance_m}").drop("lat_dd", "long_dd")


def resolve_site_aliases(visits: DataFrame, radius_m: float = 30) -> DataFrame:
    """Cluster each region's sites into stations by position, using the first-entered site name as the station name."""
    located_visits = drop_null_rows(visits, *SITE).filter(
        f"{VALID_COORDINATES_SQL} AND NOT {NO_GPS_FIX_SQL}"
    )
    first_rows = summarise(located_visits, SITE, first_row="min(row_id)")
    sites = checkpoint(
        compute_median_positions(located_visits).join(first_rows, list(SITE))
    )
    sites = checkpoint(
        with_clusters(sites, ["region"], radius_m, "usual_lat", "usual_lon")
    )
    cluster_keys = ("region", "cluster")
    stations = summarise(
        sites, cluster_keys, station="min_by(site, first_row)", n_names="count(*)"
    )
    return null_safe_join(sites, stations, cluster_keys).select(
        *SITE, "station", "n_names"
    )
