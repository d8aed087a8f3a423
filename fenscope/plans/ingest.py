"""Jobs that ingest delivered workbooks and GIS layers into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fenscope.geo import datum, outlines, systems
from fenscope.operators import statistics
from fenscope.operators.catalog import listed_outline_names
from fenscope.operators.frames import derive_columns, drop_null_rows
from fenscope.operators.tidy import tidy_survey
from fenscope.runtime import checkpoint, run_concurrently
from fenscope.schema import SPECIES, SURVEY_KEY, TABLE_SCHEMAS, VERTEX_KEY
from fenscope.sources import layers, outline_workbooks
from fenscope.sources.store import Store
from fenscope.sources.survey_workbooks import read_delivery
from fenscope.sources.tables import read_catalog, read_files, read_outlines, read_table

# Suffix appended to the layer name to name an outline built from a shapefile.
OUTLINE_SUFFIX = "_11"


def read_survey_workbooks(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load survey workbooks into one typed table of visits.

    Writes ``delivered_visits`` with all sheet columns, ``rejected_workbooks`` and
    ``unconverted_cells``. A rerun overwrites them. Returns the main columns of the visits.
    """
    store = Store(spark, out_dir)
    delivery = read_delivery(read_files(spark, source, "survey_workbooks"))
    visits, *_ = run_concurrently(
        spark,
        lambda: store.write("delivered_visits", delivery.visits),
        lambda: store.write("rejected_workbooks", delivery.rejected),
        lambda: store.write("unconverted_cells", delivery.bad_cells),
    )
    detail_columns = (
        "site",
        "region",
        "cell",
        "survey_number",
        "lat_dd",
        "long_dd",
        "water_year",
        "season",
    )
    return visits.select(
        "file_path",
        "sheet_row",
        "visit_ts",
        *detail_columns,
        *SPECIES,
        "sav_status",
        "field_notes",
    )


def workbooks_to_statistics(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load survey workbooks and compute per-survey species statistics in one run.

    Writes ``delivered_tidy_visits``, ``rejected_workbooks`` and ``delivered_statistics``.
    """
    store = Store(spark, out_dir)
    delivery = read_delivery(read_files(spark, source, "survey_workbooks"))
    visits, _ = run_concurrently(
        spark,
        lambda: store.write("delivered_tidy_visits", tidy_survey(delivery.visits)),
        lambda: store.write("rejected_workbooks", delivery.rejected),
    )
    return store.write(
        "delivered_statistics",
        statistics.abundance_and_frequency(visits),
        by=SURVEY_KEY,
    )


def read_region_catalog(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the region list workbooks into one catalog.

    Writes ``listed_regions`` and ``unreadable_lists``.
    """
    store = Store(spark, out_dir)
    files = read_files(spark, source, "outline_workbooks")
    catalog, unreadable = outline_workbooks.read_region_catalog(files)
    stored, _ = run_concurrently(
        spark,
        lambda: store.write("listed_regions", catalog),
        lambda: store.write("unreadable_lists", unreadable),
    )
    return stored


def load_outlines(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load the vertex workbook of every listed outline into one table.

    Writes ``workbook_outlines``, clustered for lookup by name, and ``outlines_without_file``.
    """
    store = Store(spark, out_dir)
    vertices, missing, _ = outline_workbooks.load_outlines(
        read_files(spark, source, "outline_workbooks")
    )
    stored, _ = run_concurrently(
        spark,
        lambda: store.write(
            "workbook_outlines", vertices, by=("outline_name", "vertex_seq")
        ),
        lambda: store.write("outlines_without_file", missing),
    )
    return stored


def read_polygon_layers(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Load shapefiles as polygon features in their source coordinate system.

    Writes ``polygon_features`` and ``rejected_layers``. Returns each feature's ring count,
    vertex count and bounding box.
    """
    store = Store(spark, out_dir)
    features, rejected = layers.read_geometry(spark, source)
    stored, _ = run_concurrently(
        spark,
        lambda: store.write("polygon_features", features),
        lambda: store.write("rejected_layers", rejected),
    )
    extent_columns = ("n_rings", "n_vertices", "x_min", "x_max", "y_min", "y_max")
    return outlines.with_feature_extents(stored).selectExpr(
        "file_path", "outline_name AS layer", "feature_id", *extent_columns, "crs_wkt"
    )


def read_layer_attributes(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    split_bytes: int = layers.SPLIT_BYTES,
) -> DataFrame:
    """Load shapefile layers of any size with the attribute values of every feature.

    Writes ``attributed_features``, ``rejected_layers`` and ``unusable_attribute_tables``. Large layers are
    split into about ``split_bytes`` per task. Returns one row per feature and field.
    """
    parsed = layers.read_layers(spark, source, split_bytes)
    with Store(spark, out_dir).transaction() as store:
        stored, *_ = run_concurrently(
            spark,
            lambda: store.write("attributed_features", parsed.features),
            lambda: store.write("rejected_layers", parsed.rejected),
            lambda: store.write("unusable_attribute_tables", parsed.unusable_tables),
        )
    return layers.explode_attributes(stored)


def shapefile_outlines(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Convert shapefiles to outlines in longitude and latitude.

    Writes ``shapefile_outlines``, clustered by name in vertex order, and ``rejected_layers``.
    Outlines are upserted by name: rebuilt ones are replaced in full and all others are kept.
    """
    store = Store(spark, out_dir)
    features, rejected = layers.read_geometry(spark, source)
    renamed = derive_columns(
        features, outline_name=f"outline_name || '{OUTLINE_SUFFIX}'"
    )
    vertices, unsupported = outlines.build_outlines(renamed)
    rejected = rejected.unionByName(unsupported.select(*rejected.columns).distinct())
    sort_columns = ("outline_name", "file_path", *VERTEX_KEY[1:])
    stored, _ = run_concurrently(
        spark,
        lambda: store.upsert(
            "shapefile_outlines", vertices, ["outline_name"], by=sort_columns
        ),
        lambda: store.write("rejected_layers", rejected),
    )
    return stored


def build_outlines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Convert the catalogued GIS layers to outlines in longitude and latitude.

    Writes ``built_outlines`` as Parquet or CSV, clustered by name in vertex order, along with
    ``unsupported_features`` and ``outlines_without_layer``. A rerun overwrites them.
    """
    store = Store(spark, out_dir)
    features = read_table(spark, data_dir, "boundary_features")
    catalog = read_catalog(spark, data_dir)
    vertices, unsupported = outlines.build_outlines(
        outlines.filter_catalogued_features(features, catalog)
    )
    missing = listed_outline_names(catalog).exceptAll(
        features.select("outline_name").distinct()
    )
    stored, *_ = run_concurrently(
        spark,
        lambda: store.write("built_outlines", vertices, VERTEX_KEY, file_format),
        lambda: store.write("unsupported_features", unsupported),
        lambda: store.write("outlines_without_layer", missing),
    )
    return stored


def outlines_to_wgs84(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    helmert: Sequence[float] = datum.SURVEY_DATUM_SHIFT,
) -> DataFrame:
    """Transform every GIS layer, including Cassini grids, to WGS 84, the datum of the survey positions.

    ``helmert`` gives the shift from the layers' datum: three translations in metres, three rotations in
    arc-seconds and a scale change in ppm. Writes ``wgs84_outlines``, clustered by name in vertex order,
    and ``unshifted_features``.
    """
    features = read_table(spark, data_dir, "boundary_features").select(
        *TABLE_SCHEMAS["boundary_features"]
    )
    vertices, unsupported = datum.outlines_to_wgs84(
        features, datum.HelmertTransform(*map(float, helmert))
    )
    with Store(spark, out_dir).transaction() as store:
        stored, _ = run_concurrently(
            spark,
            lambda: store.write("wgs84_outlines", vertices, VERTEX_KEY),
            lambda: store.write("unshifted_features", unsupported),
        )
    return stored


def _parse_datum_shift(text: str) -> tuple[str, datum.HelmertTransform]:
    name, _, values = text.rpartition("=")
    if not name or values.count(",") not in (2, 6):
        raise ValueError(
            f"expected a datum's name, '=' and three or seven values, not {text!r}"
        )
    return name, datum.HelmertTransform(*map(float, values.split(",")))


def layers_to_wgs84(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    helmert: Sequence[float] = datum.SURVEY_DATUM_SHIFT,
    datums: Sequence[str] = (),
    split_bytes: int = layers.SPLIT_BYTES,
) -> DataFrame:
    """Reproject polygon and polyline shapefiles from common projections and datums to WGS 84.

    Each layer uses the datum shift declared in its CRS, or the matching entry in ``datums``, such as
    ``D_North_American_1927=-8,160,176``. ``helmert`` is the fallback for other datums on GRS 1980. Writes
    ``wgs84_layers``, clustered by name in vertex order, along with ``layer_systems`` and ``rejected_layers``.
    """
    datum_shifts = dict(map(_parse_datum_shift, datums))
    features, unreadable = layers.read_geometry(spark, source, split_bytes, lines=True)
    coordinate_systems = systems.parse_coordinate_systems(
        features, datum.HelmertTransform(*map(float, helmert)), datum_shifts
    )
    converted = systems.layers_to_wgs84(features, coordinate_systems, layer="file_path")
    rejected = unreadable.unionByName(
        drop_null_rows(converted.layers, "reason").select(unreadable.columns)
    )
    with Store(spark, out_dir).transaction() as store:
        stored, *_ = run_concurrently(
            spark,
            lambda: store.write(
                "wgs84_layers",
                converted.vertices,
                ("outline_name", "file_path", *VERTEX_KEY[1:]),
            ),
            lambda: store.write("layer_systems", converted.layers),
            lambda: store.write("rejected_layers", rejected),
        )
    return stored


def refresh_outlines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert outlines rebuilt from the GIS layers, replacing each in full and keeping all others.

    Updates the ``outlines`` table, which is seeded from the input outlines on the first run.
    Returns the refresh status of each outline.
    """
    store = Store(spark, out_dir)
    features = read_table(spark, data_dir, "boundary_features")
    catalog = read_catalog(spark, data_dir)
    vertices, _ = outlines.build_outlines(
        outlines.filter_catalogued_features(features, catalog)
    )
    rebuilt_names = checkpoint(vertices.select("outline_name").distinct())
    existing = (
        store.read("outlines")
        if store.exists("outlines")
        else read_outlines(spark, data_dir)
    )
    updated = store.upsert(
        "outlines", vertices, rebuilt_names, by=VERTEX_KEY, start=existing
    )
    return outlines.summarise_refresh(existing, updated, rebuilt_names)
