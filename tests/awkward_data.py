"""A small synthetic dataset made up mostly of edge cases.

Keys are often null, duplicated or differ only in case; a third of the rows are duplicates of one
visit; scores are out of range; coordinates are polar, on the antimeridian or missing; rings are
unclosed, degenerate or numbered with gaps.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from fenscope.geo.projection import DEFAULT_CRS
from fenscope.schema import SPECIES
from tests.builders import (
    append_rows,
    make_irregular_ring,
    make_box,
    make_catalog_entry,
    make_ring_rows,
    parse_utc,
    make_visit,
)

_SCORES = [None] * 5 + [0.0] * 8 + [-0.0, 0.5, 1, 1, 2, 2, 3, 3, 22, -9]
_EDGE_CASE_POSITIONS = [
    (None, -80.41),
    (26.65, None),
    (None, None),
    (0.0, 0.0),
    (266.5, -80.41),
    (26.6505, -80.4115),
    (89.9999, 10.0),
    (89.9999, -170.0),
    (10.0, 179.9999),
    (10.0, -179.9999),
    (-79.9, 26.65),
]
_STATUSES = [None] * 6 + [
    "Visited",
    "Not-Visited",
    "Not  Visited",
    "",
    "site NOT VISITED (dry)",
]


def _make_random_visit(rng: random.Random, row_id: int) -> dict:
    site_index = rng.randrange(6)
    survey_number = rng.choice([None, -2, 1, 2, 3, 5, 8, 9])
    position = (
        26.6461 + 0.0036 * (site_index % 3) + rng.uniform(0, 3e-5),
        -80.4121 + 0.004 * (site_index // 3) + rng.uniform(0, 3e-5),
    )
    lat, lon = rng.choice(_EDGE_CASE_POSITIONS) if rng.random() < 0.2 else position
    period_index = {3: 2, 9: 8}.get(survey_number, survey_number or 0)
    visit_ts = parse_utc("2022-01-31") + timedelta(
        days=61 * period_index, hours=rng.choice([0, 0, 9, 23.99, 336, 673])
    )
    region = rng.choice(
        [*["QA1_1"] * 4, *["QA5_1_B"] * 3, "qa1_1", "QA1_1 ", "", "Z", None]
    )
    is_bare = survey_number == 5 or rng.random() < 0.2
    return make_visit(
        row_id,
        [rng.choice([0.0, None] if is_bare else _SCORES) for _ in SPECIES],
        visit_ts=None if region == "Z" or rng.random() < 0.08 else visit_ts,
        received_ts=visit_ts
        + timedelta(hours=rng.choice([-1, 0, 5, 5, 720, 721, 9000])),
        region=region,
        site=rng.choice([*[f"S{site_index}"] * 8, f"s{site_index}", None]),
        survey_number=survey_number,
        lat_dd=lat,
        long_dd=lon,
        wetland=rng.choice(["QA1", "QA5", None]),
        cell=rng.choice(["1", "1_B", None]),
        water_year=rng.choice([2022, 2023, None]),
        season=rng.choice(["Wet", "Dry", None]),
        sav_status=rng.choice(_STATUSES),
        total_sav=rng.choice(_SCORES),
        typha=rng.choice(_SCORES),
        lemna=rng.choice(_SCORES),
        water_depth_cm=rng.choice([None, -999.0, 30.0, 45.5, 60.0, 90.0, 140.0, 600.0]),
        crew=rng.choice(["north", "south", None]),
        field_notes=rng.choice([None, "", 'said "deep"\nagain', "señal"]),
    )


def write_edge_case_data(folder: Path) -> str:
    """Write the five non-binary input tables to ``folder`` and return its path."""
    rng = random.Random(7)
    row_ids = rng.sample(range(-1000, 10**12), 600)
    visits = [_make_random_visit(rng, row_id) for row_id in row_ids[:360]]
    for row_id in row_ids[360:400]:
        overrides = rng.choice([{}, {"chara": 1.5}, {"hydrilla": None}, {"typha": 0.0}])
        visits.append({**rng.choice(visits), "row_id": row_id, **overrides})
    visits += [
        make_visit(row_id, "22-01", "2022-04-02", site="S1") for row_id in row_ids[400:]
    ]

    revisions = [
        {
            **_make_random_visit(rng, rng.choice([*row_ids[:25], 1, 2, 3])),
            "revision_id": revision_id,
            "change_kind": rng.choice(["upsert", "upsert", "delete", "DELETE"]),
            "revised_ts": parse_utc("2024-01-01") + timedelta(days=rng.randrange(3)),
        }
        for revision_id in range(60)
    ]
    catalog = [
        make_catalog_entry(1, "QA1_1", "old", "First"),
        make_catalog_entry(9, "QA1_1", " marsh ", 'Émbrel, "cell" 1'),
        make_catalog_entry(3, "QA5_1_B", "marsh"),
        make_catalog_entry(4, None, "sliver", "Planned"),
        make_catalog_entry(5, "qa1_1", "sliver", "Lower case"),
        make_catalog_entry(6, "Z", "marsh", "Undated"),
        make_catalog_entry(7, "unsurveyed", "nowhere", "Unsurveyed"),
        make_catalog_entry(8, "", "marsh", "Blank"),
        make_catalog_entry(10, "", None, " Blank "),
    ]
    outlines = [
        *make_ring_rows(
            "marsh",
            make_irregular_ring(-80.41, 26.65, 0.007, 40),
            feature=2,
            number=3,
            stride=7,
        ),
        *make_ring_rows(
            "marsh", make_box(-80.413, 26.649, -80.411, 26.651), feature=2, number=4
        ),
        *make_ring_rows(
            "marsh", make_box(-80.39, 26.64, -80.38, 26.65)[::-1], feature=5
        ),
        *make_ring_rows("sliver", [(-80.4, 26.6), (-80.3, 26.7), (-80.3, 26.7)]),
        *make_ring_rows("sliver", [(-80.2, 26.6)], number=1),
        *make_ring_rows("hemisphere", make_box(-100, -10, 10, 60)),
    ]

    def make_feature(
        name: str, feature_id: int, rings: list | None, crs: str | None
    ) -> dict:
        return {
            "outline_name": name,
            "feature_id": feature_id,
            "rings": rings,
            "crs_wkt": crs,
        }

    features = [
        make_feature(
            "marsh",
            1,
            [make_irregular_ring(848_800, 842_400, 2500, 30), [], [(848_000, 842_000)]],
            None,
        ),
        make_feature(
            "marsh", 2, [make_box(-80.39, 26.64, -80.385, 26.65)], 'GEOGCS["degrees"]'
        ),
        make_feature(
            "old", 1, [make_box(830_000, 835_000, 840_000, 845_000)[::-1]], DEFAULT_CRS
        ),
        make_feature("old", 2, None, DEFAULT_CRS),
        make_feature(
            "sliver",
            1,
            [make_box(0, 0, 1, 1)],
            DEFAULT_CRS.replace("Transverse_Mercator", "Cassini"),
        ),
        make_feature("sliver", 2, [], None),
        make_feature(
            "unlisted", 1, [[(650_000, 0), (660_000, 0), (650_000, 0)]], DEFAULT_CRS
        ),
    ]
    return append_rows(
        folder,
        site_visits=visits,
        visit_revisions=revisions + revisions[:5],
        region_catalog=catalog,
        outline_points=outlines,
        boundary_features=features,
    )
