"""Detect anomalous visit scores using each site's history and its spatial neighbours.

For each species, a score's context is the site's score in the adjacent surveys and the mean score
of nearby sites in the same survey. Grade frequencies per context are counted over all visits, giving
a contingency table of at most 2,560 cells. A score's surprisal is the negative logarithm of its relative
frequency, so no distribution is assumed and out-of-range entry errors score highly because they are rare.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fenscope.functions.scores import (
    CLAMPED_SQL,
    NULL_AS_ZERO_SQL,
    join_species_sql,
    per_species_exprs,
    species_array_sql,
    species_name,
)
from fenscope.functions.sphere import NO_GPS_FIX_SQL, VALID_COORDINATES_SQL
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.succession import SITE_HISTORY_WINDOW, aggregate_by_site_survey
from fenscope.runtime import checkpoint
from fenscope.schema import MAX_SCORE, SITE_SURVEY_KEY, SPECIES, SURVEY_KEY

# Grid cell size. A site's neighbours are the other sites in the 2x2 block of cells whose centre is nearest to it.
NEIGHBOUR_CELL_DEGREES = 0.006

# Smooths sparse contexts: the species' overall grade distribution is weighted as this many visits in each context.
_PRIOR_VISITS = 5

# Contexts are binned by half scores, plus a bin for unknown; grades by whole scores, plus a bin for out of range.
_N_CLASSES = 2 * MAX_SCORE + 2
_N_GRADES = MAX_SCORE + 2


def _site_contexts(visits: DataFrame) -> DataFrame:
    """Compute the per-species ``history`` and ``neighbours`` score arrays for each site and survey."""
    grid_coord_template = f"min_by({{}}, row_id) FILTER (WHERE {VALID_COORDINATES_SQL} AND NOT {NO_GPS_FIX_SQL}) / {NEIGHBOUR_CELL_DEGREES}D"
    sites = aggregate_by_site_survey(
        visits,
        scores=species_array_sql(f"avg({CLAMPED_SQL})"),
        x=grid_coord_template.format("long_dd"),
        y=grid_coord_template.format("lat_dd"),
    )
    sites = derive_columns(
        sites,
        before=f"lag(scores) OVER ({SITE_HISTORY_WINDOW})",
        after=f"lead(scores) OVER ({SITE_HISTORY_WINDOW})",
    )
    adjacent_mean_sql = (
        "coalesce((before[{i}] + after[{i}]) / 2, before[{i}], after[{i}])"
    )
    sites = checkpoint(
        project(
            sites,
            *SITE_SURVEY_KEY,
            "scores",
            "x",
            "y",
            history=species_array_sql(adjacent_mean_sql),
        )
    )

    cells = summarise(
        derive_columns(
            drop_null_rows(sites, "x"), cell_x="floor(x)", cell_y="floor(y)"
        ),
        (*SURVEY_KEY, "cell_x", "cell_y"),
        n="count(*)",
        **per_species_exprs("{s}", "sum(scores[{i}])"),
    )
    corners = derive_columns(cells, corner_x="explode(array(cell_x, cell_x + 1))")
    corners = derive_columns(corners, corner_y="explode(array(cell_y, cell_y + 1))")
    block_key = (*SURVEY_KEY, "corner_x", "corner_y")
    blocks = summarise(
        corners, block_key, n="sum(n)", **per_species_exprs("{s}", "sum({s})")
    )
    snapped_sites = derive_columns(
        sites, corner_x="floor(x + 0.5D)", corner_y="floor(y + 0.5D)"
    )
    return project(
        null_safe_join(snapped_sites, blocks, block_key, "left"),
        *SITE_SURVEY_KEY,
        "history",
        neighbours=species_array_sql("try_divide({s} - scores[{i}], n - 1)"),
    )


def unusual_visits(visits: DataFrame, flag_threshold: float = 0.001) -> DataFrame:
    """Compute an anomaly score for every visit and report the species with the least likely score.

    ``surprise_bits`` is the surprisal summed over all species. ``needs_check`` flags visits with a score
    that is out of range or whose conditional probability (``chance``) is below ``flag_threshold``. A visit
    without a site or position is compared with other visits that are missing the same context.
    """
    scores = project(
        visits, "row_id", *SITE_SURVEY_KEY, covers=species_array_sql(NULL_AS_ZERO_SQL)
    )
    with_context = null_safe_join(
        scores, _site_contexts(visits), SITE_SURVEY_KEY, "left"
    )
    history_bin, neighbour_bin = (
        f"coalesce(ceil(2 * {c}[i] - 1e-9) + 1, 0)" for c in ("history", "neighbours")
    )
    grade_bin = f"IF(cover BETWEEN 0 AND {MAX_SCORE}, ceil(cover), {MAX_SCORE + 1})"
    flat_index_sql = f"int(((i * {_N_CLASSES} + {history_bin}) * {_N_CLASSES} + {neighbour_bin}) * {_N_GRADES} + {grade_bin})"
    with_context = checkpoint(
        derive_columns(
            with_context, cases=f"transform(covers, (cover, i) -> {flat_index_sql})"
        )
    )

    lookup_sql = f"CAST(split('{','.join(map(repr, _grade_probabilities(with_context)))}', ',') AS ARRAY<DOUBLE>)"
    scored = derive_columns(
        with_context,
        chances=f"transform(cases, c -> {lookup_sql}[c])",
        worst="int(array_position(chances, array_min(chances))) - 1",
    )
    return project(
        scored,
        "row_id",
        *SITE_SURVEY_KEY,
        surprise_bits=f"-log2({join_species_sql('chances[{i}]', ' * ')})",
        chance="chances[worst]",
        species=species_name("worst + 1"),
        cover="covers[worst]",
        history_cover="history[worst]",
        neighbour_cover="neighbours[worst]",
        needs_check=f"chances[worst] < {flag_threshold}D OR exists(covers, c -> c < 0 OR c > {MAX_SCORE})",
    )


def _grade_probabilities(with_context: DataFrame) -> list[float]:
    """Return the probability of each grade given its context, as a flat list indexed by the values in ``cases``."""
    counts = np.zeros((len(SPECIES), _N_CLASSES**2, _N_GRADES))
    for flat_index, count in (
        with_context.selectExpr("explode(cases) AS case")
        .groupBy("case")
        .count()
        .collect()
    ):
        counts.flat[flat_index] = count
    marginals = counts.sum(axis=1, keepdims=True) / max(counts[0].sum(), 1)
    # Use leave-one-out counts so that a score does not inflate its own probability.
    context_totals = counts.sum(axis=2, keepdims=True) - 1
    return (
        ((counts - 1 + _PRIOR_VISITS * marginals) / (context_totals + _PRIOR_VISITS))
        .ravel()
        .tolist()
    )
