"""Compute the dominant species per site and survey month, and their map marker positions.

Maps have one panel per month label, so rows are grouped by site and month label. Surveys that
start in the same month are merged, and repeat visits all contribute to a site's total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.dates import MONTH_LABEL_FORMAT, date_label
from fenscope.functions.scores import (
    nonzero_scores,
    species_array_sql,
    species_name,
    total_cover,
)
from fenscope.operators.frames import (
    ColumnOrSql,
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.groups import (
    Groups,
    SlicedGroupWindows,
    GroupWindows,
    find_skewed_groups,
    salt_for_join,
)
from fenscope.operators.tidy import (
    VISIT_DETAILS,
    cover_zero_to_null,
    filter_located,
    select_observations,
    species_long,
)
from fenscope.runtime import checkpoint, get_max_group_rows
from fenscope.schema import SITE, SPECIES, SURVEY_KEY

SelectionMode = Literal["highest", "lowest"]

SITE_MONTH = ("region", "site", "display_date")
MARKER_COLUMNS = (
    *SITE_MONTH,
    "row_id",
    "species",
    "cover",
    "total_cover",
    *VISIT_DETAILS,
    "x",
    "y",
)

# Columns of a labelled visit that the two maps require.
MAP_INPUT_COLUMNS = (*SITE_MONTH, "row_id", "survey_number", "lat", "lon", *SPECIES)

MAP_DIGITS = 3
TIE_STEP_DEGREES = 0.002

# (east, north) offsets, in steps, that separate two, three or four tied markers, listed by tie order.
TIE_OFFSET_STEPS = {
    2: ((1, 0), (-1, 0)),
    3: ((0, 0), (-1, 0), (1, 0)),
    4: ((0, -1), (-1, 0), (0, 1), (1, 0)),
}

# Sort key for descending cover with nulls (absent species) last.
_COVER_DESC_KEY = "coalesce(-{}, double('infinity'))"

# Map keys cannot be null, so a null survey number is replaced by a sentinel outside the int range.
_SURVEY_KEY = f"coalesce(bigint(survey_number), {2**32}L)"


def filter_mappable_visits(visits: DataFrame) -> DataFrame:
    """Filter tidy visits to those with a region and a location."""
    return filter_located(drop_null_rows(visits, "region"))


def survey_months(visits: DataFrame, **extra: ColumnOrSql) -> DataFrame:
    """Return one row per mapped survey with ``display_date``, the month of its first mappable visit."""
    month_label = date_label(F.min("visit_date"), MONTH_LABEL_FORMAT)
    return summarise(
        filter_mappable_visits(visits), SURVEY_KEY, display_date=month_label, **extra
    )


def display_date(
    visits: DataFrame,
    species: Sequence[str] = SPECIES,
    join_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Label every mappable visit with its survey's month, such as "2023 Jan".

    Already labelled visits are returned unchanged, so one materialised copy can feed several operators here.
    ``join_fn`` overrides how survey months are joined to the visits, so that a caller can reuse the shuffle.
    """
    if "display_date" in visits.columns:
        return visits
    observations = select_observations(filter_mappable_visits(visits), species)
    return (
        join_fn(observations)
        if join_fn
        else null_safe_join(observations, survey_months(visits), SURVEY_KEY)
    )


def site_total_cover(visits: DataFrame, species: Sequence[str] = SPECIES) -> DataFrame:
    """Sum cover per site and month label. Unvegetated sites have a total of 0."""
    labelled = display_date(visits, species)
    return summarise(labelled, SITE_MONTH, total_cover=F.sum(total_cover(species)))


def snap_coordinates(df: DataFrame, digits: int = MAP_DIGITS) -> DataFrame:
    """Round ``lon`` and ``lat`` into ``x`` and ``y``, so GPS jitter does not move markers."""
    return derive_columns(df, x=f"bround(lon, {digits})", y=f"bround(lat, {digits})")


def tie_offsets(markers: DataFrame, step: float = TIE_STEP_DEGREES) -> DataFrame:
    """Offset two to four tied markers so they do not overlap. Larger ties keep the site's coordinates."""
    when_clauses = " ".join(
        f"WHEN tie_count = {count} AND tie_order = {order} THEN array({east}, {north})"
        for count, offsets in TIE_OFFSET_STEPS.items()
        for order, (east, north) in enumerate(offsets, start=1)
    )
    with_offsets = derive_columns(
        markers, move=f"CASE {when_clauses} ELSE array(0, 0) END"
    )
    return derive_columns(
        with_offsets, x=f"x + move[0] * {step}D", y=f"y + move[1] * {step}D"
    ).drop("move")


def top_species_per_site(
    visits: DataFrame,
    pick: SelectionMode = "highest",
    details: Sequence[str] = VISIT_DETAILS,
    species: Sequence[str] = SPECIES,
) -> DataFrame:
    """Select one score per vegetated site and month, with the site's total and the visit's ``details``.

    Present species are sorted by descending cover, then column order, then row order. ``highest``
    selects the first in that order and ``lowest`` the last.
    """
    if pick not in ("highest", "lowest"):
        raise ValueError(f"pick must be 'highest' or 'lowest', not {pick!r}")
    agg_name, species_order = (
        ("max", species) if pick == "highest" else ("min", species[::-1])
    )
    sign = 1 if pick == "highest" else -1

    scored = derive_columns(
        display_date(visits, species),
        scores=nonzero_scores(species_order),
        cover=f"array_{agg_name}(scores)",
        place="array_position(scores, cover)",
    )
    sort_keys = f"cover, {-sign} * place AS by_column, ~row_id AS by_row"
    sites = summarise(
        drop_null_rows(scored, "cover"),
        SITE_MONTH,
        chosen=f"{agg_name}(struct({', '.join((sort_keys, 'place', 'row_id', *details))}))",
        total_cover=F.sum(total_cover(species)),
    )
    chosen_cols = [f"chosen.{name}" for name in ("row_id", "cover", *details)]
    return project(
        sites,
        *SITE_MONTH,
        "total_cover",
        *chosen_cols,
        species=species_name("chosen.place", species_order),
    )


def dominant_species(
    visits: DataFrame,
    pick: SelectionMode = "highest",
    species: Sequence[str] = SPECIES,
    digits: int = MAP_DIGITS,
) -> DataFrame:
    """Return one map marker per vegetated site and month; see :func:`top_species_per_site`."""
    top_species = top_species_per_site(visits, pick, species=species)
    return snap_coordinates(top_species, digits).select(*MARKER_COLUMNS)


def _max_visits_per_task(visits: DataFrame, species: Sequence[str]) -> int:
    """Return the maximum number of visits per group whose scores fit in one task."""
    return max(get_max_group_rows(visits.sparkSession) // len(species), 1)


def _site_month_groups(
    visits: DataFrame, skewed_regions: DataFrame, species: Sequence[str]
) -> Groups:
    """Build the site-month grouping, measuring only regions large enough to contain an oversized site.

    When the input is ordered by date, a task rarely reads a site twice, so counting every site would
    shuffle one row per visit.
    """
    site_groups = Groups.measure(
        visits.join(skewed_regions, "region", "left_semi"), SITE
    )
    return site_groups.within("display_date").grown(lambda n: n * len(species))


def top_species_with_ties(
    visits: DataFrame, species: Sequence[str] = SPECIES
) -> DataFrame:
    """Return every visit and species tied for its site's highest score, with ``tie_count`` and ``tie_order``.

    An unvegetated site keeps one placeholder row (the first species of its first visit, with null
    cover), so that it still counts towards its panel.
    """

    def find_ties(sites: GroupWindows, df: DataFrame) -> DataFrame:
        scored = derive_columns(
            df, best=F.array_max(nonzero_scores(species)), total=total_cover(species)
        )
        scored = sites.with_totals(
            scored, top="max(best)", total_cover="sum(total)", first="min(row_id)"
        )
        top_visits = scored.filter("best = top OR (top IS NULL AND row_id = first)")
        tied = species_long(top_visits, species).filter(
            "cover = top OR (top IS NULL AND species_ord = 1)"
        )
        tied = derive_columns(tied, cover="top").drop("best", "total", "top", "first")
        numbered = sites.with_position(tied, ["species_ord", "row_id"], "tie_order")
        return sites.with_totals(numbered, tie_count="count(*)")

    skewed_regions = find_skewed_groups(
        visits, ["region"], _max_visits_per_task(visits, species)
    )
    return _site_month_groups(visits, skewed_regions, species).apply(
        display_date(visits, species), find_ties
    )


def codominant_species(
    visits: DataFrame,
    species: Sequence[str] = SPECIES,
    digits: int = MAP_DIGITS,
    step: float = TIE_STEP_DEGREES,
) -> DataFrame:
    """Return one map marker per species tied for a site's highest cover, offset to avoid overlap."""
    markers = snap_coordinates(top_species_with_ties(visits, species), digits)
    return tie_offsets(markers, step).select(*MARKER_COLUMNS, "tie_count", "tie_order")


def site_cover_ranks(visits: DataFrame, species: Sequence[str] = SPECIES) -> DataFrame:
    """Rank every score within its site and month by descending cover.

    ``cover_order`` numbers the present species without ties. ``cover_rank`` gives equal covers
    the same rank, and absent species distinct ranks after all present ones.
    """
    calendars = checkpoint(_region_calendars(visits))
    max_visits = _max_visits_per_task(visits, species)
    # Size tasks by score count: visits compress so well that tasks sized by shuffle bytes would run out of memory.
    n_scores = (calendars.selectExpr("sum(n_visits)").first()[0] or 0) * len(species)
    skewed_regions = find_skewed_groups(
        calendars, ["region"], max_visits, "sum(n_visits)"
    )
    site_months = _site_month_groups(visits, skewed_regions, species)

    def join_by_site(observations: DataFrame) -> DataFrame:
        """Join survey months using the same partitioning as the ranking, so visits are shuffled only once."""
        salt_exprs = ("site", f"IF({site_months.oversized}, row_id, NULL)")
        salted, replicated = salt_for_join(
            observations, calendars, ["region"], skewed_regions, salt_exprs, n_scores
        )
        return derive_columns(
            salted.join(replicated.hint("shuffle_hash"), "block"),
            display_date=f"months[{_SURVEY_KEY}]",
        )

    def rank_scores(sites: GroupWindows, df: DataFrame) -> DataFrame:
        if isinstance(sites, SlicedGroupWindows):
            ranked = _rank_scores_in_slices(sites, df.drop("block"), species)
        else:
            ranked = _rank_scores_in_arrays(
                df, species, min(n_scores, max_visits * len(species))
            )
        return ranked.select(
            *SITE_MONTH, "row_id", "species", "cover", "place", "first_place"
        )

    labelled = display_date(visits, species, join_by_site)
    input_cols = [
        name
        for name in (*SITE_MONTH, "block", "row_id", *species)
        if name in labelled.columns
    ]
    return project(
        site_months.apply(labelled.select(*input_cols), rank_scores),
        *SITE_MONTH,
        "row_id",
        "species",
        "cover",
        cover_order="IF(cover IS NULL, NULL, place)",
        cover_rank="IF(cover IS NULL, place, first_place)",
    )


def _region_calendars(visits: DataFrame) -> DataFrame:
    """Return each region's mappable ``n_visits`` and, for unlabelled input, a ``months`` map of survey to label."""
    if "display_date" in visits.columns:
        return summarise(visits, ["region"], n_visits="count(*)")
    months_sql = f"map_from_entries(collect_list(struct({_SURVEY_KEY}, display_date)))"
    return summarise(
        survey_months(visits, n_visits="count(*)"),
        ["region"],
        n_visits="sum(n_visits)",
        months=months_sql,
    )


def _rank_scores_in_arrays(
    visits: DataFrame, species: Sequence[str], max_scores: int
) -> DataFrame:
    """Compute ``place`` (row number) and ``first_place`` (rank) for site-months with up to ``max_scores`` scores.

    Each task sorts only visits. The scores, several times as many, are sorted in one array per site and month.
    """
    visit_cols = ("row_id", *species)
    group_keys = [name for name in visits.columns if name not in visit_cols]
    sites = summarise(
        cover_zero_to_null(visits, species),
        group_keys,
        visits=F.collect_list(F.struct(*visit_cols)),
    )
    score_template = f"struct({_COVER_DESC_KEY.format('v.{s}')} AS deficit, {{i}} + 1 AS species_ord, v.row_id, v.{{s}} AS cover)"
    sorted_sql = f"sort_array(flatten(transform(visits, v -> {species_array_sql(score_template, species)})))"
    scores = project(sites, *SITE_MONTH, scores=sorted_sql).selectExpr(
        "*", "posexplode(scores) AS (n_before, score)"
    )
    scores = project(scores, "*", "score.*", n_greater="0")
    # Binary search the site's sorted scores for the first one with this cover.
    for step in (1 << bit for bit in reversed(range(max_scores.bit_length()))):
        is_greater = f"get(scores, n_greater + {step - 1}).deficit < deficit"
        scores = derive_columns(
            scores, n_greater=f"n_greater + IF({is_greater}, {step}, 0)"
        )
    return derive_columns(
        scores,
        species=species_name("species_ord", species),
        place="n_before + 1L",
        first_place="n_greater + 1L",
    )


def _rank_scores_in_slices(
    sites: SlicedGroupWindows, visits: DataFrame, species: Sequence[str]
) -> DataFrame:
    """Compute ``place`` and ``first_place`` for sites with too many scores for one task."""
    scores = derive_columns(
        cover_zero_to_null(species_long(visits, species)),
        deficit=_COVER_DESC_KEY.format("cover"),
    )
    ranked = sites.with_position(scores, ["deficit", "species_ord", "row_id"], "place")
    return sites.within("deficit").with_totals(ranked, first_place="min(place)")
