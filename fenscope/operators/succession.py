"""Site-level vegetation changes between consecutive surveys.

Visits are first aggregated to one row per site and survey. This bounds each site's window
partition by the number of surveys in its region, however many visits the site has.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import (
    ZERO_AS_NULL_SQL,
    join_species_sql,
    is_vegetated,
    per_species_exprs,
    presence_mask,
    species_array_sql,
    explode_species,
    total_cover,
)
from fenscope.operators.frames import (
    ColumnOrSql,
    derive_columns,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.schema import SITE, SITE_SURVEY_KEY, SPECIES, SURVEY_KEY

# Possible dominance states of a site: one of the species, or bare ground.
STATES = (*(name.upper() for name in SPECIES), "BARE")

SITE_HISTORY_WINDOW = "PARTITION BY region, site ORDER BY survey_number"

_STATE_NAMES = "array({})".format(", ".join(f"'{state}'" for state in STATES))


def aggregate_by_site_survey(visits: DataFrame, **aggregates: ColumnOrSql) -> DataFrame:
    """Aggregate visits by region, site and survey, dropping rows with a null key."""
    return summarise(
        drop_null_rows(visits, *SITE_SURVEY_KEY), SITE_SURVEY_KEY, **aggregates
    )


def declining_sites(visits: DataFrame, per_region: int = 10) -> DataFrame:
    """Return each region's top sites by cover lost between their peak and latest survey."""
    sites = summarise(
        aggregate_by_site_survey(visits, cover=F.max(total_cover())),
        SITE,
        peak_survey="max(struct(cover, survey_number)).survey_number",
        peak_cover="max(cover)",
        latest_survey="max(survey_number)",
        latest_cover="max_by(cover, survey_number)",
    )
    losses = derive_columns(sites, cover_lost="peak_cover - latest_cover").filter(
        "cover_lost > 0"
    )
    # Spark applies the rank limit in each task before the shuffle, so large regions do not cause skew.
    rank_sql = "row_number() OVER (PARTITION BY region ORDER BY cover_lost DESC, site) AS loss_rank"
    ranked = losses.selectExpr(*SITE, rank_sql, *losses.columns[len(SITE) :])
    return ranked.filter(f"loss_rank <= {per_region}")


def _top_scores(visits: DataFrame) -> DataFrame:
    sites = aggregate_by_site_survey(
        visits, scores=species_array_sql(f"max({ZERO_AS_NULL_SQL})")
    )
    return derive_columns(sites, top="array_max(scores)")


def dominance_share(visits: DataFrame) -> DataFrame:
    """Compute the share of each survey's sites in each dominance state, splitting ties equally."""
    # Scale by the LCM of all tie sizes so weights are integers and sums are exact in any order.
    weight_scale = math.lcm(*range(1, len(SPECIES) + 1))
    sites = derive_columns(
        _top_scores(visits),
        n_top=join_species_sql("IF(scores[{i}] = top, 1, 0)", " + "),
    )
    weights_sql = join_species_sql(
        f"sum(IF(scores[{{i}}] = top, {weight_scale} DIV n_top, 0))"
    )
    surveys = summarise(
        sites,
        SURVEY_KEY,
        n_sites="count(*)",
        parts=f"array({weights_sql}, {weight_scale} * count_if(top IS NULL))",
    )
    states = surveys.selectExpr("*", "posexplode(parts) AS (place, part)").filter(
        "part > 0"
    )
    return states.selectExpr(
        *SURVEY_KEY,
        f"{_STATE_NAMES}[place] AS state",
        f"part / {weight_scale} AS site_weight",
        "n_sites",
        "site_weight / n_sites AS site_share",
    )


def _count_transitions(visits: DataFrame) -> DataFrame:
    """Count state transitions per region; ``target`` is null for a site's last survey."""
    state_index_sql = f"int(coalesce(array_position(scores, top), {len(STATES)})) - 1"
    states = project(_top_scores(visits), *SITE_SURVEY_KEY, source=state_index_sql)
    transitions = derive_columns(
        states, target=f"lead(source) OVER ({SITE_HISTORY_WINDOW})"
    )
    return summarise(transitions, ("region", "source", "target"), n="count(*)")


def dominance_transitions(visits: DataFrame) -> DataFrame:
    """Compute per-region counts and probabilities of transitions between dominance states."""
    return project(
        drop_null_rows(_count_transitions(visits), "target"),
        "region",
        from_state=f"{_STATE_NAMES}[source]",
        to_state=f"{_STATE_NAMES}[target]",
        n_transitions="n",
        probability="n / sum(n) OVER (PARTITION BY region, source)",
    )


def dominance_projection(visits: DataFrame, steps: int = 20) -> DataFrame:
    """Return each region's current state distribution and its projection ``steps`` surveys ahead.

    The observed transitions form a Markov chain; states with no outgoing transitions are absorbing.
    A region's chain is one row of at most 90 counts, so all steps run in a single expression.
    """
    n_states = len(STATES)
    indices_sql = f"sequence(0, {n_states - 1})"

    def array_sum_sql(values: str) -> str:
        return f"aggregate({values}, 0D, (sum, value) -> sum + value)"

    def transition_count_sql(source: str, target: str | int) -> str:
        return (
            f"coalesce(try_element_at(counts, {source} * {n_states + 1} + {target}), 0)"
        )

    map_entry_sql = f"struct(source * {n_states + 1} + coalesce(target, {n_states}), n)"
    chains = summarise(
        _count_transitions(visits),
        ["region"],
        counts=f"map_from_entries(collect_list({map_entry_sql}))",
    )
    chains = derive_columns(
        chains,
        moves=f"transform({indices_sql}, i -> transform({indices_sql}, j -> {transition_count_sql('i', 'j')}))",
        sites=f"transform({indices_sql}, i -> {transition_count_sql('i', n_states)})",
    )
    probability_sql = (
        f"coalesce(try_divide(n, {array_sum_sql('row')}), IF(i = j, 1D, 0D))"
    )
    chains = derive_columns(
        chains,
        chances=f"transform(moves, (row, i) -> transform(row, (n, j) -> {probability_sql}))",
        current=f"transform(sites, n -> n / {array_sum_sql('sites')})",
    )
    next_share_sql = " + ".join(f"mix[{i}] * chances[{i}][j]" for i in range(n_states))
    projected_sql = f"aggregate(array_repeat(0, {steps}), current, (mix, _) -> transform({indices_sql}, j -> {next_share_sql}))"
    shares_sql = f"inline(arrays_zip({_STATE_NAMES}, current, {projected_sql}))"
    return chains.selectExpr(
        "region", f"{shares_sql} AS (state, current_share, projected_share)"
    )


def presence_transitions(
    visits: DataFrame, mask: str | None = None, **aggregates: ColumnOrSql
) -> DataFrame:
    """Return the current and previous species bitmasks for each site and survey.

    ``now`` is the current bitmask and ``before`` is the one from survey ``previous_number``.
    ``mask`` names a precomputed bitmask column to use instead of the scores.
    Additional ``aggregates`` are computed over the visits of each site and survey.
    """
    return derive_columns(
        aggregate_by_site_survey(
            visits, now=F.bit_or(mask or presence_mask()), **aggregates
        ),
        before=f"lag(now) OVER ({SITE_HISTORY_WINDOW})",
        previous_number=f"lag(survey_number) OVER ({SITE_HISTORY_WINDOW})",
    )


def species_turnover(visits: DataFrame) -> DataFrame:
    """Count the sites each species gained, lost and retained since the region's previous survey."""
    counts = summarise(
        presence_transitions(visits),
        (*SURVEY_KEY, "previous_number"),
        n_sites="count(*)",
        **per_species_exprs("gained_{s}", "sum(getbit(now & ~before, {i}))"),
        **per_species_exprs("lost_{s}", "sum(getbit(before & ~now, {i}))"),
        **per_species_exprs("held_{s}", "sum(getbit(now & before, {i}))"),
    )
    previous_survey_sql = """max(survey_number) OVER (PARTITION BY region ORDER BY bigint(survey_number)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    consecutive = derive_columns(counts, preceding=previous_survey_sql).filter(
        "previous_number = preceding"
    )
    unpivot_expr = explode_species(
        n_gained="gained_{s}", n_lost="lost_{s}", n_held="held_{s}"
    )
    return project(
        consecutive.select("*", unpivot_expr),
        *SURVEY_KEY,
        "species",
        "previous_number",
        "n_gained",
        "n_lost",
        "n_held",
        n_absent="n_sites - n_gained - n_lost - n_held",
        turnover="try_divide(n_gained + n_lost, n_gained + n_lost + n_held)",
    )


def bare_spells(visits: DataFrame) -> DataFrame:
    """Find each site's runs of consecutive unvegetated surveys, with the recovery survey of each."""
    sites = aggregate_by_site_survey(
        visits, vegetated=F.bool_or(is_vegetated()), first_date="min(visit_date)"
    )
    next_vegetated_sql = f"""min(IF(vegetated, struct(survey_number, first_date), NULL))
        OVER ({SITE_HISTORY_WINDOW} DESC ROWS UNBOUNDED PRECEDING)"""
    bare_runs = summarise(
        derive_columns(sites, recovery=next_vegetated_sql).filter("NOT vegetated"),
        (*SITE, "recovery"),
        first_survey="min(survey_number)",
        last_survey="max(survey_number)",
        n_surveys="count(*)",
        bare_since="min_by(first_date, survey_number)",
    )
    return derive_columns(
        bare_runs,
        recovery_survey="recovery.survey_number",
        days_to_recovery="datediff(recovery.first_date, bare_since)",
    ).drop("recovery", "bare_since")
