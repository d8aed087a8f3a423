"""Estimate per-crew detection probabilities and species occupancy corrected for imperfect detection.

Detection is estimated from sampling occasions on which a species is known, or very likely, to be present:

* Revisits. If another occasion of the same site and survey detected it, this occasion is a valid trial.
* Histories. If it was detected at the site in both the previous and the next survey, it was usually present
  in between. That probability, its persistence, is the ratio of detection in such gaps to detection on revisits.

Rows with the same timestamp and crew are duplicates and count as one occasion. Each crew's rate is shrunk
towards the species' overall rate, which stabilises the estimates for crews with few trials. Every step is a
closed-form grouped aggregation, so there are no iterative passes over the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import (
    join_species_sql,
    per_species_exprs,
    presence_mask,
    explode_species,
)
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.succession import SITE_HISTORY_WINDOW
from fenscope.runtime import checkpoint
from fenscope.schema import SITE_SURVEY_KEY, SURVEY_KEY

# Prior strength: the species' overall rate has the same weight as this many of a crew's own trials.
PRIOR_TRIALS = 20

_COUNTS = ("revisit_trials", "revisit_finds", "history_trials", "history_finds")


def detection_evidence(visits: DataFrame) -> DataFrame:
    """Aggregate trials, detections and the crew's share of the sites per survey, crew and species."""
    occasions = summarise(
        drop_null_rows(visits, *SITE_SURVEY_KEY),
        (*SITE_SURVEY_KEY, "crew", "visit_ts"),
        mask=F.bit_or(presence_mask()),
    )
    by_crew = checkpoint(
        summarise(
            occasions,
            (*SITE_SURVEY_KEY, "crew"),
            n="count(*)",
            **per_species_exprs("found_{s}", "sum(getbit(mask, {i}))"),
        )
    )
    sites = summarise(
        by_crew,
        SITE_SURVEY_KEY,
        n_site="sum(n)",
        once=join_species_sql("IF(sum(found_{s}) >= 1, shiftleft(1, {i}), 0)", " + "),
        twice=join_species_sql("IF(sum(found_{s}) >= 2, shiftleft(1, {i}), 0)", " + "),
    )
    adjacent_mask_sql = f"lag(once, 1, 0) OVER ({SITE_HISTORY_WINDOW}) & lead(once, 1, 0) OVER ({SITE_HISTORY_WINDOW})"
    sites = derive_columns(sites, flanked=f"IF(n_site = 1, {adjacent_mask_sql}, 0)")

    flag_exprs = {
        name: f"getbit({name}, {{i}})" for name in ("once", "twice", "flanked")
    }
    species_rows = null_safe_join(by_crew, sites, SITE_SURVEY_KEY).select(
        *SURVEY_KEY,
        "crew",
        "n",
        "n_site",
        explode_species(found="found_{s}", **flag_exprs),
    )
    return summarise(
        species_rows,
        (*SURVEY_KEY, "crew", "species"),
        revisit_trials="sum(IF(twice = 1, n, once * (n - found)))",
        revisit_finds="sum(twice * found)",
        history_trials="sum(flanked * n)",
        history_finds="sum(flanked * found)",
        crew_sites="sum(n / n_site)",
        sites_found="sum(found / n_site)",
        sites_known="sum(once * n / n_site)",
    )


def crew_detection(evidence: DataFrame) -> DataFrame:
    """Estimate the per-occasion detection probability and its standard error for each crew and species."""
    sum_exprs = {name: f"sum({name})" for name in _COUNTS}
    species_rates = derive_columns(
        summarise(evidence, ["species"], **sum_exprs),
        in_gaps="(history_finds + 1) / (history_trials + 1)",
        on_revisits=f"(revisit_finds + {PRIOR_TRIALS} * in_gaps) / (revisit_trials + {PRIOR_TRIALS})",
        overall="greatest(in_gaps, on_revisits)",
        persistence="in_gaps / overall",
    )
    # Safe to broadcast: one row per species.
    pooled_rates = F.broadcast(
        species_rates.select("species", "overall", "persistence")
    )
    crew_rates = derive_columns(
        summarise(evidence, ("crew", "species"), **sum_exprs).join(
            pooled_rates, "species"
        ),
        trials=f"revisit_trials + persistence * history_trials + {PRIOR_TRIALS}",
        chance=f"least((revisit_finds + history_finds + {PRIOR_TRIALS} * overall) / trials, 1D)",
    )
    return project(
        crew_rates,
        "crew",
        "species",
        *_COUNTS,
        detection_probability="chance",
        detection_error="sqrt(chance * (1 - chance) / (trials + 1))",
    )


def occupancy(evidence: DataFrame, detection: DataFrame) -> DataFrame:
    """Return the crew's detection probability and the survey's occupancy per survey, species and crew.

    ``observed_occupancy`` is the fraction of sites where the species was detected. ``occupancy`` divides
    the detections by the number expected at full occupancy, and is clamped between the observed fraction and 1.
    """
    with_detection = null_safe_join(
        evidence, detection.drop(*_COUNTS), ("crew", "species")
    )
    key = (*SURVEY_KEY, "species")
    observed_sql = "least(sum(sites_known) / sum(crew_sites), 1D)"
    corrected_sql = "sum(sites_found) / sum(crew_sites * detection_probability)"
    survey_occupancy = summarise(
        with_detection,
        key,
        n_sites="bigint(rint(sum(crew_sites)))",
        observed_occupancy=observed_sql,
        occupancy=f"least(greatest({corrected_sql}, {observed_sql}), 1D)",
    )
    crew_rates = with_detection.select(
        *key, "crew", "crew_sites", "detection_probability", "detection_error"
    )
    return null_safe_join(crew_rates, survey_occupancy, key)
