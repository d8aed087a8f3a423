"""Probabilistic record linkage (Fellegi and Sunter 1969) to find sheet rows that record the same visit.

Candidate pairs are compared on several *comparison fields*, such as time, position and water readings. Each
field has one agreement probability for matches (m) and another for non-matches (u). Both are estimated from
the unlabelled sheet by expectation-maximisation. This distinguishes a re-entry with several typos from a
different visit on the same day, which may have the same scores but shares no instrument readings.

Crews also copy their readings over to a revisit, which makes it indistinguishable from a mistyped time.
Probable links between different times are therefore reported, but by default not used for grouping.

Spark aggregates the pairs into counts per agreement pattern. There are at most 3 ** len(COMPARISON_FIELDS)
patterns, and their counts are sufficient statistics for the fit.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from fenscope.models.regression import sigmoid
from fenscope.operators.frames import (
    derive_columns,
    project,
    filter_duplicate_keys,
    split_by_ids,
    union_all,
)
from fenscope.operators.graphs import connected_components
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.operators.linkage import assign_visit_ids, group_exact_duplicates
from fenscope.operators.tidy import cover_null_to_zero
from fenscope.runtime import checkpoint
from fenscope.schema import OTHER_TAXA, SHEET_SCHEMA, SITE_SURVEY_KEY, SPECIES

COMPARISON_FIELDS = {
    "time": ("visit_ts",),
    "names": SITE_SURVEY_KEY,
    "latitude": ("lat_dd",),
    "longitude": ("long_dd",),
    "scores": (*SPECIES, "total_sav"),
    "other_taxa": OTHER_TAXA,
    "depths": ("water_depth_cm", "secchi_cm", "floc_cm"),
    "chemistry": ("water_temp_c", "ph", "conductivity_us", "oxygen_mg_l"),
    "gps_error": ("gps_error_m",),
    "remarks": ("photo_ref", "photo_count", "field_notes"),
}

# Rows are candidates for comparison if they agree on every field of at least one blocking key.
BLOCKING_KEYS = (("names",), ("latitude", "longitude"), ("time", "depths"))

MIN_PROBABILITY = 0.9

_MAX_ITERATIONS = 500


class MatchWeights(NamedTuple):
    """The ``prior`` match probability and each field's m-probability (``same``) and u-probability (``other``)."""

    prior: float
    same: np.ndarray
    other: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of a match and each field's agreement and disagreement weights."""
        prior_log_odds = float(np.log(self.prior / (1 - self.prior)))
        return (
            prior_log_odds,
            np.log(self.same / self.other),
            np.log((1 - self.same) / (1 - self.other)),
        )


def fit_match_weights(patterns: np.ndarray, counts: np.ndarray) -> MatchWeights:
    """Fit match weights to ``counts`` of patterns, coded 1 for agreement, -1 for disagreement and 0 for no evidence.

    A pseudocount of ten pairs per class regularises the fit when the sheet has few or no matches or non-matches.
    """
    agreed, disagreed = patterns > 0, patterns < 0
    weights = initial = MatchWeights(
        0.5, np.full(patterns.shape[1], 0.9), np.full(patterns.shape[1], 0.2)
    )
    for _ in range(_MAX_ITERATIONS):
        prior_log_odds, agree_weights, disagree_weights = weights.log_odds()
        expected_matches = counts * sigmoid(
            prior_log_odds + agreed @ agree_weights + disagreed @ disagree_weights
        )
        agreement_probs = (
            (pair_counts @ agreed + 10 * prior_probs)
            / (pair_counts @ (agreed | disagreed) + 10)
            for pair_counts, prior_probs in (
                (expected_matches, initial.same),
                (counts - expected_matches, initial.other),
            )
        )
        previous = weights
        weights = MatchWeights(
            (expected_matches.sum() + 10) / (counts.sum() + 20), *agreement_probs
        )
        if np.abs(np.hstack(weights) - np.hstack(previous)).max() < 1e-10:
            break
    return weights


def _field_hash(columns: tuple[str, ...]) -> str:
    """Build a SQL expression that hashes ``columns``, or is null if they are all null."""
    null_checks = [f"{name} IS NULL" for name in columns]
    return f"IF({' AND '.join(null_checks)}, NULL, xxhash64({', '.join((*null_checks, *columns))}))"


def _explode_shared_blocks(records: DataFrame) -> DataFrame:
    """Emit each record once per ``block`` it shares with another, finding those without shuffling the field hashes."""
    key_exprs = [
        " ^ ".join(f"aspects[{list(COMPARISON_FIELDS).index(name)}]" for name in fields)
        for fields in BLOCKING_KEYS
    ]
    block_keys = records.selectExpr(
        "row_id", f"posexplode(array({', '.join(key_exprs)})) AS (kind, block)"
    )
    shared = checkpoint(
        filter_duplicate_keys(block_keys.filter("block IS NOT NULL"), "block").drop(
            "block"
        )
    )
    return union_all(
        derive_columns(
            split_by_ids(records, shared.filter(f"kind = {index}"))[0], block=key
        )
        for index, key in enumerate(key_exprs)
    ).filter("block IS NOT NULL")


def compare_candidate_pairs(visits: DataFrame) -> DataFrame:
    """Return candidate pairs ``a`` and ``b`` with their agreement ``pattern``; a field null in both is no evidence.

    Uses the sorted neighbourhood method: each block is sorted by the field hashes, in forward and in reverse field
    order, and each row is compared with its predecessor. Entries of the same visit then sort next to each other,
    and the number of pairs is linear in the number of rows.
    """
    hash_exprs = map(_field_hash, COMPARISON_FIELDS.values())
    records = checkpoint(
        project(visits, "row_id", aspects=f"array({', '.join(hash_exprs)})")
    )
    blocked = checkpoint(_explode_shared_blocks(records))

    def pair_with_predecessors(windows: GroupWindows, df: DataFrame) -> DataFrame:
        for name, sort_key in (
            ("forwards", "aspects"),
            ("backwards", "reverse(aspects)"),
        ):
            predecessor_agg = {name: ("max", "struct(key, row_id, aspects)")}
            df = windows.with_preceding(
                derive_columns(df, key=sort_key), ["key", "row_id"], **predecessor_agg
            )
        return derive_columns(
            df, other="explode(array_compact(array(forwards, backwards)))"
        )

    pairs = Groups.measure(blocked, ["block"]).apply(blocked, pair_with_predecessors)
    pattern_sql = "zip_with(aspects, other.aspects, (x, y) -> CASE WHEN x = y THEN 1 WHEN x <=> y THEN 0 ELSE -1 END)"
    return project(pairs, a="other.row_id", b="row_id", pattern=pattern_sql)


class LinkageResult(NamedTuple):
    """Each row's ``visit_id`` and ``n_entries``, the ``links`` between non-identical rows, and the fitted ``weights``."""

    groups: DataFrame
    links: DataFrame
    weights: DataFrame


def link_by_probability(
    visits: DataFrame,
    min_probability: float = MIN_PROBABILITY,
    across_times: bool = False,
) -> LinkageResult:
    """Group exact duplicates and pairs with a match probability of at least ``min_probability`` transitively.

    Only ``same_time`` links merge groups, unless ``across_times`` is set.
    """
    zero_filled = cover_null_to_zero(visits.select("row_id", *SHEET_SCHEMA), SPECIES)
    row_versions, versions = group_exact_duplicates(zero_filled)
    pairs = compare_candidate_pairs(zero_filled)
    # Count all exact duplicates of a row as one pair, so that a heavily duplicated row cannot dominate the fit.
    for side in "ab":
        pairs = pairs.join(
            project(row_versions, **{side: "row_id", f"of_{side}": "version"}), side
        )
    pairs = checkpoint(
        project(
            pairs, "pattern", a="least(of_a, of_b)", b="greatest(of_a, of_b)"
        ).distinct()
    )
    pattern_counts = sorted(pairs.groupBy("pattern").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(COMPARISON_FIELDS)
    )
    weights = fit_match_weights(
        patterns, np.array([count for _, count in pattern_counts])
    )

    prior_log_odds, agree_weights, disagree_weights = weights.log_odds()
    match_weight_sql = " + ".join(
        f"CASE pattern[{i}] WHEN 1 THEN {agree_weight}D WHEN -1 THEN {disagree_weight}D ELSE 0 END"
        for i, (agree_weight, disagree_weight) in enumerate(
            zip(agree_weights, disagree_weights)
        )
    )
    same_time_sql = f"pattern[{list(COMPARISON_FIELDS).index('time')}] >= 0"
    scored = project(
        pairs,
        "a",
        "b",
        probability=f"1 / (1 + exp(-({prior_log_odds}D + {match_weight_sql})))",
        same_time=same_time_sql,
    )
    links = scored.filter(f"a != b AND probability >= {min_probability}D")
    components = connected_components(
        links if across_times else links.filter("same_time")
    )
    weight_rows = zip(
        COMPARISON_FIELDS,
        *(
            column.tolist()
            for column in (weights.same, weights.other, agree_weights, disagree_weights)
        ),
    )
    schema = "aspect string, agrees_if_same double, agrees_if_other double, if_agreed double, if_differed double"
    return LinkageResult(
        assign_visit_ids(
            row_versions, versions, project(components, version="node", visit_id="root")
        ),
        links,
        visits.sparkSession.createDataFrame(list(weight_rows), schema),
    )
