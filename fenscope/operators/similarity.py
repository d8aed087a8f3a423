"""Exact k-nearest-neighbour search for surveys in other regions with similar species frequencies.

Surveys are sorted along a Z-order curve and partitioned into leaves. The first pass finds matches
within each leaf, which gives every survey a search radius. The second pass searches only the other
leaves whose bounding box lies within that radius. Leaves that receive many queries are salted into
blocks, which are processed in separate tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fenscope.functions.plane import z_order
from fenscope.functions.scores import join_species_sql, per_species_exprs
from fenscope.geo.nearest import FAN_OUT, box_levels, leaves_in_reach
from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    repartition_by_hash,
    summarise,
)
from fenscope.operators.groups import Groups, GroupWindows
from fenscope.operators.statistics import aggregate_species_counts
from fenscope.runtime import checkpoint
from fenscope.schema import SPECIES, SURVEY_KEY

_COGROUP_KEYS = ("node", "block")
_MATCH_SCHEMA = "region string, survey_number int, match_region string, match_survey int, distance double"


def similar_surveys(
    visits: DataFrame, n_matches: int = 5, leaf_size: int = 512
) -> DataFrame:
    """Return each survey's ``n_matches`` nearest surveys in other regions, by Euclidean distance."""

    def match_in_batches(queries: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        offsets = range(0, max(len(queries), 1), leaf_size)
        return pd.concat(
            _nearest_neighbours(queries[i : i + leaf_size], targets, n_matches)
            for i in offsets
        )

    surveys, n_leaves = _partition_profiles_into_leaves(visits, leaf_size)
    by_leaf = repartition_by_hash(surveys, "node").groupBy("node")
    local_matches = checkpoint(
        by_leaf.applyInPandas(lambda leaf: match_in_batches(leaf, leaf), _MATCH_SCHEMA)
    )

    search_radii = summarise(
        local_matches,
        SURVEY_KEY,
        radius=f"IF(count(*) = {n_matches}, max(distance), NULL)",
    )
    queries = project(
        surveys.join(search_radii, list(SURVEY_KEY), "left").where(
            "radius IS NULL OR radius > 0"
        ),
        *SURVEY_KEY,
        **per_species_exprs("q_{s}", "{s}"),
        home="node",
        reach="coalesce(radius * radius, double('infinity'))",
    )
    targets = checkpoint(_limit_duplicate_profiles(surveys, n_matches))
    leaf_boxes = summarise(
        targets,
        ["node"],
        **per_species_exprs("lo_{s}", "min({s})"),
        **per_species_exprs("hi_{s}", "max({s})"),
        **per_species_exprs("at_{s}", "min_by({s}, place)"),
    )
    levels = box_levels(leaf_boxes, [], SPECIES, n_leaves)
    root_queries = derive_columns(queries, node=f"home DIV {FAN_OUT ** len(levels)}")
    cross_leaf_queries = leaves_in_reach(root_queries, levels, SPECIES).where(
        "node != home"
    )
    cross_leaf_queries = project(
        cross_leaf_queries, *SURVEY_KEY, "node", **per_species_exprs("{s}", "q_{s}")
    )
    query_groups, target_groups = (
        repartition_by_hash(side, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
        for side in _meetings(cross_leaf_queries, targets, 4 * leaf_size)
    )
    cross_leaf_matches = query_groups.cogroup(target_groups).applyInPandas(
        match_in_batches, _MATCH_SCHEMA
    )

    rank_sql = """row_number() OVER (
        PARTITION BY region, survey_number ORDER BY distance, match_region, match_survey)"""
    ranked = local_matches.unionByName(cross_leaf_matches).selectExpr(
        *SURVEY_KEY,
        f"{rank_sql} AS match_rank",
        "match_region",
        "match_survey",
        "distance",
    )
    return ranked.where(f"match_rank <= {n_matches}")


def _meetings(
    visitors: DataFrame, targets: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt each leaf's queries (``visitors``) into blocks of about ``block_size``, and replicate its targets to each."""
    visitors = checkpoint(visitors)
    block_counts = checkpoint(
        summarise(visitors, ["node"], n_blocks=f"ceil(count(*) / {block_size})")
    )
    salted_queries = derive_columns(
        null_safe_join(visitors, block_counts, ["node"]),
        block="pmod(xxhash64(region, survey_number, node), n_blocks)",
    )
    replicated_targets = derive_columns(
        null_safe_join(targets, block_counts, ["node"]),
        block="explode(sequence(0, n_blocks - 1))",
    )
    return salted_queries, replicated_targets.toDF(*replicated_targets.columns)


def _partition_profiles_into_leaves(
    visits: DataFrame, leaf_size: int
) -> tuple[DataFrame, int]:
    """Return each survey's profile with its Z-order position (``place``) and leaf ``node``, and the leaf count.

    The curve is split once in every segment of half a leaf, where it crosses the boundary of the largest cell.
    A leaf spanning such a jump would have a bounding box so wide that nearly every query would search it.
    """
    species_counts = aggregate_species_counts(
        drop_null_rows(visits, *SURVEY_KEY), SURVEY_KEY
    )
    profiles = project(
        species_counts, *SURVEY_KEY, **per_species_exprs("{s}", "n_{s} / n_visits")
    )
    # The hash interleaves regions among identical profiles, so that they find matches within their own leaf.
    profiles = checkpoint(
        derive_columns(
            profiles,
            pool="0",
            z=z_order(SPECIES),
            mix="xxhash64(region, survey_number)",
        )
    )
    global_grouping = Groups.measure(profiles, ["pool"])
    segment_size = max(leaf_size // 2, 1)

    def rank_by_z_order(windows: GroupWindows, df: DataFrame) -> DataFrame:
        return windows.with_preceding(
            df, ["z", *SPECIES, "mix"], n_before=("sum", "1L"), z_before=("max", "z")
        )

    ranked = derive_columns(
        global_grouping.apply(profiles, rank_by_z_order), place="coalesce(n_before, 0)"
    )
    split_point = f"max_by(place, struct(z_before IS NULL, z ^ z_before, -place)) OVER (PARTITION BY place DIV {segment_size})"
    leaves = project(
        ranked,
        *SURVEY_KEY,
        *SPECIES,
        "place",
        node=f"place DIV {segment_size} - int(place < {split_point})",
    )
    return checkpoint(leaves), -(-global_grouping.largest // segment_size)


def _limit_duplicate_profiles(surveys: DataFrame, n_matches: int) -> DataFrame:
    """Cap the surveys per identical profile, keeping enough to supply ``n_matches`` to a query from any region."""
    row_number_prefix = f"row_number() OVER (PARTITION BY {join_species_sql('{s}')}"
    per_region = derive_columns(
        surveys, nth=f"{row_number_prefix}, region ORDER BY place)"
    ).where(f"nth <= {n_matches}")
    overall = derive_columns(
        per_region, nth=f"{row_number_prefix} ORDER BY place)"
    ).where(f"nth <= {2 * n_matches}")
    return overall.drop("nth")


def _nearest_neighbours(
    queries: pd.DataFrame, targets: pd.DataFrame, n_matches: int
) -> pd.DataFrame:
    query_vectors, target_vectors = (
        pdf[list(SPECIES)].to_numpy(float) for pdf in (queries, targets)
    )
    # This equals the squared distance up to a per-query constant, and needs only one matrix product.
    partial_distances = (target_vectors**2).sum(
        axis=1
    ) - 2 * query_vectors @ target_vectors.T
    region_codes, _ = pd.factorize(
        np.concatenate([queries["region"], targets["region"]])
    )
    partial_distances[
        np.equal.outer(
            region_codes[: len(query_vectors)], region_codes[len(query_vectors) :]
        )
    ] = np.inf

    top_k = partial_distances.argpartition(
        min(n_matches, len(target_vectors)) - 1, axis=1
    )[:, :n_matches]
    query_idx, neighbour_idx = np.nonzero(
        np.isfinite(np.take_along_axis(partial_distances, top_k, axis=1))
    )
    target_idx = top_k[query_idx, neighbour_idx]
    return pd.DataFrame(
        {
            "region": queries["region"].to_numpy()[query_idx],
            "survey_number": queries["survey_number"].to_numpy()[query_idx],
            "match_region": targets["region"].to_numpy()[target_idx],
            "match_survey": targets["survey_number"].to_numpy()[target_idx],
            "distance": np.linalg.norm(
                query_vectors[query_idx] - target_vectors[target_idx], axis=1
            ),
        }
    )
