"""Approximate statistics from mergeable summaries whose size does not grow with the number of visits."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    repartition_by_hash,
    summarise,
)
from fenscope.operators.tidy import cover_null_to_zero, species_long
from fenscope.runtime import checkpoint
from fenscope.schema import MAX_SCORE, SPECIES, SURVEY_KEY

_SERIES_KEYS = [*SURVEY_KEY, "species"]
_SURVEYS_PER_BATCH = 64


def approx_occupied_sites(visits: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the distinct sites occupied by each species, per water year and cumulatively, within about 1%.

    Each year gets a HyperLogLog sketch, and the cumulative count merges sketches instead of rescanning sites.
    """
    valid_visits = drop_null_rows(visits, "region", "site", "water_year")
    hashed_sites = project(
        valid_visits, "water_year", *SPECIES, site_hash="xxhash64(region, site)"
    )
    yearly_sketches = summarise(
        species_long(hashed_sites).where("cover != 0"),
        ("species", "water_year"),
        n_records="count(*)",
        sketch=f"hll_sketch_agg(site_hash, {sketch_bits})",
    )
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY species ORDER BY water_year)"
    )
    return derive_columns(
        yearly_sketches,
        sites_in_year="hll_sketch_estimate(sketch)",
        sites_to_date=f"hll_sketch_estimate({cumulative_sketch})",
    ).drop("sketch")


def approx_depth_quantiles(visits: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the depths at which each species was found, per water year."""
    valid_visits = drop_null_rows(visits, "water_year").where("water_depth_cm >= 0")
    quantiles = summarise(
        species_long(
            valid_visits.select("water_year", "water_depth_cm", *SPECIES)
        ).where("cover != 0"),
        ("species", "water_year"),
        n_depths="count(*)",
        q=f"percentile_approx(water_depth_cm, array(0.1, 0.5, 0.9), {round(1 / rank_error)})",
    )
    return derive_columns(
        quantiles, depth_p10="q[0]", depth_p50="q[1]", depth_p90="q[2]"
    ).drop("q")


def coverage_intervals(
    visits: DataFrame, level: float = 0.95, resamples: int = 1000
) -> DataFrame:
    """Compute relative coverage per survey and species with a percentile bootstrap interval.

    Resampling a survey's rows with replacement depends only on how often each score occurs, so only those
    counts are sent to Python, and only for series with more than one distinct score. Batches and their
    seeds are derived from the data, so results are reproducible regardless of partitioning.
    """
    scores = cover_null_to_zero(
        species_long(drop_null_rows(visits, *SURVEY_KEY).select(*SURVEY_KEY, *SPECIES))
    )
    counts = checkpoint(summarise(scores, (*_SERIES_KEYS, "cover"), n="count(*)"))
    series_stats = summarise(
        counts,
        _SERIES_KEYS,
        n_visits="sum(n)",
        mean="sum(n * cover) / sum(n)",
        n_scores="count(*)",
    )
    varying_counts = null_safe_join(
        counts, series_stats.where("n_scores > 1"), _SERIES_KEYS, "left_semi"
    )
    batches = repartition_by_hash(
        derive_columns(varying_counts, batch=f"survey_number DIV {_SURVEYS_PER_BATCH}"),
        "region",
        "batch",
    )
    bounds = batches.groupBy("region", "batch").applyInPandas(
        lambda pdf: bootstrap_intervals(pdf, level, resamples),
        "region string, survey_number int, species string, low double, high double",
    )
    to_percent = f"/ {MAX_SCORE} * 100"
    return project(
        series_stats.join(bounds, _SERIES_KEYS, "left"),
        *_SERIES_KEYS,
        "n_visits",
        relative_coverage=f"mean {to_percent}",
        ci_low=f"coalesce(low, mean) {to_percent}",
        ci_high=f"coalesce(high, mean) {to_percent}",
    )


def bootstrap_intervals(
    counts: pd.DataFrame, level: float, resamples: int
) -> pd.DataFrame:
    """Compute a percentile bootstrap interval for each series' mean, given the row count ``n`` per ``cover``.

    The multinomial is sampled as a sequence of conditional binomials, vectorised across series: first
    every series' first score, then its second, and so on. The cost is independent of the number of rows.
    """
    counts = counts.sort_values([*_SERIES_KEYS, "cover"])
    rng = np.random.default_rng(zlib.crc32(counts["region"].iloc[0].encode()))
    groups = counts.groupby(_SERIES_KEYS)
    n = counts["n"].to_numpy()
    cover = counts["cover"].to_numpy()
    sizes = groups["n"].sum()
    series_ids = groups.ngroup().to_numpy()
    remaining_rows = sizes.to_numpy().copy()
    remaining_draws = np.repeat(remaining_rows[:, None], resamples, axis=1)
    sums = np.zeros((len(sizes), resamples))
    for row_idx in counts.groupby(groups.cumcount()).indices.values():
        series_idx = series_ids[row_idx]
        draws = rng.binomial(
            remaining_draws[series_idx],
            (n[row_idx] / remaining_rows[series_idx])[:, None],
        )
        sums[series_idx] += draws * cover[row_idx, None]
        remaining_draws[series_idx] -= draws
        remaining_rows[series_idx] -= n[row_idx]
    low, high = np.quantile(
        sums, [(1 - level) / 2, (1 + level) / 2], axis=1, method="inverted_cdf"
    )
    return pd.DataFrame({"low": low / sizes, "high": high / sizes}).reset_index()
