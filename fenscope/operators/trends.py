"""Trends and changes across the surveys of a region.

Visits are first aggregated to one row per survey. Site and visit counts grow with the programme,
but a region adds only a few surveys a year, so downstream steps operate on short time series.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import (
    NON_NEGATIVE_SQL,
    join_species_sql,
    presence_mask,
    species_array_sql,
    explode_species,
)
from fenscope.operators.frames import (
    array_udf,
    derive_columns,
    project,
    drop_null_rows,
    summarise,
)
from fenscope.operators.statistics import aggregate_species_counts
from fenscope.runtime import checkpoint
from fenscope.schema import SURVEY_KEY, TAXA

DAYS_PER_YEAR = 365.25

_MATRIX_BLOCK_SIZE = 64
_SHORT_SERIES_LENGTH = 256


def survey_change(visits: DataFrame, trailing_surveys: int = 4) -> DataFrame:
    """Compare each species' frequency with the previous survey and a pooled trailing window."""
    wide_counts = aggregate_species_counts(
        drop_null_rows(visits, *SURVEY_KEY), SURVEY_KEY
    ).repartition("region")
    long_counts = wide_counts.select(
        *SURVEY_KEY, "n_visits", explode_species(n_present="n_{s}")
    )
    series_window = "PARTITION BY region, species ORDER BY survey_number"
    trailing_window = f"({series_window} ROWS BETWEEN {trailing_surveys - 1} PRECEDING AND CURRENT ROW)"
    previous_frequency_sql = f"lag(frequency) OVER ({series_window})"
    return project(
        derive_columns(long_counts, frequency="n_present / n_visits"),
        *SURVEY_KEY,
        "species",
        "frequency",
        previous_number=f"lag(survey_number) OVER ({series_window})",
        previous_frequency=previous_frequency_sql,
        frequency_change=f"frequency - {previous_frequency_sql}",
        trailing_frequency=f"sum(n_present) OVER {trailing_window} / sum(n_visits) OVER {trailing_window}",
    )


def taxon_arrivals(visits: DataFrame) -> DataFrame:
    """Find each taxon's first and last record per region, to detect arrivals and losses.

    ``surveys_before`` and ``surveys_since`` count the region's surveys before the first record
    and after the last one.
    """
    surveys = summarise(
        drop_null_rows(visits, *SURVEY_KEY),
        SURVEY_KEY,
        date="min(visit_date)",
        mask=F.bit_or(presence_mask(TAXA)),
    )
    indexed = derive_columns(
        surveys,
        earlier="count(*) OVER (PARTITION BY region ORDER BY survey_number) - 1",
        n_surveys="count(*) OVER (PARTITION BY region)",
    )
    occurrences = indexed.select(
        "*", explode_species(TAXA, found="getbit(mask, {i}) = 1")
    ).filter("found")
    return summarise(
        occurrences.withColumnRenamed("species", "taxon"),
        ("region", "taxon"),
        first_survey="min(survey_number)",
        first_date="min_by(date, survey_number)",
        last_survey="max(survey_number)",
        surveys_present="count(*)",
        surveys_before="min(earlier)",
        surveys_since="min(n_surveys - earlier - 1)",
    )


def survey_dissimilarity(visits: DataFrame) -> DataFrame:
    """Compute pairwise Bray-Curtis dissimilarity between the mean scores of a region's surveys.

    Returns the upper triangle of each region's survey-by-survey matrix. The self-join key includes
    a block index, so even a single region's matrix is distributed across many tasks.
    """
    profiles = summarise(
        drop_null_rows(visits, *SURVEY_KEY),
        SURVEY_KEY,
        profile=species_array_sql(f"avg({NON_NEGATIVE_SQL})"),
    )
    blocked = checkpoint(
        derive_columns(
            profiles,
            block=f"row_number() OVER (PARTITION BY region ORDER BY survey_number) DIV {_MATRIX_BLOCK_SIZE}",
            last_block=f"count(*) OVER (PARTITION BY region) DIV {_MATRIX_BLOCK_SIZE}",
        )
    )
    explode_blocks_sql = "explode(sequence(block, last_block))"
    earlier = project(
        blocked,
        "region",
        survey_a="survey_number",
        a="profile",
        block=explode_blocks_sql,
    )
    later = project(blocked, "region", "block", survey_b="survey_number", b="profile")
    abs_diff_sql = join_species_sql("abs(a[{i}] - b[{i}])", " + ")
    total_sql = join_species_sql("(a[{i}] + b[{i}])", " + ")
    return project(
        earlier.join(later, ["region", "block"]).filter("survey_a < survey_b"),
        "region",
        "survey_a",
        "survey_b",
        dissimilarity=f"try_divide({abs_diff_sql}, {total_sql})",
    )


def frequency_trend(visits: DataFrame, min_surveys: int = 4) -> DataFrame:
    """Compute the Mann-Kendall score and Theil-Sen slope of each species' frequency per region.

    Both use pairwise comparisons rather than a fitted line, so they are robust to outlier
    surveys. Survey pairs are never materialised as rows.
    """
    counts = aggregate_species_counts(
        drop_null_rows(visits, *SURVEY_KEY),
        SURVEY_KEY,
        day="unix_date(min(visit_date))",
    )
    series = summarise(
        drop_null_rows(counts, "day"),
        ["region"],
        n_surveys="count(*)",
        surveys=f"collect_list(struct(day, {species_array_sql('n_{s} / n_visits')} AS frequencies))",
    ).filter(f"n_surveys >= {min_surveys}")
    trends_udf = array_udf(robust_trends, "signs array<long>, slopes array<double>")
    fitted = derive_columns(
        series, fit=trends_udf("surveys.day", F.flatten("surveys.frequencies"))
    )
    unpivot_expr = explode_species(
        trend_sign_sum="fit.signs[{i}]", slope_per_year="fit.slopes[{i}]"
    )
    return fitted.select("region", "n_surveys", unpivot_expr).select(
        "region", "species", "n_surveys", "trend_sign_sum", "slope_per_year"
    )


def robust_trends(
    days: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each series' Mann-Kendall score and Theil-Sen slope per year, ignoring same-day pairs.

    ``frequencies`` is a day-by-series matrix flattened in row-major order. Short series enumerate
    all pairs. Long series only count them: a pair's slope is below s exactly when the pair is
    discordant after subtracting a line of slope s, so the median is found by bisection.
    """
    series = frequencies.reshape(len(days), -1).T
    if np.ptp(days) == 0:
        return np.zeros(len(series), int), None
    if len(days) <= _SHORT_SERIES_LENGTH:
        a, b = np.nonzero(np.less.outer(days, days))
        slopes = (series[:, b] - series[:, a]) / (days[b] - days[a]) * DAYS_PER_YEAR
        return np.sign(slopes).sum(axis=1).astype(int), np.median(slopes, axis=1)

    n_pairs = _count_discordant_pairs(days, -days)
    years = (days - np.median(days)) / DAYS_PER_YEAR

    def find_kth_slope(rank: int, values: np.ndarray) -> float:
        low, high = -DAYS_PER_YEAR, DAYS_PER_YEAR
        for _ in range(60):
            middle = (low + high) / 2
            n_below = _count_discordant_pairs(days, values - middle * years)
            low, high = (middle, high) if n_below <= rank else (low, middle)
        return low

    sign_sums = [
        _count_discordant_pairs(days, -values) - _count_discordant_pairs(days, values)
        for values in series
    ]
    median_slopes = [
        (find_kth_slope((n_pairs - 1) // 2, v) + find_kth_slope(n_pairs // 2, v)) / 2
        for v in series
    ]
    return np.array(sign_sums), np.array(median_slopes)


def _count_discordant_pairs(days: np.ndarray, values: np.ndarray) -> int:
    """Count pairs where the later day has the lower value, by bitwise inversion counting on ranks."""
    ranks = values[np.lexsort((values, days))].argsort(kind="stable").argsort()
    count = 0
    for bit in range(len(ranks).bit_length()):
        # Among ranks that share all higher bits, a 1 before a 0 in this bit is an inversion.
        prefixes = ranks[(ranks >> (bit + 1)).argsort(kind="stable")] >> bit
        ones_before = np.cumsum(prefixes & 1) - ((prefixes >> 1) << bit)
        count += int(ones_before[prefixes & 1 == 0].sum())
    return count
