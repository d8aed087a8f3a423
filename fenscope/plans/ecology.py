"""Jobs that analyse plant community composition and change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fenscope.operators import community, environment, similarity, succession, trends
from fenscope.sources.tables import read_visits


def survey_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each survey's frequencies with the previous survey and a pooled trailing window."""
    return trends.survey_change(read_visits(spark, data_dir))


def frequency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the long-term frequency trend of each species in each region."""
    return trends.frequency_trend(read_visits(spark, data_dir))


def taxon_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List when each taxon was first and last recorded in each region."""
    return trends.taxon_arrivals(read_visits(spark, data_dir))


def seasonal_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each species' frequency between the wet and dry seasons of the same years."""
    return environment.seasonal_contrast(read_visits(spark, data_dir))


def water_quality_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between water quality readings and cover in each region."""
    return environment.water_quality_association(read_visits(spark, data_dir))


def survey_dissimilarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise community dissimilarity between the surveys of each region."""
    return trends.survey_dissimilarity(read_visits(spark, data_dir))


def declining_sites(
    spark: SparkSession, data_dir: str, per_region: int = 10
) -> DataFrame:
    """List the sites of each region that have lost the most cover since their peak."""
    return succession.declining_sites(read_visits(spark, data_dir), per_region)


def dominance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each survey's sites that each species dominates."""
    return succession.dominance_share(read_visits(spark, data_dir))


def dominance_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between dominance states (a species or bare ground)."""
    return succession.dominance_transitions(read_visits(spark, data_dir))


def dominance_projection(
    spark: SparkSession, data_dir: str, steps: int = 20
) -> DataFrame:
    """Project each region's distribution of dominant species ``steps`` surveys ahead."""
    return succession.dominance_projection(read_visits(spark, data_dir), steps)


def species_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites that each species gained, lost and retained between consecutive surveys."""
    return succession.species_turnover(read_visits(spark, data_dir))


def bare_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs of consecutive surveys in which a site was bare, and when it recovered."""
    return succession.bare_spells(read_visits(spark, data_dir))


def survey_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the species richness and diversity of each survey."""
    return community.survey_diversity(read_visits(spark, data_dir))


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure positive and negative co-occurrence between species in each region."""
    return community.species_cooccurrence(read_visits(spark, data_dir))


def frequent_assemblages(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """List the combinations of plants frequently recorded in the same visit (frequent itemsets)."""
    return community.frequent_assemblages(read_visits(spark, data_dir), one_in)


def similar_surveys(
    spark: SparkSession, data_dir: str, n_matches: int = 5
) -> DataFrame:
    """Find each survey's nearest neighbours in other regions, by species frequencies."""
    return similarity.similar_surveys(read_visits(spark, data_dir), n_matches)
