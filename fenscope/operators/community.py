"""Plant community metrics: survey diversity, species co-occurrence and frequent assemblages."""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from fenscope.functions.scores import (
    NON_NEGATIVE_SQL,
    join_species_sql,
    per_species_exprs,
    presence_mask,
)
from fenscope.operators.frames import derive_columns, project, drop_null_rows, summarise
from fenscope.runtime import checkpoint
from fenscope.schema import SPECIES, SURVEY_KEY, TAXA


def survey_diversity(visits: DataFrame) -> DataFrame:
    """Compute species richness and the Shannon and Simpson indices from each survey's summed scores."""
    survey_totals = summarise(
        drop_null_rows(visits, *SURVEY_KEY),
        SURVEY_KEY,
        mean_visit_richness=f"avg({join_species_sql('IF({s} > 0, 1, 0)', ' + ')})",
        **per_species_exprs("sum_{s}", f"sum({NON_NEGATIVE_SQL})"),
    )
    proportions = derive_columns(
        derive_columns(survey_totals, total=join_species_sql("sum_{s}", " + ")),
        **per_species_exprs("p_{s}", "try_divide(sum_{s}, total)"),
    )
    entropy_terms = join_species_sql("IF(p_{s} = 0, 0D, p_{s} * ln(p_{s}))", " - ")
    return proportions.selectExpr(
        *SURVEY_KEY,
        f"{join_species_sql('IF(sum_{s} > 0, 1, 0)', ' + ')} AS richness",
        "mean_visit_richness",
        f"0D - {entropy_terms} AS shannon",
        f"1 - ({join_species_sql('p_{s} * p_{s}', ' + ')}) AS simpson",
    )


def species_cooccurrence(visits: DataFrame) -> DataFrame:
    """Compute the 2x2 contingency table, Jaccard index and lift for each species pair in each region.

    Visits are pre-aggregated by presence bitmask, which leaves at most 256 rows per region.
    """
    masks = project(drop_null_rows(visits, "region"), "region", mask=presence_mask())
    pair_structs = ", ".join(
        f"struct('{a.upper()}' AS species_a, '{b.upper()}' AS species_b,"
        f" {SPECIES.index(a)} AS bit_a, {SPECIES.index(b)} AS bit_b)"
        for a, b in combinations(sorted(SPECIES), 2)
    )
    pair_presence = derive_columns(
        summarise(masks, masks.columns, n="count(*)").selectExpr(
            "*", f"inline(array({pair_structs}))"
        ),
        a="getbit(mask, bit_a)",
        b="getbit(mask, bit_b)",
    )
    contingency_table = summarise(
        pair_presence,
        ("region", "species_a", "species_b"),
        n_both="sum(n * a * b)",
        n_only_a="sum(n * a * (1 - b))",
        n_only_b="sum(n * (1 - a) * b)",
        n_neither="sum(n * (1 - a) * (1 - b))",
    )
    return derive_columns(
        contingency_table,
        jaccard="try_divide(n_both, n_both + n_only_a + n_only_b)",
        lift="""try_divide(n_both, n_both + n_only_a)
                * try_divide(n_both + n_only_a + n_only_b + n_neither, n_both + n_only_b)""",
    )


def frequent_assemblages(
    visits: DataFrame, support_denominator: int = 500
) -> DataFrame:
    """Find every set of two or more taxa that co-occur in at least ``1 / support_denominator`` of all visits."""
    taxa = sorted(TAXA, key=str.upper)
    masks = checkpoint(project(visits, mask=presence_mask(taxa)))
    has_multiple_taxa = "bit_count(mask) > 1"
    n_visits, n_multi_taxa = masks.selectExpr(
        "count(*)", f"count_if({has_multiple_taxa})"
    ).first()
    min_visits = max(-(-n_visits // support_denominator), 1)

    baskets = project(
        masks.filter(has_multiple_taxa),
        items=f"filter(sequence(0, {len(taxa) - 1}), i -> getbit(mask, i) = 1)",
    )
    # FP-growth rounds its minimum count up, so subtract 0.5 to get a threshold of exactly min_visits.
    min_support = min((min_visits - 0.5) / max(n_multi_taxa, 1), 1.0)
    itemsets = (
        FPGrowth(minSupport=min_support, numPartitions=len(taxa))
        .fit(baskets)
        .freqItemsets
    )
    taxon_names_sql = "array({})".format(
        ", ".join(f"'{taxon.upper()}'" for taxon in taxa)
    )
    return project(
        itemsets.filter(f"size(items) > 1 AND freq >= {min_visits}"),
        assemblage=f"array_join(transform(sort_array(items), i -> {taxon_names_sql}[i]), '+')",
        n_taxa="size(items)",
        n_visits="freq",
        support=f"try_divide(freq, {n_visits})",
    )
