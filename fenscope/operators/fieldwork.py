"""Fieldwork quality checks: manually entered labels, crew scoring bias and sampling effort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fenscope.functions.scores import (
    CLAMPED_SQL,
    join_species_sql,
    presence_mask,
    species_array_sql,
)
from fenscope.operators.frames import derive_columns, project, drop_null_rows, summarise
from fenscope.operators.succession import aggregate_by_site_survey
from fenscope.schema import MAX_SCORE, SURVEY_KEY, TAXA

# The water year starts in May and is named for the year in which it ends.
WATER_YEAR_FIRST_MONTH = 5

# Manually entered columns that can be derived from others, mapped to the SQL for their expected value.
DERIVED_LABELS = {
    "water_year": f"year(visit_date) + int(month(visit_date) >= {WATER_YEAR_FIRST_MONTH})",
    "wetland": "IF(contains(region, '_'), substring_index(region, '_', 1), NULL)",
    "cell": "get(split(region, '_', 2), 1)",
}


def entered_label_audit(visits: DataFrame) -> DataFrame:
    """Find manually entered labels that are null or inconsistent with the visit's date or region code.

    Annual and per-wetland reports rely on these labels, so each such visit is either counted in the
    wrong group or omitted.
    """
    check_structs = ", ".join(
        f"struct('{name}' AS column_name, string({name}) AS typed, string({expected_sql}) AS expected)"
        for name, expected_sql in DERIVED_LABELS.items()
    )
    labels = visits.selectExpr("row_id", "region", f"inline(array({check_structs}))")
    return labels.filter("expected IS NOT NULL AND typed IS DISTINCT FROM expected")


def crew_scoring_bias(visits: DataFrame) -> DataFrame:
    """Estimate each crew's bias in the overall score relative to other crews, controlling for species scores.

    Visits are compared within classes of equal total cover. A crew's ``bias`` is its mean difference
    from all other crews in those classes, so a large crew cannot dominate its own baseline.
    """
    valid_visits = drop_null_rows(visits, "crew").filter(
        f"total_sav BETWEEN 0 AND {MAX_SCORE}"
    )
    crew_class_totals = summarise(
        derive_columns(
            valid_visits, cover_class=f"ceil({join_species_sql(CLAMPED_SQL, ' + ')})"
        ),
        ("crew", "cover_class"),
        n="count(*)",
        scores="sum(total_sav)",
    )
    # Safe to broadcast: one row per integer total from 0 to 24.
    class_totals = F.broadcast(
        summarise(
            crew_class_totals, ["cover_class"], all_n="sum(n)", all_scores="sum(scores)"
        )
    )
    crew_stats = summarise(
        crew_class_totals.join(class_totals, "cover_class").filter("all_n > n"),
        ["crew"],
        n_compared="sum(n)",
        mean_score="sum(scores) / sum(n)",
        peer_score="sum(n * (all_scores - scores) / (all_n - n)) / sum(n)",
    )
    return derive_columns(crew_stats, bias="mean_score - peer_score")


def sampling_sufficiency(visits: DataFrame) -> DataFrame:
    """Estimate each survey's taxon richness and completeness with the bias-corrected Chao2 estimator.

    Many taxa found at exactly one site, relative to those found at exactly two, indicate that
    sampling more sites would have found more taxa.
    """
    survey_incidence = summarise(
        aggregate_by_site_survey(visits, mask=F.bit_or(presence_mask(TAXA))),
        SURVEY_KEY,
        n_sites="count(*)",
        incidence=species_array_sql("sum(getbit(mask, {i}))", TAXA),
    )
    return project(
        survey_incidence,
        *SURVEY_KEY,
        "n_sites",
        n_taxa="size(filter(incidence, n -> n > 0))",
        n_at_one_site="size(filter(incidence, n -> n = 1))",
        n_at_two_sites="size(filter(incidence, n -> n = 2))",
        estimated_taxa="""n_taxa + (n_sites - 1) / n_sites
            * n_at_one_site * (n_at_one_site - 1) / (2 * (n_at_two_sites + 1))""",
        completeness="try_divide(n_taxa, estimated_taxa)",
    )
