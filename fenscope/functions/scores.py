"""Calculations across the species columns of one visit.

Visits stay in wide format for as long as possible: an expression over eight columns is far
cheaper than shuffling eight rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fenscope.schema import MAX_SCORE, SPECIES

# Per-species SQL templates, where {s} is the placeholder for the species column.
IS_PRESENT_SQL = "coalesce({s} != 0, false)"
ZERO_AS_NULL_SQL = "IF({s} != 0, {s}, NULL)"
NULL_AS_ZERO_SQL = "coalesce({s}, 0D)"
NON_NEGATIVE_SQL = "greatest({s}, 0D)"
CLAMPED_SQL = f"least({NON_NEGATIVE_SQL}, {MAX_SCORE}D)"


def join_species_sql(
    template: str, separator: str = ", ", species: Sequence[str] = SPECIES
) -> str:
    """Render ``template`` for each species and join the results; {s} is the column and {i} its index."""
    return separator.join(template.format(s=s, i=i) for i, s in enumerate(species))


def species_array_sql(template: str, species: Sequence[str] = SPECIES) -> str:
    """Build SQL for an array with ``template`` rendered for each species."""
    return f"array({join_species_sql(template, species=species)})"


def per_species_exprs(
    name_template: str, template: str, species: Sequence[str] = SPECIES
) -> dict[str, str]:
    """Build one named SQL expression per species, e.g. ``per_species_exprs("sum_{s}", "sum({s})")``."""
    return {
        name_template.format(s=s, i=i): template.format(s=s, i=i)
        for i, s in enumerate(species)
    }


def explode_species(species: Sequence[str] = SPECIES, /, **templates: str) -> Column:
    """Unpivot to one row per species, with ``species``, ``species_ord`` and one column per template."""
    fields = "".join(f", {template} AS {name}" for name, template in templates.items())
    struct_template = (
        "struct(upper('{s}') AS species, {i} + 1 AS species_ord" + fields + ")"
    )
    return F.expr(f"inline({species_array_sql(struct_template, species)})")


def species_name(ordinal: str, species: Sequence[str] = SPECIES) -> Column:
    """Return the upper-case name of the species at a 1-based position in column order."""
    names = ", ".join(f"'{s.upper()}'" for s in species)
    return F.expr(f"get(array({names}), int({ordinal}) - 1)")


def total_cover(species: Sequence[str] = SPECIES) -> Column:
    """Sum a visit's scores, treating nulls as 0."""
    return F.expr(join_species_sql(NULL_AS_ZERO_SQL, " + ", species))


def is_vegetated(species: Sequence[str] = SPECIES) -> Column:
    """Return whether the sum of a visit's scores is greater than 0."""
    return F.expr(f"{join_species_sql(NULL_AS_ZERO_SQL, ' + ', species)} > 0")


def nonzero_scores(species: Sequence[str] = SPECIES) -> Column:
    """Return a visit's scores as an array, with null for absent species (score null or 0)."""
    return F.expr(species_array_sql(ZERO_AS_NULL_SQL, species))


def presence_mask(species: Sequence[str] = SPECIES) -> Column:
    """Return a bitmask of the species present at a visit, with the first species in the least significant bit."""
    return F.expr(
        join_species_sql("IF({s} != 0, shiftleft(1L, {i}), 0L)", " | ", species)
    )
