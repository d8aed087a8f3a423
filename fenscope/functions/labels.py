"""Display names, titles and colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacements that convert a region code to its display name. Each applies to its first match only.
CELL_NAME_REPLACEMENTS = (
    ("_", " C"),
    ("A1", "A-1"),
    ("A2", "A-2"),
    ("A34", "A-34"),
    ("A5", "A-56"),
)

# Chart colour of each species in legend order, from the colour-blind-safe Okabe-Ito palette.
SPECIES_COLOURS = {
    "CERATOPHYLLUM": "#E69F00",
    "CHARA": "#56B4E9",
    "HYDRILLA": "#009E73",
    "NAJAS_GUADALUPENSIS": "#F0E442",
    "NAJAS_MARINA": "#0072B2",
    "POTAMOGETON": "#D55E00",
    "UTRICULARIA": "#CC79A7",
    "VALLISNERIA": "#999999",
}

_COLOUR_MAP_SQL = "map({})".format(
    ", ".join(f"'{k}', '{v}'" for k, v in SPECIES_COLOURS.items())
)


def format_cell_name(region_col: str = "region") -> Column:
    """Format a region code as its display name: ``QA5_1_B`` becomes "QA-56 C1_B"."""
    name_sql = region_col
    for old, new in CELL_NAME_REPLACEMENTS:
        name_sql = f"array_join(split({name_sql}, '{old}', 2), '{new}')"
    return F.expr(name_sql)


def format_species_label(species_col: str = "species") -> Column:
    """Format a species as a legend label: ``NAJAS_MARINA`` becomes "Najas marina"."""
    return F.expr(
        f"replace(upper(left({species_col}, 1)) || lower(substr({species_col}, 2)), '_', ' ')"
    )


def species_colour(species_col: str = "species") -> Column:
    """Look up the fixed chart colour of a species, or null if the name is unknown."""
    return F.expr(f"try_element_at({_COLOUR_MAP_SQL}, {species_col})")


def legend_position(species_col: str = "species") -> Column:
    """Return the 1-based position of a species in the legend."""
    return F.expr(
        f"CAST(array_position(map_keys({_COLOUR_MAP_SQL}), {species_col}) AS INT)"
    )
