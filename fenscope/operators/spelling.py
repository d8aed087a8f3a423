"""Fuzzy-match misspelt names to known ones with an edit-distance similarity join.

Each name is split into non-overlapping n-grams. An edit changes at most one of them, so of any d + 2, two
appear in every name within distance d, shifted by at most d positions. This allows prefix filtering (Qin et
al. 2011): each name looks up only its rarest n-grams, two at a time, in a positional inverted index of the
known names. No match is missed, and only pairs that share two rare n-grams are compared, which matters for
codes that are all built from the same few parts.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from fenscope.operators.frames import (
    derive_columns,
    null_safe_join,
    project,
    drop_null_rows,
    summarise,
    union_all,
)
from fenscope.runtime import checkpoint, get_max_group_rows

MAX_EDIT_DISTANCE = 2

_NGRAM_SIZE = 3

# Known names that share two n-grams are salted into blocks of about this size, to spread comparisons across tasks.
_NAMES_PER_BLOCK = 1024


def _normalise_name(name: str) -> str:
    """Return SQL that normalises a name for comparison by trimming spaces and upper-casing ASCII letters."""
    return f"translate(trim({name}), '{ascii_lowercase}', '{ascii_uppercase}')"


def edit_distance(left: str, right: str) -> str:
    """Return SQL for the Levenshtein distance between two names, ignoring surrounding spaces and ASCII case."""
    return f"levenshtein({_normalise_name(left)}, {_normalise_name(right)})"


def _ngram_at(column: str, position: str) -> str:
    """Return SQL for the n-gram at a 0-based position. Uniform padding gives even an empty name enough n-grams."""
    return f"rpad(substr({column}, {position} + 1, {_NGRAM_SIZE}), {_NGRAM_SIZE}, '$')"


def _build_ngram_index(
    targets: DataFrame, keys: Sequence[str], distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``gram`` at each position (``place``) of the target names, and the name count per n-gram and position."""
    positions = f"explode(sequence(0, greatest(length(listed) + {distance}, {_NGRAM_SIZE * (distance + 1)}) + {distance}))"
    postings = derive_columns(
        derive_columns(targets, place=positions), gram=_ngram_at("listed", "place")
    )
    return postings, checkpoint(
        summarise(postings, (*keys, "gram", "place"), n_listed="count(*)")
    )


def _build_probe_keys(
    queries: DataFrame, ngram_counts: DataFrame, keys: Sequence[str], distance: int
) -> DataFrame:
    """Return all pairs of each query's rarest n-grams, at indexed positions within ``distance`` of their own."""
    starts = f"explode(sequence(0, greatest(length(sought) - 1, {_NGRAM_SIZE * (distance + 1)}), {_NGRAM_SIZE}))"
    ngrams = derive_columns(
        derive_columns(queries, start=starts), gram=_ngram_at("sought", "start")
    )
    shifted = derive_columns(
        ngrams,
        place=f"explode(sequence(greatest(start - {distance}, 0), start + {distance}))",
    )
    frequencies = summarise(
        null_safe_join(
            shifted, ngram_counts, (*keys, "gram", "place"), "left"
        ).repartition(*keys, "sought"),
        (*keys, "sought", "start", "gram"),
        holders="sum(coalesce(n_listed, 0))",
        places="collect_list(place) FILTER (WHERE n_listed > 0)",
    )
    rarest_ngrams = f"slice(sort_array(collect_list(struct(holders, start, gram, places))), 1, {distance + 2})"
    prefixes = summarise(frequencies, (*keys, "sought"), prefix=rarest_ngrams)
    ngram_pairs = derive_columns(
        derive_columns(prefixes, a="explode(prefix)"), b="explode(prefix)"
    ).filter("a.start < b.start")
    with_positions = derive_columns(
        derive_columns(ngram_pairs, place="explode(a.places)"),
        later_place="explode(b.places)",
    )
    return project(
        with_positions,
        *keys,
        "sought",
        "place",
        "later_place",
        gram="a.gram",
        later_gram="b.gram",
    )


def candidate_pairs(
    queries: DataFrame,
    index: tuple[DataFrame, DataFrame],
    keys: Sequence[str],
    distance: int,
) -> DataFrame:
    """Return a superset of the (``sought``, ``listed``) name pairs within ``distance``, with their salt ``block``."""
    (postings, ngram_counts), index_keys = index, (*keys, "gram", "place")
    probes = checkpoint(_build_probe_keys(queries, ngram_counts, keys, distance))
    pair_keys = (*index_keys, "later_place", "later_gram")
    matched_postings = null_safe_join(
        postings, probes.select(*index_keys, "later_place").distinct(), index_keys
    )
    pair_postings = derive_columns(
        matched_postings, later_gram=_ngram_at("listed", "later_place")
    )
    block_counts = summarise(
        pair_postings,
        pair_keys,
        n_blocks=f"ceil(count(*) / {min(_NAMES_PER_BLOCK, get_max_group_rows(queries.sparkSession))})",
    )
    salted_postings = project(
        null_safe_join(pair_postings, block_counts, pair_keys),
        *pair_keys,
        "listed",
        block="pmod(xxhash64(listed), n_blocks)",
    )
    replicated_probes = project(
        null_safe_join(probes, block_counts, pair_keys),
        *pair_keys,
        "sought",
        block="explode(sequence(0, n_blocks - 1))",
    )
    pairs = null_safe_join(
        replicated_probes, salted_postings, (*pair_keys, "block")
    ).filter(f"abs(length(sought) - length(listed)) <= {distance}")
    return pairs.select(*keys, "sought", "listed", "block")


def fuzzy_match_names(
    names: DataFrame,
    known: DataFrame,
    keys: Sequence[str] = (),
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Match each distinct ``name`` that is not in ``known`` to the nearest known names with the same ``keys``.

    Returns the name, its ``n_rows``, and every ``candidate`` at the minimum ``distance``: the Levenshtein distance
    in code points, ignoring surrounding spaces and ASCII case. A name with no match within ``max_distance`` gets
    one row with a null candidate and distance. Null names are ignored. The threshold is raised one edit at a time,
    so common typos avoid the cost of the widest search.
    """
    known = checkpoint(
        project(
            drop_null_rows(known, "name"), *keys, "name", listed=_normalise_name("name")
        ).distinct()
    )
    name_counts = summarise(
        drop_null_rows(names, "name"), (*keys, "name"), n_rows="count(*)"
    )
    unmatched = checkpoint(
        derive_columns(
            null_safe_join(name_counts, known, (*keys, "name"), "left_anti"),
            sought=_normalise_name("name"),
        )
    )
    targets = known.select(*keys, "listed").distinct()
    queries = unmatched.select(*keys, "sought").distinct()

    matches_by_distance = [
        null_safe_join(
            queries,
            derive_columns(targets, sought="listed", distance="0"),
            (*keys, "sought"),
        )
    ]
    index = _build_ngram_index(targets, keys, max_distance) if max_distance else None
    for distance in range(1, max_distance + 1):
        queries = null_safe_join(
            queries, matches_by_distance[-1], (*keys, "sought"), "left_anti"
        )
        verified_pairs = candidate_pairs(queries, index, keys, distance).filter(
            f"levenshtein(sought, listed, {distance}) >= 0"
        )
        matches_by_distance.append(
            checkpoint(
                derive_columns(
                    verified_pairs.drop("block").distinct(), distance=str(distance)
                )
            )
        )

    candidates = null_safe_join(
        union_all(matches_by_distance),
        known.withColumnRenamed("name", "candidate"),
        (*keys, "listed"),
    )
    matched = null_safe_join(unmatched, candidates, (*keys, "sought"), "left")
    return matched.select(*keys, "name", "candidate", "distance", "n_rows")


def misspelt_names(
    sheet: DataFrame,
    catalog: DataFrame,
    outlines: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Run :func:`fuzzy_match_names` per ``kind``: sheet regions against the catalog, catalog outlines against the store."""

    def union_names_by_kind(regions: DataFrame, outline_names: DataFrame) -> DataFrame:
        region_names = project(regions, kind="'region'", name="region")
        return region_names.union(
            project(outline_names, kind="'outline'", name="outline_name")
        )

    names = union_names_by_kind(
        sheet, derive_columns(catalog, outline_name="trim(outline_name)")
    )
    return fuzzy_match_names(
        names, union_names_by_kind(catalog, outlines), ["kind"], max_distance
    )


def unambiguous_region_matches(sheet: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each unknown ``region`` that matches exactly one ``listed_region``, ignoring case and surrounding spaces."""
    matches = fuzzy_match_names(
        project(sheet, name="region"), project(catalog, name="region"), max_distance=0
    )
    match_counts = summarise(
        matches, ["name"], n="count(candidate)", listed_region="min(candidate)"
    )
    return project(match_counts.filter("n = 1"), "listed_region", region="name")
