"""Tests for fuzzy name matching, checked against a brute-force comparison of all pairs. All names are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from fenscope.operators import spelling
from tests.builders import make_catalog_entry, make_df, collect_sorted_rows, make_visit


def _edit_distance(a: str, b: str) -> int:
    a, b = (
        "".join(c.upper() if c.isascii() else c for c in name.strip(" "))
        for name in (a, b)
    )
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(
                min(previous_row[j] + (x != y), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def _add_random_typo(name: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(name) + 1)
        char = rng.choice("aB1_ $é😀")
        name = (
            name[:index]
            + rng.choice([char, char + name[index : index + 1], ""])
            + name[index + 1 :]
        )
    return rng.choice([name, name, name.lower(), f" {name} "])


def test_fuzzy_matches_equal_brute_force(spark, either_route):
    rng = random.Random(1)
    known_names = [f"QA{rng.randrange(40):03}W_{rng.choice('123')}" for _ in range(60)]
    known_names += [
        "".join(rng.choices("AB$", k=rng.randrange(2, 9))) for _ in range(30)
    ]
    known_names += ["Z", "é😀", "É😀", "straße", "qa1", "QA1 ", "long name " * 30]
    names = [_add_random_typo(rng.choice(known_names), rng) for _ in range(300)] + [
        "",
        " ",
        "STRASSE",
        "\tZ",
        "qA1",
        known_names[-1][1:],
    ]

    expected = []
    for name, n_rows in Counter(
        name for name in names if name not in known_names
    ).items():
        distances = {
            candidate: _edit_distance(name, candidate) for candidate in known_names
        }
        min_distance = min(distances.values())
        nearest = [
            (candidate, min_distance)
            for candidate, distance in distances.items()
            if distance == min_distance <= 2
        ]
        expected += [(name, *match, n_rows) for match in nearest or [(None, None)]]
    assert {distance for _, _, distance, _ in expected} == {0, 1, 2, None}

    input_dfs = (
        spark.createDataFrame([(name,) for name in [*values, None]], "name string")
        for values in (names, known_names)
    )
    assert Counter(
        collect_sorted_rows(spelling.fuzzy_match_names(*input_dfs))
    ) == Counter(expected)


def test_shared_prefix_yields_few_candidates_and_frequent_ngrams_are_split(spark):
    def make_codes_df(column, prefix):
        return spark.range(3000).selectExpr(
            f"'{prefix}' || upper(left(md5(string(id)), 12)) AS {column}"
        )

    query_df = make_codes_df("sought", "WETLND_").union(spark.sql("SELECT 'WETLAN'"))
    reference_df = make_codes_df("listed", "WETLAND_").union(
        spark.range(3000).selectExpr(
            "'WETLAN' || chr(48 + id % 60) || chr(48 + id DIV 60)"
        )
    )
    pairs = (
        spelling.candidate_pairs(
            query_df, spelling._build_ngram_index(reference_df, (), 2), (), 2
        )
        .distinct()
        .toPandas()
    )
    skewed_pairs = pairs[pairs.sought == "WETLAN"]
    code_pairs = pairs[pairs.sought != "WETLAN"]
    assert (
        code_pairs.sought.str[-12:] == code_pairs.listed.str[-12:]
    ).sum() == 3000 and len(code_pairs) < 2 * 3000
    assert (
        skewed_pairs.listed.nunique() == 3000
        and skewed_pairs.block.value_counts().max() < 1200
    )


def test_region_is_corrected_only_when_catalog_match_is_unambiguous(spark):
    visits_df = make_df(
        spark,
        "site_visits",
        [
            make_visit(n, region=name)
            for n, name in enumerate(["qa1 ", "qa2", "QA4", "QA3", None])
        ],
    )
    catalog_df = make_df(
        spark,
        "region_catalog",
        [
            make_catalog_entry(n, name)
            for n, name in enumerate(["QA1", "QA1", "QA2", "Qa2", "QA3"])
        ],
    )
    assert collect_sorted_rows(
        spelling.unambiguous_region_matches(visits_df, catalog_df),
        "region",
        "listed_region",
    ) == [("qa1 ", "QA1")]
