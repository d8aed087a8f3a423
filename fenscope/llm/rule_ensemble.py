"""An interpretable rule-based quality classifier over text statistics.

Candidate rules are the decision paths of shallow boosted trees. A lasso logistic regression selects
and weights a few of them, which are compiled into one column expression. Scoring runs entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenscope.llm import training
from fenscope.llm.tables import with_struct_fields
from fenscope.models.regression import sigmoid


def _count_characters_sql(char_class: str) -> str:
    return f"length(text) - length(regexp_replace(text, r'[{char_class}]+', ''))"


_WORDS_SQL = r"array_remove(split(text, r'\s'), '')"
_LINES_SQL = r"split(text, '\n')"
_COUNT_EXPRS = {
    "texts": "1",
    "characters": "length(text)",
    "words": f"size({_WORDS_SQL})",
    "distinct_words": f"size(array_distinct({_WORDS_SQL}))",
    "lines": f"size({_LINES_SQL})",
    "distinct_lines": f"size(array_distinct({_LINES_SQL}))",
    "capitals": _count_characters_sql(r"\p{Lu}"),
    "digits": _count_characters_sql("0-9"),
    "symbols": _count_characters_sql("#*$%&|<>"),
    "stops": _count_characters_sql(".,"),
    "exclamations": _count_characters_sql("!?"),
}


class RatioStatistic(NamedTuple):
    """A ratio of two text counts, computed as ``of / max(per, 1) ** power``."""

    of: str
    per: str
    power: float = 1.0

    def column(self, counts: Column) -> Column:
        """Build the expression for this statistic from a struct of counts."""
        return counts[self.of] / F.greatest(counts[self.per], F.lit(1)) ** self.power


STATISTICS = {
    "n_words": RatioStatistic("words", "texts"),
    "chars_per_word": RatioStatistic("characters", "words"),
    # Vocabulary grows sublinearly with text length, so a plain ratio would penalise long texts.
    "vocabulary_richness": RatioStatistic("distinct_words", "words", 0.8),
    "chars_per_line": RatioStatistic("characters", "lines"),
    "distinct_line_share": RatioStatistic("distinct_lines", "lines"),
    "capital_share": RatioStatistic("capitals", "characters"),
    "digit_share": RatioStatistic("digits", "characters"),
    "symbol_share": RatioStatistic("symbols", "characters"),
    "stop_share": RatioStatistic("stops", "characters"),
    "exclamation_share": RatioStatistic("exclamations", "characters"),
}

_MIN_LEAF_ROWS = 3
_LASSO_STEPS = 1500


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the predicate on a mapping of statistic names to numpy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _build_statistics_column(
    names: Collection[str], build_expr: Callable[[dict[str, Column]], Column]
) -> Column:
    """Apply ``build_expr`` to the named statistics of ``text``, computing each underlying count once per row."""
    required_counts = sorted(
        {count for name in names for count in STATISTICS[name][:2]}
    )
    counts = F.struct(
        *(
            F.expr(f"IF(text <> '', {_COUNT_EXPRS[count]}, 0)").alias(count)
            for count in required_counts
        )
    )
    return F.transform(
        F.array(counts),
        lambda row: build_expr({name: STATISTICS[name].column(row) for name in names}),
    )[0]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model of text quality whose log-odds are an intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Build the probability expression over ``text``, computing only the statistics that the rules use."""

        def build_probability(statistics: dict[str, Column]) -> Column:
            terms = (
                _evaluate_rule(rule, statistics).cast("double") * weight
                for rule, weight in self.weights.items()
            )
            return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

        return _build_statistics_column(
            {condition.statistic for rule in self.weights for condition in rule},
            build_probability,
        )

    def __str__(self) -> str:
        rules = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.2f}", *rules])


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain (reduction in squared error) and threshold of the best split."""
    order = np.argsort(values, kind="stable")
    values, left_sizes = values[order], np.arange(1, len(values))
    gains = (
        np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
        * len(values)
        / (left_sizes * left_sizes[::-1])
    )
    gains[
        (values[1:] == values[:-1])
        | (np.minimum(left_sizes, left_sizes[::-1]) < _MIN_LEAF_ROWS)
    ] = 0
    best = gains.argmax()
    return gains[best], float(values[best] + values[best + 1]) / 2


def _iter_leaf_rules(
    statistics: dict,
    residuals: np.ndarray,
    rows: np.ndarray,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit a regression tree to ``rows`` and yield its leaf paths. Each split samples half of the statistics."""
    if depth and len(rows) >= 2 * _MIN_LEAF_ROWS:
        features = rng.permutation(list(statistics))[: len(statistics) // 2].tolist()
        (gain, threshold), name = max(
            (_find_best_split(statistics[n][rows], residuals[rows]), n)
            for n in features
        )
        if gain > 1e-9:
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                child_rows = rows[condition.holds(statistics)[rows]]
                yield from (
                    (condition, *path)
                    for path in _iter_leaf_rules(
                        statistics, residuals, child_rows, depth - 1, rng
                    )
                )
            return
    yield ()


def _generate_candidate_rules(
    statistics: dict, labels: np.ndarray, trees: int, depth: int
) -> list[Rule]:
    """Extract a rule per node of the boosted trees, keeping the shortest of any that match the same rows."""
    rng = np.random.default_rng(0)
    margins = np.zeros(len(labels))
    paths = set()
    for _ in range(trees):
        residuals = labels - sigmoid(margins)
        rows = rng.permutation(len(labels))[: len(labels) * 3 // 4]
        for path in filter(
            None, _iter_leaf_rules(statistics, residuals, rows, depth, rng)
        ):
            leaf_mask = _evaluate_rule(path, statistics)
            margins[leaf_mask] += residuals[leaf_mask].sum() / max(leaf_mask.sum(), 1)
            paths.update(tuple(sorted(path[: i + 1])) for i in range(len(path)))
    rule_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(paths, key=lambda rule: (len(rule), rule)):
        rule_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, statistics)).tobytes(), rule
        )
    return list(rule_by_mask.values())


def _fit_lasso_logistic(
    rule_matches: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses greedy coordinate descent: each iteration takes a soft-thresholded Newton step on the most promising
    weight and updates the intercept with it. Rows that match the same rules are aggregated first.
    """
    _, first_indices, group_ids = np.unique(
        np.packbits(rule_matches, axis=1),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    design = rule_matches[first_indices].astype(float)
    row_share = np.bincount(group_ids) / len(labels)
    positive_share = np.bincount(group_ids, labels) / len(labels)
    intercept = 0.0
    weights = np.zeros(rule_matches.shape[1])
    for _ in range(_LASSO_STEPS):
        probs = sigmoid(intercept + design @ weights)
        errors = row_share * probs - positive_share
        variances = row_share * np.maximum(probs * (1 - probs), 1e-6)
        means = variances @ design / variances.sum()
        gradients = errors @ design - errors.sum() * means
        curvatures = np.maximum(variances.sum() * means * (1 - means), 1e-12)
        unpenalised = weights - gradients / curvatures
        steps = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - penalty / curvatures, 0)
            - weights
        )
        best = np.argmax(curvatures * steps**2)
        weight_step, intercept_step = np.clip(
            [steps[best], -errors.sum() / variances.sum()], -1, 1
        )
        weights[best] += weight_step
        intercept += intercept_step - weight_step * means[best]
        if max(abs(weight_step), abs(intercept_step)) < 1e-4:
            break
    return float(intercept), weights


def _fit(
    sample: pa.Table, trees: int, depth: int, penalty: float
) -> tuple[float, list[tuple]]:
    """Fit the ensemble and return the intercept and the nonzero ``(rule, weight)`` pairs as built-in types."""
    statistics = {name: sample[name].to_numpy() for name in STATISTICS}
    labels = sample["label"].to_numpy()
    rules = _generate_candidate_rules(statistics, labels, trees, depth)
    if not rules:
        return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))), []
    intercept, weights = _fit_lasso_logistic(
        np.column_stack([_evaluate_rule(rule, statistics) for rule in rules]),
        labels,
        penalty,
    )
    return intercept, [
        ([*map(tuple, rule)], float(weight))
        for rule, weight in zip(rules, weights)
        if weight
    ]


def train_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Train a rule ensemble to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from ``text`` alone.

    Spark computes the statistics for a sample of at most ``max_rows`` documents, and each tree is fitted
    to a random 75% of that sample. A higher ``penalty`` selects fewer rules. If no rule separates the
    labels, the model predicts the smoothed positive rate, which is 0.5 when there are no labels.
    """
    sample_df = training.sample_texts(
        docs, training.quality_examples(docs, labels), max_rows
    )
    stats_struct = _build_statistics_column(
        STATISTICS, lambda stats: F.struct(*(stats[name].alias(name) for name in stats))
    )
    features_df = with_struct_fields(sample_df, stats_struct).drop("text")
    intercept, rules = training.fit_in_task(
        features_df, lambda table: _fit(table, trees, depth, penalty)
    )
    return RuleEnsemble(
        intercept, {tuple(map(Condition._make, rule)): weight for rule, weight in rules}
    )


def classify_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is high quality, and the label ``predicted``.

    ``predicted`` is 1 if ``score >= min_score`` and 0 otherwise. Null text is scored as empty text,
    with all statistics 0. Rows are scored independently, so duplicates get identical results and empty
    input gives empty output. Existing ``score`` and ``predicted`` columns are replaced; others pass through.
    """
    scored_df = with_struct_fields(docs, F.struct(model.probability().alias("score")))
    return scored_df.drop("predicted").withColumn(
        "predicted", (F.col("score") >= min_score).cast("int")
    )
