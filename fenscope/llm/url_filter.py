"""Filter pages by URL, applying explicit rules first and falling back to host reputation.

Reputation is a hierarchical beta-binomial model. A host's proportion of good pages has a beta prior centred
on its registered domain's proportion, the domain's on its suffix's, and the suffix's on the global one.
Prior strength is estimated per level from the labelled pages, so hosts with few labels shrink to their parent.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import count
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenscope.llm.tables import ColumnBatch, with_kernel_columns, join_null_safe, save
from fenscope.operators.frames import derive_columns, project, summarise

# Common multi-label public suffixes. Pass a more complete list if you have one.
PUBLIC_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_LEVELS = ("host", "domain", "suffix")
# Minimum and maximum prior strength in pseudo-counts, and the default when it cannot be estimated.
_WEAKEST = 1.0
_STRONGEST = 200.0
_USUAL_STRENGTH = 10.0
_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as ``example.net/en/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column that is true where the rule matches the URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty if the URL has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def _with_domain_and_suffix(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add each host's registered domain and suffix. An IP address is its own domain and has an empty suffix."""
    hostname = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?$", "")
    is_ip, suffix_labels = hostname.rlike(r"^(\[.*|[\d.]*)$"), F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        suffix_labels = F.when(
            F.substring_index(hostname, ".", -n_labels).isin(*suffixes), n_labels
        ).otherwise(suffix_labels)
    domain, suffix = (
        F.call_function("substring_index", hostname, F.lit("."), -suffix_labels - extra)
        for extra in (1, 0)
    )
    return derive_columns(
        hosts,
        domain=F.when(is_ip, hostname).otherwise(domain),
        suffix=F.when(is_ip, "").otherwise(suffix),
    )


def _estimate_prior_strength(
    child_counts: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the strength of the parent-level prior, in pseudo-counts, by the method of moments.

    Under a beta-binomial of strength m, two pages of the same child have different labels m / (m + 1) times
    as often as pages of two siblings. Weights saturate so that no large child dominates the estimate.
    """
    child_rates = derive_columns(
        child_counts.filter("good + bad > 1.5"),
        n="good + bad",
        p="good / n",
        w="(n - 1) / (n + 9)",
    )
    parent_stats = summarise(
        child_rates,
        parent_keys,
        size="count(*)",
        within="sum(w * p * (1 - p) * n / (n - 1))",
        across="""sum(w) * try_divide(sum(w * p) * sum(w * (1 - p)) - sum(w * w * p * (1 - p)),
                                      sum(w) * sum(w) - sum(w * w))""",
    )
    within, across = (
        parent_stats.filter("size > 1").selectExpr("sum(within)", "sum(across)").first()
    )
    if not across or across < 1e-9:
        return _USUAL_STRENGTH
    return max(_WEAKEST, within / max(across - within, within / _STRONGEST))


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function as a continued fraction, using Lentz's method."""
    prefactor = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta)
    use_symmetry = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(use_symmetry, [1 - x, b, a], [x, a, b])
    fraction = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    active = np.arange(len(x))
    for term in count(1):
        m, p, q = term // 2, a[active], b[active]
        coeff = (
            (-(p + m) * (p + q + m) if term % 2 else m * (q - m))
            * x[active]
            / ((p + term - 1) * (p + term))
        )
        c, d = 1 + coeff / c, 1 / (1 + coeff * d)
        fraction[active] *= c * d
        unconverged = np.abs(c * d - 1) > 1e-12
        active = active[unconverged]
        c = c[unconverged]
        d = d[unconverged]
        if not unconverged.any():
            tail = prefactor / (a * fraction)
            return np.where(use_symmetry, 1 - tail, tail)


def beta_quantile(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Compute the given quantile of each Beta(a, b) distribution by bisection, to within 1e-7."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    x = np.full(len(a), 0.5)
    for exponent in range(2, 25):
        x += np.where(_beta_cdf(x, a, b, log_beta) < probability, 1, -1) * 0.5**exponent
    return x


def host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Score every host in ``outcomes``, which has one row per page with a ``url`` and a nullable ``good`` label.

    Returns ``host``, ``reputation`` (the posterior mean of its proportion of good pages) and
    ``reputation_bound`` (the upper credible bound on that proportion at the given ``confidence``). Pages
    are aggregated to counts before any shuffle. Labels of URLs without a host are ignored.
    """
    pages = project(
        outcomes, host=split_url(F.col("url"))["host"], outcome="boolean(good)"
    )
    count_exprs = {
        "good": "count_if(outcome AND host <> '') + 0d",
        "bad": "count_if(NOT outcome AND host <> '') + 0d",
    }
    counts = save(
        _with_domain_and_suffix(summarise(pages, ["host"], **count_exprs), suffixes)
    )
    levels = []
    for depth, level in enumerate(_LEVELS):
        ancestors = _LEVELS[depth + 1 :]
        strength = _estimate_prior_strength(counts, ancestors)
        # Pages of the same child are correlated, so the parent uses their effective sample size.
        weighted = derive_columns(
            counts, weight=f"least(1d, ({strength}d + 1) / ({strength}d + good + bad))"
        )
        levels.append((level, ancestors, weighted, strength))
        counts = save(
            summarise(
                weighted, ancestors, good="sum(weight * good)", bad="sum(weight * bad)"
            )
        )
    total_good, total_bad = counts.fillna(0).first()
    posterior = None
    for level, ancestors, weighted, strength in reversed(levels):
        if ancestors:
            with_parent = join_null_safe(
                weighted, {ancestors[0]: weighted[ancestors[0]]}, posterior
            )
        else:
            with_parent = derive_columns(
                weighted, a=F.lit(1 + total_good), b=F.lit(1 + total_bad)
            )
        # A child's prior is its parent's leave-one-out posterior, widened by the variance between siblings.
        leave_one_out = derive_columns(
            with_parent,
            other_a="a - weight * good",
            other_b="b - weight * bad",
            shrink=f"{strength}d / ({strength}d + other_a + other_b + 1)",
        )
        posterior = project(
            leave_one_out,
            level,
            a="shrink * other_a + good",
            b="shrink * other_b + bad",
        )

    def compute_reputation(_: pa.Array, a: pa.Array, b: pa.Array) -> ColumnBatch:
        a, b = a.to_numpy(), b.to_numpy()
        return {
            "reputation": a / (a + b),
            "reputation_bound": beta_quantile(a, b, confidence),
        }

    schema = "reputation double, reputation_bound double"
    return with_kernel_columns(
        posterior, lambda: compute_reputation, schema, "host", "a", "b"
    ).drop("a", "b")


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Mark each page's ``url`` as allowed or blocked, using labelled ``outcomes`` as in ``host_reputation``.

    Adds ``host``, ``path``, the host's ``reputation`` and ``reputation_bound``, the longest matching ``rule``
    (ties go to the first listed), and the ``verdict``. If no rule matches, a page is blocked when the upper
    bound is below ``min_good_share``, so uncertainty favours allowing it. A null URL, or one without ``://``,
    has an empty host and path and is scored like any unknown host. Duplicate pages get identical results, and
    duplicate outcomes are each counted. Empty ``pages`` gives no rows, and with empty ``outcomes`` only rules
    block. Other columns pass through unless their names collide with an output column.
    """
    all_outcomes = project(outcomes, "url", good="boolean(good)").union(
        project(pages, "url", good="boolean(NULL)")
    )
    url_parts = split_url(pages["url"])
    parsed = project(pages.drop(*url_parts, "rule", "verdict"), "*", **url_parts)
    scored = join_null_safe(
        parsed,
        {"host": parsed["host"]},
        host_reputation(all_outcomes, confidence, suffixes),
    )
    rule_name = F.lit(None).cast("string")
    verdict = F.when(F.col("reputation_bound") < min_good_share, "block").otherwise(
        "allow"
    )
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        matches = rule.fits(F.col("host"), F.col("path"))
        rule_name = F.when(matches, rule.name).otherwise(rule_name)
        verdict = F.when(matches, rule.verdict).otherwise(verdict)
    return project(scored, "*", rule=rule_name, verdict=verdict)
