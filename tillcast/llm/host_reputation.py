"""Empirical Bayes host reputation: the probability that a page from a given host is bad.

A host's bad-page rate has a beta prior centred on the rate of its registered domain, a domain's on that of its
public suffix, and a suffix's on the global rate. The prior strength at each level is estimated from the data.
Hosts with few labelled pages shrink towards their parent's rate, while hosts with many stay near their own.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import pairwise
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.scratch import ScratchSpace, materialize
from tillcast.llm.skew import look_up

LEVELS = ("site", "domain", "suffix", "web")

# Common two-label public suffixes, under which unrelated owners register domains.
TWO_LABEL_SUFFIXES = (
    *(
        "ac.uk",
        "co.uk",
        "gov.uk",
        "org.uk",
        "com.au",
        "edu.au",
        "gov.au",
        "net.au",
        "org.au",
        "co.nz",
        "co.za",
    ),
    *(
        "ac.jp",
        "co.jp",
        "ne.jp",
        "or.jp",
        "co.kr",
        "com.cn",
        "com.hk",
        "com.sg",
        "com.tw",
        "co.id",
        "co.in",
    ),
    *("co.il", "com.tr", "com.ua", "com.pl", "com.ar", "com.br", "com.co", "com.mx"),
    *(
        "appspot.com",
        "blogspot.com",
        "github.io",
        "herokuapp.com",
        "netlify.app",
        "pages.dev",
    ),
)

# Prior strength as a pseudo-count of labelled pages: minimum, maximum, and the default when data is insufficient.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 200.0
DEFAULT_STRENGTH = 10.0


def normalize_host(host: Column | str) -> Column:
    """Strip the user info, port and trailing dot from a URL's host, since they do not identify a different site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def compute_host_reputation(
    counts: DataFrame, suffixes: Collection[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Add `domain`, `suffix` and the beta posterior parameters `alpha` and `beta` to per-site label counts.

    `counts` has one row per `site`, with `n_labelled` and `n_bad`. A site without labels gets its domain's prior;
    if there are no labels at all, the mean is 0.5. An IP address is treated as its own domain, with an empty suffix.
    """
    with ScratchSpace(counts.sparkSession, "reputation") as scratch:
        level_counts = {"site": scratch.store(_with_parent_domains(counts, suffixes))}
        strengths = {}
        for level, parent in pairwise(LEVELS):
            strengths[level] = estimate_prior_strength(level_counts[level], parent)
            level_counts[parent] = scratch.store(
                _pool_by_parent(level_counts[level], parent, strengths[level])
            )
        posterior = _with_posterior(level_counts["web"], F.lit(0.5), 1.0)
        for parent, level in pairwise(reversed(LEVELS)):
            posterior = _shrink_to_parent(
                level_counts[level], level, posterior, parent, strengths[level]
            )
        return materialize(posterior.drop("web", "n_rows"), "host-reputation")


def estimate_prior_strength(counts: DataFrame, parent: str) -> float:
    """Estimate a level's prior strength, alpha + beta, from the overdispersion of sibling rates.

    Uses the method of moments (Kleinman, 1973): the variance of sibling rates exceeds the binomial variance in
    proportion to the intraclass correlation 1 / (alpha + beta + 1) between two pages of the same child. A child's
    weight saturates with its size, so a single large host cannot dominate the estimate.
    """
    children = counts.filter("n_labelled > 0").withColumns(
        {
            "w": F.col("n_labelled") * _discount_factor(DEFAULT_STRENGTH),
            "rate": F.expr("n_bad / n_labelled"),
        }
    )
    parent_stats = children.groupBy(parent).agg(
        F.count("*").alias("n_children"),
        F.expr("sum(w * rate) / sum(w) AS p"),
        F.expr("sum(w * rate * rate) - pow(sum(w * rate), 2) / sum(w) AS scatter"),
        F.expr("sum(w / n_labelled) - sum(w * w / n_labelled) / sum(w) AS by_chance"),
        F.expr("sum(w) - sum(w * w) / sum(w) AS at_most"),
    )
    informative = parent_stats.filter("n_children > 1 AND p * (1 - p) > 1e-12")
    totals = informative.selectExpr(
        "sum(scatter / (p * (1 - p)) - by_chance)", "sum(at_most - by_chance)"
    ).first()
    if totals[1] is None or totals[1] < 1:
        return DEFAULT_STRENGTH
    correlation = max(totals[0] / totals[1], 1 / (MAX_STRENGTH + 1))
    return max(1 / correlation - 1, MIN_STRENGTH)


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the lower bound that a beta-distributed rate exceeds with probability `confidence`.

    The cube root of the odds is approximately a ratio of two normal variables (Paulson, 1942). When alpha or beta
    is too small for this approximation, almost all mass lies at 0 or 1, and that value is returned.
    """
    z = NormalDist().inv_cdf(confidence)
    a = 1 / (9 * alpha)
    b = 1 / (9 * beta)
    numerator = F.pow(1 - a, 2) - a * z**2
    denominator = (1 - a) * (1 - b) + z * F.sqrt(a * F.pow(1 - b, 2) + b * numerator)
    bad_weight = alpha * F.pow(numerator, 3)
    good_weight = beta * F.pow(F.greatest(denominator, F.lit(0.0)), 3)
    return F.when(
        (a < 1) & (numerator > 0), bad_weight / (bad_weight + good_weight)
    ).otherwise(0.0)


def _with_parent_domains(counts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    def last_labels(n: int) -> Column:
        return F.substring_index("site", ".", -n)

    is_ip = F.col("site").rlike(r"\A(\[|[\d.]+\z)")
    has_two_label_suffix = last_labels(2).isin(list(suffixes))
    domain = (
        F.when(is_ip, F.col("site"))
        .when(has_two_label_suffix, last_labels(3))
        .otherwise(last_labels(2))
    )
    suffix = (
        F.when(is_ip, "")
        .when(has_two_label_suffix, last_labels(2))
        .otherwise(last_labels(1))
    )
    return counts.withColumns({"domain": domain, "suffix": suffix, "web": F.lit("")})


def _discount_factor(strength: float) -> Column:
    """Return the per-page weight that caps a child's contribution to its parent at `strength` + 1 pages."""
    return (strength + 1) / (strength + F.col("n_labelled"))


def _pool_by_parent(counts: DataFrame, parent: str, strength: float) -> DataFrame:
    weighted_sums = (
        F.sum(F.col(name) * _discount_factor(strength)).alias(name)
        for name in ("n_labelled", "n_bad")
    )
    return counts.groupBy(*LEVELS[LEVELS.index(parent) :]).agg(
        F.count("*").alias("n_rows"), *weighted_sums
    )


def _shrink_to_parent(
    counts: DataFrame,
    level: str,
    parent_posterior: DataFrame,
    parent: str,
    strength: float,
) -> DataFrame:
    """Compute each child's posterior, using its parent's leave-one-out posterior mean as the prior mean.

    The child's own contribution is excluded from the parent to avoid double counting.
    """
    parent_counts = parent_posterior.selectExpr(
        parent, "n_rows", "alpha AS parent_bad", "alpha + beta AS parent_pages"
    )
    joined = look_up(
        counts.withColumnRenamed("n_rows", "n_children"), parent_counts, parent, level
    )
    prior_bad = F.col("parent_bad") - F.col("n_bad") * _discount_factor(strength)
    prior_pages = F.col("parent_pages") - F.col("n_labelled") * _discount_factor(
        strength
    )
    posterior = _with_posterior(joined, prior_bad / prior_pages, strength).drop(
        "n_rows", "parent_bad", "parent_pages"
    )
    return posterior.withColumnRenamed("n_children", "n_rows")


def _with_posterior(
    counts: DataFrame, prior_mean: Column, strength: float
) -> DataFrame:
    n_good = F.col("n_labelled") - F.col("n_bad")
    return counts.withColumns(
        {
            "alpha": strength * prior_mean + F.col("n_bad"),
            "beta": strength * (1 - prior_mean) + n_good,
        }
    )
