"""Filter URLs by manually maintained allow/block rules, falling back to host reputation.

Only built-in Spark functions are used. Pages are counted per host with map-side aggregation, then joined to host
reputation with a size-checked broadcast join or a salted join.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.host_reputation import (
    TWO_LABEL_SUFFIXES,
    compute_host_reputation,
    beta_lower_bound,
    normalize_host,
)
from tillcast.llm.skew import look_up
from tillcast.llm.text import WORD, computed_once, null_to_empty

# Words typical of gambling, pharmacy, adult and fraud spam.
SPAM_WORDS = (
    *(
        "casino",
        "jackpot",
        "poker",
        "roulette",
        "bets",
        "betting",
        "pills",
        "viagra",
        "cialis",
    ),
    *("porn", "xxx", "escort", "webcams", "payday", "replica", "warez", "keygen"),
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on a host and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule's verdict is 'allow' or 'block', not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """Host and path together, as in `example.org/es/`."""
        return self.host + self.path


def label_by_content(
    pages: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    max_symbol_ratio: float = 0.05,
) -> DataFrame:
    """Heuristically label an unrated crawl, returning each page's `url` and a `bad` flag based on its visible text.

    A spam word or a high symbol ratio is a weak signal for one page, but a meaningful one when it occurs on most
    of a host's pages. Pages with null `html` or no visible text get a null label.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>"
    page_text = computed_once(
        pages.select("url", "html"),
        visible=F.regexp_replace("html", markup_pattern, " "),
    )
    is_spam = F.lower("visible").rlike(
        rf"\b(?:{'|'.join(map(re.escape, spam_words)) or '(?!)'})\b"
    )
    n_symbols = F.length(F.regexp_replace("visible", "[^#*$%|!]+", ""))
    is_bad = is_spam | (n_symbols > max_symbol_ratio * F.length("visible"))
    return page_text.select(
        "url", F.when(F.col("visible").rlike(WORD), is_bad).alias("bad")
    )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Classify each page (`page_id`, `url`), estimating host reputation from `labels` (`url`, boolean `bad`).

    - `host` runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased, and `path` from there to
      `?` or `#`. Both are empty for a null URL or one without `://`; such pages share one reputation.
    - `rule` is the name of the longest matching rule, or null. Block rules take precedence on ties.
    - `verdict` comes from the matching rule. Without one, it is 'block' if the host's bad rate exceeds
      `max_bad_rate` at the given `confidence`, and 'allow' otherwise.
    - `bad_rate` and `bad_rate_bound` are the posterior mean and the lower bound at that confidence.

    Duplicate pages and pages with null ids each get an output row. Duplicate labels all count and null labels are
    ignored; with no labels, only rules can block. Other columns are ignored.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and less than 1")
    path = null_to_empty(F.regexp_extract("url", "://[^/?#]*([^?#]*)", 1))
    urls = pages.select(
        "page_id", _extract_host().alias("host"), path.alias("path")
    ).withColumn("site", normalize_host("host"))
    page_sites = urls.select("site", F.lit(True).alias("is_page"))
    site_labels = labels.select(
        normalize_host(_extract_host()).alias("site"), F.col("bad").cast("boolean")
    )
    counts = (
        page_sites.unionByName(site_labels, allowMissingColumns=True)
        .groupBy("site")
        .agg(
            F.count("is_page").alias("n_pages"),
            F.count("bad").alias("n_labelled"),
            F.count_if("bad").alias("n_bad"),
        )
    )
    reputation = compute_host_reputation(counts, suffixes).select(
        "site",
        F.col("n_pages").alias("n_rows"),
        F.expr("alpha / (alpha + beta)").alias("bad_rate"),
        beta_lower_bound(F.col("alpha"), F.col("beta"), confidence).alias(
            "bad_rate_bound"
        ),
    )
    scored = look_up(urls, reputation, "site", "page_id").withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fitting.verdict", reputation_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fitting.rule", verdict, "bad_rate", "bad_rate_bound"
    )


def _extract_host() -> Column:
    raw_host = null_to_empty(F.regexp_extract("url", "://([^/?#]*)", 1))
    return F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        result = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule string, verdict string>"),
    )
