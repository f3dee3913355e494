"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_sample_dir
from tillcast.llm.host_reputation import beta_lower_bound, estimate_prior_strength
from tillcast.llm.queries import URL_RULES, url_verdicts
from tillcast.llm.url_filter import UrlRule, filter_urls, label_by_content

PAGES = "page_id long, url string, html string"
OUTCOMES = "url string, bad boolean"


def expected_url_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, rule and rule.name, rule.verdict if rule else "allow"


def make_host_outcomes(host, n_bad, n_good):
    return [(f"http://{host}/", True)] * n_bad + [(f"http://{host}/", False)] * n_good


def test_rules_handle_edge_case_urls_without_reputation_data(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://EXAMPLE.org/es/x?y#z",
        "http://example.org",
        "http://org/",
    ]
    urls += [
        "http://a.example.org/en/12",
        "http://notexample.org/es/",
        "http://x.com/DE/",
        "http://x.com?/de/",
    ]
    urls += [
        "http://x.com:80/de/",
        "ftp://ÉCOLE.com/fr/\n",
        "a://b.net#c://d.org/",
        f"http://{'a.' * 50_000}com/de/",
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[7])]
    pages = with_conflicting_columns(
        create_df(spark, PAGES, rows), "host path rule verdict site n_rows"
    )
    verdicts = filter_urls(pages, create_df(spark, OUTCOMES, []), URL_RULES)
    assert_same_rows(
        verdicts.drop("bad_rate_bound"),
        [(page_id, *expected_url_verdict(url), 0.5) for page_id, url in rows],
    )


def test_host_inherits_reputation_until_it_has_enough_observations(
    spark, without_broadcasts, assert_no_python
):
    outcomes = [
        row
        for n in range(60)
        for row in make_host_outcomes(f"h{n}.farm.co.uk", 20, n % 2)
    ]
    outcomes += [
        row
        for n in range(60)
        for row in make_host_outcomes(f"h{n}.shop{n % 12}.co.uk", n % 4, 20)
    ]
    outcomes += make_host_outcomes("honest.farm.co.uk", 1, 300) + make_host_outcomes(
        "giant.shop0.co.uk", 3000, 0
    )
    outcomes += [
        *make_host_outcomes("once.shop1.co.uk", 1, 0),
        ("http://once.shop1.co.uk/", None),
        (None, True),
    ]
    expected = {
        "h1.farm.co.uk/": "block",
        "user@H1.farm.co.uk.:8080/": "block",
        "unseen.farm.co.uk/": "block",
        "h1.farm.co.uk/vetted": "allow",
        "honest.farm.co.uk/": "allow",
        "giant.shop0.co.uk/": "block",
        "unseen.shop0.co.uk/": "allow",
        "once.shop1.co.uk/": "allow",
        "unseen.co.uk/": "allow",
        "192.0.2.1/": "allow",
        "tie.net/": "block",
    }
    rules = [
        UrlRule("allow", "farm.co.uk", "/vetted"),
        UrlRule("allow", "tie.net"),
        UrlRule("block", "tie.net"),
    ]
    pages = create_df(
        spark,
        PAGES,
        [(page_id, f"https://{url}") for page_id, url in enumerate(expected)],
    )
    verdicts = filter_urls(pages, create_df(spark, OUTCOMES, outcomes), rules)
    assert_same_rows(
        verdicts.select("page_id", "verdict"), list(enumerate(expected.values()))
    )
    assert_no_python(verdicts)


@pytest.mark.parametrize("strength", [4, 40])
def test_recovers_known_prior_strength(spark, strength):
    rng = np.random.default_rng(strength)
    domain = np.arange(6000) % 30
    n_labelled = rng.integers(1, 80, 6000)
    mean = 0.1 + domain / 50
    n_bad = rng.binomial(n_labelled, rng.beta(strength * mean, strength * (1 - mean)))
    counts_df = create_df(
        spark,
        "domain long, n_labelled long, n_bad long",
        np.stack([domain, n_labelled, n_bad], 1).tolist(),
    )
    assert estimate_prior_strength(counts_df, "domain") == pytest.approx(
        strength, rel=0.1
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (3.0, 9.0),
        (20.0, 2.0),
        (50.0, 50.0),
        (400.0, 10.0),
        (2.4, 0.6),
        (0.05, 2.0),
        (2.0, 0.005),
    ]
    bounds = (
        spark.range(1)
        .select(*(beta_lower_bound(F.lit(a), F.lit(b), 0.95) for a, b in shapes))
        .first()
    )
    quantiles = [
        np.quantile(np.random.default_rng(0).beta(a, b, 100_000), 0.05)
        for a, b in shapes
    ]
    assert list(bounds) == pytest.approx(quantiles, abs=0.02)


def test_content_labels_use_only_visible_text(spark):
    pages = {
        "spam": ("<p>Visit our Casino</p>", True),
        "symbols": ("<p>buy$$$ now***</p>", True),
        "hidden": (
            '<script>var casino = "</p>$$$";</script><a href="/poker">A clean page of spills</a>',
            False,
        ),
        "blank": ("<p> </p>", None),
        "missing": (None, None),
    }
    labelled = label_by_content(
        create_df(spark, PAGES, [(0, url, html) for url, (html, _) in pages.items()])
    )
    assert_same_rows(labelled, [(url, is_bad) for url, (_, is_bad) in pages.items()])


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(create_df(spark, PAGES, []), create_df(spark, OUTCOMES, [])).count()
        == 0
    )


def test_url_verdicts_on_sample_pages(spark):
    verdicts = {
        row.page_id: row
        for row in url_verdicts(spark, get_sample_dir("sf0.1")).collect()
    }
    pages = read_sample_rows("pages", "sf0.1")
    assert len(verdicts) == len(pages)
    for page in pages:
        row, (host, path, rule, verdict) = verdicts[
            page["page_id"]
        ], expected_url_verdict(page["url"])
        assert (row.host, row.path, row.rule) == (host, path, rule) and (
            rule is None or row.verdict == verdict
        )
    blocked_by_reputation = {
        row.host
        for row in verdicts.values()
        if row.rule is None and row.verdict == "block"
    }
    assert blocked_by_reputation and all(
        re.search("casino|bets|pills", host) for host in blocked_by_reputation
    )
