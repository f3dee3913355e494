"""Tests for the license scan and its rules, using synthetic license notices."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillcast.llm.license_rules import PINNED_PHRASES, RULES, LicenseRule
from tillcast.llm.license_scan import detect_licenses
from tillcast.llm.queries import license_report

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "See the GNU Affero General Public License.": ["agpl"],
    "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "Dual licence: GPLv2 or the 3-clause BSD license. Tous droits réservés.": [
        *("all-rights-reserved", "bsd-3-clause", "gpl-2")
    ],
    "This library is not licensed under the GNU General Public License.": [],
    "The ISC license is compatible with the GPL v3.": ["isc"],
    "Er kam mit einem Apache, for example by bus.": [],
}


def detect_labels(spark, texts, rules=RULES):
    detections = dict(
        detect_licenses(create_documents_df(spark, enumerate(texts)), rules)
        .select("doc_id", "detections")
        .collect()
    )
    return [
        sorted({detection.label for detection in detections[doc_id]})
        for doc_id in range(len(texts))
    ]


def expected_pinned_summary(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in PINNED_PHRASES.items()]
    matches = [
        (i, label)
        for ngram, label in phrases
        for i in range(len(words))
        if words[i : i + len(ngram)] == ngram
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_detects_most_specific_labels(spark):
    assert dict(zip(NOTICES, detect_labels(spark, list(NOTICES)))) == NOTICES


def test_resolves_overlaps_by_containment_then_priority_then_order(spark):
    rules = [
        LicenseRule("inner", 99, "b", "b"),
        LicenseRule("weak", 10, "a", "a b"),
        LicenseRule("strong", 20, "c", "b c"),
        LicenseRule("later", 20, "c", "b c"),
        LicenseRule("gated", 50, "missing", "d"),
    ]
    assert detect_labels(spark, ["b", "a b", "a b c", "ab d"], rules) == [
        ["inner"],
        ["weak"],
        ["strong"],
        [],
    ]


def test_every_rule_match_contains_keyword():
    assert len(RULES) >= 200
    for rule in RULES:

        @settings(
            max_examples=8,
            derandomize=True,
            deadline=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern.replace("(?<=", "(?:"), fullmatch=True))
        def assert_contains_keyword(keyword, match):
            assert keyword in match

        assert_contains_keyword(rule.keyword)


def test_report_on_sample_and_edge_case_documents(spark, tmp_path):
    texts = [None, "", "...", "cc by nc_CC-BY\nNC", "cc by ncé cc\xa0by nc"]
    texts += ["😀 apache license version 2.1 under the mit"]
    texts += [
        "not released under the MIT license",
        f"{generate_prose('long', 100_000)} cc by nc",
        "cc by nc " * 20_000,
    ]
    rows = [
        *((-1 - i, text) for i, text in enumerate(texts)),
        (-4, texts[3]),
        (None, texts[5]),
    ]
    rows += [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    with_conflicting_columns(
        create_documents_df(spark, rows), "n_words detections pinned"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(spark, tmp_path).toArrow()
    assert_same_rows(
        report.drop_columns(["labels", "score"]),
        [(i, *expected_pinned_summary(text)) for i, text in rows],
    )
    for row in report.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_empty_input_returns_no_rows(spark):
    assert detect_licenses(create_documents_df(spark, [])).count() == 0
