"""Tests for source mixing against a reference that redistributes the budget iteratively."""

from __future__ import annotations

import math
from collections import Counter
from itertools import cycle

import pytest

from tests.llm.support import (
    create_documents_df,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_sample_dir
from tillcast.llm.mixing import (
    sample_copy_counts,
    apply_mix,
    plan_mix,
    compute_source_sizes,
    with_weights,
)
from tillcast.llm.queries import source_mix, build_standard_mix_plan


def expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle((3, 1, 2)),
        )
    )
    targets, budget = {}, 1.5 * sum(sizes.values())
    while True:
        budget_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2.0 * sizes[source]
            del weights[source]


def expected_sizes(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
    targets = expected_targets(sizes)
    return [
        (doc_id, len(words(text)), sizes[source], targets[source])
        for doc_id, text, _, source in rows
    ]


def test_handles_edge_cases_and_successively_capped_sources(
    spark, without_broadcasts, assert_no_python
):
    sources = {
        "B": 1,
        "a": 2000,
        "": 30,
        "é": 500,
        "😀": 90,
        "�": 700,
        None: 60,
        "a2": 900,
        "a10": 400,
    }
    rows = [
        (10 * n + i, "w " * size, "en", source)
        for n, (source, size) in enumerate(sources.items())
        for i in (0, 1)
    ]
    rows += [
        (100, None, None, "wordless"),
        (101, "", "en", "B"),
        (None, "no id", "en", "B"),
        rows[0],
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "row size rate copies copy draw weight target n_rows",
    )
    plan = build_standard_mix_plan(docs)
    sampled_df = sample_copy_counts(docs, plan)
    assert_same_rows(
        sampled_df.select("doc_id", "size", "source_size", "target"),
        expected_sizes(rows),
    )
    copies = Counter()
    for row in sampled_df.collect():
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 2
        copies[row.doc_id] += row.copies
    mixed_df = apply_mix(docs.repartition(5), plan)
    assert (
        mixed_df.columns == docs.columns
        and Counter(row.doc_id for row in mixed_df.collect()) == +copies
    )
    assert copies[100] == 0 and copies[101] == 2
    assert_no_python(mixed_df)


def test_mix_matches_explicit_weights_and_varies_with_seed(spark):
    docs = create_documents_df(
        spark,
        [
            (i, "one two three", "en", ("web", "web", "books", "junk")[i % 4])
            for i in range(20_000)
        ],
    )
    plan = plan_mix(
        with_weights(compute_source_sizes(docs), {"web": 1, "books": 3}),
        budget=0.5,
        max_epochs=4,
    )
    mixed_df = apply_mix(docs, plan)
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        {"web": 2500, "books": 7500}, rel=0.05
    )
    assert mixed_df.exceptAll(apply_mix(docs, plan, seed=1)).count() > 1000


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert apply_mix(empty_df, build_standard_mix_plan(empty_df)).count() == 0


def test_query_meets_targets_on_sample_documents(spark):
    result = source_mix(spark, get_sample_dir("sf0.01"))
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in read_sample_rows("documents")
    ]
    assert_same_rows(
        result.select("doc_id", "size", "source_size", "target"), expected_sizes(rows)
    )
    for (_, target), source_rows in result.toPandas().groupby(
        ["source_size", "target"]
    ):
        assert (source_rows["taken"] <= 2 * source_rows["size"]).all()
        assert abs(source_rows["taken"].sum() - target) <= 1.5 * math.sqrt(
            (source_rows["size"] ** 2).sum()
        )
