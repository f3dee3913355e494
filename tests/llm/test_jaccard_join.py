"""Tests for the Jaccard join and connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import pytest

from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_word,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_dir
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard_join import (
    JoinTuning,
    find_min_cost_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillcast.llm.queries import near_duplicates
from tillcast.llm.queries_sql import NEAR_DUPLICATES
from tillcast.llm.scratch import ScratchSpace


def brute_force_groups(rows, n_words=5, min_percent=75):
    sets = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        sets[doc_id] = {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
    labels = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if (
            sets[a]
            and labels[a] != labels[b]
            and 100 * len(sets[a] & sets[b]) >= min_percent * len(sets[a] | sets[b])
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets]


def generate_duplicate_clusters(seed: int) -> list[tuple[int, str]]:
    """Generate exact duplicates, near duplicates, near misses and edit chains of varied lengths, with shuffled ids."""
    rng, texts = random.Random(seed), []
    for n_words in (*range(1, 30), 45, 60, 90, 120, 200, 700):
        cluster = [[generate_word(rng) for _ in range(n_words)]]
        for _ in range(70 if n_words in (20, 90) else 5):
            variant = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 2 + n_words // 40)):
                pos = rng.choice([0, len(variant), rng.randint(0, len(variant))])
                variant[pos : pos + rng.randint(0, 1)] = [
                    generate_word(rng)
                ] * rng.randint(0, 1)
            cluster.append(variant)
        texts += [" ".join(variant) for variant in cluster]
    texts += [
        f"{generate_prose(i, 20)}\n{generate_prose('boilerplate', 48)}"
        for i in range(30)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "shape",
    [
        JoinTuning(),
        JoinTuning(boundary=0, longest_scanned_list=999),
        JoinTuning(18, longest_scanned_list=999),
    ],
)
def test_groups_match_brute_force_for_light_and_heavy_sets(spark, shape):
    rows = generate_duplicate_clusters(1)
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows), shape=shape),
        brute_force_groups(rows),
    )


def test_groups_larger_than_tile_match_brute_force(spark):
    rows = generate_duplicate_clusters(2)
    tuning = JoinTuning(boundary=100, longest_scanned_list=2, tile_shingles=3000)
    assert_same_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows), 3, 85, tuning),
        brute_force_groups(rows, 3, 85),
    )


def test_handles_edge_cases_ties_and_conflicting_columns(spark):
    long_text = " ".join(f"w{i}" for i in range(60_004))
    rows = [
        *[(1, None), (2, ""), (3, " \n\t")],
        *[(4, "Two  Words"), (5, "two\nwords"), (6, "ÉTÉ"), (7, "été")],
        *[(8, "a b c d e f g"), (9, "a b c d e f g h"), (10, "a b c d e f")],
        *[(11, "a repeated row")] * 2,
        *[(12, "one text of this id"), (12, "two words"), (13, "one text of this id")],
        *[(14, long_text), (15, long_text.replace(" w30000 ", " other "))],
        (None, "two words"),
    ]
    expected = [
        *[(1, 0, 1), (2, 0, 2), (3, 0, 3)],
        *[(4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 1, 7)],
        *[(8, 3, 8), (9, 4, 8), (10, 2, 10)],
        *[(11, 1, 11)] * 2,
        *[(12, 1, 4), (12, 1, 4), (13, 1, 4)],
        *[(14, 60_000, 14), (15, 60_000, 14)],
        (None, 1, None),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "size shingles set_id component_id node n_shingles",
    )
    assert_same_rows(find_near_duplicate_groups(docs), expected)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_prose("copied", 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (4, None),
        (5, None),
        (6, generate_prose("own", 100)),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "component_id")
    )
    assert_same_rows(
        deduped_df.select("doc_id", "component_id"),
        [(doc_id, "clash") for doc_id in (2, 4, 5, 6)],
    )


@pytest.mark.parametrize("salted", [False, True])
def test_drops_only_duplicates_for_skewed_ids(spark, request, salted):
    if salted:
        request.getfixturevalue("without_broadcasts")
    text = generate_prose("copied", 100)
    expected = [
        (1, text),
        (3, None),
        (4, "alone"),
        *((i, f"{i} {n}") for i in (5, None) for n in range(40)),
    ]
    rows = [
        *expected,
        *[(1, text), (2, text), (3, None), (5, "5 0"), (None, "None 0")] * 200,
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)).select("doc_id", "text"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).count() == 0


def test_boundary_minimizes_total_cost(spark):
    schema = "size long, light_cost double, heavy_cost double"
    costs = [
        (2, 1.0, 5.0),
        (4, 9.0, 8.0),
        (8, 10.0, 20.0),
        (16, 90.0, 40.0),
        (5000, 0.0, 999.0),
    ]
    assert find_min_cost_boundary(create_df(spark, schema, costs)) == 8
    assert find_min_cost_boundary(create_df(spark, schema, costs[3:])) == 0


def test_connected_components_of_chain_and_star_with_max_id_hub(spark):
    chain = random.Random(3).sample(range(100, 124), 24)
    edges = [*pairwise(chain), *((99, leaf) for leaf in range(50)), (200, 200)]
    with ScratchSpace(spark, "test") as scratch:
        result = connected_components(
            create_df(spark, "a long, b long", edges), scratch
        )
        assert_same_rows(
            result,
            [
                *((node, 100) for node in chain),
                *((node, 0) for node in (*range(50), 99)),
            ],
        )


def test_query_matches_reference_sql(spark):
    assert_same_rows(
        near_duplicates(spark, get_sample_dir("sf0.01")),
        run_sql("documents", NEAR_DUPLICATES),
    )
