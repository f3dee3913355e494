"""Test top-k search against brute-force scoring of all pairs using Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.support import create_df, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, get_sample_dir
from tillcast.llm.queries import nearest_embeddings
from tillcast.llm.queries_sql import NEAREST_EMBEDDINGS
from tillcast.llm.top_k import top_k

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(queries, rows, k, skip_own_id=True):
    def quantize_valid_vectors(records):
        non_null = [
            (i, v)
            for i, v in records
            if i is not None and v is not None and None not in v
        ]
        return [
            (i, [math.floor(1024 * x) for x in v])
            for i, v in non_null
            if all(map(math.isfinite, v))
        ]

    result = []
    candidates = quantize_valid_vectors(rows)
    for query_id, q in quantize_valid_vectors(queries):
        eligible = [(i, v) for i, v in candidates if i != query_id or not skip_own_id]
        top_matches = sorted(
            (-sum(x * y for x, y in zip(q, v)), i) for i, v in eligible
        )[:k]
        result += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(top_matches, 1)
        ]
    return result


@pytest.mark.parametrize(
    ("n_lists", "block_bytes"), [(2, 2**20), (5, 1400), (20, 2**20)]
)
def test_handles_ties_and_duplicates_across_list_counts_and_block_sizes(
    spark, n_lists, block_bytes
):
    vectors = np.random.default_rng(n_lists).integers(-2, 3, (900, 9)) / 1024
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    queries = rows[::25]
    result = top_k(
        create_df(spark, VECTOR_SCHEMA, queries),
        create_df(spark, VECTOR_SCHEMA, rows),
        7,
        1024,
        n_lists,
        True,
        block_bytes,
    )
    assert_same_rows(result, brute_force_top_k(queries, rows, 7))


def test_finds_best_match_not_ranked_first_in_any_list(spark):
    rows = [(0, [0.6, 0.6]), *((i, [1.0, -0.5][:: (-1) ** i]) for i in range(1, 60))]
    queries = [(0, [1.0, 1.0])]
    result = top_k(
        create_df(spark, VECTOR_SCHEMA, queries),
        create_df(spark, VECTOR_SCHEMA, rows),
        k=1,
        skip_own_id=False,
    )
    assert_same_rows(result, [(0, 1, 0, 2 * 614 * 1024)])


def test_handles_edge_case_rows_large_components_and_fewer_rows_than_k(spark):
    rows = [
        (1, None),
        (2, [0.1, None]),
        (3, [math.nan, 0.1]),
        (4, [0.1, -math.inf]),
        (None, [0.5, 0.5]),
    ]
    rows += [
        (5, []),
        (6, [-0.0001]),
        (7, [0.3, -0.7, 0.9]),
        (7, [0.3, -0.7, 0.9]),
        (8, [0.0] * 3000),
    ]
    rows += [
        (9, [1e6 + 0.001, 3.0]),
        (10, [1e6 + 0.003, -0.001]),
        (11, [1e6 + 0.003, 0.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, VECTOR_SCHEMA, rows), "query query_id rank score"
    )
    for k in (10, 1):
        assert_same_rows(top_k(df, df, k), brute_force_top_k(rows, rows, k))


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = create_df(spark, VECTOR_SCHEMA, [(1, [1.0])])
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    assert (
        top_k(empty_df, non_empty_df).count()
        == top_k(non_empty_df, empty_df).count()
        == 0
    )


def test_nearest_embeddings_matches_reference_sql(spark):
    assert_same_rows(
        nearest_embeddings(spark, get_sample_dir("sf0.01")),
        run_sql("embeddings", NEAREST_EMBEDDINGS),
    )
