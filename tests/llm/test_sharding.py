"""Tests for k-d tree sharding: size balance, shard boundaries and output files."""

from __future__ import annotations

import math
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tests.llm.support import create_df, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_sample_dir
from tillcast.llm.queries import document_shards
from tillcast.llm.sharding import assign_shards, write_shards

POINT_SCHEMA = "doc_id long, x double, y double, size long, family long"


def assert_contiguous_slots(rows: pd.DataFrame) -> None:
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_shards_have_disjoint_bounding_boxes_and_target_size(
    spark, assert_no_python, tmp_path
):
    rng = np.random.default_rng(0)
    points = [
        (i, rng.lognormal(0, 3), rng.normal(), int(rng.integers(1, 20)))
        for i in range(6000)
    ]
    target_bytes = sum(point[3] for point in points) // 5 + 1
    sharded_df = assign_shards(
        create_df(spark, POINT_SCHEMA, points),
        ["x", "y"],
        "size",
        target_bytes=target_bytes,
    )
    assert_no_python(sharded_df)
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(5)
    ]
    rows = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    assert sorted(rows["doc_id"]) == list(range(6000))
    assert_contiguous_slots(rows)
    assert list(rows.groupby("shard")["size"].sum()) == pytest.approx(
        [target_bytes] * 5, rel=0.01
    )
    lower_bounds = rows.groupby("shard")[["x", "y"]].min()
    upper_bounds = rows.groupby("shard")[["x", "y"]].max()
    for a, b in combinations(range(5), 2):
        assert (upper_bounds.loc[a] < lower_bounds.loc[b]).any()


def test_splits_oversized_group_and_colocates_small_groups(spark):
    points = [(i, 1.0, 1.0, 10, 0 if i < 2000 else i // 5) for i in range(4000)]
    rows = assign_shards(
        create_df(spark, POINT_SCHEMA, points),
        ["x", "y"],
        "size",
        n_shards=4,
        group="family",
    ).toPandas()
    assert list(rows.groupby("shard")["size"].sum()) == pytest.approx(
        [10_000] * 4, rel=0.08
    )
    n_shards = rows.groupby("family")["shard"].nunique()
    assert n_shards[0] > 1 and (n_shards.drop(0) == 1).all()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    points = [
        (1, None, math.nan, None),
        (2, math.inf, -math.inf, -5),
        *[(3, 1.0, 1.0, 2)] * 2,
        (None, 2.0, 0.0, 1),
    ]
    df = with_conflicting_columns(
        create_df(spark, POINT_SCHEMA, [*points, (4, 3.0, 5.0, 10**12)]),
        "row point tie run weight shard",
    )
    rows = assign_shards(df, ["x", "y"], "size", n_shards=3).toPandas()
    assert list(rows.columns) == [*df.columns, "slot"] and len(rows) == 6
    assert set(rows["shard"]) <= {0, 1, 2} and set(rows["tie"]) == {"clash"}
    assert rows[rows["doc_id"] == 3]["shard"].nunique() == 1
    assert_contiguous_slots(rows)


def test_empty_input_returns_no_rows_and_invalid_sizing_options_raise(spark):
    empty_df = create_df(spark, POINT_SCHEMA, [])
    assert assign_shards(empty_df, ["x"], "size", target_bytes=10).count() == 0
    for options in ({}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 10}):
        with pytest.raises(ValueError):
            assign_shards(empty_df, ["x"], "size", **options)


def test_document_shards_on_sample_documents(spark):
    result = document_shards(spark, get_sample_dir("sf0.01")).toArrow()
    encoded = [
        (row["doc_id"], row["text"].encode()) for row in read_sample_rows("documents")
    ]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    rows = result.to_pandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(16))
        and (sizes - sizes.mean()).abs().max() <= rows["size"].max()
    )
    assert_contiguous_slots(rows)
