"""Test query scalability by checking physical plans and results with broadcast joins disabled."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    make_weekly_series_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tests.test_queries_against_sql import SQL_BY_QUERY
from tillcast import cli, session
from tillcast.models.configs import MARKET_CONFIGS
from tillcast.operators.fitting import backtest
from tillcast.operators.products import Products
from tillcast.operators.sales import weekly_totals
from tillcast.operators.series import apply_anomaly_windows
from tillcast.operators.sizing import estimate_series_counts
from tillcast.plans import backtests, evaluation, sales, series
from tillcast.plans.inputs import Inputs
from tillcast.settings import TWELVE_WEEK_PLAN, SalesScope, market_scope

QUERIES = {
    name: function
    for name, function in cli.discover_commands().items()
    if ".plans." in function.__module__
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Simulate large tables by disabling broadcast joins and adaptive partition coalescing."""
    get_products = Inputs.products
    monkeypatch.setattr(
        Inputs,
        "products",
        lambda inputs: replace(get_products(inputs), max_broadcast_rows=0),
    )
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan, re.MULTILINE))


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_and_row_wise_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert count_plan_nodes(plan, "MapInArrow") <= 1


@pytest.mark.parametrize(
    "query",
    [query for query, sql in SQL_BY_QUERY.items() if "article" in sql],
    ids=lambda query: query.__name__,
)
def test_sales_queries_match_reference_sql_without_broadcasts(
    spark, awkward_dir, nothing_is_small, plan_of, query
):
    result = query(spark, awkward_dir)
    assert "BroadcastExchange" not in plan_of(result)
    assert_same_rows(result, run_sql(awkward_dir, SQL_BY_QUERY[query]))


def test_large_article_table_is_broadcast_after_department_filter(
    spark, awkward_dir, nothing_is_small, plan_of
):
    inputs = Inputs(spark, awkward_dir)
    dims = replace(
        inputs.dimensions(), products=replace(inputs.products(), max_broadcast_rows=6)
    )
    assert "BroadcastExchange" in plan_of(
        weekly_totals(inputs.sales(), dims, market_scope())
    )
    assert "BroadcastExchange" not in plan_of(
        weekly_totals(inputs.sales(), dims, SalesScope())
    )


@pytest.mark.parametrize("hot_code", ["7", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, nothing_is_small, hot_code):
    sales_df = spark.range(90_000).selectExpr(
        f"IF(id < 30000, {hot_code}, id) AS scan_num"
    )
    lookup_df = spark.range(0, 90_000, 7).selectExpr(
        "id AS scan_num", "id AS article_num"
    )
    joined_df = Products(lookup_df, lookup_df, max_broadcast_rows=0).join_rows(
        sales_df, lookup_df
    )
    assert_same_rows(joined_df, sales_df.join(lookup_df, "scan_num", "left"))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 90_000 / 4


def test_series_counts_avoid_join_fan_out_for_shared_scan_code(spark, awkward_dir):
    n = 200_000
    dims = Inputs(spark, awkward_dir).dimensions()
    articles_df = spark.range(n).selectExpr(
        "id AS article_num", "7L AS scan_cd", "'dry' AS mch_0_cd"
    )
    sales_df = spark.range(n).selectExpr(
        "'7' AS scan_cd",
        "'0001' AS site_num",
        "DATE '2021-05-05' + 7 * int(id % 3) AS trans_dt",
        "1 AS amt",
    )
    dims = replace(dims, products=replace(dims.products, articles=articles_df))
    counts = estimate_series_counts(
        sales_df, dims, SalesScope(), {"article": ["article_num"], "site": ["site_num"]}
    )
    assert collect_sorted_rows(counts) == [
        ("article", 2021, n * n, n, 3 * n),
        ("site", 2021, n * n, 1, 3),
    ]


def test_many_overlapping_anomaly_windows_leave_no_residual_rounding_error(spark):
    n_weeks = 20_000
    date_sql = "DATE '1700-01-02' + 7 * int({})".format
    weeks = spark.range(n_weeks).selectExpr(
        "1L AS series_id", f"{date_sql('id')} AS ts", "0.1D AS y"
    )
    windows = spark.range(400_000).selectExpr(
        *(
            "1L AS series_id",
            "'sales' AS metric",
            f"{date_sql('id % 10000')} AS start_date",
        ),
        f"{date_sql('id % 10000 + id DIV 10000')} AS end_date",
        "CASE id WHEN 0 THEN 1e300 WHEN 10001 THEN 3e17 ELSE 0.01D END AS adjustment_delta",
    )
    window_counts = np.convolve(np.arange(n_weeks) < 10_000, np.arange(40, 0, -1))[
        :n_weeks
    ]
    adjusted = apply_anomaly_windows(weeks, windows).orderBy("ts").toPandas()
    assert adjusted.n_windows.tolist() == window_counts.tolist()
    np.testing.assert_allclose(
        adjusted.y_adj,
        [1e300, 3e17, 3e17, *(0.1 + 0.01 * window_counts[3:])],
        rtol=1e-14,
    )
    assert (adjusted.y_adj[window_counts == 0] == 0.1).all()


def test_backtest_fits_full_history_of_long_series_and_series_with_outlier_date(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    long_series = (
        500
        + 80 * np.sin(2 * np.pi * np.arange(20_000) * 7 / 365.25)
        + rng.normal(0, 9, 20_000)
    )
    sparse_series = np.concatenate([long_series[:200], np.full(30_000, np.nan), [1.0]])
    data_dir = write_tables(
        tmp_path,
        {"weekly_series": make_weekly_series_rows({1: long_series, 2: sparse_series})},
    )
    folds = backtest(
        Inputs(spark, data_dir).histories(),
        list(MARKET_CONFIGS.values()),
        TWELVE_WEEK_PLAN,
    ).collect()
    assert [fold.status for fold in folds] == ["fitted"] * (2 * 7 * 18)
    latest_forecasts = {
        (fold.series_id, fold.config_name): fold.forecast
        for fold in folds
        if fold.is_latest
    }
    for key, series in slow.reported_series(data_dir).items():
        for name in ("SK0", "SK1", "SK5"):
            np.testing.assert_allclose(
                latest_forecasts[key, name],
                slow.fold(series, name, 17).forecast,
                rtol=1e-8,
            )


def test_star_query_scans_sales_once_with_column_pruning_and_filter_pushdown(
    spark, awkward_dir, plan_of
):
    for query in (sales.market_weekly_sales, sales.approx_series_counts):
        plan = plan_of(query(spark, awkward_dir))
        assert (
            plan.count(
                "ReadSchema: struct<scan_cd:string,site_num:string,trans_dt:date"
            )
            == 1
        )
        assert "posted_ts" not in plan and "article_desc" not in plan
    assert "EqualTo(mch_2_desc,Grocery)" in plan_of(
        sales.market_weekly_sales(spark, awkward_dir)
    )


def test_sales_scan_prunes_partitions_and_pushes_down_date_filter(
    spark, awkward_dir, tmp_path, plan_of
):
    inputs = Inputs(spark, awkward_dir)
    inputs.sales().where("dayofyear(trans_dt) = 350").write.partitionBy(
        "trans_dt"
    ).parquet(str(tmp_path / "by_day"))
    partitioned_df = spark.read.parquet(str(tmp_path / "by_day"))
    assert "dynamicpruning" in plan_of(
        weekly_totals(partitioned_df, inputs.dimensions(), SalesScope())
    )
    unpartitioned_plan = plan_of(
        weekly_totals(inputs.sales(), inputs.dimensions(), SalesScope())
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(trans_dt", unpartitioned_plan
    )


def test_article_weekly_sales_preaggregates_and_shuffles_once(
    spark, awkward_dir, plan_of
):
    plan = plan_of(sales.article_weekly_sales(spark, awkward_dir))
    sales_exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput .*week_end_dt.*", plan, re.MULTILINE
    )
    assert len(sales_exchanges) == 1 and "site_" not in sales_exchanges[0]
    assert count_plan_nodes(plan, "(ObjectHash|Sort)Aggregate") == 0


@pytest.mark.parametrize(
    ("query", "n_shuffles", "n_python_steps"),
    [
        (backtests.trend_backtest, 2, 0),
        (backtests.ridge_lag_backtest, 2, 1),
        (evaluation.report_by_step, 3, 1),
    ],
)
def test_series_queries_have_expected_shuffle_and_python_step_counts(
    spark, awkward_dir, nothing_is_small, plan_of, query, n_shuffles, n_python_steps
):
    plan = plan_of(query(spark, awkward_dir))
    shuffled_columns = re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE)
    assert (
        sum(
            bool(re.search(r" (y|value\w*|actual)#", columns))
            for columns in shuffled_columns
        )
        == n_shuffles
    )
    assert count_plan_nodes(plan, "MapInArrow") == n_python_steps


def test_preview_applies_partial_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert re.search(
        r"row_number\(\), 100, Partial",
        plan_of(series.csv_series_preview(spark, awkward_dir)),
    )
