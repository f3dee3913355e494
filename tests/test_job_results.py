"""Test forecasting job results against the brute-force reference models."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest

from tests import brute_force as slow
from tests.support import assert_same_rows, run_sql
from tillcast.jobs import benchmarks, cycle, selection, tables_sql, training
from tillcast.plans import sales_sql
from tillcast.sources.folders import OutputFolder

FIXED_MODELS = ("SK0", "SK1", "SK5")


@pytest.mark.parametrize(
    ("job", "weekly_sql", "n_configs", "fixed", "horizon", "metric", "allowance"),
    [
        (
            benchmarks.market_model_selection_job,
            sales_sql.MARKET_WEEKLY_SALES,
            7,
            FIXED_MODELS,
            12,
            "mape",
            2,
        ),
        (
            benchmarks.discount_benchmark_job,
            sales_sql.DISCOUNT_WEEKLY_SALES,
            5,
            ["SK1"],
            8,
            "rmse",
            1.5,
        ),
    ],
    ids=["market", "discount"],
)
def test_model_selection_on_single_series(
    spark, data_dir, job, weekly_sql, n_configs, fixed, horizon, metric, allowance
):
    weekly_rows = run_sql(data_dir, weekly_sql).to_pylist()
    series = slow.build_sales_series(
        weekly_rows, slow.read_events(data_dir), scaled=metric == "rmse"
    )
    result = job(spark, data_dir).toArrow()
    expected = [
        (name, split_num, step, ts, actual, forecast)
        for name in fixed
        for fold in slow.folds(series, name, horizon)
        for split_num, step, _, ts, actual, forecast in slow.build_forecast_rows(
            series, fold
        )
    ]
    assert result.num_rows == n_configs * 18 * horizon
    assert_same_rows(
        result.filter(pc.field("config_name").isin(fixed)).select(range(6)),
        expected,
        rtol=1e-8,
    )

    rows = result.to_pandas()
    metric_fn = getattr(slow, metric)
    mean_errors = {
        name: slow.mean(
            [
                metric_fn(split.actual, split.forecast)
                for _, split in splits.groupby("split_num")
            ]
        )
        for name, splits in rows.groupby("config_name")
    }
    np.testing.assert_allclose(
        rows[f"mean_{metric}"], rows.config_name.map(mean_errors)
    )
    assert rows.is_best.equals(
        rows.config_name == min(mean_errors, key=mean_errors.get)
    )
    assert (rows.forecast >= 0).all()
    assert all(
        error <= allowance * mean_errors["SK1"]
        for name, error in mean_errors.items()
        if name not in fixed
    )


def test_annual_model_selection(spark, data_dir):
    all_series = {
        key: series
        for key, series in slow.reported_series(data_dir).items()
        if series.stops()
    }
    result = selection.annual_model_selection_job(spark, data_dir).toArrow()
    expected = []
    for key, series in all_series.items():
        for name in FIXED_MODELS:
            n_scored = len(
                slow.drop_nan([fold.mape for fold in slow.folds(series, name)])
            )
            expected.append(
                (
                    key,
                    name,
                    n_scored,
                    slow.mean_error(series, name),
                    slow.mean_error(series, name, "rmse"),
                )
            )
    assert result.num_rows == 7 * len(all_series)
    fixed_results = result.filter(pc.field("config_name").isin(FIXED_MODELS))
    assert_same_rows(fixed_results.drop_columns("is_best"), expected, rtol=1e-8)
    rows = result.to_pandas()
    best_rows = (
        rows.dropna(subset="mean_mape")
        .sort_values(["mean_mape", "config_name"])
        .groupby("series_id")
        .head(1)
    )
    assert sorted(rows.index[rows.is_best]) == sorted(best_rows.index)


def test_training_and_components(spark, data_dir, tmp_path):
    coefficients, components = [], []
    for key, series in slow.reported_series(data_dir).items():
        if name := slow.select_best_config(series):
            fit, n = slow.fit(series, name), len(series.y)
            train_span = (len(fit.weeks), series.first, series.ts(n - 1))
            coefficients += [
                (key, term, name, coef, *train_span)
                for term, coef in zip(slow.TERMS, fit.coef)
            ]
            for pos, effects in enumerate(fit.design[: n + 12] * fit.coef):
                component_values = (
                    effects[:2].sum(),
                    effects[6:].sum(),
                    effects[2:6].sum(),
                )
                components.append(
                    (key, series.ts(pos), pos >= n, *component_values, fit.values[pos])
                )
    assert_same_rows(
        training.model_training_job(spark, data_dir, tmp_path), coefficients
    )
    assert_same_rows(
        training.forecast_components(spark, data_dir, tmp_path), components
    )
    assert OutputFolder(spark, tmp_path).table("models").version == 1


def test_publishing_upserts_forecasts_idempotently(spark, data_dir, tmp_path):
    snapshots = [
        slow.reported_series(data_dir, "2022-02-16"),
        slow.reported_series(data_dir),
    ]
    best_configs = {
        key: name
        for key, series in snapshots[0].items()
        if (name := slow.select_best_config(series))
    }
    published = {}
    for run_num, all_series in enumerate(snapshots, start=1):
        for key, name in best_configs.items():
            series = all_series[key]
            fit = slow.fit(series, name, min_weeks=1)
            last_pos = len(series.y) - 1
            for step in range(1, 13):
                published[key, series.ts(last_pos + step)] = (
                    run_num,
                    name,
                    series.ts(last_pos),
                    step,
                    fit.values[last_pos + step],
                )
    expected = [(*key, *values) for key, values in published.items()]
    assert_same_rows(training.forecast_publish_job(spark, data_dir, tmp_path), expected)
    assert_same_rows(
        training.forecast_publish_job(spark, data_dir, tmp_path, cutoffs=[None]),
        expected,
    )


def test_reselection(spark, data_dir, tmp_path):
    old_series = slow.reported_series(data_dir, "2021-09-15")
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        old = key in old_series and slow.select_best_config(old_series[key])
        new = slow.select_best_config(series)
        if old:
            old_mape = slow.mean_error(old_series[key], old)
            latest_mape = slow.folds(series, old)[-1].mape
            has_degraded = latest_mape > 1.5 * old_mape
            outcome = (
                ("reselected", new, slow.mean_error(series, new))
                if has_degraded
                else ("kept", old, old_mape)
            )
            expected.append((key, *outcome, old, old_mape, latest_mape))
        elif new:
            expected.append(
                (key, "added", new, slow.mean_error(series, new), None, None, None)
            )
    assert {row[1] for row in expected} >= {"kept", "reselected"}
    for _ in range(2):
        assert_same_rows(selection.reselection_job(spark, data_dir, tmp_path), expected)


def test_forecast_cycle(spark, data_dir, tmp_path):
    rows_by_series = defaultdict(list)
    for row in run_sql(data_dir, tables_sql.WEEKLY_SALES_BY_SERIES).to_pylist():
        rows_by_series[row["cust_grp"], row["mch_2_desc"]].append(row)
    result = cycle.forecast_cycle_job(spark, data_dir, tmp_path)
    selected_configs = {
        row[:2]: (row.config_name, row.mean_mape) for row in result.collect()
    }
    models = {
        row[:2]: row
        for row in OutputFolder(spark, tmp_path).table("models").read().collect()
    }
    expected = []
    for key, rows in rows_by_series.items():
        series = slow.build_sales_series(rows, slow.read_events(data_dir))
        fixed_errors = slow.drop_nan(
            [slow.mean_error(series, name) for name in FIXED_MODELS]
        )
        if fixed_errors.size:
            name, mean_mape = selected_configs[key]
            assert mean_mape <= fixed_errors.min() * (1 + 1e-9)
            fit, last_pos = (
                slow.fit(
                    series, name, knots=models[key].knots, penalty=models[key].penalty
                ),
                len(series.y) - 1,
            )
            expected += [
                (
                    *key,
                    n,
                    series.ts(last_pos + n),
                    name,
                    mean_mape,
                    fit.values[last_pos + n],
                )
                for n in range(1, 13)
            ]
    assert_same_rows(result, expected, rtol=1e-7)
