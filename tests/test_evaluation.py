"""Test metrics, model selection, reports and studies against the brute-force reference models."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests import brute_force as slow
from tests.support import assert_same_rows
from tillcast.plans import evaluation, studies

CONFIG_NAMES = ("SK0", "SK1")


def compute_fold_metrics(series: slow.Series, fold: slow.Fold) -> list[float]:
    y_train = series.y_adj[: fold.stop]
    fitted = fold.fit.values[: fold.stop] if fold.fit else np.nan
    return [
        fold.mape,
        fold.rmse,
        slow.mape(y_train, fitted),
        slow.rmse(y_train, fitted),
    ]


def get_backtested_series(data_dir: str) -> dict[int, slow.Series]:
    return {
        key: series
        for key, series in slow.reported_series(data_dir).items()
        if series.stops()
    }


def get_best_config_folds(data_dir: str) -> list[tuple]:
    return [
        (key, series, name, fold)
        for key, series in get_backtested_series(data_dir).items()
        if (name := slow.select_best_config(series))
        for fold in slow.folds(series, name)
    ]


def test_fold_metrics(spark, data_dir):
    expected = []
    for key, series in get_backtested_series(data_dir).items():
        for name in CONFIG_NAMES:
            for fold in slow.folds(series, name):
                scored = fold.actual[~np.isnan(fold.actual - fold.forecast)]
                expected.append(
                    (
                        key,
                        name,
                        fold.split_num,
                        len(scored),
                        sum(scored == 0),
                        *compute_fold_metrics(series, fold),
                    )
                )
    assert_same_rows(evaluation.fold_metrics(spark, data_dir), expected)


def test_cv_errors(spark, data_dir):
    expected = []
    for key, series in get_backtested_series(data_dir).items():
        for name in CONFIG_NAMES:
            metrics = np.array(
                [
                    compute_fold_metrics(series, fold)
                    for fold in slow.folds(series, name)
                ]
            ).T
            expected.append(
                (
                    key,
                    name,
                    len(metrics[0]),
                    len(slow.drop_nan(metrics[0])),
                    *map(slow.mean, metrics),
                )
            )
    assert_same_rows(evaluation.cv_errors(spark, data_dir), expected)


def test_best_config_by_series(spark, data_dir):
    expected = []
    for key, series in get_backtested_series(data_dir).items():
        best_by_mape = slow.select_best_config(series)
        best_by_rmse = slow.select_best_config(series, "rmse")
        config_metrics = [
            (best_by_mape, "mape"),
            (best_by_rmse, "rmse"),
            (best_by_rmse, "mape"),
        ]
        min_mape, *other_errors = [
            name and slow.mean_error(series, name, metric)
            for name, metric in config_metrics
        ]
        expected.append((key, best_by_mape, min_mape, best_by_rmse, *other_errors))
    assert_same_rows(evaluation.best_config_by_series(spark, data_dir), expected)


def test_best_rolling_forecasts(spark, data_dir):
    expected = [
        (
            key,
            *dates,
            actual,
            forecast,
            name,
            actual - forecast,
            slow.share(actual - forecast, actual),
        )
        for key, series, name, fold in get_best_config_folds(data_dir)
        for *dates, actual, forecast in slow.build_forecast_rows(series, fold)
    ]
    assert_same_rows(evaluation.best_rolling_forecasts(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "n_buckets"),
    [
        (evaluation.report_by_step, 12),
        (evaluation.report_by_period, 3),
        (evaluation.report_by_horizon, 1),
    ],
)
def test_reports(spark, data_dir, query, n_buckets):
    expected = []
    for key, series, name, fold in get_best_config_folds(data_dir):
        actual, forecast = (
            np.array([slow.total(bucket) for bucket in np.split(values, n_buckets)])
            for values in (fold.actual, fold.forecast)
        )
        totals = (
            (len(slow.drop_nan(fold.actual)), *actual, *forecast)
            if n_buckets == 1
            else ()
        )
        errors = (*(actual - forecast), *slow.share(actual - forecast, actual))
        expected.append(
            (key, fold.split_num, name, series.ts(fold.stop - 1), *totals, *errors)
        )
    assert_same_rows(query(spark, data_dir), expected, atol=1e-6)


def test_accuracy_alert(spark, data_dir):
    expected = []
    for key, series in get_backtested_series(data_dir).items():
        if name := slow.select_best_config(series):
            *prior_mapes, latest = [fold.mape for fold in slow.folds(series, name)]
            baseline = slow.mean(prior_mapes)
            expected.append(
                (
                    key,
                    name,
                    latest,
                    baseline,
                    slow.share(latest, baseline),
                    bool(latest > 1.5 * baseline),
                )
            )
    assert any(row[-1] for row in expected)
    assert_same_rows(evaluation.accuracy_alert(spark, data_dir), expected)


def test_config_leaderboard(spark, data_dir):
    names = (*CONFIG_NAMES, "SK5")
    eligible_series = [
        series
        for series in get_backtested_series(data_dir).values()
        if not any(math.isnan(slow.mean_error(series, name)) for name in names)
    ]
    expected = []
    for name in names:
        errors = [slow.mean_error(series, name) for series in eligible_series]
        n_wins = sum(
            slow.select_best_config(series, names=names) == name
            for series in eligible_series
        )
        expected.append(
            (name, len(eligible_series), n_wins, np.mean(errors), np.median(errors))
        )
    assert_same_rows(studies.config_leaderboard(spark, data_dir), expected)


def test_refresh_frequency_comparison(spark, data_dir):
    folds = [fold for *_, fold in get_best_config_folds(data_dir)]
    expected = []
    for weeks in range(1, 13):
        actual = np.concatenate([fold.actual[:weeks] for fold in folds])
        error = actual - np.concatenate([fold.forecast[:weeks] for fold in folds])
        actual = actual[~np.isnan(error)]
        error = slow.drop_nan(error)
        wape_and_bias = (
            100 * np.array([np.abs(error).sum(), error.sum()]) / np.abs(actual).sum()
        )
        expected.append(
            (weeks, len(error), slow.mape(actual, actual - error), *wape_and_bias)
        )
    assert_same_rows(studies.refresh_frequency_comparison(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "variation"),
    [
        (
            studies.sliding_window_comparison,
            lambda series, fold: {"start": fold.stop - 128},
        ),
        (studies.anomaly_masking_effect, lambda series, fold: {"y": series.y}),
    ],
)
def test_seasonal_model_variants(spark, data_dir, query, variation):
    expected = []
    for key, series in get_backtested_series(data_dir).items():
        mape_pairs = np.array(
            [
                (
                    fold.mape,
                    slow.fold(
                        series, "SK1", fold.split_num, **variation(series, fold)
                    ).mape,
                )
                for fold in slow.folds(series, "SK1")
            ]
        )
        valid_pairs = mape_pairs[~np.isnan(mape_pairs).any(axis=1)]
        expected.append((key, len(valid_pairs), *map(slow.mean, valid_pairs.T)))
    assert_same_rows(query(spark, data_dir), expected)


def test_approx_error_quantiles_have_rank_error_within_half_percent(spark, data_dir):
    rows = studies.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (name, step) for name in CONFIG_NAMES for step in range(1, 13)
    ]
    for name, step, n_values, *estimates in rows:
        folds = [
            fold
            for series in get_backtested_series(data_dir).values()
            for fold in slow.folds(series, name)
        ]
        errors = [
            slow.mape(fold.actual[[step - 1]], fold.forecast[[step - 1]])
            for fold in folds
        ]
        values = np.sort(slow.drop_nan(errors))
        assert n_values == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * n_values), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n_values) + 1, n_values)
            assert (
                values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6
            )
