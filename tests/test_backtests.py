"""Test rolling forecasts against brute-force reference models and check the accuracy of the fitted models."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force as slow
from tests.support import assert_same_rows
from tillcast.plans import backtests

# Only check accuracy across series when there are enough of them for a meaningful median.
MIN_SERIES_FOR_MEDIAN = 30


def get_learned_params_by_split(result: pa.Table) -> dict[tuple, dict]:
    names = [name for name in ("knots", "penalty") if name in result.column_names]
    return {
        (row["series_id"], row["split_num"]): {name: row[name] for name in names}
        for row in result.to_pylist()
    }


def check_with_learned_params(
    result, all_series, config_name, horizon=12, tail_days=180, lagged=False
):
    """Check the result against brute force using its learned knots and penalties; return mean MAPE per series."""
    params_by_split = get_learned_params_by_split(result)
    expected = []
    mapes = defaultdict(list)
    for key, series in all_series.items():
        for split_num, train_end in enumerate(series.stops(horizon)):
            params = params_by_split[key, split_num]
            fold = slow.fold(
                series, config_name, split_num, horizon, lagged=lagged, **params
            )
            knots = params["knots"]
            assert knots == sorted(set(knots))
            assert all(
                (knot - series.first).days
                in range(14, 7 * (train_end - 1) - tail_days + 1, 14)
                for knot in knots
            )
            assert fold.fit or not (knots or params.get("penalty"))
            expected += [
                (key, *row, *params.values())
                for row in slow.build_forecast_rows(series, fold)
            ]
            mapes[key].append(fold.mape)
    assert_same_rows(result, expected, rtol=1e-7)
    return {key: slow.mean(values) for key, values in mapes.items()}


def assert_comparable_accuracy(mapes: dict, baseline: dict) -> None:
    ratios = slow.drop_nan([slow.share(mapes[key], baseline[key]) for key in mapes])
    assert len(ratios) < MIN_SERIES_FOR_MEDIAN or np.median(ratios) <= 1.15


@pytest.mark.parametrize(
    ("query", "name", "horizon", "lagged"),
    [
        (backtests.trend_backtest, "SK0", 12, False),
        (backtests.seasonal_backtest, "SK1", 12, False),
        (backtests.gamma_backtest, "SK5", 12, False),
        (backtests.lag_recursive_backtest, "SK1", 8, True),
    ],
)
def test_forecasts_match_brute_force(spark, data_dir, query, name, horizon, lagged):
    expected = [
        (key, *row)
        for key, series in slow.reported_series(data_dir).items()
        for fold in slow.folds(series, name, horizon, lagged)
        for row in slow.build_forecast_rows(series, fold)
    ]
    assert_same_rows(query(spark, data_dir), expected, rtol=1e-8)


@pytest.mark.parametrize(
    ("query", "name", "baseline"),
    [
        (backtests.changepoint_backtest, "SK2", "SK1"),
        (backtests.gamma_changepoint_backtest, "SK6", "SK5"),
    ],
)
def test_changepoint_models(spark, data_dir, query, name, baseline):
    all_series = slow.reported_series(data_dir)
    result = query(spark, data_dir).toArrow()
    mapes = check_with_learned_params(result, all_series, name)
    assert_comparable_accuracy(
        mapes,
        {key: slow.mean_error(series, baseline) for key, series in all_series.items()},
    )

    params_by_split = get_learned_params_by_split(result)
    gain_ratios = [
        slow.knot_gain_ratio(
            series, last_fold.stop, params_by_split[key, last_fold.split_num]["knots"]
        )
        for key, series in all_series.items()
        for last_fold in slow.folds(series, baseline)[-1:]
        if last_fold.fit and np.ptp(series.y_adj[last_fold.fit.weeks]) > 0
    ]
    assert np.median(gain_ratios) >= 0.6


def test_ridge_models(spark, data_dir):
    all_series = slow.reported_series(data_dir)
    result = backtests.ridge_backtest(spark, data_dir).toArrow()
    for config_name in ("SK3", "SK4"):
        rows = result.filter(
            pa.compute.field("config_name") == config_name
        ).drop_columns("config_name")
        mapes = check_with_learned_params(rows, all_series, config_name)
        assert_comparable_accuracy(
            mapes,
            {key: slow.mean_error(series, "SK1") for key, series in all_series.items()},
        )


def test_ridge_model_with_lags_on_scaled_series(spark, data_dir):
    all_series = slow.reported_series(data_dir)
    scaled = {
        key: replace(
            series,
            y_adj=slow.share(series.y_adj, max(slow.drop_nan(series.y), default=0)),
        )
        for key, series in all_series.items()
    }
    result = backtests.ridge_lag_backtest(spark, data_dir).toArrow()
    mapes = check_with_learned_params(
        result, scaled, "SK4", horizon=8, tail_days=90, lagged=True
    )
    baseline = {
        key: slow.mean([fold.mape for fold in slow.folds(series, "SK1", 8, True)])
        for key, series in all_series.items()
    }
    assert_comparable_accuracy(mapes, baseline)


def test_prediction_intervals_cover_forecast_and_most_actuals(spark, data_dir):
    result = backtests.prediction_intervals(spark, data_dir).toArrow()
    without_bounds = result.drop_columns(["forecast_lower", "forecast_upper"])
    assert_same_rows(without_bounds, backtests.seasonal_backtest(spark, data_dir))
    rows = result.to_pandas()
    assert rows.forecast_lower.isna().equals(rows.forecast.isna())
    assert rows.forecast_upper.isna().equals(rows.forecast.isna())
    rows = rows.dropna(subset="forecast")
    assert (
        (rows.forecast_lower >= 0)
        & rows.forecast.between(rows.forecast_lower, rows.forecast_upper)
    ).all()

    with_actuals = rows.dropna(subset="actual")
    assert (
        with_actuals.actual.between(
            with_actuals.forecast_lower, with_actuals.forecast_upper
        ).mean()
        >= 0.8
    )
    train_rmse = {
        (key, fold.split_num): slow.rmse(
            series.y_adj[: fold.stop], fold.fit.values[: fold.stop]
        )
        for key, series in slow.reported_series(data_dir).items()
        for fold in slow.folds(series, "SK1")
        if fold.fit
    }
    rmse_per_row = np.array(
        [train_rmse[split] for split in zip(rows.series_id, rows.split_num)]
    )
    assert (
        3
        <= np.nanmedian(
            slow.share(
                (rows.forecast_upper - rows.forecast_lower).to_numpy(), rmse_per_row
            )
        )
        <= 7
    )
