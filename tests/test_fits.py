"""Test coefficients, penalties and changepoints against the brute-force reference models."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from tests import brute_force as slow
from tests.support import assert_same_rows
from tillcast.jobs.series_tables import gamma_fit
from tillcast.plans import backtests, fits


def test_coefficient_summary(spark, data_dir):
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        name = slow.select_best_config(series, "rmse")
        fit = (
            slow.folds(series, name)[12].fit
            if name and len(series.stops()) > 12
            else None
        )
        if fit:
            x, y = fit.design[fit.weeks], series.y_adj[fit.weeks]
            active = x.any(axis=0)
            std_err = np.full(len(fit.coef), np.nan)
            if len(y) > active.sum() == np.linalg.matrix_rank(x):
                variance = np.sum((y - x @ fit.coef) ** 2) / (len(y) - active.sum())
                std_err[active] = np.sqrt(
                    variance * np.sum(np.linalg.pinv(x[:, active]) ** 2, axis=1)
                )
            coef_stats = zip(
                slow.TERMS, fit.coef, std_err, slow.share(fit.coef, std_err)
            )
            expected += [
                (key, term, name, len(y), *values) for term, *values in coef_stats
            ]
    assert_same_rows(fits.coefficient_summary(spark, data_dir), expected, rtol=1e-8)


def test_ridge_penalty_search_and_fit(spark, data_dir):
    expected_search, expected_coefs = [], []
    for key, series in slow.reported_series(data_dir).items():
        weeks = np.flatnonzero(~np.isnan(series.y_adj))
        if len(weeks) >= 104:
            x, y = series.design(56)[weeks], series.y_adj[weeks]
            errors = {
                power: slow.ridge_loo_rmse(x, y, 10.0**power) for power in range(-5, 6)
            }
            best_power = min(
                power
                for power, error in errors.items()
                if error <= min(errors.values()) * (1 + 1e-9)
            )
            expected_search += [
                (key, power, error, power == best_power)
                for power, error in errors.items()
            ]
            coef = slow.fit_ridge(x, y, 10.0**best_power)
            expected_coefs += [
                (key, term, best_power, len(y), value)
                for term, value in zip(slow.TERMS, coef)
            ]
    assert_same_rows(
        fits.ridge_penalty_search(spark, data_dir), expected_search, rtol=1e-8
    )
    assert_same_rows(fits.ridge_fit(spark, data_dir), expected_coefs)


def test_gamma_fit(spark, data_dir):
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        if fit := slow.fit(series, "SK5"):
            scale, n_excluded = np.nanmax(series.y_adj), np.sum(series.y_adj <= 0)
            fit_stats = (scale, len(fit.weeks), n_excluded)
            expected += [
                (key, term, coef * scale, *fit_stats)
                for term, coef in zip(slow.TERMS, fit.coef)
            ]
    assert_same_rows(gamma_fit(spark, data_dir), expected, atol=1e-9)


def test_pooled_gamma_fit(spark, data_dir):
    coefficients, n_weeks = slow.fit_pooled_gamma(
        slow.reported_series(data_dir).values()
    )
    terms = [term for term in slow.TERMS if term != "growth"]
    expected = [(term, coef, n_weeks) for term, coef in zip(terms, coefficients)]
    assert_same_rows(fits.pooled_gamma_fit(spark, data_dir), expected, atol=1e-9)


def test_selected_changepoints_are_sparse_with_high_gain(spark, data_dir):
    all_series = {
        key: series
        for key, series in slow.reported_series(data_dir).items()
        if len(slow.drop_nan(series.y_adj)) >= 104
    }
    rows = fits.changepoints_selected(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, setting) for key in all_series for setting in ("light", "normal")
    ]
    gains = []
    for key, setting, n_candidates, knots in rows:
        series = all_series[key]
        offsets = range(14, 7 * (len(series.y) - 1) - 179, 14)
        assert n_candidates == len(offsets)
        assert knots == sorted(set(knots)) and len(knots) <= n_candidates / 4
        assert all((knot - series.first).days in offsets for knot in knots)
        if np.ptp(slow.drop_nan(series.y_adj)) == 0:
            assert knots == []
        elif setting == "light":
            gains.append(slow.knot_gain_ratio(series, len(series.y), knots))
    assert np.median(gains) >= 0.6


def test_ridge_model_summary(spark, data_dir):
    forecasts = backtests.ridge_backtest(spark, data_dir).toPandas()
    fold_keys = [forecasts.series_id, forecasts.config_name, forecasts.split_num]
    squared_errors = ((forecasts.actual - forecasts.forecast) ** 2).groupby(fold_keys)
    mean_rmse = np.sqrt(squared_errors.mean()).groupby(level=[0, 1]).mean()
    summary = fits.ridge_model_summary(spark, data_dir).toPandas()
    fitted_ids = forecasts.query("split_num == 12").dropna(subset="forecast").series_id
    assert set(summary.series_id) == set(fitted_ids) & set(
        mean_rmse.dropna().index.get_level_values(0)
    )

    for (key, name, penalty), terms in summary.groupby(
        ["series_id", "config_name", "penalty"]
    ):
        assert mean_rmse[key, name] == pytest.approx(mean_rmse[key].min())
        series, hinges = slow.reported_series(data_dir)[key], sorted(
            set(terms.term) - set(slow.TERMS)
        )
        knots = [date.fromisoformat(term.removeprefix("hinge_")) for term in hinges]
        fit = slow.fold(series, name, 12, knots=knots, penalty=penalty).fit
        x = fit.design[fit.weeks]
        y = series.y_adj[fit.weeks]
        ridge_operator = np.linalg.solve(
            x.T @ x + penalty * np.diag(np.arange(x.shape[1]) > 0), x.T
        )
        variance = np.sum((y - x @ fit.coef) ** 2) / np.sum(
            (np.eye(len(y)) - x @ ridge_operator) ** 2
        )
        std_err = np.where(
            x.any(axis=0), np.sqrt(variance * np.sum(ridge_operator**2, axis=1)), np.nan
        )
        p_value = [
            math.erfc(abs(z) / math.sqrt(2)) for z in slow.share(fit.coef, std_err)
        ]

        terms = terms.set_index("term").loc[slow.TERMS + hinges]
        coef_stats = terms[["coef", "std_err", "p_value"]].T
        np.testing.assert_allclose(
            coef_stats, [fit.coef, std_err, p_value], rtol=1e-5, atol=1e-6
        )
        assert terms.is_significant.equals(terms.coef_lower * terms.coef_upper > 0)


def test_anomaly_excess_sales(spark, data_dir):
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        if fit := slow.fit(series, "SK1"):
            for pos in np.flatnonzero(~np.isnan(series.y) & np.isnan(series.y_adj)):
                y, baseline = series.y[pos], fit.values[pos]
                expected.append(
                    (
                        key,
                        series.ts(pos),
                        y,
                        baseline,
                        y - baseline,
                        slow.share(y - baseline, baseline),
                    )
                )
    assert_same_rows(fits.anomaly_excess_sales(spark, data_dir), expected)
