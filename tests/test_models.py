"""Test the solvers and changepoint detection on problems with known solutions."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force as slow
from tillcast.models import changepoints, solvers
from tillcast.models.changepoints import _solve_lasso, find_knots
from tillcast.models.configs import (
    LIGHT_CHANGEPOINTS,
    NORMAL_CHANGEPOINTS,
    SEASONAL,
    ChangepointConfig,
    ModelConfig,
)
from tillcast.models.design import DesignMatrix, calendar_terms
from tillcast.models.fits import SplitFits, History
from tillcast.models.penalties import best_penalties, leave_one_out_errors

DAYS = np.datetime64("2018-01-06").astype(int) + 7 * np.arange(219)
YEARS = (DAYS - DAYS[0]) / 365.25
SEASON = 40 * np.sin(2 * np.pi * YEARS)
SEEDS = st.integers(0, 2**32 - 1)


@pytest.fixture(autouse=True, scope="module")
def quiet_numpy():
    with np.errstate(all="ignore"):
        yield


def make_random_problem(
    seed: int, n_weeks: int = 30, n_terms: int = 6
) -> tuple[DesignMatrix, np.ndarray]:
    """Return a random four-split design matrix and its target values.

    The design has an all-zero column, a column excluded from one split and, for odd seeds, a duplicate column.
    The first split has roughly as many weeks as terms, or fewer, so it may be underdetermined.
    """
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [np.ones(n_weeks), rng.normal(size=(n_weeks, n_terms - 2)), np.zeros(n_weeks)]
    )
    if seed % 2:
        x[:, 2] = x[:, 1]
    start = np.array([0, 4, 0, 0])
    stop = np.array([rng.integers(2, 10), 25, n_weeks, n_weeks])
    term_mask = np.ones((4, n_terms), dtype=bool)
    term_mask[3, 3] = False
    return DesignMatrix(x, start, stop, term_mask), rng.gamma(2, 500, n_weeks)


def unpack_splits(
    design: DesignMatrix, y: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the design matrix and target values for each split, with excluded terms set to zero."""
    return [
        (design.terms[rows] * term_mask, y[rows])
        for rows, term_mask in zip(design.rows, design.uses)
    ]


def make_single_split_design(terms: np.ndarray) -> DesignMatrix:
    return DesignMatrix(terms, np.array([0]), np.array([len(terms)]))


def detect_knots(
    y: np.ndarray, config: ChangepointConfig = LIGHT_CHANGEPOINTS
) -> list[int]:
    """Return the week indices of the trend changepoints detected over the full series."""
    is_observed = ~np.isnan(y)
    knots = find_knots(
        DAYS[is_observed], y[is_observed], DAYS[0], DAYS[:1], DAYS[-1:], config
    ).days
    return [int(day - DAYS[0]) // 7 for day in knots]


@settings(deadline=None, derandomize=True)
@given(SEEDS)
def test_least_squares_returns_minimum_norm_solution(seed):
    design, y = make_random_problem(seed)
    expected = [np.linalg.lstsq(*split)[0] for split in unpack_splits(design, y)]
    np.testing.assert_allclose(
        solvers.least_squares(design, y), expected, rtol=1e-8, atol=1e-8
    )


@settings(deadline=None, derandomize=True)
@given(SEEDS)
def test_gamma_returns_minimum_norm_mle(seed):
    design, y = make_random_problem(seed)
    coef, is_converged = solvers.gamma(design, y)
    assert is_converged.all()
    expected = [slow.fit_gamma(*split) for split in unpack_splits(design, y)]
    np.testing.assert_allclose(coef, expected, rtol=1e-7, atol=1e-12)


def test_gamma_recovers_coefficients_over_nine_orders_of_magnitude():
    design = make_single_split_design(np.column_stack([np.ones(219), YEARS]))
    true_coef = np.array([1e-7, 25.0])
    coef, is_converged = solvers.gamma(design, 1 / (design.terms @ true_coef))
    assert is_converged.all()
    np.testing.assert_allclose(coef[0], true_coef, rtol=1e-8)


@settings(deadline=None, derandomize=True, max_examples=10)
@given(SEEDS)
def test_ridge_leave_one_out_errors_match_explicit_refits(seed):
    design, values = make_random_problem(seed)
    starts = np.array([0, 4, 0, 0])
    stops = np.array([18, 25, 21, 30])
    for start, stop, errors in zip(
        starts, stops, leave_one_out_errors(design.terms, values, starts, stops)
    ):
        x, y = design.terms[start:stop], values[start:stop]
        for power, error in zip(range(-5, 6), errors):
            loo_coefs = [
                slow.fit_ridge(np.delete(x, i, 0), np.delete(y, i), 10.0**power)
                for i in range(len(y))
            ]
            assert error == pytest.approx(
                slow.rmse(y, np.vecdot(x, loo_coefs)), rel=1e-8
            )


@settings(deadline=None, derandomize=True)
@given(SEEDS, st.integers(-5, 5))
def test_ridge_returns_penalised_solution(seed, power):
    design, y = make_random_problem(seed)
    expected = [
        slow.fit_ridge(*split, 10.0**power) for split in unpack_splits(design, y)
    ]
    coef = solvers.least_squares(design, y, np.full(len(expected), 10.0**power))
    np.testing.assert_allclose(coef, expected, rtol=1e-7, atol=1e-7)


def test_constant_series_is_fitted_exactly():
    design = make_single_split_design(
        calendar_terms(SEASONAL, DAYS, DAYS[0], np.zeros(219, int))
    )
    y = np.full(219, 0.1)
    intercept_only = [[0.1] + [0] * 35]
    assert solvers.least_squares(design, y).tolist() == intercept_only
    loo_rmse = leave_one_out_errors(design.terms, y, design.start, design.stop)
    penalty = best_penalties(loo_rmse)
    coef = solvers.least_squares(design, y, penalty)
    assert (coef.tolist(), penalty[0], loo_rmse.max()) == (
        intercept_only,
        pytest.approx(1e-5),
        0,
    )


@pytest.mark.parametrize("how", [LIGHT_CHANGEPOINTS, NORMAL_CHANGEPOINTS])
@pytest.mark.parametrize("bend", [40, 100, 170])
def test_detects_injected_changepoint(how, bend):
    knots = detect_knots(500 + SEASON + 3 * np.maximum(np.arange(219) - bend, 0), how)
    assert knots and all(abs(knot - bend) <= 10 for knot in knots)


@pytest.mark.parametrize("how", [LIGHT_CHANGEPOINTS, NORMAL_CHANGEPOINTS])
@pytest.mark.parametrize(
    "y", [np.zeros(219), np.full(219, 1e7 / 3), 100 + 0.1 * np.arange(219)]
)
def test_linear_series_has_no_changepoints(how, y):
    assert detect_knots(y, how) == []


@settings(deadline=None, derandomize=True, max_examples=25)
@given(SEEDS, st.sampled_from([LIGHT_CHANGEPOINTS, NORMAL_CHANGEPOINTS]))
def test_knots_are_scale_invariant_and_empty_at_max_penalty(seed, config):
    rng = np.random.default_rng(seed)
    y = np.where(
        rng.random(219) < 0.2, np.nan, 900 + SEASON + rng.normal(0, 9, 219).cumsum()
    )
    assert (
        detect_knots(y, config)
        == detect_knots(y * 1e-4, config)
        == detect_knots(y * 3e7, config)
        != []
    )
    assert detect_knots(y, replace(config, strength=1)) == []


@settings(deadline=None, derandomize=True, max_examples=25)
@given(SEEDS, st.sampled_from([LIGHT_CHANGEPOINTS, NORMAL_CHANGEPOINTS]))
def test_split_knots_depend_only_on_training_window(seed, config):
    y = 900 + SEASON + np.random.default_rng(seed).normal(0, 9, 219).cumsum()
    stops = np.array([130, 175, 219])
    batch_knots, is_selected, _ = find_knots(
        DAYS, y, DAYS[0], DAYS[[0, 0, 0]], DAYS[stops - 1], config
    )
    for stop, knot_mask in zip(stops, is_selected):
        split_knots, *_ = find_knots(
            DAYS[:stop], y[:stop], DAYS[0], DAYS[:1], DAYS[[stop - 1]], config
        )
        assert batch_knots[knot_mask].tolist() == split_knots.tolist()


@settings(deadline=None, derandomize=True)
@given(SEEDS, st.floats(0.02, 0.9))
def test_lasso_satisfies_kkt_conditions(seed, strength):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(4, 40, 25)).cumsum(axis=2)
    gram = x.mT @ x
    corr = np.vecmat(rng.normal(size=(4, 40)), x)
    penalty = strength * np.abs(corr).max(axis=1)
    selected, coef, is_converged = _solve_lasso(
        corr, lambda indices: gram[np.arange(4), indices], penalty
    )
    assert is_converged.all()
    for split in range(4):
        active = selected[split][coef[split] != 0]
        residual_corr = corr[split] - gram[split][:, selected[split]] @ coef[split]
        assert np.abs(residual_corr).max() <= penalty[split] * (1 + 1e-5)
        signs = np.sign(coef[split][coef[split] != 0])
        np.testing.assert_allclose(
            residual_corr[active], penalty[split] * signs, rtol=1e-6
        )


@pytest.mark.parametrize(
    ("steps", "converges"),
    [(changepoints.LASSO_STEPS_PER_CANDIDATE, True), (0.1, False)],
)
def test_long_knot_search_reports_convergence_status(monkeypatch, steps, converges):
    monkeypatch.setattr(changepoints, "LASSO_STEPS_PER_CANDIDATE", steps)
    y = 900 + np.random.default_rng(0).normal(0, 9, 741).cumsum()
    history = History(DAYS[0], y, {"holiday_bits": np.zeros(741, int)})
    config = ModelConfig("supple", changepoints=ChangepointConfig(strength=0.0001))
    assert (
        SplitFits(
            history, config, np.array([0, 0]), np.array([700, 741])
        ).is_converged.tolist()
        == [converges] * 2
    )


def test_time_varying_seasonality_reduces_changepoint_baseline_residuals():
    def compute_rss(config):
        baseline = changepoints._Baseline(
            DAYS, DAYS[0], np.array([0]), np.array([219]), config
        )
        return varying_season @ baseline.unexplained(varying_season[None])[0]

    varying_season = SEASON * np.array([3, 0, 3, 0, 3])[(DAYS - DAYS[0]) // 365]
    assert NORMAL_CHANGEPOINTS.season_change_days == 365
    assert compute_rss(NORMAL_CHANGEPOINTS) < 0.75 * compute_rss(
        replace(NORMAL_CHANGEPOINTS, season_change_days=None)
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: ModelConfig("two words"),
        lambda: ModelConfig("a", algorithm="forest"),
        lambda: ModelConfig("a", yearly_order=27),
        lambda: ModelConfig("a", monthly_order=-1),
        lambda: ModelConfig("a", "gamma", lag_mean=True),
        lambda: ModelConfig("a", min_weeks=0),
        lambda: ChangepointConfig(strength=0),
        lambda: ChangepointConfig(0.5, spacing_days=0),
        lambda: ChangepointConfig(0.5, season_change_days=0),
    ],
)
def test_invalid_configs_are_rejected(make):
    with pytest.raises(ValueError, match="Invalid config"):
        make()
