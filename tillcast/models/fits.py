"""Fit one config to the splits of one series, and compute forecasts and diagnostics from the fits."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import TypeVar

import numpy as np

from tillcast.models.changepoints import Knots, find_knots
from tillcast.models.configs import ModelConfig
from tillcast.models.design import DesignMatrix, calendar_terms, hinge_terms
from tillcast.models.penalties import best_penalties, leave_one_out_errors
from tillcast.models.solvers import gamma, influence_matrix, least_squares

Found = TypeVar("Found")


@dataclass
class History:
    """A series on a regular weekly grid, with NaN for missing values. Splits are index ranges into it.

    `regressors` holds the weekly event bitmasks and lag means, keyed by the column names the configs define.
    `searches` caches changepoint and penalty search results for reuse by configs with the same search settings.
    """

    first_day: int
    y: np.ndarray
    regressors: Mapping[str, np.ndarray]
    searches: dict = field(default_factory=dict)

    def day(self, position: np.ndarray) -> np.ndarray:
        """Convert week indices to days since the epoch."""
        return self.first_day + 7 * position

    def usable_weeks(self, config: ModelConfig) -> np.ndarray:
        """Return the indices of the weeks that are valid training data for a config."""
        is_usable = self.y > 0 if config.algorithm == "gamma" else np.isfinite(self.y)
        if config.lag_mean:
            is_usable &= np.isfinite(self.regressors[config.lags_column])
        return np.flatnonzero(is_usable)

    def recent(self, stop: np.ndarray, config: ModelConfig) -> np.ndarray:
        """Return the last values before each split's `stop`, as needed to compute the next week's lag mean."""
        weeks = stop[:, None] + np.arange(-max(config.lags), 0)
        return np.where(weeks < 0, np.nan, self.y[weeks.clip(0)])


class SplitFits:
    """A config fitted to a history once per split, each on the index range [`start`, `stop`)."""

    def __init__(
        self, history: History, config: ModelConfig, start: np.ndarray, stop: np.ndarray
    ) -> None:
        self.history = history
        self.config = config
        self.start = start
        self.stop = stop
        self.knot_days, self.keeps_knot, self.is_converged = self._search_once(
            config.changepoints, self._search_knots
        )
        weeks = history.usable_weeks(config)
        weeks = weeks[(weeks >= start.min()) & (weeks < stop.max())]
        terms = self._terms(
            weeks,
            history.regressors[config.lags_column][weeks] if config.lag_mean else None,
        )
        self.n_named = terms.shape[1] - len(self.knot_days)
        term_mask = np.column_stack(
            [np.ones((len(stop), self.n_named), dtype=bool), self.keeps_knot]
        )
        self.design = DesignMatrix(
            terms,
            np.searchsorted(weeks, start),
            np.searchsorted(weeks, stop),
            term_mask,
        )
        self.y = history.y[weeks]

        self.penalty = self.loo_rmse = None
        if config.algorithm == "ridge":
            self.loo_rmse = self._search_once(
                (*config.terms, config.events, config.lags), self._search_penalties
            )
            self.penalty = best_penalties(self.loo_rmse)
        if config.algorithm == "gamma":
            self.coef, gamma_converged = gamma(self.design, self.y)
            self.is_converged = self.is_converged & gamma_converged
        else:
            self.coef = least_squares(self.design, self.y, self.penalty)
        if not np.isfinite(self.coef).all():
            raise np.linalg.LinAlgError("The coefficients are not finite")

    def forecasts(self, horizon: int) -> np.ndarray:
        """Forecast `horizon` weeks past each split's training window. Lag mean models forecast recursively."""
        weeks = np.arange(self.stop.min(), self.stop.max() + horizon)
        steps = np.arange(horizon)
        base_predictors = (
            self.coef
            @ self._terms(
                weeks, np.zeros(len(weeks)) if self.config.lag_mean else None
            ).T
        )
        predictors = np.take_along_axis(
            base_predictors, self.stop[:, None] - weeks[0] + steps, axis=1
        )
        if not self.config.lag_mean:
            return self._expected(predictors)
        values = self.history.recent(self.stop, self.config)
        lag_coef = self.coef[:, self.n_named - 1]
        for step in steps:
            lagged = values[:, np.sort(np.negative(self.config.lags))]
            lag_mean = np.nansum(lagged, axis=1) / np.isfinite(lagged).sum(axis=1)
            values = np.column_stack(
                [values, self._expected(predictors[:, step] + lag_coef * lag_mean)]
            )
        return values[:, max(self.config.lags) :]

    def train_rmse(self) -> np.ndarray:
        """Return each split's training RMSE."""
        return np.sqrt(
            np.square(self._train_errors).sum(axis=1) / self.design.trains.sum(axis=1)
        )

    def train_mape(self) -> np.ndarray:
        """Return each split's training MAPE, excluding weeks whose actual value is 0."""
        is_nonzero = self.y != 0
        relative_errors = np.abs(self._train_errors[:, is_nonzero] / self.y[is_nonzero])
        return 100 * relative_errors.sum(axis=1) / (self.design.trains @ is_nonzero)

    def knots(self, split: int) -> list[int]:
        """Return one split's trend changepoints as days since the epoch."""
        return self.knot_days[self.keeps_knot[split]].tolist()

    def term_names(self, split: int) -> list[str]:
        """Return one split's term names: the config's terms, followed by one hinge term per knot."""
        return [
            *self.config.terms,
            *(f"hinge_{np.datetime64(day, 'D')}" for day in self.knots(split)),
        ]

    def coefficients(self, split: int) -> np.ndarray:
        """Return one split's coefficients, in the same order as `term_names`."""
        return self.coef[split, self.design.uses[split]]

    def standard_errors(self, split: int) -> np.ndarray:
        """Return coefficient standard errors; NaN for inactive terms, collinear fits or no degrees of freedom."""
        terms, is_active, residuals = self._linearised(split)
        influence, is_collinear = influence_matrix(terms, self._penalty_of(split))
        resolution_matrix = influence @ terms
        residual_dof = (
            len(terms)
            - 2 * np.trace(resolution_matrix)
            + np.sum(resolution_matrix * resolution_matrix.T)
        )
        std_errors = np.full(len(is_active), np.nan)
        if residual_dof > 0.5 and not is_collinear:
            std_errors[is_active] = np.sqrt(
                residuals @ residuals / residual_dof * np.vecdot(influence, influence)
            )
        return std_errors[self.design.uses[split]]

    def p_values(self, split: int) -> list[float]:
        """Return two-sided p-values for one split's coefficients, using the normal approximation."""
        return [
            math.erfc(abs(z) / math.sqrt(2))
            for z in self.coefficients(split) / self.standard_errors(split)
        ]

    def error_quantiles(self, split: int, coverage: float) -> np.ndarray:
        """Return the bounds of the central `coverage` interval of one split's jackknife errors.

        A week's jackknife error is its leave-one-out residual. Unlike an in-sample residual, it is not biased
        towards zero by training on that week. Weeks that alone determine a term (leverage 1) are excluded.
        """
        terms, _, residuals = self._linearised(split)
        if self.config.algorithm == "gamma":
            residuals = self._train_errors[split, self.design.rows[split]]
        one_minus_leverage = 1 - np.vecdot(
            terms, influence_matrix(terms, self._penalty_of(split))[0].T
        )
        errors = np.sort((residuals / one_minus_leverage)[one_minus_leverage > 1e-6])
        # A new error falls beyond the k-th most extreme of n errors with probability k / (n + 1).
        k = max(int((len(errors) + 1) * (1 - coverage) / 2), 1)
        return errors[[k - 1, -k]] if errors.size else np.zeros(2)

    def _search_once(self, settings: Hashable, search_fn: Callable[[], Found]) -> Found:
        cache_key = (settings, self.start.tobytes(), self.stop.tobytes())
        if cache_key not in self.history.searches:
            self.history.searches[cache_key] = search_fn()
        return self.history.searches[cache_key]

    def _search_knots(self) -> Knots:
        history = self.history
        knot_config = self.config.changepoints
        if knot_config is None:
            return Knots.none(len(self.stop))
        weeks = np.flatnonzero(np.isfinite(history.y[: self.stop.max()]))
        train_start = history.day(self.start)
        train_end = history.day(self.stop - 1)
        return find_knots(
            history.day(weeks),
            history.y[weeks],
            history.first_day,
            train_start,
            train_end,
            knot_config,
        )

    def _search_penalties(self) -> np.ndarray:
        """Compute leave-one-out RMSE without the hinge terms, which were selected on all weeks and would leak."""
        return leave_one_out_errors(
            self.design.terms[:, : self.n_named],
            self.y,
            self.design.start,
            self.design.stop,
        )

    def _terms(self, weeks: np.ndarray, lag_mean: np.ndarray | None) -> np.ndarray:
        days = self.history.day(weeks)
        holiday_bits = self.history.regressors[self.config.events_column][weeks]
        calendar = calendar_terms(
            self.config, days, self.history.first_day, holiday_bits
        )
        return np.column_stack(
            [
                calendar,
                *([] if lag_mean is None else [lag_mean]),
                hinge_terms(days, self.knot_days),
            ]
        )

    def _expected(self, predictor: np.ndarray) -> np.ndarray:
        mean = (
            np.where(predictor <= 0, 0, 1 / predictor)
            if self.config.algorithm == "gamma"
            else predictor
        )
        return np.where(mean <= self.config.floor, self.config.floor, mean)

    def _penalty_of(self, split: int) -> float:
        return 0.0 if self.penalty is None else self.penalty[split]

    @cached_property
    def _train_errors(self) -> np.ndarray:
        return np.where(
            self.design.trains > 0,
            self.y - self._expected(self.coef @ self.design.terms.T),
            0,
        )

    def _linearised(self, split: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the design matrix, active-term mask and residuals of a fit's equivalent least-squares problem."""
        terms, is_active = self.design.of_split(split)
        y = self.y[self.design.rows[split]]
        predictor = terms @ self.coef[split, is_active]
        if self.config.algorithm == "gamma":
            return terms / predictor[:, None], is_active, y * predictor - 1
        return terms, is_active, y - predictor
