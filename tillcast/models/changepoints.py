"""Trend changepoint detection: a lasso over hinge features, with an unpenalized linear trend and yearly seasonality.

Hinges are scaled to equal norm after detrending, so that changepoints in the middle of a series are not favoured
over those near its end. The full hinge matrix is never built, so the cost is linear in the series length.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillcast.models.configs import DAYS_PER_YEAR, ChangepointConfig
from tillcast.models.design import DesignMatrix, season_terms

# Each year's deviation from the shared seasonality is shrunk as if this many weeks with no deviation were observed.
# Without regularization, it would absorb every trend change within that year.
SEASON_CHANGE_PENALTY = 104

# A changepoint that explains less than this fraction of a series' variation is numerical noise.
EPSILON = 1e-6

# Iteration limit per candidate. A lasso that exhausts it stops and is reported as not converged.
LASSO_STEPS_PER_CANDIDATE = 10


class Knots(NamedTuple):
    """The sorted changepoint `days` selected by any split, with a selection mask and convergence flag per split."""

    days: np.ndarray
    is_kept: np.ndarray
    is_converged: np.ndarray

    @classmethod
    def none(cls, n_splits: int) -> Knots:
        """Return a result with no changepoints for any split."""
        return cls(
            np.zeros(0, dtype=np.int64),
            np.zeros((n_splits, 0), dtype=bool),
            np.ones(n_splits, dtype=bool),
        )


def find_knots(
    days: np.ndarray,
    y: np.ndarray,
    first_day: int,
    train_start: np.ndarray,
    train_end: np.ndarray,
    config: ChangepointConfig,
) -> Knots:
    """Detect the changepoints for each split of a series.

    `days` and `y` hold the series' observed weeks. Each split trains on those from its `train_start` through its
    `train_end`, and selects at most a quarter of its candidates.
    """
    candidates = np.arange(
        first_day + config.spacing_days,
        train_end.max() - config.tail_days + 1,
        config.spacing_days,
    )
    is_allowed = candidates <= train_end[:, None] - config.tail_days
    if not candidates.size:
        return Knots.none(len(train_end))
    start = np.searchsorted(days, train_start)
    stop = np.searchsorted(days, train_end, side="right")
    baseline = _Baseline(days, first_day, start, stop, config)
    hinges = _Hinges(days, candidates, baseline.trains, is_allowed)

    variation = (y - y[start, None]) * baseline.trains
    norm = np.linalg.norm(variation, axis=1, keepdims=True)
    correlations = hinges.times(
        baseline.unexplained(variation / np.where(norm > 0, norm, 1))
    )
    penalty = np.maximum(config.strength * np.abs(correlations).max(axis=1), EPSILON)
    selected, coef, is_converged = _solve_lasso(
        correlations,
        lambda indices: hinges.times(baseline.unexplained(hinges.values(indices))),
        penalty,
    )

    rank = np.argsort(np.argsort(-np.abs(coef), axis=1), axis=1)
    is_kept = (coef != 0) & (rank < is_allowed.sum(axis=1, keepdims=True) // 4)
    knot_indices = np.unique(selected[is_kept])
    is_kept_by_split = (
        np.where(is_kept, selected, -1)[:, :, None] == knot_indices
    ).any(axis=1)
    return Knots(candidates[knot_indices], is_kept_by_split, is_converged)


class _Hinges:
    """Hinge features for all candidates, scaled per split. Disallowed or degenerate hinges are 0."""

    def __init__(
        self,
        days: np.ndarray,
        candidates: np.ndarray,
        train_mask: np.ndarray,
        is_allowed: np.ndarray,
    ) -> None:
        self.time = (days - days[0]) / DAYS_PER_YEAR
        self.bends = (candidates - days[0]) / DAYS_PER_YEAR
        self.n_after = len(days) - np.searchsorted(days, candidates, side="right")
        n_weeks = train_mask.sum(axis=1, keepdims=True)
        trend = (self.time - train_mask @ self.time[:, None] / n_weeks) * train_mask
        sums = self._times_unscaled(train_mask)
        sum_sq = self._times_unscaled(train_mask * self.time) - self.bends * sums
        residual_sum_sq = (
            sum_sq
            - sums**2 / n_weeks
            - self._times_unscaled(trend) ** 2 / np.vecdot(trend, trend)[:, None]
        )
        self.scale = np.where(
            is_allowed & (residual_sum_sq > 1e-10 * sum_sq), residual_sum_sq**-0.5, 0
        )

    def values(self, indices: np.ndarray) -> np.ndarray:
        """Evaluate one candidate's hinge per split, returning shape (splits, weeks)."""
        return (
            np.maximum(self.time - self.bends[indices, None], 0)
            * self.scale[np.arange(len(indices)), indices, None]
        )

    def times(self, values: np.ndarray) -> np.ndarray:
        """Compute each hinge's dot product with each split's weekly values, returning shape (splits, candidates)."""
        return self._times_unscaled(values) * self.scale

    def _times_unscaled(self, values: np.ndarray) -> np.ndarray:
        """Compute all unscaled dot products from reverse cumulative sums, since a hinge is 0 before its knot."""
        sums, weighted_sums = (
            np.cumsum(term[:, ::-1], axis=1)[:, self.n_after - 1]
            for term in (values, values * self.time)
        )
        return (weighted_sums - self.bends * sums) * (self.n_after > 0)


class _Baseline:
    """The unpenalized linear trend and yearly seasonality that each split fits alongside its hinges.

    A regularized per-year change in seasonality is equivalent to noise correlated within the year. The whitening
    matrix is triangular, so no week depends on a later one and all splits can share it.
    """

    def __init__(
        self,
        days: np.ndarray,
        first_day: int,
        start: np.ndarray,
        stop: np.ndarray,
        config: ChangepointConfig,
    ):
        seasonality = season_terms(days, config.yearly_order)
        self.whitening = []
        if config.season_change_days:
            edges = np.flatnonzero(
                np.diff(
                    (days - first_day) // config.season_change_days,
                    prepend=-1,
                    append=-1,
                )
            )
            for year in map(slice, edges[:-1], edges[1:]):
                cov = (
                    seasonality[year]
                    @ seasonality[year].T
                    * (2 / SEASON_CHANGE_PENALTY)
                )
                self.whitening.append(
                    (
                        year,
                        np.tril(
                            np.linalg.inv(np.linalg.cholesky(np.eye(len(cov)) + cov))
                        ),
                    )
                )
        terms = np.vstack(
            [np.ones(len(days)), (days - days[0]) / DAYS_PER_YEAR, seasonality.T]
        )
        design = DesignMatrix(self._whiten(terms).T, start, stop)
        self.terms = design.terms
        self.trains = design.trains
        self.inverse = np.linalg.inv(design.gram() + 1e-7 * np.eye(len(terms)))

    def unexplained(self, values: np.ndarray) -> np.ndarray:
        """Return the residuals of each split's weekly values after removing its linear trend and seasonality."""
        whitened = self._whiten(values * self.trains) * self.trains
        fitted = np.matvec(self.inverse, whitened @ self.terms) @ self.terms.T
        return self._whiten(whitened - fitted * self.trains, back=True)

    def _whiten(self, values: np.ndarray, back: bool = False) -> np.ndarray:
        yearly_blocks = [
            values[:, year] @ (factor if back else factor.T)
            for year, factor in self.whitening
        ]
        return np.concatenate(yearly_blocks, axis=1) if yearly_blocks else values


def _solve_lasso(
    correlations: np.ndarray,
    get_gram_rows: Callable[[np.ndarray], np.ndarray],
    penalty: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Solve one lasso per split by the active-set method; return column indices, coefficients and convergence flags.

    `correlations` holds the columns' dot products with the target, and `get_gram_rows(indices)` returns their dot
    products with one column per split. The column most correlated with the residual enters the active set; one
    whose coefficient would cross 0 leaves it and has its sign set to 0. Inactive columns are pruned to bound memory.
    """
    splits = np.arange(len(correlations))
    selected = np.empty((len(correlations), 0), dtype=np.int64)
    signs = np.empty(selected.shape)
    magnitudes = np.empty(selected.shape)
    gram_rows = np.empty((*selected.shape, correlations.shape[1]))
    for steps_left in range(
        int(LASSO_STEPS_PER_CANDIDATE * correlations.shape[1]), -1, -1
    ):
        residual_corr = correlations - np.vecmat(signs * magnitudes, gram_rows)
        # An active column's absolute correlation equals the penalty, so zero it to stop rounding from re-adding it.
        residual_corr[np.nonzero(signs)[0], selected[signs != 0]] = 0
        best_idx = np.abs(residual_corr).argmax(axis=1)
        is_entering = np.abs(residual_corr[splits, best_idx]) > penalty * (1 + 1e-6)
        if not (is_entering.any() and steps_left):
            break
        n_active = np.count_nonzero(signs, axis=1).max()
        if n_active < signs.shape[1]:
            active = (
                splits[:, None],
                np.argsort(signs == 0, axis=1, kind="stable")[:, :n_active],
            )
            selected = selected[active]
            signs = signs[active]
            magnitudes = magnitudes[active]
            gram_rows = gram_rows[active]
        selected = np.column_stack([selected, best_idx])
        signs = np.column_stack(
            [signs, np.sign(residual_corr[splits, best_idx]) * is_entering]
        )
        magnitudes = np.column_stack([magnitudes, np.zeros(len(correlations))])
        gram_rows = np.concatenate(
            [gram_rows, get_gram_rows(best_idx)[:, None, :]], axis=1
        )
        gram = np.take_along_axis(gram_rows, selected[:, None, :], axis=2)
        while True:
            signed_gram = gram * signs[:, :, None] * signs[:, None, :] + 1e-11 * np.eye(
                selected.shape[1]
            )
            rhs = (
                signs * correlations[splits[:, None], selected]
                - np.abs(signs) * penalty[:, None]
            )
            solution = np.linalg.solve(signed_gram, rhs[:, :, None])[:, :, 0]
            step_limits = np.where(
                solution < 0, magnitudes / (magnitudes - solution), 1
            )
            step_size = step_limits.min(axis=1, keepdims=True)
            is_leaving = (solution < 0) & (step_limits == step_size)
            signs[is_leaving] = 0
            magnitudes = (magnitudes + step_size * (solution - magnitudes)) * np.abs(
                signs
            )
            if not is_leaving.any():
                break
    return selected, signs * magnitudes, ~is_entering
