"""Least squares, ridge and gamma regression for the splits of one series.

Coefficients are returned as a (split, term) array. A term that is unused or all zero within a split is inactive
and gets a coefficient of 0. If the solution is not unique, the minimum-norm solution is returned.
"""

from __future__ import annotations

import numpy as np

from tillcast.models.design import DesignMatrix

# The normal equations lose too much precision once a term's variance inflation factor reaches this threshold.
MAX_VARIANCE_INFLATION = 1e6

MAX_NEWTON_STEPS = 200
NEWTON_TOLERANCE = 1e-6


def least_squares(
    design: DesignMatrix, y: np.ndarray, penalty: np.ndarray | None = None
) -> np.ndarray:
    """Fit least-squares coefficients, starting from an intercept-only model so that a constant series fits exactly.

    The optional per-split ridge `penalty` applies L2 regularisation to all coefficients except the intercept.
    """
    level = y[design.start]
    return _refit(
        design,
        _intercept_only_coefficients(design, level),
        y - level[:, None],
        penalty=penalty,
    )


def gamma(
    design: DesignMatrix, y: np.ndarray, freq_weights: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a gamma GLM with an inverse link by maximum likelihood, using Newton's method.

    `freq_weights` gives each week's frequency weight. Returns the coefficients and whether each split converged.
    """
    weights = design.trains * freq_weights
    coef = _intercept_only_coefficients(design, weights.sum(axis=1) / (weights @ y))
    for _ in range(MAX_NEWTON_STEPS):
        predictor = np.where(weights > 0, coef @ design.terms.T, 1 / y)
        ratio = y * predictor
        step = (
            _refit(design, coef, predictor * (1 - ratio), weights / predictor**2) - coef
        )
        relative_change = step @ design.terms.T / predictor * design.trains
        coef += step * _backtracking_line_search(relative_change, ratio, weights)
        is_converged = np.abs(relative_change).max(axis=1) < NEWTON_TOLERANCE
        if is_converged.all():
            break
    return coef, is_converged


def influence_matrix(
    terms: np.ndarray, penalty: float = 0.0
) -> tuple[np.ndarray, bool]:
    """Return the (term, week) matrix mapping observations to coefficients, and whether the terms are collinear."""
    n_weeks, n_terms = terms.shape
    augmented = _with_penalty_rows(terms, penalty)
    inverse, is_well_conditioned = _solve_normal_equations(
        (augmented.T @ augmented)[None],
        np.eye(n_terms)[None],
        np.full((1, n_terms), True),
    )
    if is_well_conditioned[0]:
        return inverse[0] @ terms.T, False
    return (
        np.linalg.pinv(augmented, rtol=None)[:, :n_weeks],
        np.linalg.matrix_rank(augmented) < n_terms,
    )


def _intercept_only_coefficients(design: DesignMatrix, level: np.ndarray) -> np.ndarray:
    coef = np.zeros(design.uses.shape)
    coef[:, 0] = level
    return coef


def _refit(
    design: DesignMatrix,
    coef: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray | None = None,
    penalty: np.ndarray | None = None,
) -> np.ndarray:
    """Return `coef` plus a least-squares fit of its residuals. Ill-conditioned splits fall back to SVD."""
    gram = design.gram(weights)
    row_weights = design.trains if weights is None else weights
    penalty = np.zeros(len(coef)) if penalty is None else penalty
    slope_idx = np.arange(1, coef.shape[1])
    gram[:, slope_idx, slope_idx] += penalty[:, None]
    step, is_well_conditioned = _solve_normal_equations(
        gram, ((row_weights * residuals) @ design.terms)[:, :, None], design.uses
    )
    new_coef = coef + step[:, :, 0]
    for split in np.flatnonzero(~is_well_conditioned):
        terms, is_active = design.of_split(split)
        rows = design.rows[split]
        scale = np.sqrt(row_weights[split, rows])
        augmented = _with_penalty_rows(terms * scale[:, None], penalty[split])
        target = (terms @ coef[split, is_active] + residuals[split, rows]) * scale
        new_coef[split, is_active] = np.linalg.lstsq(
            augmented, np.pad(target, (0, len(augmented) - len(terms)))
        )[0]
    return new_coef


def _with_penalty_rows(terms: np.ndarray, penalty: float) -> np.ndarray:
    """Express ridge as ordinary least squares by appending one row per slope to shrink it towards 0."""
    return (
        np.vstack([terms, np.sqrt(penalty) * np.eye(terms.shape[1])[1:]])
        if penalty
        else terms
    )


def _solve_normal_equations(
    gram: np.ndarray, rhs: np.ndarray, term_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve each split's normal equations for its active terms, and report whether they are well conditioned.

    Near-collinearity inflates the solution for almost any right-hand side, so an arbitrary probe vector detects it.
    `gram` is scaled in place.
    """
    diag_idx = np.arange(gram.shape[1])
    gram_diag = gram[:, diag_idx, diag_idx]
    scale = np.where(term_mask & (gram_diag > 0), gram_diag**-0.5, 0)[:, :, None]
    gram *= scale
    gram *= scale.mT
    gram[:, diag_idx, diag_idx] = 1
    probe = np.broadcast_to(np.cos(diag_idx**2)[:, None], scale.shape)
    try:
        solution = np.linalg.solve(gram, np.concatenate([rhs * scale, probe], axis=2))
    except np.linalg.LinAlgError:
        return np.zeros(rhs.shape), np.full(len(gram), False)
    return (
        solution[:, :, :-1] * scale,
        np.abs(solution[:, :, -1]).max(axis=1) < MAX_VARIANCE_INFLATION,
    )


def _backtracking_line_search(
    relative_change: np.ndarray, ratio: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Halve each split's Newton step size until its predictor stays positive and its likelihood does not decrease."""
    step_size = np.ones((len(relative_change), 1))
    while True:
        scaled_change = step_size * relative_change
        loss_delta = np.vecdot(weights, ratio * scaled_change - np.log1p(scaled_change))
        overshoots = ~(loss_delta <= 0) & (
            np.abs(scaled_change).max(axis=1) >= NEWTON_TOLERANCE
        )
        if not overshoots.any():
            return step_size
        step_size[overshoots] /= 2
