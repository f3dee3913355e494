"""Ridge penalty selection for each split of one series, using exact leave-one-out cross-validation."""

from __future__ import annotations

import numpy as np

from tillcast.models.configs import LOG_PENALTIES
from tillcast.models.design import split_mask

PENALTIES = np.array([float(f"1e{power}") for power in LOG_PENALTIES])

# Errors within this relative tolerance are treated as tied, and the smaller penalty is selected.
PENALTY_TIE_TOLERANCE = 1e-9


def leave_one_out_errors(
    terms: np.ndarray, y: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Compute the leave-one-out RMSE for each split and penalty.

    Each split covers rows [`start`, `stop`) of `terms`. The first column is the intercept.
    """
    errors = np.empty((len(start), len(PENALTIES)))
    for start_row in np.unique(start):
        in_group = start == start_row
        weeks = slice(start_row, stop[in_group].max())
        errors[in_group] = _nested_split_errors(
            terms[weeks, 1:], y[weeks], stop[in_group] - start_row
        )
    return errors


def best_penalties(errors: np.ndarray) -> np.ndarray:
    """Return the penalty with the lowest error for each split."""
    return PENALTIES[
        np.argmax(
            errors <= errors.min(axis=1, keepdims=True) * (1 + PENALTY_TIE_TOLERANCE),
            axis=1,
        )
    ]


def _nested_split_errors(
    terms: np.ndarray, y: np.ndarray, n_weeks: np.ndarray
) -> np.ndarray:
    """Compute the leave-one-out RMSE for expanding-window splits, each covering its first `n_weeks` rows.

    The terms are centred and rotated to be uncorrelated over the shortest split, making its inverse Gram matrix
    diagonal for every penalty. Each later week subtracts the outer product of its row of `updates` from that
    inverse (the Woodbury identity), so longer splits do not need their own decomposition.
    """
    n_common = n_weeks.min()
    centred = terms - terms[:n_common].mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(
        centred[:n_common].T @ centred[:n_common]
    )
    rotated = np.column_stack([np.ones(len(y)), centred @ eigenvectors])
    train_mask = split_mask(np.arange(len(y)), np.zeros_like(n_weeks), n_weeks)
    extra_rows = rotated[n_common:]
    extra_mask = train_mask[:, n_common:]
    targets = (y - y[0]) * train_mask
    xty = targets @ rotated
    squares = np.square(rotated)

    def compute_loo_rmse(penalty: float) -> np.ndarray:
        inverse_diag = 1 / np.append(n_common, np.maximum(eigenvalues, 0) + penalty)
        weighted = extra_rows * inverse_diag
        updates = np.linalg.solve(
            np.linalg.cholesky(weighted @ extra_rows.T + np.eye(len(extra_rows))),
            weighted,
        )
        coef = xty * inverse_diag - (xty @ updates.T * extra_mask) @ updates
        leverage = squares @ inverse_diag - extra_mask @ np.square(updates @ rotated.T)
        loo_residuals = (targets - coef @ rotated.T * train_mask) / (
            1 - leverage * train_mask
        )
        return np.sqrt(np.vecdot(loo_residuals, loo_residuals) / n_weeks)

    return np.column_stack([compute_loo_rmse(penalty) for penalty in PENALTIES])
