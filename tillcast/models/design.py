"""Design matrix construction. Dates are represented as days since 1970-01-01.

The terms depend only on the dates, so each task builds them locally to avoid having Spark transfer 56 values
per week. `tillcast.functions.terms` defines the same terms as column expressions.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tillcast.models.configs import DAYS_PER_YEAR, SEASONS, ModelConfig


class DesignMatrix:
    """The (week, term) design matrix of one series. Each split trains on rows [`start`, `stop`).

    All splits share the matrix, whose first column is the intercept. `uses` is a (split, term) mask of the
    terms each split includes; it is all true unless the splits have different hinge terms.
    """

    def __init__(
        self,
        terms: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
        uses: np.ndarray | None = None,
    ) -> None:
        self.terms = terms
        self.start = start
        self.stop = stop
        self.uses = (
            np.ones((len(start), terms.shape[1]), dtype=bool) if uses is None else uses
        )
        self.rows = list(map(slice, start, stop))
        self.trains = split_mask(np.arange(len(terms)), start, stop)

    def gram(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Compute each split's Gram matrix, with optional (split, week) weights.

        Splits overlap heavily, so in the unweighted case each block of weeks is multiplied only once.
        """
        if weights is not None:
            splits = (
                (self.terms[rows], row_weights[rows])
                for rows, row_weights in zip(self.rows, weights)
            )
            return np.stack(
                [terms.T * row_weights @ terms for terms, row_weights in splits]
            )
        bounds = np.union1d(self.start, self.stop)
        block_grams = np.stack(
            [self.terms[lo:hi].T @ self.terms[lo:hi] for lo, hi in pairwise(bounds)]
        )
        return np.tensordot(
            split_mask(bounds[:-1], self.start, self.stop), block_grams, axes=1
        )

    def of_split(self, split: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one split's submatrix and a mask of its active terms: those it uses that are not all zero."""
        terms = self.terms[self.rows[split]]
        is_active = self.uses[split] & terms.any(axis=0)
        return terms[:, is_active], is_active


def split_mask(
    positions: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return a (split, position) mask that is 1 within each split's [`start`, `stop`) range and 0 elsewhere."""
    return ((positions >= start[:, None]) & (positions < stop[:, None])).astype(float)


def season_terms(days: np.ndarray, order: int, season: str = "year") -> np.ndarray:
    """Build Fourier terms (sin 1, cos 1, sin 2, cos 2, ...) from each day's phase in the seasonal period."""
    months = SEASONS[season].months
    month = days.astype("datetime64[D]").astype("datetime64[M]")
    first_month = month - month.astype(np.int64) % months
    start, end = (
        bound.astype("datetime64[D]").astype(np.int64)
        for bound in (first_month, first_month + months)
    )
    phasor = np.exp(2j * np.pi * (days - start) / (end - start))
    harmonics = np.cumprod(np.repeat(phasor[:, None], order, axis=1), axis=1)
    return np.stack([harmonics.imag, harmonics.real], axis=2).reshape(
        len(days), 2 * order
    )


def holiday_terms(holiday_bits: np.ndarray, n_events: int) -> np.ndarray:
    """Unpack holiday bitmasks into one 0/1 indicator column per holiday."""
    return (holiday_bits[:, None] >> np.arange(n_events)) & 1


def calendar_terms(
    config: ModelConfig, days: np.ndarray, first_day: int, holiday_bits: np.ndarray
) -> np.ndarray:
    """Build a config's terms for the given weeks of a series, excluding the lag mean and hinge terms."""
    columns = [
        np.ones(len(days)),
        (days - first_day) / DAYS_PER_YEAR,
        holiday_terms(holiday_bits, len(config.events)),
    ]
    columns += [
        season_terms(days, order, season)
        for season, order in config.season_orders.items()
        if order
    ]
    return np.column_stack(columns)


def hinge_terms(days: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build one hinge column per knot: years elapsed since the knot, or 0 before it."""
    return np.maximum(days[:, None] - knots, 0) / DAYS_PER_YEAR
