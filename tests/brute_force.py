"""Naive reference models that process one series and split at a time and share no code with the Spark versions."""

from __future__ import annotations

import calendar
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache

import numpy as np

from tests.support import run_sql
from tillcast.plans.inputs_sql import ADJUSTED_GRID

EVENTS = ["easter", "easterlead", "thanksgiving", "thanksgivinglead"]
TERMS = [
    "intercept",
    "growth",
    *EVENTS,
    *(f"{wave}_{k}" for k in range(1, 26) for wave in ("sin", "cos")),
]

# Number of terms and regression type for each candidate model.
CANDIDATES = {
    "SK0": (2, "plain"),
    "SK1": (36, "plain"),
    "SK2": (36, "plain"),
    "SK3": (56, "ridge"),
    "SK4": (56, "ridge"),
    "SK5": (36, "gamma"),
    "SK6": (36, "gamma"),
}


@dataclass(frozen=True, eq=False)
class Series:
    first: date
    y: np.ndarray
    y_adj: np.ndarray
    events: frozenset

    def ts(self, pos: int) -> date:
        return self.first + timedelta(weeks=int(pos))

    def stops(self, horizon: int = 12) -> list[int]:
        """Return the number of training weeks in each split."""
        return sorted(range(len(self.y) - horizon, 127, -3)[:18])

    def design(self, n_terms: int, knots: Sequence[date] = ()) -> np.ndarray:
        """Build the design matrix for the series' weeks plus several future years."""
        terms = _build_design_matrix(self.first, len(self.y) + 260, self.events)
        hinges = [
            np.maximum(terms[:, 1] - (knot - self.first).days / 365.25, 0)
            for knot in knots
        ]
        return np.column_stack([terms[:, :n_terms], *hinges])


@dataclass
class Fit:
    design: np.ndarray
    weeks: np.ndarray
    coef: np.ndarray
    values: np.ndarray


@dataclass
class Fold:
    split_num: int
    stop: int
    fit: Fit | None
    actual: np.ndarray
    forecast: np.ndarray

    @property
    def mape(self) -> float:
        return mape(self.actual, self.forecast)

    @property
    def rmse(self) -> float:
        return rmse(self.actual, self.forecast)


@cache
def _build_design_matrix(first: date, n_weeks: int, events: frozenset) -> np.ndarray:
    rows = []
    for ts in (first + timedelta(weeks=pos) for pos in range(n_weeks)):
        angle = (
            2
            * math.pi
            * (ts - date(ts.year, 1, 1)).days
            / (365 + calendar.isleap(ts.year))
        )
        fourier_terms = [
            wave(k * angle) for k in range(1, 26) for wave in (math.sin, math.cos)
        ]
        rows.append(
            [
                1,
                (ts - first).days / 365.25,
                *((name, ts) in events for name in EVENTS),
                *fourier_terms,
            ]
        )
    return np.array(rows, dtype=float)


@cache
def read_events(data_dir: str) -> frozenset:
    rows = run_sql(data_dir, "FROM holiday_events").to_pylist()
    return frozenset((row["event_name"], row["event_date"]) for row in rows)


@cache
def reported_series(
    data_dir: str, loaded_before: str = "9999-01-01"
) -> dict[int, Series]:
    as_of_cte = f"weekly_series AS (FROM main.weekly_series WHERE loaded_ts < TIMESTAMPTZ '{loaded_before} 00:00:00+00')"
    weeks = run_sql(
        data_dir,
        f"WITH {as_of_cte},{ADJUSTED_GRID} FROM adjusted ORDER BY series_id, ts",
    ).to_pandas()
    return {
        series_id: Series(
            rows.ts.iloc[0],
            rows.y.to_numpy(),
            rows.y_adj.to_numpy(),
            read_events(data_dir),
        )
        for series_id, rows in weeks.groupby("series_id")
    }


def build_sales_series(
    weekly_rows: Iterable[dict], events: frozenset, scaled: bool = False
) -> Series:
    """Build a series from rows of `week_end_dt` and `sales`, masking the 2020 sales surge."""
    rows = list(weekly_rows)
    first = min(row["week_end_dt"] for row in rows)
    last = max(row["week_end_dt"] for row in rows)
    weeks = [
        first + timedelta(weeks=pos) for pos in range((last - first).days // 7 + 1)
    ]
    y = np.array(
        [
            total([row["sales"] for row in rows if row["week_end_dt"] == ts])
            for ts in weeks
        ]
    )
    y = y / np.nanmax(y) if scaled else y
    return Series(
        first,
        y,
        np.where(
            [date(2020, 3, 14) <= ts <= date(2020, 5, 23) for ts in weeks], np.nan, y
        ),
        events,
    )


def drop_nan(values) -> np.ndarray:
    values = np.array(values, dtype=float)
    return values[~np.isnan(values)]


def mean(values) -> float:
    return drop_nan(values).mean() if drop_nan(values).size else math.nan


def total(values) -> float:
    return drop_nan(values).sum() if drop_nan(values).size else math.nan


def share(numerator, denominator):
    return numerator / np.where(denominator == 0, np.nan, denominator)


def mape(actual, forecast) -> float:
    return 100 * mean(np.abs(share(actual - forecast, actual)))


def rmse(actual, forecast) -> float:
    return math.sqrt(mean((actual - forecast) ** 2))


def fit_ols(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit OLS. One iterative refinement step recovers the precision lost when a lag mean dominates the other terms."""
    coef = np.linalg.lstsq(x, y)[0]
    return (
        coef + np.linalg.lstsq(x, y - x @ coef)[0] if np.abs(x).max() > 1000 else coef
    )


def fit_ridge(x: np.ndarray, y: np.ndarray, penalty: float) -> np.ndarray:
    penalty_rows = math.sqrt(penalty) * np.eye(x.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([x, penalty_rows]), np.concatenate([y, np.zeros(len(penalty_rows))])
    )[0]


def ridge_loo_rmse(x: np.ndarray, y: np.ndarray, penalty: float) -> float:
    basis = np.linalg.qr(np.vstack([x, math.sqrt(penalty) * np.eye(x.shape[1])[1:]]))[
        0
    ][: len(x)]
    return math.sqrt(
        np.mean(((y - basis @ (basis.T @ y)) / (1 - (basis**2).sum(axis=1))) ** 2)
    )


def fit_gamma(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    coef = np.linalg.lstsq(x, np.full(len(y), 1 / y.mean()))[0]
    for _ in range(300):
        mu = 1 / (x @ coef)
        step = np.linalg.lstsq(x * mu[:, None], 1 - y / mu)[0]
        max_change = np.abs(x @ step * mu).max()
        coef = coef + step / max(1, 2 * max_change)
        if max_change < 1e-7:
            return coef
    raise AssertionError("The plain gamma fit did not converge")


def fit_pooled_gamma(all_series: Iterable[Series]) -> tuple[np.ndarray, int]:
    """Fit one gamma GLM without growth to all series' positive weeks. Return the coefficients and the week count."""
    designs, responses = [], []
    for series in all_series:
        weeks = np.flatnonzero(series.y_adj > 0)
        designs.append(np.delete(series.design(36), 1, axis=1)[weeks])
        responses.append(series.y_adj[weeks] / mean(series.y_adj[weeks]))
    y = np.concatenate(responses)
    return fit_gamma(np.vstack(designs), y), len(y)


def lag_means(y: np.ndarray) -> np.ndarray:
    return np.array(
        [mean(y[pos - 4 : pos]) if pos >= 4 else np.nan for pos in range(len(y))]
    )


def fit(
    series: Series,
    name: str,
    stop: int | None = None,
    start: int = 0,
    y: np.ndarray | None = None,
    knots: Sequence[date] = (),
    penalty: float | None = None,
    lagged: bool = False,
    min_weeks: int | None = None,
) -> Fit | None:
    """Fit a candidate model on the weeks from `start` to `stop` (exclusive) and predict every week."""
    n_terms, kind = CANDIDATES[name]
    y = (series.y_adj if y is None else y)[:stop]
    x = series.design(n_terms, knots)
    if lagged:
        x = np.column_stack(
            [x, np.concatenate([lag_means(y), np.full(len(x) - len(y), np.nan)])]
        )
    is_valid = (y > 0 if kind == "gamma" else ~np.isnan(y)) & ~np.isnan(x[: len(y), -1])
    weeks = start + np.flatnonzero(is_valid[start:])
    if len(weeks) < (min_weeks or (2 if name == "SK0" else 104)):
        return None
    if kind == "gamma":
        coef = fit_gamma(x[weeks], y[weeks])
        return Fit(x, weeks, coef, np.maximum(1 / (x @ coef), 0))
    coef = (
        fit_ridge(x[weeks], y[weeks], penalty)
        if kind == "ridge"
        else fit_ols(x[weeks], y[weeks])
    )
    history = list(y)
    while lagged and len(history) < len(y) + 20:
        x[len(history), -1] = mean(history[-4:])
        history.append(np.maximum(x[len(history)] @ coef, 0))
    return Fit(x, weeks, coef, np.maximum(x @ coef, 0))


def fold(
    series: Series, name: str, split_num: int, horizon: int = 12, **options
) -> Fold:
    stop = series.stops(horizon)[split_num]
    model = fit(series, name, stop, **options)
    forecast = (
        model.values[stop : stop + horizon] if model else np.full(horizon, np.nan)
    )
    return Fold(split_num, stop, model, series.y_adj[stop : stop + horizon], forecast)


@cache
def folds(
    series: Series, name: str, horizon: int = 12, lagged: bool = False
) -> list[Fold]:
    return [
        fold(series, name, n, horizon, lagged=lagged)
        for n in range(len(series.stops(horizon)))
    ]


def build_forecast_rows(series: Series, cv_fold: Fold) -> list[tuple]:
    """Return (split_num, forecast_step, train_end_date, ts, actual, forecast) for each test week of a fold."""
    return [
        (
            cv_fold.split_num,
            i + 1,
            series.ts(cv_fold.stop - 1),
            series.ts(cv_fold.stop + i),
            actual,
            forecast,
        )
        for i, (actual, forecast) in enumerate(zip(cv_fold.actual, cv_fold.forecast))
    ]


def mean_error(series: Series, name: str, metric: str = "mape") -> float:
    return mean([getattr(cv_fold, metric) for cv_fold in folds(series, name)])


def select_best_config(
    series: Series, metric: str = "mape", names: Sequence[str] = ("SK0", "SK1")
) -> str | None:
    errors = {name: mean_error(series, name, metric) for name in names}
    min_error = min(drop_nan(list(errors.values())), default=math.nan)
    return min(
        (name for name, error in errors.items() if error <= min_error * (1 + 1e-9)),
        default=None,
    )


def knot_gain_ratio(series: Series, stop: int, knots: Sequence[date]) -> float:
    """Return the squared error reduction from `knots`, relative to that of the best single candidate knot."""
    weeks = np.flatnonzero(~np.isnan(series.y_adj[:stop]))
    candidates = [
        series.first + timedelta(days=days)
        for days in range(14, 7 * (stop - 1) - 179, 14)
    ]
    x = np.delete(series.design(36, candidates), [2, 3, 4, 5], axis=1)[weeks]
    residuals = np.column_stack([series.y_adj[weeks], x[:, 32:]])
    residuals -= x[:, :32] @ np.linalg.lstsq(x[:, :32], residuals)[0]

    def compute_gain(selected_knots: Sequence[date]) -> float:
        hinges = residuals[:, [1 + candidates.index(knot) for knot in selected_knots]]
        hinges = hinges[:, np.linalg.norm(hinges, axis=0) > 1e-8]
        return np.sum((hinges @ np.linalg.lstsq(hinges, residuals[:, 0])[0]) ** 2)

    return compute_gain(knots) / max(compute_gain([knot]) for knot in candidates)
