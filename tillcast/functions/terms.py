"""Column expressions for regression terms, used to build feature tables and score stored models."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.numbers import array_mean
from tillcast.models.configs import DAYS_PER_YEAR, SEASONS


def years_since(start: Column | str, day: Column | str) -> Column:
    """Return the growth term: years elapsed since the first week of the series."""
    return F.datediff(day, start) / DAYS_PER_YEAR


def hinge(knot: Column | str, day: Column | str) -> Column:
    """Return the years elapsed since a changepoint, or 0 for earlier dates."""
    return F.greatest(F.datediff(day, knot), F.lit(0)) / DAYS_PER_YEAR


def season_angle(day: Column | str, season: str = "year") -> Column:
    """Return the phase of a date within its year, quarter or month, in radians in [0, 2 * pi)."""
    start = F.trunc(day, season)
    return (
        F.datediff(day, start)
        / F.datediff(F.add_months(start, SEASONS[season].months), start)
        * math.tau
    )


def fourier_term(angle: Column, index: Column) -> Column:
    """Return the Fourier term at zero-based `index` in the sequence sin(x), cos(x), sin(2x), cos(2x), ..."""
    harmonic_angle = angle * (F.shiftright(index, 1) + 1)
    return F.when(index % 2 == 0, F.sin(harmonic_angle)).otherwise(
        F.cos(harmonic_angle)
    )


def predictor_to_forecast(
    predictor: Column, algorithm: Column, floor: Column
) -> Column:
    """Convert a linear predictor to a forecast: take the reciprocal for gamma models, then clip at `floor`."""
    return _clip_lower(
        F.when(algorithm != "gamma", predictor)
        .when(predictor <= 0, 0.0)
        .otherwise(1 / predictor),
        floor,
    )


def recursive_forecasts(
    predictors: Column, lag_coef: Column, history: Column, lags: Column, floor: Column
) -> Column:
    """Forecast consecutive weeks recursively, adding `lag_coef` times the mean of the lagged values to each predictor.

    `history` holds the last training values. Lags that fall after the training period use earlier forecasts.
    """

    def append_forecast(acc: Column, predictor: Column) -> Column:
        lag_mean = array_mean(
            F.array_compact(F.transform(lags, lambda lag: F.try_element_at(acc, -lag)))
        )
        return F.concat(
            acc, F.array(_clip_lower(predictor + lag_coef * lag_mean, floor))
        )

    return F.slice(
        F.aggregate(predictors, history, append_forecast),
        F.array_size(history) + 1,
        F.array_size(predictors),
    )


def _clip_lower(value: Column, floor: Column) -> Column:
    return F.when(value <= floor, floor).otherwise(value)
