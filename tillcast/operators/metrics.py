"""Forecast error metrics per fold, per config, and for the latest fold versus earlier folds.

A fold stores its test weeks as arrays, so its metrics, including exact medians, need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import (
    array_mean,
    array_median,
    array_root_mean_square,
    clip_at_zero,
)
from tillcast.settings import SERIES_KEY

METRICS = (
    "test_mape",
    "test_rmse",
    "train_mape",
    "train_rmse",
    "mae",
    "medae",
    "medape",
    "outside_tolerance",
)

# A forecast is outside tolerance if its absolute error exceeds this fraction of the actual value.
RELATIVE_TOLERANCE = 0.01

# A series' model is reselected when the ratio of its latest error to its earlier error exceeds this threshold.
DEGRADATION_RATIO = 1.5


def with_test_metrics(
    folds: DataFrame, tolerance: float = RELATIVE_TOLERANCE
) -> DataFrame:
    """Add error metrics over the weeks that have both `actual` and `forecast`; null if there are none.

    Percentage errors exclude weeks whose actual is 0, which are counted in `n_zero_actuals`. Column pruning
    means Spark computes only the metrics selected downstream.
    """
    fold_errors = folds.selectExpr(
        "*",
        "array_compact(zip_with(actual, forecast, (a, f) -> abs(a - f))) AS errors",
        "array_compact(zip_with(actual, forecast, (a, f) -> abs(try_divide(a - f, a)))) AS shares",
    )
    metrics = {
        "n_scored": F.expr("ifnull(array_size(errors), 0)"),
        "n_zero_actuals": F.expr("ifnull(array_size(errors) - array_size(shares), 0)"),
        "test_mape": 100 * array_mean("shares"),
        "test_rmse": array_root_mean_square("errors"),
        "mae": array_mean("errors"),
        "medae": array_median("errors"),
        "medape": 100 * array_median("shares"),
        "outside_tolerance": F.expr(
            f"try_divide(array_size(filter(shares, share -> share > {float(tolerance)}D)), array_size(shares))"
        ),
    }
    return fold_errors.withColumns(metrics).drop("errors", "shares")


def split_metrics(
    scored_folds: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Select the backtest columns to retain from scored folds, dropping weekly values and coefficients."""
    output_cols = (
        "config_name",
        "split_num",
        "is_latest",
        "train_end_date",
        "status",
        "n_train",
        "n_scored",
        *METRICS,
    )
    return scored_folds.select(
        *keys, *(name for name in output_cols if name in scored_folds.columns)
    )


def mean_errors(scored_folds: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Average each metric across splits per series and config, ignoring nulls.

    `latest_mape` is the MAPE of the most recent split, and `earlier_mape` is the mean over the others.
    """
    return scored_folds.groupBy(*keys, "config_name").agg(
        F.expr("int(count(*)) AS n_splits"),
        F.expr("int(count(test_mape)) AS n_scored_splits"),
        *(
            F.expr(f"avg({name}) AS {name}")
            for name in METRICS
            if name in scored_folds.columns
        ),
        F.expr("max(test_mape) FILTER (WHERE is_latest) AS latest_mape"),
        F.expr("avg(test_mape) FILTER (WHERE NOT is_latest) AS earlier_mape"),
    )


def rolling_forecasts(
    folds: DataFrame, keys: Sequence[str] = SERIES_KEY, also: Sequence[str] = ()
) -> DataFrame:
    """Explode folds into one row per test week, appending the fold columns listed in `also`."""
    return folds.selectExpr(
        "*", "posexplode(actual) AS (weeks_in, week_actual)"
    ).selectExpr(
        *keys,
        "split_num",
        "weeks_in + 1 AS forecast_step",
        "train_end_date",
        "date_add(test_start_date, 7 * weeks_in) AS ts",
        "week_actual AS actual",
        "get(forecast, weeks_in) AS forecast",
        *also,
    )


def with_errors(forecasts: DataFrame) -> DataFrame:
    """Add the error `e` (actual minus forecast) and the signed relative error `pe` (`e` divided by actual)."""
    error = F.expr("actual - forecast")
    return forecasts.withColumns({"e": error, "pe": F.try_divide(error, "actual")})


def with_interval(forecasts: DataFrame) -> DataFrame:
    """Convert `error_quantiles` to the bounds `forecast_lower` and `forecast_upper`, which enclose the forecast."""
    forecast = F.col("forecast")
    quantiles = F.col("error_quantiles")
    bounds = {
        "forecast_lower": clip_at_zero(forecast + F.least(quantiles[0], F.lit(0.0))),
        "forecast_upper": forecast + F.greatest(quantiles[1], F.lit(0.0)),
    }
    return forecasts.withColumns(bounds).drop("error_quantiles")
