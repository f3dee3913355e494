"""Backtest queries returning rolling forecasts and actuals for each candidate model and reported series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.configs import (
    DISCOUNT_CONFIGS,
    GAMMA,
    MARKET_CONFIGS,
    SEASONAL,
    ModelConfig,
)
from tillcast.operators.fitting import DEFAULT_COVERAGE, backtest, collect_histories
from tillcast.operators.metrics import rolling_forecasts, with_interval
from tillcast.operators.series import scale_to_peak
from tillcast.operators.trend import trend_folds
from tillcast.plans.inputs import Inputs
from tillcast.settings import EIGHT_WEEK_PLAN, TWELVE_WEEK_PLAN

RIDGE_MODELS = (MARKET_CONFIGS["SK3"], MARKET_CONFIGS["SK4"])
SEASONAL_WITH_LAGS = ModelConfig("seasonal_with_lags", lag_mean=True)


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve-week forecasts of SK0, a linear trend suited to series too noisy for more complex models."""
    return rolling_forecasts(
        trend_folds(Inputs(spark, data_dir).adjusted_grid(), TWELVE_WEEK_PLAN)
    )


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve-week forecasts of SK1, a least-squares fit of trend, holidays and yearly seasonality."""
    return _twelve_week_backtest(spark, data_dir, SEASONAL)


def changepoint_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve-week forecasts of SK2, which is SK1 with trend changepoints (`knots`) learned per split."""
    return _twelve_week_backtest(spark, data_dir, MARKET_CONFIGS["SK2"], ["knots"])


def ridge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve-week forecasts of SK3 and SK4, ridge models with high-order seasonality and learned changepoints."""
    learned = ["knots", "penalty"]
    folds = backtest(
        Inputs(spark, data_dir).histories(),
        RIDGE_MODELS,
        TWELVE_WEEK_PLAN,
        figures=learned,
    )
    return rolling_forecasts(folds, ["config_name", "series_id"], learned)


def gamma_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve-week forecasts of SK5, a gamma GLM with inverse link for sales with large spikes."""
    return _twelve_week_backtest(spark, data_dir, GAMMA)


def gamma_changepoint_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twelve-week forecasts of SK6, which is SK5 with trend changepoints (`knots`) learned per split."""
    return _twelve_week_backtest(spark, data_dir, MARKET_CONFIGS["SK6"], ["knots"])


def lag_recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recursive eight-week forecasts of the seasonal model with a four-week lag mean."""
    histories = Inputs(spark, data_dir).histories(configs=[SEASONAL_WITH_LAGS])
    return rolling_forecasts(backtest(histories, [SEASONAL_WITH_LAGS], EIGHT_WEEK_PLAN))


def ridge_lag_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recursive eight-week forecasts of the ridge model with changepoints and lag mean, on scaled series."""
    inputs = Inputs(spark, data_dir)
    learned = ["knots", "penalty"]
    scaled_weeks = scale_to_peak(inputs.adjusted_grid()).withColumn(
        "y_adj", F.try_divide("y_adj", "scale")
    )
    configs = [DISCOUNT_CONFIGS["SK5"]]
    histories = collect_histories(scaled_weeks, inputs.events(), configs=configs)
    folds = backtest(histories, configs, EIGHT_WEEK_PLAN, figures=learned)
    return rolling_forecasts(folds, also=learned)


def prediction_intervals(
    spark: SparkSession, data_dir: str, coverage: float = DEFAULT_COVERAGE
) -> DataFrame:
    """Return SK1 forecasts with prediction intervals from jackknife training residuals; normality is not assumed."""
    histories = Inputs(spark, data_dir).histories()
    quantile_cols = ["error_quantiles"]
    folds = backtest(
        histories,
        [SEASONAL],
        TWELVE_WEEK_PLAN,
        figures=quantile_cols,
        coverage=coverage,
    )
    return with_interval(rolling_forecasts(folds, also=quantile_cols))


def _twelve_week_backtest(
    spark: SparkSession, data_dir: str, config: ModelConfig, learned: Sequence[str] = ()
) -> DataFrame:
    folds = backtest(
        Inputs(spark, data_dir).histories(), [config], TWELVE_WEEK_PLAN, figures=learned
    )
    return rolling_forecasts(folds, also=learned)
