"""Error metrics, model selection and accuracy reports for the two least-squares models on each reported series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.configs import LEAST_SQUARES_MODELS
from tillcast.operators import reports
from tillcast.operators.fitting import backtest
from tillcast.operators.metrics import (
    mean_errors,
    rolling_forecasts,
    with_errors,
    with_test_metrics,
)
from tillcast.operators.selection import (
    TIE_TOLERANCE,
    best_configs,
    best_config_folds,
    detect_accuracy_degradation,
)
from tillcast.operators.trend import trend_folds
from tillcast.plans.inputs import Inputs
from tillcast.settings import TWELVE_WEEK_PLAN

TRAIN_METRICS = ("train_mape", "train_rmse")
MAIN_METRICS = ("test_mape", "test_rmse", *TRAIN_METRICS)
REPORT_SPLIT_KEYS = ("series_id", "split_num", "config_name", "train_end_date")

# An error that exceeds the minimum by this relative margin cannot be a tie, regardless of summation order.
MAPE_PRUNING_MARGIN = 1000 * TIE_TOLERANCE


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute train and test MAPE and RMSE for SK0 and SK1, per series and split."""
    folds = _scored_folds(spark, data_dir, TRAIN_METRICS)
    return folds.select(
        "series_id",
        "config_name",
        "split_num",
        "n_scored",
        "n_zero_actuals",
        *MAIN_METRICS,
    )


def fold_metrics_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SK0's MAE, MedAE, MedAPE and fraction of weeks with an error above 1%, per series and split."""
    folds = with_test_metrics(
        trend_folds(Inputs(spark, data_dir).adjusted_grid(), TWELVE_WEEK_PLAN)
    )
    return folds.select(
        "series_id", "split_num", "mae", "medae", "medape", "outside_tolerance"
    )


def cv_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean cross-validation errors for SK0 and SK1 per series, weighting all splits equally."""
    errors = mean_errors(_scored_folds(spark, data_dir, TRAIN_METRICS))
    return errors.select(
        "series_id", "config_name", "n_splits", "n_scored_splits", *MAIN_METRICS
    )


def best_config_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the better of SK0 and SK1 for each series, separately by mean MAPE and by mean RMSE."""
    return best_configs(mean_errors(_scored_folds(spark, data_dir)))


def best_rolling_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rolling forecasts of each series' lowest-MAPE model, with error `e` and relative error `pe`."""
    best_folds = best_config_folds(
        _scored_folds(spark, data_dir, mape_margin=MAPE_PRUNING_MARGIN), "test_mape"
    )
    return with_errors(rolling_forecasts(best_folds, also=["config_name"]))


def report_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best model's errors at each of the twelve forecast steps, one row per series and split."""
    return reports.step_report(
        best_rolling_forecasts(spark, data_dir),
        REPORT_SPLIT_KEYS,
        TWELVE_WEEK_PLAN.horizon,
    )


def report_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best model's errors for each of the three four-week forecast periods, per series and split."""
    return reports.period_report(
        best_rolling_forecasts(spark, data_dir),
        REPORT_SPLIT_KEYS,
        TWELVE_WEEK_PLAN.horizon,
    )


def report_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best model's error over the full twelve-week horizon, per series and split."""
    return reports.horizon_report(
        best_rolling_forecasts(spark, data_dir), REPORT_SPLIT_KEYS
    )


def accuracy_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag series whose best model degraded enough in the latest split to warrant rerunning model selection."""
    return detect_accuracy_degradation(mean_errors(_scored_folds(spark, data_dir)))


def _scored_folds(
    spark: SparkSession,
    data_dir: str,
    figures: Sequence[str] = (),
    mape_margin: float | None = None,
) -> DataFrame:
    histories = Inputs(spark, data_dir).histories()
    folds = backtest(
        histories,
        LEAST_SQUARES_MODELS,
        TWELVE_WEEK_PLAN,
        figures=figures,
        mape_margin=mape_margin,
    )
    return with_test_metrics(folds)
