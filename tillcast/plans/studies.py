"""Experiments that evaluate forecasting design choices across all series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.configs import GAMMA, LEAST_SQUARES_MODELS, SEASONAL, TREND
from tillcast.operators import comparisons
from tillcast.operators.comparisons import TrainingVariant
from tillcast.operators.fitting import backtest
from tillcast.operators.granularity import compare_direct_and_bottom_up
from tillcast.operators.metrics import (
    mean_errors,
    rolling_forecasts,
    with_errors,
    with_test_metrics,
)
from tillcast.operators.sales import weekly_totals
from tillcast.operators.series import sales_to_series
from tillcast.plans.evaluation import best_rolling_forecasts
from tillcast.plans.inputs import Inputs
from tillcast.settings import (
    AS_OF,
    DEPARTMENT_KEY,
    SURGE_WEEKS,
    TWELVE_WEEK_PLAN,
    SalesScope,
)


def config_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trend, seasonal and gamma models by win count and typical MAPE."""
    configs = [TREND, SEASONAL, GAMMA]
    folds_df = with_test_metrics(
        backtest(Inputs(spark, data_dir).histories(), configs, TWELVE_WEEK_PLAN)
    )
    return comparisons.leaderboard(
        mean_errors(folds_df), [config.name for config in configs]
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 percentage errors of SK0 and SK1 by forecast step, across all series and splits."""
    folds_df = backtest(
        Inputs(spark, data_dir).histories(), LEAST_SQUARES_MODELS, TWELVE_WEEK_PLAN
    )
    errors_df = with_errors(rolling_forecasts(folds_df, also=["config_name"]))
    return comparisons.error_quantiles(errors_df, {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def refresh_frequency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best models' error by forecast refresh interval, across all series."""
    return comparisons.errors_by_refresh_interval(
        best_rolling_forecasts(spark, data_dir), TWELVE_WEEK_PLAN.horizon
    )


def sliding_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SK1's MAPE per series between an expanding and a 128-week sliding training window."""
    variants = {
        "expanding": TrainingVariant(),
        "sliding": TrainingVariant(last_weeks=TWELVE_WEEK_PLAN.min_train),
    }
    return comparisons.compare_variants(
        Inputs(spark, data_dir).histories(), SEASONAL, TWELVE_WEEK_PLAN, variants
    )


def anomaly_masking_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare SK1's MAPE per series when trained on anomaly-adjusted versus raw values."""
    variants = {"masked": TrainingVariant("y_adj"), "raw": TrainingVariant("y")}
    return comparisons.compare_variants(
        Inputs(spark, data_dir).histories(also=["y"]),
        SEASONAL,
        TWELVE_WEEK_PLAN,
        variants,
    )


def granularity_comparison(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each department's direct trend forecast with the bottom-up sum of its store-level forecasts."""
    inputs = Inputs(spark, data_dir)
    grain = [*DEPARTMENT_KEY, "site_num"]
    series_df = sales_to_series(
        weekly_totals(inputs.sales(), inputs.dimensions(), SalesScope(as_of), grain),
        grain,
    )
    return compare_direct_and_bottom_up(
        series_df, DEPARTMENT_KEY, "site_num", TWELVE_WEEK_PLAN, SURGE_WEEKS
    )
