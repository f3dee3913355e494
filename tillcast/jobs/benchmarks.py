"""Single-series backtests built from daily sales, for Market grocery and for the six Discount categories.

Each job accepts anomaly `windows` to mask or adjust weeks. By default, the 2020 sales surge is masked.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.configs import (
    DISCOUNT_CONFIGS,
    MARKET_CONFIGS,
    ModelConfig,
    resolve_configs,
)
from tillcast.operators import reports
from tillcast.operators.fitting import (
    HAS_FIT,
    backtest,
    explode_coefficients,
    collect_histories,
)
from tillcast.operators.metrics import (
    mean_errors,
    rolling_forecasts,
    split_metrics,
    with_errors,
    with_test_metrics,
)
from tillcast.operators.sales import weekly_sales
from tillcast.operators.sales_audit import repeated_keys
from tillcast.operators.selection import flag_best_config
from tillcast.operators.series import (
    adjust_sales,
    regular_grid,
    sales_to_series,
    scale_to_peak,
)
from tillcast.operators.series_audit import find_duplicate_weeks
from tillcast.operators.trend import trend_folds
from tillcast.plans.inputs import Inputs
from tillcast.settings import (
    AS_OF,
    EIGHT_WEEK_PLAN,
    SERIES_KEY,
    SUMMARY_SPLIT,
    TWELVE_WEEK_PLAN,
    SalesScope,
    discount_scope,
    market_scope,
)
from tillcast.sources.folders import OutputFolder
from tillcast.sources.schemas import SALES_TABLES

logger = logging.getLogger(__name__)

SPLIT_KEY = ("split_num", "train_end_date")
FORECAST_COLUMNS = (
    "config_name",
    "split_num",
    "forecast_step",
    "ts",
    "actual",
    "forecast",
)


def market_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Backtest the trend model on the Market grocery series with a twelve-week horizon.

    Writes the series, its per-split and mean error metrics, and the step, period and horizon reports. Returns
    the three reports as one long-format table.
    """
    inputs = Inputs(spark, data_dir).checked(*SALES_TABLES)
    out = OutputFolder(spark, output_dir)
    weekly = _write_weekly_sales(inputs, out, market_scope(as_of), "market_grocery")
    weeks = adjust_sales(_build_weekly_grid(weekly), windows)
    folds = _write_folds(out, weekly, weeks, trend_folds(weeks, TWELVE_WEEK_PLAN))
    forecasts = rolling_forecasts(folds)
    out.write_all(
        split_metrics=split_metrics(folds),
        mean_metrics=mean_errors(folds),
        **_build_reports(forecasts),
    )
    return reports.bucket_errors(forecasts, SPLIT_KEY).select(
        "split_num",
        "report",
        "bucket",
        "train_end_date",
        "actual",
        "forecast",
        "e",
        "pe",
    )


def market_model_selection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    configs: Iterable[str | ModelConfig] = tuple(MARKET_CONFIGS),
    windows: DataFrame | None = None,
) -> DataFrame:
    """Backtest the enabled configs on the Market grocery series and select the one with the lowest mean MAPE.

    Writes the series, error metrics for every config and the best config's three reports. Returns all rolling forecasts.
    """
    configs = resolve_configs(configs)
    inputs = Inputs(spark, data_dir).checked(*SALES_TABLES, "holiday_events")
    out = OutputFolder(spark, output_dir)
    weekly = _write_weekly_sales(inputs, out, market_scope(as_of), "market_grocery")
    weeks = adjust_sales(_build_weekly_grid(weekly), windows)
    histories = collect_histories(weeks, inputs.events(), configs=configs)
    folds = _rank_configs(
        out,
        _write_folds(
            out, weekly, weeks, backtest(histories, configs, TWELVE_WEEK_PLAN)
        ),
        "test_mape",
    )
    out.write_all(**_build_reports(rolling_forecasts(folds.filter("is_best"))))
    forecasts = rolling_forecasts(folds, also=["config_name", "mean_mape", "is_best"])
    return forecasts.select(*FORECAST_COLUMNS, "mean_mape", "is_best")


def discount_benchmark_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    configs: Iterable[str | ModelConfig] = tuple(DISCOUNT_CONFIGS),
    split_num: int = SUMMARY_SPLIT,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Backtest the enabled configs eight weeks ahead on the scaled Discount series and select by lowest mean RMSE.

    Writes the series with its scale factor, error metrics for every config, and the best config's forecasts along
    with its coefficients for `split_num`. The `winner` table records whether that split has a fit. Returns all
    rolling forecasts, in scaled units.
    """
    configs = resolve_configs(configs, DISCOUNT_CONFIGS)
    inputs = Inputs(spark, data_dir).checked(*SALES_TABLES, "holiday_events")
    out = OutputFolder(spark, output_dir)
    weekly = _write_weekly_sales(inputs, out, discount_scope(as_of), "discount")
    weeks = scale_to_peak(adjust_sales(_build_weekly_grid(weekly), windows)).withColumn(
        "y_adj", F.try_divide("y_adj", "scale")
    )
    histories = collect_histories(weeks, inputs.events(), configs=configs)
    fit_columns = ["terms", "coef", "penalty", "std_err", "p_value"]
    raw_folds = backtest(
        histories,
        configs,
        EIGHT_WEEK_PLAN,
        figures=fit_columns,
        summarised_split=split_num,
    )
    folds = _rank_configs(out, _write_folds(out, weekly, weeks, raw_folds), "test_rmse")

    best_folds = folds.filter("is_best")
    has_summary = (F.col("split_num") == split_num) & F.expr(HAS_FIT)
    fit_summary = best_folds.filter(has_summary).select(
        "config_name", *SPLIT_KEY, "n_train", *fit_columns
    )
    outputs = out.write_all(
        winner=best_folds.groupBy("config_name", "mean_rmse", "mean_mape").agg(
            F.count("*").alias("n_splits"), F.bool_or(has_summary).alias("has_summary")
        ),
        winner_forecasts=with_errors(
            rolling_forecasts(best_folds, also=["config_name"])
        ),
        winner_coefficients=explode_coefficients(fit_summary),
    )
    if outputs["winner_coefficients"].isEmpty():
        logger.warning(
            "No coefficients to summarise: the winning model has no fit for split %d",
            split_num,
        )
    forecasts = rolling_forecasts(
        folds, also=["config_name", "mean_rmse", "mean_mape", "is_best"]
    )
    return forecasts.select(*FORECAST_COLUMNS, "mean_rmse", "mean_mape", "is_best")


def _write_weekly_sales(
    inputs: Inputs, out: OutputFolder, scope: SalesScope, name: str
) -> DataFrame:
    """Write a scope's weekly sales as one series, along with duplicate dimension keys that may distort them."""
    dims = inputs.dimensions()
    return out.write_all(
        weekly_sales=weekly_sales(inputs.sales(), dims, scope).withColumn(
            "series_id", F.lit(name)
        ),
        repeated_keys=repeated_keys(dims.products, dims.sites),
    )["weekly_sales"]


def _build_weekly_grid(weekly: DataFrame) -> DataFrame:
    totals = weekly.groupBy("series_id", "week_end_dt").agg(
        F.sum("sales").alias("sales")
    )
    return regular_grid(sales_to_series(totals, SERIES_KEY))


def _write_folds(
    out: OutputFolder, weekly: DataFrame, weeks: DataFrame, folds: DataFrame
) -> DataFrame:
    """Write the series, any weeks duplicated across periods, and the scored folds. Return the scored folds."""
    duplicate_weeks = find_duplicate_weeks(weekly)
    return out.write_all(
        repeated_weeks=duplicate_weeks, series=weeks, folds=with_test_metrics(folds)
    )["folds"]


def _rank_configs(out: OutputFolder, folds: DataFrame, metric: str) -> DataFrame:
    """Write error metrics for scored folds and return the folds with their config's mean metrics and `is_best`."""
    metric_tables = out.write_all(
        split_metrics=split_metrics(folds),
        mean_metrics=flag_best_config(mean_errors(folds), metric),
    )
    mean_metrics = metric_tables["mean_metrics"].select(
        "config_name",
        F.col("test_mape").alias("mean_mape"),
        F.col("test_rmse").alias("mean_rmse"),
        "is_best",
    )
    return folds.join(mean_metrics, "config_name")


def _build_reports(forecasts: DataFrame) -> dict[str, DataFrame]:
    return {
        "report_by_step": reports.step_report(
            forecasts, SPLIT_KEY, TWELVE_WEEK_PLAN.horizon
        ),
        "report_by_period": reports.period_report(
            forecasts, SPLIT_KEY, TWELVE_WEEK_PLAN.horizon
        ),
        "report_by_horizon": reports.horizon_report(forecasts, SPLIT_KEY),
    }
