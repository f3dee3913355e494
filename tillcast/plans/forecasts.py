"""Forecast queries that do not require a persisted model registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.models.configs import LEAST_SQUARES_MODELS
from tillcast.operators.csv_series import weekly_means
from tillcast.operators.fitting import collect_histories, train_selected_models
from tillcast.operators.pooled import pooled_forecasts, pooled_gamma_model
from tillcast.operators.sales import weekly_totals
from tillcast.operators.scoring import forecast_ahead
from tillcast.operators.selection import TIE_TOLERANCE, SelectionConfig, choose_configs
from tillcast.operators.series import (
    apply_anomaly_windows,
    get_latest_values,
    mask_period,
    regular_grid,
    sales_to_series,
)
from tillcast.operators.trend import trend_forecasts
from tillcast.plans.inputs import Inputs
from tillcast.session import checkpointed
from tillcast.settings import AS_OF, SURGE_WEEKS, TWELVE_WEEK_PLAN, SalesScope


def trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return twelve-week trend forecasts for reported series with at least two values, even if too short to backtest."""
    inputs = Inputs(spark, data_dir)
    weeks = apply_anomaly_windows(
        get_latest_values(inputs.read("weekly_series")), inputs.read("anomaly_windows")
    )
    return trend_forecasts(weeks, TWELVE_WEEK_PLAN.horizon).filter("n_weeks >= 2")


def site_department_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return twelve-week trend forecasts per store and department. Weeks without sales are treated as missing."""
    inputs = Inputs(spark, data_dir)
    scope = SalesScope(as_of)
    keys = ["site_num", "mch_2_desc"]
    last_week = F.lit(scope.last_complete_week)
    weeks = sales_to_series(
        weekly_totals(inputs.sales(), inputs.dimensions(), scope, keys), keys
    )
    train_weeks = mask_period(weeks.filter(F.col("ts") <= last_week), SURGE_WEEKS)
    forecasts = trend_forecasts(
        train_weeks, TWELVE_WEEK_PLAN.horizon, keys, after=last_week
    )
    return forecasts.filter("n_weeks >= 2").drop("train_end_date")


def short_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve weeks for series too short to backtest, using seasonality and holidays pooled across all series."""
    inputs = Inputs(spark, data_dir)
    weeks = inputs.adjusted_grid()
    events = inputs.events()
    short_histories = collect_histories(
        weeks.filter(F.col("n_weeks") < TWELVE_WEEK_PLAN.shortest_series), events
    )
    return pooled_forecasts(
        short_histories,
        pooled_gamma_model(weeks, events),
        events,
        TWELVE_WEEK_PLAN.horizon,
    )


def csv_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve weekly means for each CSV series long enough to backtest, using the better of SK0 and SK1."""
    inputs = Inputs(spark, data_dir)
    keys = ["file_id"]
    weeks = regular_grid(weekly_means(inputs.csv_points()), keys).withColumnRenamed(
        "y", "y_adj"
    )
    histories = checkpointed(collect_histories(weeks, inputs.events(), keys))
    selected_configs = checkpointed(
        choose_configs(
            histories, SelectionConfig(LEAST_SQUARES_MODELS, tie=TIE_TOLERANCE), keys
        )
    )
    models = train_selected_models(
        histories, selected_configs, LEAST_SQUARES_MODELS, keys
    )
    return forecast_ahead(models, inputs.events(), TWELVE_WEEK_PLAN.horizon, keys)
