"""Preprocessing of the reported series: anomaly adjustment, scaling, feature engineering and backtest splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.models.configs import LIGHT_CHANGEPOINTS
from tillcast.operators import csv_series, features, series
from tillcast.operators.splits import split_dates
from tillcast.plans.inputs import Inputs
from tillcast.settings import EIGHT_WEEK_PLAN, TWELVE_WEEK_PLAN


def csv_series_preview(
    spark: SparkSession, data_dir: str, n_rows: int = 100
) -> DataFrame:
    """Return the first `n_rows` parsed rows of each CSV file, by line number."""
    return csv_series.first_points(Inputs(spark, data_dir).csv_points(), n_rows)


def resample_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample CSV series of any frequency to seven-day means, with bins aligned to each series' first day."""
    return csv_series.resample(Inputs(spark, data_dir).csv_points(), bin_days=7)


def mask_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' weekly values before and after masking or correction by the anomaly windows."""
    return (
        Inputs(spark, data_dir)
        .adjusted_grid()
        .select("series_id", "ts", "y", "y_adj", "n_windows")
    )


def scale_by_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each series by its maximum so that lag and trend coefficients have similar magnitudes."""
    return series.scale_to_peak(Inputs(spark, data_dir).grid()).select(
        "series_id", "ts", "scale", "y_scaled"
    )


def lag_mean_1_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each week's autoregressive feature: mean adjusted sales over the previous four weeks."""
    lagged_df = series.with_lag_mean(Inputs(spark, data_dir).adjusted_grid())
    return lagged_df.select("series_id", "ts", "n_lags", "lag_mean")


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weeks before, during and after Easter and Thanksgiving for each series."""
    inputs = Inputs(spark, data_dir)
    weeks_df = inputs.grid().select("series_id", "ts")
    return features.with_event_flags(
        weeks_df, inputs.events(), ["easter", "thanksgiving"]
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 56 features per series and week: intercept, growth, four holiday flags and 25 yearly Fourier pairs."""
    inputs = Inputs(spark, data_dir)
    features_df = features.with_feature_vector(
        inputs.grid(), inputs.events(), yearly_order=25, decimals=9
    )
    return features_df.select("series_id", "ts", "features")


def changepoint_hinges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hinge features per series and week: years elapsed since each candidate trend changepoint."""
    hinges_df = features.with_candidate_hinges(
        Inputs(spark, data_dir).grid(), LIGHT_CHANGEPOINTS
    )
    return hinges_df.select(
        "series_id", "ts", "n_candidates", "last_candidate", "hinges"
    )


def rolling_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test date ranges of each series' backtest splits for 12- and 8-week horizons."""
    reports_df = series.on_grid_reports(Inputs(spark, data_dir).read("weekly_series"))
    return split_dates(reports_df, [TWELVE_WEEK_PLAN, EIGHT_WEEK_PLAN])
