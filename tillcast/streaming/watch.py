"""Entry points that run the streaming jobs on landing folders.

Without an `interval`, each job processes the available files and returns its output table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.inputs import Inputs
from tillcast.settings import AS_OF, SalesScope
from tillcast.sources.folders import OutputFolder
from tillcast.streaming import csv_ingest, sales, series
from tillcast.streaming.landing import read_landing
from tillcast.streaming.monitor import AccuracyMonitor


def watch_postings(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    as_of: date = AS_OF,
    interval: str | None = None,
) -> DataFrame:
    """Update weekly sales per customer group and department as daily sales files arrive."""
    postings_df = read_landing(spark, landing_dir, "sales_daily")
    output = OutputFolder(spark, output_dir)
    dims = Inputs(spark, data_dir).dimensions()
    sales.start_weekly_sales(
        postings_df, dims, SalesScope(as_of), output, interval
    ).awaitTermination()
    return sales.current_weekly_sales(output)


def watch_csv_lines(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Ingest CSV series and update per-file statistics as lines arrive."""
    lines_df = read_landing(spark, landing_dir, "csv_lines")
    output = OutputFolder(spark, output_dir)
    csv_ingest.start_csv_ingest(lines_df, output, interval).awaitTermination()
    return csv_ingest.file_accounts(output)


def watch_series(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest value per series and week as reports and restatements arrive."""
    reports_df = read_landing(spark, landing_dir, "weekly_series")
    output = OutputFolder(spark, output_dir)
    series.start_series_upsert(reports_df, output, interval).awaitTermination()
    return series.current_series_weeks(output)


def watch_trend_forecasts(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Recompute a series' twelve-week trend forecast whenever it receives new reports."""
    reports_df = read_landing(spark, landing_dir, "weekly_series")
    output = OutputFolder(spark, output_dir)
    windows_df = Inputs(spark, data_dir).read("anomaly_windows")
    series.start_trend_forecasts(
        reports_df, windows_df, output, interval
    ).awaitTermination()
    return series.current_trend_forecasts(output)


def watch_accuracy(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str,
    train_end: date = AccuracyMonitor.train_end,
    interval: str | None = None,
) -> DataFrame:
    """Issue seasonal forecasts, then evaluate them against incoming reports and update alerts."""
    inputs = Inputs(spark, data_dir)
    monitor = AccuracyMonitor(OutputFolder(spark, output_dir), train_end)
    monitor.issue_forecasts(inputs.adjusted_grid(), inputs.events())
    reports_df = read_landing(spark, landing_dir, "weekly_series")
    monitor.start(
        reports_df, inputs.read("anomaly_windows"), interval
    ).awaitTermination()
    return monitor.alerts()
