"""Streaming upserts of weekly series values and their trend forecasts.

Reports can arrive arbitrarily late, so the full history must be retained. It is kept in a stored table because
streaming state would grow without bound. Each batch reads only the Parquet pages containing its weeks and series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.series import (
    apply_anomaly_windows,
    off_grid_reports,
    on_grid_reports,
)
from tillcast.operators.trend import trend_forecasts
from tillcast.session import run_concurrently
from tillcast.settings import TWELVE_WEEK_PLAN
from tillcast.sources.folders import OutputFolder
from tillcast.sources.stored import StoredTable
from tillcast.streaming.landing import start_foreach_batch


def start_series_upsert(
    reports_df: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest report per series and week into `series_weeks`.

    Reports dated off the weekly grid are quarantined in `off_grid_reports`.
    """
    weeks_table = _weeks_table(output)
    quarantine_table = output.table("off_grid_reports")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run_concurrently(
            output.spark,
            lambda: _upsert_reports(weeks_table, batch_df, label),
            lambda: quarantine_table.append(off_grid_reports(batch_df), label),
        )

    return start_foreach_batch(
        reports_df, output, "series_upsert", process_batch, interval
    )


def start_trend_forecasts(
    reports_df: DataFrame,
    windows_df: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
    horizon: int = TWELVE_WEEK_PLAN.horizon,
) -> StreamingQuery:
    """Upsert reports into `series_weeks` and recompute all `trend_forecasts` for the series in each micro-batch."""
    weeks_table = _weeks_table(output)
    forecasts_table = _forecasts_table(output)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _upsert_reports(weeks_table, batch_df, label)
        history_df = weeks_table.look_up(
            on_grid_reports(batch_df).select("series_id").distinct()
        )
        forecasts_table.upsert(
            trend_forecasts(apply_anomaly_windows(history_df, windows_df), horizon),
            label,
        )

    return start_foreach_batch(
        reports_df, output, "trend_forecasts", process_batch, interval
    )


def current_series_weeks(output: OutputFolder) -> DataFrame:
    """Return the current `y` and the first and latest load timestamps for each reported series and week."""
    return _weeks_table(output).read()


def current_trend_forecasts(output: OutputFolder) -> DataFrame:
    """Return the latest forecasts, excluding the empty ones stored for series with fewer than two values."""
    return _forecasts_table(output).read().filter("n_weeks >= 2")


def _upsert_reports(
    weeks_table: StoredTable, reports_df: DataFrame, label: str
) -> None:
    """Upsert reports, keeping the value with the latest `loaded_ts` per key regardless of batch order."""
    agg_exprs = [
        F.max_by("y", "loaded_ts").alias("y"),
        F.max("loaded_ts").alias("loaded_ts"),
        F.min("first_loaded_ts").alias("first_loaded_ts"),
    ]
    updates_df = on_grid_reports(reports_df).withColumn(
        "first_loaded_ts", F.col("loaded_ts")
    )
    weeks_table.merge(
        updates_df.groupBy(weeks_table.key).agg(*agg_exprs), agg_exprs, label
    )


def _weeks_table(output: OutputFolder) -> StoredTable:
    return output.table(
        "series_weeks", ["series_id", "ts"], dated_by="ts", series_by="series_id"
    )


def _forecasts_table(output: OutputFolder) -> StoredTable:
    return output.table("trend_forecasts", ["series_id"])
