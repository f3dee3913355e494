"""Scoring issued forecasts against the actual values as they stream in."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.models.configs import SEASONAL
from tillcast.operators.fitting import HAS_FIT, collect_histories, fit_whole_series
from tillcast.operators.scoring import week_sequence, score_weeks
from tillcast.operators.series import apply_anomaly_windows, on_grid_reports
from tillcast.session import cached
from tillcast.sources.folders import OutputFolder
from tillcast.sources.stored import StoredTable
from tillcast.streaming.landing import start_foreach_batch


@dataclass(frozen=True)
class AccuracyMonitor:
    """Watches the forecasts made after the week `train_end`; use a new output folder for the next ones.

    A series raises an alert once its live MAPE exceeds `alert_ratio` times the MAPE of its training weeks.
    """

    out: OutputFolder
    train_end: date = date(2021, 12, 18)
    horizon: int = 12
    alert_ratio: float = 2.0

    @property
    def weeks(self) -> list[date]:
        """The weeks that are forecast."""
        return [
            self.train_end + timedelta(weeks=step + 1) for step in range(self.horizon)
        ]

    def issue_forecasts(self, adjusted_grid: DataFrame, events: DataFrame) -> None:
        """Store the seasonal model's `issued_forecasts` and quiet `alerts`, unless they are there already."""

        def forecasts() -> DataFrame:
            histories = collect_histories(
                adjusted_grid.filter(F.col("ts") <= self.train_end), events
            )
            models = fit_whole_series(
                histories, [SEASONAL], figures=["train_mape"]
            ).filter(HAS_FIT)
            scored = score_weeks(
                models,
                week_sequence(F.lit(self.weeks[0]), F.lit(self.weeks[-1])),
                events,
            )
            return scored.select("series_id", "ts", "forecast", "train_mape")

        label = f"{self.train_end}-{self.horizon}"
        issued = self.out.table("issued_forecasts")
        if issued.version and not issued.has(label):
            raise ValueError(f"{self.out.path} already monitors other forecasts")
        unscored = issued.replace_once(label, forecasts).withColumn(
            "y_adj", F.lit(None).cast("double")
        )
        self._alerts_table().replace_once(label, lambda: self._alert_rows(unscored))

    def start(
        self, reports: DataFrame, windows: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Keep `alerts` current for every series that reports or restates one of the forecast weeks.

        The stream's state is the latest load of those weeks: one row of fixed size per series.
        """
        issued = self.out.table("issued_forecasts").read()
        alerts = self._alerts_table()
        latest_loads = [
            F.struct(
                F.lit(week).alias("ts"),
                F.max_by("y", F.when(F.col("ts") == week, F.col("loaded_ts"))).alias(
                    "y"
                ),
            )
            for week in self.weeks
        ]
        actuals = (
            on_grid_reports(reports)
            .filter(F.col("ts").between(self.weeks[0], self.weeks[-1]))
            .groupBy("series_id")
            .agg(F.array(*latest_loads).alias("actuals"))
        )

        def store(batch: DataFrame, label: str) -> None:
            with cached(batch):
                # The state is committed only if the batch is computed, also when its write is then skipped.
                if batch.count():
                    adjusted = apply_anomaly_windows(
                        batch.select("series_id", F.inline("actuals")), windows
                    )
                    alerts.upsert(
                        self._alert_rows(adjusted.join(issued, ["series_id", "ts"])),
                        label,
                    )

        return start_foreach_batch(
            actuals, self.out, "accuracy_monitor", store, interval
        )

    def alerts(self) -> DataFrame:
        """One row per forecast series with its live and training MAPE, and `alert`."""
        return self._alerts_table().read()

    def _alerts_table(self) -> StoredTable:
        return self.out.table("alerts", ["series_id"])

    def _alert_rows(self, weeks: DataFrame) -> DataFrame:
        share = F.abs(F.try_divide(F.col("y_adj") - F.col("forecast"), "y_adj"))
        is_worse = F.col("live_mape") > self.alert_ratio * F.col("train_mape")
        return (
            weeks.groupBy("series_id")
            .agg(
                F.count(share).cast("int").alias("n_scored"),
                (100 * F.avg(share)).alias("live_mape"),
                F.max("train_mape").alias("train_mape"),
            )
            .withColumn("alert", F.coalesce(is_worse, F.lit(False)))
        )
