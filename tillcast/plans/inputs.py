"""Input tables and preprocessed datasets shared by queries and jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.configs import ModelConfig
from tillcast.operators.csv_series import filter_valid_lines, parse_lines
from tillcast.operators.fitting import collect_histories
from tillcast.operators.products import Products
from tillcast.operators.scope import Dimensions
from tillcast.operators.series import (
    apply_anomaly_windows,
    get_latest_values,
    regular_grid,
)
from tillcast.sources.folders import InputFolder


class Inputs(InputFolder):
    """An input folder with accessors for its tables and the datasets derived from them."""

    def sales(self) -> DataFrame:
        """Read the daily sales table."""
        return self.read("sales_daily")

    def events(self) -> DataFrame:
        """Read the holiday events table."""
        return self.read("holiday_events")

    def csv_points(self) -> DataFrame:
        """Parse the CSV lines and return the valid date-value records."""
        return filter_valid_lines(parse_lines(self.read("csv_lines")))

    def products(self) -> Products:
        """Read the article master and its merchandise hierarchy."""
        return Products(self.read("article"), self.read("mch_hierarchy"))

    def dimensions(self) -> Dimensions:
        """Read the dimension tables that daily sales are joined to."""
        return Dimensions(
            self.read("corp_calendar"),
            self.products(),
            self.read("site_hierarchy"),
            self.read("banner_profiles"),
        )

    def grid(self, loaded_before: datetime | None = None) -> DataFrame:
        """Return the latest reported values on a regular weekly grid, optionally as of an earlier load time."""
        reports = self.read("weekly_series")
        if loaded_before is not None:
            reports = reports.filter(F.col("loaded_ts") < loaded_before)
        return regular_grid(get_latest_values(reports))

    def adjusted_grid(self, loaded_before: datetime | None = None) -> DataFrame:
        """Return the weekly grid with anomaly windows applied."""
        return apply_anomaly_windows(
            self.grid(loaded_before), self.read("anomaly_windows")
        )

    def histories(
        self,
        loaded_before: datetime | None = None,
        also: Sequence[str] = (),
        configs: Sequence[ModelConfig] = (),
    ) -> DataFrame:
        """Aggregate the adjusted grid into one row per series for model fitting."""
        return collect_histories(
            self.adjusted_grid(loaded_before), self.events(), also=also, configs=configs
        )
