"""Model registry holding each series' selected config, the config definitions and the selection settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.models.configs import MARKET_CONFIGS, ModelConfig
from tillcast.operators.selection import SelectionConfig, config_table, parse_selections
from tillcast.settings import SERIES_KEY
from tillcast.sources.folders import OutputFolder, fingerprint
from tillcast.sources.stored import StoredTable


def registry_table(out: OutputFolder, keys: Sequence[str] = SERIES_KEY) -> StoredTable:
    """Return the registry table: one row per series with its `config_name`, `mean_mape` and `mean_rmse`."""
    return out.table("registry", keys)


class ModelRegistry:
    """Manages the `registry` and `configs` tables, which let later sessions retrain and reselect models.

    Every registry write has matching rows in `configs` under the same label. Those are written first, so every
    label in the registry still has its configs after an interrupted run.
    """

    def __init__(self, out: OutputFolder, keys: Sequence[str] = SERIES_KEY) -> None:
        self.choices = registry_table(out, keys)
        self._configs = out.table("configs")
        self._selections: dict[str, SelectionConfig] = {}

    def replace(self, df: DataFrame, selection: SelectionConfig, label: str) -> None:
        """Overwrite the registry with `df`."""
        self._describe(selection, label)
        self.choices.replace(df, label)

    def upsert(self, df: DataFrame, selection: SelectionConfig, label: str) -> None:
        """Upsert the selected configs for the series in `df`."""
        self._describe(selection, label)
        self.choices.upsert(df, label)

    def selections(self) -> list[SelectionConfig]:
        """Return the selection settings of each write, oldest first. A manually written registry has none."""
        labels = self.choices.labels
        if not set(labels) <= self._selections.keys() and self._configs.version:
            self._selections |= parse_selections(
                self._configs.read().filter(F.col("choice").isin(labels))
            )
        return [
            self._selections[label] for label in labels if label in self._selections
        ]

    def configs(self, *extra_configs: ModelConfig) -> list[ModelConfig]:
        """Return the stored configs, `extra_configs`, and any default candidates they do not override by name."""
        by_name = {
            config.name: config
            for selection in self.selections()
            for config in selection.configs
        }
        if conflicts := [
            config.name
            for config in extra_configs
            if by_name.setdefault(config.name, config) != config
        ]:
            raise ValueError(
                f"The registry has other settings under the names {conflicts}; rename them or select anew"
            )
        return list((MARKET_CONFIGS | by_name).values())

    def _describe(self, selection: SelectionConfig, label: str) -> None:
        self._configs.append(config_table(self._configs.spark, selection, label), label)
        self._selections[label] = selection


def initial_registry_label(selection: SelectionConfig) -> str:
    """Return the label used when a job bootstraps a missing registry."""
    return f"first-{fingerprint(selection)}"
