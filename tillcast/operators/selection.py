"""Select the best model config for each series by mean backtest error."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.models.configs import ModelConfig, resolve_configs
from tillcast.operators.fitting import backtest
from tillcast.operators.metrics import DEGRADATION_RATIO, mean_errors, with_test_metrics
from tillcast.operators.series import repartition_by_series
from tillcast.settings import SERIES_KEY, TWELVE_WEEK_PLAN, SplitPlan

SELECTION_METRICS = ("test_mape", "test_rmse", "mae", "medae", "medape")

# Relative tolerance within which errors differ only by floating-point rounding.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SelectionConfig:
    """Model selection settings: candidate configs, metric column, split plan and tie tolerance."""

    configs: tuple[ModelConfig, ...]
    metric: str = "test_mape"
    plan: SplitPlan = TWELVE_WEEK_PLAN
    tie: float = 0.0

    @classmethod
    def of(
        cls,
        configs: Iterable,
        metric: str = "mape",
        plan: SplitPlan = TWELVE_WEEK_PLAN,
        tie: float = 0.0,
    ) -> SelectionConfig:
        """Validate a job's options and build a selection config from them."""
        return cls(
            tuple(resolve_configs(configs)), resolve_selection_metric(metric), plan, tie
        )


def resolve_selection_metric(name: str) -> str:
    """Return the column name for a selection metric; 'mape' and 'rmse' are aliases for the test metrics."""
    column = (
        f"test_{name.lower()}" if name.lower() in ("mape", "rmse") else name.lower()
    )
    if column not in SELECTION_METRICS:
        raise ValueError(
            f"Unknown selection metric {name!r}; choose one of {SELECTION_METRICS}"
        )
    return column


def flag_best_config(
    errors: DataFrame,
    metric: str,
    keys: Sequence[str] = SERIES_KEY,
    tie: float = 0.0,
    flag: str = "is_best",
) -> DataFrame:
    """Flag the rows of the config with the lowest `metric` in each series.

    Values within relative tolerance `tie` of the minimum are tied, and ties are broken by ascending config
    name. No row is flagged for a series whose values are all null.
    """
    series_window = Window.partitionBy(*keys)
    candidate_name = F.when(
        F.col(metric) <= F.col("least") * (1 + tie), F.col("config_name")
    )
    return (
        errors.withColumn("least", F.min(metric).over(series_window))
        .withColumn(
            flag,
            F.col("config_name").eqNullSafe(F.min(candidate_name).over(series_window)),
        )
        .drop("least")
    )


def best_configs(errors: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Reduce `mean_errors` to one row per series, with the best configs by MAPE and by RMSE and their metrics."""
    flagged = flag_best_config(errors, "test_mape", keys, TIE_TOLERANCE, "by_mape")
    flagged = flag_best_config(flagged, "test_rmse", keys, TIE_TOLERANCE, "by_rmse")
    output_cols = {
        "best_by_mape": ("by_mape", "config_name"),
        "best_mape": ("by_mape", "test_mape"),
        "best_by_rmse": ("by_rmse", "config_name"),
        "best_rmse": ("by_rmse", "test_rmse"),
        "rmse_winner_mape": ("by_rmse", "test_mape"),
    }
    return flagged.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col(flag), F.col(value))).alias(name)
            for name, (flag, value) in output_cols.items()
        )
    )


def registry_rows(
    errors: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    metric: str = "test_mape",
    tie: float = 0.0,
) -> DataFrame:
    """Build registry rows from `mean_errors`: each series' best `config_name`, with `mean_mape` and `mean_rmse`."""
    best = flag_best_config(errors, metric, keys, tie).filter("is_best")
    return best.select(
        *keys,
        "config_name",
        F.col("test_mape").alias("mean_mape"),
        F.col("test_rmse").alias("mean_rmse"),
    )


def choose_configs(
    histories: DataFrame, selection: SelectionConfig, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Backtest the candidate configs and return registry rows, without persisting the backtest results."""
    folds = with_test_metrics(
        backtest(histories, selection.configs, selection.plan, keys)
    )
    return registry_rows(
        mean_errors(folds, keys), keys, selection.metric, selection.tie
    )


def config_table(
    spark: SparkSession, selection: SelectionConfig, label: str
) -> DataFrame:
    """Serialize a selection to one row per config, with `label` in `choice` and `settings` and `plan` as JSON."""
    shared_fields = {
        "metric": selection.metric,
        "plan": json.dumps(asdict(selection.plan)),
        "tie": float(selection.tie),
    }
    rows = [
        {
            "choice": label,
            "config_name": config.name,
            "settings": json.dumps(asdict(config)),
            **shared_fields,
        }
        for config in selection.configs
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(1)


def parse_selections(config_rows: DataFrame) -> dict[str, SelectionConfig]:
    """Deserialize `config_table` rows into selection configs, keyed by label."""
    rows = sorted(
        config_rows.select(
            "choice", "metric", "plan", "tie", "config_name", "settings"
        ).collect()
    )
    selections = {}
    for (label, metric, plan, tie), group_rows in groupby(
        rows, key=lambda row: row[:4]
    ):
        configs = tuple(
            ModelConfig.from_settings(json.loads(row.settings)) for row in group_rows
        )
        selections[label] = SelectionConfig(
            configs, metric, SplitPlan(**json.loads(plan)), tie
        )
    return selections


def best_config_folds(
    scored_folds: DataFrame, metric: str, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the folds of each series' best config. Uses window functions, as a self-join would fit models twice."""
    folds = repartition_by_series(scored_folds, keys).withColumn(
        "mean_error", F.avg(metric).over(Window.partitionBy(*keys, "config_name"))
    )
    return (
        flag_best_config(folds, "mean_error", keys, TIE_TOLERANCE)
        .filter("is_best")
        .drop("mean_error", "is_best")
    )


def detect_accuracy_degradation(
    errors: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    ratio: float = DEGRADATION_RATIO,
) -> DataFrame:
    """For each series' best config by MAPE, set `alert` if the latest split's MAPE exceeds `ratio * earlier_mape`."""
    latest_mape = F.col("latest_mape")
    earlier_mape = F.col("earlier_mape")
    best = flag_best_config(errors, "test_mape", keys, TIE_TOLERANCE).filter("is_best")
    return best.select(
        *keys,
        "config_name",
        latest_mape,
        earlier_mape,
        F.try_divide(latest_mape, earlier_mape).alias("ratio"),
        F.coalesce(latest_mape > ratio * earlier_mape, F.lit(False)).alias("alert"),
    )
