"""Forecasting phase one: maintain a registry of the best config for each series.

All series are backtested annually. Between annual runs, only degraded and new series are backtested.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.registry import ModelRegistry, initial_registry_label
from tillcast.models.configs import (
    LEAST_SQUARES_MODELS,
    MARKET_CONFIGS,
    ChangepointConfig,
    ModelConfig,
    resolve_configs,
)
from tillcast.operators.comparisons import metric_summary, select_configs_by_metric
from tillcast.operators.fitting import backtest, extra_history_columns
from tillcast.operators.metrics import (
    DEGRADATION_RATIO,
    mean_errors,
    split_metrics,
    with_test_metrics,
)
from tillcast.operators.selection import (
    TIE_TOLERANCE,
    SelectionConfig,
    choose_configs,
    flag_best_config,
    registry_rows,
)
from tillcast.plans.inputs import Inputs
from tillcast.session import checkpointed
from tillcast.settings import SERIES_KEY, TWELVE_WEEK_PLAN, SplitPlan
from tillcast.sources.folders import OutputFolder, fingerprint
from tillcast.sources.schemas import SERIES_TABLES
from tillcast.sources.stored import StoredTable

# If no registry exists yet, reselection initializes one from the data available at this cutoff.
FIRST_SELECTION_CUTOFF = datetime(2021, 9, 15, tzinfo=UTC)


def annual_model_selection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configs: Iterable[str | ModelConfig] = tuple(MARKET_CONFIGS),
    metric: str = "mape",
    plan: SplitPlan = TWELVE_WEEK_PLAN,
) -> DataFrame:
    """Backtest the enabled configs on every reported series and record the best config per series in `registry`.

    The registry stores the configs, the metric and the split `plan`, whose horizon downstream jobs also use.
    Returns the mean errors per series and config; `n_splits` counts the splits with a MAPE.
    """
    selection = SelectionConfig.of(configs, metric, plan)
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    histories = output.table("histories")
    source_hash = fingerprint(
        inputs.stamp(*SERIES_TABLES), extra_history_columns(selection.configs)
    )
    histories.replace_once(
        source_hash, lambda: inputs.histories(configs=selection.configs)
    )
    return flag_best_config(
        select_models(histories, output, selection), selection.metric
    ).select(
        "series_id",
        "config_name",
        F.col("n_scored_splits").alias("n_splits"),
        F.col("test_mape").alias("mean_mape"),
        F.col("test_rmse").alias("mean_rmse"),
        "is_best",
    )


def select_models(
    histories: StoredTable,
    output: OutputFolder,
    selection: SelectionConfig,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Run model selection and write `split_metrics`, `too_short_series`, `troubled_fits`, `configs` and `registry`.

    The registry is written last. Configs with the same changepoints are backtested and stored as a group, and a
    rerun after an interruption skips the groups already stored. Returns the mean errors per series and config.
    """
    config_groups: dict[ChangepointConfig | None, list[ModelConfig]] = {}
    for config in selection.configs:
        config_groups.setdefault(config.changepoints, []).append(config)
    series = histories.read()
    metrics_table = output.table("split_metrics")
    plan = selection.plan
    run_id = fingerprint(histories.labels, selection.configs, plan)
    for group_index, group in enumerate(config_groups.values()):
        label = f"{run_id}-{group_index}"
        if not metrics_table.has(label):
            write_metrics = (
                metrics_table.append if group_index else metrics_table.replace
            )
            write_metrics(
                split_metrics(
                    with_test_metrics(backtest(series, group, plan, keys)), keys
                ),
                label,
            )

    metrics = metrics_table.read()
    registry = ModelRegistry(output, keys)
    selection_id = fingerprint(run_id, selection)
    errors = mean_errors(metrics, keys)
    if not registry.choices.has(selection_id):
        fit_issues = metrics.filter("status != 'fitted'")
        output.write_all(
            too_short_series=series.select(*keys, "n_weeks").filter(
                F.col("n_weeks") < plan.shortest_series
            ),
            troubled_fits=fit_issues.select(
                *keys, "config_name", "split_num", "n_train", "status"
            ),
        )
        registry.replace(
            registry_rows(errors, keys, selection.metric, selection.tie),
            selection,
            selection_id,
        )
    return errors


def reselection_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configs: Iterable[str | ModelConfig] | None = None,
    first_selection: datetime | None = FIRST_SELECTION_CUTOFF,
) -> DataFrame:
    """Run model selection for degraded and new series, and upsert the results into the registry.

    Uses the splits, metric and, unless overridden, `configs` stored with the registry. If the output folder has
    no registry, one is initialized by selecting between SK0 and SK1.

    A series is degraded if its config's MAPE on the latest split exceeds 1.5 times the registered mean.
    Returns the registry with each series' `action` ('kept', 'reselected' or 'added') and previous config and MAPE.
    Decisions are persisted to `registry_review` before the upsert, so reruns are idempotent.
    """
    overrides = {} if configs is None else {"configs": tuple(resolve_configs(configs))}
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    registry = ModelRegistry(output)
    review_table = output.table("registry_review")
    base_selection, *_ = registry.selections() or [
        SelectionConfig(LEAST_SQUARES_MODELS, tie=TIE_TOLERANCE)
    ]
    selection = replace(base_selection, **overrides)
    known_configs = registry.configs(*selection.configs)
    if not registry.choices.version:
        initial_choices = choose_configs(
            inputs.histories(first_selection, configs=known_configs), selection
        )
        registry.replace(initial_choices, selection, initial_registry_label(selection))

    run_id = fingerprint(inputs.stamp(*SERIES_TABLES), selection)
    if not registry.choices.has(run_id):
        old_choices = registry.choices.read()
        decisions = review_table.replace_once(
            f"{run_id}-{registry.choices.version}",
            lambda: _check_model_degradation(
                old_choices,
                inputs.histories(configs=known_configs),
                known_configs,
                selection,
            ),
        )
        registry.upsert(
            decisions.filter("action != 'kept'").select(old_choices.columns),
            selection,
            run_id,
        )
    review = review_table.read().select(
        "series_id", "action", "old_config", "old_mape", "latest_mape"
    )
    return (
        registry.choices.read()
        .join(review, "series_id")
        .select(
            "series_id",
            "action",
            "config_name",
            "mean_mape",
            "old_config",
            "old_mape",
            "latest_mape",
        )
    )


def selection_metric_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configs: Iterable[str | ModelConfig] = tuple(MARKET_CONFIGS),
    plan: SplitPlan = TWELVE_WEEK_PLAN,
) -> DataFrame:
    """Compare selection metrics by evaluating the config each one selects per series on a holdout split.

    Writes and returns `metric_picks`. Also writes `metric_summary`, with each metric's wins per config and
    median error.
    """
    configs = resolve_configs(configs)
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    picks = output.write(
        "metric_picks",
        select_configs_by_metric(inputs.histories(configs=configs), configs, plan),
    )
    output.write("metric_summary", metric_summary(picks))
    return picks


def _check_model_degradation(
    choices: DataFrame,
    histories: DataFrame,
    known_configs: Sequence[ModelConfig],
    selection: SelectionConfig,
) -> DataFrame:
    """Detect degradation with one fit per registered series, then fully backtest only degraded and new series."""
    histories = checkpointed(histories)
    registered = histories.join(choices.select("series_id", "config_name"), "series_id")
    latest = with_test_metrics(
        backtest(
            registered,
            known_configs,
            replace(selection.plan, max_splits=1, most_recent=True),
        )
    )
    rename_map = {
        "config_name": "old_config",
        "mean_mape": "old_mape",
        "mean_rmse": "old_rmse",
    }
    model_status = checkpointed(
        choices.withColumnsRenamed(rename_map)
        .join(
            latest.select("series_id", F.col("test_mape").alias("latest_mape")),
            "series_id",
            "left",
        )
        .withColumn(
            "has_worsened", F.col("latest_mape") > DEGRADATION_RATIO * F.col("old_mape")
        )
    )
    series_to_backtest = histories.join(
        model_status.filter("has_worsened IS NOT TRUE"), "series_id", "left_anti"
    )
    action = (
        F.when(F.col("old_config").isNull(), "added")
        .when(F.col("has_worsened"), "reselected")
        .otherwise("kept")
    )
    return (
        model_status.join(
            choose_configs(series_to_backtest, selection), "series_id", "full"
        )
        .withColumns(
            {
                "action": action,
                **{new: F.coalesce(new, old) for new, old in rename_map.items()},
            }
        )
        .drop("has_worsened")
    )
