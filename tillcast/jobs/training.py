"""Forecasting phases two and three: retrain the selected models and publish their forecasts."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.weeks import add_weeks
from tillcast.jobs.registry import ModelRegistry, initial_registry_label
from tillcast.models.configs import LEAST_SQUARES_MODELS, MARKET_CONFIGS, ModelConfig
from tillcast.models.task import DEFAULT_COVERAGE, validate_coverage
from tillcast.operators.fitting import explode_coefficients, train_selected_models
from tillcast.operators.scoring import (
    future_weeks,
    week_sequence,
    forecast_ahead,
    score_weeks,
)
from tillcast.operators.selection import TIE_TOLERANCE, SelectionConfig, choose_configs
from tillcast.plans.inputs import Inputs
from tillcast.session import checkpointed
from tillcast.settings import SERIES_KEY, TWELVE_WEEK_PLAN, SplitPlan
from tillcast.sources.folders import OutputFolder, fingerprint
from tillcast.sources.schemas import SERIES_TABLES
from tillcast.sources.stored import StoredTable

logger = logging.getLogger(__name__)

# One run on the data available four weeks before the snapshot, then one on all data.
PUBLISHING_CUTOFFS = (datetime(2022, 2, 16, tzinfo=UTC), None)

# Likewise for prediction intervals; the first cutoff is early enough for its twelve forecast weeks to have actuals.
INTERVAL_CUTOFFS = (datetime(2021, 12, 22, tzinfo=UTC), None)


class TrainingResult(NamedTuple):
    """Persisted models with their training histories, selected configs and forecast horizon in weeks."""

    models: DataFrame
    histories: DataFrame
    choices: DataFrame
    horizon: int


class _PublishingRun(NamedTuple):
    """Parts of a publishing run's label: its latest load timestamp in microseconds, cutoff hash and input hash."""

    latest_load: str
    cutoff: str
    inputs: str


def model_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    configs: Iterable[str | ModelConfig] = LEAST_SQUARES_MODELS,
) -> DataFrame:
    """Refit each series using its config as stored in the registry, and overwrite the `models` table.

    If the output folder has no registry, one is initialized by selecting among `configs`. Series left without a
    model are listed in `series_without_model`, and refits that failed or did not converge in `troubled_refits`.
    Returns the stored coefficients, one row per term.
    """
    default_selection = SelectionConfig.of(configs, tie=TIE_TOLERANCE)
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    coefficients = explode_coefficients(
        train_models(inputs, output, default_selection).models
    )
    return coefficients.select(
        "series_id", "term", "config_name", "coef", "n_weeks", "first_ts", "last_ts"
    )


def forecast_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose the stored models' fitted values and twelve-week forecasts into trend, seasonality and holidays.

    Models are trained only if the output folder has none. The components of a gamma model sum to the
    reciprocal of its forecast.
    """
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    models_table = output.table("models")
    default_selection = SelectionConfig(LEAST_SQUARES_MODELS, tie=TIE_TOLERANCE)
    models = (
        models_table.read()
        if models_table.version
        else train_models(inputs, output, default_selection).models
    )
    weeks = week_sequence(
        F.col("first_ts"), add_weeks("last_ts", TWELVE_WEEK_PLAN.horizon)
    )
    is_future = (F.col("ts") > F.col("last_ts")).alias("is_future")
    scored = score_weeks(models, weeks, inputs.events())
    return scored.select(
        "series_id", "ts", is_future, "trend", "yearly", "holiday", "forecast"
    )


def forecast_publish_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = PUBLISHING_CUTOFFS,
    configs: Iterable[str | ModelConfig] = LEAST_SQUARES_MODELS,
    allow_older: bool = False,
) -> DataFrame:
    """For each cutoff in order, retrain on the reports loaded before it and publish the forecasts.

    A cutoff of None includes all reports. Each run upserts into `published_forecasts` by series and week in a
    single write, and is skipped if it already completed with the same tables and registry. A run on older data
    than a previous run is rejected unless `allow_older` is set. Returns the published table.
    """
    default_selection = SelectionConfig.of(configs, tie=TIE_TOLERANCE)
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    published = published_table(output)
    registry_labels = ModelRegistry(output).choices.labels or [
        initial_registry_label(default_selection)
    ]
    for cutoff, label in _iter_pending_runs(
        inputs, published, cutoffs, registry_labels, allow_older
    ):
        trained = train_models(inputs, output, default_selection, cutoff)
        forecasts = forecast_ahead(
            trained.models, inputs.events(), trained.horizon
        ).select(
            *published.key,
            F.lit(len(published.labels) + 1).alias("run_num"),
            *("config_name", "train_end_date", "forecast_step", "forecast"),
        )
        published.upsert(forecasts, label)
    return published.read()


def forecast_interval_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime | None] = INTERVAL_CUTOFFS,
    coverage: float = DEFAULT_COVERAGE,
    configs: Iterable[str | ModelConfig] = tuple(MARKET_CONFIGS),
) -> DataFrame:
    """For each cutoff in order, retrain and append the forecasts and their prediction intervals to `interval_runs`.

    Bounds come from the jackknife errors of a model's training weeks; bounds and forecast are null if the refit
    failed. A run on unchanged tables is skipped. A run at an existing cutoff with changed tables or `coverage`
    supersedes the earlier run, and a run at a new cutoff is added under the next `run_num`. Returns the latest
    run for each cutoff, joined to the current `actual` values.
    """
    validate_coverage(coverage)
    default_selection = SelectionConfig.of(configs)
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    output = OutputFolder(spark, output_dir)
    runs = output.table("interval_runs")
    registry_labels = ModelRegistry(output).choices.labels or [
        initial_registry_label(default_selection)
    ]
    for cutoff, label in _iter_pending_runs(
        inputs, runs, cutoffs, (registry_labels, coverage), allow_older=True
    ):
        trained = train_models(inputs, output, default_selection, cutoff, coverage)
        weeks = future_weeks(trained.histories, trained.horizon).join(
            trained.choices.drop("mean_mape"), "series_id"
        )
        forecasts = forecast_ahead(
            trained.models, inputs.events(), trained.horizon
        ).drop("config_name")
        intervals = weeks.join(
            forecasts, ["series_id", "forecast_step", "ts"], "left"
        ).drop("train_end_date")
        runs.append(intervals.withColumn("run", F.lit(label)), label)

    latest_by_cutoff = list(
        {
            _PublishingRun(*label.split("_")).cutoff: label for label in runs.labels
        }.values()
    )
    run_num = (
        F.array_position(F.lit(latest_by_cutoff), F.col("run"))
        .cast("int")
        .alias("run_num")
    )
    latest_runs = runs.read().filter(F.col("run").isin(latest_by_cutoff))
    actuals = inputs.adjusted_grid().selectExpr("series_id", "ts", "y_adj AS actual")
    return latest_runs.join(actuals, ["series_id", "ts"], "left").select(
        run_num, *latest_runs.drop("run").columns, "actual"
    )


def published_table(output: OutputFolder) -> StoredTable:
    """Return the published forecasts table, which holds the latest published forecast for each series and week."""
    return output.table("published_forecasts", ["series_id", "ts"])


def train_models(
    inputs: Inputs,
    output: OutputFolder,
    default_selection: SelectionConfig,
    loaded_before: datetime | None = None,
    coverage: float | None = None,
) -> TrainingResult:
    """Train the registered configs on the reports loaded before the cutoff, initializing the registry if needed."""
    registry = ModelRegistry(output)
    configs = registry.configs(
        *(() if registry.choices.version else default_selection.configs)
    )
    histories = checkpointed(inputs.histories(loaded_before, configs=configs))
    if not registry.choices.version:
        registry.replace(
            choose_configs(histories, default_selection),
            default_selection,
            initial_registry_label(default_selection),
        )
    choices, (selection, *_) = registry.choices.read(), registry.selections() or [
        default_selection
    ]
    models = output.write(
        "models", train_selected_models(histories, choices, configs, coverage=coverage)
    )
    output.write_all(
        series_without_model=find_excluded_series(
            histories, choices, models, selection.plan
        ),
        troubled_refits=troubled_refits(histories, choices, models),
    )
    return TrainingResult(models, histories, choices, selection.plan.horizon)


def find_excluded_series(
    histories: DataFrame,
    choices: DataFrame,
    results: DataFrame,
    plan: SplitPlan,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return the series missing from `results`, with their length and exclusion `reason`."""
    reason = (
        F.when(F.col("config_name").isNotNull(), "fit_failed")
        .when(F.col("n_weeks") < plan.shortest_series, "too_short")
        .otherwise("no_config_chosen")
    )
    return (
        histories.join(results, list(keys), "left_anti")
        .join(choices, list(keys), "left")
        .select(*keys, "n_weeks", reason.alias("reason"))
    )


def troubled_refits(
    histories: DataFrame,
    choices: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return the series whose refit `status` is 'failed' or 'not_converged'; the latter are still forecast."""
    refits = choices.join(histories, list(keys), "left_semi").join(
        models.select(*keys, "status"), list(keys), "left"
    )
    return refits.selectExpr(
        *keys, "config_name", "ifnull(status, 'failed') AS status"
    ).filter("status != 'fitted'")


def _iter_pending_runs(
    inputs: Inputs,
    table: StoredTable,
    cutoffs: Sequence[datetime | None],
    settings: object,
    allow_older: bool,
) -> Iterator[tuple[datetime | None, str]]:
    """Yield the cutoff and label of each run not yet written to `table`.

    Unless `allow_older` is set, a stale run raises ValueError if its cutoff is last in the list. If more cutoffs
    follow, it is skipped instead, so the same list can be resubmitted unchanged.
    """
    input_hash = fingerprint(inputs.stamp(*SERIES_TABLES), settings)
    reports = inputs.read("weekly_series")
    for position, cutoff in enumerate(cutoffs, 1):
        loaded_reports = (
            reports if cutoff is None else reports.filter(F.col("loaded_ts") < cutoff)
        )
        latest_load = loaded_reports.agg(
            F.zeroifnull(F.unix_micros(F.max("loaded_ts")))
        ).first()[0]
        label = "_".join(
            _PublishingRun(
                str(latest_load),
                fingerprint(cutoff.timestamp() if cutoff else latest_load),
                input_hash,
            )
        )
        if table.has(label):
            continue
        is_stale = cutoff and any(
            int(_PublishingRun(*existing.split("_")).latest_load) > latest_load
            for existing in table.labels
        )
        if allow_older or not is_stale:
            yield cutoff, label
        elif position < len(cutoffs):
            logger.warning(
                "Passing over the cut-off %s, as newer forecasts are published", cutoff
            )
        else:
            raise ValueError(
                f"Forecasts newer than the cut-off {cutoff} are published; allow_older replaces them"
            )
