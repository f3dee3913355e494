"""End-to-end forecasting cycle: series preparation, model selection, retraining and forecasting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.registry import ModelRegistry
from tillcast.jobs.selection import select_models
from tillcast.jobs.training import find_excluded_series, troubled_refits
from tillcast.models.configs import CUSTOM_CONFIGS, MARKET_CONFIGS, ModelConfig
from tillcast.models.task import validate_coverage
from tillcast.operators.fitting import (
    collect_histories,
    extra_history_columns,
    train_selected_models,
)
from tillcast.operators.products import PRODUCT_ATTRIBUTES
from tillcast.operators.sales import weekly_totals
from tillcast.operators.scope import SITE_ATTRIBUTES
from tillcast.operators.scoring import future_weeks, forecast_ahead
from tillcast.operators.selection import TIE_TOLERANCE, SelectionConfig
from tillcast.operators.series import adjust_sales, regular_grid, sales_to_series
from tillcast.plans.inputs import Inputs
from tillcast.session import run_concurrently
from tillcast.settings import (
    AS_OF,
    DEPARTMENT_KEY,
    SERIES_KEY,
    TWELVE_WEEK_PLAN,
    SalesScope,
    SplitPlan,
)
from tillcast.sources.folders import OutputFolder, content_checksum, fingerprint
from tillcast.sources.schemas import SALES_TABLES, SERIES_TABLES

PHASES = ("prepare", "select", "train", "forecast")
SERIES_COLUMNS = ("site_num", *SITE_ATTRIBUTES, *PRODUCT_ATTRIBUTES)


def forecast_cycle_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    keys: Sequence[str] = DEPARTMENT_KEY,
    phases: Sequence[str] = PHASES,
    configs: Iterable[str | ModelConfig] = tuple(MARKET_CONFIGS),
    metric: str = "mape",
    plan: SplitPlan = TWELVE_WEEK_PLAN,
    coverage: float | None = None,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Aggregate daily sales into series by `keys`, then select a model, retrain it and forecast for each series.

    Anomaly `windows` mask or adjust weeks (see `adjust_sales`). By default, the 2020 sales surge is masked.
    If `coverage` is set, forecasts include prediction intervals.

    Each phase reads the stored output of earlier phases, so a weekly run can omit 'select'. A phase is skipped if
    its inputs are unchanged since it last completed, so an interrupted run resumes where it left off. Returns the
    output of the last requested phase.
    """
    _validate_phases(phases)
    if coverage is not None:
        validate_coverage(coverage)
    selection = SelectionConfig.of(configs, metric, plan)
    return _build_sales_cycle(
        spark,
        data_dir,
        output_dir,
        SalesScope(as_of),
        keys,
        windows,
        selection,
        coverage,
    ).run(phases)


def sales_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    keys: Sequence[str] = DEPARTMENT_KEY,
    configs: Iterable[str | ModelConfig] = tuple(MARKET_CONFIGS),
    metric: str = "mape",
    plan: SplitPlan = TWELVE_WEEK_PLAN,
    windows: DataFrame | None = None,
) -> DataFrame:
    """Run the cycle for `as_of` (default: today) and write each series' history and forecasts to `outlook`.

    Sales are adjusted using the global anomaly windows in `data_dir` plus `windows`, which can target series by
    any of the `keys`. Historical weeks have `forecast_step` 0. A series without a model keeps its rows, with null
    forecasts, and is listed in `series_without_forecast`. Every run overwrites `outlook`.
    """
    selection = SelectionConfig.of(configs, metric, plan)
    keys = list(keys)
    stored_windows = (
        Inputs(spark, data_dir).checked("anomaly_windows").read("anomaly_windows")
    )
    global_windows = stored_windows.filter("series_id IS NULL").drop("series_id")
    windows = (
        global_windows
        if windows is None
        else global_windows.unionByName(windows, allowMissingColumns=True)
    )
    cycle = _build_sales_cycle(
        spark,
        data_dir,
        output_dir,
        SalesScope(as_of or date.today()),
        keys,
        windows,
        selection,
    )
    forecasts = cycle.run(PHASES).select(*keys, "forecast_step", "forecast")

    history = cycle.series.read().selectExpr(
        *keys, "ts", "0 AS forecast_step", "y AS sales", "y_adj"
    )
    future = future_weeks(cycle.histories.read(), plan.horizon, keys).join(
        forecasts, [*keys, "forecast_step"], "left"
    )
    outlook = history.unionByName(future, allowMissingColumns=True).join(
        cycle.registry.choices.read(), keys, "left"
    )
    columns = (
        "ts",
        "forecast_step",
        "sales",
        "y_adj",
        "config_name",
        "mean_rmse",
        "forecast",
    )
    return cycle.out.write("outlook", outlook.select(*keys, *columns))


def custom_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phases: Sequence[str] = PHASES,
    configs: Iterable[str | Mapping | ModelConfig] = CUSTOM_CONFIGS,
    metric: str = "mape",
    plan: SplitPlan = TWELVE_WEEK_PLAN,
) -> DataFrame:
    """Run the cycle on the reported series with custom candidate configs, which can be passed as mappings.

    The configs are stored alongside the registry and loaded from there for training, so a later run that omits the
    'select' phase does not need to pass them again.
    """
    _validate_phases(phases)
    selection = SelectionConfig.of(configs, metric, plan, TIE_TOLERANCE)
    inputs = Inputs(spark, data_dir).checked(*SERIES_TABLES)
    out = OutputFolder(spark, output_dir)
    source_fingerprint = fingerprint(inputs.stamp("weekly_series", "anomaly_windows"))
    return _ForecastCycle(
        inputs,
        out,
        list(SERIES_KEY),
        source_fingerprint,
        inputs.adjusted_grid,
        selection,
    ).run(phases)


@dataclass
class _ForecastCycle:
    """Runs the cycle's phases. `adjusted_grid` builds the series to forecast, and `source` fingerprints its inputs."""

    inputs: Inputs
    out: OutputFolder
    keys: list[str]
    source: str
    adjusted_grid: Callable[[], DataFrame]
    selection: SelectionConfig
    coverage: float | None = None

    def __post_init__(self) -> None:
        self.series, self.histories, self.models = map(
            self.out.table, ("series", "histories", "models")
        )
        self.registry = ModelRegistry(self.out, self.keys)

    def run(self, phases: Sequence[str]) -> DataFrame:
        steps = {
            "prepare": self.prepare,
            "select": self.select,
            "train": self.train,
            "forecast": self.forecast,
        }
        return [step() for phase, step in steps.items() if phase in phases][-1]

    def prepare(self) -> DataFrame:
        series = self.series.replace_once(self.source, self.adjusted_grid)
        configs = [*self.selection.configs, *self.registry.configs()]
        self.histories.replace_once(
            fingerprint(
                self.source,
                self.inputs.stamp("holiday_events"),
                extra_history_columns(configs),
            ),
            lambda: collect_histories(
                series, self.inputs.events(), self.keys, configs=configs
            ),
        )
        return series

    def select(self) -> DataFrame:
        select_models(self.histories, self.out, self.selection, self.keys)
        return self.registry.choices.read()

    def train(self) -> DataFrame:
        def train_models() -> DataFrame:
            histories = self.histories.read()
            choices = self.registry.choices.read()
            return train_selected_models(
                histories, choices, self.registry.configs(), self.keys, self.coverage
            )

        run_label = fingerprint(
            self.histories.version, self.registry.choices.version, self.coverage
        )
        return self.models.replace_once(run_label, train_models)

    def forecast(self) -> DataFrame:
        histories = self.histories.read()
        choices = self.registry.choices.read()
        models = self.models.read()
        plan, keys = self.selection.plan, self.keys
        run_label = fingerprint(
            self.models.version, self.inputs.stamp("holiday_events"), plan
        )

        def build_forecasts() -> DataFrame:
            predictions = forecast_ahead(
                models, self.inputs.events(), plan.horizon, keys
            )
            value_columns = (
                name
                for name in ("forecast", "forecast_lower", "forecast_upper")
                if name in predictions.columns
            )
            with_metrics = predictions.join(choices.drop("config_name"), keys)
            return with_metrics.select(
                *keys, "forecast_step", "ts", "config_name", "mean_mape", *value_columns
            )

        def build_exclusion_report() -> DataFrame:
            return find_excluded_series(
                histories,
                choices,
                forecasts.filter(F.isnotnull("forecast")),
                plan,
                keys,
            )

        def build_refit_report() -> DataFrame:
            return troubled_refits(histories, choices, models, keys)

        forecasts = self.out.table("forecasts").replace_once(run_label, build_forecasts)
        run_concurrently(
            self.out.spark,
            lambda: self.out.table("series_without_forecast").replace_once(
                run_label, build_exclusion_report
            ),
            lambda: self.out.table("troubled_refits").replace_once(
                run_label, build_refit_report
            ),
        )
        return forecasts


def _build_sales_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    scope: SalesScope,
    keys: Sequence[str],
    windows: DataFrame | None,
    selection: SelectionConfig,
    coverage: float | None = None,
) -> _ForecastCycle:
    """Build a cycle over daily sales. Weekly totals are stored unadjusted to avoid re-aggregating when windows change."""
    if not keys or not set(keys) <= set(SERIES_COLUMNS):
        raise ValueError(f"Keys must be among {SERIES_COLUMNS}: {list(keys)}")
    inputs = Inputs(spark, data_dir).checked(*SALES_TABLES, "holiday_events")
    out = OutputFolder(spark, output_dir)
    totals_fingerprint = fingerprint(inputs.stamp(*SALES_TABLES), scope, list(keys))

    def build_adjusted_grid() -> DataFrame:
        totals = out.table("series_sales").replace_once(
            totals_fingerprint,
            lambda: weekly_totals(inputs.sales(), inputs.dimensions(), scope, keys),
        )
        return adjust_sales(
            regular_grid(sales_to_series(totals, keys), keys), windows, keys
        )

    source_fingerprint = fingerprint(
        totals_fingerprint, None if windows is None else content_checksum(windows)
    )
    return _ForecastCycle(
        inputs,
        out,
        list(keys),
        source_fingerprint,
        build_adjusted_grid,
        selection,
        coverage,
    )


def _validate_phases(phases: Sequence[str]) -> None:
    if not phases or not set(phases) <= set(PHASES):
        raise ValueError(f"Phases must be among {PHASES}: {list(phases)}")
