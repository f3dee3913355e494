"""Fit regression models to every series and split.

Spark prepares the series, collects each into one row, computes its splits and selects its configs. A task then
solves the small regressions one series at a time. Each series is serialized to Python once, as a few kilobytes,
regardless of the number of configs and splits.

A backtest returns a table of folds: one row per series, config and split, with the test weeks' `actual`
and `forecast` as arrays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from tillcast.functions.splits import train_stops
from tillcast.functions.weeks import add_weeks
from tillcast.models.configs import ModelConfig
from tillcast.models.task import DEFAULT_COVERAGE, FitTask
from tillcast.operators.features import with_holiday_bits
from tillcast.operators.series import repartition_by_series, lag_mean
from tillcast.settings import SERIES_KEY, SUMMARY_SPLIT, SplitPlan

HAS_FIT = "status IN ('fitted', 'not_converged')"
HAS_FIT_ISSUE = "status IN ('not_converged', 'failed')"

# The fit outputs that make up a stored model.
MODEL_OUTPUTS = (
    "algorithm",
    "events",
    "lags",
    "floor",
    "recent",
    "terms",
    "coef",
    "knots",
    "penalty",
)

# History columns that tasks read when present; see `FitTask`.
OPTIONAL_INPUTS = ("config_name", "train_weeks", "actuals")


def extra_history_columns(configs: Sequence[ModelConfig]) -> list[str]:
    """Return the history columns these configs require in addition to the values and default holidays."""
    required = {config.events_column for config in configs} | {
        config.lags_column for config in configs if config.lag_mean
    }
    return sorted(required - {"holiday_bits"})


def collect_histories(
    weeks: DataFrame,
    events: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    also: Sequence[str] = (),
    configs: Sequence[ModelConfig] = (),
) -> DataFrame:
    """Collect an adjusted grid into one row per series: `first_ts`, `n_weeks`, and arrays `y_adj` and `holiday_bits`.

    `also` lists additional columns to collect. Lag means and custom events required by `configs` are added here.
    The grid has one row per week, so array sizes are bounded by the number of calendar weeks.
    """
    array_cols = ["y_adj", "holiday_bits", *also, *extra_history_columns(configs)]
    weeks = with_holiday_bits(weeks, events)
    for config in configs:
        if config.events_column not in weeks.columns:
            weeks = with_holiday_bits(
                weeks, events, config.events, config.events_column
            )
        if config.lag_mean and config.lags_column not in weeks.columns:
            weeks = weeks.withColumn(config.lags_column, lag_mean(config.lags, keys))
    return (
        weeks.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("ts", *array_cols))).alias("weeks"))
        .selectExpr(
            *keys,
            "weeks[0].ts AS first_ts",
            "size(weeks) AS n_weeks",
            *(f"weeks.{name}" for name in array_cols),
        )
    )


def backtest(
    histories: DataFrame,
    configs: Sequence[ModelConfig],
    plan: SplitPlan,
    keys: Sequence[str] = SERIES_KEY,
    figures: Sequence[str] = (),
    carry: Sequence[str] = (),
    coverage: float = DEFAULT_COVERAGE,
    summarised_split: int = SUMMARY_SPLIT,
    mape_margin: float | None = None,
) -> DataFrame:
    """Backtest every config on every series and return the folds, with any extra fit outputs listed in `figures`.

    Histories with a `config_name` are limited to that config, and columns listed in `carry` are passed
    through to the folds. A fold without a fit keeps its row, with a null `forecast`. Per-term outputs, such
    as `coef`, are returned only for the `summarised_split`.

    Callers that select the lowest mean test MAPE can pass `mape_margin` to prune early. A config that exceeds
    the series' lowest by more than this fraction emits no folds, which avoids shuffling rows only to drop them.
    """
    eligible = histories.where(f"n_weeks >= {plan.shortest_series}")
    with_splits = eligible.withColumn("train_stops", train_stops("n_weeks", plan))
    if not plan.expanding:
        with_splits = with_splits.withColumn("train_weeks", F.lit(plan.min_train))
    task = FitTask(
        configs,
        ["forecast", *figures],
        plan.gap,
        plan.horizon,
        coverage,
        summarised_split,
        mape_margin,
    )
    return _fit(with_splits, task, keys, carry).withColumn(
        "test_start_date", add_weeks("train_end_date", plan.gap + 1)
    )


def fit_whole_series(
    histories: DataFrame,
    configs: Sequence[ModelConfig],
    keys: Sequence[str] = SERIES_KEY,
    figures: Sequence[str] = (),
    carry: Sequence[str] = (),
    coverage: float = DEFAULT_COVERAGE,
) -> DataFrame:
    """Fit one model per series and config on the full history. Each row holds everything needed for scoring."""
    full_histories = histories.withColumn("train_stops", F.array("n_weeks"))
    return (
        _fit(
            full_histories,
            FitTask(configs, [*MODEL_OUTPUTS, *figures], coverage=coverage),
            keys,
            [*carry, "first_ts"],
        )
        .withColumnsRenamed({"train_end_date": "last_ts", "n_train": "n_weeks"})
        .drop("split_num", "is_latest", "actual")
    )


def train_selected_models(
    histories: DataFrame,
    registry: DataFrame,
    configs: Sequence[ModelConfig],
    keys: Sequence[str] = SERIES_KEY,
    coverage: float | None = None,
) -> DataFrame:
    """Fit each series' registered config on its full history, omitting series that cannot be fitted.

    The registered config is used even if restatements have since left fewer weeks than a backtest requires. If
    `coverage` is set, the models also include `error_quantiles` for prediction intervals.
    """
    selected = histories.join(registry.select(*keys, "config_name"), list(keys))
    interval_kwargs = (
        {}
        if coverage is None
        else {"figures": ["error_quantiles"], "coverage": coverage}
    )
    return fit_whole_series(
        selected,
        [replace(config, min_weeks=1) for config in configs],
        keys,
        **interval_kwargs,
    ).where(HAS_FIT)


def explode_coefficients(fits: DataFrame) -> DataFrame:
    """Explode fits into one row per `term`, adding `t_value` if standard errors are present."""
    term_cols = [
        name for name in ("coef", "std_err", "p_value") if name in fits.columns
    ]
    other_cols = [name for name in fits.columns if name not in ("terms", *term_cols)]
    exploded = fits.select(
        *other_cols, F.inline(F.arrays_zip(F.col("terms").alias("term"), *term_cols))
    )
    return (
        exploded.withColumn("t_value", F.try_divide("coef", "std_err"))
        if "std_err" in term_cols
        else exploded
    )


def _fit(
    histories: DataFrame, task: FitTask, keys: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    inputs = repartition_by_series(histories, keys).selectExpr(
        f"struct({', '.join([*keys, *carry])}) AS series",
        "unix_date(first_ts) AS first_day",
        "y_adj",
        "holiday_bits",
        "train_stops",
        *extra_history_columns(task.configs),
        *(name for name in OPTIONAL_INPUTS if name in histories.columns),
    )
    output_fields = [
        StructField(name, from_arrow_type(arrow_type))
        for name, arrow_type in task.columns.items()
    ]
    fits = inputs.mapInArrow(
        task.run, StructType([inputs.schema["series"], *output_fields])
    )
    return fits.selectExpr("series.*", *task.columns)
