"""Comparisons for choosing a forecast model, refresh interval and training history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import array_sum
from tillcast.functions.splits import split_count
from tillcast.models.configs import ModelConfig
from tillcast.operators.fitting import backtest
from tillcast.operators.metrics import with_test_metrics
from tillcast.operators.selection import (
    TIE_TOLERANCE,
    SELECTION_METRICS,
    flag_best_config,
)
from tillcast.session import broadcast_if_small, checkpointed
from tillcast.settings import SERIES_KEY, SplitPlan

# The rank error of an approximate quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 10_000


class TrainingVariant(NamedTuple):
    """Training data for a model: the history's array column `values`, optionally limited to its `last_weeks`."""

    values: str = "y_adj"
    last_weeks: int | None = None


def leaderboard(
    errors: DataFrame, config_names: Sequence[str], keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return each config's win count, mean MAPE and exact median MAPE over series with a MAPE for every config."""
    comparable = checkpointed(
        flag_best_config(errors, "test_mape", keys, TIE_TOLERANCE)
        .withColumn(
            "n_contenders", F.count("test_mape").over(Window.partitionBy(*keys))
        )
        .filter(F.col("n_contenders") == len(config_names))
        .select("config_name", "test_mape", "is_best")
    )
    totals = comparable.groupBy("config_name").agg(
        F.count("*").alias("n_series"),
        F.count_if("is_best").alias("n_wins"),
        F.avg("test_mape").alias("mean_mape"),
    )
    medians = exact_medians(comparable, "config_name", "test_mape").withColumnRenamed(
        "median", "median_mape"
    )
    configs = errors.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(config_names))).alias("config_name")
    )
    return (
        configs.join(totals, "config_name", "left")
        .join(medians, "config_name", "left")
        .fillna(0, ["n_series", "n_wins"])
    )


def exact_medians(
    df: DataFrame, group_col: str, value_col: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the exact `median` per group, for a small number of large groups.

    Spark's built-in median would collect each group in one task. Here, approximate quantiles with a guaranteed
    error bound bracket the median. Values below the bracket are only counted and values above it are dropped,
    so only the distinct values within it are ranked.
    """
    margin = 2 / accuracy
    non_null = df.dropna(subset=value_col)
    brackets = non_null.groupBy(group_col).agg(
        F.count("*").alias("n_values"),
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        ),
    )
    ranked = (
        non_null.join(broadcast_if_small(checkpointed(brackets)), group_col)
        .filter(F.col(value_col) <= F.col("bracket")[1])
        .groupBy(
            group_col,
            "n_values",
            F.greatest(value_col, F.col("bracket")[0]).alias(value_col),
        )
        .count()
        .withColumn(
            "last_rank",
            F.sum("count").over(Window.partitionBy(group_col).orderBy(value_col)),
        )
    )
    middle_rank = F.col("n_values") / 2
    lower = F.min(F.when(F.col("last_rank") >= middle_rank, F.col(value_col)))
    upper = F.min(F.when(F.col("last_rank") > middle_rank, F.col(value_col)))
    return ranked.groupBy(group_col).agg(((lower + upper) / 2).alias("median"))


def error_quantiles(errors: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Estimate quantiles of the absolute percentage error per config and step, using mergeable sketches."""
    estimates = F.percentile_approx(
        100 * F.abs("pe"), list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        errors.dropna(subset="pe")
        .groupBy("config_name", "forecast_step")
        .agg(
            F.count("*").alias("n_values"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def errors_by_refresh_interval(errors: DataFrame, horizon: int) -> DataFrame:
    """Compute error metrics across all series for each forecast refresh interval from 1 to `horizon` weeks."""
    aggregations = {
        "n_forecasts": F.count("*"),
        "n_shares": F.count("pe"),
        "shares": F.sum(F.abs("pe")),
        "misses": F.sum(F.abs("e")),
        "net_miss": F.sum("e"),
        "volume": F.sum(F.abs("actual")),
    }
    interval_totals = (
        errors.dropna(subset="e")
        .groupBy("forecast_step")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumn(
            "refresh_weeks", F.explode(F.sequence("forecast_step", F.lit(horizon)))
        )
        .groupBy("refresh_weeks")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )
    intervals = errors.sparkSession.range(1, horizon + 1, numPartitions=1)
    return (
        intervals.select(F.col("id").cast("int").alias("refresh_weeks"))
        .join(interval_totals, "refresh_weeks", "left")
        .select(
            "refresh_weeks",
            F.zeroifnull("n_forecasts").alias("n_forecasts"),
            (100 * F.try_divide("shares", "n_shares")).alias("mape"),
            (100 * F.try_divide("misses", "volume")).alias("weighted_ape"),
            (100 * F.try_divide("net_miss", "volume")).alias("bias"),
        )
    )


def compare_variants(
    histories: DataFrame,
    config: ModelConfig,
    plan: SplitPlan,
    variants: Mapping[str, TrainingVariant],
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return each variant's mean MAPE per series, over the splits where every variant has a score.

    The variants differ only in their training data. All are scored against `y_adj` in a single pass.
    """
    variant_structs = [
        F.struct(
            F.lit(name).alias("variant"),
            F.col(values).alias("y_adj"),
            F.lit(last_weeks).alias("train_weeks"),
        )
        for name, (values, last_weeks) in variants.items()
    ]
    variant_histories = histories.select(
        *keys,
        "first_ts",
        "n_weeks",
        "holiday_bits",
        F.col("y_adj").alias("actuals"),
        F.inline(F.array(*variant_structs)),
    )
    pivoted = (
        with_test_metrics(
            backtest(variant_histories, [config], plan, keys, carry=["variant"])
        )
        .select(*keys, "split_num", "variant", "test_mape")
        .repartition(*keys)
        .groupBy(*keys, "split_num")
        .agg(
            (F.count("test_mape") == len(variants)).alias("is_shared"),
            *(
                F.max(F.when(F.col("variant") == name, F.col("test_mape"))).alias(name)
                for name in variants
            ),
        )
    )
    return pivoted.groupBy(*keys).agg(
        F.count_if("is_shared").cast("int").alias("n_splits"),
        *(
            F.avg(F.when(F.col("is_shared"), F.col(name))).alias(f"{name}_mape")
            for name in variants
        ),
    )


def select_configs_by_metric(
    histories: DataFrame,
    configs: Sequence[ModelConfig],
    plan: SplitPlan,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return `score`, `is_chosen` and `holdout_error` for each series, config and `metric`.

    The last split is held out, and scores are averaged over the splits whose test weeks all precede it. Series
    with no such split are omitted. The holdout error is the absolute error as a percentage of absolute actuals.
    """
    n_selection_splits = split_count("n_weeks", plan) + -plan.horizon // plan.step
    eligible = histories.withColumn("n_choosing", n_selection_splits).filter(
        "n_choosing > 0"
    )
    folds = with_test_metrics(
        backtest(eligible, configs, plan, keys, carry=["n_choosing"])
    )
    volume = array_sum(
        F.expr(
            "array_compact(zip_with(actual, forecast, (a, f) -> if(f IS NULL, NULL, abs(a))))"
        )
    )
    holdout_error = F.when(
        F.col("is_latest"), F.try_divide(F.expr("100 * mae * n_scored"), volume)
    )
    score_exprs = (
        f"struct('{name.removeprefix('test_')}' AS metric, avg(if(split_num < n_choosing, {name}, NULL)) AS score)"
        for name in SELECTION_METRICS
    )
    means = folds.groupBy(*keys, "config_name").agg(
        F.array(*map(F.expr, score_exprs)).alias("scores"),
        F.max(holdout_error).alias("error"),
    )
    selections = flag_best_config(
        means.select("*", F.inline("scores")),
        "score",
        [*keys, "metric"],
        flag="is_chosen",
    )
    return selections.selectExpr(
        *keys, "config_name", "metric", "score", "is_chosen", "error AS holdout_error"
    )


def metric_summary(selections: DataFrame) -> DataFrame:
    """Return `n_wins` per metric and config, with the exact `median_holdout_error` of all that metric's selections."""
    wins = selections.groupBy("metric", "config_name").agg(
        F.count_if("is_chosen").alias("n_wins")
    )
    medians = exact_medians(selections.filter("is_chosen"), "metric", "holdout_error")
    return wins.join(
        medians.withColumnRenamed("median", "median_holdout_error"), "metric", "left"
    )
