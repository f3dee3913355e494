"""Compare direct forecasts of an aggregate series with bottom-up forecasts from its components.

Weeks without sales count as 0 here. They contribute nothing to the regression's sales sums, and its time sums
depend only on the dates, so these weeks are never materialized and every step uses map-side aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.weeks import (
    saturday_on_or_after,
    saturday_on_or_before,
    weeks_between,
)
from tillcast.operators.series import repartition_by_series, mask_period
from tillcast.operators.splits import split_dates
from tillcast.session import broadcast_if_small, checkpointed
from tillcast.settings import SplitPlan


def compare_direct_and_bottom_up(
    sales: DataFrame,
    keys: Sequence[str],
    component_col: str,
    plan: SplitPlan,
    masked_period: tuple[date, date],
) -> DataFrame:
    """Return actual test sales and the direct and bottom-up trend forecasts for each series and split.

    `sales` holds `y` by `keys`, `component_col` and week `ts`. Each component starts at its first observed week
    and uses the split dates of its parent series. The `masked_period` is excluded from training.
    """
    weeks = checkpointed(
        repartition_by_series(mask_period(sales, masked_period), [*keys, component_col])
    )
    split_keys = [*keys, "split_num", "train_end_date"]
    is_training = "t BETWEEN 1 - train_n AND 0"
    component_sums = (
        weeks.join(broadcast_if_small(split_dates(weeks, [plan], keys)), list(keys))
        .withColumn("t", weeks_between("train_end_date", "ts"))
        .groupBy(*split_keys, component_col)
        .agg(
            F.expr("min(greatest(t, 1 - train_n)) AS first_t"),
            F.expr(f"sum(y_adj) FILTER (WHERE {is_training}) AS sum_y"),
            F.expr(f"sum(t * y_adj) FILTER (WHERE {is_training}) AS sum_ty"),
            F.expr(
                "sum(y) FILTER (WHERE ts BETWEEN test_start_date AND test_end_date) AS actual"
            ),
        )
    )
    with_totals = component_sums.groupingSets(
        [[*split_keys, component_col], split_keys], *split_keys, component_col
    ).agg(
        F.min("first_t").alias("first_t"),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("sum_y", "sum_ty", "actual")
        ),
    )
    steps = range(plan.gap + 1, plan.gap + plan.horizon + 1)
    # `greatest` skips nulls, so a component with fewer than two weeks, and therefore no trend, forecasts 0.
    forecast = F.expr(
        " + ".join(f"greatest(level + slope * {step}, 0)" for step in steps)
    )
    return (
        _with_linear_trend(with_totals, masked_period)
        .withColumn("forecast", forecast)
        .groupBy(split_keys)
        .agg(
            F.expr(f"sum(actual) FILTER (WHERE {component_col} IS NULL) AS actual"),
            F.expr(f"sum(forecast) FILTER (WHERE {component_col} IS NULL) AS direct"),
            F.expr(
                f"sum(forecast) FILTER (WHERE {component_col} IS NOT NULL) AS bottom_up"
            ),
        )
    )


def _with_linear_trend(sums: DataFrame, masked_period: tuple[date, date]) -> DataFrame:
    """Fit a linear trend to the unmasked weeks from `first_t` to 0, adding its weekly `slope` and `level` at t = 0."""
    first, last = F.col("first_t"), F.lit(0)
    first_masked = F.greatest(
        first,
        weeks_between("train_end_date", saturday_on_or_after(F.lit(masked_period[0]))),
    )
    last_masked = F.least(
        last,
        weeks_between("train_end_date", saturday_on_or_before(F.lit(masked_period[1]))),
    )
    total_sums = _power_sums(first, last)
    masked_sums = _power_sums(first_masked, last_masked)
    return (
        sums.withColumns(
            {name: total_sums[name] - masked_sums[name] for name in total_sums}
        )
        .selectExpr(
            "*",
            "try_divide(n * sum_ty - sum_t * sum_y, n * sum_tt - sum_t * sum_t) AS slope",
        )
        .selectExpr("*", "try_divide(sum_y - slope * sum_t, n) AS level")
    )


def _power_sums(first: Column, last: Column) -> dict[str, Column]:
    """Return the count, sum and sum of squares of the integers from `first` to `last`, inclusive."""
    n = F.greatest(last - first + 1.0, F.lit(0.0))
    midpoint = (first + last) / 2
    return {
        "n": n,
        "sum_t": n * midpoint,
        "sum_tt": n * midpoint * midpoint + n * (n * n - 1) / 12,
    }
