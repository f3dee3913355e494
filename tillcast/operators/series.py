"""Prepare weekly series: deduplication, gap filling, anomaly masking, scaling and lag features.

`get_latest_values` deduplicates reports to one row per series and week using map-side aggregation. Rows are
only partitioned by series after that, so the data a task holds for one series is bounded by the calendar
(52 rows a year) rather than by the size of the feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null
from tillcast.functions.weeks import (
    is_saturday,
    saturday_on_or_after,
    saturday_on_or_before,
)
from tillcast.models.configs import LAGS
from tillcast.session import task_count
from tillcast.settings import SERIES_KEY, SURGE_WEEKS

# Inputs to the running sums. Deltas are decimals so that they cancel exactly when an anomaly window ends.
EXACT_DELTA = "try_cast(adjustment_delta AS decimal(28, 12))"
WINDOW_MEASURES = {
    "n_windows": "1",
    "n_masks": "int(adjustment_delta IS NULL)",
    "delta": f"ifnull({EXACT_DELTA}, 0)",
}


def repartition_by_series(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Repartition by series key so that downstream windows, joins and aggregations need no shuffle.

    The partition count is fixed because a series is expensive to process relative to its size, and adaptive
    query execution would coalesce the partitions. Spark skips the shuffle if the partitioning already matches.
    """
    return df.repartition(task_count(df.sparkSession), *keys)


def on_grid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports dated on a Saturday, replacing NaN and infinite values with null."""
    return reports.filter(is_saturday("ts")).withColumn("y", finite_or_null("y"))


def off_grid_reports(reports: DataFrame) -> DataFrame:
    """Return the reports not dated on a Saturday, with a rejection `reason`."""
    return reports.filter(~is_saturday("ts")).withColumn(
        "reason", F.lit("not_a_saturday")
    )


def get_latest_values(
    reports: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Deduplicate to one row per series and Saturday, keeping the most recently loaded `y` even if it is null."""
    return (
        on_grid_reports(reports)
        .groupBy(*keys, "ts")
        .agg(F.max_by("y", "loaded_ts").alias("y"))
    )


def regular_grid(values: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Fill gaps so that each series has a row for every Saturday from its first to its last.

    `values` has one row per series and Saturday `ts`. Missing weeks are added with a null `y` and `is_gap`
    set. `pos` is the zero-based week index within the series and `n_weeks` is the series length.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("ts")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_cols = {
        "first_ts": F.min("ts").over(unbounded_window),
        "last_ts": F.max("ts").over(unbounded_window),
        "next_ts": F.lead("ts").over(ordered_window),
    }
    return (
        repartition_by_series(values, keys)
        .withColumns(boundary_cols)
        .selectExpr(
            "*",
            "explode(sequence(0, ifnull(datediff(next_ts, ts) - 7, 0), 7)) AS days_later",
        )
        .selectExpr(
            *keys,
            "date_add(ts, days_later) AS ts",
            "int((datediff(ts, first_ts) + days_later) / 7) AS pos",
            "if(days_later = 0, y, NULL) AS y",
            "days_later > 0 AS is_gap",
            "int(datediff(last_ts, first_ts) / 7) + 1 AS n_weeks",
        )
    )


def sales_to_series(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert weekly totals to the series schema, with `sales` as `y` and `week_end_dt` as `ts`."""
    return totals.selectExpr(*keys, "week_end_dt AS ts", "double(sales) AS y")


def apply_anomaly_windows(
    weeks: DataFrame,
    windows: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    metric: str = "sales",
) -> DataFrame:
    """Add `y_adj` and `n_windows` to weekly rows that have the series `keys`, a Saturday `ts` and a `y`.

    An anomaly window covers the weeks between its dates, for its series or, if its keys are null, for all series.
    `y_adj` is `y` plus the deltas of all covering windows, or null if any of them has no finite delta.

    Each window becomes a positive change at its start and a negative one after its end. Changes are aggregated
    map-side per series and week, and their running sums give the totals of the windows covering each week.
    However many windows a series has, a task sorts at most one change row per calendar week.
    """
    changes = _window_deltas(windows, keys, metric)
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY ts"
    running_sums = [
        f"sum({name}) OVER ({window_spec}) AS {name}" for name in WINDOW_MEASURES
    ]
    active_totals = f"struct({', '.join(running_sums)}, sum(huge_delta) OVER ({window_spec} RANGE CURRENT ROW) AS huge_delta)"
    # Small enough to broadcast: at most one row per calendar week.
    global_adjustments = (
        changes.filter(f"{keys[0]} IS NULL")
        .selectExpr(
            "ts",
            f"lead(ts) OVER ({window_spec}) AS next_ts",
            f"{active_totals} AS shared",
        )
        .filter("shared.n_windows > 0")
        .selectExpr(
            "explode(sequence(ts, next_ts - 7, INTERVAL 7 DAYS)) AS ts", "shared"
        )
    )

    def total_expr(measure: str) -> str:
        return f"ifnull(own.{measure}, 0) + ifnull(shared.{measure}, 0)"

    adjusted = f"if({total_expr('n_masks')} = 0, nanvl(y + double({total_expr('delta')}) + {total_expr('huge_delta')}, NULL), NULL)"
    return (
        repartition_by_series(weeks.selectExpr("*", "true AS is_week"), keys)
        .unionByName(
            repartition_by_series(changes.filter(f"{keys[0]} IS NOT NULL"), keys),
            allowMissingColumns=True,
        )
        .selectExpr("*", f"{active_totals} AS own")
        .filter("is_week")
        .join(F.broadcast(global_adjustments), "ts", "left")
        .selectExpr(
            *weeks.columns,
            f"if({total_expr('n_windows')} = 0, y, {adjusted}) AS y_adj",
            f"int({total_expr('n_windows')}) AS n_windows",
        )
    )


def adjust_sales(
    weeks: DataFrame, windows: DataFrame | None, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add `y_adj` to sales series by applying anomaly `windows`, or by masking the 2020 surge if `windows` is None.

    A window has a `start_date`, an `end_date`, an `adjustment_delta` and an optional `metric`. It applies to the
    series that match its `keys`, with missing or null keys acting as wildcards. Resolving partially specified
    keys reads `weeks` twice.
    """
    if windows is None:
        return mask_period(weeks, SURGE_WEEKS)
    types = {"metric": "string", **{key: weeks.schema[key].dataType for key in keys}}
    windows = windows.withColumns(
        {
            c: F.lit(None).cast(dtype)
            for c, dtype in types.items()
            if c not in windows.columns
        }
    )
    n_non_null_keys = sum(F.isnotnull(key).cast("int") for key in keys)
    resolved = windows.filter(n_non_null_keys.isin(0, len(keys)))
    if len(keys) > 1:
        key_masks = product((True, False), repeat=len(keys))
        join_keys = (
            F.struct(
                *(F.when(F.lit(keep), F.col(k)).alias(k) for k, keep in zip(keys, mask))
            )
            for mask in key_masks
        )
        series = (
            weeks.select(*keys)
            .distinct()
            .withColumn("naming", F.explode(F.array(*join_keys)))
        )
        wildcard_windows = (
            windows.filter(~n_non_null_keys.isin(0, len(keys)))
            .withColumn("naming", F.struct(*keys))
            .drop(*keys)
        )
        resolved = resolved.unionByName(
            wildcard_windows.join(series, "naming").drop("naming")
        )
    return apply_anomaly_windows(weeks, resolved, keys).drop("n_windows")


def mask_period(
    weeks: DataFrame, period: tuple[date, date], value_col: str = "y"
) -> DataFrame:
    """Add `y_adj`, a copy of `value_col` that is null for all series within `period`, inclusive."""
    return weeks.withColumn(
        "y_adj", F.when(~F.col("ts").between(*period), F.col(value_col))
    )


def scale_to_peak(
    weeks: DataFrame, keys: Sequence[str] = SERIES_KEY, cutoff: date | None = None
) -> DataFrame:
    """Add `scale`, the series' maximum `y`, and `y_scaled`.

    If `cutoff` is set, later weeks are excluded from the scale to prevent data leakage in backtests.
    """
    train_y = (
        F.col("y") if cutoff is None else F.when(F.col("ts") <= cutoff, F.col("y"))
    )
    scaled = weeks.withColumn("scale", F.max(train_y).over(Window.partitionBy(*keys)))
    return scaled.withColumn("y_scaled", F.try_divide("y", "scale"))


def lag_mean(lags: Sequence[int], keys: Sequence[str] = SERIES_KEY) -> Column:
    """Average the non-null `y_adj` at the given weekly lags on a regular grid; null until the longest lag is reached."""
    lagged = [
        F.lag("y_adj", lag).over(Window.partitionBy(*keys).orderBy("ts"))
        for lag in sorted(lags, reverse=True)
    ]
    mean = F.try_divide(
        sum(map(F.zeroifnull, lagged)),
        sum(F.isnotnull(value).cast("int") for value in lagged),
    )
    return F.when(F.col("pos") >= max(lags), mean)


def with_lag_mean(weeks: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add `n_lags` and `lag_mean` over `y_adj` in the four weeks before each week of a regular grid."""
    lag_window = Window.partitionBy(*keys).orderBy("ts").rowsBetween(-max(LAGS), -1)
    return weeks.withColumns(
        {
            "n_lags": F.count("y_adj").over(lag_window).cast("int"),
            "lag_mean": lag_mean(LAGS, keys),
        }
    )


def _window_deltas(windows: DataFrame, keys: Sequence[str], metric: str) -> DataFrame:
    """Return the week-over-week change in each of the `WINDOW_MEASURES`, per series and Saturday `ts`.

    A delta that overflows the decimal type would cause precision loss in a running sum, so it is emitted as
    `huge_delta` on every week it covers.
    """
    overflows_decimal = f"adjustment_delta IS NOT NULL AND {EXACT_DELTA} IS NULL"
    overflow_weeks = f"if({overflows_decimal}, sequence(first_week, last_week, INTERVAL 7 DAYS), array())"
    explode_expr = f"posexplode(concat(array(first_week, last_week + 7), {overflow_weeks})) AS (mark, ts)"
    aggs = [
        f"sum(CASE mark WHEN 0 THEN {expr} WHEN 1 THEN -{expr} END) AS {name}"
        for name, expr in WINDOW_MEASURES.items()
    ]
    normalized_cols = {
        "first_week": saturday_on_or_after("start_date"),
        "last_week": saturday_on_or_before("end_date"),
        "adjustment_delta": finite_or_null("double(adjustment_delta)"),
    }
    return (
        windows.filter(F.isnull("metric") | (F.col("metric") == metric))
        .withColumns(normalized_cols)
        .filter("first_week <= last_week")
        .selectExpr(*keys, "adjustment_delta", explode_expr)
        .groupBy(*keys, "ts")
        .agg(
            *map(F.expr, aggs),
            F.expr("sum(if(mark > 1, adjustment_delta, 0)) AS huge_delta"),
        )
    )
