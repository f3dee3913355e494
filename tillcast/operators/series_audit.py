"""Data quality and completeness checks for weekly series before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null
from tillcast.functions.splits import split_count
from tillcast.functions.weeks import saturday_on_or_after
from tillcast.settings import SERIES_KEY, SplitPlan


def find_duplicate_reports(
    reports: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Find weeks reported more than once per series and flag those whose last load differs from the first."""
    loads = reports.groupBy(*keys, "ts", "loaded_ts").agg(
        F.count("*").alias("n_rows"), F.max(finite_or_null("y")).alias("y")
    )
    first_y = F.col("first_y")
    last_y = F.col("last_y")
    return (
        loads.groupBy(*keys, "ts")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_loads"),
            F.min_by("y", "loaded_ts").alias("first_y"),
            F.max_by("y", "loaded_ts").alias("last_y"),
        )
        .filter("n_rows > 1")
        .withColumns(
            {"revision": last_y - first_y, "is_restated": ~first_y.eqNullSafe(last_y)}
        )
    )


def find_duplicate_weeks(weekly_sales: DataFrame) -> DataFrame:
    """Find duplicate weeks in a weekly sales table, such as weeks that span two periods."""
    return (
        weekly_sales.groupBy("week_end_dt")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )


def find_off_grid_dates(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Find non-Saturday dates in `date_col` and flag whether the same key also has that week's Saturday.

    Counting each week's rows by weekday gives both results in one aggregation and avoids a self-join.
    """
    week_end = saturday_on_or_after(date_col)
    day_offsets = df.select(
        key_col,
        week_end.alias("week_end_dt"),
        F.datediff(week_end, date_col).alias("days_early"),
    )
    weekday_counts = F.array(
        *(F.count_if(F.col("days_early") == days) for days in range(7))
    )
    return (
        day_offsets.groupBy(key_col, "week_end_dt")
        .agg(weekday_counts.alias("counts"), F.max("days_early").alias("earliest"))
        .filter("earliest > 0")
        .select("*", F.posexplode("counts").alias("days_early", "n_rows"))
        .filter("days_early > 0 AND n_rows > 0")
        .select(
            F.col(key_col).cast("string").alias("owner"),
            F.date_sub("week_end_dt", "days_early").alias("off_date"),
            "week_end_dt",
            "n_rows",
            (F.col("counts")[0] > 0).alias("week_present"),
        )
    )


def assess_readiness(
    weeks: DataFrame, plan: SplitPlan, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Profile each series in an adjusted grid: date range, unusable week counts and number of backtest splits."""
    y = F.col("y")
    y_adj = F.col("y_adj")
    pos = F.col("pos")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_usable_pos = F.coalesce(
        F.max(F.when(y_adj.isNotNull(), pos)).over(running_window), F.lit(-1)
    )
    counts = {
        "n_weeks": F.count("*"),
        "n_missing": F.count_if(y.isNull()),
        "n_masked": F.count_if(y.isNotNull() & y_adj.isNull()),
        "n_usable": F.count(y_adj),
        "n_nonpositive": F.count_if(y_adj <= 0),
        "longest_hole": F.max("hole"),
    }
    return (
        weeks.withColumn("hole", pos - last_usable_pos)
        .groupBy(*keys)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(count.cast("int").alias(name) for name, count in counts.items()),
        )
        .withColumn("n_splits", split_count("n_weeks", plan))
    )
