"""Train and test dates for each series' backtest splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.splits import train_stops
from tillcast.functions.weeks import add_weeks, weeks_between
from tillcast.settings import SERIES_KEY, SplitPlan


def split_dates(
    weeks: DataFrame, plans: Sequence[SplitPlan], keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return train and test dates, with one row per series, plan and split.

    Splits depend only on a series' first and last `ts`, so weeks may be missing or duplicated and no grid
    is built.
    """
    spans = weeks.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"),
        (weeks_between(F.min("ts"), F.max("ts")) + 1).alias("n_weeks"),
    )
    splits = F.flatten(F.array_compact(F.array(*map(_dated_splits, plans))))
    return spans.select(*keys, F.inline(splits))


def _dated_splits(plan: SplitPlan) -> Column:
    def build_split(train_stop: Column, split_num: Column) -> Column:
        train_end = add_weeks("first_ts", train_stop - 1)
        return F.struct(
            F.lit(plan.horizon).alias("horizon"),
            split_num.alias("split_num"),
            (train_stop if plan.expanding else F.lit(plan.min_train)).alias("train_n"),
            train_end.alias("train_end_date"),
            add_weeks(train_end, plan.gap + 1).alias("test_start_date"),
            add_weeks(train_end, plan.gap + plan.horizon).alias("test_end_date"),
        )

    return F.transform(train_stops("n_weeks", plan), build_split)
