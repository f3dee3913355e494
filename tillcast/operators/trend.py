"""Linear trend model built on Spark's regression aggregates; no Python runs on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import clip_at_zero
from tillcast.functions.splits import outer_train_stops
from tillcast.functions.terms import years_since
from tillcast.functions.weeks import add_weeks
from tillcast.models.configs import DAYS_PER_YEAR, TREND
from tillcast.settings import SERIES_KEY, SplitPlan


def trend_folds(
    weeks: DataFrame, plan: SplitPlan, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Backtest a linear trend on `y_adj`, returning each fold with its `intercept`, yearly `slope` and `r_squared`.

    The regression runs as a window aggregate over each series and is filtered to the last training week of
    each split, so rows are not duplicated per split.
    """
    series_window = f"PARTITION BY {', '.join(keys)} ORDER BY ts"
    lookback = "UNBOUNDED" if plan.expanding else plan.min_train - 1
    train_window = (
        f"OVER ({series_window} ROWS BETWEEN {lookback} PRECEDING AND CURRENT ROW)"
    )
    steps = range(plan.gap + 1, plan.gap + plan.horizon + 1)
    first_stop, last_stop = outer_train_stops("n_weeks", plan)
    weeks_with_bounds = weeks.withColumns(
        {
            "years": _weeks_to_years(F.col("pos")),
            "first_stop": first_stop,
            "last_stop": last_stop,
        }
    )
    running_fits = weeks_with_bounds.selectExpr(
        "*",
        f"int(count(y_adj) {train_window}) AS n_train",
        f"regr_intercept(y_adj, years) {train_window} AS intercept",
        f"regr_slope(y_adj, years) {train_window} AS slope",
        f"if(min(y_adj) {train_window} < max(y_adj) {train_window}, regr_r2(y_adj, years) {train_window}, NULL) AS r_squared",
        f"array({', '.join(f'lead(y_adj, {step}) OVER ({series_window})' for step in steps)}) AS actual",
    )
    forecast = F.transform(
        F.expr(f"sequence(pos + {steps[0]}, pos + {steps[-1]})"),
        lambda pos: clip_at_zero(
            F.col("intercept") + F.col("slope") * _weeks_to_years(pos)
        ),
    )
    return (
        running_fits.filter(
            f"pos + 1 BETWEEN first_stop AND last_stop AND (pos + 1 - first_stop) % {plan.step} = 0"
        )
        .withColumns(
            {"forecast": forecast, "test_start_date": add_weeks("ts", steps[0])}
        )
        .selectExpr(
            *keys,
            f"'{TREND.name}' AS config_name",
            f"int((pos + 1 - first_stop) / {plan.step}) AS split_num",
            "pos + 1 = last_stop AS is_latest",
            "ts AS train_end_date",
            *(
                "test_start_date",
                "n_train",
                "intercept",
                "slope",
                "r_squared",
                "actual",
                "forecast",
            ),
        )
    )


def trend_forecasts(
    weeks: DataFrame,
    horizon: int,
    keys: Sequence[str] = SERIES_KEY,
    after: Column | None = None,
) -> DataFrame:
    """Fit a linear trend to each series' `y_adj` and extrapolate it for `horizon` weeks.

    The input does not need to be a complete grid. Forecasts start the week following `after`, which defaults to
    the series' last week. They are null when `n_weeks`, the number of non-null values, is below two.
    """
    epoch = F.date_from_unix_date(F.lit(0))
    years = years_since(epoch, "ts")
    models = weeks.groupBy(*keys).agg(
        (F.max("ts") if after is None else after).alias("train_end_date"),
        F.count("y_adj").cast("int").alias("n_weeks"),
        F.regr_intercept("y_adj", years).alias("intercept"),
        F.regr_slope("y_adj", years).alias("slope"),
    )
    return (
        models.withColumn(
            "forecast_step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
        )
        .withColumn("ts", add_weeks("train_end_date", F.col("forecast_step")))
        .select(
            *keys,
            *("forecast_step", "ts", "train_end_date", "n_weeks"),
            clip_at_zero(F.col("intercept") + F.col("slope") * years).alias("forecast"),
        )
    )


def _weeks_to_years(pos: Column) -> Column:
    return pos * 7 / DAYS_PER_YEAR
