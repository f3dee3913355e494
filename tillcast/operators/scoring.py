"""Generate forecasts from a table of fitted models using only column expressions, without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import array_sum
from tillcast.functions.terms import (
    predictor_to_forecast,
    hinge,
    recursive_forecasts,
    season_angle,
    fourier_term,
    years_since,
)
from tillcast.functions.weeks import add_weeks, is_saturday, saturdays_between
from tillcast.models.configs import SEASONS
from tillcast.operators.metrics import with_interval
from tillcast.settings import SERIES_KEY

# Name patterns for the groups of terms that are scored together. Events can have arbitrary names,
# so they are identified by their position after the intercept and growth terms.
TERM_GROUPS = {
    "line": "intercept|growth",
    "hinge": "hinge_.*",
    "lag": "lag_mean",
    **{name: f"{season.prefix}(sin|cos)_.*" for name, season in SEASONS.items()},
}


def score_weeks(models: DataFrame, weeks: Column, events: DataFrame) -> DataFrame:
    """Score each model on its `weeks`, an array of structs with a `ts` field.

    Returns one row per model and week with the struct's fields, the linear predictor's components (`trend`,
    `holiday`, `yearly`, `quarterly` and `monthly`) and `forecast`. The forecast is null for models with a
    lag mean term, which cannot be computed from the date alone.
    """
    model_weeks = _prepare_for_scoring(models, events).select("*", F.inline(weeks))
    components = _forecast_components(F.col("ts"))
    forecast = predictor_to_forecast(
        reduce(add, map(F.col, components)), F.col("algorithm"), F.col("floor")
    )
    return model_weeks.withColumns(components).withColumn(
        "forecast", F.when(F.array_size("lag_coefs") == 0, forecast)
    )


def forecast_ahead(
    models: DataFrame, events: DataFrame, horizon: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Forecast `horizon` weeks past each model's training data, with prediction intervals if it has `error_quantiles`."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    step = F.col("index") + 1
    predictors = F.transform(
        steps,
        lambda offset: reduce(
            add, _forecast_components(add_weeks("last_ts", offset)).values()
        ),
    )
    lag_coef = F.get("lag_coefs", 0)
    floor = F.col("floor")
    forecasts = F.when(
        lag_coef.isNull(),
        F.transform(
            "predictors",
            lambda value: predictor_to_forecast(value, F.col("algorithm"), floor),
        ),
    ).otherwise(
        recursive_forecasts(
            F.col("predictors"), lag_coef, F.col("recent"), F.col("lags"), floor
        )
    )
    quantile_cols = ["error_quantiles"] if "error_quantiles" in models.columns else []
    weekly_forecasts = (
        _prepare_for_scoring(models, events)
        .withColumn("predictors", predictors)
        .select(
            *keys,
            "config_name",
            "last_ts",
            *quantile_cols,
            F.posexplode(forecasts).alias("index", "forecast"),
        )
        .select(
            *keys,
            "config_name",
            F.col("last_ts").alias("train_end_date"),
            step.alias("forecast_step"),
            add_weeks("last_ts", step).alias("ts"),
            "forecast",
            *quantile_cols,
        )
    )
    return with_interval(weekly_forecasts) if quantile_cols else weekly_forecasts


def future_weeks(
    histories: DataFrame, horizon: int, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return `forecast_step` and `ts` for the `horizon` weeks after each history, even if it has no model."""
    steps = histories.withColumn(
        "forecast_step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    week = add_weeks("first_ts", F.expr("n_weeks - 1 + forecast_step"))
    return steps.select(*keys, "forecast_step", week.alias("ts"))


def week_sequence(start: Column, end: Column) -> Column:
    """Build the `weeks` array for `score_weeks` between two Saturdays, inclusive."""
    return F.arrays_zip(saturdays_between(start, end).alias("ts"))


def _prepare_for_scoring(models: DataFrame, events: DataFrame) -> DataFrame:
    """Add each model's coefficients by term group, and the weeks that each of its events applies to."""
    # An event has at most one date per calendar week.
    grouped_events = events.filter(
        is_saturday("event_date") & F.isnotnull("event_name")
    ).groupBy("event_name")
    event_dates = grouped_events.agg(F.expr("collect_set(event_date) AS dates"))
    dates_by_event = event_dates.agg(
        F.expr("map_from_entries(collect_list(struct(event_name, dates)))")
    ).scalar()
    is_event = "i BETWEEN 2 AND size(events) + 1"
    return models.withColumn("listed", dates_by_event).selectExpr(
        *models.columns,
        "slice(coef, 3, size(events)) AS event_coefs",
        "transform(events, event -> transform(listed[event.name], day -> day + 7 * event.shift)) AS event_weeks",
        *(
            f"filter(coef, (value, i) -> NOT {is_event} AND terms[i] RLIKE '^({pattern})$') AS {name}_coefs"
            for name, pattern in TERM_GROUPS.items()
        ),
    )


def _forecast_components(day: Column) -> dict[str, Column]:
    def seasonal_component(season: str) -> Column:
        # Pass the angle as the array element; inside the lambda it would be recomputed for every term.
        coefs = F.col(f"{season}_coefs")
        angles = F.array_repeat(season_angle(day, season), F.array_size(coefs))
        return array_sum(
            F.transform(
                angles, lambda angle, i: F.get(coefs, i) * fourier_term(angle, i)
            )
        )

    linear_trend = F.col("line_coefs")[0] + F.col("line_coefs")[1] * years_since(
        "first_ts", day
    )
    hinge_sum = array_sum(
        F.zip_with("hinge_coefs", "knots", lambda coef, knot: coef * hinge(knot, day))
    )
    effects = F.zip_with(
        "event_coefs",
        "event_weeks",
        lambda coef, weeks: F.when(F.array_contains(weeks, day), coef),
    )
    return {
        "trend": linear_trend + hinge_sum,
        "holiday": array_sum(F.array_compact(effects)),
        **{f"{season}ly": seasonal_component(season) for season in SEASONS},
    }
