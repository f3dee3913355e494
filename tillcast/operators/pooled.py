"""Fit a pooled gamma model of seasonality and holidays across all series, and forecast with it."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import clip_at_zero
from tillcast.functions.terms import season_angle
from tillcast.functions.weeks import add_weeks, saturdays_between, weeks_between
from tillcast.models.configs import GAMMA
from tillcast.models.design import DesignMatrix, holiday_terms, season_terms
from tillcast.models.solvers import gamma
from tillcast.operators.features import with_holiday_bits
from tillcast.operators.scoring import score_weeks
from tillcast.settings import SERIES_KEY


def pooled_gamma_model(
    weeks: DataFrame, events: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Fit a gamma model to positive `y_adj` normalized by its series mean, returning one coefficient per `term`.

    The count and mean response of weeks with identical features are sufficient statistics for the fit. Spark
    aggregates all series to these, at most 731 days of the year times 16 holiday patterns, so the data is
    read once and the cost per iteration is independent of data size.
    """
    terms = [term for term in GAMMA.terms if term != "growth"]

    def fit_model(stats: pa.Table) -> pa.Table:
        days, bits, totals, counts = (
            stats[name].to_numpy()
            for name in ("day", "holiday_bits", "total", "n_weeks")
        )
        holidays = holiday_terms(bits, len(GAMMA.events))
        seasonality = season_terms(days, GAMMA.yearly_order)
        matrix = np.column_stack([np.ones(len(days)), holidays, seasonality])
        with np.errstate(all="ignore"):
            coef, is_converged = gamma(
                DesignMatrix(matrix, np.array([0]), np.array([len(days)])),
                totals / counts,
                counts,
            )
        if not is_converged.all():
            raise ArithmeticError("The pooled gamma model did not converge")
        return pa.table(
            {
                "term": terms,
                "coef": coef[0],
                "n_weeks": np.full(len(terms), counts.sum()),
            }
        )

    weekly_totals = (
        weeks.filter("y_adj > 0")
        .withColumn(
            "response", F.col("y_adj") / F.avg("y_adj").over(Window.partitionBy(*keys))
        )
        .groupBy("ts")
        .agg(F.expr("sum(response) AS total"), F.expr("count(*) AS n_weeks"))
    )
    sufficient_stats = (
        with_holiday_bits(weekly_totals, events)
        .groupBy(season_angle("ts").alias("angle"), "holiday_bits")
        .agg(
            F.expr("min(unix_date(ts)) AS day"),
            F.expr("sum(total) AS total"),
            F.expr("sum(n_weeks) AS n_weeks"),
        )
    )
    return sufficient_stats.groupBy().applyInArrow(
        fit_model, "term string, coef double, n_weeks bigint"
    )


def pooled_forecasts(
    histories: DataFrame,
    model: DataFrame,
    events: DataFrame,
    horizon: int,
    keys: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Forecast each series by scaling the pooled seasonality and holiday effects by its own `level`.

    The level is the ratio of the series' sales to the model's predictions for the same weeks, so one week is
    enough to estimate it. Series with no observed values are omitted.
    """
    coef = dict(model.select("term", "coef").collect())
    event_structs = [
        F.struct(F.lit(name).alias("name"), F.lit(shift).alias("shift"))
        for name, shift in GAMMA.events
    ]
    series_models = histories.drop("holiday_bits").withColumns(
        {
            "algorithm": F.lit(GAMMA.algorithm),
            "events": F.array(*event_structs),
            "floor": F.lit(GAMMA.floor),
            "terms": F.lit(GAMMA.terms),
            "coef": F.lit([coef.get(term, 0.0) for term in GAMMA.terms]),
            "knots": F.array().cast("array<date>"),
            "last_ts": add_weeks("first_ts", F.col("n_weeks") - 1),
        }
    )
    weeks = F.arrays_zip(
        saturdays_between("first_ts", add_weeks("last_ts", horizon)).alias("ts"),
        F.col("y_adj").alias("y"),
    )
    window = Window.partitionBy(*keys)
    seasonal_index = F.col("forecast")
    level = F.try_divide(
        F.sum("y").over(window),
        F.sum(F.when(F.isnotnull("y"), seasonal_index)).over(window),
    )
    return (
        score_weeks(series_models, weeks, events)
        .withColumns({"level": level, "n_weeks": F.count("y").over(window).cast("int")})
        .filter("ts > last_ts AND level IS NOT NULL")
        .select(
            *keys,
            weeks_between("last_ts", "ts").alias("forecast_step"),
            "ts",
            "n_weeks",
            "level",
            clip_at_zero(F.col("level") * seasonal_index).alias("forecast"),
        )
    )
