"""Fitted model summaries: coefficients, penalties, changepoints and expected sales for masked weeks."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import array_mean
from tillcast.functions.weeks import add_weeks
from tillcast.models.configs import (
    LEAST_SQUARES_MODELS,
    LIGHT_CHANGEPOINTS,
    LOG_PENALTIES,
    NORMAL_CHANGEPOINTS,
    SEASONAL,
    Event,
    ModelConfig,
)
from tillcast.operators.features import candidate_count
from tillcast.operators.fitting import (
    HAS_FIT,
    backtest,
    explode_coefficients,
    fit_whole_series,
)
from tillcast.operators.metrics import with_test_metrics
from tillcast.operators.pooled import pooled_gamma_model
from tillcast.operators.scoring import score_weeks
from tillcast.operators.selection import best_config_folds
from tillcast.operators.trend import trend_folds
from tillcast.plans.backtests import RIDGE_MODELS
from tillcast.plans.inputs import Inputs
from tillcast.settings import SUMMARY_SPLIT, TWELVE_WEEK_PLAN

HEAVY_SEASON_RIDGE = ModelConfig("heavy_season", "ridge", yearly_order=25)
CHANGEPOINT_SETTINGS = (
    ModelConfig("light", changepoints=LIGHT_CHANGEPOINTS),
    ModelConfig("normal", changepoints=NORMAL_CHANGEPOINTS),
)
SIGNIFICANCE_LEVEL = 0.05


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear trend's intercept, yearly slope and R-squared for each series and backtest split."""
    folds = trend_folds(Inputs(spark, data_dir).adjusted_grid(), TWELVE_WEEK_PLAN)
    return folds.select(
        "series_id",
        "split_num",
        "train_end_date",
        "n_train",
        "intercept",
        "slope",
        "r_squared",
    )


def coefficient_summary(
    spark: SparkSession, data_dir: str, split_num: int = SUMMARY_SPLIT
) -> DataFrame:
    """Return one split's coefficients, standard errors and t-values for each series' lowest-RMSE model (SK0 or SK1)."""
    terms = _best_config_coefficients(
        Inputs(spark, data_dir), LEAST_SQUARES_MODELS, split_num, []
    )
    return terms.select(
        "series_id", "term", "config_name", "n_train", "coef", "std_err", "t_value"
    )


def ridge_model_summary(
    spark: SparkSession, data_dir: str, split_num: int = SUMMARY_SPLIT
) -> DataFrame:
    """Return one split's coefficients, including hinge terms, for each series' lowest-RMSE ridge model (SK3 or SK4).

    `std_err` is the standard error of the regularised estimate, conditional on the split's knots and penalty.
    The 95% confidence interval and p-value are derived from it using the normal approximation. Knots are
    selected by goodness of fit, so their significance is overstated.
    """
    terms = _best_config_coefficients(
        Inputs(spark, data_dir), RIDGE_MODELS, split_num, ["penalty", "p_value"]
    )
    margin_of_error = NormalDist().inv_cdf(1 - SIGNIFICANCE_LEVEL / 2) * F.col(
        "std_err"
    )
    return terms.select(
        *(
            "series_id",
            "term",
            "config_name",
            "n_train",
            "penalty",
            "coef",
            "std_err",
            "t_value",
            "p_value",
        ),
        (F.col("coef") - margin_of_error).alias("coef_lower"),
        (F.col("coef") + margin_of_error).alias("coef_upper"),
        F.coalesce(F.col("p_value") < SIGNIFICANCE_LEVEL, F.lit(False)).alias(
            "is_significant"
        ),
    )


def ridge_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out RMSE for each series and ridge penalty, and flag the best penalty."""
    histories = Inputs(spark, data_dir).histories()
    models = fit_whole_series(histories, [HEAVY_SEASON_RIDGE], figures=["loo_rmse"])
    penalty_scores = F.inline(
        F.arrays_zip(F.lit(list(LOG_PENALTIES)).alias("log_penalty"), "loo_rmse")
    )
    return models.select("series_id", "penalty", penalty_scores).select(
        "series_id",
        "log_penalty",
        "loo_rmse",
        (F.col("log_penalty") == F.round(F.log10("penalty"))).alias("is_best"),
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge coefficients for trend, holidays and high-order seasonality at each series' best penalty."""
    terms = explode_coefficients(
        fit_whole_series(Inputs(spark, data_dir).histories(), [HEAVY_SEASON_RIDGE])
    )
    log_penalty = F.round(F.log10("penalty")).cast("int")
    return terms.select(
        "series_id", "term", log_penalty.alias("log_penalty"), "n_weeks", "coef"
    )


def pooled_gamma_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one gamma model of seasonality and holidays across all series, for those too short to fit individually."""
    inputs = Inputs(spark, data_dir)
    return pooled_gamma_model(inputs.adjusted_grid(), inputs.events())


def changepoints_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' trend changepoint dates under the light and normal settings."""
    models = fit_whole_series(
        Inputs(spark, data_dir).histories(), CHANGEPOINT_SETTINGS
    ).filter(HAS_FIT)
    n_candidates = candidate_count(
        F.datediff("last_ts", "first_ts"), LIGHT_CHANGEPOINTS
    ).alias("n_candidates")
    return models.select(
        "series_id", F.col("config_name").alias("setting"), n_candidates, "knots"
    )


def anomaly_excess_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales gained or lost in each masked week, relative to a seasonal model fitted on unmasked weeks."""
    inputs = Inputs(spark, data_dir)

    def masked_week_or_null(y, pos):
        is_masked = y.isNotNull() & F.get("y_adj", pos).isNull()
        return F.when(
            is_masked, F.struct(add_weeks("first_ts", pos).alias("ts"), y.alias("y"))
        )

    histories = (
        inputs.histories(also=["y"])
        .withColumn("masked", F.array_compact(F.transform("y", masked_week_or_null)))
        .filter(F.array_size("masked") > 0)
    )
    models = fit_whole_series(histories, [SEASONAL], carry=["masked"]).filter(HAS_FIT)
    excess = F.col("y") - F.col("forecast")
    return score_weeks(models, F.col("masked"), inputs.events()).select(
        "series_id",
        "ts",
        "y",
        F.col("forecast").alias("expected"),
        excess.alias("excess"),
        F.try_divide(excess, "forecast").alias("lift"),
    )


def holiday_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sales effect of each event and its preceding week per series, controlling for trend and seasonality.

    Events whose name ends in 'lead' are post-holiday weeks and have no preceding-week term. `effect` is null when
    the event occurs in none of a series' usable weeks; `lift` is the effect as a fraction of the series' mean.
    """
    inputs = Inputs(spark, data_dir)
    event_names = sorted(
        name for (name,) in inputs.events().select("event_name").distinct().collect()
    )
    events = [
        Event(name, shift)
        for name in event_names
        for shift in ((0,) if name.endswith("lead") else (0, -1))
    ]
    config = ModelConfig("every_event", events=events)
    histories = inputs.histories(configs=[config]).withColumns(
        {
            "marks": F.expr(
                f"filter({config.events_column}, (bits, i) -> bits > 0 AND y_adj[i] IS NOT NULL)"
            ),
            "level": array_mean(F.array_compact("y_adj")),
        }
    )
    models = fit_whole_series(histories, [config], carry=["marks", "level"]).filter(
        HAS_FIT
    )
    return models.selectExpr("*", "posexplode(events) AS (bit, event)").selectExpr(
        "series_id",
        "event.name AS event_name",
        "event.shift AS week_shift",
        "size(filter(marks, bits -> bit_get(bits, bit) = 1)) AS n_event_weeks",
        "if(n_event_weeks > 0, coef[bit + 2], NULL) AS effect",
        "if(level > 0, effect / level, NULL) AS lift",
    )


def _best_config_coefficients(
    inputs: Inputs,
    configs: Sequence[ModelConfig],
    split_num: int,
    extra_cols: Sequence[str],
) -> DataFrame:
    summary_cols = ["terms", "coef", "std_err", *extra_cols]
    folds = backtest(
        inputs.histories(),
        configs,
        TWELVE_WEEK_PLAN,
        figures=summary_cols,
        summarised_split=split_num,
    )
    return explode_coefficients(
        best_config_folds(with_test_metrics(folds), "test_rmse")
    )
