"""Regression features for a regular weekly grid: holidays, growth, seasonality and changepoint hinges."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import sequence_from_one
from tillcast.functions.terms import season_angle, fourier_term
from tillcast.functions.weeks import add_weeks, is_saturday
from tillcast.models.configs import DAYS_PER_YEAR, HOLIDAYS, ChangepointConfig, Event

# Maps each indicator column suffix to its offset from the event, in weeks.
LEAD_AND_LAG = {"_before": -1, "": 0, "_after": 1}


def with_holiday_bits(
    weeks: DataFrame,
    events: DataFrame,
    model_events: Sequence[Event] = HOLIDAYS,
    output_col: str = "holiday_bits",
) -> DataFrame:
    """Add a bitmask for each week `ts`, with one bit per event in `model_events`; 0 if no event applies."""
    events_json = json.dumps(
        [{**event._asdict(), "bit": 1 << i} for i, event in enumerate(model_events)]
    )
    # Safe to broadcast: at most one row per calendar week, regardless of the number of events.
    bitmasks = (
        events.filter(is_saturday("event_date"))
        .select(
            "*",
            F.inline(
                F.from_json(
                    F.lit(events_json),
                    "array<struct<name string, shift int, bit long>>",
                )
            ),
        )
        .filter("event_name = name")
        .groupBy(F.expr("event_date + 7 * shift AS ts"))
        .agg(F.expr(f"bit_or(bit) AS {output_col}"))
    )
    return weeks.join(F.broadcast(bitmasks), "ts", "left").selectExpr(
        *weeks.columns, f"ifnull({output_col}, 0) AS {output_col}"
    )


def with_event_flags(
    weeks: DataFrame,
    events: DataFrame,
    event_names: Sequence[str],
    shifts: Mapping[str, int] = LEAD_AND_LAG,
) -> DataFrame:
    """Add a 0/1 indicator column per event name and shift. Events not aligned to the weekly grid are ignored."""
    conditions = {
        f"{name}{suffix}": (F.col("event_name") == name) & (F.col("shift") == shift)
        for name in event_names
        for suffix, shift in shifts.items()
    }
    # Safe to broadcast: at most one row per calendar week.
    weekly_flags = (
        events.filter(
            F.col("event_name").isin(*event_names) & is_saturday("event_date")
        )
        .withColumn("shift", F.explode(F.lit(list(shifts.values()))))
        .groupBy(add_weeks("event_date", F.col("shift")).alias("ts"))
        .agg(
            *(
                F.bool_or(condition).cast("int").alias(column)
                for column, condition in conditions.items()
            )
        )
    )
    return weeks.join(F.broadcast(weekly_flags), "ts", "left").select(
        *weeks.columns, *(F.zeroifnull(column).alias(column) for column in conditions)
    )


def with_feature_vector(
    weeks: DataFrame, events: DataFrame, yearly_order: int, decimals: int
) -> DataFrame:
    """Add a `features` array: intercept, growth, holiday indicators and yearly Fourier terms."""
    base_features = F.array(
        F.lit(1.0),
        F.round(F.col("pos") * 7 / DAYS_PER_YEAR, decimals),
        *(
            F.bit_get("holiday_bits", F.lit(bit)).cast("double")
            for bit in range(len(HOLIDAYS))
        ),
    )
    return (
        with_holiday_bits(weeks, events)
        .withColumn("angle", season_angle("ts"))
        .join(
            F.broadcast(
                _yearly_fourier_terms(weeks.sparkSession, yearly_order, decimals)
            ),
            "angle",
            "left",
        )
        .select(*weeks.columns, F.concat(base_features, "waves").alias("features"))
    )


def candidate_count(train_days: Column, config: ChangepointConfig) -> Column:
    """Count the changepoint candidates between a series' first week and a training cutoff `train_days` later."""
    return F.greatest(
        ((train_days - config.tail_days) / config.spacing_days).cast("int"), F.lit(0)
    )


def with_candidate_hinges(weeks: DataFrame, config: ChangepointConfig) -> DataFrame:
    """Add `n_candidates`, `last_candidate` and `hinges` for the changepoint candidates of the whole series."""
    n_candidates = F.col("n_candidates")
    elapsed_days = F.col("pos") * 7
    last_candidate = F.when(
        n_candidates > 0,
        F.date_add("ts", n_candidates * config.spacing_days - elapsed_days),
    )
    n_passed = F.least(n_candidates, (elapsed_days / config.spacing_days).cast("int"))
    # Include the series' first week, then slice it off, so the sequence bounds always agree with the step direction.
    days_since = F.sequence(
        elapsed_days,
        elapsed_days - n_passed * config.spacing_days,
        F.lit(-config.spacing_days),
    )
    years_since = F.transform(
        F.slice(days_since, 2, n_passed), lambda days: days / DAYS_PER_YEAR
    )
    hinges = F.concat(years_since, F.array_repeat(F.lit(0.0), n_candidates - n_passed))
    with_counts = weeks.withColumn(
        "n_candidates", candidate_count((F.col("n_weeks") - 1) * 7, config)
    )
    return with_counts.withColumns({"last_candidate": last_candidate, "hinges": hinges})


def _yearly_fourier_terms(spark: SparkSession, order: int, decimals: int) -> DataFrame:
    """Build a lookup of Fourier terms by seasonal angle: at most 731 rows, covering a common and a leap year."""
    day = F.date_add(F.lit(date(2019, 1, 1)), F.col("id").cast("int"))
    angles = (
        spark.range(731, numPartitions=1)
        .select(season_angle(day).alias("angle"))
        .distinct()
    )
    terms = F.transform(
        sequence_from_one(F.lit(2 * order)),
        lambda _, i: F.round(fourier_term(F.col("angle"), i), decimals),
    )
    return angles.withColumn("waves", terms)
