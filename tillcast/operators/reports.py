"""Error reports for rolling forecasts: by forecast step, by four-week period and over the whole horizon."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.operators.metrics import with_errors

WEEKS_PER_PERIOD = 4

# Maps each report to the SQL expression that assigns a forecast step to a bucket.
BUCKETS = {
    "step": "forecast_step",
    "period": f"int((forecast_step - 1) / {WEEKS_PER_PERIOD})",
    "horizon": "0",
}


def bucket_errors(
    forecasts: DataFrame,
    split_keys: Sequence[str],
    reports: Iterable[str] = tuple(BUCKETS),
) -> DataFrame:
    """Compute errors per split, `report` and `bucket`, where the `split_keys` columns identify a split.

    Actuals and forecasts are summed separately, so errors within a bucket offset each other and `pe` is a ratio
    of sums. Steps are numbered from 1, periods from 0, and the horizon is bucket 0.
    """
    buckets = [
        F.expr(f"struct('{report}' AS report, {BUCKETS[report]} AS bucket)")
        for report in reports
    ]
    sums = (
        forecasts.select("*", F.inline(F.array(*buckets)))
        .groupBy(*split_keys, "report", "bucket")
        .agg(
            F.expr("int(count(actual)) AS n_actuals"),
            F.expr("sum(actual) AS actual"),
            F.expr("sum(forecast) AS forecast"),
        )
    )
    return with_errors(sums)


def step_report(
    forecasts: DataFrame, split_keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return one row per split with `e_01`, `e_02`, ... and `pe_01`, `pe_02`, ... Fails if a split repeats a step."""
    return _pivot_errors(
        with_errors(forecasts), split_keys, "forecast_step", range(1, horizon + 1)
    )


def period_report(
    forecasts: DataFrame, split_keys: Sequence[str], horizon: int
) -> DataFrame:
    """Return one row per split with `e_00`, `e_01`, ... and `pe_00`, `pe_01`, ... for its four-week periods."""
    periods = range((horizon - 1) // WEEKS_PER_PERIOD + 1)
    return _pivot_errors(
        bucket_errors(forecasts, split_keys, ["period"]), split_keys, "bucket", periods
    )


def horizon_report(forecasts: DataFrame, split_keys: Sequence[str]) -> DataFrame:
    """Return one row per split with its total `actual` and `forecast`, and their errors `e` and `pe`."""
    return bucket_errors(forecasts, split_keys, ["horizon"]).drop("report", "bucket")


def _pivot_errors(
    errors: DataFrame, split_keys: Sequence[str], bucket_col: str, buckets: range
) -> DataFrame:
    """Pivot `e` and `pe` on `bucket_col`. Fails on duplicate buckets, which Spark's `pivot` would silently merge."""
    pivot_cols = [
        F.expr(
            f"max({error_col}) FILTER (WHERE {bucket_col} = {bucket}) AS {error_col}_{bucket:02d}"
        )
        for error_col in ("e", "pe")
        for bucket in buckets
    ]
    is_unique = " AND ".join(
        f"count(*) FILTER (WHERE {bucket_col} = {bucket}) <= 1" for bucket in buckets
    )
    error_message = F.concat(
        F.lit("A forecast step comes twice in the split "),
        F.to_json(F.struct(*split_keys)),
    )
    return (
        errors.groupBy(*split_keys)
        .agg(*pivot_cols, F.expr(f"{is_unique} AS is_unique"))
        .filter(F.isnull(F.assert_true("is_unique", error_message)))
        .drop("is_unique")
    )
