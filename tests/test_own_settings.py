"""Test jobs and studies with custom events, lags, floors, windows, splits and metrics against brute-force results."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from tests import awkward_tables
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    make_weekly_series_rows,
    collect_sorted_rows,
    run_sql,
    week_end_date,
    write_tables,
)
from tillcast.jobs import benchmarks, cycle, selection, tables_sql, training
from tillcast.plans import fits
from tillcast.settings import AS_OF, EIGHT_WEEK_PLAN
from tillcast.sources.folders import OutputFolder

FIXED_MODELS = ("SK0", "SK1", "SK5")
WINDOW_COLUMNS = "start_date date, end_date date, adjustment_delta double, cust_grp string, mch_2_desc string"
CUSTOM_WINDOWS = [
    (date(2021, 11, 6), date(2021, 11, 20), None, "Discount", None),
    (date(2021, 7, 3), date(2021, 7, 31), -250.0, "Market", "Grocery"),
    (date(2021, 7, 20), date(2021, 8, 10), 7.5, None, "Grocery"),
]

DEFAULT_EVENT_OFFSETS = [(name, 0) for name in slow.EVENTS]

# The events, yearly order, lags and floor of each custom candidate.
CUSTOM_MODEL_SPECS = {
    "festive": (
        [
            *DEFAULT_EVENT_OFFSETS,
            ("christmas", 0),
            ("easter", -1),
            ("thanksgiving", -1),
        ],
        15,
        [],
        0,
    ),
    "plain": ([], 0, [], 100),
    "recent": (
        [("easter", 0), ("thanksgiving", 0), ("christmas", 0)],
        6,
        [1, 2, 52],
        0,
    ),
}


def build_custom_design(series: slow.Series, events, order: int) -> np.ndarray:
    base = series.design(6 + 2 * order)
    flags = [
        [(name, series.ts(pos - shift)) in series.events for pos in range(len(base))]
        for name, shift in events
    ]
    return np.column_stack([base[:, :2], *flags, base[:, 6:]])


def custom_forecast(x: np.ndarray, y: np.ndarray, lags, floor: float) -> np.ndarray:
    history = list(y)

    def build_features(pos):
        lag_mean = (
            slow.mean([history[pos - lag] for lag in lags])
            if lags and pos >= max(lags)
            else np.nan
        )
        return np.append(x[pos], lag_mean) if lags else x[pos]

    design = np.array([build_features(pos) for pos in range(len(y))])
    is_valid = ~np.isnan(y + design[:, -1])
    if is_valid.sum() < 104:
        return np.full(12, np.nan)
    coef = slow.fit_ols(design[is_valid], y[is_valid])
    for _ in range(12):
        history.append(np.maximum(build_features(len(history)) @ coef, floor))
    return np.array(history[len(y) :])


def test_custom_models_are_selected_and_trained_from_stored_configs(
    spark, data_dir, tmp_path
):
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        y, errors, forecasts = series.y_adj, {}, {}
        for name, (events, order, lags, floor) in CUSTOM_MODEL_SPECS.items():
            x = build_custom_design(series, events, order)
            folds = [
                (y[stop : stop + 12], custom_forecast(x, y[:stop], lags, floor))
                for stop in series.stops()
            ]
            errors[name] = slow.mean([slow.mape(*fold) for fold in folds])
            forecasts[name] = custom_forecast(x, y, lags, floor)
        min_error = min(slow.drop_nan(list(errors.values())), default=np.nan)
        if name := min(
            (name for name in errors if errors[name] <= min_error * (1 + 1e-9)),
            default=None,
        ):
            expected += [
                (
                    key,
                    n + 1,
                    series.ts(len(y) + n),
                    name,
                    errors[name],
                    forecasts[name][n],
                )
                for n in range(12)
            ]
    cycle.custom_model_job(spark, data_dir, tmp_path, phases=["prepare", "select"])
    result = cycle.custom_model_job(
        spark, data_dir, tmp_path, ["prepare", "train", "forecast"], configs=["SK0"]
    )
    # When several models fit a series perfectly, rounding error determines which is selected.
    assert_same_rows(
        result.where("mean_mape > 1e-9"),
        [row for row in expected if row[4] > 1e-9],
        rtol=1e-7,
    )
    assert result.count() == len(expected)


def test_holiday_effects(spark, data_dir):
    names = sorted({name for name, _ in slow.read_events(data_dir)})
    events = [(name, 0) for name in names] + [
        (name, -1) for name in names if not name.endswith("lead")
    ]
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        weeks = np.flatnonzero(~np.isnan(series.y_adj))
        level = slow.mean(series.y_adj)
        if len(weeks) >= 104:
            x = build_custom_design(series, events, 15)[weeks]
            for event, n_flagged, coef in zip(
                events, x.sum(axis=0)[2:], slow.fit_ols(x, series.y_adj[weeks])[2:]
            ):
                effect = coef if n_flagged else np.nan
                expected.append(
                    (
                        key,
                        *event,
                        int(n_flagged),
                        effect,
                        effect / level if level > 0 else np.nan,
                    )
                )
    assert_same_rows(fits.holiday_effects(spark, data_dir), expected, atol=1e-6)


def test_synthetic_christmas_effect_is_recovered_and_forecast(spark, tmp_path):
    christmas_weeks = [50, 102, 155, 207]
    y = [
        1000.0
        + pos
        + 300 * (pos in christmas_weeks)
        + 80 * (pos + 1 in christmas_weeks)
        for pos in range(200)
    ]
    events = [("christmas", week_end_date(pos), None) for pos in christmas_weeks]
    data_dir = write_tables(
        tmp_path,
        {"weekly_series": make_weekly_series_rows({1: y}), "holiday_events": events},
    )
    assert_same_rows(
        fits.holiday_effects(spark, data_dir).select("week_shift", "effect"),
        [(0, 300.0), (-1, 80.0)],
    )
    config = {
        "name": "yule",
        "events": ["christmas", ["christmas", -1]],
        "yearly_order": 0,
    }
    forecasts = cycle.custom_model_job(spark, data_dir, configs=[config]).where(
        "forecast_step BETWEEN 6 AND 8"
    )
    assert_same_rows(forecasts.select("forecast"), [(1205.0,), (1286.0,), (1507.0,)])


def test_selection_metrics_exclude_holdout_split(spark, data_dir, tmp_path):
    def median(values):
        return (
            np.median(slow.drop_nan(values)) if slow.drop_nan(values).size else np.nan
        )

    metrics = {
        "mape": slow.mape,
        "rmse": slow.rmse,
        "mae": lambda actual, forecast: slow.mean(abs(actual - forecast)),
        "medae": lambda actual, forecast: median(abs(actual - forecast)),
        "medape": lambda actual, forecast: 100
        * median(abs(slow.share(actual - forecast, actual))),
    }
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        for name in FIXED_MODELS if len(series.y) >= 152 else ():
            *earlier_folds, holdout = slow.folds(series, name)
            abs_err = abs(holdout.actual - holdout.forecast)
            holdout_error = 100 * float(
                slow.share(
                    slow.total(abs_err), slow.total(abs(holdout.actual) + 0 * abs_err)
                )
            )
            cv_folds = [
                (fold.actual, fold.forecast)
                for fold in earlier_folds
                if fold.stop + 12 <= holdout.stop
            ]
            scores = {
                metric: slow.mean([scorer(*fold) for fold in cv_folds])
                for metric, scorer in metrics.items()
            }
            expected += [
                (key, name, metric, score, holdout_error)
                for metric, score in scores.items()
            ]
    result = selection.selection_metric_comparison(spark, data_dir, tmp_path).toArrow()
    assert_same_rows(
        result.filter(pc.field("config_name").isin(FIXED_MODELS)).drop_columns(
            "is_chosen"
        ),
        expected,
        1e-7,
    )
    pdf = result.to_pandas()
    best_pdf = (
        pdf.dropna(subset="score")
        .sort_values(["score", "config_name"])
        .groupby(["series_id", "metric"])
        .head(1)
    )
    assert 3 * len(pdf) == 7 * len(expected) and sorted(
        pdf.index[pdf.is_chosen]
    ) == sorted(best_pdf.index)
    summary = (
        OutputFolder(spark, tmp_path)
        .table("metric_summary")
        .read()
        .toPandas()
        .groupby("metric")
    )
    assert summary.n_wins.sum().to_dict() == best_pdf.groupby("metric").size().to_dict()
    np.testing.assert_allclose(
        summary.median_holdout_error.max(),
        best_pdf.groupby("metric").holdout_error.median(),
    )


def test_published_intervals_cover_most_future_actuals(spark, data_dir, tmp_path):
    result = training.forecast_interval_job(spark, data_dir, tmp_path).toArrow()
    pdf = result.to_pandas()
    latest = slow.reported_series(data_dir)
    expected = []
    for run_num, snapshot in enumerate(
        (slow.reported_series(data_dir, "2021-12-22"), latest), 1
    ):
        for key, name in set(zip(pdf.series_id, pdf.config_name)):
            fit = (
                slow.fit(snapshot[key], name, min_weeks=1)
                if name in FIXED_MODELS
                else None
            )
            for pos in range(
                len(snapshot[key].y), len(snapshot[key].y) + 12 * (name in FIXED_MODELS)
            ):
                actuals = [
                    y
                    for i, y in enumerate(latest[key].y_adj)
                    if latest[key].ts(i) == snapshot[key].ts(pos)
                ]
                expected.append(
                    (
                        run_num,
                        key,
                        snapshot[key].ts(pos),
                        fit and fit.values[pos],
                        slow.mean(actuals),
                    )
                )
    fixed_model_rows = result.filter(pc.field("config_name").isin(FIXED_MODELS))
    assert_same_rows(
        fixed_model_rows.select(["run_num", "series_id", "ts", "forecast", "actual"]),
        expected,
        rtol=1e-7,
    )
    fitted = pdf.dropna(subset="forecast")
    assert (fitted.forecast_lower >= 0).all()
    assert fitted.forecast.between(fitted.forecast_lower, fitted.forecast_upper).all()
    first_run = fitted[fitted.run_num == 1]
    if first_run.series_id.nunique() >= 30:
        scored = first_run.dropna(subset="actual")
        assert (
            scored.actual.between(scored.forecast_lower, scored.forecast_upper).mean()
            >= 0.7
        )
        assert (
            2.5
            <= (
                (first_run.forecast_upper - first_run.forecast_lower)
                / first_run.mean_rmse
            ).median()
            <= 7
        )
    assert_same_rows(
        training.forecast_interval_job(spark, data_dir, tmp_path),
        result,
        rtol=0,
        atol=0,
    )


def test_sales_outlook_applies_shared_and_custom_anomaly_windows(
    spark, data_dir, tmp_path
):
    query = "FROM anomaly_windows WHERE series_id IS NULL AND coalesce(metric, 'sales') = 'sales'"
    windows = CUSTOM_WINDOWS + [
        (*list(row.values())[:3], None, None)
        for row in run_sql(data_dir, query).to_pylist()
    ]
    rows_by_series = defaultdict(list)
    for row in run_sql(data_dir, tables_sql.WEEKLY_SALES_BY_SERIES).to_pylist():
        rows_by_series[row["cust_grp"], row["mch_2_desc"]].append(row)
    expected = []
    for key, rows in rows_by_series.items():
        series = slow.build_sales_series(rows, slow.read_events(data_dir))
        n, series = len(series.y), replace(series, y_adj=series.y.copy())
        for start, end, delta, *window_key in windows:
            if all(name in (None, key_part) for name, key_part in zip(window_key, key)):
                series.y_adj[[start <= series.ts(pos) <= end for pos in range(n)]] += (
                    np.nan if delta is None else delta
                )
        errors = [
            (slow.mean([fold.rmse for fold in slow.folds(series, name, 8)]), name)
            for name in FIXED_MODELS
        ]
        error, name = min(
            ((error, name) for error, name in errors if error >= 0),
            default=(None, None),
        )
        y_pred = slow.fit(series, name).values[n:] if name else [None] * 8
        expected += [
            (
                *key,
                series.ts(pos),
                0,
                series.y[pos],
                series.y_adj[pos],
                name,
                error,
                None,
            )
            for pos in range(n)
        ]
        expected += [
            (*key, series.ts(n + step), step + 1, None, None, name, error, y_pred[step])
            for step in range(8)
        ]
    settings = {
        "as_of": AS_OF,
        "configs": FIXED_MODELS,
        "metric": "rmse",
        "plan": EIGHT_WEEK_PLAN,
    }
    custom_df = spark.createDataFrame(CUSTOM_WINDOWS, WINDOW_COLUMNS)
    assert_same_rows(
        cycle.sales_outlook(spark, data_dir, tmp_path, windows=custom_df, **settings),
        expected,
        rtol=1e-7,
    )


def test_eight_week_rmse_cycle_updates_forecasts_and_intervals_when_windows_change(
    spark, awkward_dir, tmp_path
):
    def run_cycle(delta):
        full_range = (date(2000, 1, 1), date(2030, 1, 1), delta, "Market", "Grocery")
        windows = spark.createDataFrame([*CUSTOM_WINDOWS, full_range], WINDOW_COLUMNS)
        settings = {
            "configs": ["SK1"],
            "metric": "rmse",
            "plan": EIGHT_WEEK_PLAN,
            "coverage": 0.8,
            "windows": windows,
        }
        result = cycle.forecast_cycle_job(spark, awkward_dir, tmp_path, **settings)
        grocery_df = result.where("cust_grp = 'Market' AND mch_2_desc = 'Grocery'")
        return np.array(
            collect_sorted_rows(
                grocery_df,
                "forecast_step",
                "forecast_lower",
                "forecast",
                "forecast_upper",
            )
        )

    before = run_cycle(1e9)
    after = run_cycle(1e9 + 100)
    assert (
        before[:, 0].tolist() == list(range(1, 9))
        and (np.diff(before[:, 1:]) > 0).all()
    )
    np.testing.assert_allclose(after[:, 1:] - before[:, 1:], 100, rtol=1e-3)
    assert OutputFolder(spark, tmp_path).table("series_sales").version == 1


def test_single_series_job_applies_custom_anomaly_windows(spark, awkward_dir, tmp_path):
    day = awkward_tables.EASTERS[1]
    windows = spark.createDataFrame(
        [(day, day + timedelta(7), 9.0)], ["start_date", "end_date", "adjustment_delta"]
    )
    benchmarks.market_backtest_job(spark, awkward_dir, tmp_path, windows=windows)
    adjusted_df = (
        OutputFolder(spark, tmp_path).table("series").read().where("NOT y_adj <=> y")
    )
    assert_same_rows(
        adjusted_df.selectExpr("ts", "y_adj - y"),
        [(day, 9.0), (day + timedelta(7), 9.0)],
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"lags": [0]},
        {"lags": []},
        {"events": ["a", "a"]},
        {"events": [["a", 0.5]]},
        {"floor": np.inf},
        {"flor": 1},
    ],
)
def test_invalid_config_is_rejected_before_reading_input(spark, settings):
    with pytest.raises(ValueError, match="Invalid config"):
        cycle.custom_model_job(
            spark, "no such folder", configs=[{"name": "own", **settings}]
        )
