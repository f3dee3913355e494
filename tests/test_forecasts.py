"""Test short-series and CSV-series forecasts against the brute-force reference models and held-out weeks."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import numpy as np

from tests import awkward_tables
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    make_weekly_series_rows,
    collect_sorted_rows,
    week_end_date,
    write_tables,
)
from tillcast.plans import forecasts


def test_short_series_forecast_uses_pooled_seasonality(spark, data_dir):
    all_series = slow.reported_series(data_dir)
    coef, _ = slow.fit_pooled_gamma(all_series.values())
    expected = []
    for key, series in all_series.items():
        weeks = np.flatnonzero(~np.isnan(series.y_adj))
        last_pos = len(series.y) - 1
        if weeks.size and not series.stops():
            seasonal_index = 1 / (np.delete(series.design(36), 1, axis=1) @ coef)
            level = series.y_adj[weeks].sum() / seasonal_index[weeks].sum()
            for step in range(1, 13):
                forecast = max(level * seasonal_index[last_pos + step], 0)
                expected.append(
                    (key, step, series.ts(last_pos + step), len(weeks), level, forecast)
                )
    assert expected
    assert_same_rows(forecasts.short_series_forecast(spark, data_dir), expected)


def test_pooled_seasonality_outperforms_trend_on_short_series(spark, tmp_path):
    rng = np.random.default_rng(4)
    seasonality = 1 + 0.3 * np.sin(2 * np.pi * np.arange(219) * 7 / 365.25)
    values = {
        key: 100 * key * seasonality * rng.normal(1, 0.02, 219) for key in range(1, 9)
    }
    held_out = values[1][15:27]
    data_dir = write_tables(
        tmp_path,
        {"weekly_series": make_weekly_series_rows(values | {1: values[1][:15]})},
    )

    def compute_holdout_mape(query) -> float:
        rows = collect_sorted_rows(
            query(spark, data_dir).filter("series_id = 1"), "ts", "forecast"
        )
        return slow.mape(held_out, np.array([forecast for _, forecast in rows]))

    assert (
        compute_holdout_mape(forecasts.short_series_forecast)
        < 4
        < compute_holdout_mape(forecasts.trend_forecast)
    )


def test_csv_series_forecast_uses_best_model_for_any_frequency(spark, tmp_path):
    values = awkward_tables.generate_series_values()
    points = {
        1: [
            (week_end_date(pos) - timedelta(days=offset), y + offset)
            for pos, y in enumerate(values[1])
            for offset in range(7)
        ],
        2: [
            (week_end_date(pos) - timedelta(days=2), y)
            for pos, y in enumerate(values[3])
        ][::-1],
        3: [(week_end_date(pos), values[2][pos]) for pos in range(0, 219, 4)] * 2,
        4: [(week_end_date(pos), y) for pos, y in enumerate(values[9])],
        5: [],
    }
    # The malformed lines are synthetic test data.
    files = {
        key: ["DATE,Value", "", "n/a,1", *(f"{day},{y}" for day, y in rows)]
        for key, rows in points.items()
    }
    lines = [
        (key, idx + 1, text)
        for key, file_lines in files.items()
        for idx, text in enumerate(file_lines)
    ]
    data_dir = write_tables(
        tmp_path, {"csv_lines": lines, "holiday_events": awkward_tables.events()}
    )

    expected = []
    for key in (1, 2, 3):
        values_by_week = defaultdict(list)
        for day, y in points[key]:
            values_by_week[((day - week_end_date(0)).days + 6) // 7].append(y)
        last_pos = max(values_by_week)
        y = np.array([slow.mean(values_by_week[pos]) for pos in range(last_pos + 1)])
        series = slow.Series(week_end_date(0), y, y, slow.read_events(data_dir))
        name = slow.select_best_config(series)
        fitted = slow.fit(series, name).values
        expected += [
            (
                key,
                name,
                week_end_date(last_pos),
                step,
                week_end_date(last_pos + step),
                fitted[last_pos + step],
            )
            for step in range(1, 13)
        ]
    assert {row[1] for row in expected} == {"SK0", "SK1"}
    assert_same_rows(forecasts.csv_series_forecast(spark, data_dir), expected)
