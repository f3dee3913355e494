"""Test that streams match batch results regardless of arrival order, including after a mid-batch failure."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import awkward_tables
from tests import brute_force as slow
from tests.support import (
    assert_same_rows,
    days_after,
    collect_sorted_rows,
    run_sql,
    week_end_date,
    write_table,
)
from tillcast.jobs.tables_sql import WEEKLY_SALES_BY_SERIES
from tillcast.plans.inputs_sql import GRID, PARSED_LINES
from tillcast.plans.trend_sql import FUTURE_TREND_FORECASTS
from tillcast.sources.folders import OutputFolder
from tillcast.streaming import watch


@pytest.fixture
def run_with_a_stop(spark, tmp_path, stop_before_writing):
    """Stream a table in three batches of randomly ordered rows. The second fails while writing to `failing_table`."""

    def run(stream, table: str, failing_table: str, **folders):
        rows = awkward_tables.build_all_tables()[table]
        random.Random(0).shuffle(rows)
        folders |= {"landing_dir": tmp_path / "landing", "output_dir": tmp_path / "out"}
        for batch_id in range(3):
            write_table(
                tmp_path / "landing" / f"{batch_id}.parquet", table, rows[batch_id::3]
            )
            if batch_id == 1:
                with stop_before_writing(failing_table):
                    stream(spark, **folders)
            else:
                result = stream(spark, **folders)
        return result, OutputFolder(spark, tmp_path / "out")

    return run


def test_weekly_sales(spark, run_with_a_stop, awkward_dir, tmp_path):
    result, out = run_with_a_stop(
        watch.watch_postings, "sales_daily", "weekly_totals", data_dir=awkward_dir
    )
    assert_same_rows(result, run_sql(awkward_dir, WEEKLY_SALES_BY_SERIES))
    with pytest.raises(ValueError, match="another job or as-of date"):
        watch.watch_postings(
            spark, tmp_path / "landing", awkward_dir, out.path, as_of=date(2022, 3, 23)
        )


def test_csv_ingest(run_with_a_stop, awkward_dir):
    file_stats, out = run_with_a_stop(
        watch.watch_csv_lines, "csv_lines", "rejected_lines"
    )
    parsed_sql = f"WITH {PARSED_LINES} SELECT * REPLACE (if(kind = 'good', ts, NULL) AS ts) FROM parsed"
    lines = run_sql(awkward_dir, parsed_sql).to_pylist()
    expected = []
    for file_id in awkward_tables.CSV_FILES:
        kinds = [line["kind"] for line in lines if line["file_id"] == file_id]
        valid_lines = [
            line
            for line in lines
            if line["file_id"] == file_id and line["kind"] == "good"
        ]
        date_range = [
            agg_fn((line["ts"] for line in valid_lines), default=None)
            for agg_fn in (min, max)
        ]
        counts = map(kinds.count, ("skipped", "good", "rejected"))
        expected.append(
            (
                file_id,
                *counts,
                *date_range,
                slow.mean([line["y"] for line in valid_lines]),
            )
        )
    assert_same_rows(file_stats, expected)
    for table, kind in (("series", "good"), ("rejected_lines", "rejected")):
        stored_keys = collect_sorted_rows(out.table(table).read(), "file_id", "line_no")
        assert stored_keys == sorted(
            (line["file_id"], line["line_no"]) for line in lines if line["kind"] == kind
        )


def test_series_upsert(run_with_a_stop, awkward_dir):
    weeks, out = run_with_a_stop(watch.watch_series, "weekly_series", "series_weeks")
    assert_same_rows(
        weeks.drop("first_loaded_ts"), run_sql(awkward_dir, f"WITH {GRID} FROM latest")
    )
    assert weeks.filter(F.col("first_loaded_ts") < F.col("loaded_ts")).count() == 6
    assert out.table("off_grid_reports").read().count() == 6


def test_trend_forecasts(run_with_a_stop, awkward_dir):
    result, _ = run_with_a_stop(
        watch.watch_trend_forecasts,
        "weekly_series",
        "trend_forecasts",
        data_dir=awkward_dir,
    )
    assert_same_rows(result, run_sql(awkward_dir, FUTURE_TREND_FORECASTS))


def test_forecasts_are_removed_when_restatement_leaves_one_observation(
    spark, empty_dir, tmp_path
):
    def process_batch(file_name, rows):
        write_table(tmp_path / "landing" / file_name, "weekly_series", rows)
        forecasts = watch.watch_trend_forecasts(
            spark, tmp_path / "landing", empty_dir, tmp_path / "out"
        )
        return collect_sorted_rows(forecasts.groupBy("series_id").count())

    reports = [
        (key, week_end_date(pos), 10.0 + pos, days_after(week_end_date(pos), 2))
        for key in (1, 2)
        for pos in (0, 1)
    ]
    assert process_batch("first.parquet", reports) == [(1, 12), (2, 12)]
    assert process_batch(
        "second.parquet", [(1, week_end_date(0), None, days_after(week_end_date(5), 2))]
    ) == [(2, 12)]


def test_accuracy_monitor(run_with_a_stop, awkward_dir):
    alerts, _ = run_with_a_stop(
        watch.watch_accuracy, "weekly_series", "alerts", data_dir=awkward_dir
    )
    expected = expected_alerts(awkward_dir)
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(alerts, expected)


def expected_alerts(data_dir: str) -> list[tuple]:
    expected = []
    for key, series in slow.reported_series(data_dir).items():
        train_end = max((date(2021, 12, 18) - series.first).days // 7 + 1, 0)
        if fit := slow.fit(series, "SK1", train_end):
            actual = series.y_adj[train_end : train_end + 12]
            live_mape = slow.mape(
                actual, fit.values[train_end : train_end + len(actual)]
            )
            train_mape = slow.mape(series.y_adj[fit.weeks], fit.values[fit.weeks])
            expected.append(
                (
                    key,
                    np.count_nonzero(slow.drop_nan(actual)),
                    live_mape,
                    train_mape,
                    bool(live_mape > 2 * train_mape),
                )
            )
    return expected
