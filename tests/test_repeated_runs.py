"""Test rerunning jobs into the same output folder after their inputs, dates or settings change."""

from __future__ import annotations

import os
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    make_weekly_series_rows,
    collect_sorted_rows,
    week_end_date,
    write_table,
    write_tables,
)
from tillcast.jobs import sales_tables, selection, training
from tillcast.models import solvers
from tillcast.models.configs import ModelConfig
from tillcast.settings import AS_OF, SplitPlan
from tillcast.sources.folders import OutputFolder

FEBRUARY_CUTOFF = datetime(2022, 2, 16, tzinfo=UTC)


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def folder(tmp_path):
    """Write input tables that a test may modify. The sales table is a directory so that tests can add files."""
    for table, rows in awkward_tables.build_all_tables().items():
        file = (
            "sales_daily.parquet/first day.parquet"
            if table == "sales_daily"
            else f"{table}.parquet"
        )
        write_table(tmp_path / "in" / file, table, rows)
    return tmp_path / "in"


def test_merge_handles_out_of_order_postings_and_deleted_files(spark, folder, out):
    def write_sale(file_name, sale_date, posted_ymd):
        sale = (
            "600",
            "0010",
            sale_date,
            Decimal("12.34"),
            datetime(*posted_ymd, tzinfo=UTC),
        )
        write_table(folder / "sales_daily.parquet" / file_name, "sales_daily", [sale])

    def assert_merge_matches_full_refresh():
        merged_df = sales_tables.weekly_sales_late_merge(
            spark, folder, out.path, cutoffs=[None]
        )
        assert_same_rows(
            merged_df.drop("sales_before", "status"),
            sales_tables.weekly_sales_by_series(spark, folder),
        )

    write_sale("from_the_future.parquet", date(2021, 5, 5), (2038, 1, 1))
    sales_tables.weekly_sales_late_merge(spark, folder, out.path, cutoffs=[None])
    write_sale("next_night.parquet", date(2022, 3, 11), (2022, 3, 16))
    write_sale("long_overdue.parquet", date(2019, 2, 2), (2019, 2, 3))
    assert_merge_matches_full_refresh()
    (folder / "sales_daily.parquet" / "from_the_future.parquet").unlink()
    assert_merge_matches_full_refresh()


def test_changing_as_of_date_does_not_reread_processed_sales(spark, folder, out):
    day_before = date.fromordinal(AS_OF.toordinal() - 1)
    expected = sales_tables.weekly_sales_by_series(
        spark, folder, as_of=day_before
    ).toArrow()
    sales_tables.weekly_sales_late_merge(spark, folder, out.path, cutoffs=[None])
    # Deliberately corrupt the row data while preserving the file's schema, size and modification time.
    file = folder / "sales_daily.parquet" / "first day.parquet"
    original_stat = file.stat()
    file.write_bytes(bytes(1000) + file.read_bytes()[1000:])
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_table(folder / "sales_daily.parquet" / "quiet_day.parquet", "sales_daily", [])
    merged_df = sales_tables.weekly_sales_late_merge(
        spark, folder, out.path, day_before, [None]
    )
    assert_same_rows(merged_df.drop("sales_before", "status"), expected)


def test_training_and_reselection_reuse_stored_configs(spark, folder, out):
    level_shift = make_weekly_series_rows(
        {99: [500.0 + pos % 5 for pos in range(200)] + [900.0] * 4}
    )
    write_table(
        folder / "weekly_series.parquet",
        "weekly_series",
        awkward_tables.build_series_reports() + level_shift,
    )
    configs = [
        ModelConfig("SK1", yearly_order=3),
        ModelConfig("lagged", yearly_order=1, lag_mean=True, lags=[1, 3]),
    ]
    errors = selection.annual_model_selection_job(
        spark, folder, out.path, configs, plan=SplitPlan(horizon=4)
    )
    best_configs = collect_sorted_rows(
        errors.filter("is_best"), "series_id", "config_name"
    )
    term_counts = (
        training.model_training_job(spark, folder, out.path)
        .groupBy("series_id", "config_name")
        .count()
    )
    assert set(collect_sorted_rows(term_counts, "config_name", "count")) == {
        ("SK1", 12),
        ("lagged", 9),
    }

    reselection_df = selection.reselection_job(spark, folder, out.path)
    assert reselection_df.filter("action = 'reselected'").count() > 0
    assert (
        collect_sorted_rows(reselection_df, "series_id", "config_name") == best_configs
    )
    with pytest.raises(ValueError, match="other settings"):
        selection.reselection_job(spark, folder, out.path, configs=["SK1"])


def test_republishes_on_window_change_and_rejects_older_cutoff(spark, folder, out):
    def publish(*cutoffs, **options):
        published = training.forecast_publish_job(
            spark, folder, out.path, cutoffs, ["SK0"], **options
        )
        return dict(
            collect_sorted_rows(
                published.filter("series_id = 1 AND ts = DATE '2022-04-02'"),
                "run_num",
                "forecast",
            )
        )

    first_run = publish(FEBRUARY_CUTOFF)
    write_table(
        folder / "anomaly_windows.parquet",
        "anomaly_windows",
        [(week_end_date(0), week_end_date(300), 500.0, None, None)],
    )
    assert publish(FEBRUARY_CUTOFF)[2] > first_run[1] + 400
    assert publish(None).keys() == publish(FEBRUARY_CUTOFF, None).keys() == {3}
    january_cutoff = datetime(2022, 1, 26, tzinfo=UTC)
    with pytest.raises(ValueError, match="newer"):
        publish(january_cutoff)
    assert publish(january_cutoff, allow_older=True).keys() == {4}


def test_interval_job_overwrites_only_run_with_same_cutoff(spark, tmp_path, out):
    def run_interval_job(*cutoffs):
        runs = training.forecast_interval_job(
            spark, data_dir, out.path, cutoffs, configs=["SK0"]
        )
        return collect_sorted_rows(
            runs.filter("series_id = 1 AND forecast_step = 1"),
            "run_num",
            "ts",
            "forecast",
        )

    data_dir = write_tables(
        tmp_path / "in", {"weekly_series": awkward_tables.build_series_reports()}
    )
    [latest_run] = run_interval_job(None)
    both_runs = run_interval_job(FEBRUARY_CUTOFF, None)
    assert both_runs[0] == latest_run and both_runs[1][1] < latest_run[1]
    write_table(
        tmp_path / "in" / "anomaly_windows.parquet",
        "anomaly_windows",
        [(week_end_date(0), week_end_date(300), 50.0, None, 1)],
    )
    assert run_interval_job(FEBRUARY_CUTOFF) == [
        latest_run,
        (2, both_runs[1][1], pytest.approx(both_runs[1][2] + 50)),
    ]


def test_non_converged_refits_are_reported(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr(solvers, "MAX_NEWTON_STEPS", 1)
    training.model_training_job(spark, awkward_dir, out.path, ["SK5"])
    assert (1, "SK5", "not_converged") in collect_sorted_rows(
        out.table("troubled_refits").read()
    )
