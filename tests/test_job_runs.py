"""Test job execution: output tables, input validation, reruns and recovery after interruption."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_table,
    write_tables,
)
from tillcast.jobs import (
    benchmarks,
    cycle,
    sales_tables,
    selection,
    series_tables,
    tables_sql,
    training,
)
from tillcast.jobs.registry import registry_table
from tillcast.models import solvers
from tillcast.models.configs import ModelConfig
from tillcast.sources.folders import OutputFolder
from tillcast.sources.schemas import SchemaMismatch


@pytest.fixture
def out(spark, tmp_path):
    return OutputFolder(spark, tmp_path / "out")


def test_market_backtest_writes_reports_and_overwrites_on_rerun(
    spark, awkward_dir, out
):
    benchmarks.market_backtest_job(spark, awkward_dir, out.path, as_of=date(2000, 1, 1))
    assert out.table("report_by_step").read().count() == 0
    benchmarks.market_backtest_job(spark, awkward_dir, out.path)

    column_counts = {
        "report_by_step": 26,
        "report_by_period": 8,
        "report_by_horizon": 7,
    }
    for name, n_columns in column_counts.items():
        report_df = out.table(name).read()
        assert (report_df.count(), len(report_df.columns)) == (18, n_columns)
    splits_df = out.table("split_metrics").read()
    means_df = splits_df.agg(
        F.avg("test_mape").alias("test_mape"), F.avg("test_rmse").alias("test_rmse")
    )
    assert_same_rows(
        out.table("mean_metrics").read().select(means_df.columns), means_df
    )
    assert collect_sorted_rows(out.table("repeated_weeks").read()) == [
        (date(2019, 6, 15), 2)
    ]
    assert ("site_hierarchy", "0004", 2) in collect_sorted_rows(
        out.table("repeated_keys").read()
    )


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (
            lambda table: table.drop_columns("amt"),
            "amt should be decimal.* but is missing",
        ),
        (
            lambda table: table.set_column(
                2, "trans_dt", table["trans_dt"].cast("string")
            ),
            "date but is string",
        ),
    ],
)
def test_schema_mismatch_fails_job_before_writing(spark, tmp_path, damage, complaint):
    data_dir = write_tables(tmp_path / "in", {})
    sales_path = tmp_path / "in" / "sales_daily.parquet"
    pq.write_table(damage(pq.read_table(sales_path)), sales_path)
    with pytest.raises(SchemaMismatch, match=complaint):
        benchmarks.market_backtest_job(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "settings"),
    [
        (benchmarks.market_model_selection_job, {"configs": ["SK0", "SK9"]}),
        (benchmarks.discount_benchmark_job, {"configs": []}),
        (selection.annual_model_selection_job, {"configs": ["SK1", "SK1"]}),
        (selection.annual_model_selection_job, {"metric": "luck"}),
        (cycle.forecast_cycle_job, {"phases": ["guess"]}),
        (cycle.forecast_cycle_job, {"keys": ["store"]}),
    ],
)
def test_invalid_settings_are_rejected_before_reading(spark, job, settings):
    with pytest.raises(ValueError):
        job(spark, "no such folder", **settings)


@pytest.mark.parametrize(("split_num", "n_terms"), [(12, 36), (18, 0)])
def test_discount_benchmark_summarises_best_model_or_flags_missing_summary(
    spark, awkward_dir, out, split_num, n_terms
):
    benchmarks.discount_benchmark_job(
        spark, awkward_dir, out.path, configs=["SK1"], split_num=split_num
    )
    assert out.table("winner_coefficients").read().count() == n_terms
    assert collect_sorted_rows(
        out.table("winner").read(), "config_name", "has_summary"
    ) == [("SK1", n_terms > 0)]
    assert out.table("winner_forecasts").read().count() == 18 * 8
    assert out.table("series").read().agg(F.max("y_scaled")).first()[0] == 1


def test_annual_selection_resumes_after_interruption(
    spark, awkward_dir, out, stop_before_writing
):
    settings = {"configs": ["SK0", "SK2"], "metric": "rmse"}
    with stop_before_writing("split_metrics", nth=2):
        selection.annual_model_selection_job(spark, awkward_dir, out.path, **settings)
    committed_files = out.table("split_metrics").read().inputFiles()
    result = selection.annual_model_selection_job(
        spark, awkward_dir, out.path, **settings
    )

    assert_same_rows(
        result, selection.annual_model_selection_job(spark, awkward_dir, **settings)
    )
    assert out.table("histories").version == 1
    assert set(committed_files) < set(out.table("split_metrics").read().inputFiles())
    best_configs_df = result.filter("is_best").select(
        "series_id", "config_name", "mean_mape", "mean_rmse"
    )
    assert_same_rows(registry_table(out).read(), best_configs_df)
    assert collect_sorted_rows(out.table("configs").read(), "config_name") == [
        ("SK0",),
        ("SK2",),
    ]
    assert collect_sorted_rows(out.table("too_short_series").read()) == [
        (9, 139),
        (15, 1),
    ]


def test_training_uses_stored_registry_and_replaces_series_terms(
    spark, awkward_dir, out
):
    def train(config_name):
        selection.annual_model_selection_job(
            spark, awkward_dir, out.path, configs=[config_name]
        )
        return collect_sorted_rows(
            training.model_training_job(spark, awkward_dir, out.path).filter(
                "series_id = 2"
            ),
            "term",
        )

    assert any(term.startswith("hinge_") for (term,) in train("SK6"))
    assert train("SK0") == [("growth",), ("intercept",)]
    skip_reasons = dict(
        collect_sorted_rows(
            out.table("series_without_model").read(), "series_id", "reason"
        )
    )
    assert skip_reasons == {
        5: "no_config_chosen",
        9: "too_short",
        15: "too_short",
        18: "no_config_chosen",
    }


def test_interrupted_publish_leaves_table_consistent(
    spark, awkward_dir, out, stop_before_writing
):
    with stop_before_writing("published_forecasts", nth=2):
        training.forecast_publish_job(spark, awkward_dir, out.path)
    assert set(
        collect_sorted_rows(training.published_table(out).read(), "run_num")
    ) == {(1,)}
    resumed_df = training.forecast_publish_job(spark, awkward_dir, out.path)
    assert_same_rows(resumed_df, training.forecast_publish_job(spark, awkward_dir))


def test_interrupted_reselection_leaves_registry_consistent(
    spark, awkward_dir, out, stop_before_writing
):
    with stop_before_writing("registry", nth=2):
        selection.reselection_job(spark, awkward_dir, out.path)
    initial_rows = collect_sorted_rows(
        registry_table(out).read(), "series_id", "config_name", "mean_mape"
    )
    result = selection.reselection_job(spark, awkward_dir, out.path)
    assert initial_rows == collect_sorted_rows(
        result.filter("action != 'added'"), "series_id", "old_config", "old_mape"
    )
    assert out.table("registry_review").version == 1


def test_replaying_postings_batch_is_idempotent(
    spark, awkward_dir, out, stop_before_writing
):
    with stop_before_writing("weekly_totals", nth=3):
        sales_tables.weekly_sales_late_merge(spark, awkward_dir, out.path)
    for _ in range(2):
        result = sales_tables.weekly_sales_late_merge(spark, awkward_dir, out.path)
        assert_same_rows(
            result, run_sql(awkward_dir, tables_sql.WEEKLY_SALES_AFTER_MERGES)
        )
    assert sales_tables.weekly_table(out).version == 4


def test_merge_is_incremental_until_scope_changes(spark, tmp_path, out):
    tables = awkward_tables.build_all_tables()
    target_table = sales_tables.weekly_table(out)
    initial_sales = [sale for sale in tables["sales_daily"] if sale[-1].year < 2022]
    data_dir = write_tables(tmp_path / "in", tables | {"sales_daily": initial_sales})
    sales_tables.weekly_sales_late_merge(spark, data_dir, out.path, cutoffs=[None])
    [first_label] = target_table.labels

    write_table(
        tmp_path / "in" / "sales_daily.parquet", "sales_daily", tables["sales_daily"]
    )
    result = sales_tables.weekly_sales_late_merge(
        spark, data_dir, out.path, cutoffs=[None]
    )
    assert_same_rows(result, run_sql(data_dir, tables_sql.WEEKLY_SALES_AFTER_MERGES))
    assert target_table.labels[:-1] == [first_label]

    rebuilt_df = sales_tables.weekly_sales_late_merge(
        spark, data_dir, out.path, date(2022, 3, 9), [None]
    )
    assert set(collect_sorted_rows(rebuilt_df, "status")) == {("unchanged",)}


def test_registry_change_triggers_publish_when_reports_are_unchanged(
    spark, awkward_dir, out
):
    for name in ("SK0", "SK1"):
        registry_table(out).replace(
            spark.sql(f"SELECT 1L AS series_id, '{name}' AS config_name"), name
        )
        published_df = training.forecast_publish_job(
            spark, awkward_dir, out.path, cutoffs=[None]
        )
    assert (
        collect_sorted_rows(published_df, "run_num", "config_name") == [(2, "SK1")] * 12
    )


def test_cycle_resumes_at_first_incomplete_phase(
    spark, awkward_dir, out, stop_before_writing
):
    def get_table_versions():
        return [
            out.table(name).version
            for name in ("series", "registry", "models", "forecasts")
        ]

    settings = {
        "keys": ["site_num"],
        "configs": ["SK0", ModelConfig("lagged", yearly_order=2, lag_mean=True)],
    }
    with stop_before_writing("models"):
        cycle.forecast_cycle_job(spark, awkward_dir, out.path, **settings)
    assert get_table_versions() == [1, 1, 0, 0]
    forecasts_df = cycle.forecast_cycle_job(spark, awkward_dir, out.path, **settings)
    assert get_table_versions() == [1, 1, 2, 1]
    stable_site_df = forecasts_df.filter("site_num = '0001' AND forecast > 0")
    assert collect_sorted_rows(stable_site_df, "forecast_step") == [
        (n,) for n in range(1, 13)
    ]

    weekly_settings = {
        "as_of": date(2022, 3, 9),
        "phases": ["prepare", "train", "forecast"],
    }
    cycle.forecast_cycle_job(
        spark, awkward_dir, out.path, **settings, **weekly_settings
    )
    assert get_table_versions() == [2, 1, 3, 2]
    assert collect_sorted_rows(
        out.table("series_without_forecast").read(), "site_num", "reason"
    ) == [("0005", "no_config_chosen")]


def test_off_grid_reports_are_quarantined(spark, awkward_dir, out):
    series_tables.regular_weeks(spark, awkward_dir, out.path)
    assert collect_sorted_rows(out.table("off_grid_reports").read(), "series_id") == [
        (1,),
        (1,),
        (1,),
        (2,),
        (12,),
        (19,),
    ]


def test_unconverged_gamma_fits_are_reported(spark, awkward_dir, out, monkeypatch):
    monkeypatch.setattr(solvers, "MAX_NEWTON_STEPS", 1)
    fitted = collect_sorted_rows(
        series_tables.gamma_fit(spark, awkward_dir, out.path)
        .select("series_id")
        .distinct()
    )
    reported = collect_sorted_rows(
        out.table("troubled_gamma_fits").read(), "series_id", "status"
    )
    assert fitted and reported == [(key, "not_converged") for (key,) in fitted]
