"""Test that pruning high-MAPE configs before the shuffle does not affect model selection. All series are synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    make_weekly_series_rows,
    collect_sorted_rows,
    write_tables,
)
from tillcast.models.configs import SEASONAL, TREND
from tillcast.models.task import prune_configs_by_mape
from tillcast.operators.fitting import backtest
from tillcast.operators.metrics import mean_errors, with_test_metrics
from tillcast.operators.selection import TIE_TOLERANCE, best_config_folds
from tillcast.plans import evaluation
from tillcast.plans.evaluation import MAPE_PRUNING_MARGIN
from tillcast.plans.inputs import Inputs
from tillcast.session import task_count
from tillcast.settings import TWELVE_WEEK_PLAN

SERIES_VALUES = awkward_tables.generate_series_values()


def count_last_shuffle_rows(df) -> int:
    """Return the number of rows shuffled into the final stage. `df` must already have been collected."""
    last_stage = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    return (
        last_stage.collectLeaves()
        .head()
        .plan()
        .metrics()
        .apply("shuffleRecordsWritten")
        .value()
    )


@pytest.fixture(scope="module")
def odd_histories(spark, tmp_path_factory):
    """Build the edge-case series plus a null-ID one, a constant one and one whose last fits fail, all duplicated."""
    extra_series = {
        None: SERIES_VALUES[2],
        30: np.full(150, 0.1),
        31: np.where(np.arange(219) >= 200, 1.7e308, SERIES_VALUES[1]),
    }
    tables = {
        "weekly_series": (
            awkward_tables.build_series_reports()
            + make_weekly_series_rows(extra_series)
        )
        * 2,
        "anomaly_windows": awkward_tables.ANOMALY_WINDOWS,
        "holiday_events": awkward_tables.events(),
    }
    return Inputs(
        spark, write_tables(tmp_path_factory.mktemp("odd"), tables)
    ).histories()


@pytest.mark.parametrize(
    "query", [evaluation.report_by_period, evaluation.report_by_step]
)
def test_report_shuffles_only_selected_folds(spark, tmp_path, query):
    data_dir = write_tables(
        tmp_path,
        {
            "weekly_series": make_weekly_series_rows(
                {key: SERIES_VALUES[key] for key in (1, 2, 3)}
            )
        },
    )
    report = query(spark, data_dir)
    assert {row.config_name for row in report.collect()} == {"SK0", "SK1"}
    assert count_last_shuffle_rows(report) == 3 * TWELVE_WEEK_PLAN.max_splits
    assert report.rdd.getNumPartitions() == task_count(spark)


def test_pruning_preserves_best_config_for_edge_cases_and_ties(odd_histories):
    def select_best_folds(histories, margin):
        configs = [TREND, SEASONAL, replace(SEASONAL, name="Copy")]
        folds = backtest(histories, configs, TWELVE_WEEK_PLAN, mape_margin=margin)
        return best_config_folds(with_test_metrics(folds), "test_mape").select(
            folds.columns
        )

    assert_same_rows(
        select_best_folds(odd_histories, MAPE_PRUNING_MARGIN),
        select_best_folds(odd_histories, None),
        rtol=0,
        atol=0,
    )
    assert (
        select_best_folds(
            odd_histories.filter("n_weeks < 0"), MAPE_PRUNING_MARGIN
        ).count()
        == 0
    )


@pytest.mark.parametrize("margin", [MAPE_PRUNING_MARGIN, 0.1, 2])
def test_pruning_margin_is_consistent_with_spark_mape(odd_histories, margin):
    def compute_errors(margin):
        folds = backtest(
            odd_histories, [TREND, SEASONAL], TWELVE_WEEK_PLAN, mape_margin=margin
        )
        return mean_errors(with_test_metrics(folds))

    exceeds_margin = f"test_mape > min(test_mape) OVER (PARTITION BY series_id) * (1 + {margin}D) AS is_beaten"
    expected = (
        compute_errors(None)
        .selectExpr("*", exceeds_margin)
        .filter("is_beaten IS NOT TRUE")
    )
    columns = ("series_id", "config_name", "n_splits")
    assert collect_sorted_rows(compute_errors(margin), *columns) == collect_sorted_rows(
        expected, *columns
    )


@pytest.mark.parametrize(
    ("other_forecast", "kept"),
    [
        (2 + TIE_TOLERANCE, "ab"),
        (2 - TIE_TOLERANCE, "ab"),
        (2.001, "a"),
        (1.0, "b"),
        (np.inf, "a"),
        (np.nan, "ab"),
    ],
)
def test_pruning_keeps_near_ties_and_configs_without_mape(other_forecast, kept):
    results = [
        {
            "config_name": [name],
            "actual": np.ones((1, 12)),
            "forecast": np.full((1, 12), forecast),
        }
        for name, forecast in (("a", 2.0), ("b", other_forecast))
    ]
    assert [
        result["config_name"][0]
        for result in prune_configs_by_mape(results, MAPE_PRUNING_MARGIN)
    ] == list(kept)
