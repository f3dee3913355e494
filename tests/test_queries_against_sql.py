"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, run_sql
from tillcast.jobs import benchmarks, sales_tables, series_tables, tables_sql
from tillcast.plans import (
    audits,
    audits_sql,
    backtests,
    evaluation,
    fits,
    forecasts,
    sales,
    sales_sql,
    series,
    series_sql,
    studies,
    trend_sql,
)

SQL_BY_QUERY = {
    sales.market_weekly_sales: sales_sql.MARKET_WEEKLY_SALES,
    sales.discount_weekly_sales: sales_sql.DISCOUNT_WEEKLY_SALES,
    sales.article_weekly_sales: sales_sql.ARTICLE_WEEKLY_SALES,
    sales.fiscal_period_sales: sales_sql.FISCAL_PERIOD_SALES,
    sales.weekly_sales_restatement: sales_sql.WEEKLY_SALES_RESTATEMENT,
    audits.site_scope_sales: audits_sql.SITE_SCOPE_SALES,
    audits.sales_filter_funnel: audits_sql.SALES_FILTER_FUNNEL,
    audits.unmatched_sales_keys: audits_sql.UNMATCHED_SALES_KEYS,
    audits.duplicate_dim_keys: audits_sql.DUPLICATE_DIM_KEYS,
    audits.duplicate_weeks: audits_sql.DUPLICATE_WEEKS,
    audits.off_grid_dates: audits_sql.OFF_GRID_DATES,
    audits.series_readiness: audits_sql.SERIES_READINESS,
    series.csv_series_preview: series_sql.CSV_SERIES_PREVIEW,
    series.resample_7d: series_sql.SEVEN_DAY_MEANS,
    series.mask_anomalies: series_sql.ADJUSTED_WEEKS,
    series.scale_by_max: series_sql.SCALED_WEEKS,
    series.lag_mean_1_4: series_sql.LAG_MEANS,
    series.event_features: series_sql.EVENT_FLAGS,
    series.feature_vectors: series_sql.FEATURE_VECTORS,
    series.changepoint_hinges: series_sql.CHANGEPOINT_HINGES,
    series.rolling_splits: series_sql.ROLLING_SPLITS,
    fits.trend_fit: trend_sql.TREND_FITS,
    backtests.trend_backtest: trend_sql.TREND_BACKTEST,
    evaluation.fold_metrics_extra: trend_sql.EXTRA_FOLD_METRICS,
    forecasts.trend_forecast: trend_sql.FUTURE_TREND_FORECASTS,
    forecasts.site_department_forecast: trend_sql.SITE_DEPARTMENT_FORECASTS,
    studies.granularity_comparison: trend_sql.DIRECT_AND_BOTTOM_UP,
    sales_tables.sales_enriched: tables_sql.SALES_ENRICHED,
    sales_tables.weekly_sales_by_series: tables_sql.WEEKLY_SALES_BY_SERIES,
    sales_tables.weekly_sales_late_merge: tables_sql.WEEKLY_SALES_AFTER_MERGES,
    series_tables.regular_weeks: tables_sql.REGULAR_WEEKS,
    benchmarks.market_backtest_job: tables_sql.MARKET_ERROR_REPORTS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_sql(data_dir, SQL_BY_QUERY[query])
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)


def test_approx_series_counts_are_within_tolerance(spark, data_dir):
    exact = (
        run_sql(data_dir, sales_sql.EXACT_SERIES_COUNTS)
        .to_pandas()
        .set_index(["grain", "cal_yr_num"])
    )
    estimated = (
        sales.approx_series_counts(spark, data_dir)
        .toPandas()
        .set_index(["grain", "cal_yr_num"])
    )
    assert estimated.n_rows.sort_index().equals(exact.n_rows.sort_index())
    assert (
        (estimated - exact).abs().sort_index()
        <= (0.05 * exact).clip(lower=2).sort_index()
    ).all(axis=None)
