"""Data quality reports for daily sales, dimension tables and reported series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators import sales_audit, series_audit
from tillcast.plans.inputs import Inputs
from tillcast.settings import AS_OF, TWELVE_WEEK_PLAN, SalesScope


def site_scope_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report each store's forecast eligibility or exclusion reason, and its all-time sales."""
    inputs = Inputs(spark, data_dir)
    sites = inputs.read("site_hierarchy")
    banner_profiles = inputs.read("banner_profiles")
    return sales_audit.sales_by_site_status(
        inputs.sales(), sites, banner_profiles, SalesScope(as_of)
    )


def sales_filter_funnel(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report row counts and amounts by filter outcome for the Market grocery series; outcomes sum to total sales."""
    inputs = Inputs(spark, data_dir)
    return sales_audit.filter_funnel(
        inputs.sales(), inputs.dimensions(), SalesScope(as_of), "Grocery", "Market"
    )


def unmatched_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates, stores and scan codes with no dimension match, whose sales are dropped from every series."""
    inputs = Inputs(spark, data_dir)
    calendar = inputs.read("corp_calendar")
    sites = inputs.read("site_hierarchy")
    return sales_audit.unmatched_keys(
        inputs.sales(), calendar, inputs.products(), sites
    )


def duplicate_dim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate scan code, class and store keys in the dimensions, and the sales they double-count."""
    inputs = Inputs(spark, data_dir)
    return sales_audit.double_counted_sales(
        inputs.sales(), inputs.products(), inputs.read("site_hierarchy")
    )


def duplicate_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks reported more than once per series, distinguishing restatements from unchanged duplicates."""
    return series_audit.find_duplicate_reports(
        Inputs(spark, data_dir).read("weekly_series")
    )


def off_grid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find holiday and series dates that are not Saturdays and therefore never match the weekly grid."""
    inputs = Inputs(spark, data_dir)

    def audit_table(table: str, key_col: str, date_col: str) -> DataFrame:
        return series_audit.find_off_grid_dates(
            inputs.read(table), key_col, date_col
        ).select(F.lit(table).alias("table_name"), "*")

    return audit_table("holiday_events", "event_name", "event_date").union(
        audit_table("weekly_series", "series_id", "ts")
    )


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series before modelling: length, gaps, masked and non-positive weeks, and split count."""
    return series_audit.assess_readiness(
        Inputs(spark, data_dir).adjusted_grid(), TWELVE_WEEK_PLAN
    )
