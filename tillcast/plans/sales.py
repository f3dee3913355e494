"""Daily sales aggregated by week and fiscal period."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import sales, sizing
from tillcast.plans.inputs import Inputs
from tillcast.settings import AS_OF, SalesScope, discount_scope, market_scope

# Series key columns for each candidate forecast grain.
GRAINS = {
    "site": ["site_num"],
    "site_department": ["site_num", "mch_2_desc"],
    "article": ["article_num"],
    "site_article": ["site_num", "article_num"],
}

YEAR_START_RUN = date(2022, 1, 1)


def market_weekly_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return Grocery sales per complete week for open, eligible Market stores, ordered by week."""
    inputs = Inputs(spark, data_dir)
    return sales.cast_sales_to_double(
        sales.weekly_sales(inputs.sales(), inputs.dimensions(), market_scope(as_of))
    )


def discount_weekly_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales of six categories per complete week for open, eligible Discount stores, ordered by week."""
    inputs = Inputs(spark, data_dir)
    return sales.cast_sales_to_double(
        sales.weekly_sales(inputs.sales(), inputs.dimensions(), discount_scope(as_of))
    )


def article_weekly_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return weekly sales per article, with distinct counts of stores and days with sales."""
    inputs = Inputs(spark, data_dir)
    return sales.weekly_article_totals(
        inputs.sales(), inputs.dimensions(), SalesScope(as_of)
    )


def fiscal_period_sales(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return sales by banner, category and fiscal period, with each period's share of its quarter."""
    inputs = Inputs(spark, data_dir)
    return sales.period_shares(
        inputs.sales(), inputs.dimensions(), SalesScope(as_of), ["banner", "mch_3_desc"]
    )


def weekly_sales_restatement(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    old_as_of: date = YEAR_START_RUN,
) -> DataFrame:
    """Compare weekly department sales with an earlier run.

    Differences come from store openings, closures and late-arriving postings. The earlier run includes only
    records posted by the end of its as-of date, in UTC.
    """
    inputs = Inputs(spark, data_dir)
    cutoff = datetime.combine(old_as_of + timedelta(days=1), time(), UTC)
    return sales.compare_runs(
        inputs.sales(),
        inputs.dimensions(),
        SalesScope(old_as_of),
        cutoff,
        SalesScope(as_of),
    )


def approx_series_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the number of distinct series and series-weeks with sales per candidate grain and year."""
    inputs = Inputs(spark, data_dir)
    return sizing.estimate_series_counts(
        inputs.sales(), inputs.dimensions(), SalesScope(as_of), GRAINS
    )
