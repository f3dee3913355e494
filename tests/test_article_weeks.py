"""Tests for distinct store counts per article and week across chain sizes. All rows are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import awkward_tables
from tests.support import assert_same_rows, days_after, run_sql, write_tables
from tillcast.plans import sales, sales_sql

MONDAY = date(2021, 5, 3)
DAY_WITHOUT_WEEK = MONDAY + timedelta(days=8)


def build_store_tables(n_sites: int) -> dict[str, list[tuple]]:
    """Build tables where every store sells code 100, with some null or duplicate codes, stores and amounts."""
    site_nums = [f"{n:04d}" for n in range(n_sites)]
    sales_rows = [
        ("100", site, MONDAY, Decimal("1.25")) for site in [*site_nums, "unknown", None]
    ]
    for n, site in enumerate(site_nums):
        code = ("200", " 0200 ", "300", None, "999")[n % 5]
        sales_rows += [
            (
                code,
                site,
                MONDAY + timedelta(days=n % 9),
                None if code == "300" else Decimal(n),
            )
        ] * 2
    return {
        "sales_daily": [(*sale, days_after(MONDAY, 10)) for sale in sales_rows],
        "article": awkward_tables.ARTICLES,
        "mch_hierarchy": awkward_tables.CLASSES,
        "site_hierarchy": [
            (n, awkward_tables.OPEN_DATE, None, "Alder", "L130", "Market")
            for n in site_nums + site_nums[::7]
        ],
        "banner_profiles": [("Alder", "L130")],
        "corp_calendar": [
            (day, year, None if day == DAY_WITHOUT_WEEK else week_end, *rest)
            for day, year, week_end, *rest in awkward_tables.calendar()
        ],
    }


@pytest.mark.parametrize("n_sites", [0, 1, 64, 65, 512, 513])
def test_counts_distinct_stores_for_any_chain_size(spark, tmp_path, n_sites):
    data_dir = write_tables(tmp_path, build_store_tables(n_sites))
    result = sales.article_weekly_sales(spark, data_dir).toArrow()
    assert max(result["n_sites"].to_pylist(), default=0) == n_sites
    assert_same_rows(result, run_sql(data_dir, sales_sql.ARTICLE_WEEKLY_SALES))
