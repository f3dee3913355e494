"""Aggregate daily sales by week, store and product.

A sale counts once for every combination of dimension rows that it matches. To avoid join fan-out, each
dimension is deduplicated to its distinct attributes with a row count, and amounts are weighted by that count.
Amounts stay decimal until they are reported, so totals don't depend on row order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_money, multiply_money, parse_scan_code
from tillcast.operators.products import PRODUCT_ATTRIBUTES, Products
from tillcast.operators.scope import (
    Dimensions,
    eligible_site_rows,
    first_day_in_scope,
    is_day_in_scope,
    sales_calendar,
    site_grain,
)
from tillcast.session import checkpointed, run_concurrently
from tillcast.settings import DEPARTMENT_KEY, SalesScope

PERIODS_PER_YEAR = 13
QUARTERS_PER_YEAR = 4

STORE_DAY_SUMS = ("amt", "n_rows", "n_amounts")

# Caps the bitmasks at 64 bytes per scan code and week. Larger ones could cost more than the shuffle they avoid.
MAX_BITMASK_SITES = 64 * 8


@dataclass(frozen=True)
class SalesLookups:
    """Day, store and listing lookup tables for aggregating a scope's sales by `columns`."""

    scope: SalesScope
    columns: Sequence[str]
    dims: Dimensions
    first_day: Column
    days: DataFrame
    sites: DataFrame
    listings: DataFrame

    @classmethod
    def of(
        cls, dims: Dimensions, scope: SalesScope, columns: Sequence[str]
    ) -> SalesLookups:
        """Build the lookups for grouping by any sales or dimension columns."""
        required_cols = _required_columns(scope, columns)
        days = sales_calendar(dims.calendar).filter(
            is_day_in_scope(dims.calendar, scope)
        )
        sites = (
            eligible_site_rows(dims, scope)
            .groupBy(site_grain(required_cols))
            .agg(F.expr("count(*) AS n_site_rows"))
        )
        first_day = first_day_in_scope(dims.calendar, scope).scalar()
        listings = _count_product_matches(dims.products, required_cols)
        return cls(
            scope,
            columns,
            dims,
            first_day,
            days,
            sites,
            _filter_to_scope(listings, scope, PRODUCT_ATTRIBUTES),
        )

    def computed_once(self) -> SalesLookups:
        """Return a copy checkpointed to shared storage, for reuse across many batches of sales."""
        tasks = [
            partial(checkpointed, lookup)
            for lookup in (self.days, self.sites, self.listings)
        ]
        fetch_first_day = first_day_in_scope(self.dims.calendar, self.scope).first
        (first_day,), days, sites, listings = run_concurrently(
            self.days.sparkSession, fetch_first_day, *tasks
        )
        return replace(
            self, first_day=F.lit(first_day), days=days, sites=sites, listings=listings
        )

    def at_sites(self, sales: DataFrame) -> DataFrame:
        """Join sales to the in-scope days and stores, and add `scan_num` for the product join."""
        recent_sales = sales.filter(F.col("trans_dt") >= self.first_day)
        joined = recent_sales.join(self.days, "trans_dt").join(self.sites, "site_num")
        return _weight_by_site_matches(
            joined, _required_columns(self.scope, self.columns)
        )

    def match(self, sales: DataFrame) -> DataFrame:
        """Join in-scope sales to their listings, with `amt` and `n_rows` weighted for aggregation."""
        joined = _with_products(self.at_sites(sales), self.dims.products, self.listings)
        return _filter_to_scope(joined, self.scope, self.scope.only)

    def totals(self, sales: DataFrame) -> DataFrame:
        """Aggregate in-scope sales by `columns` into exact decimal `sales` and `n_rows`."""
        aggs = [sum_money("amt").alias("sales"), F.sum("n_rows").alias("n_rows")]
        return self.match(sales).groupBy(*self.columns).agg(*aggs)


def sum_sales(
    sales: DataFrame, dims: Dimensions, scope: SalesScope, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate in-scope sales by any sales or dimension columns into exact decimal `sales` and `n_rows`."""
    return SalesLookups.of(dims, scope, group_cols).totals(sales)


def weekly_sales(sales: DataFrame, dims: Dimensions, scope: SalesScope) -> DataFrame:
    """Return in-scope sales per week and corporate period, sorted. A week that spans two periods has two rows."""
    week_cols = ["week_end_dt", "corp_yr_num", "corp_pd_num", "corp_qtr_num"]
    year = F.col("corp_yr_num")
    totals = sum_sales(sales, dims, scope, week_cols).select(
        *week_cols,
        "sales",
        (year + F.col("corp_pd_num") / PERIODS_PER_YEAR).alias("year_period"),
        (year + F.col("corp_qtr_num") / QUARTERS_PER_YEAR).alias("year_quarter"),
    )
    return totals.orderBy(week_cols)


def weekly_totals(
    sales: DataFrame,
    dims: Dimensions,
    scope: SalesScope,
    keys: Sequence[str] = DEPARTMENT_KEY,
) -> DataFrame:
    """Return decimal `sales` and `n_rows` per series and week, dropping series with a null in any of `keys`."""
    return sum_sales(sales, dims, scope, [*keys, "week_end_dt"]).dropna(
        subset=list(keys)
    )


def store_day_totals(
    sales: DataFrame, products: Products, group_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate sales by store, day and the given sales or product columns.

    Returns decimal `amt`, `n_rows` and `n_amounts`, the count of non-null amounts. The totals are not
    filtered by scope, so they can replace the raw sales for any scope.
    """
    grain = ["site_num", "trans_dt", *group_cols]
    unit_weighted = sales.withColumns(
        {"n_site_rows": F.lit(1), "has_amount": F.isnotnull("amt")}
    )
    amounts = _weight_by_site_matches(unit_weighted, [*grain, "has_amount"])
    return (
        _with_products(amounts, products, _count_product_matches(products, group_cols))
        .groupBy(grain)
        .agg(
            sum_money("amt").cast("decimal(38, 2)").alias("amt"),
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(if(has_amount, n_rows, 0)) AS n_amounts"),
        )
    )


def weekly_totals_from_store_days(
    store_days: DataFrame,
    dims: Dimensions,
    scope: SalesScope,
    keys: Sequence[str] = DEPARTMENT_KEY,
) -> DataFrame:
    """Roll up `store_day_totals` to the same result as `weekly_totals`, plus `n_amounts`."""
    lookups = SalesLookups.of(dims, scope, keys)
    in_scope = _filter_to_scope(
        store_days.join(lookups.days, "trans_dt").join(lookups.sites, "site_num"),
        scope,
        scope.only,
    )
    count_aggs = (
        F.expr(f"sum({name} * n_site_rows) AS {name}")
        for name in ("n_rows", "n_amounts")
    )
    weighted = in_scope.dropna(subset=list(keys)).withColumn(
        "amt", multiply_money("amt", "n_site_rows")
    )
    return weighted.groupBy(*keys, "week_end_dt").agg(
        sum_money("amt").alias("sales"), *count_aggs
    )


def cast_sales_to_double(totals: DataFrame) -> DataFrame:
    """Cast `sales` to double. Use only after the final aggregation."""
    return totals.withColumn("sales", F.col("sales").cast("double"))


def weekly_article_totals(
    sales: DataFrame, dims: Dimensions, scope: SalesScope
) -> DataFrame:
    """Aggregate sales per article and week, with exact distinct counts of stores and days.

    Two `count_distinct` calls would triple the shuffled rows. Encoding days and stores as bitmasks allows map-side
    aggregation and a single shuffle. Above `MAX_BITMASK_SITES`, stores are counted with a two-stage aggregation
    instead. Each article has one scan code, so the article master is joined last, to the weekly totals.
    """
    day_bit = F.expr("shiftleft(1L, pmod(unix_date(trans_dt), 64))")
    lookups = SalesLookups.of(
        dims, scope, ["article_num", "week_end_dt", "site_num", "site_pos", "trans_dt"]
    )
    indexed_sites = lookups.sites.withColumn(
        "site_pos", F.dense_rank().over(Window.orderBy("site_num")) - 1
    )
    site_sales = (
        replace(lookups, sites=indexed_sites)
        .at_sites(sales)
        .withColumn("days", day_bit)
    )
    aggs = [F.sum("amt").alias("amt"), F.bit_or("days").alias("days")]
    n_eligible = lookups.sites.count()
    if n_eligible <= MAX_BITMASK_SITES:
        n_sites = _bitmap_count_distinct("site_pos", n_eligible)
    else:
        site_sales = site_sales.groupBy("scan_num", "week_end_dt", "site_num").agg(
            *aggs
        )
        n_sites = F.count("*")
    code_totals = site_sales.groupBy("scan_num", "week_end_dt").agg(
        *aggs, n_sites.alias("n_sites")
    )
    return dims.products.join_totals(code_totals, lookups.listings).select(
        "article_num",
        "week_end_dt",
        multiply_money("amt", "n_listings").cast("double").alias("sales"),
        "n_sites",
        F.bit_count("days").cast("bigint").alias("n_days"),
    )


def period_shares(
    sales: DataFrame, dims: Dimensions, scope: SalesScope, keys: Sequence[str]
) -> DataFrame:
    """Return sales per series and corporate period, with each period's share of its quarter."""
    quarter_keys = [*keys, "corp_yr_num", "corp_qtr_num"]
    period_totals = (
        weekly_totals(sales, dims, scope, [*quarter_keys, "corp_pd_num"])
        .repartition(*quarter_keys)
        .groupBy(*quarter_keys, "corp_pd_num")
        .agg(F.sum("sales").alias("amount"), F.count("*").alias("n_weeks"))
    )
    period_sales = F.col("amount").cast("double")
    quarter_sales = (
        F.sum("amount").over(Window.partitionBy(quarter_keys)).cast("double")
    )
    return period_totals.select(
        *quarter_keys,
        "corp_pd_num",
        period_sales.alias("sales"),
        quarter_sales.alias("quarter_sales"),
        F.try_divide(period_sales, quarter_sales).alias("quarter_share"),
        "n_weeks",
    )


def compare_runs(
    sales: DataFrame,
    dims: Dimensions,
    old_scope: SalesScope,
    old_cutoff: datetime,
    new_scope: SalesScope,
    keys: Sequence[str] = DEPARTMENT_KEY,
) -> DataFrame:
    """Compare the weekly totals of an old run (sales posted before `old_cutoff`) and a new run (all sales).

    Each sale is flagged with the runs that include it, so one scan of the sales serves both.
    """
    days = sales_calendar(dims.calendar).withColumns(
        {
            "old_day": is_day_in_scope(dims.calendar, old_scope),
            "new_day": is_day_in_scope(dims.calendar, new_scope),
        }
    )
    sites = (
        eligible_site_rows(dims, old_scope)
        .withColumn("is_old", F.lit(True))
        .union(eligible_site_rows(dims, new_scope).withColumn("is_old", F.lit(False)))
        .groupBy(site_grain(keys))
        .agg(
            F.expr("count_if(is_old) AS n_old_rows"),
            F.expr("count_if(NOT is_old) AS n_new_rows"),
        )
        .withColumn("n_site_rows", F.greatest("n_old_rows", "n_new_rows"))
    )
    in_old = F.expr("old_day AND n_old_rows > 0") & (F.col("posted_ts") < old_cutoff)
    in_new = F.expr("new_day AND n_new_rows > 0")
    flagged = (
        sales.join(days, "trans_dt")
        .join(sites, "site_num")
        .withColumns({"in_old": in_old, "in_new": in_new})
        .filter("in_old OR in_new")
    )
    columns = [*keys, "week_end_dt", "in_old", "in_new"]
    totals = (
        _with_products(
            _weight_by_site_matches(flagged, columns),
            dims.products,
            _count_product_matches(dims.products, columns),
        )
        .dropna(subset=list(keys))
        .selectExpr(
            "*", "if(in_old, amt, NULL) AS old_amt", "if(in_new, amt, NULL) AS new_amt"
        )
        .groupBy(*keys, "week_end_dt")
        .agg(
            sum_money("old_amt").alias("old"),
            sum_money("new_amt").alias("new"),
            F.bool_or("in_old").alias("in_old"),
            F.bool_or("in_new").alias("in_new"),
        )
    )
    difference = F.zeroifnull("new") - F.zeroifnull("old")
    status = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(difference == 0, "same")
        .otherwise("changed")
    )
    return totals.select(
        *keys,
        "week_end_dt",
        F.col("old").cast("double").alias("sales_old"),
        F.col("new").cast("double").alias("sales_new"),
        difference.cast("double").alias("difference"),
        status.alias("status"),
    )


def enrich_sales(
    sales: DataFrame, calendar: DataFrame, products: Products, sites: DataFrame
) -> DataFrame:
    """Left-join sales to their week, article, class and store: one row per match, with nulls where unmatched."""
    parsed_sales = sales.withColumn("scan_num", parse_scan_code("scan_cd"))
    return (
        products.join_rows(parsed_sales, products.listings("left"))
        .join(sales_calendar(calendar), "trans_dt", "left")
        .join(sites, "site_num", "left")
        .select(
            *("scan_cd", "site_num", "trans_dt", "amt", "scan_num", "week_end_dt"),
            *("article_num", "mch_2_desc", "mch_3_desc", "banner", "cust_grp"),
        )
    )


def _bitmap_count_distinct(index_col: str, n_bits: int) -> Column:
    """Return the exact distinct count of an integer column with values in [0, `n_bits`).

    With `collect_set`, a task would sort all its input rows instead of keeping one row per group.
    """
    masks = [
        F.expr(
            f"bit_or(if({index_col} BETWEEN {offset} AND {offset + 63}, shiftleft(1L, {index_col} - {offset}), 0))"
        )
        for offset in range(0, n_bits, 64)
    ]
    return sum(map(F.bit_count, masks), F.lit(0)).cast("bigint")


def _required_columns(scope: SalesScope, columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*columns, *scope.only]))


def _filter_to_scope(
    df: DataFrame, scope: SalesScope, attributes: Collection[str]
) -> DataFrame:
    """Apply the `scope.only` filters for the given attributes."""
    for name, values in scope.only.items():
        df = df.filter(F.col(name).isin(*values)) if name in attributes else df
    return df


def _weight_by_site_matches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *(name for name in columns if name not in PRODUCT_ATTRIBUTES),
        parse_scan_code("scan_cd").alias("scan_num"),
        multiply_money("amt", "n_site_rows").alias("amt"),
        F.col("n_site_rows").alias("n_rows"),
    )


def _count_product_matches(products: Products, columns: Sequence[str]) -> DataFrame:
    attributes = [name for name in columns if name in PRODUCT_ATTRIBUTES]
    return (
        products.listings()
        .groupBy("scan_num", *attributes)
        .agg(F.count("*").alias("n_listings"))
    )


def _with_products(
    amounts: DataFrame, products: Products, listings: DataFrame
) -> DataFrame:
    weighted_cols = {
        "amt": multiply_money("amt", "n_listings"),
        "n_rows": F.expr("n_rows * n_listings"),
    }
    return products.join_amounts(amounts, listings).withColumns(weighted_cols)
