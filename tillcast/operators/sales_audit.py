"""Audit where daily sales are dropped or double-counted when building the weekly series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_money, parse_scan_code
from tillcast.operators.products import Products
from tillcast.operators.scope import (
    Dimensions,
    day_status,
    eligible_site_rows,
    sales_calendar,
    site_statuses,
)
from tillcast.settings import SalesScope


def sales_by_site_status(
    sales: DataFrame, sites: DataFrame, banner_profiles: DataFrame, scope: SalesScope
) -> DataFrame:
    """Return every store with its status and its all-time row count and sales total."""
    site_totals = sales.groupBy("site_num").agg(
        F.count("*").alias("n_rows"), sum_money("amt").alias("sales")
    )
    return (
        site_statuses(sites, banner_profiles, scope)
        .join(site_totals, "site_num", "left")
        .select(
            "site_num",
            "status",
            F.zeroifnull("n_rows").alias("n_rows"),
            F.col("sales").cast("double"),
        )
    )


def filter_funnel(
    sales: DataFrame,
    dims: Dimensions,
    scope: SalesScope,
    department: str,
    customer_group: str,
) -> DataFrame:
    """Total rows and amounts per year by the first filter that drops them from a department's series, or 'kept'."""
    days = sales_calendar(dims.calendar).select(
        "trans_dt", day_status(dims.calendar, scope).alias("day")
    )
    sites = (
        eligible_site_rows(dims, scope)
        .groupBy("site_num")
        .agg(F.bool_or(F.col("cust_grp").eqNullSafe(customer_group)).alias("in_group"))
    )
    codes = (
        dims.products.listings("left")
        .groupBy("scan_num")
        .agg(
            F.bool_or(F.col("mch_2_desc").eqNullSafe(department)).alias("in_department")
        )
    )
    day_or_site_outcome = (
        F.when(F.col("day").isNull(), "no_calendar")
        .when(F.col("day") != "counted", F.col("day"))
        .when(F.col("in_group").isNull(), "site_not_eligible")
    )
    product_or_group_outcome = (
        F.when(F.col("in_department").isNull(), "no_article")
        .when(~F.col("in_department"), f"not_{department.lower()}")
        .when(~F.col("in_group"), f"not_{customer_group.lower()}")
        .otherwise("kept")
    )
    amounts = _select_amounts(
        sales.join(days, "trans_dt", "left").join(sites, "site_num", "left"),
        F.year("trans_dt").alias("trans_year"),
        day_or_site_outcome.alias("dropped_early"),
        "in_group",
    )
    return (
        dims.products.join_amounts(amounts, codes, "left")
        .groupBy(
            "trans_year",
            F.coalesce("dropped_early", product_or_group_outcome).alias("outcome"),
        )
        .agg(*_count_and_amount_aggs())
    )


def unmatched_keys(
    sales: DataFrame, calendar: DataFrame, products: Products, sites: DataFrame
) -> DataFrame:
    """Total rows and amounts per unmatched date, store and scan code. A sale counts under every check it fails."""
    days = sales_calendar(calendar).select("trans_dt", F.lit(True).alias("has_day"))
    stores = sites.select("site_num").distinct().withColumn("has_site", F.lit(True))
    codes = (
        products.listings("left")
        .groupBy("scan_num")
        .agg(F.count("is_classed").alias("n_classes"))
    )
    # Set matched keys to null so that a scan code's valid sales can be aggregated into one row.
    amounts = _select_amounts(
        sales.join(days, "trans_dt", "left").join(stores, "site_num", "left"),
        F.when(F.col("has_day").isNull(), F.col("trans_dt")).alias("unknown_date"),
        F.when(F.col("has_site").isNull(), F.col("site_num")).alias("unknown_site"),
        F.when(F.col("scan_num").isNull(), F.col("scan_cd")).alias("bad_code"),
        "has_site",
    )
    code = F.col("scan_num")
    checks = [
        ("unknown_date", F.col("unknown_date").isNotNull(), "unknown_date"),
        ("unknown_site", F.col("has_site").isNull(), "unknown_site"),
        ("bad_code", code.isNull(), "bad_code"),
        ("unknown_code", code.isNotNull() & F.col("n_classes").isNull(), "scan_num"),
        ("no_class", F.col("n_classes") == 0, "scan_num"),
    ]
    violations = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("problem"),
                F.col(key).cast("string").alias("key_value"),
            ),
        )
        for name, condition, key in checks
    ]
    return (
        products.join_amounts(amounts, codes, "left")
        .select(F.inline(F.array(*violations)), "amt", "n_rows")
        .dropna(subset="problem")
        .groupBy("problem", "key_value")
        .agg(*_count_and_amount_aggs())
    )


def repeated_keys(products: Products, sites: DataFrame) -> DataFrame:
    """Return the duplicate join keys in the dimension tables, with their row count in `n_dim_rows`."""
    duplicate_codes, duplicate_classes, duplicate_sites = (
        df.select("table_name", "key_value", "n_dim_rows")
        for df in _duplicate_keys_by_table(products, sites)
    )
    return duplicate_codes.union(duplicate_classes).union(duplicate_sites)


def double_counted_sales(
    sales: DataFrame, products: Products, sites: DataFrame
) -> DataFrame:
    """Return each duplicate dimension key with its number of matching sales rows and the overcounted amount."""
    group_cols = ["table_name", "key_value", "n_dim_rows"]
    duplicate_codes, duplicate_classes, duplicate_sites = _duplicate_keys_by_table(
        products, sites
    )
    class_codes = (
        products.articles.join(duplicate_classes, "mch_0_cd")
        .select("scan_cd", *group_cols)
        .distinct()
    )
    lookup = duplicate_codes.unionByName(class_codes).withColumnRenamed(
        "scan_cd", "scan_num"
    )
    code_matches = products.join_amounts(_select_amounts(sales), lookup)
    site_totals = sales.groupBy("site_num").agg(
        sum_money("amt").alias("amt"), F.count("*").alias("n_rows")
    )
    extra_amount = F.zeroifnull(sum_money("amt")) * (F.col("n_dim_rows") - 1)
    return (
        code_matches.select(*group_cols, "amt", "n_rows")
        .union(
            site_totals.join(duplicate_sites, "site_num").select(
                *group_cols, "amt", "n_rows"
            )
        )
        .union(
            repeated_keys(products, sites).select(*group_cols, F.lit(None), F.lit(0))
        )
        .groupBy(group_cols)
        .agg(
            F.sum("n_rows").alias("n_sales_rows"),
            extra_amount.cast("double").alias("extra_amount"),
        )
    )


def _duplicate_keys_by_table(products: Products, sites: DataFrame) -> list[DataFrame]:
    dimensions = [
        ("article", products.articles, "scan_cd"),
        ("mch_hierarchy", products.classes, "mch_0_cd"),
        ("site_hierarchy", sites, "site_num"),
    ]
    return [
        df.filter(F.col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(F.count("*").alias("n_dim_rows"))
        .filter("n_dim_rows > 1")
        .withColumns(
            {
                "table_name": F.lit(table_name),
                "key_value": F.col(join_key).cast("string"),
            }
        )
        for table_name, df, join_key in dimensions
    ]


def _select_amounts(sales: DataFrame, *columns: Column | str) -> DataFrame:
    parsed_sales = sales.withColumn("scan_num", parse_scan_code("scan_cd"))
    return parsed_sales.select(
        *columns, "scan_num", "amt", F.lit(1).cast("bigint").alias("n_rows")
    )


def _count_and_amount_aggs() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        sum_money("amt").cast("double").alias("amount"),
    ]
