"""Estimate the forecasting workload at each candidate grain with HyperLogLog (HLL) sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.sales import SalesLookups
from tillcast.operators.scope import Dimensions
from tillcast.settings import SalesScope

# Sketches of 2 ** 14 registers estimate a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14

# Maps each distinct-count metric to the columns it uses in addition to the grain's keys.
COUNT_EXTRA_KEYS = {"n_series": [], "n_series_weeks": ["week_end_dt"]}


def estimate_series_counts(
    sales: DataFrame,
    dims: Dimensions,
    scope: SalesScope,
    grains: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Estimate the number of series and series-weeks with sales in a non-null department, per year and grain.

    Sketches for all grains are built in one pass, and only sketches are shuffled. Articles with the same scan
    code have the same sales, so codes are counted and weighted by `n_articles` to avoid a per-article fan-out.
    """
    keys_by_metric = {
        f"{grain}_{name}": [*keys, *extra_keys]
        for grain, keys in grains.items()
        for name, extra_keys in COUNT_EXTRA_KEYS.items()
    }
    columns = sorted(
        {"cal_yr_num", "mch_2_desc"}.union(*keys_by_metric.values()) - {"article_num"}
    )
    n_articles = F.count_distinct("article_num").alias("n_articles")
    article_counts = (
        dims.products.listings()
        .dropna(subset="mch_2_desc")
        .groupBy("scan_num")
        .agg(n_articles)
    )
    lookups = SalesLookups.of(dims, scope, columns)
    listings = lookups.listings.dropna(subset="mch_2_desc").join(
        article_counts, "scan_num"
    )
    grain_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            *(F.col(f"{grain}_{name}").alias(name) for name in COUNT_EXTRA_KEYS),
        )
        for grain in grains
    ]
    return (
        replace(lookups, listings=listings)
        .match(sales)
        .groupBy("cal_yr_num", "n_articles")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(_build_sketch(keys).alias(name) for name, keys in keys_by_metric.items()),
        )
        .groupBy("cal_yr_num")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                _merge_and_estimate(name, keys).alias(name)
                for name, keys in keys_by_metric.items()
            ),
        )
        .select("cal_yr_num", "n_rows", F.inline(F.array(*grain_structs)))
        .select("grain", "cal_yr_num", "n_rows", *COUNT_EXTRA_KEYS)
    )


def _build_sketch(keys: Sequence[str]) -> Column:
    return F.hll_sketch_agg(
        F.xxhash64(*("scan_num" if key == "article_num" else key for key in keys)),
        SKETCH_BITS,
    )


def _merge_and_estimate(sketch_col: str, keys: Sequence[str]) -> Column:
    if "article_num" in keys:
        return F.sum(F.col("n_articles") * _distinct_count(F.col(sketch_col)))
    return _distinct_count(F.hll_union_agg(sketch_col))


def _distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union makes it depend only on the registers, not on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
