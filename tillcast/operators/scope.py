"""Date and store eligibility filters for a `SalesScope`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.products import Products
from tillcast.settings import SalesScope

SITE_ATTRIBUTES = ("banner", "profile", "cust_grp")


@dataclass(frozen=True)
class Dimensions:
    """The dimension tables that daily sales are joined to.

    The calendar and store tables have no join hint: Spark broadcasts them while under its auto-broadcast threshold.
    """

    calendar: DataFrame
    products: Products
    sites: DataFrame
    banner_profiles: DataFrame


def sales_calendar(calendar: DataFrame) -> DataFrame:
    """Rename the calendar's date columns to the names used for sales."""
    return calendar.withColumnsRenamed(
        {"cal_dt": "trans_dt", "cal_wk_end_dt": "week_end_dt"}
    )


def is_day_in_scope(calendar: DataFrame, scope: SalesScope) -> Column:
    """Return a predicate for calendar rows within the scope's years and outside the current, incomplete week.

    The current week is identified by the as-of date's calendar year and corporate week number, so in early
    January its December days are still included. If the as-of date is missing from the calendar, no day of
    that year is known to be in a complete week.
    """
    current_week = (
        calendar.filter(F.col("cal_dt") == scope.as_of).select("corp_wk_num").scalar()
    )
    year = F.col("cal_yr_num")
    return (year >= scope.first_year) & (
        (year != scope.as_of.year) | (F.col("corp_wk_num") != current_week)
    )


def first_day_in_scope(calendar: DataFrame, scope: SalesScope) -> DataFrame:
    """Return one row with the first date of the scope's years, which lets scans skip older sales."""
    return calendar.filter(F.col("cal_yr_num") >= scope.first_year).agg(F.min("cal_dt"))


def day_status(calendar: DataFrame, scope: SalesScope) -> Column:
    """Classify a calendar row as 'counted', 'too_early' or 'running_week'."""
    return (
        F.when(is_day_in_scope(calendar, scope), "counted")
        .when(F.col("cal_yr_num") < scope.first_year, "too_early")
        .otherwise("running_week")
    )


def site_statuses(
    sites: DataFrame, banner_profiles: DataFrame, scope: SalesScope
) -> DataFrame:
    """Return one row per store with its `status`: 'excluded', 'eligible', 'unlisted' or 'not_open'."""
    is_open = _is_open(scope)
    status = (
        F.when(_is_excluded(scope), "excluded")
        .when(F.bool_or(is_open & F.col("is_listed")), "eligible")
        .when(F.bool_or(is_open), "unlisted")
        .otherwise("not_open")
    )
    listed = banner_profiles.withColumn("is_listed", F.lit(True))
    return (
        sites.join(listed, ["banner", "profile"], "left")
        .groupBy("site_num")
        .agg(status.alias("status"))
    )


def eligible_site_rows(dims: Dimensions, scope: SalesScope) -> DataFrame:
    """Return all dimension rows of the stores that are eligible for forecasting.

    A store has several rows after a banner change, and is eligible if any of them is open and listed. Semi
    joins keep Spark's size estimate equal to that of the store table, so the result can still be auto-broadcast.
    """
    candidates = dims.sites.filter(_is_open(scope) & ~_is_excluded(scope))
    listed = candidates.join(dims.banner_profiles, ["banner", "profile"], "left_semi")
    return dims.sites.join(listed, "site_num", "left_semi")


def site_grain(columns: Sequence[str]) -> list[str]:
    """Return `site_num` and any store attributes in `columns`."""
    return ["site_num", *(name for name in columns if name in SITE_ATTRIBUTES)]


def _is_open(scope: SalesScope) -> Column:
    return F.expr(
        f"opn_dt < DATE '{scope.as_of}' AND (cls_dt IS NULL OR cls_dt > DATE '{scope.as_of}')"
    )


def _is_excluded(scope: SalesScope) -> Column:
    return F.col("site_num").isin(*scope.excluded_sites)
