"""Business rules for selecting the sales to forecast and for backtesting models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

# Warehouse snapshot date. Every job that depends on it accepts an `as_of` override.
AS_OF = date(2022, 3, 16)

# First and last week of the spring 2020 panic buying, which should be excluded from training.
SURGE_WEEKS = (date(2020, 3, 14), date(2020, 5, 23))

# Sites that share a banner with real stores but are never forecast.
EXCLUDED_SITES = (
    "4549",
    "4913",
    "4914",
    "4934",
    "4982",
    "4983",
    "4984",
    "4987",
    "4988",
    "4989",
    "4990",
    "4991",
)

# Categories included in the Discount series.
DISCOUNT_CATEGORIES = (
    "Bakery",
    "Deli",
    "Ancillary",
    "Centre of Store",
    "HMR",
    "Cosmetics",
)

# Key columns for reported series and for series aggregated from daily sales, respectively.
SERIES_KEY = ("series_id",)
DEPARTMENT_KEY = ("cust_grp", "mch_2_desc")


@dataclass(frozen=True)
class SalesScope:
    """Filter criteria for daily sales.

    `as_of` determines which stores are open and which week is incomplete. `only` maps store or product
    attributes to their allowed values, e.g. `{"cust_grp": ["Market"]}`.
    """

    as_of: date = AS_OF
    first_year: int = 2018
    excluded_sites: Sequence[str] = EXCLUDED_SITES
    only: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @property
    def last_complete_week(self) -> date:
        """The last Saturday before the as-of date."""
        return self.as_of - timedelta(days=self.as_of.isoweekday() % 7 + 1)


def market_scope(as_of: date = AS_OF) -> SalesScope:
    """Return the scope for the Grocery department in Market stores."""
    return SalesScope(as_of, only={"cust_grp": ["Market"], "mch_2_desc": ["Grocery"]})


def discount_scope(as_of: date = AS_OF) -> SalesScope:
    """Return the scope for the six `DISCOUNT_CATEGORIES` in Discount stores."""
    return SalesScope(
        as_of, only={"cust_grp": ["Discount"], "mch_3_desc": DISCOUNT_CATEGORIES}
    )


@dataclass(frozen=True)
class SplitPlan:
    """Configuration for rolling-origin splits. All lengths are in weeks.

    The default `min_train` covers the start of 2018 until after the surge, and a `step` of three prevents
    splits from always ending in the same week of a four-week period. Training windows expand from the first
    week if `expanding` is set; otherwise they slide with a fixed length of `min_train`. If `most_recent` is
    set, the last test window ends on the series' last week; otherwise splits start as early as possible.
    `gap` is the number of weeks between the training and test windows.
    """

    horizon: int = 12
    min_train: int = 128
    step: int = 3
    max_splits: int = 18
    expanding: bool = True
    most_recent: bool = True
    gap: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.horizon, self.min_train, self.step, self.max_splits) < 1
            or self.gap < 0
        ):
            raise ValueError(
                f"Lengths must be positive and the gap must not be negative: {self}"
            )

    @property
    def shortest_series(self) -> int:
        """The minimum series length, in weeks, required for one split."""
        return self.min_train + self.gap + self.horizon


TWELVE_WEEK_PLAN = SplitPlan(horizon=12)
EIGHT_WEEK_PLAN = SplitPlan(horizon=8)

# The split whose coefficients are reported in model summaries.
SUMMARY_SPLIT = 12
