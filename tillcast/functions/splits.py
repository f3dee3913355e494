"""Column expressions that derive rolling-origin splits from the series length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.settings import SplitPlan


def split_count(n_weeks: str, plan: SplitPlan) -> Column:
    """Return the number of splits for a series of length `n_weeks`."""
    uncapped_count = f"int(({n_weeks} - {plan.shortest_series}) / {plan.step}) + 1"
    return F.expr(
        f"if({n_weeks} < {plan.shortest_series}, 0, least({uncapped_count}, {plan.max_splits}))"
    )


def outer_train_stops(n_weeks: str, plan: SplitPlan) -> tuple[Column, Column]:
    """Return the exclusive training end indices of the first and last splits. With no splits, first > last."""
    span = (split_count(n_weeks, plan) - 1) * plan.step
    if not plan.most_recent:
        return F.lit(plan.min_train), span + plan.min_train
    last_stop = F.expr(f"{n_weeks} - {plan.gap + plan.horizon}")
    return last_stop - span, last_stop


def train_stops(n_weeks: str, plan: SplitPlan) -> Column:
    """Return an array of each split's exclusive training end index, or null if the series is too short."""
    first_stop, last_stop = outer_train_stops(n_weeks, plan)
    return F.when(
        first_stop <= last_stop, F.sequence(first_stop, last_stop, F.lit(plan.step))
    )
