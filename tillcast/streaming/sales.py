"""Incremental aggregation of streaming postings into weekly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillcast.jobs.sales_tables import (
    merge_postings,
    build_posting_lookups,
    weekly_table,
)
from tillcast.operators.sales import cast_sales_to_double
from tillcast.operators.scope import Dimensions
from tillcast.settings import SalesScope
from tillcast.sources.folders import OutputFolder, fingerprint
from tillcast.streaming.landing import start_foreach_batch


def start_weekly_sales(
    postings_df: DataFrame,
    dims: Dimensions,
    scope: SalesScope,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch of postings into `weekly_totals` by customer group, department and week of sale.

    No watermark is used: postings can arrive months late, and one bad date would close every open week. Running
    totals are stored in the table, so the query is stateless. The scope determines which postings are included,
    so totals written under a different scope cannot be resumed.
    """
    table = weekly_table(output)
    scope_fingerprint = fingerprint(scope)
    if not all(label.endswith(scope_fingerprint) for label in table.labels):
        raise ValueError(
            f"{table.path} holds totals of another job or as-of date; use a new output folder"
        )
    lookups = build_posting_lookups(dims, scope)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        merge_postings(table, batch_df, lookups, f"{label}-{scope_fingerprint}")

    return start_foreach_batch(
        postings_df, output, "weekly_sales", process_batch, interval
    )


def current_weekly_sales(output: OutputFolder) -> DataFrame:
    """Return weekly sales as of the last committed batch."""
    return cast_sales_to_double(weekly_table(output).read())
