"""Tables derived from daily sales: enriched rows, and weekly totals updated with late-arriving postings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.jobs.ledger import IngestionLedger
from tillcast.operators.sales import (
    SalesLookups,
    cast_sales_to_double,
    enrich_sales,
    weekly_totals,
    weekly_totals_from_store_days,
)
from tillcast.operators.scope import Dimensions
from tillcast.plans.inputs import Inputs
from tillcast.settings import AS_OF, DEPARTMENT_KEY, SalesScope
from tillcast.sources.folders import OutputFolder, fingerprint
from tillcast.sources.schemas import SALES_TABLES, WAREHOUSE_TABLES
from tillcast.sources.stored import StoredTable

WEEKLY_KEY = (*DEPARTMENT_KEY, "week_end_dt")

# Exclusive upper bound of each posting batch. The final None includes all remaining postings.
POSTING_CUTOFFS = (
    datetime(2022, 1, 1, tzinfo=UTC),
    datetime(2022, 2, 1, tzinfo=UTC),
    None,
)


def sales_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sales with week, article, class and store attributes to `sales_enriched`, preserving all rows."""
    inputs = Inputs(spark, data_dir).checked(*WAREHOUSE_TABLES)
    calendar = inputs.read("corp_calendar")
    sites = inputs.read("site_hierarchy")
    enriched = enrich_sales(inputs.sales(), calendar, inputs.products(), sites)
    return OutputFolder(spark, output_dir).write("sales_enriched", enriched)


def weekly_sales_by_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write weekly sales by customer group and department to `weekly_totals`."""
    inputs = Inputs(spark, data_dir).checked(*SALES_TABLES)
    totals = weekly_totals(inputs.sales(), inputs.dimensions(), SalesScope(as_of))
    return cast_sales_to_double(
        weekly_table(OutputFolder(spark, output_dir)).replace(totals)
    )


def weekly_sales_late_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    cutoffs: Sequence[datetime | None] = POSTING_CUTOFFS,
) -> DataFrame:
    """Incrementally merge new postings into `weekly_totals`, one cutoff at a time.

    A cutoff of None includes all available postings. `IngestionLedger` tracks processed files, so a run reads only
    new ones, regardless of posting time, and retracts those that were changed or deleted. If the as-of date, the
    calendar or the stores have changed, the table is rebuilt from the ledger's totals. Returns the table with each
    row's initial value and its status since the initial load: 'inserted', 'updated' or 'unchanged'.
    """
    inputs = Inputs(spark, data_dir).checked(*SALES_TABLES)
    out = OutputFolder(spark, output_dir)
    table = weekly_table(out)
    ledger = IngestionLedger(inputs, out)
    dims = inputs.dimensions()
    scope = SalesScope(as_of)
    scope_fingerprint = fingerprint(
        inputs.stamp("corp_calendar", "site_hierarchy", "banner_profiles"), scope
    )
    aggregations = [F.expr("if(sum(n_amounts) > 0, sum(sales), NULL) AS sales")]
    aggregations += [
        F.sum(name).alias(name)
        for name in ("n_rows", "n_amounts", "sales_before", "n_rows_before")
    ]

    def aggregate_batches(batches: Sequence[str], is_initial: bool) -> DataFrame:
        weeks = weekly_totals_from_store_days(ledger.store_days(batches), dims, scope)
        return weeks.withColumns(
            {
                f"{n}_before": F.when(F.lit(is_initial), F.col(n))
                for n in ("sales", "n_rows")
            }
        )

    for cutoff in cutoffs:
        ledger.post(cutoff)
        batches, labels = ledger.batches, set(table.labels)
        n_merged = max(
            (
                n
                for n, batch in enumerate(batches, 1)
                if f"{scope_fingerprint}-{batch}" in labels
            ),
            default=0,
        )
        if n_merged:
            for batch in batches[n_merged:]:
                table.merge(
                    aggregate_batches([batch], is_initial=False),
                    aggregations,
                    f"{scope_fingerprint}-{batch}",
                )
        else:
            initial_totals = aggregate_batches(batches, is_initial=True).filter(
                "n_rows > 0"
            )
            nullable_sales = {
                name: F.expr(f"if(n_amounts > 0, {name}, NULL)")
                for name in ("sales", "sales_before")
            }
            table.replace(
                initial_totals.withColumns(nullable_sales),
                f"{scope_fingerprint}-{batches[-1]}",
            )
    return _with_weekly_changes(table.read())


def weekly_table(out: OutputFolder) -> StoredTable:
    """Return the `weekly_totals` table. Amounts are stored as decimals so totals do not depend on merge order."""
    return out.table("weekly_totals", WEEKLY_KEY, dated_by="week_end_dt")


def build_posting_lookups(dims: Dimensions, scope: SalesScope) -> SalesLookups:
    """Build the lookup tables for postings. They are materialized once, so each batch only runs its own joins."""
    return SalesLookups.of(dims, scope, WEEKLY_KEY).computed_once()


def merge_postings(
    table: StoredTable, postings: DataFrame, lookups: SalesLookups, label: str
) -> None:
    """Merge a batch of postings into the weekly totals. The merge is idempotent per `label`."""
    aggregations = [F.sum("sales").alias("sales"), F.sum("n_rows").alias("n_rows")]
    table.merge(
        lookups.totals(postings).dropna(subset=list(DEPARTMENT_KEY)),
        aggregations,
        label,
    )


def _with_weekly_changes(weeks: DataFrame) -> DataFrame:
    """Add each week's change `status`. Fully retracted weeks remain stored with `n_rows` = 0 and are filtered out."""
    is_unchanged = F.expr("n_rows = n_rows_before AND sales <=> sales_before")
    status = (
        F.when(F.isnull("n_rows_before"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    output_columns = (
        *WEEKLY_KEY,
        "sales",
        "n_rows",
        F.col("sales_before").cast("double"),
        status.alias("status"),
    )
    return cast_sales_to_double(weeks.filter("n_rows > 0").select(*output_columns))
