"""Streaming, line-by-line ingestion of CSV series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.csv_series import (
    LINE_KINDS,
    filter_valid_lines,
    parse_lines,
    rejected_lines,
)
from tillcast.session import cached, run_concurrently
from tillcast.sources.folders import OutputFolder
from tillcast.sources.stored import StoredTable
from tillcast.streaming.landing import start_foreach_batch


def start_csv_ingest(
    lines_df: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to `series` and invalid ones to `rejected_lines`, and update the stats in `file_accounts`.

    A file's lines may arrive out of order and across multiple micro-batches.
    """
    series_table = output.table("series")
    rejected_table = output.table("rejected_lines")
    stats_table = _accounts_table(output)
    metrics = {
        **{
            f"n_{kind}": ((F.col("kind") == kind).cast("bigint"), F.sum)
            for kind in LINE_KINDS
        },
        "first_ts": (F.col("ts"), F.min),
        "last_ts": (F.col("ts"), F.max),
        "n_values": (F.col("y").isNotNull().cast("bigint"), F.sum),
        "y_total": (F.col("y"), F.sum),
    }
    agg_exprs = [agg_func(name).alias(name) for name, (_, agg_func) in metrics.items()]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_lines(batch_df)) as parsed_df:
            metrics_df = parsed_df.select(
                "file_id", *(expr.alias(name) for name, (expr, _) in metrics.items())
            )
            run_concurrently(
                output.spark,
                lambda: series_table.append(
                    filter_valid_lines(parsed_df).select(
                        "file_id", "line_no", "ts", "y"
                    ),
                    label,
                ),
                lambda: rejected_table.append(rejected_lines(parsed_df), label),
                lambda: stats_table.merge(
                    metrics_df.groupBy("file_id").agg(*agg_exprs), agg_exprs, label
                ),
            )

    return start_foreach_batch(lines_df, output, "csv_ingest", process_batch, interval)


def file_accounts(output: OutputFolder) -> DataFrame:
    """Return per-file counts of skipped, valid and rejected lines, plus the date range and mean of the valid ones."""
    stats_df = _accounts_table(output).read()
    return stats_df.withColumn("y_mean", F.try_divide("y_total", "n_values")).drop(
        "y_total", "n_values"
    )


def _accounts_table(output: OutputFolder) -> StoredTable:
    return output.table("file_accounts", ["file_id"])
