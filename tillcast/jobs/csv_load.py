"""Load time series from a directory of CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.csv_series import (
    LINE_KINDS,
    filter_valid_lines,
    parse_lines,
    rejected_lines,
)
from tillcast.session import cached
from tillcast.sources.csv_files import CsvFolder
from tillcast.sources.folders import OutputFolder


def load_csv_series(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Parse `DATE,Value` files into the `series` table, with columns `file_id`, `ts` and `y`.

    Each file is one series, unless `in_parts` is set to combine files such as `7.1.csv` and `7.2.csv`. A valid line
    has a valid date and a value that is a plain number or empty. Invalid lines go to `rejected_lines` with their
    source file and rejection reason. `line_counts` holds each file's skipped, valid and rejected counts, which sum
    to its total line count. A rerun overwrites all three tables.
    """
    folder = CsvFolder(spark, csv_dir, in_parts)
    out = OutputFolder(spark, output_dir)
    with cached(parse_lines(folder.data_lines())) as parsed, cached(
        folder.line_counts()
    ) as counts:
        unparsed_lines = counts.filter("trim(line_text) != ''").withColumn(
            "n_lines", F.expr("explode(sequence(1, n_lines))")
        )
        classified_lines = parsed.unionByName(
            parse_lines(unparsed_lines.drop("n_lines"))
        )
        outputs = out.write_all(
            series=filter_valid_lines(parsed).select("file_id", "ts", "y"),
            rejected_lines=rejected_lines(classified_lines),
            line_counts=_summarize_line_counts(counts, classified_lines),
        )
    return outputs["series"]


def _summarize_line_counts(counts: DataFrame, classified_lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind. The header and any empty or space-only lines count as skipped."""
    blank_count = "sum(if(trim(line_text) = '', n_lines, 0))"
    header_count = "count_if(line_text IS NULL)"
    return (
        counts.unionByName(classified_lines, allowMissingColumns=True)
        .groupBy("file_id", "file_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.expr(f"{blank_count} + {header_count} AS n_skipped"),
            *(
                F.expr(f"count_if(kind = '{kind}') AS n_{kind}")
                for kind in LINE_KINDS
                if kind != "skipped"
            ),
        )
    )
