"""Reader for a directory of `DATE,Value` CSV files, each containing one series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files

# Skip the header and read each line as a single column, using a delimiter that cannot occur within a line. This
# preserves the raw text of rejected lines, and a line exceeding the reader's column limit is rejected like any
# other malformed line instead of failing the load. `parse_lines` casts the two fields to their types.
CSV_SCHEMA = "`DATE,Value` string"
CSV_OPTIONS = {"header": True, "sep": "\r", "quote": "", "recursiveFileLookup": True}

# The CSV reader skips lines containing only spaces and control characters.
BLANK_LINE_PATTERN = r"\A[\x00-\x20]*\z"


class CsvFolder:
    """Recursive reader for a CSV directory. Each row's `file_name` is its source path relative to the directory.

    The series name is that path without `.csv`. `file_id` is the name if it is a plain integer, and its hash
    otherwise. If `in_parts` is set, a numeric suffix before `.csv` is a part number, as in `7.1.csv` and `7.2.csv`.
    """

    def __init__(self, spark: SparkSession, path: str, in_parts: bool = False) -> None:
        self.spark = spark
        self.path = str(path)
        self.in_parts = in_parts

    def data_lines(self) -> DataFrame:
        """Read raw lines into `line_text`, excluding headers and lines the CSV reader treats as blank."""
        lines_df = (
            self.spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(self.path)
        )
        return lines_df.select(
            *self._file(F.col("_metadata.file_path")), lines_df[0].alias("line_text")
        )

    def line_counts(self) -> DataFrame:
        """Count lines per file as `n_lines`, grouping blank lines by `line_text` and all others under null."""
        lines_df = self.spark.read.text(self.path, recursiveFileLookup=True)
        blank_text = F.when(
            F.col("value").rlike(BLANK_LINE_PATTERN), F.col("value")
        ).alias("line_text")
        counts_df = (
            lines_df.select("_metadata.file_path", blank_text)
            .groupBy("file_path", "line_text")
            .count()
        )
        return counts_df.select(
            *self._file(F.col("file_path")),
            "line_text",
            F.col("count").alias("n_lines"),
        )

    def _file(self, uri: Column) -> list[Column]:
        base_path = files.uri_path(self.spark, self.path).rstrip("/") + "/"
        relative_path = F.substr(uri, F.instr(uri, base_path) + len(base_path))
        file_name = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        part_pattern = r"(\.[0-9]+)?" if self.in_parts else ""
        series_name = F.regexp_replace(
            file_name, rf"(?i){part_pattern}\.csv(\.gz|\.bz2)?\z", ""
        )
        numeric_id = F.when(
            series_name.rlike(r"\A(0|-?[1-9][0-9]*)\z"), series_name.try_cast("bigint")
        )
        return [
            F.coalesce(numeric_id, F.xxhash64(series_name)).alias("file_id"),
            file_name.alias("file_name"),
        ]
