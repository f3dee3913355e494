"""Parse and resample time series from `DATE,Value` text files, one series per `file_id`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import finite_or_null
from tillcast.functions.weeks import midnight_utc, saturday_on_or_after

LINE_KINDS = ("skipped", "good", "rejected")

# Characters allowed around a field, and the accepted date and value formats.
PADDING = ' "'
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d|\d\d?/\d\d?/(?!0000)\d{4}"
NUMBER_PATTERN = r"-?\d++(?:\.\d++)?"
WELL_FORMED_DATE = rf"\A[{PADDING}]*+(?:{DATE_PATTERN})[{PADDING}]*+,"
WELL_FORMED_LINE = (
    rf"{WELL_FORMED_DATE}[{PADDING}]*+(?:{NUMBER_PATTERN})?[{PADDING}]*+\z"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `line_text` and set its `kind` to 'skipped', 'good' or 'rejected'.

    Blank lines are skipped, as is the header if the input has a `line_no` column. Valid lines get `day`, `ts`
    and `y`; rejected lines get a `reason`.
    """
    is_skipped = F.expr(
        "trim(line_text) = ''"
        + (" OR line_no = 1" if "line_no" in lines.columns else "")
    )
    date_text, value_text = (
        F.btrim(F.substring_index("line_text", ",", end), F.lit(PADDING))
        for end in (1, -1)
    )
    normalized_date = F.regexp_replace(date_text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")

    def parse_date_if_matches(pattern: str) -> Column:
        return F.when(
            F.rlike("line_text", F.lit(pattern)), normalized_date.try_cast("date")
        )

    is_valid = F.isnotnull("day")
    rejection_reason = (
        F.when(F.expr("regexp_count(line_text, ',') != 1"), "not_two_fields")
        .when(F.isnull(parse_date_if_matches(WELL_FORMED_DATE)), "bad_date")
        .otherwise("bad_value")
    )
    # The generator blocks predicate pushdown, so a filter on `kind` does not parse the line again.
    parsed = lines.withColumn(
        "day",
        F.explode(
            F.array(F.when(~is_skipped, parse_date_if_matches(WELL_FORMED_LINE)))
        ),
    )
    return parsed.withColumns(
        {
            "kind": F.when(is_valid, "good")
            .when(is_skipped, "skipped")
            .otherwise("rejected"),
            "reason": F.when(~(is_valid | is_skipped), rejection_reason),
            "ts": midnight_utc("day"),
            "y": F.when(is_valid & (value_text != ""), value_text.cast("double")),
        }
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that contain a valid data point."""
    return parsed.filter("kind = 'good'").drop("line_text", "kind", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return parsed.filter("kind = 'rejected'").drop("kind", "day", "ts", "y")


def first_points(points: DataFrame, n_rows: int) -> DataFrame:
    """Return each file's first `n_rows` points in line order. Spark applies the limit per task before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no"))
    return points.select(
        "file_id", row_num.alias("row_num"), "line_no", "ts", "y"
    ).filter(F.col("row_num") <= n_rows)


def weekly_means(points: DataFrame) -> DataFrame:
    """Average `y` per file for each week `ts` that has data points, regardless of the source frequency."""
    weeks = points.groupBy("file_id", saturday_on_or_after("day").alias("ts"))
    return weeks.agg(F.avg(finite_or_null("y")).alias("y"))


def resample(points: DataFrame, bin_days: int) -> DataFrame:
    """Average values over bins of `bin_days`, starting at each file's earliest day.

    Points are pre-aggregated by day, so each file's window partition has at most one row per calendar day.
    """
    return (
        points.groupBy("file_id", "day")
        .agg(F.expr("count(y) AS n_values"), F.expr("sum(y) AS total"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy("file_id")))
        .withColumn("bin_num", (F.datediff("day", "first_day") / bin_days).cast("int"))
        .groupBy(
            "file_id",
            "bin_num",
            F.date_add("first_day", F.col("bin_num") * bin_days).alias("bin_start"),
        )
        .agg(
            F.expr("sum(n_values) AS n_values"),
            F.expr("try_divide(sum(total), sum(n_values)) AS y_mean"),
        )
    )
