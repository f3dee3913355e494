"""Join sales to the article master, the only dimension that grows with the business.

The master, or the subset a query needs, is broadcast only if its row count is small enough. Otherwise the join
shuffles, and best sellers must not skew a single task: sales that will be summed are pre-aggregated per code,
and sales that must remain individual rows are salted.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import sum_money
from tillcast.session import MAX_BROADCAST_ROWS, task_count

PRODUCT_ATTRIBUTES = ("article_num", "mch_0_cd", "mch_2_desc", "mch_3_desc")

# The most frequent codes are salted; any other code has under 1 / MAX_SALTED_CODES of the rows. They are
# identified from a sample, which affects only partitioning, never the join result.
MAX_SALTED_CODES = 1_000
SAMPLE_FRACTION = 0.01


@dataclass
class Products:
    """The article master and the merchandise classes. Lookups are keyed by `scan_num`."""

    articles: DataFrame
    classes: DataFrame
    max_broadcast_rows: int = MAX_BROADCAST_ROWS

    @cached_property
    def can_broadcast(self) -> bool:
        """Whether the article master is small enough to broadcast. The count reads only Parquet footers."""
        return self.articles.count() <= self.max_broadcast_rows

    def listings(self, how: str = "inner") -> DataFrame:
        """Join articles to their class rows. `how="left"` keeps unmatched articles, with a null `is_classed`."""
        articles = self.articles.select(
            F.col("scan_cd").alias("scan_num"), "article_num", "mch_0_cd"
        )
        classes = self.classes.withColumn("is_classed", F.lit(True))
        return articles.dropna(subset="scan_num").join(classes, "mch_0_cd", how)

    def join_amounts(
        self, amounts: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup derived from `listings` to rows whose `amt` and `n_rows` the caller will sum.

        Rows that match on all other columns may be pre-aggregated into one.
        """
        if self._is_small(lookup):
            return _join_by_code(amounts, F.broadcast(lookup), how)
        grain = [name for name in amounts.columns if name not in ("amt", "n_rows")]
        totals = amounts.groupBy(grain).agg(
            sum_money("amt").alias("amt"), F.sum("n_rows").alias("n_rows")
        )
        return _join_by_code(totals, lookup, how)

    def join_totals(
        self, totals: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup derived from `listings` to rows that are already aggregated and so have no key skew."""
        return _join_by_code(
            totals, F.broadcast(lookup) if self._is_small(lookup) else lookup, how
        )

    def join_rows(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup derived from `listings` to rows read directly from a file scan, without aggregating."""
        if self.can_broadcast:
            return df.join(F.broadcast(lookup), "scan_num", "left")
        n_salts = task_count(df.sparkSession)
        code = F.col("scan_num")
        is_skewed = code.isNull() | code.isin(_find_skewed_codes(df))
        # A seeded `rand` over a file scan is deterministic across task retries.
        salt = F.when(is_skewed, (F.rand(seed=0) * n_salts).cast("int")).otherwise(0)
        lookup_salts = F.explode(
            F.sequence(F.lit(0), F.when(is_skewed, n_salts - 1).otherwise(0))
        )
        return (
            df.withColumn("salt", salt)
            .join(lookup.withColumn("salt", lookup_salts), ["scan_num", "salt"], "left")
            .drop("salt")
        )

    def _is_small(self, lookup: DataFrame) -> bool:
        return self.can_broadcast or lookup.count() <= self.max_broadcast_rows


def _join_by_code(df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    valid_lookup = lookup.filter("scan_num >= 0").withColumnRenamed(
        "scan_num", "listed_num"
    )
    # With a plain equality, Spark would push an inferred null check down to the scan and parse every code twice.
    return df.join(valid_lookup, F.expr("ifnull(scan_num, -1) = listed_num"), how).drop(
        "listed_num"
    )


def _find_skewed_codes(df: DataFrame) -> list[int]:
    counts = (
        df.sample(SAMPLE_FRACTION, seed=0)
        .dropna(subset="scan_num")
        .groupBy("scan_num")
        .count()
    )
    return [
        row.scan_num for row in counts.orderBy(F.desc("count")).take(MAX_SALTED_CODES)
    ]
