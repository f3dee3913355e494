"""Joins and row numbering that stay evenly distributed when keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import task_count

# Broadcasting this many narrow rows takes a few megabytes.
MAX_BROADCAST_KEYS = 100_000

# Only the most frequent keys are salted; any other key accounts for less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000
MIN_ROWS_PER_SALT = 128


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, whose `n_rows` estimates that key's row count in `df`.

    Rows with a hot key are salted by the hash of `salt_by`, and the lookup row is replicated for each salt.
    `lookup_df` is read more than once, so it should be materialized. `how` is 'inner', 'left', 'semi' or 'anti'.
    """
    salts_per_key = F.least(
        F.ceil(F.col("n_rows") / MIN_ROWS_PER_SALT),
        F.lit(4 * task_count(df.sparkSession)),
    )
    hot_keys = (
        lookup_df.filter(F.col("n_rows") > MIN_ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select(key, salts_per_key.cast("int").alias("n_salts"))
    )
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted = df.join(salt_counts, key, "left").withColumn(
        "salt", F.pmod(F.hash(salt_by), n_salts)
    )
    replicated = lookup_df.join(salt_counts, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [key, "salt"], how)
        .drop("salt")
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table: broadcast it to avoid a shuffle if its count is small, else use `salted_join`."""
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(lookup_df), key, how)
    return salted_join(df, lookup_df, key, salt_by, how)


def with_row_numbers(
    df: DataFrame,
    name: str,
    group_cols: Sequence[str],
    bucket_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by `bucket_col` and then `order_cols`.

    Tasks sort individual buckets, never a whole group; only bucket counts are combined to compute the offsets.
    """
    keys = [*group_cols, bucket_col]
    cumulative_window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy(
        bucket_col
    )
    offsets = (
        df.groupBy(*keys)
        .count()
        .select(
            *keys, (F.sum("count").over(cumulative_window) - F.col("count")).alias(name)
        )
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) - 1
    )
    return df.join(offsets, keys).withColumn(name, F.col(name) + index_in_bucket)
