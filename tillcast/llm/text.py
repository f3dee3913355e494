"""Word splitting and helpers for processing text in column expressions and executor tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
WORD = f"[^{WHITE_SPACE}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a single character is faster than matching words."""
    return F.array_remove(
        F.split(F.regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " "), " "), ""
    )


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split text on line feeds, keeping blank lines."""
    return F.split(null_to_empty(text), "\n")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id`, cast to long, and `text`, with nulls replaced by empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    The optimizer may inline a regular column's expression into every filter and lambda that references it, which
    would re-split a text for each of its words. A generator acts as an optimization barrier.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` within an expression, evaluating `value` only once."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, func)


def alias_by_position(df: DataFrame) -> list[Column]:
    """Alias the input columns by position to avoid name collisions with intermediate columns."""
    escaped = (name.replace("`", "``") for name in df.columns)
    return [F.col(f"`{name}`").alias(f"given_{i}") for i, name in enumerate(escaped)]


def restore_columns(
    df: DataFrame, original_df: DataFrame, /, **columns: Column
) -> DataFrame:
    """Undo `alias_by_position`, selecting the columns of `original_df` from `df` and replacing or adding `columns`."""
    restored = [
        columns.pop(name.lower(), F.col(f"given_{i}")).alias(name)
        for i, name in enumerate(original_df.columns)
    ]
    return df.select(*restored, *(value.alias(name) for name, value in columns.items()))


def iter_utf8_bytes(column: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of an Arrow string column as UTF-8 bytes."""
    return (value.as_py() for value in column.cast(pa.large_binary()))
