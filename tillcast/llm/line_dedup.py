"""Remove lines that are exact or near-duplicates of an earlier line in the corpus.

Map-side aggregation reduces identical lines to their first occurrence, so frequent boilerplate costs no more than
any other line and only distinct lines enter the edit-distance join. Uses only Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.edit_join import LINES_PER_TILE, find_near_duplicate_lines
from tillcast.llm.scratch import ScratchSpace, materialize
from tillcast.llm.text import (
    WORD,
    computed_once,
    split_lines,
    restore_columns,
    alias_by_position,
)


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    tile_lines: int = LINES_PER_TILE,
) -> DataFrame:
    """Remove duplicate lines from `text`, adding `n_lines` (original lines containing a word) and `n_removed`.

    Lines are split on line feeds and ordered by `doc_id`, then by position. A line is removed if it equals an
    earlier line, or if both have at least `min_chars` characters and their Levenshtein distance is at most
    `max_edits`. This applies even if the earlier line is also removed. Lines without words are always kept.

    Null and empty texts are unchanged. Null ids sort first. Rows with the same id and text are treated as one
    document and get the same result; different texts with the same id are ordered by hash. Lines are never
    truncated. Other columns pass through unchanged, except that existing `n_lines` and `n_removed` are replaced.
    `tile_lines` affects only performance, not the result.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError(
            "max_edits must not be negative, and must be less than min_chars"
        )
    df = docs.select(*alias_by_position(docs), "text", _document_key())
    df = df.join(
        _find_retained_lines(docs, max_edits, min_chars, tile_lines), "document", "left"
    )
    df = computed_once(df, lines=split_lines("text"))
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, index: F.when(~line.rlike(WORD), index))
    )
    df = computed_once(
        df,
        blank=blank_indices,
        worded=F.coalesce("staying", F.array().cast("array<int>")),
    )
    retained_lines = F.transform(
        F.sort_array(F.concat("blank", "worded")), lambda index: F.col("lines")[index]
    )
    n_lines = (F.size("lines") - F.size("blank")).cast("long")
    deduped_text = F.when(F.col("text").isNotNull(), F.array_join(retained_lines, "\n"))
    return restore_columns(
        df,
        docs,
        text=deduped_text,
        n_lines=n_lines,
        n_removed=n_lines - F.size("worded"),
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("content")).alias("document")


def _find_retained_lines(
    docs: DataFrame, max_edits: int, min_chars: int, tile_lines: int
) -> DataFrame:
    """Return the indices (`staying`) of retained lines containing a word, for each `document` that has any."""
    occurrences = docs.select(_document_key(), "text").select(
        "document", F.posexplode(split_lines("text")).alias("n", "line")
    )
    first_occurrence = F.min(F.struct("document", "n")).alias("place")
    distinct_lines = (
        occurrences.filter(F.col("line").rlike(WORD))
        .groupBy("line")
        .agg(first_occurrence)
    )
    with ScratchSpace(docs.sparkSession, "line-dedup") as scratch:
        lines = scratch.store(
            distinct_lines.withColumn("line_id", F.monotonically_increasing_id())
        )
        near_duplicates = find_near_duplicate_lines(
            lines.filter(F.length("line") >= min_chars), max_edits, scratch, tile_lines
        )
        retained_positions = lines.join(near_duplicates, "line_id", "anti").select(
            "place.*"
        )
        return materialize(
            retained_positions.groupBy("document").agg(
                F.collect_list("n").alias("staying")
            ),
            "staying-lines",
        )
