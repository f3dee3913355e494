"""A segment-partition join for edit distance (Pass-Join; Li, Deng, Wang and Feng, 2011), in built-in functions.

Cut a line into k + 1 segments, and k edits must leave one of them intact. Each line is therefore indexed under
its segments, and probes the index with the few substrings where a line of nearly its length could have them.
Lines that meet in a bucket are verified by banded bit-parallel edit distance. A probe stops at its first match,
so pairs are never written out.

Templates and near copies crowd a bucket. It is then split by the trigrams in which its lines differ, level by
level, and lines that have found a match stop probing. Lines too alike to be split try a tile of their bucket, then
more and more tiles until all are tried. No pair within the distance is ever parted on the way.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.edit_distance import bounded_edit_distance
from tillcast.llm.scratch import ScratchSpace
from tillcast.llm.skew import look_up, salted_join
from tillcast.llm.text import computed_once

LINES_PER_TILE = 256
TILE_GROWTH_FACTOR = 4
NGRAM_SIZE = 3

# Segment widths keep so many significant bits, so that lines of neighbouring lengths mostly share an index.
WIDTH_BITS = 4

# In a bucket of fewer lines, verifying them is cheaper than sketching them.
MIN_BUCKET_SIZE_FOR_SKETCH = 8


def find_near_duplicate_lines(
    lines: DataFrame,
    max_edits: int,
    scratch: ScratchSpace,
    tile_lines: int = LINES_PER_TILE,
) -> DataFrame:
    """The `line_id` of every line that is within `max_edits` of one with a smaller `place`, some more than once.

    `lines` is a stored table of a unique `line_id`, a `place` and a `line` of more than `max_edits` characters.
    """
    is_match = _is_match(max_edits)
    meeting = _filter_candidate_buckets(
        _build_segment_entries(lines, max_edits), scratch
    ).join(lines, "line_id")
    entries = _with_trigrams_and_sketches(meeting, max_edits, tile_lines)
    found = []
    is_crowded = (F.col("n_tiles") > F.greatest("n_tries", F.lit(1))) & (
        F.col("n_probing") > tile_lines
    )
    n_tried = F.when(is_crowded, F.col("n_tries")).otherwise(F.col("n_tiles"))
    while True:
        entries = scratch.store(
            entries.withColumn("n_tiles", F.ceil(F.col("n_indexed") / tile_lines))
        )
        found.append(
            scratch.store(
                _find_matched_lines(
                    entries.withColumn("n_tried", n_tried), is_match, tile_lines
                )
            )
        )
        crowded = entries.filter(is_crowded).drop(
            "n_rows", "n_indexed", "n_probing", "n_tiles"
        )
        if crowded.isEmpty():
            return reduce(DataFrame.union, found)
        entries = _filter_candidate_buckets(
            _split_skewed_buckets(crowded, found[-1], scratch), scratch
        )


def _build_segment_entries(lines: DataFrame, max_edits: int) -> DataFrame:
    """A line's probes, of which those that are its own segments are `indexed` as well.

    Some intact segment i has exactly i edits before it, so it has moved by i places at most; the last one is
    then still at the line's end. A `bucket` stands for a width, a segment number and that segment's text.
    """

    def width_at(length: Column) -> Column:
        even = F.greatest(F.floor(length / (max_edits + 1)), F.lit(1))
        step = F.pow(2, F.greatest(F.floor(F.log2(even)) + 1 - WIDTH_BITS, F.lit(0)))
        return (even - even % step).cast("int")

    length, width = F.col("length"), F.col("width")
    widths = F.array_distinct(
        F.array(
            *(width_at(length + change) for change in range(-max_edits, max_edits + 1))
        )
    )
    probes = [
        (i, i * width + shift, shift == 0)
        for i in range(max_edits)
        for shift in range(-i, i + 1)
    ]
    entries = (
        F.struct(
            F.xxhash64(width, F.lit(number), F.substr("line", start + 1, width)).alias(
                "bucket"
            ),
            ((width == F.col("own_width")) & F.lit(is_segment)).alias("indexed"),
        )
        for number, start, is_segment in (*probes, (max_edits, length - width, True))
    )
    return (
        lines.withColumn("length", F.length("line"))
        .withColumn("own_width", width_at(length))
        .withColumn("width", F.explode(widths))
        .select("line_id", F.inline(F.array(*entries)), F.lit(True).alias("probing"))
    )


def _filter_candidate_buckets(entries: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """The entries of buckets in which a probe meets another line, with the sizes of those."""
    entries = scratch.store(entries)
    sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("n_rows"),
        F.count_if("indexed").alias("n_indexed"),
        F.count_if("probing").alias("n_probing"),
    )
    live = scratch.store(sizes.filter("n_rows > 1 AND n_indexed > 0 AND n_probing > 0"))
    return look_up(entries, live, "bucket", "line_id")


def _with_trigrams_and_sketches(
    entries: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Add a line's hashed trigrams where its bucket may have to be split, and two sketches of 64 parity bits.

    An edit takes away and brings one character and three trigrams at most, so it flips few bits of a sketch of
    either. The `slack` is how many of its trigrams a match of the line may lack.
    """

    def parities(numbers: Column) -> Column:
        def flipped(bits: Column, number: Column) -> Column:
            return bits.bitwiseXOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63)
                )
            )

        return F.when(
            is_sketched, F.aggregate(numbers, F.lit(0).cast("long"), flipped)
        ).otherwise(0)

    is_sketched = F.col("n_rows") >= min(MIN_BUCKET_SIZE_FOR_SKETCH, tile_lines)
    trigrams = F.regexp_extract_all("line", F.lit(f"(?s)(?=(.{{{NGRAM_SIZE}}}))."), 1)
    hashed = F.array_distinct(F.transform(trigrams, lambda gram: F.hash(gram)))
    return computed_once(entries, grams=F.when(is_sketched, hashed)).withColumns(
        {
            "gram_sketch": parities(F.col("grams")),
            "char_sketch": parities(
                F.transform(F.split("line", ""), lambda character: F.ascii(character))
            ),
            "grams": F.when(F.col("n_indexed") > tile_lines, F.sort_array("grams")),
            "slack": F.lit(NGRAM_SIZE * max_edits),
            "length": F.length("line"),
            "n_tries": F.lit(0).cast("long"),
        }
    )


def _is_match(max_edits: int) -> Column:
    """The cheap tests come first."""
    return (
        (F.expr("abs(length - other_length)") <= max_edits)
        & (F.expr("bit_count(char_sketch ^ other_char_sketch)") <= 2 * max_edits)
        & (
            F.expr("bit_count(gram_sketch ^ other_gram_sketch)")
            <= 2 * NGRAM_SIZE * max_edits
        )
        & F.expr("other_place < place")
        & (
            bounded_edit_distance(F.col("line"), F.col("other_line"), max_edits)
            <= max_edits
        )
    )


def _find_matched_lines(
    entries: DataFrame, is_match: Column, tile_lines: int
) -> DataFrame:
    """The lines with a match in the first `n_tried` tiles of one of their buckets.

    Probes are dealt into lanes as the indexed lines are into tiles, so that no join key has many of either.
    """

    def one_of(n: str) -> Column:
        return F.pmod(F.xxhash64("line_id", "bucket"), n)

    def each_of(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    compared = (
        "bucket",
        "tile",
        "lane",
        "place",
        "line",
        "length",
        "char_sketch",
        "gram_sketch",
    )
    trying = entries.filter("n_tried > 0").withColumn(
        "n_lanes", F.ceil(F.col("n_probing") / tile_lines)
    )
    tiles = trying.withColumn("tile", one_of("n_tiles")).filter(
        "indexed AND tile < n_tried"
    )
    tiles = tiles.withColumn("lane", each_of("n_lanes")).selectExpr(
        *(f"{name} AS other_{name}" for name in compared)
    )
    probes = (
        trying.filter("probing")
        .withColumn("lane", one_of("n_lanes"))
        .withColumn("tile", each_of("n_tried"))
    )
    meet = F.expr("bucket = other_bucket AND tile = other_tile AND lane = other_lane")
    return (
        probes.join(tiles.hint("merge"), meet & is_match, "semi")
        .select("line_id")
        .distinct()
    )


def _split_skewed_buckets(
    crowded: DataFrame, matched: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Deal a bucket's lines by the trigrams that one of them, the pivot, doesn't have.

    Two lines within the distance either share a first such trigram, with no more before it than their slack, or
    share none and so have no more than their slack. A line goes to a bucket for each of these possibilities. The
    last one has no trigrams left to be split by, and gets `n_tries` at its tiles instead.
    """
    pivots = crowded.groupBy("bucket").agg(
        F.count("*").alias("n_rows"), F.min_by("grams", "line_id").alias("pivot")
    )
    marked = crowded.join(matched.withColumn("matched", F.lit(True)), "line_id", "left")
    needed = marked.withColumn("probing", F.expr("probing AND matched IS NULL")).filter(
        "probing OR indexed"
    )
    rows = salted_join(needed, scratch.store(pivots), "bucket", "line_id")
    rows = computed_once(rows, novel=F.array_except("grams", "pivot"))
    child = {
        "bucket": F.expr("xxhash64(bucket, get(novel, skipped))"),
        "grams": F.expr("slice(novel, skipped + 2, size(novel))"),
        "slack": F.expr("slack - skipped"),
        "n_tries": F.expr(
            f"if(skipped = size(novel), greatest(n_tries * {TILE_GROWTH_FACTOR}, 1), 0)"
        ),
    }
    rows = rows.withColumn(
        "skipped", F.expr("explode(sequence(0, least(slack, size(novel))))")
    )
    return rows.withColumns(child).select(*crowded.columns)
