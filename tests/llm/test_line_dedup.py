"""Tests for line deduplication and its edit distance. The reference compares each line with all earlier lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    create_df,
    generate_word,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_sample_dir
from tillcast.llm.edit_distance import bounded_edit_distance
from tillcast.llm.line_dedup import dedup_lines
from tillcast.llm.queries import deduplicated_lines

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return any(
        is_within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_dedup(rows, max_edits=2, min_chars=20):
    seen, result = {}, []

    def is_first_occurrence(line):
        lengths = range(
            max(len(line) - max_edits, min_chars), len(line) + max_edits + 1
        )
        candidates = [
            other
            for length in lengths
            for other in seen.get(length, ())
            if len(line) >= min_chars
        ]
        is_duplicate = line in seen.get(len(line), ()) or any(
            is_within_edit_distance(line, other, max_edits) for other in candidates
        )
        seen.setdefault(len(line), set()).add(line)
        return not is_duplicate

    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        deduped = [
            line for line in lines if not words(line) or is_first_occurrence(line)
        ]
        result.append(
            (
                doc_id,
                "\n".join(deduped),
                sum(map(bool, map(words, lines))),
                len(lines) - len(deduped),
            )
        )
    return result


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bit_parallel_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    pairs = [("", ""), ("", "ab"), ("a\rb", "a\nb")]
    for _ in range(3000):
        alphabet = rng.choice(["ab", "abcdef", "aé😀 "])
        text = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 3, 8, 30, 130])))
        pairs.append((text, apply_random_edits(rng, text, rng.randint(0, 9), alphabet)))
    distance = bounded_edit_distance(F.col("a"), F.col("b"), max_edits)
    mismatched_df = create_df(spark, "a string, b string", pairs).filter(
        ~distance.eqNullSafe(F.least(F.levenshtein("a", "b"), F.lit(max_edits + 1)))
    )
    assert mismatched_df.take(3) == []


@pytest.mark.parametrize(("max_edits", "min_chars"), [(2, 20), (3, 4)])
def test_finds_near_duplicates_for_any_edit_position_and_line_length(
    spark, max_edits, min_chars, assert_no_python
):
    rng, lines = random.Random(1), []
    for length in (*range(1, 140), *range(180, 205), 383, 384, 385):
        alphabet = rng.choice(["abcdefgh ", "ab", "aé😀x"])
        line = "".join(rng.choices(alphabet, k=length))
        lines += [
            line,
            *(
                apply_random_edits(rng, line, rng.randint(1, 6), alphabet)
                for _ in range(5)
            ),
        ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    result = dedup_lines(create_documents_df(spark, rows), max_edits, min_chars)
    assert_same_rows(
        result.select(*RESULT_COLUMNS), brute_force_dedup(rows, max_edits, min_chars)
    )
    assert_no_python(result)


def test_finds_all_matches_in_skewed_buckets(spark, without_broadcasts):
    rng = random.Random(2)
    sentence = generate_prose("template", 12).split()
    lines = [
        f"Posted in the general forum under ticket {rng.getrandbits(24):06x}"
        for _ in range(400)
    ]
    for _ in range(400):
        pos = rng.randrange(len(sentence))
        lines.append(
            " ".join([*sentence[:pos], generate_word(rng), *sentence[pos + 1 :]])
        )
    lines += [
        apply_random_edits(rng, line, rng.randint(1, 4), "abc 0")
        for line in rng.sample(lines, 300)
    ]
    rng.shuffle(lines)
    rows = [
        (doc_id, f"{line}\nAll of these documents end with this line")
        for doc_id, line in enumerate(lines)
    ]
    assert_same_rows(
        dedup_lines(create_documents_df(spark, rows), tile_lines=6).select(
            *RESULT_COLUMNS
        ),
        brute_force_dedup(rows),
    )


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_line = generate_prose("long", 40_000).replace("\n", " ")
    shared_line = "a line that several documents have"
    rows = [
        (1, None),
        (2, ""),
        (3, f" \n\nshort\n\t\nshort\nshirt\n{shared_line}\n"),
        *[(4, "repeated row\nrepeated row")] * 2,
        (5, "one text of this id"),
        (5, "and quite another one"),
        (6, long_line),
        (7, f"x{long_line[1:-1]}y\nits own end"),
        (None, f"{shared_line}!"),
    ]
    conflicting_names = (
        "row document lines line place staying blank worded n_lines n_removed"
    )
    result = dedup_lines(
        with_conflicting_columns(create_documents_df(spark, rows), conflicting_names)
    )
    expected = [
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, " \n\nshort\n\t\nshirt\n", 4, 2),
        *[(4, "repeated row", 2, 1)] * 2,
        (5, "one text of this id", 1, 0),
        (5, "and quite another one", 1, 0),
        (6, long_line, 1, 0),
        (7, "its own end", 2, 1),
        (None, f"{shared_line}!", 1, 0),
    ]
    assert_same_rows(
        result.select(*RESULT_COLUMNS, "row", "staying"),
        [(*row, "clash", "clash") for row in expected],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_documents(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    assert_same_rows(
        deduplicated_lines(spark, get_sample_dir("sf0.01")), brute_force_dedup(rows)
    )
