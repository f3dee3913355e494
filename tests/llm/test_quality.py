"""Test the quality rules against a pure-Python implementation and the sample labels."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    FUNCTION_WORDS,
    create_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, get_sample_dir
from tillcast.llm.quality import (
    METRIC_COLUMNS,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
    learn_references,
)
from tillcast.llm.queries import quality_verdicts

CLEAN_DOCS = [
    (number, generate_prose(number, 60 + 9 * number, lang), lang)
    for number, lang in enumerate(["en", "de"] * 25)
]

# Synthetic low-quality texts, built by corrupting generated prose.
JUNK_TEXTS = {
    "shouting": " ".join(
        f"{word.upper()}!!" for word in generate_prose("a", 200).split()
    ),
    "symbols": " ".join(f"{word}$$$" for word in generate_prose("b", 200).split()),
    "digits": " ".join(
        f"{word} {number * 7919}"
        for number, word in enumerate(generate_prose("c", 200).split())
    ),
    "tags": " ".join(
        word for word in generate_prose("d", 400).split() if len(word) > 5
    ),
}


def expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    duplicate_junk = [
        (1000 + number, JUNK_TEXTS["symbols"], "en") for number in range(60)
    ]
    return learn_references(
        create_documents_df(
            spark,
            [*CLEAN_DOCS, *duplicate_junk, (99, "too few", "fr"), (98, None, "en")],
        )
    )


def test_language_references_are_not_skewed_by_duplicates(references):
    assert [reference.lang for reference in references] == ["en", "de"]
    for reference in references:
        assert set(FUNCTION_WORDS[reference.lang]) <= set(reference.words)
        assert (
            sum(reference.word_shares)
            == pytest.approx(1)
            == sum(reference.class_shares)
        )
        assert reference.class_shares[0] > 0.75


def test_metrics_on_edge_case_and_random_texts(spark, references, assert_no_python):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "é😀\x0b#\xa0<\r\n\n\né😀\x0b#\xa0<\r",
    ]
    texts += ["x " * 100_000]
    texts += [
        "".join(rng.choices(["a ", "b ", "c\n", "A|", "\t"], k=rng.randint(1, 150)))
        for _ in range(200)
    ]
    texts += [
        " ".join(f"w{number % 15 if number < 30 else number}" for number in range(n))
        for n in (49, 50, 59, 60)
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, generate_prose("long", 60_000))]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "words lines fit kept n_words marked"
    )
    verdicts = evaluate_quality(docs, references)
    assert_same_rows(
        verdicts.select("doc_id", *METRIC_COLUMNS, "base_failed"),
        [(i, *expected_metrics(text)) for i, text in rows],
    )
    assert verdicts.filter("kept IS NULL OR (kept AND base_failed)").count() == 0
    assert_no_python(verdicts)


def test_filter_drops_junk_and_keeps_prose_even_with_wrong_language_label(
    spark, references
):
    mislabelled = [
        (60, generate_prose(60, 300, "de"), "en"),
        (61, generate_prose(61, 300, "en"), None),
    ]
    junk = [
        (100 + number, text, "en") for number, text in enumerate(JUNK_TEXTS.values())
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*CLEAN_DOCS, *mislabelled, *junk, (70, None), CLEAN_DOCS[0]]
        ),
        "row kept fit",
    )
    filtered_df = filter_by_quality(docs, references)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "lang"),
        [*CLEAN_DOCS, *mislabelled, CLEAN_DOCS[0]],
    )


def test_distance_matches_jensen_shannon_for_large_samples(spark):
    def distance(counts, probabilities):
        return jensen_shannon_distance(
            F.lit([count * 10**12 for count in counts]),
            F.lit(1e13),
            F.lit(probabilities),
        )

    distance_to_uniform = math.sqrt(1.5 - 0.75 * math.log2(3))
    distances_df = spark.range(1).select(
        *(
            distance([10, 0], probabilities)
            for probabilities in ([1.0, 0.0], [0.0, 1.0], [0.5, 0.5])
        )
    )
    assert list(distances_df.first()) == pytest.approx([0, 1, distance_to_uniform])


def test_only_base_rules_apply_without_references(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        learn_references(empty_df) == [] and evaluate_quality(empty_df, []).count() == 0
    )
    verdicts = evaluate_quality(
        create_documents_df(spark, [(1, JUNK_TEXTS["symbols"]), (2, "short")]), []
    )
    assert_same_rows(
        verdicts.select("doc_id", "kept", "class_distance"),
        [(1, True, None), (2, False, None)],
    )


def test_quality_verdicts_match_sample_labels(spark):
    verdicts = quality_verdicts(spark, get_sample_dir("sf0.01")).toArrow()
    expected = [
        (row["doc_id"], *expected_metrics(row["text"]))
        for row in read_sample_rows("documents")
    ]
    assert_same_rows(
        verdicts.select(["doc_id", *METRIC_COLUMNS, "base_failed"]), expected
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in verdicts.to_pylist()
        if not row["base_failed"]
    }
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in read_sample_rows("labels")
        if row["doc_id"] in predictions
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
