"""Quality filtering based on how far a document's character and word distributions are from its language's.

Each document gets two histograms: one of character classes and one of a language's most common words.
Each is compared with the language's reference by Jensen-Shannon distance, which ranges from 0 for identical
distributions to 1 for disjoint ones. The first detects excessive symbols and uppercase; the second detects menus,
tag lists and gibberish, which lack function words. Evaluation needs no shuffle and uses only Spark built-ins.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.scratch import ScratchSpace
from tillcast.llm.text import (
    WHITE_SPACE,
    WORD,
    computed_once,
    let,
    split_lines,
    null_to_empty,
    restore_columns,
    alias_by_position,
    split_words,
)

PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
SYMBOLS = "#*$%&|<>"

# Classes besides plain letters, whitespace and "other": uppercase, digits, separator punctuation, !/? and symbols.
MARKED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:", "!?", SYMBOLS)

REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Deduplicate this many of the most duplicated texts so that no single text dominates a language's reference.
MAX_DUPLICATED_TEXTS = 10_000


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and common `words`, with a final bin for all other words."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet. Below `min_words` it fails, and its histograms are considered unreliable.

    The two distances are checked jointly: they must lie within an ellipse whose semi-axes are their thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.28
    max_word_distance: float = 0.3


def learn_references(
    docs: DataFrame,
    n_words: int = 24,
    max_word_chars: int = 6,
    min_docs: int = 20,
    max_languages: int = 256,
) -> list[LanguageReference]:
    """Learn a reference for each `lang` from all its documents, treating null as a separate language.

    Class shares are medians over documents, so they are robust to junk in fewer than half of them. The common
    words are the `n_words` most frequent of up to `max_word_chars` characters. A language with fewer than
    `min_docs` texts, or outside the `max_languages` largest, gets no reference and is evaluated against the others.
    """
    texts = docs.select(
        "doc_id", "lang", "text", F.xxhash64("lang", "text").alias("content")
    )
    texts = texts.filter(F.col("text").rlike(WORD))
    with ScratchSpace(docs.sparkSession, "references") as scratch:
        content_counts = texts.groupBy("content").agg(
            F.count("*").alias("n"), F.min("doc_id").alias("first_id")
        )
        top_duplicates = scratch.store(
            content_counts.filter("n > 1")
            .orderBy(F.desc("n"), "content")
            .limit(MAX_DUPLICATED_TEXTS)
        )
        texts = texts.join(F.broadcast(top_duplicates), "content", "left").filter(
            "n IS NULL OR doc_id <=> first_id"
        )
        languages = _median_class_shares(texts).filter(F.col("n_docs") >= min_docs)
        top_languages = languages.orderBy(F.desc("n_docs"), "lang").limit(max_languages)
        word_counts = scratch.store(_short_word_counts(texts, max_word_chars))
        top_words = _most_common_words(word_counts, n_words).withColumnRenamed(
            "lang", "of_lang"
        )
        reference_rows = top_languages.join(
            top_words, F.expr("lang <=> of_lang")
        ).collect()
    return [
        _row_to_reference(row)
        for row in sorted(reference_rows, key=lambda row: (-row.n_docs, row.lang or ""))
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return metrics and a verdict for each row of `doc_id`, `text` and `lang`, including duplicates and null ids.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, code points in words, and characters in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a word trigram that occurs more than once in the text.
    - `base_failed`: too few words, or too many repeated words. A null or empty text has no words and fails.
    - `judged_as`, `class_distance`, `word_distance`: the reference used and the distances to it. The document's
      own language is used if it passes, otherwise the nearest reference, so a wrong or null `lang` is tolerated.
      These are null if the base rules failed or there is no reference.
    - `kept`: the base rules pass and the distances are within their thresholds.

    Other columns are ignored. The cost is O(n log n) in a text's word count, so long texts are not truncated.
    """
    verdicts = _with_verdicts(docs.select("doc_id", "text", "lang"), references, rules)
    return verdicts.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept", "fit.*"
    ).drop("strain")


def filter_by_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving all columns regardless of name."""
    df = docs.select(*alias_by_position(docs), "text", "lang")
    return restore_columns(_with_verdicts(df, references, rules).filter("kept"), docs)


def jensen_shannon_distance(counts: Column, total: Column, shares: Column) -> Column:
    """Compute the bias-corrected Jensen-Shannon distance between a histogram of `total` items and a distribution.

    Even a sample from the distribution itself diverges from it by about (bins - 1) / (8 total) nats. Subtracting
    this bias lets one threshold apply to both short and long documents.
    """

    def divergence(count: Column, q: Column) -> Column:
        p = count / total
        return (
            sum(
                F.when(share > 0, share * F.log(2 * share / (p + q))).otherwise(0.0)
                for share in (p, q)
            )
            / 2
        )

    sampling_bias = (F.size(shares) - 1) / (8.0 * total)
    return F.sqrt(
        F.greatest(
            _array_sum(F.zip_with(counts, shares, divergence)) - sampling_bias,
            F.lit(0.0),
        )
        / math.log(2)
    )


def _with_verdicts(
    df: DataFrame, references: Sequence[LanguageReference], rules: QualityRules
) -> DataFrame:
    df = _with_metrics(df.withColumn("text", null_to_empty("text")))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    df = df.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )

    all_references = F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        "array<struct<lang string, class_shares array<double>, words array<string>, word_shares array<double>>>",
    )
    lang_references = F.filter(
        all_references, lambda reference: reference["lang"].eqNullSafe(F.col("lang"))
    )
    df = computed_once(
        df,
        own_fit=F.when(
            ~F.col("base_failed"), _nearest_reference_fit(lang_references, rules)
        ),
    )
    fit = F.when(F.col("own_fit.strain") <= 1, F.col("own_fit")).when(
        ~F.col("base_failed"), _nearest_reference_fit(all_references, rules)
    )
    return computed_once(df, fit=fit).withColumn(
        "kept", F.expr("NOT base_failed AND coalesce(fit.strain, 0) <= 1")
    )


def _nearest_reference_fit(references: Column, rules: QualityRules) -> Column:
    """Return the fit to the nearest reference. `strain` is the combined distance, normalized to 1 at the threshold."""

    def compute_distances(reference: Column) -> Column:
        class_distance = jensen_shannon_distance(
            F.col("class_counts"), F.col("n_chars"), reference["class_shares"]
        )
        word_distance = jensen_shannon_distance(
            _word_counts(reference["words"]), F.col("n_words"), reference["word_shares"]
        )
        return F.struct(
            reference["lang"].alias("judged_as"),
            class_distance.alias("class_distance"),
            word_distance.alias("word_distance"),
        )

    def prepend_combined_distance(fit: Column) -> Column:
        combined_distance = F.hypot(
            fit["class_distance"] / rules.max_class_distance,
            fit["word_distance"] / rules.max_word_distance,
        )
        fields = (
            fit[name].alias(name)
            for name in ("judged_as", "class_distance", "word_distance")
        )
        return F.struct(combined_distance.alias("strain"), *fields)

    return F.array_min(
        F.transform(
            F.transform(references, compute_distances), prepend_combined_distance
        )
    )


def _word_counts(vocabulary: Column) -> Column:
    """Count each vocabulary word in the row's `words`, with a final bin for out-of-vocabulary words."""

    def build_histogram(matches: Column) -> Column:
        counts = F.transform(
            vocabulary,
            lambda word: F.size(matches) - F.size(F.array_remove(matches, word)),
        )
        return F.concat(counts, F.array(F.size("words") - F.size(matches)))

    def filter_to_vocabulary(max_bytes: Column) -> Column:
        return F.filter(
            "words",
            lambda word: (F.octet_length(word) <= max_bytes)
            & F.array_contains(vocabulary, word),
        )

    return let(
        let(
            F.array_max(F.transform(vocabulary, lambda word: F.octet_length(word))),
            filter_to_vocabulary,
        ),
        build_histogram,
    )


def _with_metrics(df: DataFrame) -> DataFrame:
    df = _with_sorted_windows(
        computed_once(_with_class_counts(df), words=split_words("text"))
    )
    non_blank_lines = F.filter(split_lines("text"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.col("n_chars") - F.col("n_spaces"),
        "n_symbols": _count_marked_chars(SYMBOLS),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": F.coalesce(_count_repeated_words(F.col("windows")), F.lit(0)),
    }
    return computed_once(
        df, **{name: value.cast("long") for name, value in metrics.items()}
    )


def _with_sorted_windows(df: DataFrame) -> DataFrame:
    """Add `windows`, the n-grams of `words` sorted by their 64-bit hash (`phrase`), or null if all are distinct.

    Spark skips codegen for expressions that contain a lambda, so hashing and sorting are separate steps.
    """
    n_windows = F.greatest(F.size("words") - REPEAT_WINDOW + 1, F.lit(0))

    def hash_ngrams(word_hashes: Column) -> Column:
        shifted_hashes = (
            F.slice(word_hashes, offset + 1, n_windows)
            for offset in range(REPEAT_WINDOW)
        )
        return reduce(
            partial(F.zip_with, f=lambda acc, word_hash: F.xxhash64(acc, word_hash)),
            shifted_hashes,
        )

    df = computed_once(
        df, phrase=let(F.transform("words", lambda word: F.xxhash64(word)), hash_ngrams)
    )
    windows = F.arrays_zip("phrase", F.sequence(F.lit(0), n_windows - 1).alias("start"))
    return computed_once(
        df,
        windows=F.when(
            F.size(F.array_distinct("phrase")) < n_windows, F.sort_array(windows)
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, counting overlaps once. Duplicates are adjacent after sorting."""

    def find_repeat_starts(hashes: Column) -> Column:
        equals_next = F.zip_with(
            hashes,
            F.slice(hashes, 2, F.size(hashes)),
            lambda current_hash, next_hash: current_hash == next_hash,
        )
        return let(
            equals_next,
            lambda flags: F.filter(
                windows["start"], lambda _, i: flags[i] | F.get(flags, i - 1)
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
                ),
            )
        )

    return let(
        F.sort_array(let(windows["phrase"], find_repeat_starts)), count_covered_words
    )


def _with_class_counts(df: DataFrame) -> DataFrame:
    """Add `n_chars`, `n_spaces` and `class_counts`. Rare classes are counted in the much shorter `marked` string."""
    marked_chars = F.regexp_replace(
        F.regexp_replace("text", f"[ {string.ascii_lowercase}]+", ""),
        f"[{PLAIN_LETTERS}]+",
        "",
    )
    n_blanks = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit(" "), F.lit(""))
    )
    df = computed_once(
        df, n_chars=F.length("text"), n_blanks=n_blanks, marked=marked_chars
    )
    df = df.withColumn("n_spaces", F.col("n_blanks") + _count_marked_chars(WHITE_SPACE))
    n_letters = F.expr("n_chars - n_blanks - length(marked)")
    n_other = F.length("marked") - _count_marked_chars(
        "".join((WHITE_SPACE, *MARKED_CLASSES))
    )
    return computed_once(
        df,
        class_counts=F.array(
            n_letters, "n_spaces", *map(_count_marked_chars, MARKED_CLASSES), n_other
        ),
    )


def _count_marked_chars(characters: str) -> Column:
    return F.length(F.regexp_replace("marked", f"[^{characters}]+", ""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _median_class_shares(texts: DataFrame) -> DataFrame:
    """Compute median class shares per language. Rounding to 3 decimals limits an exact median to 1001 counters."""
    shares = (
        F.round(F.col("class_counts")[i] / F.col("n_chars"), 3)
        for i in range(len(MARKED_CLASSES) + 3)
    )
    medians = F.array(*map(F.median, shares))
    return (
        _with_class_counts(texts)
        .groupBy("lang")
        .agg(F.count("*").alias("n_docs"), medians.alias("medians"))
    )


def _short_word_counts(texts: DataFrame, max_word_chars: int) -> DataFrame:
    """Count occurrences per `lang` and `word`, grouping words longer than `max_word_chars` under null."""
    words = texts.select("lang", F.explode(split_words("text")).alias("word"))
    return words.groupBy(
        "lang", F.when(F.length("word") <= max_word_chars, F.col("word")).alias("word")
    ).count()


def _most_common_words(counts: DataFrame, n_words: int) -> DataFrame:
    """Return each language's total word count (`n_total`) and its top words with their counts (`commonest`)."""
    totals = counts.groupBy("lang").agg(F.sum("count").alias("n_total"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.isnull("word"), F.desc("count"), "word")
    )
    top_words = counts.withColumn("rank", rank).filter(F.col("rank") <= n_words)
    entry = F.when(F.col("word").isNotNull(), F.struct("rank", "word", "count"))
    return (
        top_words.unionByName(totals, allowMissingColumns=True)
        .groupBy("lang")
        .agg(
            F.max("n_total").alias("n_total"),
            F.sort_array(F.collect_list(entry)).alias("commonest"),
        )
    )


def _row_to_reference(row) -> LanguageReference:
    counts = [entry["count"] for entry in row.commonest]
    return LanguageReference(
        lang=row.lang,
        class_shares=[median / (sum(row.medians) or 1.0) for median in row.medians],
        words=[entry.word for entry in row.commonest],
        word_shares=[
            count / row.n_total for count in (*counts, row.n_total - sum(counts))
        ],
    )
