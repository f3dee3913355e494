"""Detect licenses using ordered signature rules.

A single Aho-Corasick keyword pass narrows hundreds of rules down to the few that could match a text, and only
their patterns are run. Overlapping matches are then resolved. A match contained in a longer one is suppressed,
e.g. "General Public License" within "General Public License, version 3". For partial overlaps, the match with
the higher priority is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.license_rules import RULES, LicenseRule
from tillcast.llm.text import select_id_and_text, iter_utf8_bytes

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

DETECTION_TYPE = pa.struct(
    {
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "confidence": pa.float64(),
        "pinned": pa.bool_(),
    }
)
RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "detections": pa.list_(DETECTION_TYPE),
    }
)


class _Match(NamedTuple):
    start: int
    end: int
    position: int
    rule: LicenseRule


def detect_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and `detections` (`label`, `start`, `end`, `confidence`, `pinned`).

    Words are runs of digits, letters and non-ASCII characters. `start` and `end` are zero-based word offsets, with
    `end` exclusive, and detections are sorted by offset. Ties are broken by rule order. Matches of pinned
    rules are never suppressed.

    Null and empty texts have no words or detections. Duplicate rows and null ids each produce an output row, and
    other columns are ignored. Texts are never truncated, and no shuffle is required.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    return select_id_and_text(docs).mapInArrow(
        partial(_scan_batches, rules=tuple(rules)), from_arrow_schema(RESULT_SCHEMA)
    )


def _scan_batches(
    batches: Iterable[pa.RecordBatch], rules: Sequence[LicenseRule]
) -> Iterator[pa.RecordBatch]:
    automaton = _build_keyword_automaton(rules)
    for batch in batches:
        word_counts, detections = [], []
        for text in iter_utf8_bytes(batch["text"]):
            words = text.translate(WORD_TRANSLATION_TABLE).split()
            normalized_text = b" ".join(words).decode(errors="replace")
            word_counts.append(len(words))
            detections.append(
                list(
                    _to_detections(
                        normalized_text,
                        _resolve_overlaps(
                            _find_matches(normalized_text, rules, automaton)
                        ),
                    )
                )
            )
        yield pa.record_batch(
            [batch["doc_id"], word_counts, detections], schema=RESULT_SCHEMA
        )


def _build_keyword_automaton(rules: Sequence[LicenseRule]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each keyword to the indices of the rules that use it."""
    indices_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        indices_by_keyword[rule.keyword].append(rule_index)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in indices_by_keyword.items():
        automaton.add_word(keyword, rule_indices)
    automaton.make_automaton()
    return automaton


def _find_matches(
    normalized_text: str, rules: Sequence[LicenseRule], automaton: ahocorasick.Automaton
) -> list[_Match]:
    return [
        _Match(*match.span(), rule_index, rules[rule_index])
        for rule_index in {
            rule_index
            for _, rule_indices in automaton.iter(normalized_text)
            for rule_index in rule_indices
        }
        for match in re.finditer(
            f"(?<![^ ])(?:{rules[rule_index].pattern})(?![^ ])", normalized_text
        )
    ]


def _resolve_overlaps(matches: Sequence[_Match]) -> list[_Match]:
    """Drop nested matches, then resolve partial overlaps by priority. Pinned matches are never suppressed."""
    outermost, max_end = [], 0
    for match in sorted(
        matches,
        key=lambda match: (
            match.start,
            -match.end,
            -match.rule.priority,
            match.position,
        ),
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    retained = {match for match in matches if match.rule.pinned}
    covered = bytearray(max_end)
    for match in sorted(
        outermost,
        key=lambda match: (
            -match.rule.priority,
            match.start - match.end,
            match.position,
        ),
    ):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            retained.add(match)
    return sorted(match for match in retained if match.rule.label)


def _to_detections(normalized_text: str, matches: Iterable[_Match]) -> Iterator[tuple]:
    """Yield detections for sorted matches, incrementally converting character offsets to word offsets."""
    char_offset, word_offset = 0, 0
    for start, end, _, rule in matches:
        char_offset, word_offset = start, word_offset + normalized_text.count(
            " ", char_offset, start
        )
        yield rule.label, word_offset, word_offset + normalized_text.count(
            " ", start, end
        ) + 1, rule.priority / 100, rule.pinned
