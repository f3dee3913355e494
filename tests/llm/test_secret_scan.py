"""Tests for secret scanning. All keys and passwords are fake, and most are randomly generated."""

from __future__ import annotations

import hashlib
import random
import re
import string

from tests.llm.support import (
    create_documents_df,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillcast.llm.queries import secret_report
from tillcast.llm.secret_scan import CODE_WORDS, find_common_identifiers, find_secrets

CODE_TEMPLATE = "def connect(settings):\n    client = Client(host=settings.host, timeout=30)\n    {}\n    return client\n"
SENSITIVE_LINES = (
    'headers["Authorization"] = "Bearer {}"',
    "signing_key = load('{}')",
    "url = 'db://app:{}@host/db'",
)


def expected_fixed_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def find_novel_strings(spark, texts, identifiers=()):
    findings = dict(
        find_secrets(
            create_documents_df(spark, enumerate(texts)), identifiers
        ).collect()
    )
    return [
        [text[f.start : f.end] for f in findings[doc_id] if f.kind == "novel"]
        for doc_id, text in enumerate(texts)
    ]


def test_report_on_sample_and_edge_case_documents(spark, tmp_path):
    texts = [
        None,
        "",
        "token=1234567",
        "TOKEN : '12345678'",
        "toKen=12345678",
        "token=token=12345678",
    ]
    texts += [
        f'😀é "Api_Key"="AKIA{"X" * 12}" AKIA{"Y" * 11}',
        f"secret = {'ab' * 16} {'c' * 31}G{'0' * 33}",
    ]
    texts += [
        f"{generate_prose('long', 100_000)} passwd:{'x' * 100_000}",
        "password" + " " * 100_000,
    ]
    rows = [
        *((-1 - i, text) for i, text in enumerate(texts)),
        (-4, texts[3]),
        (None, texts[7]),
    ]
    rows += [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]
    with_conflicting_columns(
        create_documents_df(spark, rows), "findings spans name count"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        spans = ",".join(expected_fixed_spans(text))
        counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append(
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        )
    report = secret_report(spark, tmp_path).selectExpr(
        "* EXCEPT (spans, n_novel)",
        "array_join(filter(split(spans, ','), s -> s NOT LIKE 'novel%'), ',') AS fixed",
    )
    assert_same_rows(report, expected)


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    cases = [
        ("token=12345678", (1, 0, 0), "assign:0:14"),
        ("password = '1234567'", (0, 0, 0), ""),
        (f'😀é "Api_Key": "AKIA{"X" * 12}"', (1, 1, 0), "assign:4:31,access:15:31"),
        (f"secret = {'ab' * 16}", (1, 0, 1), "assign:0:41,hex:9:41"),
        (f"AKIA{'X' * 12}TOKEN:12345678", (1, 1, 0), "access:0:21,assign:16:30"),
    ]
    create_documents_df(spark, enumerate(text for text, *_ in cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans, 0)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_same_rows(secret_report(spark, tmp_path), expected)


def test_span_covers_value_or_whole_assignment(spark):
    # This password is fake.
    text = "db_password: 'made-up-1'"
    docs = create_documents_df(spark, [(1, text)])
    scans = (find_secrets(docs), find_secrets(docs, whole_assignments=True))
    matches = [[text[f.start : f.end] for f in scan.first().findings] for scan in scans]
    assert matches == [["made-up-1"], ["password: 'made-up-1"]]


def test_detects_random_keys_in_sensitive_context(spark):
    rng = random.Random(0)
    alphabets = (
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 90)))
        for _ in range(300)
    ]
    matches = find_novel_strings(
        spark,
        [CODE_TEMPLATE.format(rng.choice(SENSITIVE_LINES).format(key)) for key in keys],
    )
    assert sum(strings == [key] for strings, key in zip(matches, keys)) >= 0.97 * len(
        keys
    )


def test_ignores_identifiers_placeholders_and_keys_outside_sensitive_context(spark):
    rng = random.Random(1)
    names = [
        "get" + "".join(word.capitalize() for word in rng.sample(CODE_WORDS, 3))
        for _ in range(300)
    ]
    matches = find_novel_strings(
        spark,
        [
            CODE_TEMPLATE.format(rng.choice(SENSITIVE_LINES).format(name))
            for name in names
        ],
    )
    assert sum(map(bool, matches)) <= 0.03 * len(names)
    key = "q8Zr3LmX0vTb7YkP2wHd9sNc"
    texts = [
        f"Bearer {'Ab1' * 10}",
        f"build {key}",
        f"the key\n{key}",
        f"Bearer {key}, again Bearer {key}",
    ]
    assert find_novel_strings(spark, texts) == [[], [], [], [key, key]]


def test_ignores_common_corpus_identifiers(spark):
    name = "zyxqJubwKvofPhiz"
    leaked_key = "q8Zr3LmX0vTb7YkP2wHd9sNc"
    texts = [CODE_TEMPLATE.format(f"auth({name}, '{leaked_key}')")] * 3
    identifiers = find_common_identifiers(create_documents_df(spark, enumerate(texts)))
    assert identifiers == [name]
    assert find_novel_strings(spark, texts)[0] == [name, leaked_key]
    assert find_novel_strings(spark, texts, identifiers)[0] == [leaked_key]


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert find_secrets(empty_df, find_common_identifiers(empty_df)).count() == 0
