"""Detect secrets using fixed patterns and a compression-based score for strings in a sensitive context.

Identifiers consist of words that also occur in the surrounding text or in other code, so they compress well when
the compressor is primed with both. Generated keys do not. A candidate's novelty is the number of bits it adds to
its zstandard-compressed context, divided by the entropy of a random string of the same length and alphabet.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.text import select_id_and_text, iter_utf8_bytes

SECRET_NAMES = "password|passwd|secret|token|api_?key"

# Maps each kind to its pattern and minimum secret length. The last capture group is the secret.
FIXED_PATTERNS = {
    "assign": (
        re.compile(rf"""(?ai)({SECRET_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
KINDS = (*FIXED_PATTERNS, "novel")

# Credential keywords and the user part of a connection URL, which mark the rest of a line as sensitive.
CONTEXT_KEYWORDS = r"passw|passphrase|pwd|secret|token|key|credential|auth|bearer|signature|salt|session|cookie|://\w{1,32}:"
CUE_REACH, CONTEXT_CHARS = 48, 256

# Several compressed streams are each rounded up to whole bytes, which alone can add this much to a short name's cost.
ROUNDING_BYTES = 2

CONTEXT_KEYWORD_PATTERN = re.compile(CONTEXT_KEYWORDS, re.IGNORECASE | re.ASCII)
CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_~-]{16,}={0,2}")
PLAIN_WORDS_PATTERN = re.compile(r"[A-Z]?[a-z/_~+=-]*|[A-Z/_~+=-]*")
PREFILTER_PATTERN = f"{CONTEXT_KEYWORDS}|AKIA|[0-9a-f]{{32}}"

# Alphabets used by generated keys and their sizes, smallest first.
ALPHABETS = tuple(
    (re.compile(pattern), size)
    for pattern, size in (
        ("[0-9-]+", 10),
        ("[0-9a-f-]+|[0-9A-F-]+", 16),
        ("[0-9a-z_-]+|[0-9A-Z_=-]+", 36),
        (".+", 64),
    )
)

# Words commonly found in identifiers across codebases.
CODE_WORDS = """
    abstract access account address admin algorithm application argument array attribute authentication authorization
    base buffer builder cache callback certificate change check class client column command config configuration
    connection constant container content context controller cookie count create credentials current custom data
    database decode default delete description development directory element enabled encode encryption endpoint
    environment error event example exception expiration expired factory field file filter format function generate
    generator handler hash header helper host identifier identity index input instance interface internal invalid
    item iterator key length list load local login manager message method missing model module name number object
    option output parameter parser password path placeholder policy prefix private production property provider public
    query random reader refresh registry replace repository request required reset resource response result sample
    secret security server service session settings signature signing source state storage store stream string system
    table template test timeout token type update user username validate validator value variable version writer your
""".split()

IDENTIFIER_PATTERN = r"\b[A-Za-z][a-z]{2,20}+(?:(?:_[a-z]|[A-Z])[a-z]{2,20}+){1,6}\b"

FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
RESULT_SCHEMA = pa.schema({"doc_id": pa.int64(), "findings": pa.list_(FINDING_TYPE)})


class Finding(NamedTuple):
    """A detected secret spanning code points `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int
    novelty: float | None = None


def find_common_identifiers(docs: DataFrame, n_identifiers: int = 2000) -> list[str]:
    """Return the top camelCase and snake_case identifiers in descending order of document frequency.

    Only identifiers made of whole words qualify, so a widely leaked key stays out of the compression dictionary.
    """
    identifiers = docs.select(
        F.explode(
            F.array_distinct(F.regexp_extract_all("text", F.lit(IDENTIFIER_PATTERN), 0))
        ).alias("name")
    )
    top_identifiers = (
        identifiers.groupBy("name")
        .count()
        .where("count > 1")
        .orderBy(F.desc("count"), "name")
        .limit(n_identifiers)
    )
    return [row.name for row in top_identifiers.collect()]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = 1.0,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and `findings` (`kind`, `start`, `end`, `novelty`), sorted by start, then `KINDS`.

    Offsets are in code points, end exclusive. For an assignment they span the value, or with `whole_assignments`
    the whole match, from the name to the end of the value. Fixed-pattern matches are always reported. A string of
    16 or more characters not fully covered by those secrets is reported as 'novel' if it closely follows a context
    keyword on the same line and scores at least `min_novelty`. `identifiers` are added to the compression dictionary.

    A null or empty text has no findings. Duplicate rows and null ids each produce an output row, and other columns
    are ignored. Texts of any length are scanned in full, in linear time and without a shuffle.
    """
    dictionary = _build_compression_dictionary(identifiers)
    scan_partition = partial(
        _scan_batches,
        dictionary=dictionary,
        min_novelty=min_novelty,
        whole_assignments=whole_assignments,
    )
    return select_id_and_text(docs).mapInArrow(
        scan_partition, from_arrow_schema(RESULT_SCHEMA)
    )


def _build_compression_dictionary(identifiers: Sequence[str]) -> bytes:
    """Build a zstd dictionary with the most common identifiers last, where back-references are shortest."""
    case_variants = (
        convert_case(word)
        for convert_case in (str.upper, str.capitalize, str.lower)
        for word in CODE_WORDS
    )
    return f"{'_'.join(case_variants)} {' '.join(reversed(identifiers))}".encode()


def _scan_batches(
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    min_novelty: float,
    whole_assignments: bool,
) -> Iterator[pa.RecordBatch]:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        19, source_size=2**16, dict_size=len(dictionary)
    )
    zstd_dict.precompute_compress(compression_params=zstd_params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=zstd_params
    )
    scan = partial(
        _scan,
        compressor=compressor,
        min_novelty=min_novelty,
        whole_assignments=whole_assignments,
    )
    for batch in batches:
        matches_prefilter = pc.match_substring_regex(
            batch["text"], PREFILTER_PATTERN, ignore_case=True
        )
        texts = iter_utf8_bytes(pc.if_else(matches_prefilter, batch["text"], ""))
        findings = [
            scan(text.decode(errors="replace")) if text else [] for text in texts
        ]
        yield pa.record_batch(
            [batch["doc_id"], pa.array(findings, pa.list_(FINDING_TYPE))],
            schema=RESULT_SCHEMA,
        )


def _scan(
    text: str,
    compressor: zstandard.ZstdCompressor,
    min_novelty: float,
    whole_assignments: bool,
) -> list[Finding]:
    findings, covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in FIXED_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                findings.append(
                    Finding(kind, match.start() if whole_assignments else start, end)
                )
                covered[start:end] = b"\1" * (end - start)
    for match in CANDIDATE_PATTERN.finditer(text):
        start, end = match.span()
        left_context = text[max(0, start - CUE_REACH) : start].rpartition("\n")[2]
        if (
            CONTEXT_KEYWORD_PATTERN.search(left_context)
            and not all(covered[start:end])
            and not PLAIN_WORDS_PATTERN.fullmatch(match[0])
        ):
            novelty = _score_novelty(text, start, end, compressor)
            if novelty >= min_novelty:
                findings.append(Finding("novel", start, end, novelty))
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _score_novelty(
    text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
) -> float:
    """Score a candidate's novelty. Other occurrences are removed from its context so repeated keys are still detected."""
    candidate = text[start:end]
    before = text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + CONTEXT_CHARS]
    context = (after + before).replace(candidate, "")
    combined_size, context_size = (
        len(compressor.compress(part.encode()))
        for part in (context + candidate, context)
    )
    alphabet_size = next(
        size for pattern, size in ALPHABETS if pattern.fullmatch(candidate)
    )
    return (
        8
        * (combined_size - context_size - ROUNDING_BYTES)
        / (len(candidate) * math.log2(alphabet_size))
    )
