"""Build each document's set of shingles (word n-grams) as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.text import select_id_and_text, iter_utf8_bytes

SHINGLES_PER_BATCH = 2**19
SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "shingles": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    docs: DataFrame, n_words: int, hash_share: float = 1.0
) -> DataFrame:
    """Return each row's `doc_id`, shingle set `size`, 128-bit set `digest` and sorted `shingles`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `n_words` words yields one
    shingle, and a text with no words yields none. If `hash_share` is below 1, `shingles` is sampled to that
    fraction of the hash range, consistently across rows; `size` and `digest` always describe the full set.
    """
    highest = int(hash_share * 2**64) - 2**63 - 1
    map_func = partial(_iter_shingle_set_batches, n_words=n_words, highest=highest)
    return select_id_and_text(docs).mapInArrow(
        map_func, from_arrow_schema(SHINGLE_SET_SCHEMA)
    )


def _iter_shingle_set_batches(
    batches: Iterable[pa.RecordBatch], n_words: int, highest: int
) -> Iterator[pa.RecordBatch]:
    multipliers = np.array(
        [
            xxhash.xxh3_64_intdigest(b"", seed=position) | 1
            for position in range(n_words)
        ],
        np.uint64,
    )
    rows, buffer_size = [], 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), iter_utf8_bytes(batch["text"])
        ):
            shingles = _hash_shingles(text, multipliers)
            rows.append(
                (
                    doc_id,
                    len(shingles),
                    xxhash.xxh3_128_digest(shingles),
                    shingles[shingles <= highest],
                )
            )
            buffer_size += len(shingles) + 16
            if buffer_size >= SHINGLES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=SHINGLE_SET_SCHEMA)
                rows, buffer_size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=SHINGLE_SET_SCHEMA)


def _hash_shingles(text: bytes, multipliers: np.ndarray) -> np.ndarray:
    """Return sorted, distinct shingle hashes, each a sum of word hashes weighted by odd per-position multipliers."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.int64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.sort(
        np.correlate(word_hashes, multipliers[: len(words)]).view(np.int64)
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
