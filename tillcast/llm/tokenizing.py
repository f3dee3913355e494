"""Tokenize documents into chunks (pieces) of token ids that each fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tillcast.llm.text import select_id_and_text, iter_utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
PIECES_PER_BATCH = 2048
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary files.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

LONG_RUN_LENGTH = 2048


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Tokenize documents, appending `end_id`, into rows of `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    Only documents longer than `max_tokens` are split; the first piece may be shorter and the rest are full length.
    `ids` holds little-endian unsigned 32-bit integers. `tokenizer_file` is a `tokenizers` JSON file, read from
    `$TOKENIZER_DIR` by default. Its contents are shipped to the executors, so they need no local copy.

    Null or empty text yields one piece containing only `end_id`. Duplicate rows and rows with null ids each get
    their own pieces. Other columns are ignored.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    )
    encoder = Encoder(path.read_text(encoding="utf-8"))
    map_func = partial(
        _piece_batches, encoder=encoder, max_tokens=max_tokens, end_id=end_id
    )
    return select_id_and_text(docs).mapInArrow(
        map_func, from_arrow_schema(PIECE_SCHEMA)
    )


class Encoder:
    """Encodes text as token ids using a `tokenizers` definition, without adding special tokens.

    Plain byte-level BPE uses `tiktoken`, which produces the same ids several times faster. Because `tiktoken` is
    slow or fails on very long runs of whitespace or non-whitespace, such texts fall back to `tokenizers`.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text."""
        segments = (
            text[start : start + LONG_RUN_LENGTH]
            for start in range(0, len(text) - LONG_RUN_LENGTH, LONG_RUN_LENGTH)
        )
        if self._fast and all(
            " " in segment and not segment.isspace() for segment in segments
        ):
            return self._fast.encode_to_numpy(text, allowed_special="all")
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding | None:
        definition = json.loads(self._definition)
        if not _is_plain_byte_level_bpe(definition):
            return None
        non_printable_bytes = (
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, start=256))
        special_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in definition["model"]["vocab"].items()
            if token not in special_tokens
        }
        return tiktoken.Encoding(
            "byte-level",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check that only standard byte-level pre-tokenization precedes the merges, and that ids follow merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [definition["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if any(unsupported) or not all(token["special"] for token in added_tokens):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    n_ordinary = len(
        model["vocab"].keys() - {token["content"] for token in added_tokens}
    )
    return n_ordinary == 256 + len(merged_ids) and all(
        prev_id < next_id for prev_id, next_id in pairwise(merged_ids)
    )


def _piece_batches(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, max_tokens: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    pieces, itemsize = [], ID_TYPE.itemsize
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(), iter_utf8_bytes(batch["text"])
        ):
            tokens = encoder.encode(text.decode(errors="replace"))
            id_bytes = tokens.astype(ID_TYPE, copy=False).tobytes() + end_id.to_bytes(
                itemsize, "little"
            )
            end_offsets = range(
                len(tokens) % max_tokens + 1, len(tokens) + 2, max_tokens
            )
            for piece_idx, (start, end) in enumerate(pairwise([0, *end_offsets])):
                pieces.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        end - start,
                        id_bytes[itemsize * start : itemsize * end],
                    )
                )
            if len(pieces) >= PIECES_PER_BATCH:
                yield pa.record_batch(list(zip(*pieces)), schema=PIECE_SCHEMA)
                pieces = []
    if pieces:
        yield pa.record_batch(list(zip(*pieces)), schema=PIECE_SCHEMA)
