"""Pack document pieces into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first. Each goes to the sequence with the best weighted fit among those with enough
capacity in all three dimensions. A new sequence is opened only if the piece fits in none.

Pieces are hash-partitioned into pools of bounded size, which are packed in parallel. Each pool follows the length
distribution of the corpus, so little packing efficiency is lost. Only lengths are sent to pools, never token ids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.scratch import materialize
from tillcast.llm.text import restore_columns, alias_by_position
from tillcast.session import task_count


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacities and the heuristic used to select a sequence for each piece.

    `max_attention` is a fraction of the cost of one full-length piece. `fit='norm'` minimizes the weighted squared
    residual after placement; 'dot' minimizes the weighted dot product of the piece's demand and the residual.
    Both are normalized by capacity. The default `weights` prioritize tokens to minimize the number of sequences.
    """

    max_tokens: int = 1024
    max_documents: int = 128
    max_attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-5, 1e-5)
    fit: str = "norm"

    def __post_init__(self) -> None:
        if min(self.capacity) < 1 or self.fit not in ("norm", "dot"):
            raise ValueError(
                "Every capacity must be positive, and fit must be 'norm' or 'dot'"
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The per-sequence limits on tokens, documents and attention cost."""
        return (
            self.max_tokens,
            self.max_documents,
            int(self.max_attention * self.max_tokens**2),
        )


def pack_pieces(
    pieces: DataFrame, rules: PackingRules = PackingRules(), pool_size: int = 20_000
) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and a contiguous `offset` within that sequence.

    A piece that alone fills or exceeds a capacity gets its own sequence, and a null length is treated as 0.
    Pieces of equal length are placed in read order, and ties between sequences go to the earliest opened.
    Duplicate rows are placed individually. Existing `sequence_id` and `offset` columns are overwritten; all
    other columns pass through.
    """
    length = F.greatest(F.col("length").cast("long"), F.lit(0)).alias("length")
    keyed = materialize(
        pieces.select(
            *alias_by_position(pieces),
            length,
            F.monotonically_increasing_id().alias("key"),
        ),
        "pieces",
    )
    is_full = F.col("length") >= rules.max_tokens
    short_pieces = keyed.filter(~is_full)
    n_pools = short_pieces.count() // pool_size + 1
    assignments = (
        short_pieces.select(
            "key", "length", F.pmod(F.xxhash64("key"), F.lit(n_pools)).alias("pool")
        )
        .repartition(min(4 * n_pools, task_count(pieces.sparkSession)), "pool")
        .groupBy("pool")
        .applyInArrow(
            lambda pool: _pack_pool(pool, rules),
            "key long, sequence_id long, offset long",
        )
    )
    full_pieces = keyed.filter(is_full).selectExpr(
        "*", "key AS sequence_id", "0L AS offset"
    )
    packed = short_pieces.join(assignments, "key").unionByName(full_pieces)
    return restore_columns(
        packed, pieces, sequence_id=F.col("sequence_id"), offset=F.col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token `ids` per `sequence_id`, keeping the pieces' `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        ids,
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def pack_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order. For each, return the index of its sequence's first piece and its own offset."""
    capacity = np.array(rules.capacity, float)
    scale = np.array(rules.weights) / capacity**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1
    )
    residuals = np.empty((3, len(lengths)))
    first_piece_by_bin = np.empty(len(lengths), np.int64)
    n_bins = 0
    first_pieces = np.empty_like(first_piece_by_bin)
    offsets = np.empty_like(first_piece_by_bin)
    for piece, demand in enumerate(demands):
        candidate_bins = np.flatnonzero(residuals[0, :n_bins] >= demand[0])
        remaining = residuals[:, candidate_bins] - demand[:, None]
        fits = (remaining[1] >= 0) & (remaining[2] >= 0)
        if fits.any():
            waste = (
                scale @ remaining**2
                if rules.fit == "norm"
                else (scale * demand) @ remaining
            )
            target_bin = candidate_bins[np.where(fits, waste, np.inf).argmin()]
        else:
            target_bin, n_bins = n_bins, n_bins + 1
            residuals[:, target_bin], first_piece_by_bin[target_bin] = capacity, piece
        first_pieces[piece], offsets[piece] = (
            first_piece_by_bin[target_bin],
            capacity[0] - residuals[0, target_bin],
        )
        residuals[:, target_bin] -= demand
    return first_pieces, offsets


def _pack_pool(pool: pa.Table, rules: PackingRules) -> pa.Table:
    """Pack one pool. Each sequence uses its first piece's key as its id, which is unique across pools."""
    pool = pool.sort_by([("length", "descending"), ("key", "ascending")])
    keys = pool["key"].to_numpy()
    first_pieces, offsets = pack_best_fit(pool["length"].to_numpy(), rules)
    return pa.table({"key": keys, "sequence_id": keys[first_pieces], "offset": offsets})
