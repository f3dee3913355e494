"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into a few slices. Each slice defines a list of rows ranked by partial score, and a row's
total score is the sum of its partial scores.

1. Each task computes total scores for the top entries of its local lists. The k-th best score across all tasks
   is the cutoff, a lower bound on the true k-th score.
2. The cutoffs are broadcast. A row that meets a cutoff must meet the uniform threshold (cutoff / number of lists)
   in at least one list, so entries below that threshold can be pruned.
3. The missing partial scores of the remaining candidates are computed exactly, and the top k are selected.

All slices of a row are in the same task, so phase 3 runs locally and vectors are never shuffled: a task emits at
most k entries per query and pass. Queries are processed in blocks of bounded size, with two scans per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.scratch import ScratchSpace, materialize

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
ENTRY_SCHEMA = "query long, query_id long, vec_id long, score long"

# Number of rows and queries that a task scores at a time.
TILE_ROWS, TILE_QUERIES = 4096, 256
RESOLVE_BATCH_SIZE = 2**20

# Query indices, row indices and their scores.
Entries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class _Tile:
    """A batch of queries and rows, sliced by dimension, with an `allowed` mask of eligible query-row pairs."""

    queries: list[np.ndarray]
    rows: list[np.ndarray]
    allowed: np.ndarray
    cutoffs: np.ndarray


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    n_lists: int = 2,
    skip_own_id: bool = True,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Each component x is quantized to
    floor(scale * x), so scores are exact. A score that overflows a long raises an error. Ties go to the smaller id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Duplicate rows are treated as separate queries and candidates.
    """
    if k < 1 or n_lists < 1:
        raise ValueError("k and n_lists must be at least 1")
    spark = vectors.sparkSession
    candidates = _filter_valid_vectors(vectors)

    def rank_candidates(
        phase: Callable[[_Tile], Entries], block: Broadcast
    ) -> DataFrame:
        map_func = partial(
            _partition_top_k,
            phase=phase,
            block=block,
            k=k,
            scale=scale,
            n_lists=n_lists,
            skip=skip_own_id,
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        )
        return (
            candidates.mapInArrow(map_func, ENTRY_SCHEMA)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )

    results = [spark.createDataFrame([], RESULT_SCHEMA).limit(0)]
    with ScratchSpace(spark, "queries") as scratch:
        for ids, matrix in _query_blocks(
            scratch.store(_filter_valid_vectors(queries)), scale, block_bytes
        ):
            cutoffs = np.full(len(ids), -np.inf)
            block = spark.sparkContext.broadcast((ids, matrix, cutoffs))
            kth_best = (
                rank_candidates(partial(_top_k_per_list, k=k), block)
                .filter(F.col("rank") == k)
                .toArrow()
            )
            block.destroy()
            # Scores beyond 2**53 are rounded when cast to double, so lower the cutoff by one ULP.
            cutoffs[kth_best["query"].to_numpy()] = np.nextafter(
                kth_best["score"].to_numpy(), -np.inf
            )
            block = spark.sparkContext.broadcast((ids, matrix, cutoffs))
            results.append(
                materialize(
                    rank_candidates(_resolve_threshold_candidates, block).select(
                        *results[0].columns
                    ),
                    "top-k",
                )
            )
            block.destroy()
    return reduce(DataFrame.union, results)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('infinity'))"
    )


def _query_blocks(
    queries: DataFrame, scale: int, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query ids and vectors in blocks of at most `block_bytes`, keeping one block in memory at a time."""
    n_queries, n_dims = queries.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not n_queries:
        return
    queries_per_block = max(1, block_bytes // (8 * (n_dims + 2)))
    rows = queries.repartition(-(-n_queries // queries_per_block)).toLocalIterator()
    while block := list(islice(rows, queries_per_block)):
        ids, embeddings = zip(*block)
        yield np.array(ids), _quantize(
            pa.array(embeddings, pa.list_(pa.float64())), scale, n_dims
        )


def _quantize(embeddings: pa.ListArray, scale: int, n_dims: int) -> np.ndarray:
    """Quantize to an integer-valued matrix of the queries' width. Truncated components would only multiply zeros."""
    lengths = embeddings.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    col_idx = np.arange(len(row_idx)) - (np.cumsum(lengths) - lengths)[row_idx]
    in_bounds = col_idx < n_dims
    matrix = np.zeros((len(lengths), n_dims))
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = np.floor(
        embeddings.flatten().to_numpy()[in_bounds] * scale
    )
    return matrix


def _top_k_per_list(tile: _Tile, k: int) -> Entries:
    """Phase 1: return the rows in the top k of any list, with their total scores."""
    is_top_k = np.zeros(tile.allowed.shape, bool)
    total = 0
    depth = min(k, tile.allowed.shape[1])
    for queries, rows in zip(tile.queries, tile.rows):
        scores = queries @ rows.T
        top_idx = np.argpartition(
            np.where(tile.allowed, scores, -np.inf), -depth, axis=1
        )[:, -depth:]
        np.put_along_axis(is_top_k, top_idx, True, axis=1)
        total = total + scores
    query_idx, row_idx = np.nonzero(is_top_k & tile.allowed)
    return query_idx, row_idx, total[query_idx, row_idx]


def _resolve_threshold_candidates(tile: _Tile) -> Entries:
    """Phases 2 and 3: fully score the rows that meet the uniform threshold in any list, then filter by the cutoff."""
    threshold = np.nextafter(tile.cutoffs / len(tile.rows), -np.inf)[:, None]
    is_candidate = reduce(
        np.logical_or,
        (q @ rows.T >= threshold for q, rows in zip(tile.queries, tile.rows)),
    )
    query_idx, row_idx = np.nonzero(is_candidate & tile.allowed)
    total = sum(
        _partial_scores(queries, rows, query_idx, row_idx)
        for queries, rows in zip(tile.queries, tile.rows)
    )
    meets_cutoff = total >= tile.cutoffs[query_idx]
    return query_idx[meets_cutoff], row_idx[meets_cutoff], total[meets_cutoff]


def _partial_scores(
    queries: np.ndarray, rows: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Compute the partial scores of the given query-row pairs for one slice."""
    n_batches = len(query_idx) * queries.shape[1] // RESOLVE_BATCH_SIZE + 1
    batches = zip(
        np.array_split(query_idx, n_batches), np.array_split(row_idx, n_batches)
    )
    return np.concatenate(
        [
            (queries[query_batch] * rows[row_batch]).sum(axis=1)
            for query_batch, row_batch in batches
        ]
    )


def _partition_top_k(
    batches: Iterator[pa.RecordBatch],
    phase: Callable[[_Tile], Entries],
    block: Broadcast,
    k: int,
    scale: int,
    n_lists: int,
    skip: bool,
) -> Iterator[pa.RecordBatch]:
    """Run a phase over a partition's tiles and emit the local top k per query; no others can be in the global top k."""
    query_ids, queries, cutoffs = block.value
    query_ranges = [
        slice(offset, offset + TILE_QUERIES)
        for offset in range(0, len(query_ids), TILE_QUERIES)
    ]
    top_entries = [np.empty((3, 0), np.int64) for _ in query_ranges]
    for batch in batches:
        for offset in range(0, batch.num_rows, TILE_ROWS):
            ids = batch["vec_id"].slice(offset, TILE_ROWS).to_numpy()
            rows = _quantize(
                batch["embedding"].slice(offset, TILE_ROWS), scale, queries.shape[1]
            )
            for i, query_range in enumerate(query_ranges):
                slices = (
                    np.array_split(matrix, n_lists, axis=1)
                    for matrix in _to_exact_dtype(queries[query_range], rows)
                )
                allowed = (query_ids[query_range, None] != ids) | (not skip)
                query_idx, row_idx, score = phase(
                    _Tile(*slices, allowed, cutoffs[query_range])
                )
                tile_entries = np.stack(
                    [
                        query_idx + query_range.start,
                        ids[row_idx],
                        score.astype(np.int64),
                    ]
                )
                top_entries[i] = _top_k_per_query(
                    np.hstack([top_entries[i], tile_entries]), k
                )
    query_idx, vec_id, score = np.hstack(top_entries)
    yield pa.record_batch(
        {
            "query": query_idx,
            "query_id": query_ids[query_idx],
            "vec_id": vec_id,
            "score": score,
        }
    )


def _to_exact_dtype(
    queries: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert to Python integers if scores could reach 2**53, beyond which doubles are no longer exact."""
    if np.abs(queries).sum(axis=1).max() * np.abs(rows).max(initial=0) < 2**53:
        return queries, rows
    to_integers = np.frompyfunc(int, 1, 1)
    return to_integers(queries), to_integers(rows)


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    query_idx, vec_id, score = entries
    entries = entries[:, np.lexsort((vec_id, ~score, query_idx))]
    return entries[
        :, np.arange(len(query_idx)) - np.searchsorted(entries[0], entries[0]) < k
    ]
