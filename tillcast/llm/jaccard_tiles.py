"""Find connected components in large groups of similar sets without materializing all pairs.

Members are compared one tile at a time by matrix multiplication, and each tile emits at most one edge per member. A
group larger than a tile is first split into random tiles, which connects a cluster of near-duplicates in linear time.
Only members outside the group's largest component are then compared with all others, still in bounded tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.scratch import ScratchSpace
from tillcast.llm.skew import look_up
from tillcast.session import task_count

# Target tile size. Each set counts as at least 512 shingles, so a tile holds about 1,000 sets, or fewer large ones.
SHINGLES_PER_TILE = 2**19
MIN_LOAD = 512
COLUMN_BATCH_SIZE = 4096


def find_components_with_groups(
    edges: DataFrame,
    members: DataFrame,
    sets: DataFrame,
    min_percent: int,
    shingles_per_tile: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the connected components formed by the document `edges` plus all matches within each group.

    `members` contains distinct rows of `group`, `set_id`, `doc_id` and `size`. `sets` provides the `shared`
    shingles for each `set_id`.
    """
    shingle_sets = sets.select("set_id", "doc_id", "size", "shared")

    def find_tile_edges(assignments: DataFrame) -> DataFrame:
        tiled_sets = assignments.select("group", "tile", "set_id").join(
            shingle_sets, "set_id"
        )
        tiles = tiled_sets.repartition(
            task_count(sets.sparkSession), "group", "tile"
        ).groupBy("group", "tile")
        return tiles.applyInArrow(
            lambda tile: _find_spanning_edges(tile, min_percent),
            "doc_id long, other_id long",
        )

    members = scratch.store(
        members.withColumn("load", F.greatest("size", F.lit(MIN_LOAD)))
    )
    group_stats = scratch.store(
        members.groupBy("group").agg(
            F.count("*").alias("n_rows"), F.sum("load").alias("all_load")
        )
    )
    members = look_up(members, group_stats, "group", "set_id")
    components = connected_components(
        edges.union(find_tile_edges(_assign_random_tiles(members, shingles_per_tile))),
        scratch,
    )

    is_large = F.col("all_load") > shingles_per_tile
    if group_stats.filter(is_large).isEmpty():
        return components
    labelled = members.filter(is_large).join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = scratch.store(
        labelled.selectExpr(
            "group", "set_id", "load", "coalesce(component_id, doc_id) AS label"
        )
    )
    remaining_edges = find_tile_edges(
        _assign_remaining_tiles(labelled, shingles_per_tile, scratch)
    )
    return connected_components(components.union(remaining_edges), scratch)


def _n_blocks(load: Column, n_sets: Column, shingles_per_block: float) -> Column:
    return F.least(F.ceil(load / shingles_per_block), n_sets)


def _random_block(n_blocks: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("group", "set_id", F.lit(seed)), n_blocks)


def _assign_random_tiles(members: DataFrame, shingles_per_tile: int) -> DataFrame:
    """Assign each member to up to two random tiles in its group, so that shared members connect the tiles."""
    n_tiles = _n_blocks(F.col("all_load"), F.col("n_rows"), shingles_per_tile)
    return members.withColumn(
        "tile",
        F.explode(
            F.array_distinct(
                F.array(*(_random_block(n_tiles, seed) for seed in (0, 1)))
            )
        ),
    )


def _assign_remaining_tiles(
    labelled: DataFrame, shingles_per_tile: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign a tile to each pair of blocks in a group, skipping pairs already connected in its largest component."""
    component_stats = labelled.groupBy("group", "label").agg(
        F.sum("load").alias("load"), F.count("*").alias("n")
    )
    group_stats = component_stats.groupBy("group").agg(
        F.max(F.struct("load", "n", "label")).alias("main"),
        F.sum("load").alias("load"),
        F.sum("n").alias("n_rows"),
    )
    n_outer = _n_blocks(
        F.expr("load - main.load"), F.expr("n_rows - main.n"), shingles_per_tile / 2
    ).alias("n_outer")
    n_inner = _n_blocks(
        F.col("main.load"), F.col("main.n"), shingles_per_tile / 2
    ).alias("n_inner")
    layout = group_stats.select(
        "group", "n_rows", F.col("main.label").alias("main"), n_outer, n_inner
    ).filter("n_outer > 0")
    members = look_up(labelled, scratch.store(layout), "group", "set_id")
    inner_block = F.col("n_outer") + _random_block(F.col("n_inner"), 2)
    block = F.when(F.expr("label = main"), inner_block).otherwise(
        _random_block(F.col("n_outer"), 2)
    )
    other_block = F.expr(
        "explode(sequence(0, n_outer + if(label = main, 0, n_inner) - 1))"
    )
    block_pairs = (
        members.withColumn("block", block)
        .withColumn("partner", other_block)
        .filter("partner != block")
    )
    return block_pairs.withColumn(
        "tile",
        F.expr(
            "least(block, partner) * (n_outer + n_inner) + greatest(block, partner)"
        ),
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Find a tile's components by breadth-first search and return an edge from each non-root set to its root."""
    sizes = tile["size"].to_numpy()
    doc_ids = tile["doc_id"].to_numpy()
    overlaps = _compute_intersection_sizes(tile["shared"].combine_chunks())
    adjacency = 100 * overlaps >= min_percent * (sizes[:, None] + sizes - overlaps)
    roots = np.full(len(sizes), -1)
    for root in range(len(sizes)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_non_root = roots != np.arange(len(sizes))
    return pa.table(
        {"doc_id": doc_ids[is_non_root], "other_id": doc_ids[roots[is_non_root]]}
    )


def _compute_intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute intersection sizes between different sets from the incidence matrix of their shared shingles."""
    shingles = sets.flatten().to_numpy()
    sort_order = np.argsort(shingles)
    is_repeat = np.append(False, shingles[sort_order][1:] == shingles[sort_order][:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    row_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())[
        sort_order
    ][is_shared]
    col_indices = np.cumsum(~is_repeat[is_shared]) - 1
    overlaps = np.zeros((len(sets), len(sets)))
    n_columns = col_indices.max(initial=-1) + 1
    for start in range(0, n_columns, COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(col_indices, [start, start + COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[row_indices[batch], col_indices[batch] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
