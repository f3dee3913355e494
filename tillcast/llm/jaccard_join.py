"""Exact n-gram Jaccard self-join using the size-aware heavy-light algorithm (Deng, Tao and Li, 2018).

With shingles sorted by ascending frequency, two distinct sets that meet the similarity threshold share at least two
shingles in their prefixes. This reduces to an overlap join, which handles sets according to their size:

- A light set enumerates the two-element subsets of its prefix and is joined to other sets on those subsets.
- A heavy set would have too many subsets. It scans the posting lists of its prefix shingles and counts hits.
- The size boundary is chosen to minimize the combined estimated cost of the two strategies.

Candidate pairs are verified against their full sets. Three optimizations keep the work proportional to the corpus:
documents with too many unique shingles to match are pruned up front, identical sets are deduplicated before the
join, and long posting lists go to `jaccard_tiles` instead of being expanded into pairs. None causes false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.jaccard_tiles import SHINGLES_PER_TILE, find_components_with_groups
from tillcast.llm.scratch import ScratchSpace, materialize
from tillcast.llm.shingles import build_shingle_sets
from tillcast.llm.skew import look_up
from tillcast.llm.text import select_id_and_text, restore_columns, alias_by_position

SUBSET_SIZE = 2
MAX_LIGHT_SET_SIZE = 1024

# Approximate cost of writing and shuffling one posting list entry, relative to reading one in a scan.
ENTRY_COST = 4


@dataclass(frozen=True)
class JoinTuning:
    """Performance settings that do not affect the result. If `boundary` is None, the cost model chooses it."""

    boundary: int | None = None
    longest_scanned_list: int = 16
    tile_shingles: int = SHINGLES_PER_TILE


def find_near_duplicate_groups(
    docs: DataFrame,
    n_words: int = 5,
    min_percent: int = 75,
    shape: JoinTuning = JoinTuning(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    A document's set contains its distinct `n_words`-word shingles, or a single shingle of all its words if it is
    shorter. Two documents match if their Jaccard similarity is at least `min_percent` percent (inclusive).

    Null texts and texts without words have no shingles and never match. Rows with a null id never match either, and
    get a null component. Duplicate rows each produce an output row. Different texts with the same id are compared
    separately and share that id's component. Texts are never truncated, and other columns are ignored.
    """
    if n_words < 1 or not 50 < min_percent <= 100:
        raise ValueError(
            "n_words must be at least 1, and min_percent above 50 and at most 100"
        )
    texts = select_id_and_text(docs)
    with ScratchSpace(docs.sparkSession, "jaccard") as scratch:
        # Sample 1.5x the shingles needed to prune a document, so that some boilerplate doesn't defeat the prefilter.
        sampled_sets = build_shingle_sets(
            texts, n_words, hash_share=max(1.5 * (100 - min_percent) / 100, 0.05)
        )
        sampled_sets = scratch.store(
            sampled_sets.drop("digest").withColumn(
                "set_id", F.monotonically_increasing_id()
            )
        )
        candidate_sets = build_shingle_sets(
            texts.join(
                scratch.store(_prefilter_doc_ids(sampled_sets, min_percent)),
                "doc_id",
                "semi",
            ),
            n_words,
        )
        candidate_sets = scratch.store(
            candidate_sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        exact_duplicates = scratch.store(
            _find_exact_duplicates(candidate_sets, scratch)
        )
        sets = scratch.store(
            _sort_shingles_by_frequency(
                candidate_sets.join(exact_duplicates, "set_id", "anti"),
                min_percent,
                scratch,
            )
        )

        boundary = (
            find_min_cost_boundary(sets) if shape.boundary is None else shape.boundary
        )
        entries = scratch.store(
            _filter_shared_entries(
                _build_inverted_index(sets, boundary, min_percent), min_percent, scratch
            )
        )
        is_short_list = F.col("n_rows") <= shape.longest_scanned_list
        edges = _verify_candidate_pairs(
            _generate_candidate_pairs(entries.filter(is_short_list), min_percent),
            sets,
            min_percent,
        )
        edges = edges.union(exact_duplicates.select("doc_id", "original_id"))
        members = (
            entries.filter(~is_short_list)
            .select("group", "set_id", "doc_id", "size")
            .distinct()
        )
        components = find_components_with_groups(
            edges, members, sets, min_percent, shape.tile_shingles, scratch
        )

        joined = sampled_sets.join(components, F.expr("doc_id = node"), "left")
        result = joined.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated. Otherwise, rows with a null id or no words are always kept.
    """
    # Wrap the id in a struct to make the join key null-safe.
    join_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("id")
    by_id = find_near_duplicate_groups(docs, n_words, min_percent).groupBy(join_key)
    id_stats = by_id.agg(
        F.count("*").alias("n_rows"),
        F.expr("count_if(doc_id > component_id) > 0 AS is_later"),
    )
    duplicate_ids = materialize(
        id_stats.filter("is_later OR n_rows > 1"), "later-or-repeated-ids"
    )

    # Identical rows differ only in their input partition, so use the partition id to salt skewed ids.
    keyed_docs = docs.select(
        *alias_by_position(docs),
        join_key,
        "text",
        F.spark_partition_id().alias("read_in"),
    )
    unique_docs = look_up(keyed_docs, duplicate_ids, "id", "read_in", "anti")
    repeated_docs = look_up(
        keyed_docs, duplicate_ids.filter("NOT is_later"), "id", "read_in", "semi"
    )
    return restore_columns(
        unique_docs.unionByName(repeated_docs.dropDuplicates(["id", "text"])), docs
    )


def find_min_cost_boundary(sets: DataFrame) -> int:
    """Return the `size` limit for light sets that minimizes total cost, given each `light_cost` and `heavy_cost`."""
    by_size = sets.filter(F.col("size") <= MAX_LIGHT_SET_SIZE).groupBy("size")
    cost_deltas = sorted(by_size.agg(F.expr("sum(light_cost - heavy_cost)")).collect())
    sizes = [0, *(size for size, _ in cost_deltas)]
    return min(zip(accumulate((delta for _, delta in cost_deltas), initial=0), sizes))[
        1
    ]


def _min_overlap(min_percent: int) -> Column:
    """Return the minimum number of shingles a set must share with any matching set."""
    return F.expr(f"(size * {min_percent} + 99) DIV 100")


def _meets_threshold(overlap: str, sum_of_sizes: str, min_percent: int) -> Column:
    return F.expr(
        f"{100 + min_percent} * CAST({overlap} AS long) >= {min_percent} * ({sum_of_sizes})"
    )


def _prefilter_doc_ids(sampled_sets: DataFrame, min_percent: int) -> DataFrame:
    """Return candidate document ids, pruning those whose sample has too many unique shingles to allow a match."""
    by_shingle = sampled_sets.select(
        "set_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.count("*").alias("n_holders"), F.min("set_id").alias("set_id")
    ).filter("n_holders = 1")
    with_counts = sampled_sets.join(
        unique_shingles.groupBy("set_id").agg(F.count("*").alias("n_own")),
        "set_id",
        "left",
    )
    is_candidate = F.expr("size - coalesce(n_own, 0)") >= _min_overlap(min_percent)
    return (
        with_counts.filter("size > 0 AND doc_id IS NOT NULL")
        .filter(is_candidate)
        .select("doc_id")
    )


def _find_exact_duplicates(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the sets identical to an earlier set, with their `doc_id` and the earlier set's as `original_id`."""
    original_aggs = [
        F.min("set_id").alias("original"),
        F.min_by("doc_id", "set_id").alias("original_id"),
    ]
    duplicate_digests = scratch.store(
        sets.groupBy("digest")
        .agg(F.count("*").alias("n_rows"), *original_aggs)
        .filter("n_rows > 1")
    )
    with_originals = look_up(
        sets.select("digest", "set_id", "doc_id"), duplicate_digests, "digest", "set_id"
    )
    return with_originals.filter("set_id > original").select(
        "set_id", "doc_id", "original_id"
    )


def _sort_shingles_by_frequency(
    sets: DataFrame, min_percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Sort each set's `shared` shingles rarest first; the `n_leading` prefix contains two shingles of any match.

    For the cost estimates, a scan reads the full posting list of each prefix shingle. A subset's list is as long as its
    rarer shingle's if the two always co-occur, and has one entry if they are independent; we use the geometric mean.
    """
    postings = sets.select(
        "set_id", "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    frequencies = scratch.store(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    ranked = (
        look_up(postings, frequencies, "shingle", "set_id")
        .repartition("set_id")
        .groupBy("set_id", "doc_id", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_rows", "shingle"))).alias("ranked")
        )
        .withColumn("n_spare", F.size("ranked") - _min_overlap(min_percent))
        .filter(f"n_spare >= 0 AND size(ranked) >= {SUBSET_SIZE}")
        .withColumn(
            "n_leading",
            F.expr(f"CAST(least(n_spare + {SUBSET_SIZE}, size(ranked)) AS int)"),
        )
    )
    scan_length_sql = f"least(n, {JoinTuning.longest_scanned_list})"
    mean_length_sql = f"aggregate(slice(ranked.n_rows, 1, n_leading), 0L, (total, n) -> total + {scan_length_sql}) / n_leading"
    return ranked.withColumn("mean_list", F.expr(mean_length_sql)).selectExpr(
        *("set_id", "doc_id", "size", "n_leading", "ranked.shingle AS shared"),
        f"n_leading * ({ENTRY_COST} + mean_list) AS heavy_cost",
        f"n_leading / 2 * (n_leading - 1) * ({ENTRY_COST} + sqrt(mean_list)) AS light_cost",
    )


def _build_inverted_index(
    sets: DataFrame, boundary: int, min_percent: int
) -> DataFrame:
    """Build index entries, keyed by `list`, for each subset of a light set and each prefix shingle of a heavy set.

    Light sets large enough to match a heavy set are also indexed by shingle, but don't scan those posting lists.
    Sharing a posting list implies `n_hits` common shingles. If the last of these is among the first two shingles
    the sets have in common, `reach` is an upper bound on their overlap.
    """
    prefixes = sets.selectExpr(
        "set_id",
        "doc_id",
        "size",
        "size(shared) AS n",
        "slice(shared, 1, n_leading) AS leading",
    )
    exploded = prefixes.select("*", F.posexplode("leading").alias("place", "shingle"))
    exploded = exploded.withColumn("reach", F.expr("n - place + 1"))
    entry_cols = ("set_id", "doc_id", "size", "reach")
    light_subsets = exploded.filter(f"size <= {boundary}").withColumn(
        "rarer", F.expr("explode(slice(leading, 1, place))")
    )
    subset_entries = light_subsets.selectExpr(
        *entry_cols, "xxhash64(rarer, shingle) AS list", "2 AS n_hits", "true AS scans"
    )
    shingle_entries = exploded.filter(f"100 * size > {min_percent * boundary}")
    return subset_entries.union(
        shingle_entries.selectExpr(*entry_cols, "shingle", "1", f"size > {boundary}")
    )


def _filter_shared_entries(
    entries: DataFrame, min_percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Keep entries that could match, adding their posting list's length (`n_rows`) and smallest set id (`group`)."""
    list_stats = entries.groupBy("list").agg(
        F.count("*").alias("n_rows"),
        F.min("set_id").alias("group"),
        F.min("size").alias("least_size"),
        F.max("scans").alias("is_scanned"),
    )
    shared_entries = look_up(
        entries,
        scratch.store(list_stats.filter("n_rows > 1 AND is_scanned")),
        "list",
        "set_id",
    )
    return shared_entries.filter(
        _meets_threshold("reach", "size + least_size", min_percent)
    ).drop("least_size", "is_scanned")


def _generate_candidate_pairs(entries: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs of sets that share a subset or co-occur in at least two scanned posting lists."""
    other_entries = entries.select(
        "list", F.struct("set_id", "size", "reach", "scans").alias("other")
    )
    hits = entries.join(other_entries, "list").filter(
        "set_id < other.set_id AND (scans OR other.scans)"
    )
    hits = hits.filter(
        _meets_threshold("least(reach, other.reach)", "size + other.size", min_percent)
    )
    hit_counts = hits.groupBy("set_id", F.col("other.set_id").alias("other_set")).agg(
        F.sum("n_hits").alias("n_hits")
    )
    return hit_counts.filter(F.col("n_hits") >= SUBSET_SIZE).drop("n_hits")


def _verify_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    other_sets = sets.select(
        F.col("set_id").alias("other_set"),
        F.struct("doc_id", "size", "shared").alias("other"),
    )
    is_match = _meets_threshold(
        "size(array_intersect(shared, other.shared))", "size + other.size", min_percent
    )
    pairs = candidates.join(sets, "set_id").join(other_sets, "other_set")
    return pairs.filter(is_match).selectExpr("doc_id", "other.doc_id AS other_id")
