"""K-d tree sharding that produces byte-balanced shards of similar rows.

Each tree node represents a contiguous range of shards. It is split at the weighted median of the dimension with
the largest spread, recursively, until every node is a single shard. All nodes of a level are split together.

Medians are found without sorting: rows are aggregated into a histogram, and the bin containing the median is
repeatedly refined into a finer one. Ties are broken by group and then by id, so even a heavily skewed value is
split evenly. Only histograms are shuffled, and only one row per node is broadcast. Only built-in Spark functions
are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.scratch import ScratchSpace, materialize
from tillcast.llm.skew import with_row_numbers
from tillcast.llm.text import computed_once, restore_columns, alias_by_position
from tillcast.session import task_count

MAX_SHARDS = 2**20
HISTOGRAM_BINS = 2048
ROWS_PER_RUN = 1_000_000

# The median search converges once its error is below this fraction of a shard.
PRECISION = 0.005

# Coordinates are clamped to this bound so that their squares stay finite.
MAX_COORDINATE = 1e100

# Fields that order a node's rows along its split axis.
SORT_KEY_FIELDS = ("value", "group", "tie")


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    size: Column | str,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    row_id: str = "doc_id",
    group: Column | str | None = None,
    group_tolerance: float = 0.05,
) -> DataFrame:
    """Assign each row a `shard` and a `slot`, its consecutive zero-based index within that shard.

    Pass either `n_shards`, or `target_bytes` to derive the shard count from the total `size`. `dimensions` are
    numeric, and their spreads are normalized by their global standard deviation. Rows with the same `group` and
    coordinates stay together, unless that would shift a split by more than `group_tolerance` of a shard.

    Null or NaN coordinates are treated as 0, and sizes that are null or below 1 as 1. Rows that also have the same
    `row_id`, null included, share a shard but get distinct slots. Rows are never split, so some shards stay empty
    when rows are few or very large. Other columns pass through; existing `shard` and `slot` columns are replaced.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and a positive target_bytes or n_shards but not both"
        )
    position_cols = [
        F.array(*map(_to_coordinate, dimensions)).alias("point"),
        F.xxhash64(row_id if group is None else group).cast("double").alias("group"),
        F.xxhash64(row_id).cast("double").alias("tie"),
        F.lit(0).alias("shard"),
    ]
    assigned = df.select(*alias_by_position(df), *position_cols)
    with ScratchSpace(df.sparkSession, "sharding") as scratch:
        points = scratch.store(
            df.select(
                *position_cols, F.greatest(size, F.lit(1)).cast("long").alias("weight")
            )
        )
        global_stats = points.agg(
            F.count("*").alias("n_rows"), *_extent_aggregates(len(dimensions))
        ).first()
        n_shards = n_shards or max(1, -(-(global_stats.weight or 0) // target_bytes))
        if n_shards > MAX_SHARDS:
            raise ValueError(
                f"{n_shards} shards are more than the {MAX_SHARDS} that the tree can hold"
            )
        points, assigned = (
            frame.withColumn("n_leaves", F.lit(n_shards))
            for frame in (points, assigned)
        )
        for _ in range((n_shards - 1).bit_length() if global_stats.n_rows else 0):
            splits = _find_median_splits(
                points, global_stats.spreads, group_tolerance, scratch
            )
            points, assigned = _assign_child_nodes(points, splits), _assign_child_nodes(
                assigned, splits
            )
    n_buckets = (
        max(global_stats.n_rows // ROWS_PER_RUN, 4 * task_count(df.sparkSession))
        // n_shards
        + 1
    )
    bucketed = assigned.withColumn("run", F.pmod(F.hash("tie"), F.lit(n_buckets)))
    numbered = with_row_numbers(bucketed, "slot", ["shard"], "run", ["tie"])
    return restore_columns(numbered, df, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard (`shard=N`) and sorted by slot."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_coordinate(dimension: Column | str) -> Column:
    value = (F.col(dimension) if isinstance(dimension, str) else dimension).cast(
        "double"
    )
    filled = F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))
    return F.greatest(F.least(filled, F.lit(MAX_COORDINATE)), F.lit(-MAX_COORDINATE))


def _extent_aggregates(n_dimensions: int) -> list[Column]:
    """Build aggregates for total `weight` and per-dimension `spreads` (standard deviations), `lows` and `highs`."""
    coordinates = [F.col("point")[axis] for axis in range(n_dimensions)]
    agg_funcs = {"spreads": F.stddev_pop, "lows": F.min, "highs": F.max}
    dimension_aggs = (
        F.array(*map(agg_func, coordinates)).alias(name)
        for name, agg_func in agg_funcs.items()
    )
    return [F.sum("weight").alias("weight"), *dimension_aggs]


def _find_median_splits(
    points: DataFrame,
    stddevs: Sequence[float],
    group_tolerance: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the split `axis` and position for each node with multiple leaves, keyed by its first `shard`."""
    searches = scratch.store(_init_searches(points, stddevs))
    is_single_group = F.expr("low.value = high.value AND low.group = high.group")
    tolerance = F.col("shard_weight") * F.when(
        is_single_group, max(group_tolerance, PRECISION)
    ).otherwise(PRECISION)
    is_converged = F.expr("low = high") | (
        F.least("wanted", F.expr("bin_weight - wanted")) <= tolerance
    )
    splits = None
    while splits is None or not searches.isEmpty():
        narrowed = scratch.store(_narrow_searches(points, searches))
        splits = (
            narrowed.filter(is_converged)
            if splits is None
            else splits.unionByName(narrowed.filter(is_converged))
        )
        searches = narrowed.filter(~is_converged).drop("bin_weight")
    return materialize(
        splits.selectExpr(
            "shard", "axis", "low", "high", "2 * wanted >= bin_weight AS bin_goes_left"
        ),
        "cuts",
    )


def _init_searches(points: DataFrame, stddevs: Sequence[float]) -> DataFrame:
    """Initialize each node's search for the key between `low` and `high` where cumulative weight reaches `wanted`."""
    nodes = (
        points.filter("n_leaves > 1")
        .groupBy("shard", "n_leaves")
        .agg(*_extent_aggregates(len(stddevs)))
    )
    # Round so that summation order cannot break ties between dimensions with equal spread.
    widths = F.array(
        *(
            F.round(F.col("spreads")[axis] / (stddev or 1.0), 6)
            for axis, stddev in enumerate(stddevs)
        )
    )
    axis = (F.array_position(widths, F.array_max(widths)) - 1).cast("int")

    def build_bound(bounds_col: str, hash_bound: float) -> Column:
        return _sort_key(F.col(bounds_col)[axis], F.lit(hash_bound), F.lit(hash_bound))

    return nodes.select(
        "shard",
        axis.alias("axis"),
        F.expr("weight / n_leaves").alias("shard_weight"),
        F.expr("weight / n_leaves * (n_leaves DIV 2)").alias("wanted"),
        build_bound("lows", -(2.0**63)).alias("low"),
        build_bound("highs", 2.0**63).alias("high"),
    )


def _narrow_searches(points: DataFrame, searches: DataFrame) -> DataFrame:
    """Narrow each search to one histogram bin, binning on the first sort key field that varies among its rows."""
    candidates = points.join(F.broadcast(searches), "shard").withColumn(
        "value", F.get("point", F.col("axis"))
    )
    candidates = candidates.filter(
        " AND ".join(
            f"`{field}` BETWEEN low.`{field}` AND high.`{field}`"
            for field in SORT_KEY_FIELDS
        )
    )
    fractions = (
        F.expr(f"try_divide(`{field}` - low.`{field}`, high.`{field}` - low.`{field}`)")
        for field in SORT_KEY_FIELDS
    )
    bin_index = F.floor(F.coalesce(*fractions, F.lit(0.0)) * HISTOGRAM_BINS).alias(
        "bin"
    )
    bins = candidates.groupBy("shard", "axis", "shard_weight", "wanted", bin_index).agg(
        F.sum("weight").alias("bin_weight"),
        _sort_key(*map(F.min, SORT_KEY_FIELDS)).alias("low"),
        _sort_key(*map(F.max, SORT_KEY_FIELDS)).alias("high"),
    )
    preceding_weight = F.sum("bin_weight").over(
        Window.partitionBy("shard").orderBy("bin")
    ) - F.col("bin_weight")
    return (
        bins.withColumn("wanted", F.col("wanted") - preceding_weight)
        .filter("0 < wanted AND wanted <= bin_weight")
        .drop("bin")
    )


def _assign_child_nodes(points: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each point to a child node. The left child gets the first half of a node's shards, rounded down."""
    key = _sort_key(F.get("point", F.col("axis")), F.col("group"), F.col("tie"))
    goes_left = F.when(F.col("bin_goes_left"), key <= F.col("high")).otherwise(
        key < F.col("low")
    )
    flagged = computed_once(
        points.join(F.broadcast(splits), "shard", "left"), goes_left=goes_left
    )
    child_cols = {
        "shard": F.expr("shard + if(goes_left, 0, shiftright(n_leaves, 1))"),
        "n_leaves": F.expr("shiftright(n_leaves + if(goes_left, 0, 1), 1)"),
    }
    return flagged.withColumns(child_cols).select(*points.columns)


def _sort_key(*fields: Column) -> Column:
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, SORT_KEY_FIELDS))
    )
