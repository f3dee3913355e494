"""Mix sources to target weights by upsampling and downsampling their documents.

    sources = with_weights(compute_source_sizes(docs), {"web": 5, "books": 3, "code": 2})
    mixed = apply_mix(docs, plan_mix(sources, budget=1.5, max_epochs=2))

Sizes use map-side aggregation and copy counts are sampled per document, so a large source causes no task skew.
Only Spark built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.scratch import materialize
from tillcast.llm.skew import look_up, with_row_numbers
from tillcast.llm.text import restore_columns, alias_by_position, word_count

RANDOM_BITS = 53


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return `n_rows` and `source_size` (in words) per `source`, including null. Null texts count as zero words."""
    sizes = docs.groupBy("source").agg(
        F.count("*").alias("n_rows"), F.sum(word_count("text")).alias("source_size")
    )
    return materialize(sizes, "source-sizes")


def with_weights(
    sources: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a `weight` column by source name. Unlisted sources get `default`; a zero weight excludes a source."""
    _validate_weights([*weights.values(), default])
    weight_cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(float(default)))
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    _validate_weights(weights)
    order = F.col("source").asc_nulls_last()
    partitioned = materialize(
        sources.repartitionByRange(order).withColumn("run", F.spark_partition_id()),
        "source-order",
    )
    weight_index = (F.col("position") % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_index]
    return (
        with_row_numbers(partitioned, "position", [], "run", [order])
        .withColumn("weight", weight)
        .drop("run", "position")
    )


def plan_mix(
    sources: DataFrame, budget: float = 1.0, max_epochs: float = 2.0
) -> DataFrame:
    """Add each weighted source's `target` word count and the sampling `rate` needed to reach it.

    `budget` times the total word count is allocated by weight. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed until no target exceeds its cap. If every source is capped, the
    remaining budget is unused.
    """
    if budget < 0 or max_epochs <= 0:
        raise ValueError("budget must not be negative, and max_epochs must be positive")
    ceiling = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    sources = materialize(sources.withColumn("ceiling", ceiling), "mix-plan")
    target = F.least(
        "ceiling", F.col("weight") * _solve_words_per_weight(sources, budget)
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    return sources.withColumn("target", target).withColumn("rate", rate).drop("ceiling")


def sample_copy_counts(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's `doc_id`, `size` and sampled `copies`, with its source's `source_size`, `target` and `rate`.

    A document gets floor(rate) copies, plus one with probability equal to the rate's fractional part. Sampling
    hashes `seed` with `doc_id` (or the text if the id is null), so it is deterministic across reruns and task
    retries, and duplicate rows get the same count. Null and empty texts have size 0 and are sampled normally.
    Sources that have no words or are missing from the plan get no copies. Other columns are ignored.
    """
    df = docs.select(
        "doc_id", word_count("text").alias("size"), *_sampling_columns(seed)
    )
    return _with_copy_counts(df, plan).select(
        "doc_id", "size", "source_size", "target", "rate", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row by its count from `sample_copy_counts`, preserving all columns regardless of name."""
    df = _with_copy_counts(
        docs.select(*alias_by_position(docs), *_sampling_columns(seed)), plan
    )
    return restore_columns(
        df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        ),
        docs,
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit of weight by water-filling, iterating until no more sources reach their cap."""
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = F.col("ceiling") <= F.col("weight") * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_stopped"),
            (
                F.sum("source_size") * budget
                - F.sum(F.when(is_capped, F.col("ceiling")).otherwise(0.0))
            ).alias("left"),
            F.sum(F.when(~is_capped, F.col("weight"))).alias("open_weight"),
        ).first()
        if totals.n_stopped <= n_capped or not totals.open_weight:
            return words_per_weight
        words_per_weight = totals.left / totals.open_weight
        n_capped = totals.n_stopped


def _sampling_columns(seed: int) -> list[Column]:
    """Return the `source_key` join key and `draw`, a deterministic pseudorandom value in [0, 1)."""
    row_hash = F.xxhash64(
        F.lit(seed),
        F.col("doc_id").cast("long"),
        F.when(F.isnull("doc_id"), F.col("text")),
    )
    return [
        _source_key(),
        (
            F.shiftrightunsigned(row_hash, 64 - RANDOM_BITS) / float(2**RANDOM_BITS)
        ).alias("draw"),
    ]


def _source_key() -> Column:
    """Wrap `source` in a struct to make the join key null-safe."""
    return F.struct("source").alias("source_key")


def _with_copy_counts(df: DataFrame, plan: DataFrame) -> DataFrame:
    rates = plan.select(_source_key(), "n_rows", "source_size", "target", "rate")
    base_copies = F.floor("rate")
    copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long")
    return look_up(df, rates, "source_key", "draw", "left").withColumn(
        "copies", F.coalesce(copies, F.lit(0))
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(weight >= 0 for weight in weights):
        raise ValueError("There must be weights, and none may be negative")
