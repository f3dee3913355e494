"""Spark session setup and helpers for parallelism, caching and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Without this a cached batch keeps all shuffle partitions, and a merge writes a tiny file for each.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Limits a broadcast to about 200 MB, assuming 100 bytes per row (a key and a few attributes).
MAX_BROADCAST_ROWS = 2_000_000


def build_session(
    name: str = "tillcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks: the shuffle partition count, with a minimum of one per core.

    Local mode ignores Spark's default of 200 partitions, as Python task startup overhead would dominate.
    """
    shuffle_partitions = spark.conf.get(
        "spark.sql.shuffle.partitions", "1" if _is_local_mode(spark) else "200"
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session falls back to a temporary folder; on a cluster its files would be lost with
    the executor that wrote them.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tillcast/{purpose}-{uuid.uuid4().hex}"
    )


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to avoid recomputation when a plan reuses it."""
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if a narrow DataFrame has at most `MAX_BROADCAST_ROWS` rows. Triggers a count."""
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
