"""Helpers for streaming from a landing folder and writing micro-batches with `foreachBatch`.

On restart, Spark replays an unfinished batch from the checkpoint with the same batch ID. Writes are labelled with
that ID and a stored table commits each label only once, which gives exactly-once semantics. The checkpoint is
kept in the output folder because it is only valid together with the tables there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillcast.sources.folders import OutputFolder
from tillcast.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1_000


def read_landing(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving in `path`, using the declared schema for `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(path))
    )


def start_foreach_batch(
    stream_df: DataFrame,
    output: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, label)` for each micro-batch.

    The query triggers every `interval`. Without an interval, it processes all available input and stops.
    """
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.path}/checkpoints/{name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
