"""Intermediate results as Parquet tables under `spark.checkpoint.dir`, where they outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import new_work_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new table and read it back to avoid recomputation. The table is not cleaned up."""
    return _write_and_read(df, new_work_folder(df.sparkSession, purpose))


class ScratchSpace:
    """Context manager for the temporary tables of one operator run. The tables are deleted on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_work_folder(spark, purpose)
        self._n_tables = 0

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame and return it with its lineage truncated."""
        self._n_tables += 1
        return _write_and_read(df, f"{self._folder}/{self._n_tables}")

    def store_instead(self, df: DataFrame) -> DataFrame:
        """Store a DataFrame and, once the write completes, delete earlier tables. They must have no other readers."""
        table = self.store(df)
        for table_number in range(1, self._n_tables):
            self._remove(f"{self._folder}/{table_number}")
        return table

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def _remove(self, scratch_dir: str) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read back. Shuffle files are not needed after the write, so Spark cleans them up at once."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**COMPRESSION_OPTIONS).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
