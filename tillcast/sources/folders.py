"""Table access for query input and job output directories."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import new_work_folder, run_concurrently
from tillcast.sources import files
from tillcast.sources.schemas import SCHEMAS, validate_schema
from tillcast.sources.stored import StoredTable

logger = logging.getLogger(__name__)


class InputFolder:
    """A directory of input tables, each either Parquet at `<name>.parquet` or a `StoredTable` at `<name>`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        table_path = self._location(table)
        if table_path.endswith(".parquet"):
            return self.spark.read.schema(SCHEMAS[table]).parquet(table_path)
        return StoredTable(self.spark, table_path).read()

    def checked(self, *tables: str) -> InputFolder:
        """Validate the tables' files against their declared schemas and return `self`.

        Spark reads missing columns as nulls, so without validation a renamed column would produce an empty
        result rather than an error.
        """
        run_concurrently(self.spark, *(partial(self._check, table) for table in tables))
        return self

    def stamp(self, *tables: str) -> list[tuple]:
        """Return each table's path and file metadata hash, for change detection."""
        return [
            (path, files.file_metadata_hash(self.spark, path))
            for path in map(self._location, tables)
        ]

    def _check(self, table: str) -> None:
        table_path = self._location(table)
        stored_df = (
            self.spark.read.parquet(table_path)
            if table_path.endswith(".parquet")
            else self.read(table)
        )
        validate_schema(table, stored_df.schema)

    def _location(self, table: str) -> str:
        for table_path in (f"{self.path}/{table}.parquet", f"{self.path}/{table}"):
            if files.exists(self.spark, table_path):
                return table_path
        raise FileNotFoundError(f"The input folder {self.path} has no table {table}")


class OutputFolder:
    """The tables that a job writes. Without a path they go to a new folder under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_work_folder(spark, "output")

    def table(self, name: str, key: Sequence[str] = (), **layout: str) -> StoredTable:
        """Return a handle to a table in this directory. The table may not exist yet."""
        return StoredTable(self.spark, f"{self.path}/{name}", key, **layout)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back so that downstream steps don't recompute it."""
        logger.info("Writing %s/%s", self.path, name)
        return self.table(name).replace(df)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))


def fingerprint(*components: object) -> str:
    """Hash a step's inputs and settings into a deterministic cache key for its result."""
    return hashlib.sha256(repr(components).encode()).hexdigest()[:16]


def content_checksum(df: DataFrame) -> tuple:
    """Return the row count and sum of row hashes, a checksum unaffected by row order or re-exports."""
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    return tuple(df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())
