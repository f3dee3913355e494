"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.session import build_session
from tillcast.sources.schemas import SCHEMAS, declared_schema

FIRST_WEEK = date(2018, 1, 6)


def start_spark() -> SparkSession:
    """Start a local SparkSession, using a non-UTC time zone to expose results that depend on the zone."""
    spark = build_session(
        "tillcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/Halifax",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def week_end_date(week_index: int) -> date:
    """Return the date `week_index` weeks after the first Saturday of 2018."""
    return FIRST_WEEK + timedelta(weeks=int(week_index))


def days_after(day: date, days: float) -> datetime:
    """Return the timestamp `days` days after midnight UTC on `day`."""
    return datetime.combine(day, time(), UTC) + timedelta(days=float(days))


def write_table(path: Path, table: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(table, rows), path)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def create_table_df(
    spark: SparkSession, table: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from rows using the table's declared schema."""
    return spark.createDataFrame(_to_arrow(table, rows))


def _to_arrow(table: str, rows: Iterable[tuple]) -> pa.Table:
    schema = to_arrow_schema(declared_schema(table))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_weekly_series_rows(
    values_by_series: Mapping[int, Iterable[float]],
) -> list[tuple]:
    """Build `weekly_series` rows starting in the first week of 2018, skipping NaN values (unreported weeks)."""
    return [
        (
            series_id,
            week_end_date(week_index),
            float(y),
            days_after(week_end_date(week_index), 2),
        )
        for series_id, values in values_by_series.items()
        for week_index, y in enumerate(values)
        if not np.isnan(y)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as a sorted list of tuples."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame | Sequence[tuple],
    rtol: float = 1e-9,
    atol: float = 1e-7,
) -> None:
    """Assert that two results match, ignoring row order. Floats use a tolerance; other values must be equal."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif not isinstance(expected, pa.Table):
        pdf = pd.DataFrame(expected, columns=actual.column_names, dtype=object)
        expected = pa.table(
            {
                f.name: pa.array(pdf[f.name], f.type, from_pandas=True)
                for f in actual.schema
            }
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has nulls in other rows"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"{name} has other lengths"
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_floating(actual_col.type):
            non_null_arrays = [
                values.drop_null().to_numpy() for values in (actual_col, expected_col)
            ]
            np.testing.assert_allclose(
                *non_null_arrays, rtol=rtol, atol=atol, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col.cast(actual_col.type)
            ), f"{name} differs"
