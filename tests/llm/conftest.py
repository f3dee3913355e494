"""Fixtures for the corpus operators."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from tillcast.llm import skew


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcast lookups and lower the salting threshold so small inputs take the large-table code path."""
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 2)


@pytest.fixture
def assert_no_python(monkeypatch):
    """Return a function that asserts no Python UDFs appear in the plan of a result or of any intermediate write."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def check_plans(result):
        for df in (*written_dfs, result):
            assert not re.search(
                "Python|Pandas|Arrow", df._jdf.queryExecution().analyzed().toString()
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    return check_plans
