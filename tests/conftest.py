"""Shared fixtures for the Spark session and the test data directories."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward_tables
from tests.support import get_sample_dir, start_spark, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward,sf0.01",
        help="the sets of tables to check whole queries on",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir", metafunc.config.getoption("tables").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark():
    return start_spark()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else get_sample_dir(request.param)


@pytest.fixture
def stop_before_writing(monkeypatch):
    """Return a context manager that simulates a cluster crash: a table's nth write fails with no `_SUCCESS` marker."""

    @contextmanager
    def inject_write_failure(table_name: str, nth: int = 1):
        original_write = DataFrameWriter.parquet
        written_dirs = []

        def failing_write(writer, path, *args, **kwargs):
            original_write(writer, path, *args, **kwargs)
            output_dir = Path(urlparse(path).path)
            if output_dir.parent.name == table_name:
                written_dirs.append(output_dir)
                if len(written_dirs) == nth:
                    (output_dir / "_SUCCESS").unlink()
                    raise OSError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(DataFrameWriter, "parquet", failing_write)
            yield

    return inject_write_failure
