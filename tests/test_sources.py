"""Test CSV loading, database extraction and the shared folder for intermediate results."""

from __future__ import annotations

import json
import os
import uuid
from contextlib import closing
from datetime import date
from types import SimpleNamespace

import pytest

from tests.awkward_tables import CSV_FILES
from tests.support import assert_same_rows, collect_sorted_rows, run_sql
from tillcast import cli
from tillcast.jobs.csv_load import load_csv_series
from tillcast.plans.inputs_sql import PARSED_LINES
from tillcast.session import get_shared_folder
from tillcast.sources.files import file_metadata_hash
from tillcast.sources.folders import OutputFolder


def write_csv_folder(folder, files, line_end="\n"):
    folder.mkdir()
    for name, lines in files.items():
        (folder / f"{name}.csv").write_bytes(line_end.join([*lines, ""]).encode())
    return folder


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_load_keeps_valid_lines_and_quarantines_invalid_lines_idempotently(
    spark, awkward_dir, tmp_path, line_end
):
    folder = write_csv_folder(tmp_path / "csv", CSV_FILES, line_end)
    for _ in range(2):
        series_df = load_csv_series(spark, folder, tmp_path / "out")
    lines_sql = (
        f"WITH {PARSED_LINES} FROM parsed JOIN csv_lines USING (file_id, line_no)"
    )
    assert_same_rows(
        series_df,
        run_sql(awkward_dir, f"{lines_sql} SELECT file_id, ts, y WHERE kind = 'good'"),
    )

    rejected_df = OutputFolder(spark, tmp_path / "out").table("rejected_lines").read()
    expected = run_sql(
        awkward_dir, f"{lines_sql} SELECT file_id, line_text WHERE kind = 'rejected'"
    )
    assert_same_rows(rejected_df.select("file_id", "line_text"), expected)
    reasons = dict(collect_sorted_rows(rejected_df, "line_text", "reason"))
    assert [
        reasons[line] for line in ("2021-03-01,1,2", "DATE,Value", "2021-03-01,1e3")
    ] == [
        "not_two_fields",
        "bad_date",
        "bad_value",
    ]


def test_line_with_too_many_fields_is_rejected_without_truncation(spark, tmp_path):
    # The malformed line is synthetic test data.
    long_line = "note, " * 100_000
    folder = write_csv_folder(
        tmp_path / "csv", {1: ["DATE,Value", long_line, "2021-01-01,1"]}
    )
    assert collect_sorted_rows(
        load_csv_series(spark, folder, tmp_path / "out"), "y"
    ) == [(1,)]
    assert collect_sorted_rows(
        OutputFolder(spark, tmp_path / "out").table("rejected_lines").read(),
        "line_text",
    ) == [(long_line,)]


def test_each_csv_file_is_a_separate_series_unless_multipart(spark, tmp_path):
    lines = ["DATE,Value", "2021-01-01,1"]
    names = ("milk.1", "milk.2", "store.north", "store.south", "7", "007", "crème + 5%")
    folder = write_csv_folder(tmp_path / "csv files", dict.fromkeys(names, lines))
    for region in ("east", "west"):
        write_csv_folder(folder / region, {"sales": lines})
    assert (
        collect_sorted_rows(
            load_csv_series(spark, folder, tmp_path / "out").groupBy("file_id").count(),
            "count",
        )
        == [(1,)] * 9
    )
    file_names = collect_sorted_rows(
        OutputFolder(spark, tmp_path / "out").table("line_counts").read(), "file_name"
    )
    assert file_names == sorted(
        (f"{name}.csv",) for name in (*names, "east/sales", "west/sales")
    )
    multipart_df = load_csv_series(spark, folder, in_parts=True)
    assert collect_sorted_rows(multipart_df.groupBy("file_id").count(), "count") == [
        (1,)
    ] * 7 + [(2,)]


def test_control_character_lines_are_quarantined_and_line_counts_reconcile(
    spark, tmp_path
):
    # The malformed lines are synthetic test data.
    malformed = ["\t", "\t", " \t ", "\x1a", "oops"]
    files = {1: ["DATE,Value", "", "  ", *malformed, "2021-01-01,1"], 2: ["DATE,Value"]}
    load_csv_series(spark, write_csv_folder(tmp_path / "csv", files), tmp_path / "out")
    out = OutputFolder(spark, tmp_path / "out")
    assert collect_sorted_rows(out.table("rejected_lines").read(), "line_text") == [
        (line,) for line in sorted(malformed)
    ]
    assert collect_sorted_rows(out.table("line_counts").read()) == [
        (1, "1.csv", 9, 3, 1, 5),
        (2, "2.csv", 1, 1, 0, 0),
    ]


def test_metadata_hash_detects_same_size_overwrite_of_nested_file(spark, tmp_path):
    file = write_csv_folder(tmp_path / "nested", {1: ["old"]}) / "1.csv"
    os.utime(file, (0, 0))
    original_hash = file_metadata_hash(spark, str(tmp_path))
    assert file_metadata_hash(spark, str(tmp_path)) == original_hash
    file.write_text("new\n")
    assert file_metadata_hash(spark, str(tmp_path)) != original_hash


@pytest.fixture(scope="module")
def database(spark):
    """Create an in-memory database in Spark's JVM and return its options. Synthetic sales are skewed to one day."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    sites = ["'0001'", "'0002'", "'O''Hara'", "'0004'", "NULL"]
    days = ["2000-01-01", "2021-05-01", "2021-05-02", "2038-01-19"] + ["2021-05-03"] * 8
    sales = [
        f"(' 01', {site}, '{day}', 1.25, '2022-01-01 12:00:00', 7)"
        for day in days
        for site in sites
    ]
    statements = [
        "CREATE TABLE posted_sales (scan_cd varchar(20), site_num varchar(8), trans_dt date,"
        " amt decimal(9, 2), posted_ts timestamp, till int)",
        f"INSERT INTO posted_sales VALUES {', '.join(sales)}",
        "CREATE TABLE article (article_num int, scan_cd int, mch_0_cd varchar(8), article_desc varchar(20))",
        "INSERT INTO article VALUES "
        + ", ".join(f"({n}, {n}, 'dry', NULL)" for n in range(25)),
    ]
    with closing(
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return {
        "options": {"url": url},
        "table_names": {"sales_daily": "posted_sales"},
        "rows_per_slice": 10,
    }


def test_cli_reads_connection_config_from_file(spark, database, tmp_path, monkeypatch):
    (tmp_path / "connection.json").write_text(json.dumps(database))
    monkeypatch.setattr(
        cli.extract,
        "extract_warehouse",
        lambda warehouse, folder: warehouse.read("article"),
    )
    assert (
        cli.extract_warehouse(spark, tmp_path / "connection.json", tmp_path).count()
        == 25
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session({}))
