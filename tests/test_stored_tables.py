"""Test stored tables: atomic writes, label-based idempotency, upserts and merges."""

from __future__ import annotations

import re
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillcast.sources import stored
from tillcast.sources.stored import StoredTable


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "name string, n bigint"
    ).coalesce(1)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda key=("name",): StoredTable(spark, str(tmp_path / "counts"), key)


def test_reading_unwritten_table_raises(open_table):
    assert open_table().version == 0
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_replace_supersedes_old_version_without_deleting_it(open_table, rows):
    first_version_df = open_table().replace(rows(("a", 1)), "first")
    open_table().replace(rows(("b", 2)), "second")
    assert collect_sorted_rows(open_table().read()) == [("b", 2)]
    assert open_table().labels == ["second"]
    assert collect_sorted_rows(first_version_df) == [("a", 1)]
    assert [Path(folder).name for folder in open_table().superseded()] == [
        "00000001-replace-first"
    ]


def test_empty_table_preserves_columns(open_table, rows):
    open_table().replace(rows())
    assert open_table().read().columns == ["name", "n"]


def test_append_is_idempotent_per_label(open_table, rows):
    for label in ("one", "two", "one"):
        open_table().append(rows(("a", 1)), label)
    assert collect_sorted_rows(open_table().read()) == [("a", 1), ("a", 1)]


def test_upsert_replaces_all_rows_for_matching_keys_including_null(open_table, rows):
    open_table().upsert(rows(("a", 1), ("a", 2), ("b", 1), (None, 1)), "one")
    open_table().upsert(rows(("a", 3), ("c", 1), (None, 2)), "two")
    open_table().upsert(rows(("c", 2), ("c", 3)), "three")
    open_table().upsert(rows(("a", 9)), "two")
    assert collect_sorted_rows(open_table().read()) == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 2),
        ("c", 3),
    ]
    assert collect_sorted_rows(open_table().read(through="two")) == [
        (None, 2),
        ("a", 3),
        ("b", 1),
        ("c", 1),
    ]
    with pytest.raises(ValueError, match="key"):
        open_table(key=()).read()


def test_merge_accumulates_across_rewrite_and_is_idempotent(
    open_table, rows, monkeypatch
):
    monkeypatch.setattr(stored, "UPSERTS_BEFORE_REWRITE", 2)
    for batch in [0, 1, 2, 3, 4, 1]:
        open_table().merge(
            rows(("all", 1), (f"only {batch}", 1)),
            [F.sum("n").alias("n")],
            f"batch-{batch}",
        )
    merged_df = open_table().read()
    assert collect_sorted_rows(merged_df) == [
        ("all", 5),
        *((f"only {batch}", 1) for batch in range(5)),
    ]
    assert {
        Path(file).parent.name.split("-")[1] for file in merged_df.inputFiles()
    } == {"rewrite", "upsert"}


def test_small_batches_skip_rewrite_and_superseded_dirs_are_deletable(
    spark, open_table, rows, tmp_path, monkeypatch
):
    def copy_without_superseded(name):
        superseded = [Path(folder).name for folder in open_table().superseded()]
        shutil.copytree(
            tmp_path / "counts", tmp_path / name, ignore=lambda *_: superseded
        )
        return StoredTable(spark, str(tmp_path / name), ["name"])

    def make_large_batch(n):
        return spark.range(20_000, numPartitions=1).selectExpr(
            "string(id) AS name", f"{n}L AS n"
        )

    monkeypatch.setattr(stored, "UPSERTS_BEFORE_REWRITE", 2)
    open_table().upsert(make_large_batch(0), "bulk")
    for batch in range(7):
        open_table().upsert(rows((str(batch % 5), batch + 1)), f"batch-{batch}")
    copy = copy_without_superseded("folded")
    copy.upsert(rows(("0", 99)), "batch-0")
    assert collect_sorted_rows(copy.read().filter("n > 0")) == [
        ("0", 6),
        ("1", 7),
        ("2", 3),
        ("3", 4),
        ("4", 5),
    ]
    assert copy.read().count() == 20_000 and copy.labels == open_table().labels
    assert sorted(
        path.name.split("-")[1] for path in (tmp_path / "folded").iterdir()
    ) == ["fold", "replace"]
    assert collect_sorted_rows(
        open_table().read(through="batch-1").filter("n > 0")
    ) == [("0", 1), ("1", 2)]
    with pytest.raises(FileNotFoundError, match="expired"):
        copy.read(through="batch-1")

    open_table().upsert(make_large_batch(1), "new-bulk")
    open_table().upsert(rows(("0", 2)), "last")
    copy = copy_without_superseded("rewritten")
    assert [path.name for path in (tmp_path / "rewritten").iterdir()] == [
        "00000010-rewrite-last"
    ]
    assert (
        copy.has("bulk")
        and copy.has("batch-3")
        and copy.read().agg(F.sum("n")).first()[0] == 20_001
    )


@pytest.mark.parametrize(
    "wanted", ["series_id IN (17, 1900)", "ts = DATE '2020-01-04'"]
)
def test_lookup_by_series_or_week_scans_small_fraction_of_table(
    spark, tmp_path, wanted
):
    weeks_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id % 2000 AS series_id", "DATE '2018-01-06' + 7 * int(id DIV 2000) AS ts"
    )
    table = StoredTable(
        spark, str(tmp_path), weeks_df.columns, dated_by="ts", series_by="series_id"
    )
    table.replace(weeks_df)
    matched_df = table.look_up(weeks_df.filter(wanted))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert len(matched_df.collect()) == weeks_df.filter(wanted).count()
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (
        scan.nodeName().startswith("Scan parquet")
        and scan.metrics().apply("numOutputRows").value() < 50_000
    )


def test_lookup_pushes_down_date_filters(spark, tmp_path, capsys, monkeypatch):
    def make_df(*pairs):
        return spark.createDataFrame(
            [(n and date(2022, 1, n), value) for n, value in pairs],
            "day date, value int",
        )

    table = StoredTable(spark, str(tmp_path), ["day"], dated_by="day")
    table.upsert(make_df((1, 10), (2, 20), (3, 30), (None, 40)), "one")
    table.upsert(make_df((2, 21), (3, 31)), "two")
    matched_df = table.look_up(make_df((1, 0), (2, 0), (9, 0), (None, 0)).select("day"))
    assert collect_sorted_rows(matched_df, "value") == [(10,), (21,), (40,)]
    assert table.look_up(make_df().select("day")).count() == 0
    matched_df.explain("formatted")
    assert (
        len(
            re.findall(
                r"PushedFilters: .*GreaterThanOrEqual\(day,2022-01-09",
                capsys.readouterr().out,
            )
        )
        == 2
    )
    monkeypatch.setattr(stored, "MAX_DATE_RANGES", 2)
    assert collect_sorted_rows(
        table.look_up(make_df((1, 0), (3, 0), (9, 0)).select("day")), "value"
    ) == [(10,), (31,)]


def test_failed_write_is_not_committed_and_can_be_retried(
    open_table, rows, stop_before_writing
):
    open_table().upsert(rows(("a", 1)), "one")
    with stop_before_writing("counts"):
        open_table().upsert(rows(("a", 2)), "two")
    assert collect_sorted_rows(open_table().read()) == [("a", 1)]
    open_table().upsert(rows(("a", 2)), "two")
    assert collect_sorted_rows(open_table().read()) == [("a", 2)]
    assert [Path(folder).name for folder in open_table().superseded()] == [
        "00000002-upsert-two"
    ]


def test_label_with_path_traversal_is_rejected(open_table, rows):
    with pytest.raises(ValueError, match="label"):
        open_table().replace(rows(), "../elsewhere")
