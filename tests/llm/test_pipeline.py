"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import ArithmeticException

import corpus_pipeline
from tests.llm.support import (
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tillcast.llm.scratch import ScratchSpace
from tillcast.session import get_shared_folder

FOOTER = "Subscribe to our newsletter for more, issue {}"


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rows = [
        (n, f"{generate_prose(n, 240)}\n{FOOTER.format(n)}", "en", "ab"[n % 2])
        for n in range(40)
    ]
    # Synthetic low-quality and duplicate documents.
    rows += [
        (50, generate_prose(50, 200).upper().replace(" ", "!! "), "en", "a"),
        (51, None),
        (52, "", "en", "b"),
    ]
    rows += [
        (53, rows[1][1], "en", "a"),
        (54, generate_prose(2, 240, words_per_line=60), "en", "a"),
        rows[4],
    ]
    rows += [
        (55, generate_prose("long", 20_000), None, None),
        (None, generate_prose("no id", 120), "en", "a"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "row n_lines n_removed size kept length"
    )
    outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = outputs

    def count_ids(stage_rows):
        return Counter(row.doc_id for row in stage_rows)

    assert count_ids(filtered) == Counter([*range(40), 4, 53, 54, 55, None])
    assert count_ids(line_deduped) == count_ids(filtered) - Counter([53])
    assert [row.doc_id for row in line_deduped if "newsletter" in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and row.n_lines == "clash" for row in line_deduped
    )
    assert count_ids(doc_deduped) == Counter([*range(40), 55, None])
    assert set(mixed) <= set(doc_deduped) and all(
        count_ids(mixed)[n] == 2 for n in range(0, 40, 2)
    )
    assert count_ids(row for row in packed if row.piece == 0) == count_ids(mixed)
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 1024
        for row in packed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() == 0 and {"doc_id", "ids", "sequence_id", "offset"} <= set(
        packed.columns
    )


def test_scratch_tables_use_shared_folder_and_are_cleaned_up_per_run(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    with ScratchSpace(spark, "neighbour") as other_scratch:
        other_df = other_scratch.store(spark.range(2))
        with ScratchSpace(spark, "passing") as scratch:
            assert scratch.store(spark.range(3)).count() == 3 and list(
                shared_dir.glob("*/passing-*")
            )
        assert not list(shared_dir.glob("*/passing-*")) and other_df.count() == 2


def test_scratch_table_is_deleted_only_after_replacement_is_written(spark):
    with ScratchSpace(spark, "stages") as scratch:
        first = scratch.store_instead(spark.range(3))
        files = [Path(urlparse(name).path) for name in first.inputFiles()]
        with pytest.raises(ArithmeticException):
            scratch.store_instead(first.selectExpr("id DIV 0 AS id"))
        assert files and all(file.exists() for file in files)
        second = scratch.store_instead(first.filter("id > 0"))
        assert not any(file.exists() for file in files) and second.count() == 2
