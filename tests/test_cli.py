"""Tests for the CLI and for each command's behaviour on empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from tests.support import collect_sorted_rows
from tillcast import cli
from tillcast.sources.folders import OutputFolder

FOLDER_COMMANDS = [
    name
    for name, function in cli.discover_commands().items()
    if list(inspect.signature(function).parameters)[1] == "data_dir"
]


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_commands())


def test_options_are_parsed_to_expected_types():
    parse = cli.build_parser().parse_args
    options = parse(
        "forecast_cycle_job --data-dir in --as-of 2022-01-05 --keys banner --phases train".split()
    )
    assert (options.as_of, options.keys, options.phases) == (
        date(2022, 1, 5),
        ["banner"],
        ["train"],
    )
    options = parse(
        "forecast_publish_job --data-dir in --cutoffs 2022-02-16 2022-02-23T01:00+01:00 all".split()
    )
    assert options.cutoffs == [
        datetime(2022, 2, 16, tzinfo=UTC),
        datetime(2022, 2, 23, tzinfo=UTC),
        None,
    ]


def test_options_default_to_today_and_no_cutoff():
    options = cli.build_parser().parse_args(
        "weekly_sales_late_merge --data-dir in".split()
    )
    assert (options.as_of, options.cutoffs) == (date.today(), [None])


def test_reads_configs_from_files_and_split_settings_from_options(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    (tmp_path / "own.json").write_text(
        '{"name": "own", "events": [["easter", -1]], "yearly_order": 1, "floor": 5}'
    )
    options = f"--data-dir {awkward_dir} --output-dir {tmp_path} --configs {tmp_path}/own.json"
    cli.main(
        ["custom_model_job", *options.split(), "--horizon", "2", "--max-splits", "1"]
    )
    forecasts = OutputFolder(spark, tmp_path).table("forecasts").read()
    assert set(collect_sorted_rows(forecasts, "config_name", "forecast_step")) == {
        ("own", 1),
        ("own", 2),
    }
    assert collect_sorted_rows(forecasts, "forecast")[0] == (5.0,)


def test_query_writes_result_to_output_dir(
    spark, awkward_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        [
            "site_scope_sales",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--as-of",
            "2022-03-15",
        ]
    )
    assert "eligible" in capsys.readouterr().out
    output_df = OutputFolder(spark, tmp_path).table("site_scope_sales").read()
    assert (
        dict(collect_sorted_rows(output_df, "site_num", "status"))["0005"] == "eligible"
    )


def test_invalid_input_raises_descriptive_errors(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    with pytest.raises(ValueError, match="between 0 and 1"):
        cli.main(
            ["prediction_intervals", "--data-dir", awkward_dir, "--coverage", "95"]
        )
    with pytest.raises(FileNotFoundError, match="has no table sales_daily"):
        cli.main(["market_weekly_sales", "--data-dir", str(tmp_path)])


@pytest.fixture(scope="module")
def runs_on_empty_tables(spark, empty_dir):
    """Run the commands concurrently, as they must be able to share a session, and return their completed futures."""

    def run(name: str) -> list:
        return cli.discover_commands()[name](spark, empty_dir).collect()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in FOLDER_COMMANDS}


@pytest.mark.parametrize("name", FOLDER_COMMANDS)
def test_commands_handle_empty_input(runs_on_empty_tables, name):
    fixed_row_counts = {"config_leaderboard": 3, "refresh_frequency_comparison": 12}
    assert len(runs_on_empty_tables[name].result()) == fixed_row_counts.get(name, 0)
