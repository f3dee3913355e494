"""Run a query, a job or a stream from the command line. `python -m tillcast --help` lists them."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs import (
    benchmarks,
    csv_load,
    cycle,
    extract,
    sales_tables,
    selection,
    series_tables,
    training,
)
from tillcast.models.configs import MARKET_CONFIGS
from tillcast.plans import (
    audits,
    backtests,
    evaluation,
    fits,
    forecasts,
    sales,
    series,
    studies,
)
from tillcast.session import build_session
from tillcast.settings import TWELVE_WEEK_PLAN
from tillcast.sources.folders import OutputFolder
from tillcast.sources.warehouse import Warehouse
from tillcast.streaming import watch

MODULES = (
    *(
        benchmarks,
        selection,
        training,
        cycle,
        sales_tables,
        series_tables,
        csv_load,
        watch,
    ),
    *(sales, audits, series, backtests, fits, evaluation, studies, forecasts),
)


def _day(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def _moment(text: str) -> datetime | None:
    if text == "all":
        return None
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _config(text: str) -> str | dict:
    return json.loads(Path(text).read_text()) if text.endswith(".json") else text


# argparse settings for each command parameter. The functions default to the warehouse snapshot dates for
# reproducibility, whereas the CLI defaults to today's date and all rows.
OPTIONS = {
    "data_dir": {"help": "the folder of input tables"},
    "csv_dir": {"help": "the folder of CSV files"},
    "landing_dir": {"help": "the folder in which Parquet files arrive"},
    "output_dir": {"help": "the folder to write tables to"},
    "connection_file": {
        "help": "a JSON file with the JDBC 'options', and 'table_names' where they differ"
    },
    "as_of": {
        "type": _day,
        "default": "today",
        "help": "the day that decides open stores and the running week",
    },
    "old_as_of": {
        "type": _day,
        "required": True,
        "help": "the as-of date of the earlier run",
    },
    "train_end": {
        "type": _day,
        "required": True,
        "help": "the last Saturday that the forecasts may learn from",
    },
    "cutoffs": {
        "type": _moment,
        "nargs": "+",
        "default": [None],
        "help": "times of arrival, by default UTC, or 'all'",
    },
    "first_selection": {
        "type": _moment,
        "default": None,
        "help": "the time as of which a missing registry is chosen",
    },
    "configs": {
        "nargs": "+",
        "type": _config,
        "help": f"names among {list(MARKET_CONFIGS)} or JSON files",
    },
    "windows": {
        "help": "a Parquet table of anomaly windows: start_date, end_date, adjustment_delta and any keys"
    },
    "allow_older": {
        "action": "store_true",
        "help": "replace published forecasts even by ones that saw less",
    },
    "in_parts": {
        "action": "store_true",
        "help": "take files such as 7.1.csv and 7.2.csv as parts of one series",
    },
    "metric": {"help": "the error to select by: mape, rmse, mae, medae or medape"},
    "keys": {
        "nargs": "+",
        "choices": cycle.SERIES_COLUMNS,
        "help": "the columns that identify a series",
    },
    "phases": {"nargs": "+", "choices": cycle.PHASES, "help": "the phases to run"},
    "split_num": {"type": int, "help": "the split to summarise"},
    "coverage": {"type": float, "help": "the nominal coverage of the intervals"},
    "n_rows": {"type": int, "help": "how many rows of each file to show"},
    "interval": {
        "help": "keep running and look for files this often, as in '10 minutes'"
    },
}

# Options that populate a function's `plan` parameter.
PLAN_OPTIONS = {
    "horizon": "the weeks to forecast",
    "min_train": "the least weeks that a split trains on",
    "step": "the weeks between splits",
    "max_splits": "the most splits",
}


def extract_warehouse(
    spark: SparkSession, connection_file: str, output_dir: str
) -> DataFrame:
    """Extract the sales and dimension tables from the warehouse over JDBC.

    Connection settings are read from a file to keep passwords out of the process list.
    """
    warehouse = Warehouse(spark, **json.loads(Path(connection_file).read_text()))
    return extract.extract_warehouse(warehouse, output_dir)


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job, stream and query functions whose first parameter is `spark`, keyed by name."""
    commands = {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[0] == "spark"
    }
    return {"extract_warehouse": extract_warehouse, **commands}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and an option for each of its parameters."""
    parser = argparse.ArgumentParser(prog="tillcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _, *parameters = inspect.signature(function).parameters.values()
        is_required = {"output_dir": False} | {
            param.name: param.default is param.empty for param in parameters
        }
        takes_plan = is_required.pop("plan", None) is not None
        options = {
            option: {"required": required, **OPTIONS[option]}
            for option, required in is_required.items()
        }
        if takes_plan:
            options |= {
                option: {"type": int, "help": help_text}
                for option, help_text in PLAN_OPTIONS.items()
            }
        for option, settings in options.items():
            command.add_argument(f"--{option.replace('_', '-')}", **settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its first rows. Query results are also written if an output directory is given."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    name = options.pop("command")
    function = discover_commands()[name]
    spark = build_session(f"tillcast {name}")
    is_query = "output_dir" not in inspect.signature(function).parameters
    query_output_dir = options.pop("output_dir", None) if is_query else None
    if plan_overrides := {
        option: options.pop(option) for option in PLAN_OPTIONS if option in options
    }:
        options["plan"] = replace(TWELVE_WEEK_PLAN, **plan_overrides)
    if "windows" in options:
        options["windows"] = spark.read.parquet(options["windows"])
    result = function(spark, **options)
    (
        OutputFolder(spark, query_output_dir).write(name, result)
        if query_output_dir
        else result
    ).show()
