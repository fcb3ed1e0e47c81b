"""Command-line interface: ``python -m ordermill <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from ordermill.catalog import discover_queries
from ordermill.lake.dataset import LakeDataset
from ordermill.operators.extraction import DEFAULT_DAYS_BACK
from ordermill.plans.backfill import backfill_history
from ordermill.plans.daily_export import ExportRequest, open_source, run_daily_export
from ordermill.session import build_session
from ordermill.settings import (
    DEFAULT_ENVIRONMENT,
    ENVIRONMENTS,
    MissingSetting,
    Settings,
)
from ordermill.workspace import scratch_scope

log = logging.getLogger(__name__)

_LOG_FORMAT = "{asctime} {levelname} {name}: {message}"
_MAX_DISPLAY_ROWS = 50
_VALUE_PARSERS = {
    str: str,
    int: int,
    bool: json.loads,
    date: date.fromisoformat,
    tuple: lambda text: text.split(",") if text else [],
}


def _run_export(spark: SparkSession, options: argparse.Namespace) -> int:
    request = ExportRequest(
        days_back=options.days,
        run_date=options.run_date,
        env=options.env,
        dry_run=options.dry_run,
        whole_months=not options.exact_cutoff,
        countries=options.countries,
    )
    return run_daily_export(spark, request).exit_code


def _run_backfill(spark: SparkSession, options: argparse.Namespace) -> int:
    settings = Settings(options.env)
    source = open_source(settings)
    lake = LakeDataset(spark, settings.lake_root())
    customers = source.customers(spark)
    remaining_months = backfill_history(
        source, customers, lake, options.name, stop_after_months=options.months
    )
    log.info("%d months are still to do", len(remaining_months))
    return 0


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    result = discover_queries()[options.name](
        spark, options.tables, **options.parameters
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0


def _parse_query_parameters(name: str, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments, inferring types from the defaults."""
    _spark, _tables, *optional_params = inspect.signature(
        discover_queries()[name]
    ).parameters.values()
    parsers = {
        param.name: _VALUE_PARSERS[type(param.default)] for param in optional_params
    }
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if not raw_values.keys() <= parsers.keys():
        raise ValueError(f"{name} takes {', '.join(parsers) or 'no parameters'}")
    return {key: parsers[key](text) for key, text in raw_values.items()}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--env", choices=ENVIRONMENTS, default=DEFAULT_ENVIRONMENT
    )
    common_parser.add_argument(
        "--log-level", choices=logging.getLevelNamesMapping(), default="INFO"
    )
    common_parser.add_argument("--log-file", help="also append the log to this file")

    parser = argparse.ArgumentParser(prog="ordermill")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the named queries")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        return subparser

    export = add_command(
        "export", _run_export, "publish recent orders as monthly lake snapshots"
    )
    export.add_argument(
        "--days", type=int, default=DEFAULT_DAYS_BACK, help="days to look back"
    )
    export.add_argument(
        "--run-date", type=date.fromisoformat, help="the day to treat as today"
    )
    export.add_argument(
        "--dry-run", action="store_true", help="report, but write nothing"
    )
    export.add_argument(
        "--exact-cutoff", action="store_true", help="do not widen to whole months"
    )
    export.add_argument("--countries", nargs="+", help="publish only these countries")

    backfill = add_command(
        "backfill", _run_backfill, "publish the whole history; resumes after a stop"
    )
    backfill.add_argument("--name", default="history", help="a new name starts over")
    backfill.add_argument("--months", type=int, help="stop after this many months")

    query = add_command(
        "query", _run_query, "run a named query on a folder of Parquet tables"
    )
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--tables", required=True, help="the folder that holds the tables"
    )
    query.add_argument(
        "--output", help="a new folder for the result; otherwise it is shown"
    )
    query.add_argument(
        "--set", nargs="+", default=[], metavar="NAME=VALUE", help="change defaults"
    )
    return parser


def _configure_logging(level: str, log_file: str | None) -> None:
    handlers = [logging.StreamHandler(sys.stdout)]
    if log_file:
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    logging.basicConfig(format=_LOG_FORMAT, style="{", handlers=handlers)
    logging.getLogger("ordermill").setLevel(level)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 for success, 1 for failure, 2 for bad usage."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    if options.command == "query":
        try:
            options.parameters = _parse_query_parameters(options.name, options.set)
        except ValueError as exc:
            parser.error(str(exc))
    _configure_logging(options.log_level, options.log_file)
    spark = build_session(Settings(options.env).spark_settings())
    try:
        with scratch_scope(spark):
            return options.action(spark, options)
    except MissingSetting as exc:
        log.error("missing setting: %s", exc)
        return 1
