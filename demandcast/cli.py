"""Command-line interface. Run ``python -m demandcast``, or pass ``demandcast/__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import fields, replace
from pathlib import Path

from demandcast.config import (
    DEFAULT_CONFIG,
    HIERARCHY,
    FiscalWindow,
    ForecastConfig,
    Level,
)
from demandcast.jobs.deliveries import SalesInbox
from demandcast.jobs.forecast import refresh_forecast, resume_forecast, run_forecast
from demandcast.jobs.history import SalesHistory
from demandcast.jobs.incremental import AlertTable, ReadinessTable, WeeklySeriesTable
from demandcast.plans.catalog import all_plans
from demandcast.session import build_session
from demandcast.sources.calendar import FiscalCalendar
from demandcast.sources.report_files import read_requests
from demandcast.sources.schemas import TABLE_SCHEMAS
from demandcast.sources.warehouse import JdbcSource, ParquetSource, Source, Warehouse
from demandcast.sources.workspace import write_table
from demandcast.streaming.runner import MAX_BATCH_BYTES, read_landing_stream
from demandcast.streaming.sales import start_sales_stream

_FORECAST_MODES = {
    "fresh": run_forecast,
    "resume": resume_forecast,
    "refresh": refresh_forecast,
}
_LEVELS_BY_NAME = {level.name: level for level in HIERARCHY}
_WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _forecast_command(arguments: argparse.Namespace) -> None:
    """Forecast a request list, and write the report and the backlog."""
    config = _config(arguments, DEFAULT_CONFIG)
    level = _LEVELS_BY_NAME[arguments.level_name]
    requests = arguments.requests
    warehouse = Warehouse(build_session(arguments.master), _build_source(arguments))
    level = warehouse.as_stored(
        Level.of_columns(*arguments.level_columns) if arguments.level_columns else level
    )
    if requests and arguments.single_line_requests:
        requests = read_requests(warehouse.spark, requests, level, multiline=False)
    run = _FORECAST_MODES[arguments.mode](
        warehouse, arguments.output, replace(config, level=level), requests
    )
    print(
        f"{run.report.count()} forecasts and {run.backlog.count()} backlog entries in {arguments.output}"
    )


def _run_command(arguments: argparse.Namespace) -> None:
    """Run one plan, and write its result as Parquet."""
    plan = all_plans()[arguments.plan]
    parameters = inspect.signature(plan).parameters
    plan_kwargs = {}
    if "config" in parameters:
        plan_kwargs["config"] = _config(arguments, parameters["config"].default)
    elif _config(arguments, DEFAULT_CONFIG) != DEFAULT_CONFIG:
        raise SystemExit(f"{arguments.plan} takes no forecast settings")
    if "output_dir" in parameters:
        plan_kwargs["output_dir"] = arguments.output
    path = f"{arguments.output}/{arguments.plan}.parquet"
    result_df = write_table(
        plan(build_session(arguments.master), _build_source(arguments), **plan_kwargs),
        path,
    )
    print(f"{result_df.count()} rows in {path}")


def _follow_command(arguments: argparse.Namespace) -> None:
    """Stream sales files from a landing directory to update the weekly series, readiness and plan alert tables."""
    spark = build_session(arguments.master)
    output_dir = arguments.output
    history = SalesHistory.of_catalogue(spark, _build_source(arguments))
    downstream_tables = [
        ReadinessTable(
            spark, f"{output_dir}/readiness", history.calendar, DEFAULT_CONFIG.min_weeks
        ),
        AlertTable(history.warehouse.plan_issues(), f"{output_dir}/alerts"),
    ]
    sales_stream = read_landing_stream(
        history.warehouse, "unit_sales", arguments.landing, arguments.batch_bytes
    )
    weekly_table = WeeklySeriesTable(history, f"{output_dir}/weekly_series")
    start_sales_stream(
        sales_stream, weekly_table, output_dir, downstream_tables, arguments.every
    ).awaitTermination()


def _ingest_command(arguments: argparse.Namespace) -> None:
    """Validate new or changed nightly deliveries in a landing directory, and load those that pass."""
    inbox = SalesInbox(build_session(arguments.master), arguments.output)
    status_counts = dict(
        inbox.take(arguments.landing).groupBy("status").count().collect()
    )
    print(
        f"{status_counts.pop('ok', 0)} deliveries accepted into {inbox.source.path('unit_sales')}"
    )
    for status, count in sorted(status_counts.items()):
        print(f"{count} held back: {status}", file=sys.stderr)


def _plans(_: argparse.Namespace) -> None:
    """List the available plans with their descriptions."""
    lines = [
        f"{name:28}{plan.__doc__.splitlines()[0]}" for name, plan in all_plans().items()
    ]
    sys.stdout.write("\n".join(lines).replace("``", "") + "\n")


def _parse_fiscal_window(text: str) -> FiscalWindow:
    try:
        return FiscalWindow.parse(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected a first and last fiscal week, such as {DEFAULT_CONFIG.train}"
        ) from None


def _config(
    arguments: argparse.Namespace, base_config: ForecastConfig
) -> ForecastConfig:
    overrides = {
        field.name: getattr(arguments, field.name, None)
        for field in fields(ForecastConfig)
    }
    try:
        return replace(
            base_config,
            **{name: value for name, value in overrides.items() if value is not None},
        )
    except ValueError as error:
        raise SystemExit(str(error)) from None


def _parse_name_mapping(text: str) -> tuple[str, str, str]:
    """Parse ``table=name`` or ``table.column=name`` into ``(table, column, source_name)``; column may be empty."""
    logical_name, _, source_name = text.partition("=")
    table, _, column = logical_name.partition(".")
    if (
        not source_name
        or table not in TABLE_SCHEMAS
        or (column and column not in TABLE_SCHEMAS[table])
    ):
        raise argparse.ArgumentTypeError(
            "expected a known table or column and its name, such as unit_sales.units=qty"
        )
    return table, column, source_name


def _build_source(arguments: argparse.Namespace) -> Source:
    source_kwargs = {"table_names": {}, "column_names": {}, "calendar": None}
    for table, column, source_name in arguments.rename:
        if column:
            source_kwargs["column_names"].setdefault(table, {})[column] = source_name
        else:
            source_kwargs["table_names"][table] = source_name
    if arguments.calendar_years:
        source_kwargs["calendar"] = FiscalCalendar.by_rule(
            *arguments.calendar_years, _WEEKDAYS.index(arguments.week_start)
        )
    if arguments.tables:
        source_kwargs["locations"] = (
            {"unit_sales": arguments.sales} if arguments.sales else {}
        )
        return (
            ParquetSource(arguments.tables, **source_kwargs)
            if any(source_kwargs.values())
            else arguments.tables
        )
    if arguments.sales:
        raise SystemExit("--sales goes with --tables")
    lines = (
        arguments.jdbc_options.read_text(encoding="utf-8").splitlines()
        if arguments.jdbc_options
        else []
    )
    jdbc_options = dict(line.split("=", 1) for line in lines if line.strip())
    return JdbcSource(
        arguments.jdbc_url, jdbc_options, arguments.connections, **source_kwargs
    )


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    source_group = io_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of Parquet tables")
    source_group.add_argument("--jdbc-url", help="database that holds the tables")
    io_parser.add_argument(
        "--sales",
        help="Parquet sales that lie apart from --tables, such as those accepted by ingest",
    )
    io_parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="file of name=value lines, such as user and password",
    )
    io_parser.add_argument(
        "--connections",
        type=int,
        default=JdbcSource.connections,
        help="parallel JDBC connections",
    )
    io_parser.add_argument(
        "--rename",
        type=_parse_name_mapping,
        nargs="+",
        default=[],
        metavar="TABLE[.COLUMN]=NAME",
        help="names in the source",
    )
    io_parser.add_argument(
        "--calendar-years",
        type=int,
        nargs=2,
        metavar="YEAR",
        help="use weeks by rule, not by table",
    )
    io_parser.add_argument(
        "--week-start",
        choices=_WEEKDAYS,
        default="sun",
        help="first day of the weeks by rule",
    )
    io_parser.add_argument(
        "--output", required=True, help="output folder, reachable from every executor"
    )
    io_parser.add_argument("--master", help="Spark master, if not set by spark-submit")

    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--train",
        type=_parse_fiscal_window,
        help=f"training weeks (default {DEFAULT_CONFIG.train})",
    )
    config_parser.add_argument(
        "--holdout",
        type=_parse_fiscal_window,
        help=f"scoring weeks (default {DEFAULT_CONFIG.holdout})",
    )
    config_parser.add_argument(
        "--horizon",
        type=int,
        help=f"weeks forecast after training (default {DEFAULT_CONFIG.horizon})",
    )
    config_parser.add_argument(
        "--report-weeks",
        type=int,
        help=f"last weeks reported (default {DEFAULT_CONFIG.report_weeks})",
    )
    config_parser.add_argument(
        "--min-weeks",
        type=int,
        help=f"selling weeks needed (default {DEFAULT_CONFIG.min_weeks})",
    )
    config_parser.add_argument(
        "--flexibility",
        type=float,
        help=f"freedom of the trend (default {DEFAULT_CONFIG.flexibility})",
    )
    config_parser.add_argument(
        "--holiday-match",
        choices=["date", "week"],
        help="how holidays are matched to weeks",
    )
    config_parser.add_argument(
        "--chain-holidays",
        action="store_true",
        default=None,
        help="model the chain's own too",
    )

    parser = argparse.ArgumentParser(
        prog="demandcast", description="Weekly retail demand forecasting on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    forecast_parser = add_command(
        "forecast", _forecast_command, io_parser, config_parser
    )
    forecast_parser.add_argument(
        "--mode",
        choices=_FORECAST_MODES,
        default="fresh",
        help="start afresh, resume, or follow late sales",
    )
    level_group = forecast_parser.add_mutually_exclusive_group()
    level_group.add_argument(
        "--level",
        choices=_LEVELS_BY_NAME,
        default="sku",
        dest="level_name",
        help="hierarchy level",
    )
    level_group.add_argument(
        "--level-columns",
        nargs=2,
        metavar=("CODE", "NAME"),
        help="any two columns of the item table",
    )
    forecast_parser.add_argument(
        "--requests", help="headed CSV request list, such as an earlier backlog"
    )
    forecast_parser.add_argument(
        "--single-line-requests",
        action="store_true",
        help="promise that no value in the list holds a line break",
    )
    forecast_parser.add_argument(
        "--max-entries",
        type=int,
        help="work on this many entries from the top of the list",
    )
    add_command("run", _run_command, io_parser, config_parser).add_argument(
        "plan", choices=all_plans(), metavar="PLAN"
    )
    follow_parser = add_command("follow", _follow_command, io_parser)
    follow_parser.add_argument(
        "--landing", required=True, help="folder in which Parquet sales files arrive"
    )
    follow_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=MAX_BATCH_BYTES,
        help="most bytes of files to take at once",
    )
    follow_parser.add_argument(
        "--every",
        help="interval such as '1 hour'; by default stop when no files are left",
    )
    ingest_parser = add_command("ingest", _ingest_command)
    ingest_parser.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of Parquet sales files per day",
    )
    ingest_parser.add_argument(
        "--output",
        required=True,
        help="folder of the accepted sales and the record of files",
    )
    ingest_parser.add_argument(
        "--master", help="Spark master, if not set by spark-submit"
    )
    add_command("plans", _plans)
    return parser
