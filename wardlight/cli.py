"""Command-line interface: ``run`` for services, file utilities, and one subcommand per query."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.catalog import all_queries
from wardlight.functions.scan_profiles import FALLBACK_PROFILE, PROFILES
from wardlight.queries.validators import scan_targets
from wardlight.services.feeds import import_peer_listing
from wardlight.services.history import import_history
from wardlight.services.ports import load_port_report_folder
from wardlight.services.runner import SERVICES, Run, ServicesFailed
from wardlight.session import build_session, checkpoint
from wardlight.sinks.tables import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and args.path and args.service == "all":
        parser.error("--path needs a single service")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    return args.action(spark or build_session(master=args.master), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, deriving each query's options from its function signature."""
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Security posture analytics."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    _add_run_command(
        subparsers.add_parser("run", help="Run all services in order, or one of them.")
    )
    _add_file_commands(subparsers.add_parser)
    for name, query in all_queries().items():
        description = inspect.getdoc(query)
        _add_query_command(
            subparsers.add_parser(name, help=description, description=description),
            query,
        )
    return parser


def _add_run_command(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(action=_run_services)
    parser.add_argument("service", choices=["all", *SERVICES])
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("warehouse_dir", help="folder of the tables to update")
    parser.add_argument(
        "--import-history",
        action="store_true",
        help="first copy the history tables that the warehouse lacks from the input folder",
    )
    parser.add_argument(
        "--path", help="JSON or XML files to load in place of the input table"
    )
    parser.add_argument(
        "--scan-type",
        choices=list(PROFILES),
        default=FALLBACK_PROFILE,
        help="profile of the vulnerability reports at --path",
    )
    parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="skip input from before this ISO time",
    )
    parser.add_argument("--limit", type=int, help="work on the first targets only")
    parser.add_argument(
        "--keep-old", action="store_true", help="keep the day's earlier rows"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the run (default: now)",
    )


def _add_file_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    peers_parser = add_parser(
        "import-peers", help="Upsert JSON peer listings into a warehouse."
    )
    peers_parser.set_defaults(action=_import_peers)
    peers_parser.add_argument("path", help="file, folder or glob of the listings")

    ports_parser = add_parser(
        "load-port-folder", help="Load a folder of XML and JSON port reports."
    )
    ports_parser.set_defaults(action=_load_port_folder)
    ports_parser.add_argument(
        "path", help="folder of files named ADDRESS.xml or ADDRESS.json"
    )
    ports_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time of the scans (default: by file)",
    )

    unused_folders_parser = add_parser(
        "unused-folders", help="List the folders that no table needs any more."
    )
    unused_folders_parser.set_defaults(action=_list_unused)
    for parser in peers_parser, ports_parser, unused_folders_parser:
        parser.add_argument("warehouse_dir", help="folder of the warehouse's tables")


def _add_query_command(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    parser.set_defaults(action=_run_query, query=query)
    parser.add_argument("data_dir", help="folder of the input tables, or a warehouse")
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print (default: 50)"
    )
    hints = typing.get_type_hints(query)
    for option in _get_query_options(query):
        option_type, *other_types = typing.get_args(hints[option.name]) or [
            hints[option.name]
        ]
        if option_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": partial(_parse_option, option_type, bool(other_types))}
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag, default=option.default, help="default: %(default)s", **kwargs
        )


def _parse_option(kind: type, is_optional: bool, text: str) -> object:
    """Parse ``text`` as ``kind``; an empty string sets an optional value to ``None``."""
    if is_optional and not text:
        return None
    return kind.fromisoformat(text) if issubclass(kind, date) else kind(text)


def _get_query_options(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _run_services(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse.open(spark, args.warehouse_dir)
    if args.import_history:
        import_history(args.data_dir, warehouse)
    run_time = args.run_time or datetime.now(timezone.utc)
    run = Run(
        args.data_dir,
        warehouse,
        run_time,
        since=args.since,
        limit=args.limit,
        keep_old=args.keep_old,
        path=args.path,
        scan_type=args.scan_type,
    )
    try:
        outcomes = run.execute(SERVICES if args.service == "all" else [args.service])
    except ServicesFailed as error:
        outcomes = error.outcomes
    for outcome in outcomes:
        status, stream = (
            ("ok", sys.stdout) if outcome.succeeded else ("FAILED", sys.stderr)
        )
        summary = f"{outcome.service}: {status} in {outcome.seconds:.1f} s"
        print(summary, outcome.details, file=stream)
    return 0 if all(outcome.succeeded for outcome in outcomes) else 1


def _import_peers(spark: SparkSession, args: argparse.Namespace) -> int:
    print(
        "rows written:",
        import_peer_listing(args.path, Warehouse(spark, args.warehouse_dir)),
    )
    return 0


def _load_port_folder(spark: SparkSession, args: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, args.warehouse_dir)
    targets = checkpoint(scan_targets(spark, warehouse.root))
    print(
        json.dumps(
            load_port_report_folder(args.path, targets, warehouse, args.run_time)
        )
    )
    return 0


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> int:
    for folder in Warehouse(spark, args.warehouse_dir).unused_folders():
        print(folder)
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    options = {
        option.name: getattr(args, option.name)
        for option in _get_query_options(args.query)
    }
    result = args.query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0
