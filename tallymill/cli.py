"""Command-line interface: ``python -m tallymill run | plan | query | list``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import DATE_ORDERS
from tallymill.ingest.raw_layer import as_raw_files
from tallymill.operators.constraints import ConstraintViolation
from tallymill.operators.frames import aggregate
from tallymill.plans.warehouse import (
    STAGES,
    NothingAccepted,
    Run,
    Warehouse,
    stages_between,
)
from tallymill.quality.report import QualityGateClosed
from tallymill.schemas import MissingColumns
from tallymill.session import build_session
from tallymill.sources.database import Database
from tallymill.sources.deliveries import Deliveries
from tallymill.sources.files import FileSystemClient
from tallymill.sources.store import CorruptManifest, MissingInput
from tallymill.staging.batches import read_trusted
from tallymill.staging.database import DatabaseStaging

log = logging.getLogger("tallymill")

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "trusted",
    "staging",
    "analytics",
    "quality",
    "reports",
    "baskets",
    "models",
    "streaming",
)

# Data errors that are logged as a single line. Any other exception propagates with its traceback.
_EXPECTED_ERRORS = (
    MissingInput,
    MissingColumns,
    NothingAccepted,
    CorruptManifest,
    ConstraintViolation,
    QualityGateClosed,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 1 if a stage or a critical check failed, otherwise 0."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(parser, options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"tallymill.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="take CSV files through the five stages"
    )
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "--input",
        help="a file of any name, or a folder of CSV files; needed by the ingest stage",
    )
    run_parser.add_argument(
        "--raw",
        help="a file to clean in place of the raw layer; the ingest stage is then left out",
    )
    run_parser.add_argument(
        "--trusted", help="Parquet lines to load in place of the trusted layer"
    )
    run_parser.add_argument(
        "--output", required=True, help="the root folder of all layers"
    )
    run_parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="ISO time to stamp the run with (default: now)",
    )
    run_parser.add_argument(
        "--first", choices=STAGES, default=STAGES[0], help="the stage to begin with"
    )
    run_parser.add_argument(
        "--last", choices=STAGES, default=STAGES[-1], help="the stage to end with"
    )
    run_parser.add_argument(
        "--force",
        action="store_true",
        help="redo stages even if their input is unchanged",
    )
    run_parser.add_argument(
        "--append",
        action="store_true",
        help="add the files that staging lacks instead of replacing it",
    )
    run_parser.add_argument(
        "--reload",
        action="append",
        default=[],
        metavar="FILE",
        help="append this landed file again",
    )
    run_parser.add_argument(
        "--date-order",
        choices=DATE_ORDERS,
        default="day-first",
        help="how to read 12/1/2024",
    )
    run_parser.add_argument("--limit", type=int, help="load only this many lines")
    run_parser.add_argument(
        "--database", help="the catalog database in which to name the analytics tables"
    )
    run_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="print the stages instead of running them",
    )

    plan_parser = subparsers.add_parser(
        "plan", help="tell which landed files still have to be cleaned"
    )
    plan_parser.set_defaults(command=_plan)
    plan_parser.add_argument(
        "--output", required=True, help="the root folder of all layers"
    )

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of Parquet tables"
    )
    query_parser.set_defaults(command=_query)
    query_parser.add_argument("name", help="see the list command")
    query_parser.add_argument(
        "--data", required=True, help="the folder with one <table>.parquet per input"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result (default: show its first rows)"
    )

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list
    )
    return parser


def _run(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    if options.raw and options.first == "ingest":
        options.first = "trusted"
    if options.reload and not options.append:
        parser.error("--reload needs --append")
    try:
        stages = stages_between(options.first, options.last)
    except ValueError as error:
        parser.error(str(error))
    if "ingest" in stages and not options.input:
        parser.error("the ingest stage needs --input")
    if options.limit is not None and options.limit < 0:
        parser.error("--limit may not be negative")
    if options.dry_run:
        print("\n".join(stages))
        return

    spark = build_session()
    database = Database.configured(spark)
    warehouse = Warehouse(spark, options.output, options.database)
    run = Run(
        warehouse,
        options.run_time or datetime.now(UTC),
        (
            warehouse.raw.deliveries_in(options.input, options.force)
            if "ingest" in stages
            else None
        ),
        raw_input=(
            as_raw_files(Deliveries.from_folder(spark, options.raw), options.raw)
            if options.raw
            else None
        ),
        trusted_input=read_trusted(spark, options.trusted) if options.trusted else None,
        force=options.force,
        append=options.append,
        limit=options.limit,
        mirror=DatabaseStaging(database) if database else None,
        reload=[
            FileSystemClient(spark, path).qualified(path) for path in options.reload
        ],
        date_forms=DATE_ORDERS[options.date_order],
    ).execute(options.first, options.last)
    if run.report:
        run.report.gate()


def _plan(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    plan_df = Warehouse(build_session(), options.output).rebuild_plan()
    for action, file_count, example_path in sorted(
        aggregate(plan_df, ["action"], "count(*)", "min(raw_path)").collect()
    ):
        print(f"{action}: {file_count} (such as {example_path})")


def _query(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    query = discover_queries().get(options.name)
    if query is None:
        parser.error(f"there is no query '{options.name}'; see the list command")
    result_df = query(build_session(), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)


def _list(parser: argparse.ArgumentParser, options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
