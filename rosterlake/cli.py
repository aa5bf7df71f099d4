"""The command line: one subcommand for each thing that a scheduler would start."""

from __future__ import annotations

import argparse
import importlib
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from rosterlake.context import DEFAULT_TARGET, utc_now
from rosterlake.quality.gate import Gate
from rosterlake.session import get_session
from rosterlake.sources.inputs import read_input
from rosterlake.streaming.employees import (
    CurrentEmployees,
    EmployeeFact,
    EmployeeHistory,
)
from rosterlake.streaming.monitors import BuildWatch, FreshnessMonitor, QualityMonitor
from rosterlake.streaming.pay import DepartmentCheck, PayslipTotals
from rosterlake.warehouse import checks, store, upkeep
from rosterlake.warehouse.daily import load_day
from rosterlake.warehouse.store import Warehouse

STREAMS = {
    "current-employees": CurrentEmployees,
    "employee-fact": EmployeeFact,
    "employee-history": EmployeeHistory,
    "payslip-totals": PayslipTotals,
    "department-check": DepartmentCheck,
    "quality-monitor": QualityMonitor,
    "freshness-monitor": FreshnessMonitor,
    "build-watch": BuildWatch,
}


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.target)


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one execution date, resume its load after a stop, or release it under a looser gate."""
    report = load_day(
        spark,
        args.date,
        args.input,
        args.warehouse,
        gate=Gate(args.max_null_percentage, args.min_rows),
        started_at=args.clock,
        invocation_id=args.invocation_id,
        target=args.target,
        full_refresh=args.full_refresh,
    )
    print(json.dumps(asdict(report), indent=2))


def _rules(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored tables against their declared rules, and print the result of each."""
    report = checks.check_rules(
        _create_warehouse(spark, args), args.clock, args.tables or None
    )
    print(json.dumps([row.asDict() for row in sorted(report.collect())], indent=2))


def _freshness(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how old the newest landed record is."""
    source = checks.check_freshness(_create_warehouse(spark, args), args.clock).first()
    print(json.dumps(source.asDict(), indent=2, default=str))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload a range of record dates in the fact table from the feed."""
    fact = _create_warehouse(spark, args).table(store.FACT)
    feed = read_input(spark, args.input, "employee_feed")
    upkeep.backfill(fact, feed, args.first, args.last, args.clock)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop expired rows, and print the folders that the purged tables no longer use."""
    warehouse = _create_warehouse(spark, args)
    upkeep.enforce_retention(warehouse, args.clock, args.history_days, args.audit_days)
    for name in (store.FACT, store.AUDIT_LOG):
        for folder in warehouse.table(name).unused_folders():
            print(folder)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table's small files, and print the folders that it no longer uses."""
    table = _create_warehouse(spark, args).table(args.table)
    table.recover()
    table.replace(table.read().hint("rebalance"))
    for folder in table.unused_folders():
        print(folder)


def _lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load uploaded department and job title lists."""
    files = read_input(spark, args.input, "reference_files")
    upkeep.load_seed_files(_create_warehouse(spark, args), files)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a folder of arriving Parquet files."""
    kind, options = STREAMS[args.name], {}
    if kind is DepartmentCheck:
        options["departments"] = _create_warehouse(spark, args).read(store.DEPARTMENTS)
    job = kind(
        spark, _create_warehouse(spark, args).locate(f"streams/{args.name}"), **options
    )
    if args.every:
        job.start(args.input, args.files_per_batch, args.every).awaitTermination()
    else:
        job.drain(args.input, args.files_per_batch)


def _job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job of rosterlake.plans, and show its result or write it to a new folder."""
    result = args.function(spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _find_job(name: str) -> Callable:
    module, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"rosterlake.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no job {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *folders: str, timed: bool = False
    ) -> argparse.ArgumentParser:
        about = handler.__doc__
        sub = commands.add_parser(
            handler.__name__.lstrip("_"), help=about, description=about
        )
        sub.set_defaults(handler=handler)
        for folder in folders:
            sub.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if "warehouse" in folders:
            sub.add_argument(
                "--target",
                default=DEFAULT_TARGET,
                help="the schema to use; ci logs nothing",
            )
        if timed:
            sub.add_argument(
                "--clock", type=_utc_time, default=utc_now(), help="UTC; default: now"
            )
        return sub

    daily = command(_daily, "input", "warehouse", timed=True)
    daily.add_argument("--date", type=date.fromisoformat, required=True)
    daily.add_argument("--full-refresh", action="store_true")
    daily.add_argument("--invocation-id", help="a new id loads a finished date again")
    daily.add_argument(
        "--max-null-percentage", type=float, default=Gate.max_null_percentage
    )
    daily.add_argument("--min-rows", type=int, default=Gate.min_rows)

    command(_rules, "warehouse", timed=True).add_argument(
        "tables", nargs="*", help="default: all"
    )
    command(_freshness, "warehouse", timed=True)

    backfill = command(_backfill, "input", "warehouse", timed=True)
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)

    purge = command(_purge, "warehouse", timed=True)
    purge.add_argument(
        "--history-days", type=int, default=upkeep.HISTORY_RETENTION_DAYS
    )
    purge.add_argument("--audit-days", type=int, default=upkeep.AUDIT_RETENTION_DAYS)

    command(_compact, "warehouse").add_argument("table", help="such as audit_log")
    command(_lists, "input", "warehouse")

    stream = command(_stream, "input", "warehouse")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--files-per-batch", type=int, default=1000)
    stream.add_argument(
        "--every", help='such as "5 minutes"; default: stop when drained'
    )

    job = command(_job, "input")
    job.add_argument("function", type=_find_job, help="such as history.scd2_change_log")
    job.add_argument("--output", metavar="FOLDER")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    args.handler(spark or get_session(), args)
