"""Daily load pipeline: ingestion, SCD history, staging, quality gate, mart, rules and audit log.

Input folder layout::

    extracts/extract_date=YYYY-MM-DD/   Parquet files with the daily full extract
    lists/departments.csv               department seed data, as a file or a directory of files
    lists/job_titles.csv                job title seed data

If a seed file is missing, the schema's latest accepted upload is used instead.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from rosterlake.audit.stamps import with_load_metadata
from rosterlake.context import DEFAULT_TARGET, Run
from rosterlake.operators.snapshots import OPEN
from rosterlake.quality.freshness import FreshnessThresholds
from rosterlake.quality.gate import Gate
from rosterlake.session import temporary_stages
from rosterlake.sources.deliveries import read_csv_list, read_delivery
from rosterlake.sources.files import HadoopDirectory
from rosterlake.sources.inputs import SCHEMAS
from rosterlake.sources.literals import inline_rows
from rosterlake.warehouse import employees, models, seeds, store
from rosterlake.warehouse.checks import check_rules
from rosterlake.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

EXTRACT = "extract"
LOADED = "loaded"
RELEASED = "released"
HELD = "held"
RUN_SCHEMA = (
    "execution_date date, table_name string, row_count bigint, gate_passed boolean, outcome string, "
    "invocation_id string, load_id string"
)

# An input folder path, or DataFrames keyed by ``extract``, ``departments`` and ``job_titles``.
Inputs = str | Mapping[str, DataFrame]


class OutOfOrderError(ValueError):
    """Raised when a date precedes the latest completed run, since loading it would roll the tables back."""


@dataclass(frozen=True)
class RunScope:
    """Configures which ``tables`` to build in addition to raw and current, and whether to run ``rules``.

    With ``skip_existing``, the fact load skips employees who already have a row for the execution date.
    """

    tables: Collection[str] = store.MODELS
    rules: bool = True
    skip_existing: bool = True


@dataclass(frozen=True)
class RunReport:
    """Summary of a daily load. For the SCD table, ``row_counts`` includes only open versions."""

    outcome: str
    freshness: str
    unreadable_dates: dict[str, int]
    gate_passed: bool
    overlong_values: int
    failed_rules: list[str]
    row_counts: dict[str, int]


def read_extract(
    spark: SparkSession, input_folder: str, extract_date: date
) -> DataFrame:
    """Read the extract for a date, rejecting it if a required column is missing."""
    return read_delivery(
        spark, f"{input_folder}/extracts/extract_date={extract_date}", models.RAW_SCHEMA
    )


def completed_runs(warehouse: Warehouse) -> DataFrame:
    """Return the latest completed run for each date, with one row per table."""
    table = warehouse.table(store.COMPLETED_RUNS)
    return (
        table.read() if table.exists() else inline_rows(warehouse.spark, [], RUN_SCHEMA)
    )


def load_day(
    spark: SparkSession,
    execution_date: date,
    inputs: Inputs,
    warehouse_folder: str,
    *,
    target: str = DEFAULT_TARGET,
    gate: Gate | None = Gate(),
    freshness: FreshnessThresholds = FreshnessThresholds(),
    scope: RunScope = RunScope(),
    **run_options,
) -> RunReport:
    """Incrementally load one execution date into the target's schema.

    A stale source is reported but does not block the load. If the quality gate fails, staging is kept
    but the mart and rules are skipped; rerunning the date with a less strict gate runs them without
    changing staging. Dates before the latest completed run are rejected. ``run_options``, such as
    ``full_refresh``, are passed to ``Run.for_date``. To resume an interrupted run, call this again
    with the same arguments.
    """
    run = Run.for_date(execution_date, target=target, **run_options)
    warehouse = Warehouse(spark, warehouse_folder, run.schema_name)
    return run_daily_load(
        warehouse, run, inputs, gate=gate, freshness=freshness, scope=scope
    )


def run_daily_load(
    warehouse: Warehouse,
    run: Run,
    inputs: Inputs,
    *,
    gate: Gate | None = Gate(),
    freshness: FreshnessThresholds = FreshnessThresholds(),
    scope: RunScope = RunScope(),
) -> RunReport:
    """Run the daily load with an existing ``Warehouse`` and ``Run``. See ``load_day``."""
    previous_run = _find_completed_run(warehouse, run.execution_date)
    if previous_run and previous_run.load_id == run.load_id:
        run = replace(
            run,
            invocation_id=str(
                uuid.uuid5(uuid.NAMESPACE_OID, previous_run.invocation_id)
            ),
        )
    read_input = partial(_read_seed_csv, warehouse, run, inputs)
    selected_tables = {store.RAW, store.CURRENT, *scope.tables}

    def build_tables(loaders: Mapping[str, Callable[[], None]]) -> dict[str, int]:
        with temporary_stages():
            return warehouse.build(
                run,
                {
                    name: loader
                    for name, loader in loaders.items()
                    if name in selected_tables
                },
            )

    row_counts = build_tables(
        {store.RAW: lambda: models.load_raw(warehouse, run, read_input(EXTRACT))}
    )
    source_metrics = _report_source_freshness(warehouse, run, freshness)
    row_counts |= build_tables(_build_staging_loaders(warehouse, run))
    if store.SCD in row_counts:
        row_counts[store.SCD] = warehouse.table(store.SCD).read([OPEN]).count()

    passed = gate is None or _passes_quality_gate(warehouse, run, gate)
    overlong_count, failed_rules = 0, []
    if passed:
        row_counts |= build_tables(
            {
                store.DEPARTMENTS: lambda: models.load_departments(
                    warehouse, run, read_input("departments")
                ),
                store.JOB_TITLES: lambda: models.load_job_titles(
                    warehouse, run, read_input("job_titles")
                ),
                store.FACT: lambda: models.load_fact(
                    warehouse, run, skip_existing=scope.skip_existing
                ),
            }
        )
        if selected_tables & {store.DEPARTMENTS, store.JOB_TITLES} and (
            overlong_count := seeds.record_overlong_values(warehouse)
        ):
            logger.warning("%d list values are longer than declared", overlong_count)
        failed_rules = _run_quality_rules(warehouse, run) if scope.rules else []

    outcome = (
        HELD
        if not passed
        else RELEASED if previous_run and previous_run.outcome != LOADED else LOADED
    )
    row_counts |= {
        name: warehouse.row_count(name)
        for name in sorted(selected_tables - set(row_counts))
    }
    _record_run(warehouse, run, row_counts, outcome)
    parse_errors = {name: source_metrics[name] for name in employees.DATE_PARSERS}
    return RunReport(
        outcome,
        source_metrics.status,
        parse_errors,
        passed,
        overlong_count,
        failed_rules,
        row_counts,
    )


def _find_completed_run(warehouse: Warehouse, run_date: date) -> Row | None:
    """Return the completed run for ``run_date``, if any. Raise if a later date is already loaded."""
    warehouse.table(store.COMPLETED_RUNS).recover()
    latest_run = completed_runs(warehouse).orderBy(desc("execution_date")).first()
    if latest_run and latest_run.execution_date > run_date:
        raise OutOfOrderError(
            f"{latest_run.execution_date} is loaded already; use a backfill for {run_date}"
        )
    return latest_run if latest_run and latest_run.execution_date == run_date else None


def _read_seed_csv(
    warehouse: Warehouse, run: Run, inputs: Inputs, name: str
) -> DataFrame:
    if isinstance(inputs, Mapping):
        return inputs[name]
    if name == EXTRACT:
        return read_extract(warehouse.spark, inputs, run.execution_date)
    if warehouse.table(name).exists() and not HadoopDirectory(
        warehouse.spark, inputs
    ).exists(f"lists/{name}.csv"):
        uploaded_rows = warehouse.read(name).where(
            col("schema_name") == run.schema_name
        )
        if not uploaded_rows.isEmpty():
            return uploaded_rows
    return read_csv_list(warehouse.spark, f"{inputs}/lists/{name}.csv", SCHEMAS[name])


def _report_source_freshness(
    warehouse: Warehouse, run: Run, freshness: FreshnessThresholds
) -> Row:
    source_metrics = freshness.grade(
        warehouse.table(store.RAW).figures(), run.clock
    ).first()
    if source_metrics.status != "pass":
        logger.warning(
            "On %s the newest record is of %s",
            run.execution_date,
            source_metrics.newest_record_at,
        )
    return source_metrics


def _build_staging_loaders(
    warehouse: Warehouse, run: Run
) -> dict[str, Callable[[], None]]:
    """Return the loaders that read the raw table. The staging batch is computed lazily and shared."""
    raw, lock = warehouse.read(store.RAW), Lock()
    cached_stage = cache(lambda: models.stage(run, raw))

    def get_batch() -> DataFrame:
        with lock:
            return cached_stage()

    return {
        store.SCD: lambda: models.load_scd(warehouse, run, raw),
        store.CURRENT: lambda: models.load_current(warehouse, run, get_batch()),
        store.SNAPSHOT: lambda: models.load_snapshot(warehouse, run, get_batch()),
    }


def _passes_quality_gate(warehouse: Warehouse, run: Run, gate: Gate) -> bool:
    current = warehouse.table(store.CURRENT)
    gate_result = gate.judge(current.figures(), current.read()).first()
    if not gate_result.passed:
        logger.warning(
            "The gate holds back the mart on %s: %s",
            run.execution_date,
            gate_result.asDict(),
        )
    return gate_result.passed


def _run_quality_rules(warehouse: Warehouse, run: Run) -> list[str]:
    """Run the quality rules as warnings, append to the results table and return the failed rule names."""
    report = check_rules(warehouse, run.started_at)
    report_with_metadata = with_load_metadata(report, run).coalesce(1)
    warehouse.table(store.RULE_RESULTS).append(
        report_with_metadata, load_id=run.invocation_id
    )
    results = report.collect()
    failed_rules = sorted(
        f"{r.rule_name} on {r.table_name}.{r.column_name}"
        for r in results
        if r.failures
    )
    if failed_rules:
        logger.warning(
            "On %s, %d of %d rules fail",
            run.execution_date,
            len(failed_rules),
            len(results),
        )
    return failed_rules


def _record_run(
    warehouse: Warehouse, run: Run, row_counts: dict[str, int], outcome: str
) -> None:
    run_metadata = (outcome != HELD, outcome, run.invocation_id, run.load_id)
    rows = [
        (run.execution_date, name, count, *run_metadata)
        for name, count in row_counts.items()
    ]
    other_runs = completed_runs(warehouse).where(
        col("execution_date") != run.execution_date
    )
    all_runs = other_runs.unionByName(inline_rows(warehouse.spark, rows, RUN_SCHEMA))
    warehouse.table(store.COMPLETED_RUNS).replace(all_runs.coalesce(1))
