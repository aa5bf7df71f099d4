"""Storage for a single warehouse schema: tables, audit log and rule failures."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from rosterlake.audit.log import AuditLog
from rosterlake.context import DEFAULT_TARGET, Run
from rosterlake.functions.dates import parse_iso_date
from rosterlake.operators.shaping import parse_error_counts
from rosterlake.operators.snapshots import STATE_PARTITIONING
from rosterlake.quality.freshness import latest_record_timestamp
from rosterlake.quality.gate import least_complete_column
from rosterlake.quality.suite import FailureStore
from rosterlake.sources.tables import PersistentTable, by_period
from rosterlake.warehouse import employees

logger = logging.getLogger(__name__)

RAW = "employees_raw"
SCD = "employee_scd"
CURRENT = "employees_current"
SNAPSHOT = "employees_snapshot"
DEPARTMENTS = "dim_departments"
JOB_TITLES = "dim_job_titles"
FACT = "fact_employee_history"
MODELS = (RAW, SCD, CURRENT, SNAPSHOT, DEPARTMENTS, JOB_TITLES, FACT)

SEEDS = {"departments": "seed_departments", "job_titles": "seed_job_titles"}
OVERLONG_VALUES = "overlong_list_values"
AUDIT_LOG = "audit_log"
SCD_QUARANTINE = "employee_scd_quarantine"
RULE_RESULTS = "rule_results"
COMPLETED_RUNS = "completed_runs"
TABLES = (
    *MODELS,
    *SEEDS.values(),
    OVERLONG_VALUES,
    AUDIT_LOG,
    SCD_QUARANTINE,
    RULE_RESULTS,
    COMPLETED_RUNS,
)

_PARTITIONING = {SCD: STATE_PARTITIONING, FACT: by_period("record_date", "year")}


class Warehouse:
    """Manages tables under ``<folder>/<schema_name>``, registered in Spark as ``<schema_name>_<table>``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema_name: str = DEFAULT_TARGET
    ) -> None:
        if not re.fullmatch(r"\w+", schema_name, re.ASCII):
            raise ValueError(
                f"A schema name has only letters, digits and underscores: {schema_name!r}"
            )
        self.spark = spark
        self.folder = str(folder)
        self.schema_name = schema_name
        self._tables: dict[str, PersistentTable] = {}
        self.audit = AuditLog(self.table(AUDIT_LOG))
        self.failures = FailureStore(spark, self.locate("rule_failures"))

    def locate(self, name: str) -> str:
        """Return the path to ``name`` within this schema's directory."""
        return f"{self.folder}/{self.schema_name}/{name}"

    def table(self, name: str) -> PersistentTable:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            self._tables[name] = PersistentTable(
                self.spark,
                self.locate(name),
                _PARTITIONING.get(name),
                name=f"{self.schema_name}_{name}",
                measures=_get_write_metrics(name),
            )
        return self._tables[name]

    def register(self) -> None:
        """Register existing tables so a session that has not loaded them can query them by name."""
        for name in TABLES:
            self.table(name).register()

    def read(self, name: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self.table(name).read()

    def row_count(self, name: str) -> int:
        """Return a table's row count, or 0 if it does not exist."""
        table = self.table(name)
        return table.figures().first().row_count if table.exists() else 0

    def build(
        self, run: Run, loaders: Mapping[str, Callable[[], None]]
    ) -> dict[str, int]:
        """Load independent tables concurrently with audit logging and return their row counts.

        When an interrupted run is resumed, tables it already completed are skipped.
        """
        if run.schema_name != self.schema_name:
            raise ValueError(
                f"A run for {run.schema_name} cannot build tables of {self.schema_name}"
            )

        def load_and_count(name: str) -> int:
            loaders[name]()
            return self.row_count(name)

        def is_finished(name: str) -> bool:
            return self.table(name).has_load(run.load_id) and self.audit.has_finished(
                run, name
            )

        self.audit.create(run)
        finished_counts = {
            name: self.row_count(name) for name in loaders if is_finished(name)
        }
        if finished_counts:
            logger.info(
                "Run %s has already built %s",
                run.invocation_id,
                ", ".join(finished_counts),
            )
        pending = {
            name: partial(load_and_count, name)
            for name in loaders
            if name not in finished_counts
        }
        return finished_counts | self.audit.around(run, pending)


def _get_write_metrics(name: str) -> list[Column]:
    """Return the metric expressions to collect for the daily load while a table is written."""
    metrics = [count("*").alias("row_count")]
    if name == RAW:
        metrics += [
            latest_record_timestamp(parse_iso_date("record_date")),
            *parse_error_counts(employees.DATE_PARSERS),
        ]
    if name == CURRENT:
        metrics += least_complete_column(employees.COLUMNS)
    return metrics
