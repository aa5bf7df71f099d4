"""Jobs that write the audit log and build reports from audit events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.audit import reports
from rosterlake.audit.log import AUDIT_DISABLED_TARGET
from rosterlake.context import Run
from rosterlake.plans.common import get_daily_runs, new_warehouse
from rosterlake.sources.inputs import read_input
from rosterlake.warehouse import models, store
from rosterlake.warehouse.store import Warehouse


def audit_log_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw table and both dimensions for each daily run and return the audit log.

    The last day is then rebuilt for the ``ci`` target, in a separate schema with auditing disabled.
    """
    audited_warehouse = new_warehouse(spark)
    departments = read_input(spark, data_dir, "departments")
    job_titles = read_input(spark, data_dir, "job_titles")
    runs = get_daily_runs(spark, data_dir)
    ci_runs = [
        (Run.for_date(run.execution_date, target=AUDIT_DISABLED_TARGET), extract)
        for run, extract in runs[-1:]
    ]
    for run, extract in runs + ci_runs:
        warehouse = Warehouse(spark, audited_warehouse.folder, run.schema_name)
        warehouse.build(
            run,
            {
                store.RAW: partial(models.load_raw, warehouse, run, extract),
                store.DEPARTMENTS: partial(
                    models.load_departments, warehouse, run, departments
                ),
                store.JOB_TITLES: partial(
                    models.load_job_titles, warehouse, run, job_titles
                ),
            },
        )
    return audited_warehouse.audit.read()


def audit_log_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events without ids into the audit log, deduplicating them and assigning hash-based ids."""
    audit_log = new_warehouse(spark).audit
    audit_log.load(read_input(spark, data_dir, "audit_events"))
    return audit_log.read().drop("created_at")


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each build's attempts, status and duration, flagging breaches of the one-hour SLA."""
    return reports.build_run_summary(read_input(spark, data_dir, "audit_events"))


def audit_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report build failures, retries, SLA breaches and duration percentiles per model and month."""
    return reports.build_sla_report(read_input(spark, data_dir, "audit_events"))


def audit_row_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose row count deviates by over 20% from the median of the table's previous seven."""
    return reports.compute_row_count_drift(read_input(spark, data_dir, "audit_events"))


def audit_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's periods of consecutive build failures and their time to recovery."""
    return reports.find_outages(read_input(spark, data_dir, "audit_events"))


def audit_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days to backfill because a table had no successful build, whether or not errors were logged."""
    return reports.find_missed_days(read_input(spark, data_dir, "audit_events"))
