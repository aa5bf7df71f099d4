"""Jobs that build, query, repair and validate employee history from the record feed."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from rosterlake.context import scheduled_start
from rosterlake.functions.columns import all_of
from rosterlake.functions.dates import day_of, timestamp_literal
from rosterlake.functions.text import full_name
from rosterlake.operators import history, intervals
from rosterlake.operators.compare import capture_changes, reconcile
from rosterlake.plans.common import new_table, get_latest_extract
from rosterlake.session import materialize, run_concurrently
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import by_period
from rosterlake.warehouse import employees
from rosterlake.warehouse.catch_up import get_extract_dates
from rosterlake.warehouse.employees import (
    ATTRIBUTE_COLUMNS,
    KEY_COLUMNS,
    NAME_COLUMNS,
    TIE_BREAK_COLUMN,
)


def _read_feed_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return employees.dated(read_input(spark, data_dir, "employee_feed"), *extra_columns)


def _build_feed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_history(
        _read_feed_records(spark, data_dir), KEY_COLUMNS, TIE_BREAK_COLUMN
    )


def scd2_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write the full SCD Type 2 history from all dated records in one job.

    Records without an id or a parseable date are written to a quarantine table.
    """
    versions = _build_feed_history(spark, data_dir).select(
        *KEY_COLUMNS,
        row_number().over(history.version_window(KEY_COLUMNS)).alias("version_no"),
        *ATTRIBUTE_COLUMNS,
        TIE_BREAK_COLUMN,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
    invalid_records = employees.unusable(read_input(spark, data_dir, "employee_feed"))
    table = new_table(spark, "employee_history")
    quarantine = new_table(spark, "quarantine")
    run_concurrently(
        spark,
        lambda: table.replace(versions),
        lambda: quarantine.replace(invalid_records),
    )
    return table.read()


def scd2_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2021, 6, 30)
) -> DataFrame:
    """Return each employee's version in effect at ``as_of``, with its validity interval."""
    versions = history.build_versions_as_of(
        _read_feed_records(spark, data_dir), KEY_COLUMNS, TIE_BREAK_COLUMN, as_of
    )
    return versions.select(
        *KEY_COLUMNS,
        *ATTRIBUTE_COLUMNS,
        full_name().alias("full_name"),
        "valid_from",
        "valid_to",
    )


def scd2_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each distinct pay line to the employee's name as of the pay date."""
    pay_lines = read_input(spark, data_dir, "pay_entries").select(
        "entry_id", *KEY_COLUMNS, "pay_date"
    )
    records = _read_feed_records(spark, data_dir).select(
        *KEY_COLUMNS, "valid_from", TIE_BREAK_COLUMN, *NAME_COLUMNS
    )
    joined = history.join_records_as_of(
        materialize(pay_lines.distinct()),
        records,
        KEY_COLUMNS,
        TIE_BREAK_COLUMN,
        "pay_date",
    )
    return joined.select(
        *pay_lines.columns, TIE_BREAK_COLUMN, *NAME_COLUMNS, "valid_from"
    )


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee attribute change with its timestamp and raw old and new values."""
    return history.build_change_log(
        _build_feed_history(spark, data_dir), KEY_COLUMNS, ATTRIBUTE_COLUMNS
    )


def scd2_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history by merging consecutive unchanged versions, which make up most of it."""
    return history.compact(
        _build_feed_history(spark, data_dir), KEY_COLUMNS, ATTRIBUTE_COLUMNS
    )


def scd2_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed by arrival date to build the history that daily snapshots would have recorded."""
    records = _read_feed_records(spark, data_dir, "received_at").select(
        *KEY_COLUMNS,
        *ATTRIBUTE_COLUMNS,
        TIE_BREAK_COLUMN,
        day_of("received_at").alias("captured_on"),
        "valid_from",
    )
    return history.replay_snapshots(
        records, KEY_COLUMNS, TIE_BREAK_COLUMN, "captured_on"
    )


def scd2_late_arrival_repair(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2022, 1, 1)
) -> DataFrame:
    """Merge records received from ``cutoff`` on into the stored history and return the changed versions."""
    feed = read_input(spark, data_dir, "employee_feed")
    before_cutoff = col("received_at") < timestamp_literal(cutoff)
    table = new_table(spark, "employee_history", by_period("valid_to", "year"))
    history.merge_into_history(
        table, employees.dated(feed.where(before_cutoff)), KEY_COLUMNS, TIE_BREAK_COLUMN
    )
    changes = history.merge_into_history(
        table,
        employees.dated(feed.where(~before_cutoff)),
        KEY_COLUMNS,
        TIE_BREAK_COLUMN,
    )
    return changes.select(
        *KEY_COLUMNS,
        "valid_from",
        "change_type",
        TIE_BREAK_COLUMN,
        "valid_to",
        f"old_{TIE_BREAK_COLUMN}",
        "old_valid_to",
    )


def history_as_known_at(
    spark: SparkSession, data_dir: str, day: date = date(2021, 12, 31)
) -> DataFrame:
    """Compare each employee's name on ``day`` as known at the next morning's run and as known now.

    The ``verdict`` of this bitemporal comparison tells an auditor whether a report from that run
    is still valid.
    """
    records = _read_feed_records(spark, data_dir, "received_at").where(
        day_of("valid_from") <= lit(day)
    )
    received_before_run = col("received_at") < timestamp_literal(
        scheduled_start(day + timedelta(days=1))
    )
    output_columns = (TIE_BREAK_COLUMN, *NAME_COLUMNS)
    latest_records = records.groupBy(*KEY_COLUMNS).agg(
        history.latest_record(
            output_columns, TIE_BREAK_COLUMN, received_before_run
        ).alias("then"),
        history.latest_record(output_columns, TIE_BREAK_COLUMN, lit(True)).alias("now"),
    )
    is_unchanged = all_of(
        col("then")[name].eqNullSafe(col("now")[name]) for name in NAME_COLUMNS
    )
    verdict = when(col("then").isNull(), "unknown_then").when(is_unchanged, "confirmed")
    return latest_records.select(
        *KEY_COLUMNS,
        *[
            col(snapshot)[name].alias(f"{snapshot}_{name}")
            for snapshot in ("then", "now")
            for name in output_columns
        ],
        verdict.otherwise("restated").alias("verdict"),
    )


def history_timeline_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each employee's versions overlap their job assignments."""
    assignments = read_input(spark, data_dir, "job_assignments").drop(
        "manager_id", "salary"
    )
    name_history = _build_feed_history(spark, data_dir).select(
        *KEY_COLUMNS, TIE_BREAK_COLUMN, *NAME_COLUMNS, "valid_from", "valid_to"
    )
    return intervals.align_with_history(assignments, name_history, KEY_COLUMNS).select(
        "assignment_id",
        TIE_BREAK_COLUMN,
        *KEY_COLUMNS,
        *NAME_COLUMNS,
        "department_id",
        "job_title_id",
        "period_from",
        "period_to",
    )


def history_interval_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignment intervals that are empty, overlap the employee's earlier ones or follow a gap."""
    assignments = read_input(spark, data_dir, "job_assignments").select(
        "assignment_id", *KEY_COLUMNS, "start_date", "end_date"
    )
    return intervals.find_interval_issues(assignments, KEY_COLUMNS, "assignment_id")


def feed_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each employee's latest feed record with the latest full extract."""

    def get_latest_valid_records(raw_records: DataFrame) -> DataFrame:
        return employees.build_staging_batch(
            raw_records.where(employees.has_valid_id_and_date())
        )

    _, extract = get_latest_extract(spark, data_dir)
    feed = read_input(spark, data_dir, "employee_feed")
    return reconcile(
        KEY_COLUMNS,
        ATTRIBUTE_COLUMNS,
        feed=get_latest_valid_records(feed),
        extract=get_latest_valid_records(extract),
    ).select(
        *KEY_COLUMNS,
        "status",
        "differing_columns",
        col("feed.record_date").alias("feed_record_date"),
        col("extract.record_date").alias("extract_record_date"),
    )


def extract_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect employees who joined, left, returned or changed between consecutive extracts.

    Changes whose record date did not advance are flagged ``missed_by_history``, since no snapshot
    will record them.
    """
    extracts = read_input(spark, data_dir, "employee_extracts")
    daily_records = employees.latest(
        extracts.where(employees.has_valid_id_and_date()), ["extract_date"]
    )
    changes = capture_changes(
        daily_records,
        KEY_COLUMNS,
        "extract_date",
        get_extract_dates(extracts),
        [*ATTRIBUTE_COLUMNS, "record_date"],
    )
    missed_by_history = coalesce(
        col("new.record_date") <= col("old.record_date"), lit(False)
    )
    return changes.select(
        "extract_date",
        *KEY_COLUMNS,
        "change_type",
        "changed_columns",
        missed_by_history.alias("missed_by_history"),
    )
