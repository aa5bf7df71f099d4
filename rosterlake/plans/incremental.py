"""Incremental load strategies, each applied in batches to a persistent table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from rosterlake.functions.dates import (
    Period,
    start_of_day,
    start_of_month,
    parse_iso_date,
    timestamp_literal,
)
from rosterlake.operators.incremental import (
    append_unseen,
    delete_insert_into,
    merge_into,
    purge_expired,
)
from rosterlake.operators.shaping import union_all
from rosterlake.operators.skew import join_on_keys
from rosterlake.plans.common import (
    REPORT_TIME,
    get_daily_runs,
    prepend_literal_columns,
    new_table,
)
from rosterlake.session import materialize, run_concurrently
from rosterlake.sources.inputs import read_input
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import by_period
from rosterlake.warehouse import employees
from rosterlake.warehouse.pay import PAYSLIP_KEY
from rosterlake.warehouse.upkeep import AUDIT_RETENTION_DAYS, HISTORY_RETENTION_DAYS

ARRIVAL_CUTOFFS = (datetime(2022, 1, 1), datetime(2022, 8, 1))


def incremental_merge(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS
) -> DataFrame:
    """Upsert the feed in batches split by arrival time, keeping each employee's row from their last batch.

    ``batch_no`` identifies the batch that each final row came from.
    """
    return _merge_feed(spark, data_dir, cutoffs, newer_by=[])


def incremental_merge_newer_only(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS
) -> DataFrame:
    """Upsert like ``incremental_merge``, but update a row only if the incoming record date is newer."""
    return _merge_feed(spark, data_dir, cutoffs, newer_by=["record_date"])


def _merge_feed(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime],
    newer_by: Sequence[str],
) -> DataFrame:
    feed = read_input(spark, data_dir, "employee_feed").where(
        employees.has_valid_id_and_date()
    )
    table = new_table(spark, "employees_merged")
    for batch_no, (start, end) in enumerate(
        pairwise([None, *sorted(cutoffs), None]), start=1
    ):
        records = (
            feed.where(col("received_at") >= timestamp_literal(start))
            if start
            else feed
        )
        records = (
            records.where(col("received_at") < timestamp_literal(end))
            if end
            else records
        )
        batch = employees.latest(records).select(
            *employees.KEY_COLUMNS,
            *employees.ATTRIBUTE_COLUMNS,
            parse_iso_date("record_date").alias("record_date"),
            employees.TIE_BREAK_COLUMN,
            lit(batch_no).alias("batch_no"),
        )
        merge_into(table, materialize(batch), employees.KEY_COLUMNS, newer_by)
    return table.read()


def incremental_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pay lines by revision using delete+insert, so a restated payslip replaces all its lines."""
    pay_lines = read_input(spark, data_dir, "pay_entries")
    revisions = sorted(
        row[0] for row in pay_lines.select("revision").distinct().collect()
    )
    table = new_table(spark, "pay_lines", by_period("pay_date", "year"))
    for revision in revisions or [0]:
        delete_insert_into(
            table, pay_lines.where(col("revision") == revision), PAYSLIP_KEY
        )
    return table.read()


def incremental_append_skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract to a history table, skipping existing ``(employee_id, record_date)`` keys.

    The last extract is loaded twice to simulate a retry; the second load adds no rows.
    """
    batches = [
        extract for _, extract in get_daily_runs(spark, data_dir, at_least_one=True)
    ]
    table = new_table(spark, "extract_history")
    for batch in [*batches, batches[-1]]:
        append_unseen(table, batch, ["employee_id", "record_date"])
    return table.read()


def truncate_if_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate and reload a table for each extract, reporting row counts before and after each step."""
    table = new_table(spark, "employees_reloaded")
    report = []
    for run, extract in get_daily_runs(spark, data_dir):
        rows_before = table.read().count() if table.exists() else None
        existed = table.truncate_if_exists()
        truncated_shape = (
            (table.read().count(), len(table.read().columns))
            if existed
            else (None, None)
        )
        table.append(extract.select(*employees.COLUMNS))
        report.append(
            (
                run.execution_date,
                existed,
                rows_before,
                *truncated_shape,
                table.read().count(),
            )
        )
    return inline_rows(
        spark,
        report,
        "extract_date date, existed boolean, rows_before bigint, rows_after_truncate bigint, "
        "columns_after_truncate int, rows_after_load bigint",
    )


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORT_TIME,
    history_days: int = HISTORY_RETENTION_DAYS,
    audit_days: int = AUDIT_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired employee history and audit events, reporting monthly row counts before and after.

    The tables are created in this run, so the data files that held expired rows are also deleted.
    """

    def purge_table(
        table_name: str, df: DataFrame, column: str, period: Period, retention_days: int
    ) -> DataFrame:
        table = new_table(spark, table_name, by_period(column, period))
        table.replace(df)
        month = start_of_month(column).alias("month")
        stats_before = materialize(
            table.read().groupBy(month).agg(count("*").alias("rows_before"))
        )
        purge_expired(table, column, now, retention_days)
        oldest_retained = F.min(column).alias("oldest_kept")
        stats_after = (
            table.read()
            .groupBy(month)
            .agg(count("*").alias("rows_after"), oldest_retained)
        )
        return prepend_literal_columns(
            join_on_keys(stats_before, stats_after, ["month"], "left"),
            table_name=table_name,
        )

    history = read_input(spark, data_dir, "employee_feed").withColumn(
        "dated_at", start_of_day(parse_iso_date("record_date"))
    )
    events = read_input(spark, data_dir, "audit_events")
    purge_reports = run_concurrently(
        spark,
        partial(
            purge_table, "employee_history", history, "dated_at", "year", history_days
        ),
        partial(
            purge_table, "audit_log", events, "event_timestamp", "month", audit_days
        ),
    )
    return union_all(purge_reports).fillna({"rows_after": 0})
