"""Maintenance jobs outside the daily load: backfills, retention and seed file uploads."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from rosterlake.functions.dates import timestamp_literal
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.incremental import (
    append_unseen,
    apply_batch,
    purge_expired,
    overwrite_date_range,
)
from rosterlake.operators.skew import salted_join
from rosterlake.session import materialize, run_concurrently
from rosterlake.sources.list_files import parse_files, rejection_reason
from rosterlake.sources.tables import PersistentTable
from rosterlake.warehouse import employees
from rosterlake.warehouse.seeds import SEED_COLUMNS
from rosterlake.warehouse.store import AUDIT_LOG, FACT, Warehouse

# Retention periods: seven years for employee history and one quarter for the audit log.
HISTORY_RETENTION_DAYS = 2555
AUDIT_RETENTION_DAYS = 90

REJECTED_LIST_FILES = "rejected_list_files"


def fact_rows(feed: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return one fact row per employee and record date, including late-arriving records."""
    daily_df = latest_per_key(
        feed.where(employees.has_valid_id_and_date()),
        [*employees.KEY_COLUMNS, "record_date"],
        [employees.TIE_BREAK_COLUMN],
    )
    loaded_at_col = timestamp_literal(loaded_at).alias("loaded_at")
    return employees.parse_date_columns(daily_df).select(
        *employees.COLUMNS, loaded_at_col
    )


def backfill(
    fact: PersistentTable,
    feed: DataFrame,
    start_date: date,
    end_date: date,
    now: datetime,
) -> None:
    """Reload record dates ``start_date`` through ``end_date`` from the feed in a single job.

    Other dates are unaffected. An interrupted backfill leaves the table unchanged and is safe to retry.
    """
    # Valid ISO dates sort lexicographically, and a string filter is pushed down to the file scan.
    in_range = col("record_date").between(start_date.isoformat(), end_date.isoformat())
    overwrite_date_range(
        fact, fact_rows(feed.where(in_range), now), "record_date", start_date, end_date
    )


def enforce_retention(
    warehouse: Warehouse,
    now: datetime,
    history_days: int = HISTORY_RETENTION_DAYS,
    audit_days: int = AUDIT_RETENTION_DAYS,
) -> None:
    """Purge expired rows from the fact table and the audit log."""
    policies = {
        FACT: ("record_date", history_days),
        AUDIT_LOG: ("event_timestamp", audit_days),
    }
    for table_name, (column, retention_days) in policies.items():
        table = warehouse.table(table_name)
        if table.exists():
            purge_expired(table, column, now, retention_days)


def load_seed_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Overwrite each schema's seed lists with the latest valid uploads in ``files``.

    Writes to the ``departments`` and ``job_titles`` tables. A malformed file is quarantined in full
    with its rejection reason and leaves the existing list in place. Files for other lists are
    ignored. Across calls, the last write wins.
    """
    list_name = col("list_name")
    reason = coalesce(
        *[
            when(list_name == name, rejection_reason(cols))
            for name, cols in SEED_COLUMNS.items()
        ]
    )
    validated_df = materialize(
        files.where(list_name.isin(*SEED_COLUMNS)).withColumn("reason", reason)
    )

    def load_seed_table(name: str) -> None:
        accepted_df = validated_df.where((list_name == name) & col("reason").isNull())
        latest_df = latest_per_key(accepted_df, ["schema_name"], ["file_id"])
        parsed_df = parse_files(
            latest_df, SEED_COLUMNS[name], ["schema_name", "list_name", "file_id"]
        )
        # Take the schemas to overwrite from the files, not the rows: a file with no rows clears its list.
        schemas_df = accepted_df.select("schema_name").distinct()

        def overwrite_schema_rows(
            existing_df: DataFrame, batch_df: DataFrame
        ) -> DataFrame:
            return salted_join(
                existing_df, schemas_df, ["schema_name"], "left_anti"
            ).unionByName(batch_df)

        apply_batch(warehouse.table(name), parsed_df, overwrite_schema_rows)

    rejected_df = validated_df.where(col("reason").isNotNull())
    run_concurrently(
        warehouse.spark,
        partial(
            append_unseen,
            warehouse.table(REJECTED_LIST_FILES),
            rejected_df,
            ["file_id"],
        ),
        *[partial(load_seed_table, name) for name in SEED_COLUMNS],
    )
