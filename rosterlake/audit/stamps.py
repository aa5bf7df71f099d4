"""Lineage columns that identify which run loaded each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rosterlake.context import Run


def with_load_metadata(df: DataFrame, run: Run) -> DataFrame:
    """Add ``loaded_at`` and ``invocation_id``."""
    return df.withColumns(
        {"loaded_at": run.clock, "invocation_id": lit(run.invocation_id)}
    )


def with_audit_columns(df: DataFrame, run: Run, table_name: str) -> DataFrame:
    """Add audit columns for the load time, invocation id, target schema and table, and run start time."""
    return df.withColumns(
        {
            "_loaded_at": run.clock,
            "_invocation_id": lit(run.invocation_id),
            "_target_schema": lit(run.schema_name),
            "_target_table": lit(table_name),
            "_run_started_at": run.clock,
        }
    )
