"""Backfill tables in a single job, matching the result of sequential daily loads with no quality gate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, array_compact, col, explode, lead, lit, when

from rosterlake.context import SCHEDULED_HOUR
from rosterlake.functions.columns import ColumnOrName
from rosterlake.functions.dates import start_of_day, parse_iso_date
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.warehouse import employees


def get_extract_dates(extracts: DataFrame) -> list[date]:
    """Return the distinct extract dates in ascending order."""
    return sorted(
        row[0] for row in extracts.select("extract_date").distinct().collect()
    )


def scheduled_start_column(execution_date: ColumnOrName) -> Column:
    """Return the scheduled start timestamp for an execution date."""
    return start_of_day(execution_date) + lit(timedelta(hours=SCHEDULED_HOUR))


def _with_merge_key(extracts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the extract date to the merge key for null IDs, since they never match an existing row."""
    null_id_date = when(col("employee_id").isNull(), col("extract_date"))
    return extracts.withColumn("_anonymous_on", null_id_date), [
        *employees.KEY_COLUMNS,
        "_anonymous_on",
    ]


def build_current_table(extracts: DataFrame) -> DataFrame:
    """Build the current table from all extracts. The snapshot table has the same contents."""
    keyed_extracts, keys = _with_merge_key(extracts)
    order_by = [
        "extract_date",
        parse_iso_date("record_date"),
        employees.TIE_BREAK_COLUMN,
    ]
    return employees.parse_date_columns(
        latest_per_key(keyed_extracts, keys, order_by)
    ).select(*employees.COLUMNS)


def build_fact_table(extracts: DataFrame, execution_dates: Sequence[date]) -> DataFrame:
    """Build the fact table from the extracts for ``execution_dates``.

    The first run loads its entire batch. Later runs load rows whose record date equals the execution
    date and that are current on that date, i.e. already extracted and not yet superseded.
    """
    batches, keys = _with_merge_key(
        employees.parse_date_columns(employees.latest(extracts, ["extract_date"]))
    )
    extract_date = col("extract_date")
    record_date = col("record_date")
    superseded_on = lead(extract_date).over(
        Window.partitionBy(*keys).orderBy(extract_date)
    )
    is_current = (extract_date <= record_date) & (
        superseded_on.isNull() | (record_date < superseded_on)
    )
    load_dates = array(
        when(extract_date.isin(list(execution_dates[:1])), extract_date),
        when(record_date.isin(list(execution_dates[1:])) & is_current, record_date),
    )
    return (
        batches.withColumn("_copied_on", array_compact(load_dates))
        .select(*employees.COLUMNS, explode("_copied_on").alias("loaded_at"))
        .withColumn("loaded_at", scheduled_start_column("loaded_at"))
    )
