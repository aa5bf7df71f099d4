"""Shared job helpers: the reporting time, daily extract runs and table locations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlake.context import Run, scheduled_start
from rosterlake.session import new_temp_path
from rosterlake.sources.inputs import read_input
from rosterlake.sources.tables import Partitioning, PersistentTable
from rosterlake.warehouse.catch_up import get_extract_dates
from rosterlake.warehouse.store import Warehouse

REPORT_DATE = date(2022, 9, 5)
REPORT_TIME = scheduled_start(REPORT_DATE)


def new_table(
    spark: SparkSession, name: str, partition_by: Partitioning | None = None
) -> PersistentTable:
    """Return a handle to a new, unwritten table in the shared temporary directory."""
    return PersistentTable(spark, new_temp_path(spark, name), partition_by)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse in the shared temporary directory."""
    return Warehouse(spark, new_temp_path(spark, "warehouse"))


def get_daily_runs(
    spark: SparkSession, data_dir: str, *, at_least_one: bool = False
) -> list[tuple[Run, DataFrame]]:
    """Return a ``(run, extract)`` pair for each extract date, oldest first.

    With ``at_least_one``, empty input yields one empty run so that empty tables are still created.
    """
    extracts = read_input(spark, data_dir, "employee_extracts")
    runs = [Run.for_date(extract_date) for extract_date in get_extract_dates(extracts)]
    if at_least_one and not runs:
        runs = [Run.for_date()]
    return [
        (run, extracts.where(col("extract_date") == run.execution_date)) for run in runs
    ]


def get_latest_extract(spark: SparkSession, data_dir: str) -> tuple[Run, DataFrame]:
    """Return the ``(run, extract)`` pair for the latest extract date."""
    return get_daily_runs(spark, data_dir, at_least_one=True)[-1]


def prepend_literal_columns(df: DataFrame, **literals: object) -> DataFrame:
    """Prepend a literal column to ``df`` for each keyword argument."""
    return df.select(*[lit(value).alias(name) for name, value in literals.items()], "*")
