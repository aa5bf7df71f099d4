"""Exact and approximate data profiling jobs for the input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag

from rosterlake.functions.dates import start_of_day, parse_iso_date, seconds_between
from rosterlake.operators import profiling, quantiles, sketches
from rosterlake.operators.shaping import union_all
from rosterlake.plans.common import prepend_literal_columns
from rosterlake.session import run_concurrently
from rosterlake.sources.inputs import read_input
from rosterlake.warehouse import employees

LARGE_TABLES = ("employee_feed", "job_assignments", "pay_entries")

CANDIDATE_KEYS = (
    ("employee_feed", ("source_seq",)),
    ("employee_feed", ("employee_id",)),
    ("employee_feed", ("employee_id", "record_date")),
    ("employee_feed", ("first_name", "last_name", "date_of_birth")),
    ("employee_extracts", ("extract_date", "employee_id")),
    ("pay_entries", ("entry_id",)),
)

NUMERIC_COLUMNS = {
    "job_assignments": ("salary",),
    "pay_entries": ("amount_cents", "hours_worked"),
    "audit_events": ("row_count", "execution_time_ms"),
}

JOIN_KEYS = (
    ("employee_feed", "employee_id"),
    ("pay_entries", "employee_id"),
    ("pay_entries", "department_id"),
    ("job_assignments", "manager_id"),
)


def null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null percentage of every column in the large tables against the 5% threshold."""
    return union_all(
        prepend_literal_columns(
            profiling.profile_nulls(read_input(spark, data_dir, table)),
            table_name=table,
        )
        for table in LARGE_TABLES
    )


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows for each candidate key."""
    return union_all(
        prepend_literal_columns(
            profiling.profile_duplicates(read_input(spark, data_dir, table), key),
            table_name=table,
            key_columns=",".join(key),
        )
        for table, key in CANDIDATE_KEYS
    )


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean and counts of the numeric measures."""
    return union_all(
        prepend_literal_columns(
            profiling.column_stats(read_input(spark, data_dir, table), columns),
            table_name=table,
        )
        for table, columns in NUMERIC_COLUMNS.items()
    )


def compare_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each extract's raw row count with its staged row count and with the previous extract."""
    extracts = read_input(spark, data_dir, "employee_extracts")
    daily_counts = (
        extracts.groupBy("extract_date", "employee_id")
        .count()
        .groupBy("extract_date")
        .agg(F.sum("count").alias("raw_rows"), count("*").alias("staged_rows"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    previous_count = lag("raw_rows").over(Window.orderBy("extract_date"))
    return daily_counts.withColumns(
        {
            "row_diff": col("raw_rows") - col("staged_rows"),
            "previous_diff": col("raw_rows") - previous_count,
        }
    )


def flag_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag assignments whose salary is outside the exact IQR outlier bounds of all salaries."""
    salaries = read_input(spark, data_dir, "job_assignments").select(
        "assignment_id", "salary"
    )
    return quantiles.flag_outliers(salaries, "salary")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct and duplicate counts for every feed column in a single scan."""
    return sketches.profile_cardinality(read_input(spark, data_dir, "employee_feed"))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles per pay type and return exact counts outside the IQR outlier bounds."""
    pay_lines = read_input(spark, data_dir, "pay_entries")
    quartiles = quantiles.approx_quantiles(
        pay_lines, "amount_cents", quantiles.QUARTILES, ["pay_type"]
    )
    return quantiles.count_outliers(pay_lines, "amount_cents", quartiles, ["pay_type"])


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find hot join keys, such as placeholder ids, that account for at least ``share`` of a table's rows."""

    def find_hot_keys(table: str, column: str) -> DataFrame:
        frequent_values = sketches.find_frequent_values(
            read_input(spark, data_dir, table), column, share
        )
        return prepend_literal_columns(
            frequent_values, table_name=table, column_name=column
        )

    hot_keys = union_all(
        run_concurrently(spark, *[partial(find_hot_keys, *key) for key in JOIN_KEYS])
    )
    return hot_keys.withColumnsRenamed({"value": "key_value", "rows": "approx_rows"})


def approx_employees_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct counts of employees in the feed."""
    records = employees.dated(read_input(spark, data_dir, "employee_feed"))
    return sketches.estimate_distinct_by_month(
        records, "employee_id", "valid_from"
    ).toDF(
        "month",
        "records",
        "employees_month",
        "employees_12_months",
        "employees_to_date",
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag per source system, to help set freshness thresholds and plan backfills."""
    lag_seconds = seconds_between(
        start_of_day(parse_iso_date("record_date")), "received_at"
    )
    percentiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    return (
        read_input(spark, data_dir, "employee_feed")
        .select("source_system", lag_seconds.alias("lag"))
        .groupBy("source_system")
        .agg(
            count("lag").alias("n"),
            *[
                count_if(col("lag") > hours * 3600).alias(f"over_{hours}h")
                for hours in (24, 48)
            ],
            *quantiles.sketched_quantiles("lag", percentiles),
        )
        .where("n > 0")
    )
