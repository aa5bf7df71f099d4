"""Row-level jobs: type casting, deduplication, unions, audit columns and value conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake.audit.stamps import with_audit_columns
from rosterlake.context import DEFAULT_EXECUTION_DATE
from rosterlake.functions import keys, numbers
from rosterlake.functions.columns import is_true
from rosterlake.operators import shaping
from rosterlake.operators.skew import join_on_keys
from rosterlake.plans.common import get_daily_runs, prepend_literal_columns, new_table
from rosterlake.session import run_concurrently
from rosterlake.sources.inputs import read_input
from rosterlake.sources.literals import inline_rows
from rosterlake.warehouse import employees, store

# Unknown dimension member for facts that have no matching employee.
UNKNOWN_EMPLOYEE = (0, "Unknown", "Unknown", DEFAULT_EXECUTION_DATE.isoformat())


def typed_projection_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the feed's dates and return both accepted rows and quarantined rows with ``bad_columns``.

    Accepted rows are stored typed; quarantined rows are stored as raw text so they can be corrected.
    With ``strict``, any unparseable date fails the job instead.
    """
    feed = read_input(spark, data_dir, "employee_feed").select(
        employees.TIE_BREAK_COLUMN,
        *employees.COLUMNS,
        shaping.unparseable_columns(employees.DATE_PARSERS).alias("bad_columns"),
    )
    is_valid = col("bad_columns").isNull()
    valid_rows = employees.parse_date_columns(
        feed if strict else feed.where(is_valid), strict=strict
    ).drop("bad_columns")
    accepted_table = new_table(spark, "accepted")
    quarantine_table = new_table(spark, "quarantine")
    run_concurrently(
        spark,
        lambda: accepted_table.replace(valid_rows),
        lambda: quarantine_table.replace(feed.where(~is_valid)),
    )
    all_rows = shaping.union_all(
        [accepted_table.read(), employees.parse_date_columns(quarantine_table.read())]
    )
    return all_rows.withColumn("accepted", is_valid)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feed row for each employee, unchanged."""
    return employees.latest(read_input(spark, data_dir, "employee_feed"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw feed, the extracts and the unknown employee, tagging each row with its ``origin``."""
    unknown_employee = inline_rows(
        spark,
        [UNKNOWN_EMPLOYEE],
        "employee_id bigint, first_name string, last_name string, record_date string",
    )
    return shaping.union_all(
        [
            prepend_literal_columns(
                read_input(spark, data_dir, "employee_feed"), origin="feed"
            ),
            prepend_literal_columns(
                read_input(spark, data_dir, "employee_extracts"), origin="extract"
            ),
            prepend_literal_columns(unknown_employee, origin="literal"),
        ]
    )


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add audit columns identifying the load run and target table to every extract row."""
    audit_metadata = shaping.union_all(
        with_audit_columns(
            inline_rows(spark, [(run.execution_date,)], "extract_date date"),
            run,
            store.RAW,
        )
        for run, _ in get_daily_runs(spark, data_dir, at_least_one=True)
    )
    return join_on_keys(
        read_input(spark, data_dir, "employee_extracts"),
        audit_metadata,
        ["extract_date"],
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's surrogate key and an attribute hash for change detection."""
    return read_input(spark, data_dir, "employee_feed").select(
        employees.TIE_BREAK_COLUMN,
        keys.surrogate_key("employee_id", "record_date").alias("employee_key"),
        keys.surrogate_key(*employees.ATTRIBUTE_COLUMNS).alias("attribute_key"),
    )


def cents_to_dollars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pay entry's amount in dollars: exact, and rounded to one and zero decimal places."""
    scale_by_column = {"amount_dollars": 2, "dollars_one_place": 1, "dollars_whole": 0}
    return read_input(spark, data_dir, "pay_entries").select(
        "entry_id",
        "amount_cents",
        *[
            numbers.cents_to_dollars("amount_cents", scale).alias(name)
            for name, scale in scale_by_column.items()
        ],
    )


def safe_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cents per hour for each distinct pay entry, defaulting to 0 if hours are null or zero."""
    pay_entries = read_input(spark, data_dir, "pay_entries")
    return pay_entries.select(
        "entry_id",
        numbers.safe_divide("amount_cents", "hours_worked").alias("cents_per_hour"),
        (~is_true(col("hours_worked") != 0)).alias("used_default"),
    ).distinct()
