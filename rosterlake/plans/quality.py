"""Data quality jobs: rule suites, individual checks, freshness and trends."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, count, lag, when

from rosterlake.audit.log import EVENT_TYPES, to_log_rows
from rosterlake.context import Run
from rosterlake.functions.dates import day_of, start_of_month, parse_iso_date
from rosterlake.operators.intervals import find_facts_outside_intervals
from rosterlake.operators.profiling import daily_row_counts, profile_nulls, row_count
from rosterlake.operators.shaping import union_all
from rosterlake.plans.common import (
    REPORT_DATE,
    prepend_literal_columns,
    get_latest_extract,
)
from rosterlake.quality import rules
from rosterlake.quality.freshness import FreshnessThresholds, classify_arrivals
from rosterlake.quality.rules import Rule
from rosterlake.quality.suite import FailureStore, find_failures, run_suite
from rosterlake.session import materialize, new_temp_path
from rosterlake.sources.inputs import read_input
from rosterlake.warehouse import catch_up, employees, models, store
from rosterlake.warehouse.rules import (
    build_feed_rules,
    build_plausibility_rules,
    build_table_rules,
)

PAY_TYPES = ("OVERTIME", "SHIFT", "BONUS", "ALLOWANCE", "CORRECTION")

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("job_assignments", "department_id", "departments", "department_id"),
    ("job_assignments", "job_title_id", "job_titles", "job_title_id"),
    ("job_assignments", "employee_id", "employee_feed", "employee_id"),
    ("job_assignments", "manager_id", "employee_feed", "employee_id"),
    ("pay_entries", "department_id", "departments", "department_id"),
    ("pay_entries", "employee_id", "employee_feed", "employee_id"),
)


def _new_failure_store(spark: SparkSession) -> FailureStore:
    return FailureStore(spark, new_temp_path(spark, "rule_failures"))


def _run_table_rules(
    spark: SparkSession, tables: Mapping[str, DataFrame], today: date
) -> DataFrame:
    return run_suite(tables, build_table_rules(today), _new_failure_store(spark)).drop(
        "severity"
    )


def _staging_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    _, extract = get_latest_extract(spark, data_dir)
    current = materialize(
        catch_up.build_current_table(read_input(spark, data_dir, "employee_extracts"))
    )
    return {
        store.RAW: extract.drop("extract_date"),
        store.CURRENT: current,
        store.SNAPSHOT: current,
    }


def _fact_table(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    extracts = read_input(spark, data_dir, "employee_extracts")
    return {
        store.FACT: catch_up.build_fact_table(
            extracts, catch_up.get_extract_dates(extracts)
        )
    }


def _dimension_tables(
    spark: SparkSession, data_dir: str, today: date
) -> dict[str, DataFrame]:
    run = Run.for_date(today)
    return {
        store.DEPARTMENTS: models.build_department_dimension(
            read_input(spark, data_dir, "departments"), run
        ),
        store.JOB_TITLES: models.build_job_title_dimension(
            read_input(spark, data_dir, "job_titles"), run
        ),
    }


def _audit_table(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {store.AUDIT_LOG: to_log_rows(read_input(spark, data_dir, "audit_events"))}


def quality_suite(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Run all 54 declared rules on the seven checked tables at warning severity and store failures."""
    tables = (
        _staging_tables(spark, data_dir)
        | _fact_table(spark, data_dir)
        | _dimension_tables(spark, data_dir, today)
        | _audit_table(spark, data_dir)
    )
    return _run_table_rules(spark, tables, today)


def quality_suite_staging(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Run the declared rules on the raw, current and snapshot tables after loading all extracts."""
    return _run_table_rules(spark, _staging_tables(spark, data_dir), today)


def quality_suite_fact(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Run the declared rules on the history fact table after loading all extracts."""
    return _run_table_rules(spark, _fact_table(spark, data_dir), today)


def quality_suite_dimensions(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Run the declared rules on the department and job title dimensions."""
    return _run_table_rules(spark, _dimension_tables(spark, data_dir, today), today)


def quality_suite_audit_log(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Run the declared rules on the audit log, including duplicate events."""
    return _run_table_rules(spark, _audit_table(spark, data_dir), today)


def store_test_failures(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the feed's stored row-level rule failures after today's run overwrites yesterday's."""
    feed = read_input(spark, data_dir, "employee_feed")
    failure_table = _new_failure_store(spark).table("employee_feed")
    for run_date in (today - timedelta(days=1), today):
        failure_table.replace(find_failures(feed, build_feed_rules(run_date)))
    return failure_table.read().select(
        "rule_name", "column_name", "record.source_seq", "field_value"
    )


def custom_rule(
    spark: SparkSession,
    data_dir: str,
    rules_by_table: Mapping[str, Sequence[Rule]] | None = None,
) -> DataFrame:
    """Run custom rules on the input tables, storing and reporting failures as for declared rules.

    Defaults to the plausibility rules for assignments and pay entries.
    """
    rules_by_table = rules_by_table or build_plausibility_rules(
        read_input(spark, data_dir, "departments")
    )
    tables = {name: read_input(spark, data_dir, name) for name in rules_by_table}
    report = run_suite(tables, rules_by_table, _new_failure_store(spark))
    return report.select("rule_name", "table_name", "severity", "failures", "status")


def _find_rule_failures(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[tuple[str, Rule]],
    value_column: str,
    value_type: str,
) -> DataFrame:
    """Return rule failures for the input tables, with each failing value in ``value_column``."""

    def run_check(table: str, rule: Rule) -> DataFrame:
        failures = rule.failures(read_input(spark, data_dir, table))
        normalized = failures.withColumn(
            value_column, col(rule.column).cast(value_type)
        ).drop(rule.column)
        return prepend_literal_columns(
            normalized, table_name=table, column_name=rule.column
        )

    return union_all(run_check(table, rule) for table, rule in checks)


def _count_failing_values(
    spark: SparkSession,
    data_dir: str,
    rule_factory: Callable[[str], Rule],
    **columns_by_table: Sequence[str],
) -> DataFrame:
    """Count each value that fails a row-level rule in the given input columns, as ``n_records``."""
    failures = union_all(
        prepend_literal_columns(
            find_failures(
                read_input(spark, data_dir, table), list(map(rule_factory, columns))
            ),
            table_name=table,
        )
        for table, columns in columns_by_table.items()
    )
    return failures.groupBy("table_name", "column_name", "field_value").agg(
        count("*").alias("n_records")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the required assignment and pay entry columns that contain nulls."""
    return _count_failing_values(
        spark,
        data_dir,
        rules.not_null,
        job_assignments=["department_id", "job_title_id", "salary"],
        pay_entries=[
            "employee_id",
            "department_id",
            "pay_date",
            "pay_type",
            "amount_cents",
        ],
    ).drop("field_value")


def check_positive_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero or negative IDs and salaries, with a row count for each value."""
    return _count_failing_values(
        spark,
        data_dir,
        rules.positive_value,
        employee_feed=["employee_id"],
        job_assignments=["employee_id", "manager_id", "salary"],
        pay_entries=["employee_id"],
    )


def check_not_empty_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names and codes that are empty or only spaces, with a row count for each value."""
    return _count_failing_values(
        spark,
        data_dir,
        rules.not_empty_string,
        employee_feed=[*employees.NAME_COLUMNS, "source_system"],
        employee_extracts=employees.NAME_COLUMNS,
        pay_entries=["pay_type"],
    )


def check_date_in_past(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return assignment and pay dates after ``today``, with a row count for each value."""
    return _count_failing_values(
        spark,
        data_dir,
        partial(rules.date_in_past, today=today),
        job_assignments=["start_date", "end_date"],
        pay_entries=["pay_date"],
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicates in columns that should be unique, with a row count for each value."""
    checks = [
        ("employee_feed", rules.unique("source_seq")),
        ("pay_entries", rules.unique("entry_id")),
        ("employee_extracts", rules.unique("employee_id", within=["extract_date"])),
        ("departments", rules.unique("department_name")),
        ("departments", rules.unique("department_code")),
    ]
    return _find_rule_failures(spark, data_dir, checks, "field_value", "string").select(
        "table_name", "column_name", "extract_date", "field_value", "n_records"
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values outside their column's accepted list, with a row count for each value."""
    checks = [
        ("audit_events", rules.accepted_values("event_type", EVENT_TYPES)),
        ("pay_entries", rules.accepted_values("pay_type", PAY_TYPES)),
        (
            "job_titles",
            rules.accepted_values("job_level", list(models.LEVEL_DESCRIPTIONS)),
        ),
        ("job_titles", rules.accepted_values("is_management", [True, False])),
    ]
    return _find_rule_failures(spark, data_dir, checks, "field_value", "string").select(
        "table_name", "column_name", "field_value", "n_records"
    )


def check_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct orphaned foreign key values in assignments and pay entries."""
    checks = [
        (
            table,
            rules.referential_integrity(
                column, read_input(spark, data_dir, parent_table), parent_key
            ),
        )
        for table, column, parent_table, parent_key in FOREIGN_KEYS
    ]
    return _find_rule_failures(spark, data_dir, checks, "value", "bigint")


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pay entry that references an unknown employee or department, with its amount."""
    pay_entries = read_input(spark, data_dir, "pay_entries")

    def find_orphans(column: str, parent_table: str, parent_key: str) -> DataFrame:
        rule = rules.relationships(
            "value", read_input(spark, data_dir, parent_table), parent_key
        )
        references = pay_entries.select(
            "entry_id", col(column).alias("value"), "amount_cents"
        )
        return prepend_literal_columns(rule.failures(references), column_name=column)

    return union_all(
        find_orphans(*foreign_key)
        for table, *foreign_key in FOREIGN_KEYS
        if table == "pay_entries"
    )


def check_pay_within_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pay entries whose employee had no active assignment on the pay date.

    This catches payments to former employees, which would pass a plain foreign key check.
    """
    pay_entries = read_input(spark, data_dir, "pay_entries").select(
        "entry_id", "employee_id", "pay_date", "amount_cents"
    )
    assignments = read_input(spark, data_dir, "job_assignments")
    return find_facts_outside_intervals(
        materialize(pay_entries.distinct()),
        assignments,
        employees.KEY_COLUMNS,
        "pay_date",
    )


def check_row_count_minimum(
    spark: SparkSession,
    data_dir: str,
    min_table_rows: int = 100,
    min_daily_rows: int = 1,
    abort: bool = False,
) -> DataFrame:
    """Check minimum row counts for the source tables and for each day of the feed.

    With ``abort``, a count below the minimum raises an error instead of being reported.
    """
    tables = ("employee_feed", "employee_extracts", "departments", "job_titles")
    counts = [
        prepend_literal_columns(
            row_count(read_input(spark, data_dir, t)),
            table_name=t,
            min_count=min_table_rows,
        )
        for t in tables
    ]
    daily_counts = daily_row_counts(
        read_input(spark, data_dir, "employee_feed"), "received_at"
    )
    counts.append(
        prepend_literal_columns(
            daily_counts, table_name="employee_feed", min_count=min_daily_rows
        )
    )
    all_counts = union_all(counts).select(
        "table_name", "load_date", col("min_count").cast("bigint"), "cnt"
    )
    return rules.check_minimum_counts(all_counts, abort=abort)


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    column: str = "record_date",
    thresholds: FreshnessThresholds = FreshnessThresholds(),
) -> DataFrame:
    """Report the age of each extract's latest record at run start. Stale data does not fail the job."""
    extracts = read_input(spark, data_dir, "employee_extracts")
    run_start = catch_up.scheduled_start_column("extract_date")
    return thresholds.check(
        extracts, parse_iso_date(column), run_start, ["extract_date"]
    )


def quality_trend_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null or unparseable values by source system, month and column.

    Includes the month-over-month change. Redelivered records are deduplicated before counting.
    """
    feed = employees.parse_date_columns(read_input(spark, data_dir, "employee_feed"))
    non_null_flags = [
        when(col(name).isNotNull(), True).alias(name) for name in employees.COLUMNS
    ]
    month = start_of_month("received_at").alias("month")
    records = feed.select(
        employees.TIE_BREAK_COLUMN, "source_system", month, *non_null_flags
    )
    monthly_profile = profile_nulls(
        records.distinct(), employees.COLUMNS, ["source_system", "month"]
    )
    window = Window.partitionBy("source_system", "column_name").orderBy("month")
    is_consecutive_month = lag("month").over(window) == add_months("month", -1)
    change = col("null_percentage") - lag("null_percentage").over(window)
    return monthly_profile.withColumn(
        "change_points", when(is_consecutive_month, change).cast("decimal(5,2)")
    )


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records missed by daily loads per source system and month, to show where to backfill."""
    records = read_input(spark, data_dir, "employee_feed").select(
        employees.TIE_BREAK_COLUMN,
        *employees.KEY_COLUMNS,
        "source_system",
        parse_iso_date("record_date").alias("dated"),
        day_of("received_at").alias("received"),
    )
    records_with_month = records.withColumn("month", start_of_month("received"))
    return classify_arrivals(
        records_with_month,
        employees.KEY_COLUMNS,
        employees.TIE_BREAK_COLUMN,
        "dated",
        "received",
        ["source_system", "month"],
    )
