"""Schemas and a reader for the warehouse's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EMPLOYEE_FIELDS = (
    "employee_id bigint, first_name string, last_name string, "
    "date_of_birth string, hire_date string, record_date string"
)

SCHEMAS = {
    "employee_feed": (
        f"source_seq bigint, {EMPLOYEE_FIELDS}, source_system string, received_at timestamp_ntz"
    ),
    "employee_extracts": f"source_seq bigint, extract_date date, {EMPLOYEE_FIELDS}",
    "departments": (
        "department_id bigint, department_name string, department_code string, "
        "cost_center string, is_active boolean"
    ),
    "job_titles": (
        "job_title_id bigint, job_title string, job_level int, job_family string, "
        "is_management boolean"
    ),
    "reference_files": "file_id bigint, schema_name string, list_name string, csv_text string",
    "job_assignments": (
        "assignment_id bigint, employee_id bigint, department_id bigint, job_title_id bigint, "
        "manager_id bigint, salary bigint, start_date date, end_date date"
    ),
    "pay_entries": (
        "entry_id bigint, employee_id bigint, department_id bigint, pay_date date, revision int, "
        "pay_type string, amount_cents bigint, hours_worked decimal(6,2), memo string, "
        "posted_at timestamp_ntz"
    ),
    "audit_events": (
        "invocation_id string, event_type string, model_name string, schema_name string, "
        "event_timestamp timestamp_ntz, status string, row_count bigint, "
        "execution_time_ms bigint, run_started_at timestamp_ntz"
    ),
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
