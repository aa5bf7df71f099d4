"""Data quality rules for the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterlake.audit.log import EVENT_TYPES
from rosterlake.quality.rules import (
    ERROR,
    Rule,
    accepted_values,
    date_in_past,
    in_range,
    not_empty_string,
    not_null,
    positive_value,
    unique,
)
from rosterlake.warehouse import store
from rosterlake.warehouse.employees import DATE_PARSERS
from rosterlake.warehouse.models import LEVEL_DESCRIPTIONS


def _build_column_rules(**columns: list[Callable[[str], Rule]]) -> list[Rule]:
    return [
        factory(column)
        for column, factories in columns.items()
        for factory in factories
    ]


def _accepted_values_rule(*values: object) -> Callable[[str], Rule]:
    return partial(accepted_values, values=values)


def build_table_rules(today: date) -> dict[str, list[Rule]]:
    """Return the 54 rules for the seven validated tables. All have warning severity."""
    not_in_future = partial(date_in_past, today=today)
    return {
        store.RAW: _build_column_rules(
            employee_id=[not_null],
            first_name=[not_null],
            last_name=[not_null],
            record_date=[not_null],
        ),
        store.CURRENT: _build_column_rules(
            employee_id=[not_null, unique, positive_value],
            first_name=[not_null, not_empty_string],
            last_name=[not_null, not_empty_string],
            date_of_birth=[not_null, not_in_future],
            hire_date=[not_null],
            record_date=[not_null],
        ),
        store.SNAPSHOT: _build_column_rules(
            employee_id=[not_null, unique],
            first_name=[not_null],
            last_name=[not_null],
            date_of_birth=[not_null],
        ),
        store.FACT: _build_column_rules(
            employee_id=[not_null, positive_value],
            first_name=[not_null],
            last_name=[not_null],
            date_of_birth=[not_null, not_in_future],
            hire_date=[not_null],
            record_date=[not_null],
            loaded_at=[not_null],
        ),
        store.DEPARTMENTS: _build_column_rules(
            department_id=[not_null, unique],
            department_name=[not_null, unique],
            department_code=[not_null, unique],
            is_active=[not_null, _accepted_values_rule(True, False)],
        ),
        store.JOB_TITLES: _build_column_rules(
            job_title_id=[not_null, unique],
            job_title=[not_null],
            job_level=[not_null, _accepted_values_rule(*LEVEL_DESCRIPTIONS)],
            job_family=[not_null],
            is_management=[not_null],
        ),
        store.AUDIT_LOG: _build_column_rules(
            log_id=[not_null, unique],
            event_type=[not_null, _accepted_values_rule(*EVENT_TYPES)],
            model_name=[not_null],
            schema_name=[not_null],
            invocation_id=[not_null],
            event_timestamp=[not_null],
            status=[not_null],
            created_at=[not_null],
        ),
    }


def build_feed_rules(today: date) -> list[Rule]:
    """Return the row-level rules for raw records. Unparseable dates do not fail any of them."""
    not_in_future = partial(
        date_in_past, today=today, read=DATE_PARSERS["date_of_birth"]
    )
    return _build_column_rules(
        employee_id=[not_null, positive_value],
        first_name=[not_null, not_empty_string],
        last_name=[not_null, not_empty_string],
        date_of_birth=[not_in_future],
        record_date=[not_null],
    )


def ends_after_start(end_column: str, start_column: str) -> Rule:
    """Return an error-level rule that flags rows ending on or before their start."""
    return Rule(
        "ends_after_start", end_column, col(end_column) <= col(start_column), ERROR
    )


def department_active(departments: DataFrame) -> Rule:
    """Return a warning-level rule that flags open assignments in inactive departments."""
    inactive_ids = departments.where(~col("is_active")).select("department_id")

    def find_violations(assignments: DataFrame) -> DataFrame:
        return assignments.where(col("end_date").isNull()).join(
            inactive_ids, "department_id", "semi"
        )

    return Rule("department_active", "department_id", find_violations)


def build_plausibility_rules(departments: DataFrame) -> dict[str, list[Rule]]:
    """Return the HR business rules for assignments and pay lines. A month has at most 744 hours."""
    return {
        "job_assignments": [
            in_range("salary", 10_000, 1_000_000, "salary_in_range"),
            ends_after_start("end_date", "start_date"),
            department_active(departments),
        ],
        "pay_entries": [in_range("hours_worked", 0, 744, "hours_in_range", ERROR)],
    }
