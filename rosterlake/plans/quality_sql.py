"""DuckDB SQL for the expected results of the data quality jobs."""

from rosterlake.plans.audit_sql import LOG_ID
from rosterlake.plans.common_sql import (
    BIRTH_DATE,
    EMPLOYEE_COLUMNS,
    LATEST_EXTRACT_DATE,
    RECORD_DATE,
    freshness_status,
    percentage,
    typed_records,
    union_all,
)
from rosterlake.plans.warehouse_sql import CURRENT_EMPLOYEES, HISTORY_FACT

_ACCEPTED_VALUES = {
    "event_type": "'INIT', 'MODEL_START', 'MODEL_END', 'ERROR'",
    "pay_type": "'OVERTIME', 'SHIFT', 'BONUS', 'ALLOWANCE', 'CORRECTION'",
    "job_level": "1, 2, 3, 4, 5, 6, 7",
    "is_active": "true, false",
    "is_management": "true, false",
}


def _failure_clauses(rule: str, column: str) -> str:
    """Return the SQL clauses that select one row per rule failure."""
    return {
        "not_null": f"WHERE {column} IS NULL",
        "positive_value": f"WHERE {column} <= 0",
        "not_empty_string": f"WHERE replace({column}, ' ', '') = ''",
        "date_in_past": f"WHERE {column} > DATE '2022-09-05'",
        "unique": f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1",
        "accepted_values": f"WHERE {column} NOT IN ({_ACCEPTED_VALUES.get(column)}) GROUP BY {column}",
    }[rule]


def _rule_results_sql(table_name: str, source_sql: str, **columns_by_rule: str) -> str:
    count_queries = [
        f"SELECT '{column}' AS column_name, '{rule}' AS rule_name, count(*) AS failures "
        f"FROM (SELECT 1 FROM checked {_failure_clauses(rule, column)})"
        for rule, columns in columns_by_rule.items()
        for column in columns.split(", ")
    ]
    return f"""
    WITH checked AS ({source_sql})
    SELECT '{table_name}' AS table_name, *, if(failures > 0, 'warn', 'pass') AS status
    FROM ({union_all(*count_queries)})"""


STAGING_RULE_RESULTS = union_all(
    _rule_results_sql(
        "employees_raw",
        f"FROM employee_extracts WHERE extract_date = {LATEST_EXTRACT_DATE}",
        not_null="employee_id, first_name, last_name, record_date",
    ),
    _rule_results_sql(
        "employees_current",
        CURRENT_EMPLOYEES,
        not_null=EMPLOYEE_COLUMNS,
        unique="employee_id",
        positive_value="employee_id",
        not_empty_string="first_name, last_name",
        date_in_past="date_of_birth",
    ),
    _rule_results_sql(
        "employees_snapshot",
        CURRENT_EMPLOYEES,
        not_null="employee_id, first_name, last_name, date_of_birth",
        unique="employee_id",
    ),
)

FACT_RULE_RESULTS = _rule_results_sql(
    "fact_employee_history",
    HISTORY_FACT,
    not_null=f"{EMPLOYEE_COLUMNS}, loaded_at",
    positive_value="employee_id",
    date_in_past="date_of_birth",
)

DIMENSION_RULE_RESULTS = union_all(
    _rule_results_sql(
        "dim_departments",
        "FROM departments",
        not_null="department_id, department_name, department_code, is_active",
        unique="department_id, department_name, department_code",
        accepted_values="is_active",
    ),
    _rule_results_sql(
        "dim_job_titles",
        "FROM job_titles",
        not_null="job_title_id, job_title, job_level, job_family, is_management",
        unique="job_title_id",
        accepted_values="job_level",
    ),
)

AUDIT_LOG_RULE_RESULTS = _rule_results_sql(
    "audit_log",
    f"SELECT *, {LOG_ID} AS log_id, event_timestamp AS created_at FROM audit_events",
    not_null=(
        "log_id, event_type, model_name, schema_name, invocation_id, event_timestamp, status, "
        "created_at"
    ),
    unique="log_id",
    accepted_values="event_type",
)

ALL_RULE_RESULTS = union_all(
    STAGING_RULE_RESULTS,
    FACT_RULE_RESULTS,
    DIMENSION_RULE_RESULTS,
    AUDIT_LOG_RULE_RESULTS,
)


def _failing_feed_rows_sql(
    rule: str, column: str, value_expr: str | None = None
) -> str:
    return f"""
    SELECT '{rule}' AS rule_name, '{column}' AS column_name, source_seq,
           {column}::VARCHAR AS field_value
    FROM employee_feed {_failure_clauses(rule, value_expr or column)}"""


FAILING_FEED_ROWS = union_all(
    _failing_feed_rows_sql("not_null", "employee_id"),
    _failing_feed_rows_sql("not_null", "first_name"),
    _failing_feed_rows_sql("not_null", "last_name"),
    _failing_feed_rows_sql("not_null", "record_date"),
    _failing_feed_rows_sql("positive_value", "employee_id"),
    _failing_feed_rows_sql("not_empty_string", "first_name"),
    _failing_feed_rows_sql("not_empty_string", "last_name"),
    _failing_feed_rows_sql("date_in_past", "date_of_birth", BIRTH_DATE),
)

PLAUSIBILITY_RESULTS = """
WITH counted(rule_name, table_name, severity, failures) AS (
    SELECT 'salary_in_range', 'job_assignments', 'warn', count(*)
    FROM job_assignments WHERE salary < 10000 OR salary > 1000000
    UNION ALL
    SELECT 'ends_after_start', 'job_assignments', 'error', count(*)
    FROM job_assignments WHERE end_date <= start_date
    UNION ALL
    SELECT 'department_active', 'job_assignments', 'warn', count(*)
    FROM job_assignments
    WHERE end_date IS NULL
      AND department_id IN (SELECT department_id FROM departments WHERE NOT is_active)
    UNION ALL
    SELECT 'hours_in_range', 'pay_entries', 'error', count(*)
    FROM pay_entries WHERE hours_worked < 0 OR hours_worked > 744)
SELECT *, if(failures > 0, severity, 'pass') AS status FROM counted
"""


def _failing_values_sql(rule: str, table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS field_value,
           count(*) AS n_records
    FROM {table} {_failure_clauses(rule, column)}"""


def _union_failing_values_sql(rule: str, **columns_by_table: str) -> str:
    return union_all(
        *[
            f"{_failing_values_sql(rule, table, column)} GROUP BY {column}"
            for table, columns in columns_by_table.items()
            for column in columns.split(", ")
        ]
    )


_NULL_VALUES = _union_failing_values_sql(
    "not_null",
    job_assignments="department_id, job_title_id, salary",
    pay_entries="employee_id, department_id, pay_date, pay_type, amount_cents",
)

MISSING_VALUES = f"SELECT * EXCLUDE field_value FROM ({_NULL_VALUES})"

NON_POSITIVE_VALUES = _union_failing_values_sql(
    "positive_value",
    employee_feed="employee_id",
    job_assignments="employee_id, manager_id, salary",
    pay_entries="employee_id",
)

BLANK_VALUES = _union_failing_values_sql(
    "not_empty_string",
    employee_feed="first_name, last_name, source_system",
    employee_extracts="first_name, last_name",
    pay_entries="pay_type",
)

FUTURE_DATES = _union_failing_values_sql(
    "date_in_past", job_assignments="start_date, end_date", pay_entries="pay_date"
)

_TABLE_WIDE_DUPLICATES = union_all(
    _failing_values_sql("unique", "employee_feed", "source_seq"),
    _failing_values_sql("unique", "pay_entries", "entry_id"),
    _failing_values_sql("unique", "departments", "department_name"),
    _failing_values_sql("unique", "departments", "department_code"),
)

DUPLICATE_VALUES = f"""
SELECT 'employee_extracts' AS table_name, 'employee_id' AS column_name, extract_date,
       employee_id::VARCHAR AS field_value, count(*) AS n_records
FROM employee_extracts WHERE employee_id IS NOT NULL
GROUP BY extract_date, employee_id HAVING count(*) > 1
UNION ALL BY NAME ({_TABLE_WIDE_DUPLICATES})
"""

UNACCEPTED_VALUES = union_all(
    _failing_values_sql("accepted_values", "audit_events", "event_type"),
    _failing_values_sql("accepted_values", "pay_entries", "pay_type"),
    _failing_values_sql("accepted_values", "job_titles", "job_level"),
    _failing_values_sql("accepted_values", "job_titles", "is_management"),
)


def _orphan_rows_sql(
    table: str, column: str, parent_table: str, parent_key: str
) -> str:
    return f"""(
    SELECT '{table}' AS table_name, '{column}' AS column_name, c.{column} AS value, c.*
    FROM {table} c ANTI JOIN {parent_table} p ON p.{parent_key} = c.{column} WHERE c.{column} IS NOT NULL)"""


_PAY_ORPHANS = (
    _orphan_rows_sql("pay_entries", "department_id", "departments", "department_id"),
    _orphan_rows_sql("pay_entries", "employee_id", "employee_feed", "employee_id"),
)
_ASSIGNMENT_ORPHANS = (
    _orphan_rows_sql(
        "job_assignments", "department_id", "departments", "department_id"
    ),
    _orphan_rows_sql("job_assignments", "job_title_id", "job_titles", "job_title_id"),
    _orphan_rows_sql("job_assignments", "employee_id", "employee_feed", "employee_id"),
    _orphan_rows_sql("job_assignments", "manager_id", "employee_feed", "employee_id"),
)

ORPHAN_VALUES = union_all(
    *[
        f"SELECT DISTINCT table_name, column_name, value FROM {orphans_sql}"
        for orphans_sql in _ASSIGNMENT_ORPHANS + _PAY_ORPHANS
    ]
)

ORPHAN_PAY_LINES = union_all(
    *[
        f"SELECT column_name, entry_id, value, amount_cents FROM {orphans_sql}"
        for orphans_sql in _PAY_ORPHANS
    ]
)

PAY_WITHOUT_ASSIGNMENT = """
SELECT entry_id, p.employee_id, pay_date, amount_cents, max(end_date) AS covered_until
FROM pay_entries p
LEFT JOIN job_assignments a ON a.employee_id = p.employee_id AND start_date <= pay_date
 AND coalesce(end_date, 'infinity') > start_date
WHERE p.employee_id IS NOT NULL AND pay_date IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(assignment_id) FILTER (coalesce(end_date, 'infinity') > pay_date) = 0
"""

MINIMUM_COUNT_RESULTS = """
WITH days AS (
    SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY))::DATE
           AS load_date
    FROM employee_feed),
counted(table_name, load_date, min_count, cnt) AS (
    SELECT 'employee_feed', load_date, 1::BIGINT, count(received_at)
    FROM days LEFT JOIN employee_feed ON received_at::DATE = load_date GROUP BY load_date
    UNION ALL SELECT 'employee_feed', NULL, 100, count(*) FROM employee_feed
    UNION ALL SELECT 'employee_extracts', NULL, 100, count(*) FROM employee_extracts
    UNION ALL SELECT 'departments', NULL, 100, count(*) FROM departments
    UNION ALL SELECT 'job_titles', NULL, 100, count(*) FROM job_titles)
SELECT *, cnt >= min_count AS passed FROM counted
"""

EXTRACT_FRESHNESS = f"""
SELECT extract_date, extract_date + INTERVAL 6 HOUR AS checked_at,
       max({RECORD_DATE})::TIMESTAMP AS newest_record_at,
       date_diff('hour', newest_record_at, checked_at) AS age_hours,
       {freshness_status("age_hours")} AS status
FROM employee_extracts GROUP BY extract_date
"""

_NON_NULL_COUNTS = ", ".join(
    f"count({name}) AS {name}" for name in EMPLOYEE_COLUMNS.split(", ")
)

NULL_TRENDS = f"""
WITH monthly AS (
    SELECT source_system, month, column_name, row_count, row_count - filled AS null_count,
           {percentage("row_count - filled", "row_count")} AS null_percentage
    FROM (SELECT source_system, date_trunc('month', received_at)::DATE AS month,
                 count(*) AS row_count, {_NON_NULL_COUNTS}
          FROM {typed_records("(SELECT DISTINCT * FROM employee_feed)")} GROUP BY 1, 2)
    UNPIVOT (filled FOR column_name IN ({EMPLOYEE_COLUMNS})))
SELECT m.*, m.null_percentage > 5 AS over_limit,
       (m.null_percentage - p.null_percentage)::DECIMAL(5, 2) AS change_points
FROM monthly m
LEFT JOIN monthly p ON p.source_system IS NOT DISTINCT FROM m.source_system
 AND p.column_name = m.column_name AND p.month + INTERVAL 1 MONTH = m.month
"""

ARRIVAL_CLASSES = f"""
WITH records AS (
    SELECT DISTINCT source_seq, employee_id, record_date, source_system, received_at,
           received_at::DATE - {RECORD_DATE} AS delay
    FROM employee_feed),
classed AS (
    SELECT *, CASE WHEN employee_id IS NULL OR delay IS NULL THEN 'unusable'
                   WHEN delay > 0 THEN 'late' WHEN delay < 0 THEN 'early'
                   WHEN source_seq < max(source_seq) OVER (PARTITION BY employee_id, record_date, delay)
                   THEN 'superseded' ELSE 'on_time' END AS class
    FROM records)
SELECT source_system, date_trunc('month', received_at)::DATE AS month,
       count(*) FILTER (class = 'unusable') AS unusable, count(*) FILTER (class = 'late') AS late,
       count(*) FILTER (class = 'early') AS early, count(*) FILTER (class = 'superseded') AS superseded,
       count(*) FILTER (class = 'on_time') AS on_time,
       (max(delay) FILTER (class = 'late'))::INT AS max_days_late
FROM classed GROUP BY 1, 2
"""
