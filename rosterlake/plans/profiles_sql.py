"""DuckDB SQL for the expected results of the exact profiling jobs."""

from rosterlake.plans.common_sql import percentage, union_all


def _null_profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, total AS row_count, total - filled AS null_count,
           {percentage("total - filled", "total")} AS null_percentage,
           coalesce(null_percentage > 5, false) AS over_limit
    FROM (UNPIVOT (SELECT count(*) AS total, count(COLUMNS(*)) FROM {table})
          ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled)"""


NULL_PROFILE = union_all(
    _null_profile_sql("employee_feed"),
    _null_profile_sql("job_assignments"),
    _null_profile_sql("pay_entries"),
)


def _duplicate_profile_sql(table: str, key_columns: str) -> str:
    keys_not_null = " AND ".join(
        f"{name} IS NOT NULL" for name in key_columns.split(",")
    )
    return f"""
    SELECT '{table}' AS table_name, '{key_columns}' AS key_columns, count(*) AS row_count,
           count(DISTINCT row({key_columns})) FILTER ({keys_not_null}) AS distinct_keys,
           row_count - distinct_keys AS duplicate_count,
           row_count - count(DISTINCT row({key_columns})) AS duplicates_nulls_as_values
    FROM {table}"""


DUPLICATE_PROFILE = union_all(
    _duplicate_profile_sql("employee_feed", "source_seq"),
    _duplicate_profile_sql("employee_feed", "employee_id"),
    _duplicate_profile_sql("employee_feed", "employee_id,record_date"),
    _duplicate_profile_sql("employee_feed", "first_name,last_name,date_of_birth"),
    _duplicate_profile_sql("employee_extracts", "extract_date,employee_id"),
    _duplicate_profile_sql("pay_entries", "entry_id"),
)


def _column_stats_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, min({column})::DOUBLE AS min_value,
           max({column})::DOUBLE AS max_value, avg({column}) AS avg_value, count(*) AS total_count,
           count({column}) AS non_null_count
    FROM {table}"""


NUMERIC_STATS = union_all(
    _column_stats_sql("job_assignments", "salary"),
    _column_stats_sql("pay_entries", "amount_cents"),
    _column_stats_sql("pay_entries", "hours_worked"),
    _column_stats_sql("audit_events", "row_count"),
    _column_stats_sql("audit_events", "execution_time_ms"),
)

LAYER_ROW_COUNTS = """
SELECT extract_date, count(*) AS raw_rows, count(DISTINCT row(employee_id)) AS staged_rows,
       raw_rows - staged_rows AS row_diff,
       raw_rows - lag(raw_rows) OVER (ORDER BY extract_date) AS previous_diff
FROM employee_extracts GROUP BY 1
"""

SALARY_OUTLIERS = """
WITH quartiles AS (
    SELECT quantile_cont(salary::DOUBLE, 0.25) AS q1, quantile_cont(salary::DOUBLE, 0.75) AS q3
    FROM job_assignments)
SELECT *, coalesce(salary < lower_fence OR salary > upper_fence, false) AS is_outlier
FROM (SELECT assignment_id, salary, (SELECT q1 - 1.5 * (q3 - q1) FROM quartiles) AS lower_fence,
             (SELECT q3 + 1.5 * (q3 - q1) FROM quartiles) AS upper_fence
      FROM job_assignments)
"""


def _frequent_values_sql(table: str, column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value,
           count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS non_null_rows
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    QUALIFY approx_rows * 100 >= non_null_rows"""


FREQUENT_KEYS = union_all(
    _frequent_values_sql("employee_feed", "employee_id"),
    _frequent_values_sql("pay_entries", "employee_id"),
    _frequent_values_sql("pay_entries", "department_id"),
    _frequent_values_sql("job_assignments", "manager_id"),
)
