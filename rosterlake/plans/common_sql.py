"""DuckDB SQL fragments shared by the jobs' reference queries."""


def _try_parse_datetime(
    column: str, pattern: str, datetime_format: str, sql_type: str
) -> str:
    parsed = f"try_strptime({column}, '{datetime_format}')"
    return (
        f"CASE WHEN regexp_full_match({column}, '{pattern}') AND year({parsed}) >= 1 "
        f"THEN {parsed}::{sql_type} END"
    )


BIRTH_DATE = _try_parse_datetime(
    "date_of_birth", r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y", "DATE"
)
HIRE_TIME = _try_parse_datetime(
    "hire_date", r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S", "TIMESTAMP"
)
RECORD_DATE = _try_parse_datetime("record_date", r"\d{4}-\d\d-\d\d", "%Y-%m-%d", "DATE")

ATTRIBUTES = "first_name, last_name, date_of_birth, hire_date"
EMPLOYEE_COLUMNS = f"employee_id, {ATTRIBUTES}, record_date"


def typed_records(table: str) -> str:
    """Return a subquery that parses the three date columns of raw employee records."""
    return f"""(
    SELECT * REPLACE ({BIRTH_DATE} AS date_of_birth, {HIRE_TIME} AS hire_date,
                      {RECORD_DATE} AS record_date)
    FROM {table})"""


def valid_records(table: str) -> str:
    """Return a subquery for raw records with an id and a parseable date, added as ``valid_from``."""
    return f"""(
    SELECT * FROM (SELECT *, ({RECORD_DATE})::TIMESTAMP AS valid_from FROM {table})
    WHERE employee_id IS NOT NULL AND valid_from IS NOT NULL)"""


def scd2_history(table: str = "employee_feed") -> str:
    """Return a subquery that builds the SCD Type 2 history from raw records."""
    return f"""(
    SELECT *, lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS valid_to
    FROM (
        SELECT * FROM {valid_records(table)}
        QUALIFY row_number() OVER (
            PARTITION BY employee_id, valid_from ORDER BY source_seq DESC) = 1))"""


def deduplicate_and_drop_conflicts(table: str, key: str) -> str:
    """Return a subquery that deduplicates ``table`` and drops keys with conflicting rows."""
    return f"(FROM (SELECT DISTINCT * FROM {table}) QUALIFY count(*) OVER (PARTITION BY {key}) = 1)"


def assignments_on(as_of_date: str) -> str:
    """Return a subquery for each employee's active assignment on ``as_of_date``."""
    return f"""(
    FROM job_assignments WHERE start_date <= {as_of_date} AND (end_date IS NULL OR end_date > {as_of_date})
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY start_date DESC, assignment_id DESC) = 1)"""


def differing_columns(columns: str) -> str:
    """Return SQL listing the columns that differ between rows ``a`` and ``b``; null if none do."""
    cases = [
        f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
        for c in columns.split(", ")
    ]
    return f"nullif(concat_ws(',', {', '.join(cases)}), '')"


def percentage(numerator: str, denominator: str) -> str:
    """Return SQL for a 0-100 percentage, rounded half up to two decimals using integer arithmetic."""
    return f"((({numerator}) * 20000 + {denominator}) // nullif(2 * {denominator}, 0) * 0.01)::DECIMAL(5, 2)"


def freshness_status(age_hours: str) -> str:
    """Return SQL for a source's freshness status, given the age of its latest record."""
    return f"CASE WHEN {age_hours} <= 24 THEN 'pass' WHEN {age_hours} <= 48 THEN 'warn' ELSE 'error' END"


def union_all(*queries: str) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


LATEST_EXTRACT_DATE = "(SELECT max(extract_date) FROM employee_extracts)"
RUN_DAYS = "(SELECT DISTINCT extract_date AS run_day FROM employee_extracts)"

DAILY_BATCHES = f"""(
    FROM {typed_records("employee_extracts")}
    QUALIFY row_number() OVER (PARTITION BY extract_date, employee_id
                               ORDER BY record_date DESC NULLS FIRST, source_seq DESC) = 1)"""

DAILY_RECORDS = f"""(
    FROM {valid_records("employee_extracts")}
    QUALIFY row_number() OVER (PARTITION BY extract_date, employee_id
                               ORDER BY valid_from DESC, source_seq DESC) = 1)"""

CURRENT_AFTER_EACH_RUN = f"""(
    FROM {RUN_DAYS} JOIN {DAILY_BATCHES} ON extract_date <= run_day
    QUALIFY employee_id IS NULL
         OR extract_date = max(extract_date) OVER (PARTITION BY run_day, employee_id))"""
