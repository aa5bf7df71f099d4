"""DuckDB SQL equivalents of the record-level jobs."""

from rosterlake.plans.common_sql import BIRTH_DATE, HIRE_TIME, RECORD_DATE

TYPED_RECORDS = f"""
SELECT source_seq, employee_id, first_name, last_name, born AS date_of_birth, hired AS hire_date,
       dated AS record_date, bad_columns, bad_columns IS NULL AS accepted
FROM (
    SELECT *, nullif(concat_ws(',',
               CASE WHEN date_of_birth IS NOT NULL AND born IS NULL THEN 'date_of_birth' END,
               CASE WHEN hire_date IS NOT NULL AND hired IS NULL THEN 'hire_date' END,
               CASE WHEN record_date IS NOT NULL AND dated IS NULL THEN 'record_date' END), '')
           AS bad_columns
    FROM (SELECT *, {BIRTH_DATE} AS born, {HIRE_TIME} AS hired, {RECORD_DATE} AS dated
          FROM employee_feed))
"""

LATEST_FEED_ROWS = f"""
FROM employee_feed
QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY {RECORD_DATE} DESC NULLS FIRST, source_seq DESC) = 1
"""

COMBINED_RECORDS = """
SELECT 'feed' AS origin, * FROM employee_feed
UNION ALL BY NAME
SELECT 'extract' AS origin, * FROM employee_extracts
UNION ALL BY NAME
SELECT 'literal' AS origin, 0 AS employee_id, 'Unknown' AS first_name, 'Unknown' AS last_name,
       '2022-09-01' AS record_date
"""

EXTRACTS_WITH_LOAD_METADATA = """
SELECT *, extract_date + INTERVAL 6 HOUR AS _loaded_at, 'dev' AS _target_schema,
       'employees_raw' AS _target_table, extract_date + INTERVAL 6 HOUR AS _run_started_at
FROM employee_extracts
"""

RECORD_KEYS = """
SELECT source_seq, md5(concat(employee_id, '|', record_date)) AS employee_key,
       md5(concat(first_name, '|', last_name, '|', date_of_birth, '|', hire_date)) AS attribute_key
FROM employee_feed
"""

DOLLAR_AMOUNTS = """
SELECT entry_id, amount_cents, dollars AS amount_dollars,
       round(dollars, 1)::DECIMAL(28, 1) AS dollars_one_place,
       round(dollars, 0)::DECIMAL(28, 0) AS dollars_whole
FROM (SELECT *, (amount_cents::DECIMAL(24, 0) * 0.01)::DECIMAL(28, 2) AS dollars FROM pay_entries)
"""

HOURLY_RATES = """
SELECT DISTINCT entry_id,
       if(coalesce(hours_worked, 0) = 0, 0, amount_cents / hours_worked::DOUBLE) AS cents_per_hour,
       coalesce(hours_worked, 0) = 0 AS used_default
FROM pay_entries
"""
