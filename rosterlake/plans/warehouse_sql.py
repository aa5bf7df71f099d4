"""DuckDB SQL equivalents of the warehouse jobs."""

from rosterlake.plans.common_sql import (
    ATTRIBUTES,
    CURRENT_AFTER_EACH_RUN,
    DAILY_BATCHES,
    DAILY_RECORDS,
    EMPLOYEE_COLUMNS,
    LATEST_EXTRACT_DATE,
    RUN_DAYS,
    differing_columns,
    percentage,
    typed_records,
    union_all,
)

CURRENT_EMPLOYEES = f"SELECT {EMPLOYEE_COLUMNS} FROM {CURRENT_AFTER_EACH_RUN} WHERE run_day = {LATEST_EXTRACT_DATE}"

HISTORY_FACT = f"""
SELECT {EMPLOYEE_COLUMNS}, run_day + INTERVAL 6 HOUR AS loaded_at
FROM {CURRENT_AFTER_EACH_RUN}
WHERE run_day = (SELECT min(extract_date) FROM employee_extracts) OR record_date = run_day
"""

SNAPSHOT_HISTORY = f"""
WITH RECURSIVE
runs AS (
    SELECT run_day, run_day + INTERVAL 6 HOUR AS clock, row_number() OVER (ORDER BY run_day) AS run
    FROM {RUN_DAYS}),
offers AS (SELECT * RENAME (valid_from AS updated_at) FROM {DAILY_RECORDS}),
states(run, employee_id, open_from, last_closed, opened, closed_at) AS (
    SELECT DISTINCT 0::BIGINT, employee_id, NULL::TIMESTAMP, NULL::TIMESTAMP, false, NULL::TIMESTAMP
    FROM offers
    UNION ALL
    SELECT run, employee_id, open_from, greatest(last_closed, closed_at), opened, closed_at
    FROM (
        SELECT r.run, s.employee_id, s.last_closed,
               CASE WHEN o.updated_at IS NULL THEN NULL
                    WHEN s.open_from IS NOT NULL THEN greatest(s.open_from, o.updated_at)
                    WHEN o.updated_at < s.last_closed THEN r.clock
                    ELSE o.updated_at END AS open_from,
               o.updated_at IS NOT NULL AND coalesce(o.updated_at > s.open_from, true) AS opened,
               CASE WHEN s.open_from IS NULL THEN NULL
                    WHEN o.updated_at IS NULL THEN greatest(r.clock, s.open_from)
                    WHEN o.updated_at > s.open_from THEN o.updated_at END AS closed_at
        FROM states s
        JOIN runs r ON r.run = s.run + 1
        LEFT JOIN offers o ON o.employee_id = s.employee_id AND o.extract_date = r.run_day))
SELECT o.employee_id, first_name, last_name, date_of_birth, hire_date, record_date,
       first_name || ' ' || last_name AS full_name, clock AS snapshot_loaded_at,
       md5(o.employee_id || '|' || strftime(open_from, '%Y-%m-%d %H:%M:%S')) AS scd_id,
       updated_at, open_from AS valid_from,
       (SELECT arg_min(later.closed_at, later.run) FROM states later
        WHERE later.employee_id = s.employee_id AND later.run > s.run) AS valid_to
FROM states s
JOIN runs USING (run)
JOIN offers o ON o.employee_id = s.employee_id AND o.extract_date = run_day
WHERE opened
"""

DELETION_PERIODS = f"""
WITH history AS ({SNAPSHOT_HISTORY}),
followed AS (
    SELECT *, lead(valid_from) OVER by_run AS returned_at, lead(snapshot_loaded_at) OVER by_run AS next_run
    FROM history WINDOW by_run AS (PARTITION BY employee_id ORDER BY snapshot_loaded_at)),
absent AS (
    SELECT employee_id, extract_date
    FROM (SELECT DISTINCT employee_id FROM history), (SELECT DISTINCT extract_date FROM employee_extracts)
    EXCEPT SELECT employee_id, extract_date FROM {DAILY_RECORDS})
SELECT f.employee_id, valid_to AS deleted_at, returned_at
FROM followed f SEMI JOIN absent a ON a.employee_id = f.employee_id
 AND a.extract_date > f.snapshot_loaded_at AND a.extract_date < coalesce(f.next_run, 'infinity')
"""

HISTORY_EXTRACT_RECONCILIATION = f"""
SELECT extract_date, a.employee_id, b.valid_from,
       CASE WHEN b.valid_from IS NOT NULL THEN {differing_columns(ATTRIBUTES)} END AS differing_columns
FROM (SELECT *, extract_date + INTERVAL 6 HOUR AS clock FROM {DAILY_RECORDS}) a
LEFT JOIN ({SNAPSHOT_HISTORY}) b
  ON b.employee_id = a.employee_id
 AND b.valid_from <= clock AND clock < coalesce(b.valid_to, 'infinity')
WHERE b.valid_from IS NULL OR differing_columns IS NOT NULL
"""

_LOADED_AT_SQL = "TIMESTAMP '2022-09-05 06:00' AS loaded_at"

DEPARTMENT_DIMENSION = f"SELECT *, {_LOADED_AT_SQL} FROM departments"

JOB_TITLE_DIMENSION = f"""
SELECT *,
       CASE WHEN job_level > 0 THEN ['Entry Level', 'Mid Level', 'Senior', 'Lead/Staff', 'Director',
                                     'VP', 'C-Level'][job_level] END AS level_description,
       {_LOADED_AT_SQL}
FROM job_titles
"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_CSV_LINE_PATTERN = "^" + ",".join([_CSV_FIELD_PATTERN] * 5) + "$"

UPLOADED_LISTS = f"""
WITH files AS (
    SELECT file_id, schema_name, list_name, list_name = 'departments' AS dept,
           list_filter(string_split(replace(csv_text, chr(13) || chr(10), chr(10)), chr(10)),
                       lambda line: line <> '') AS lines
    FROM reference_files),
headed AS (
    FROM files WHERE lines[1] = CASE list_name
        WHEN 'departments' THEN 'department_id,department_name,department_code,cost_center,is_active'
        WHEN 'job_titles' THEN 'job_title_id,job_title,job_level,job_family,is_management' END),
split AS (
    SELECT file_id, dept, regexp_matches(line, '{_CSV_LINE_PATTERN}') AS shaped,
           regexp_extract(line, '{_CSV_LINE_PATTERN}', ['a', 'b', 'c', 'd', 'e']) AS raw
    FROM (SELECT file_id, dept, unnest(lines[2:]) AS line FROM headed)),
fields AS (
    SELECT file_id, dept, shaped,
           list_transform([raw.a, raw.b, raw.c, raw.d, raw.e], lambda x:
               nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM split),
rejected AS (
    SELECT file_id FROM fields
    WHERE NOT shaped OR length(f[2]) > 100 OR lower(f[5]) NOT IN ('true', 'false')
       OR list_bool_or(list_transform(if(dept, [f[1]], [f[1], f[3]]), lambda x:
              x IS NOT NULL AND (NOT regexp_full_match(x, '-?[0-9]+') OR try_cast(x AS INT) IS NULL)))
       OR if(dept, length(f[3]) > 10 OR length(f[4]) > 20, length(f[4]) > 50)),
newest AS (
    SELECT schema_name, list_name, max(file_id) AS file_id
    FROM headed ANTI JOIN rejected USING (file_id) GROUP BY 1, 2)
SELECT schema_name, list_name, file_id, try_cast(f[1] AS INT) AS department_id,
       f[2] AS department_name, f[3] AS department_code, f[4] AS cost_center,
       lower(f[5]) = 'true' AS is_active
FROM newest JOIN fields USING (file_id) WHERE dept
UNION ALL BY NAME
SELECT schema_name, list_name, file_id, try_cast(f[1] AS INT) AS job_title_id, f[2] AS job_title,
       try_cast(f[3] AS INT) AS job_level, f[4] AS job_family, lower(f[5]) = 'true' AS is_management
FROM newest JOIN fields USING (file_id) WHERE NOT dept
"""

_NULL_COUNTS = ", ".join(
    f"count(*) - count({name}) AS {name}" for name in EMPLOYEE_COLUMNS.split(", ")
)

QUALITY_GATE_RESULTS = f"""
SELECT run_day AS execution_date, row_count, worst_column, null_count,
       {percentage("null_count", "row_count")} AS null_percentage,
       null_count * 100 <= row_count * 5 AS passed
FROM (SELECT run_day, count(*) AS row_count, {_NULL_COUNTS} FROM {CURRENT_AFTER_EACH_RUN} GROUP BY 1)
UNPIVOT (null_count FOR worst_column IN ({EMPLOYEE_COLUMNS}))
QUALIFY row_number() OVER (PARTITION BY run_day ORDER BY null_count DESC, worst_column) = 1
"""


def _refresh(table_name: str, before_sql: str) -> str:
    return f"""
    WITH fresh AS (FROM {DAILY_BATCHES} WHERE extract_date = {LATEST_EXTRACT_DATE}), held AS ({before_sql})
    SELECT '{table_name}' AS table_name, (SELECT count(*) FROM held) AS rows_before,
           (SELECT count(*) FROM fresh) AS rows_after, count(DISTINCT employee_id) AS ids_dropped
    FROM held ANTI JOIN fresh USING (employee_id)"""


FULL_REFRESH_EFFECT = union_all(
    _refresh("employees_current", CURRENT_EMPLOYEES),
    _refresh("employees_snapshot", CURRENT_EMPLOYEES),
    _refresh("fact_employee_history", HISTORY_FACT),
)

BACKFILLED_FACT = f"""
SELECT {EMPLOYEE_COLUMNS},
       if(backfilled, TIMESTAMP '2022-09-05 06:00', TIMESTAMP '2022-08-15 06:00') AS loaded_at
FROM (SELECT *, record_date BETWEEN '2022-08-01' AND '2022-08-31' AS backfilled
      FROM {typed_records("employee_feed")})
WHERE employee_id IS NOT NULL AND record_date IS NOT NULL
  AND (backfilled OR received_at < '2022-08-15 06:00')
QUALIFY row_number() OVER (PARTITION BY employee_id, record_date ORDER BY source_seq DESC) = 1
"""


def _target_contents_sql(target: str, date_filter: str, logs: bool) -> str:
    return f"""
    WITH employee_extracts AS (FROM every_extract WHERE {date_filter}),
    staged AS {CURRENT_AFTER_EACH_RUN},
    appended AS (FROM staged WHERE run_day IN (record_date, (SELECT min(run_day) FROM staged))),
    after_run AS (
        SELECT 'employees_raw' AS table_name, extract_date AS run_day, employee_id FROM employee_extracts
        UNION ALL SELECT 'employees_current', run_day, employee_id FROM staged
        UNION ALL SELECT 'fact_employee_history', r.run_day, employee_id
                  FROM {RUN_DAYS} r JOIN appended a ON a.run_day <= r.run_day)
    SELECT '{target}' AS target, table_name, count(*) FILTER (run_day = {LATEST_EXTRACT_DATE}) AS row_count,
           count(DISTINCT employee_id) FILTER (run_day = {LATEST_EXTRACT_DATE}) AS employees,
           count(DISTINCT run_day) FILTER ({logs}) AS builds_logged,
           count(run_day) FILTER ({logs}) AS rows_logged
    FROM (VALUES ('employees_raw'), ('employees_current'), ('fact_employee_history')) t(table_name)
    LEFT JOIN after_run USING (table_name) GROUP BY table_name"""


TARGET_CONTENTS = "WITH every_extract AS (FROM employee_extracts)\n" + union_all(
    _target_contents_sql("prod", "true", logs=True),
    _target_contents_sql(
        "dev", "extract_date = (SELECT max(extract_date) FROM every_extract)", logs=True
    ),
    _target_contents_sql(
        "ci", "extract_date = (SELECT min(extract_date) FROM every_extract)", logs=False
    ),
)

RELEASED_RUNS = f"""
WITH gates AS (
    SELECT *, CASE WHEN passed THEN 'loaded' WHEN null_count * 100 <= row_count * 15 THEN 'released'
                   ELSE 'held' END AS outcome
    FROM ({QUALITY_GATE_RESULTS})),
staged AS (FROM {CURRENT_AFTER_EACH_RUN} SEMI JOIN gates ON run_day = execution_date AND outcome <> 'held'),
opening AS (FROM staged WHERE run_day = (SELECT min(run_day) FROM staged)),
fact AS (
    SELECT run_day FROM opening
    UNION ALL
    SELECT s.run_day FROM staged s
    ANTI JOIN opening o ON o.employee_id IS NOT DISTINCT FROM s.employee_id AND o.record_date = s.record_date
    WHERE s.record_date = s.run_day)
SELECT execution_date, outcome, row_count AS current_rows,
       (SELECT count(*) FROM fact WHERE run_day <= execution_date) AS fact_rows
FROM gates
"""


def _value_lengths_sql(seed_name: str, column: str, max_length: int) -> str:
    return f"""
    SELECT '{seed_name}' AS list_name, '{column}' AS column_name, {max_length} AS declared_length,
           max(length({column}))::INT AS longest,
           count(*) FILTER (length({column}) > {max_length}) AS overlong_rows,
           if(overlong_rows > 0, 'warn', 'pass') AS status, count(*) AS dimension_rows
    FROM {seed_name}"""


LIST_VALUE_LENGTHS = union_all(
    _value_lengths_sql("departments", "department_name", 100),
    _value_lengths_sql("departments", "department_code", 10),
    _value_lengths_sql("departments", "cost_center", 20),
    _value_lengths_sql("job_titles", "job_title", 100),
    _value_lengths_sql("job_titles", "job_family", 50),
)
