"""DuckDB reference queries for the history jobs."""

from rosterlake.plans.common_sql import (
    ATTRIBUTES,
    DAILY_RECORDS,
    LATEST_EXTRACT_DATE,
    RUN_DAYS,
    differing_columns,
    typed_records,
    union_all,
    valid_records,
    scd2_history,
)

NUMBERED_VERSIONS = f"""
SELECT employee_id, row_number() OVER (PARTITION BY employee_id ORDER BY valid_from)::INT AS version_no,
       {ATTRIBUTES}, source_seq, valid_from, valid_to, valid_to IS NULL AS is_current
FROM {scd2_history()}
"""

VERSIONS_AS_OF_DATE = f"""
SELECT employee_id, {ATTRIBUTES}, first_name || ' ' || last_name AS full_name, valid_from, valid_to
FROM {scd2_history()}
WHERE valid_from <= '2021-06-30' AND (valid_to IS NULL OR valid_to > '2021-06-30')
"""

PAY_LINES_WITH_NAMES = f"""
SELECT p.*, source_seq, first_name, last_name, valid_from
FROM (SELECT DISTINCT entry_id, employee_id, pay_date FROM pay_entries) p
LEFT JOIN {scd2_history()} v
  ON v.employee_id = p.employee_id
 AND valid_from <= pay_date AND pay_date < coalesce(valid_to, 'infinity')
"""

ATTRIBUTE_CHANGES = f"WITH history AS {scd2_history()}\n" + union_all(
    *[
        f"""SELECT b.employee_id, b.valid_from AS changed_at, '{name}' AS column_name,
                   a.{name} AS old_value, b.{name} AS new_value
            FROM history a JOIN history b ON a.employee_id = b.employee_id AND a.valid_to = b.valid_from
            WHERE a.{name} IS DISTINCT FROM b.{name}"""
        for name in ATTRIBUTES.split(", ")
    ]
)

COMPACTED_HISTORY = f"""
SELECT employee_id, {ATTRIBUTES}, min(valid_from) AS valid_from,
       lead(min(valid_from)) OVER (PARTITION BY employee_id ORDER BY min(valid_from)) AS valid_to,
       count(*) AS versions_merged
FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY employee_id, {ATTRIBUTES} ORDER BY valid_from) AS island
    FROM {scd2_history()})
GROUP BY employee_id, {ATTRIBUTES}, island
"""

REPLAYED_SNAPSHOTS = f"""
WITH offers AS (
    SELECT *, received_at::DATE AS captured_on FROM {valid_records("employee_feed")}
    QUALIFY row_number() OVER (PARTITION BY employee_id, received_at::DATE
                               ORDER BY valid_from DESC, source_seq DESC) = 1)
SELECT employee_id, {ATTRIBUTES}, source_seq, captured_on, valid_from,
       lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS valid_to
FROM offers o
WHERE NOT EXISTS (
    FROM offers e
    WHERE e.employee_id = o.employee_id AND e.captured_on < o.captured_on
      AND e.valid_from >= o.valid_from)
"""

REPAIRED_VERSIONS = f"""
SELECT employee_id, valid_from,
       CASE WHEN a.source_seq IS NULL THEN 'inserted' WHEN a.source_seq <> b.source_seq THEN 'replaced'
            ELSE 'shortened' END AS change_type,
       b.source_seq, b.valid_to, a.source_seq AS old_source_seq, a.valid_to AS old_valid_to
FROM {scd2_history()} b
LEFT JOIN {scd2_history("(FROM employee_feed WHERE received_at < '2022-01-01')")} a
    USING (employee_id, valid_from)
WHERE a.source_seq IS DISTINCT FROM b.source_seq OR a.valid_to IS DISTINCT FROM b.valid_to
"""

_QUALIFY_LATEST = """QUALIFY row_number() OVER (
    PARTITION BY employee_id ORDER BY record_date DESC, source_seq DESC) = 1"""

HISTORICAL_AND_CURRENT_NAMES = f"""
WITH dated AS (FROM {valid_records("employee_feed")} WHERE valid_from <= '2021-12-31')
SELECT employee_id,
       a.source_seq AS then_source_seq, a.first_name AS then_first_name, a.last_name AS then_last_name,
       b.source_seq AS now_source_seq, b.first_name AS now_first_name, b.last_name AS now_last_name,
       CASE WHEN a.source_seq IS NULL THEN 'unknown_then'
            WHEN {differing_columns("first_name, last_name")} IS NULL THEN 'confirmed'
            ELSE 'restated' END AS verdict
FROM (FROM dated {_QUALIFY_LATEST}) b
LEFT JOIN (FROM dated WHERE received_at < '2022-01-01 06:00' {_QUALIFY_LATEST}) a USING (employee_id)
"""

NAME_AND_JOB_PERIODS = f"""
SELECT assignment_id, source_seq, employee_id, first_name, last_name, department_id, job_title_id,
       greatest(start_date, valid_from::DATE) AS period_from,
       least(end_date, valid_to::DATE) AS period_to
FROM job_assignments JOIN {scd2_history()} USING (employee_id)
WHERE period_to IS NULL OR period_from < period_to
"""

ASSIGNMENT_INTERVAL_ISSUES = """
WITH lasting AS (FROM job_assignments WHERE end_date IS NULL OR end_date > start_date)
SELECT a.assignment_id, a.employee_id, a.start_date, a.end_date,
       CASE WHEN count(e.end_date) = count(*) THEN max(e.end_date) END AS covered_until,
       if(covered_until < a.start_date, 'gap', 'overlap') AS problem
FROM lasting a
JOIN lasting e ON e.employee_id = a.employee_id
 AND (e.start_date, e.assignment_id) < (a.start_date, a.assignment_id)
GROUP BY 1, 2, 3, 4
HAVING covered_until IS DISTINCT FROM a.start_date
UNION ALL
SELECT assignment_id, employee_id, start_date, end_date, NULL, 'empty'
FROM job_assignments WHERE end_date <= start_date
"""

FEED_EXTRACT_RECONCILIATION = f"""
SELECT employee_id,
       CASE WHEN b.record_date IS NULL THEN 'only_feed' WHEN a.record_date IS NULL THEN 'only_extract'
            WHEN {differing_columns(ATTRIBUTES)} IS NULL THEN 'match' ELSE 'differs' END AS status,
       CASE WHEN status = 'differs' THEN {differing_columns(ATTRIBUTES)} END AS differing_columns,
       a.record_date AS feed_record_date, b.record_date AS extract_record_date
FROM (FROM {typed_records(valid_records("employee_feed"))} {_QUALIFY_LATEST}) a
FULL JOIN (FROM {typed_records(valid_records("employee_extracts"))} WHERE extract_date = {LATEST_EXTRACT_DATE} {_QUALIFY_LATEST}) b
    USING (employee_id)
"""

EXTRACT_CHANGES = f"""
WITH daily AS {DAILY_RECORDS},
steps AS (
    SELECT run_day, lag(run_day) OVER (ORDER BY run_day) AS day_before FROM {RUN_DAYS}
    QUALIFY day_before IS NOT NULL),
first_seen AS (SELECT employee_id, min(extract_date) AS first_day FROM daily GROUP BY 1)
SELECT run_day AS extract_date, employee_id,
       CASE WHEN b.source_seq IS NULL THEN 'left' WHEN a.source_seq IS NOT NULL THEN 'changed'
            WHEN first_day < run_day THEN 'returned' ELSE 'joined' END AS change_type,
       CASE WHEN change_type = 'changed' THEN {differing_columns(ATTRIBUTES + ", record_date")} END
           AS changed_columns,
       coalesce(b.valid_from <= a.valid_from, false) AS missed_by_history
FROM (FROM steps JOIN daily ON extract_date = day_before) a
FULL JOIN (FROM steps JOIN daily ON extract_date = run_day) b USING (run_day, employee_id)
JOIN first_seen USING (employee_id)
WHERE change_type <> 'changed' OR changed_columns IS NOT NULL
"""
