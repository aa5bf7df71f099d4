"""DuckDB reference queries for the audit jobs."""

from rosterlake.plans.common_sql import RUN_DAYS

LOG_ID = "md5(event_type || model_name || invocation_id || event_timestamp)"

BUILD_LOG_EVENTS = f"""
WITH built AS (
    SELECT extract_date AS run_day, 'employees_raw' AS model_name, count(*) AS n
    FROM employee_extracts GROUP BY 1
    UNION ALL SELECT run_day, 'dim_departments', (SELECT count(*) FROM departments) FROM {RUN_DAYS}
    UNION ALL SELECT run_day, 'dim_job_titles', (SELECT count(*) FROM job_titles) FROM {RUN_DAYS}),
logged(event_type, model_name, status, row_count, run_day) AS (
    SELECT 'INIT', 'audit_log', 'SUCCESS', 0, min(run_day) FROM built HAVING count(*) > 0
    UNION ALL SELECT 'MODEL_START', model_name, 'RUNNING', NULL, run_day FROM built
    UNION ALL SELECT 'MODEL_END', model_name, 'SUCCESS', n, run_day FROM built)
SELECT event_type, model_name, 'dev' AS schema_name, status, row_count,
       run_day + INTERVAL 6 HOUR AS run_started_at
FROM logged
"""

EVENTS_WITH_LOG_ID = f"""
SELECT DISTINCT {LOG_ID} AS log_id, event_type, model_name, schema_name, invocation_id,
       * EXCLUDE (event_type, model_name, schema_name, invocation_id)
FROM audit_events
"""

_BUILDS = """(
    SELECT invocation_id, schema_name, model_name,
           count(*) FILTER (event_type = 'MODEL_START') AS starts,
           count(*) FILTER (event_type = 'MODEL_END') AS ends,
           count(*) FILTER (event_type = 'ERROR') AS errors,
           min(event_timestamp) FILTER (event_type = 'MODEL_START') AS started_at,
           max(event_timestamp) FILTER (event_type <> 'MODEL_START') AS ended_at,
           max(event_timestamp) FILTER (event_type = 'MODEL_END') AS succeeded_at,
           max(row_count) FILTER (event_type = 'MODEL_END') AS row_count
    FROM (SELECT DISTINCT * FROM audit_events)
    WHERE model_name IS NOT NULL AND event_type IN ('MODEL_START', 'MODEL_END', 'ERROR')
    GROUP BY 1, 2, 3)"""


def elapsed_millis(end_column: str) -> str:
    """Return SQL for the whole milliseconds from ``started_at`` to ``end_column``; null if negative."""
    return f"CASE WHEN {end_column} >= started_at THEN (epoch_us({end_column}) - epoch_us(started_at)) // 1000 END"


BUILD_SUMMARIES = f"""
SELECT invocation_id, schema_name, model_name, starts AS attempts, started_at, ended_at,
       CASE WHEN ends > 0 THEN 'SUCCESS' WHEN errors > 0 THEN 'FAILED' ELSE 'RUNNING' END AS status,
       {elapsed_millis("ended_at")} AS duration_ms, row_count,
       coalesce(duration_ms > 3600000, false) AS sla_breached
FROM {_BUILDS}
"""

MONTHLY_BUILD_METRICS = f"""
SELECT model_name, date_trunc('month', started_at)::DATE AS month, count(*) AS builds,
       count(*) FILTER (ends > 0) AS succeeded, count(*) FILTER (ends = 0 AND errors > 0) AS failed,
       count(*) FILTER (starts > 1) AS retried, count(*) FILTER (ms > 3600000) AS breaches,
       quantile_cont(ms::DOUBLE, 0.5) AS p50_ms, quantile_cont(ms::DOUBLE, 0.95) AS p95_ms
FROM (SELECT *, {elapsed_millis("succeeded_at")} AS ms FROM {_BUILDS} WHERE starts > 0)
GROUP BY 1, 2
"""

ROW_COUNT_DRIFT = """
SELECT *, row_count - baseline AS row_diff, coalesce(5 * abs(row_diff) > baseline, false) AS drifted
FROM (
    SELECT *, median(row_count::DOUBLE) OVER (
               PARTITION BY schema_name, model_name ORDER BY event_timestamp, invocation_id, row_count
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
    FROM (SELECT DISTINCT schema_name, model_name, event_timestamp, invocation_id, row_count
          FROM audit_events
          WHERE event_type = 'MODEL_END' AND model_name IS NOT NULL AND row_count IS NOT NULL))
"""

OUTAGES = """
SELECT schema_name, model_name, min(event_timestamp) AS first_error_at,
       max(event_timestamp) AS last_error_at, count(*) AS errors,
       count(DISTINCT invocation_id) AS invocations, recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_error_at)) // 1000000 AS outage_seconds
FROM (
    SELECT *, (SELECT min(n.event_timestamp) FROM audit_events n
               WHERE n.event_type = 'MODEL_END' AND n.schema_name = e.schema_name
                 AND n.model_name = e.model_name AND n.event_timestamp >= e.event_timestamp)
              AS recovered_at
    FROM (SELECT DISTINCT * FROM audit_events WHERE event_type = 'ERROR' AND model_name IS NOT NULL) e)
GROUP BY schema_name, model_name, recovered_at
"""

MISSED_DAYS = """
WITH attempts AS (
    SELECT schema_name, model_name, event_type, event_timestamp::DATE AS day FROM audit_events
    WHERE event_type IN ('MODEL_START', 'MODEL_END', 'ERROR') AND model_name IS NOT NULL),
missed AS (
    SELECT schema_name, model_name,
           unnest(generate_series(first_day, (SELECT max(event_timestamp)::DATE FROM audit_events),
                                  INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT schema_name, model_name, min(day) AS first_day FROM attempts GROUP BY ALL)
    EXCEPT SELECT schema_name, model_name, day FROM attempts WHERE event_type = 'MODEL_END')
SELECT schema_name, model_name, min(day) AS first_missed, max(day) AS last_missed, count(*)::INT AS days
FROM (SELECT *, day - (row_number() OVER (PARTITION BY schema_name, model_name ORDER BY day))::INT AS stretch
      FROM missed)
GROUP BY schema_name, model_name, stretch
"""
