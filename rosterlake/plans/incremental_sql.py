"""DuckDB reference queries for the incremental jobs."""

from rosterlake.plans.common_sql import ATTRIBUTES, RECORD_DATE, valid_records


def _merged_records_sql(order_by: str) -> str:
    return f"""
    SELECT employee_id, {ATTRIBUTES}, valid_from::DATE AS record_date, source_seq,
           CASE WHEN received_at < '2022-01-01' THEN 1 WHEN received_at < '2022-08-01' THEN 2
                ELSE 3 END AS batch_no
    FROM {valid_records("employee_feed")}
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY {order_by}, source_seq DESC) = 1
    """


LAST_MERGED_RECORDS = _merged_records_sql("batch_no DESC, valid_from DESC")
NEWEST_MERGED_RECORDS = _merged_records_sql("valid_from DESC, batch_no")

RESTATED_PAY_LINES = """
FROM pay_entries
QUALIFY employee_id IS NULL OR pay_date IS NULL
     OR revision = max(revision) OVER (PARTITION BY employee_id, pay_date)
"""

FIRST_DELIVERED_RECORDS = """
FROM employee_extracts
QUALIFY extract_date = min(extract_date) OVER (PARTITION BY employee_id, record_date)
"""

RELOAD_COUNTS = """
SELECT extract_date, earlier IS NOT NULL AS existed, earlier AS rows_before,
       earlier * 0 AS rows_after_truncate, (earlier * 0 + 6)::INT AS columns_after_truncate,
       loaded AS rows_after_load
FROM (SELECT extract_date, count(*) AS loaded, lag(count(*)) OVER (ORDER BY extract_date) AS earlier
      FROM employee_extracts GROUP BY 1)
"""

RETAINED_BY_MONTH = f"""
SELECT table_name, date_trunc('month', dated_at)::DATE AS month, count(*) AS rows_before,
       count(*) FILTER (dated_at >= cutoff) AS rows_after,
       min(dated_at) FILTER (dated_at >= cutoff) AS oldest_kept
FROM (
    SELECT 'employee_history' AS table_name, ({RECORD_DATE})::TIMESTAMP AS dated_at,
           TIMESTAMP '2022-09-05 06:00' - INTERVAL 2555 DAY AS cutoff
    FROM employee_feed
    UNION ALL
    SELECT 'audit_log', event_timestamp, TIMESTAMP '2022-09-05 06:00' - INTERVAL 90 DAY
    FROM audit_events)
GROUP BY 1, 2
"""
