"""DuckDB SQL equivalents of the workforce reports."""

from rosterlake.plans.common_sql import (
    BIRTH_DATE,
    DAILY_BATCHES,
    LATEST_EXTRACT_DATE,
    assignments_on,
    deduplicate_and_drop_conflicts,
)

_DEPARTMENTS = deduplicate_and_drop_conflicts("departments", "department_id")
_JOB_TITLES = deduplicate_and_drop_conflicts("job_titles", "job_title_id")

EMPLOYEE_DIRECTORY = f"""
WITH people AS (
    SELECT employee_id, first_name || ' ' || last_name AS full_name FROM {DAILY_BATCHES}
    WHERE extract_date = {LATEST_EXTRACT_DATE} AND employee_id IS NOT NULL)
SELECT p.employee_id, p.full_name, assignment_id, department_id, department_name, cost_center,
       job_title_id, job_title, job_level, manager_id, m.full_name AS manager_name
FROM people p
LEFT JOIN {assignments_on(LATEST_EXTRACT_DATE)} a ON a.employee_id = p.employee_id
LEFT JOIN {_DEPARTMENTS} USING (department_id)
LEFT JOIN {_JOB_TITLES} USING (job_title_id)
LEFT JOIN people m ON m.employee_id = a.manager_id
"""

MONTH_END_HEADCOUNTS = """
WITH placed AS (
    SELECT month_end, employee_id, department_id
    FROM (SELECT last_day(day) AS month_end
          FROM generate_series(DATE '2014-12-01', DATE '2022-08-01', INTERVAL 1 MONTH) t(day))
    JOIN job_assignments ON start_date <= month_end AND coalesce(end_date, 'infinity') > month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, employee_id ORDER BY start_date DESC, assignment_id DESC) = 1),
presence AS (
    SELECT month_end, department_id, bool_or(is_now) AS is_in, bool_or(NOT is_now) AS was_in
    FROM (SELECT *, true AS is_now FROM placed
          UNION ALL SELECT last_day(month_end + 1), employee_id, department_id, false FROM placed)
    GROUP BY month_end, department_id, employee_id)
SELECT month_end, department_id, count(*) FILTER (is_in) AS headcount,
       count(*) FILTER (NOT was_in) AS entered, count(*) FILTER (NOT is_in) AS exited
FROM presence WHERE month_end BETWEEN '2015-01-31' AND '2022-08-31' GROUP BY 1, 2
"""


def _year_band_sql(start_column: str, width: int) -> str:
    years = f"(strftime(extract_date, '%Y%m%d')::INT - strftime({start_column}, '%Y%m%d')::INT) // 10000"
    return f"CASE WHEN {start_column}::DATE <= extract_date THEN {years} // {width} * {width} END"


AGE_AND_TENURE_BANDS = f"""
SELECT extract_date, {_year_band_sql("date_of_birth", 10)} AS age_band, {_year_band_sql("hire_date", 5)} AS tenure_band,
       count(*) AS employees, count(*) / sum(count(*)) OVER (PARTITION BY extract_date) AS share
FROM {DAILY_BATCHES} WHERE employee_id IS NOT NULL GROUP BY 1, 2, 3
"""

PAY_COSTS = f"""
SELECT CASE grouping(cost_center, pay_year) WHEN 0 THEN 'detail' WHEN 1 THEN 'cost_center'
            ELSE 'total' END AS grain,
       cost_center, pay_year, count(*) AS line_count, count(DISTINCT employee_id) AS employees,
       (coalesce(sum(amount_cents), 0)::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2) AS amount_dollars,
       coalesce(sum(hours_worked), 0)::DECIMAL(28, 2) AS hours,
       if(hours = 0, 0, amount_dollars::DOUBLE / hours::DOUBLE) AS dollars_per_hour
FROM (
    SELECT *, year(pay_date)::INT AS pay_year FROM (SELECT DISTINCT * FROM pay_entries)
    WHERE employee_id IS NOT NULL AND pay_date IS NOT NULL
    QUALIFY revision = max(revision) OVER (PARTITION BY employee_id, pay_date))
LEFT JOIN {_DEPARTMENTS} USING (department_id)
GROUP BY ROLLUP (cost_center, pay_year)
"""

SALARY_QUARTILES = f"""
SELECT job_family, job_level, count(*) AS assignments, q[1] AS q1, q[2] AS median, q[3] AS q3,
       count(*) FILTER (salary < q[1] - 1.5 * (q[3] - q[1])) AS low_outliers,
       count(*) FILTER (salary > q[3] + 1.5 * (q[3] - q[1])) AS high_outliers
FROM (
    SELECT job_family, job_level, salary,
           quantile_cont(salary::DOUBLE, [0.25, 0.5, 0.75]) OVER (PARTITION BY job_family, job_level) AS q
    FROM job_assignments LEFT JOIN {_JOB_TITLES} USING (job_title_id) WHERE salary IS NOT NULL)
GROUP BY job_family, job_level, q
"""

# Transitive closure of the reporting hierarchy: pairs each employee with themselves and every ancestor.
_ANCESTORS_CTE = f"""
WITH RECURSIVE staff AS {assignments_on("DATE '2022-09-05'")},
reached(employee_id, above, next_up, steps) USING KEY (employee_id, above) AS (
    SELECT employee_id, employee_id, manager_id, 0 FROM staff
    UNION ALL
    SELECT r.employee_id, s.employee_id, s.manager_id, r.steps + 1
    FROM reached r
    JOIN staff s ON s.employee_id = r.next_up
    ANTI JOIN recurring.reached seen ON seen.employee_id = r.employee_id AND seen.above = r.next_up)
"""

HIERARCHY_ROOTS = f"""{_ANCESTORS_CTE}
SELECT employee_id, manager_id, above AS top_id, steps AS depth,
       CASE WHEN above IS NULL THEN 'loop' WHEN next_up IS NULL THEN 'rooted' ELSE 'broken' END
           AS outcome
FROM staff
LEFT JOIN (FROM reached r ANTI JOIN staff s ON s.employee_id = r.next_up) USING (employee_id)
"""

MANAGER_ROLLUPS = f"""{_ANCESTORS_CTE}
SELECT above AS employee_id, count(*) FILTER (steps = 1) AS direct_reports, count(*) AS total_reports,
       max(steps) AS levels_below, coalesce(sum(salary), 0)::BIGINT AS total_salary
FROM reached JOIN staff USING (employee_id) WHERE steps > 0 GROUP BY above
"""

PERSON_CLUSTERS = f"""
WITH RECURSIVE identities AS (
    SELECT DISTINCT employee_id, nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS family, {BIRTH_DATE} AS born
    FROM employee_feed WHERE employee_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.employee_id AS one, b.employee_id AS other
    FROM identities a JOIN identities b USING (given, family, born)),
connected(employee_id, reached) AS (
    SELECT employee_id, employee_id FROM identities
    UNION
    SELECT employee_id, other FROM connected JOIN links ON one = reached)
SELECT employee_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY 1
"""

COHORT_RETENTION = """
WITH held AS (
    SELECT DISTINCT employee_id, start_date, coalesce(end_date, DATE 'infinity') AS end_date
    FROM job_assignments WHERE end_date IS NULL OR end_date > start_date),
starts AS (
    SELECT DISTINCT a.employee_id, a.start_date FROM held a ANTI JOIN held b
    ON a.employee_id = b.employee_id AND b.start_date < a.start_date AND a.start_date <= b.end_date),
ends AS (
    SELECT a.employee_id, a.end_date FROM held a ANTI JOIN held b
    ON a.employee_id = b.employee_id AND b.start_date <= a.end_date AND a.end_date < b.end_date),
spells AS (
    SELECT start_date, min(end_date) AS end_date,
           start_date > min(start_date) OVER (PARTITION BY employee_id) AS rehired
    FROM starts JOIN ends USING (employee_id) WHERE end_date > start_date GROUP BY employee_id, start_date),
anniversaries AS (
    SELECT *, make_date(year(start_date) + years, month(start_date), 1) + day(start_date)::INT - 1 AS day
    FROM (SELECT *, unnest(range(2023 - year(start_date))) AS years FROM spells))
SELECT year(start_date)::INT AS cohort_year, years::INT AS years, count(*) AS spells,
       count(*) FILTER (rehired) AS rehires, count(*) FILTER (day < end_date) AS retained,
       retained / count(*) AS retention_rate
FROM anniversaries WHERE day <= DATE '2022-09-05' GROUP BY 1, 2
"""
