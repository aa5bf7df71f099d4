"""Workforce reports that combine employees, assignments, pay, and the department and job title seeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    grouping,
    least,
    lit,
    lower,
    nullif,
    sequence,
    trim,
    when,
    year,
)

from rosterlake.functions.dates import completed_years, parse_day_first_date
from rosterlake.functions.numbers import cents_to_dollars, safe_divide, sum_cents
from rosterlake.functions.text import full_name
from rosterlake.operators import hierarchy, quantiles
from rosterlake.operators.clusters import cluster_by_shared_values
from rosterlake.operators.dedupe import look_up
from rosterlake.operators.intervals import (
    compute_month_end_headcount,
    get_active_intervals,
    merge_intervals,
)
from rosterlake.operators.shaping import union_all
from rosterlake.operators.skew import salted_join
from rosterlake.plans.common import REPORT_DATE, new_table, get_latest_extract
from rosterlake.session import materialize
from rosterlake.sources.inputs import read_input
from rosterlake.sources.literals import inline_rows
from rosterlake.warehouse import employees
from rosterlake.warehouse.pay import get_latest_revision_lines


def _get_active_assignments(spark: SparkSession, data_dir: str, day: date) -> DataFrame:
    assignments = read_input(spark, data_dir, "job_assignments")
    return get_active_intervals(
        assignments, employees.KEY_COLUMNS, "assignment_id", day
    )


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the latest extract's employees, enriched with department, job title and manager."""
    run, extract = get_latest_extract(spark, data_dir)
    latest_records = employees.latest(extract.where(col("employee_id").isNotNull()))
    assignments = _get_active_assignments(spark, data_dir, run.execution_date).drop(
        "salary", "start_date", "end_date"
    )
    staff = materialize(
        latest_records.select("employee_id", full_name().alias("full_name")).join(
            assignments, "employee_id", "left"
        )
    )
    managers = staff.select("employee_id", "full_name").toDF(
        "manager_id", "manager_name"
    )
    departments = read_input(spark, data_dir, "departments")
    job_titles = read_input(spark, data_dir, "job_titles")
    directory = (
        salted_join(staff, managers, ["manager_id"], "left")
        .transform(
            look_up, departments, "department_id", ["department_name", "cost_center"]
        )
        .transform(look_up, job_titles, "job_title_id", ["job_title", "job_level"])
        .select(
            "employee_id",
            "full_name",
            "assignment_id",
            "department_id",
            "department_name",
            "cost_center",
            "job_title_id",
            "job_title",
            "job_level",
            "manager_id",
            "manager_name",
        )
    )
    table = new_table(spark, "employee_directory")
    table.replace(directory)
    return table.read()


def headcount_monthly(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2015, 1, 31),
    last: date = date(2022, 8, 31),
) -> DataFrame:
    """Compute month-end headcount, entries and exits for each department."""
    assignments = read_input(spark, data_dir, "job_assignments")
    return compute_month_end_headcount(
        assignments, "employee_id", "department_id", "assignment_id", first, last
    )


def workforce_age_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each extract's employees by ten-year age band and five-year tenure band."""

    def year_band(start_column: str, width: int) -> Column:
        years = completed_years(start_column, "extract_date")
        return years - years % width

    extracts = read_input(spark, data_dir, "employee_extracts")
    staff = employees.latest(
        extracts.where(col("employee_id").isNotNull()), ["extract_date"]
    )
    bands = [
        year_band("date_of_birth", 10).alias("age_band"),
        year_band("hire_date", 5).alias("tenure_band"),
    ]
    counts = (
        employees.parse_date_columns(staff)
        .groupBy("extract_date", *bands)
        .agg(count("*").alias("employees"))
    )
    total_employees = F.sum("employees").over(Window.partitionBy("extract_date"))
    return counts.withColumn("share", col("employees") / total_employees)


def hire_cohort_retention(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compute retention at each work anniversary by hire-year cohort.

    Overlapping or adjacent assignments are merged into one employment period. ``spells`` counts the
    periods whose anniversary is on or before ``today``. Of those, ``rehires`` counts the ones that are
    not the employee's first, and ``retained`` the ones still active on the anniversary.
    """
    periods = merge_intervals(
        read_input(spark, data_dir, "job_assignments"), employees.KEY_COLUMNS
    )
    last_active_date = least(date_sub("end_date", 1), lit(today))
    grouped_periods = periods.where(col("start_date") <= today).groupBy(
        year("start_date").alias("cohort_year"),
        completed_years("start_date", lit(today)).alias("observed"),
        completed_years("start_date", last_active_date).alias("served"),
        (col("spell") > 1).alias("rehired"),
    )

    def count_periods_if(condition: str) -> Column:
        return F.sum(when(expr(condition), col("count")).otherwise(0))

    return (
        grouped_periods.count()
        .withColumn("years", explode(sequence(lit(0), "observed")))
        .groupBy("cohort_year", "years")
        .agg(
            F.sum("count").alias("spells"),
            count_periods_if("rehired").alias("rehires"),
            count_periods_if("years <= served").alias("retained"),
        )
        .withColumn("retention_rate", col("retained") / col("spells"))
    )


def pay_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up pay after restatements by cost center and year, with subtotals, a grand total and hourly rates."""
    lines = get_latest_revision_lines(
        read_input(spark, data_dir, "pay_entries").drop("pay_type", "memo", "posted_at")
    )
    departments = read_input(spark, data_dir, "departments")
    # Pre-aggregate by employee so the rollup does not expand every pay line into three rows.
    per_employee = (
        look_up(lines, departments, "department_id", ["cost_center"])
        .groupBy("cost_center", year("pay_date").alias("pay_year"), "employee_id")
        .agg(
            count("*").alias("lines"),
            sum_cents("amount_cents").alias("cents"),
            F.sum("hours_worked").alias("hours"),
        )
    )
    grain = when(grouping("cost_center") == 1, "total").when(
        grouping("pay_year") == 1, "cost_center"
    )
    # A row of zeros guarantees a grand total even when there are no pay lines.
    zero_row = inline_rows(spark, [(0, 0)], "lines bigint, cents bigint")
    rollup = union_all([per_employee, zero_row]).rollup("cost_center", "pay_year")
    totals = rollup.agg(
        grain.otherwise("detail").alias("grain"),
        F.sum("lines").alias("line_count"),
        count_distinct("employee_id").alias("employees"),
        cents_to_dollars(F.sum("cents")).alias("amount_dollars"),
        coalesce(F.sum("hours"), lit(0)).cast("decimal(28,2)").alias("hours"),
    )
    hourly_rate = safe_divide("amount_dollars", "hours").alias("dollars_per_hour")
    report_rows = totals.where("line_count > 0 or grain = 'total'")
    return report_rows.select("grain", *totals.drop("grain").columns, hourly_rate)


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles and outlier counts for each job family and level."""
    group_keys = ["job_family", "job_level"]
    salaries = look_up(
        read_input(spark, data_dir, "job_assignments"),
        read_input(spark, data_dir, "job_titles"),
        "job_title_id",
        group_keys,
    )
    quartiles = quantiles.exact_quantiles(
        salaries, "salary", {"q1": 0.25, "median": 0.5, "q3": 0.75}, group_keys
    )
    bands = quantiles.count_outliers(salaries, "salary", quartiles, group_keys)
    return bands.withColumnRenamed("n", "assignments")


def reporting_chain_check(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Classify each employee's reporting chain on ``day`` as rooted, broken or cyclic."""
    return hierarchy.find_roots(
        _get_active_assignments(spark, data_dir, day), "employee_id", "manager_id"
    )


def reporting_line_rollup(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Roll up headcount, depth and salary over each manager's direct and indirect reports on ``day``."""
    totals = hierarchy.roll_up(
        _get_active_assignments(spark, data_dir, day),
        "employee_id",
        "manager_id",
        "salary",
    )
    return totals.toDF(
        "employee_id", "direct_reports", "total_reports", "levels_below", "total_salary"
    )


def duplicate_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee ids that belong to the same person, matching on name and birth date.

    Names are trimmed and compared case-insensitively. Matching is transitive: an id that appears under
    two names merges both clusters.
    """
    names = [
        nullif(lower(trim(name)), lit("")).alias(name)
        for name in employees.NAME_COLUMNS
    ]
    identities = read_input(spark, data_dir, "employee_feed").select(
        "employee_id", *names, parse_day_first_date("date_of_birth").alias("born")
    )
    return cluster_by_shared_values(
        identities, "employee_id", [*employees.NAME_COLUMNS, "born"]
    )
