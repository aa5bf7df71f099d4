"""Jobs that fit a model and score held-out rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlake.audit.reports import BUILD_KEYS, builds
from rosterlake.functions.columns import is_true
from rosterlake.functions.dates import timestamp_literal
from rosterlake.learning.durations import fit_duration_model
from rosterlake.learning.leavers import score_leaver_risk
from rosterlake.learning.matching import match_people
from rosterlake.learning.salaries import fit_salary_model
from rosterlake.plans.common import get_daily_runs
from rosterlake.session import materialize
from rosterlake.sources.inputs import read_input
from rosterlake.warehouse import employees


def salary_outlier_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2021, 1, 1)
) -> DataFrame:
    """Fit a salary model on assignments starting before ``cutoff`` and flag outliers among the rest.

    An outlier is under half or over twice the predicted salary, which global IQR bounds would often miss.
    """
    assignments = read_input(spark, data_dir, "job_assignments")
    before_cutoff = col("start_date") < lit(cutoff)
    model = fit_salary_model(
        assignments.where(before_cutoff), read_input(spark, data_dir, "job_titles")
    )
    expected_salary = col("expected_salary")
    is_outlier = is_true(
        ~col("salary").between(expected_salary / 2, expected_salary * 2)
    )
    return model.predict(assignments.where(~before_cutoff)).select(
        "assignment_id", "salary", expected_salary, is_outlier.alias("is_outlier")
    )


def run_duration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2022, 8, 1)
) -> DataFrame:
    """Fit a duration model on builds started before ``cutoff`` and flag slow builds among the rest.

    Only builds with one start, one end and no errors are used. A build is slow if it takes over
    three times the predicted duration.
    """
    clean_builds = materialize(
        builds(read_input(spark, data_dir, "audit_events"))
        .where(
            "starts = 1 and ends = 1 and errors = 0 and row_count is not null and duration_ms >= 1"
        )
        .select(*BUILD_KEYS, "row_count", "duration_ms", "started_at")
    )
    before_cutoff = col("started_at") < timestamp_literal(cutoff)
    predictions = fit_duration_model(clean_builds.where(before_cutoff)).predict(
        clean_builds.where(~before_cutoff)
    )
    is_slow = is_true(col("duration_ms") > col("expected_ms") * 3)
    return predictions.drop("started_at").withColumn("is_slow", is_slow)


def leaver_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score attrition risk for employees in the first extract; leavers are those absent from the latest."""
    runs = get_daily_runs(spark, data_dir, at_least_one=True)
    (first_run, first_extract), (_, latest_extract) = runs[0], runs[-1]
    current_employees = latest_extract.select(
        "employee_id", lit(False).alias("has_left")
    ).distinct()
    initial_employees = employees.build_staging_batch(
        first_extract.where(col("employee_id").isNotNull())
    )
    labelled = initial_employees.join(current_employees, "employee_id", "left").fillna(
        {"has_left": True}
    )
    return score_leaver_risk(labelled, first_run.execution_date)


def duplicate_person_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs of employee ids that may belong to the same person, for manual review."""
    return match_people(read_input(spark, data_dir, "employee_feed"))
