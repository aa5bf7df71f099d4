"""Log-linear model of the expected salary for a job.

The model is log(salary) = job title + department + growth per year. It is fitted by aggregation, so
it takes two scans of the assignments regardless of the number of titles and departments.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    regr_sxx,
    regr_sxy,
    try_divide,
    unix_date,
    when,
)

from rosterlake.operators.dedupe import look_up
from rosterlake.session import materialize

# Salaries that differ from their title's median by more than this factor, such as monthly amounts
# or amounts in cents, are treated as errors and excluded from the fit.
_OUTLIER_FACTOR = 3

# Weight, in assignments, of the prior that shrinks department effects and growth toward zero.
_PRIOR_ROWS = 2

_MAX_LOG_SALARY = math.log(2**63)


def _start_year() -> Column:
    return unix_date("start_date") / 365.25


def _weighted_mean(value: Column, prior_rows: int = 0) -> Column:
    return try_divide(F.sum(col("n") * value), F.sum("n") + prior_rows)


@dataclass(frozen=True)
class SalaryModel:
    """Fitted effects on log salary. ``overall`` is ``None`` if there was no usable training data."""

    growth: float
    overall: float | None
    titles: DataFrame
    levels: DataFrame
    departments: DataFrame
    job_titles: DataFrame

    def predict(self, assignments: DataFrame) -> DataFrame:
        """Add ``expected_salary``. Unseen titles fall back to the job level effect, then to ``overall``."""
        job_effect = coalesce(
            "title_effect", "level_effect", lit(self.overall).cast("double")
        )
        log_salary = (
            job_effect
            + coalesce("department_effect", lit(0))
            + _start_year() * self.growth
        )
        clamped = greatest(least(log_salary, lit(_MAX_LOG_SALARY)), lit(0))
        expected = when(job_effect.isNotNull(), exp(clamped))
        return (
            look_up(assignments, self.job_titles, "job_title_id", ["job_level"])
            .join(self.titles, "job_title_id", "left")
            .join(self.levels, "job_level", "left")
            .join(self.departments, "department_id", "left")
            .select(*assignments.columns, expected.alias("expected_salary"))
        )


def fit_salary_model(assignments: DataFrame, job_titles: DataFrame) -> SalaryModel:
    """Fit the model to the assignments that have a positive salary."""
    moments = _aggregate_moments(assignments)
    # Estimate growth within each title and department so changes in the job mix do not confound it.
    pooled = moments.agg(
        (F.sum("co_spread") / (F.sum("spread") + _PRIOR_ROWS)).alias("growth"),
        _weighted_mean(col("pay")).alias("pay"),
        _weighted_mean(col("year")).alias("year"),
    ).first()
    growth = pooled.growth or 0.0
    intercept = None if pooled.pay is None else pooled.pay - growth * pooled.year

    detrended_pay = col("pay") - col("year") * growth
    initial_title_effects = moments.groupBy("job_title_id").agg(
        _weighted_mean(detrended_pay).alias("rough")
    )
    department_effects = materialize(
        moments.join(initial_title_effects, "job_title_id")
        .groupBy("department_id")
        .agg(
            _weighted_mean(detrended_pay - col("rough"), _PRIOR_ROWS).alias(
                "department_effect"
            )
        )
    )
    job_moments = look_up(moments, job_titles, "job_title_id", ["job_level"]).join(
        department_effects, "department_id", "left"
    )
    effect = _weighted_mean(detrended_pay - coalesce("department_effect", lit(0)))
    title_effects = materialize(
        job_moments.groupBy("job_title_id").agg(effect.alias("title_effect"))
    )
    level_effects = materialize(
        job_moments.groupBy("job_level").agg(effect.alias("level_effect"))
    )
    return SalaryModel(
        growth, intercept, title_effects, level_effects, department_effects, job_titles
    )


def _aggregate_moments(assignments: DataFrame) -> DataFrame:
    """Compute moments of log salary and start year per title and department, excluding outliers."""
    log_salaries = assignments.where(col("salary") > 0).select(
        "job_title_id",
        "department_id",
        log("salary").alias("pay"),
        _start_year().alias("year"),
    )
    medians = materialize(
        log_salaries.groupBy(col("job_title_id").alias("title")).agg(
            percentile_approx("pay", 0.5).alias("median")
        )
    )
    return materialize(
        log_salaries.join(medians, col("job_title_id").eqNullSafe(col("title")))
        .where(F.abs(col("pay") - col("median")) <= math.log(_OUTLIER_FACTOR))
        .groupBy("job_title_id", "department_id")
        .agg(
            count("*").alias("n"),
            avg("pay").alias("pay"),
            avg("year").alias("year"),
            regr_sxx("pay", "year").alias("spread"),
            regr_sxy("pay", "year").alias("co_spread"),
        )
    )
