"""Employee attrition risk scoring based on tenure, age and record recency."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    when,
    xxhash64,
)

from rosterlake.session import materialize, run_concurrently
from rosterlake.sources.literals import inline_rows

NUM_FOLDS = 5
_REGULARIZATION = 1e-4
_TOLERANCE = 1e-3


def _build_features(today: date) -> list[Column]:
    """Build two features per date column: binned, log-scaled elapsed years and a null indicator."""
    features = []
    for column, bin_width in (
        ("hire_date", 0.05),
        ("date_of_birth", 0.2),
        ("record_date", 0.5),
    ):
        years = (
            greatest(datediff(lit(today), col(column).cast("date")), lit(0)) / 365.25
        )
        features += [
            F.round(log1p(years) / bin_width) * bin_width,
            col(column).isNull().cast("double"),
        ]
    return features


def score_leaver_risk(
    employees: DataFrame, today: date, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Score each employee's attrition ``risk`` from typed records with a ``has_left`` label.

    Employees are hashed into folds by id, and each fold is scored by a logistic regression trained on
    the other folds to prevent label leakage. Training uses counts per feature combination, so the
    training set does not grow with the number of employees.
    """
    features = _build_features(today)
    features_df = materialize(
        employees.select(
            "employee_id",
            "has_left",
            pmod(xxhash64("employee_id"), lit(num_folds)).alias("fold"),
            array(*features).alias("features"),
        )
    )
    feature_counts = materialize(
        features_df.groupBy("fold", "has_left", "features").count()
    )
    fit_tasks = [
        partial(_fit, feature_counts.where(col("fold") != fold), len(features))
        for fold in range(num_folds)
    ]
    log_odds = coalesce(
        *[
            when(col("fold") == fold, _log_odds(model))
            for fold, model in enumerate(
                run_concurrently(employees.sparkSession, *fit_tasks)
            )
        ]
    )
    return features_df.select(
        "employee_id", "has_left", (1 / (1 + exp(-log_odds))).alias("risk")
    )


def _fit(feature_counts: DataFrame, num_features: int) -> LogisticRegressionModel:
    """Fit a logistic regression weighted by ``count``.

    Add-one smoothing of both classes keeps the fit well defined for any number of employees.
    """
    smoothing_df = inline_rows(
        feature_counts.sparkSession,
        [(label, [0.0] * num_features, 1) for label in (False, True)],
        "has_left boolean, features array<double>, count bigint",
    )
    training_df = smoothing_df.unionByName(feature_counts.drop("fold")).select(
        col("has_left").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
        "count",
    )
    return LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=_TOLERANCE
    ).fit(training_df)


def _log_odds(model: LogisticRegressionModel) -> Column:
    terms = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))
