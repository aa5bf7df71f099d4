"""Regression model for expected build durations.

Each warehouse model has a fixed overhead and a per-row cost, and each schema has a scaling factor.
Regressions are fitted to median durations per row count bucket, so the slow outliers being detected
do not skew the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    log2,
    percentile_approx,
    try_divide,
    when,
)

from rosterlake.session import materialize

# Prior weight, in builds, used to shrink each schema's factor towards the average.
_PRIOR_BUILDS = 20


def _size() -> Column:
    return greatest(col("row_count"), lit(0)).cast("double")


def _linear_prediction() -> Column:
    return greatest(col("overhead_ms") + col("ms_per_row") * _size(), col("floor_ms"))


@dataclass(frozen=True)
class DurationModel:
    """Regression coefficients and schema factors. ``typical_ms`` is ``None`` without training data."""

    lines: DataFrame
    schemas: DataFrame
    typical_ms: float | None

    def predict(self, builds: DataFrame) -> DataFrame:
        """Add ``expected_ms``, falling back to the global median duration for unseen models."""
        baseline_ms = coalesce(
            _linear_prediction(), lit(self.typical_ms).cast("double")
        )
        return (
            builds.join(self.lines, "model_name", "left")
            .join(self.schemas, "schema_name", "left")
            .select(
                *builds.columns,
                (baseline_ms * coalesce("factor", lit(1))).alias("expected_ms"),
            )
        )


def fit_duration_model(builds: DataFrame) -> DurationModel:
    """Fit the model to builds with ``model_name``, ``schema_name``, ``row_count`` and ``duration_ms``."""
    size_buckets = builds.groupBy("model_name", floor(log2(_size() + 1) * 2)).agg(
        count("*").alias("n"),
        avg(_size()).alias("rows"),
        percentile_approx("duration_ms", 0.5).cast("double").alias("ms"),
    )
    coefficients = materialize(_fit_linear_models(size_buckets))

    median_log_ratio = percentile_approx(
        log(col("duration_ms") / _linear_prediction()), 0.5
    )
    shrinkage_weight = count("*") / (count("*") + _PRIOR_BUILDS)
    schema_factors = materialize(
        builds.join(coefficients, "model_name")
        .groupBy("schema_name")
        .agg(exp(median_log_ratio * shrinkage_weight).alias("factor"))
    )
    global_median_ms = builds.agg(percentile_approx("duration_ms", 0.5)).first()[0]
    return DurationModel(coefficients, schema_factors, global_median_ms)


def _fit_linear_models(size_buckets: DataFrame) -> DataFrame:
    """Fit weighted least squares per model to minimize relative error, with a non-negative slope."""
    avg_rows, median_ms = col("rows"), col("ms")
    weight = col("n") / (median_ms * median_ms)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    variance = weighted_mean(avg_rows * avg_rows) - weighted_mean(
        avg_rows
    ) * weighted_mean(avg_rows)
    covariance = weighted_mean(avg_rows * median_ms) - weighted_mean(
        avg_rows
    ) * weighted_mean(median_ms)
    slope = greatest(when(count("*") > 1, try_divide(covariance, variance)), lit(0.0))
    return size_buckets.groupBy("model_name").agg(
        slope.alias("ms_per_row"),
        (weighted_mean(median_ms) - slope * weighted_mean(avg_rows)).alias(
            "overhead_ms"
        ),
        (F.min(median_ms) / 2).alias("floor_ms"),
    )
