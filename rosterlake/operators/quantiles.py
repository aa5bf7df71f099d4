"""Quantiles and outlier detection using interquartile range (IQR) fences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    percentile_approx,
    when,
)

from rosterlake.functions.columns import is_true
from rosterlake.operators.ordered import add_running_aggregates
from rosterlake.operators.skew import join_on_keys
from rosterlake.session import materialize

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 1.5

# This accuracy limits a quantile's rank error to 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the count ``n`` and the named quantiles of each group's non-null values.

    Quantile p lies at position p * (n - 1) of the sorted values and is interpolated linearly.
    Spark's ``percentile`` collects a group's values in one task. To avoid that, this counts each
    distinct value and uses the cumulative counts to find the value at each rank.
    """
    non_null_df = df.where(col(column).isNotNull())
    counts = materialize(
        non_null_df.groupBy(*group_by, column).agg(count("*").alias("_count"))
    )
    # A group's total row has a null value, so it sorts first and the running max propagates n.
    totals = counts.groupBy(*group_by).agg(F.sum("_count").alias("n"))
    ranked = add_running_aggregates(
        counts.unionByName(totals, allowMissingColumns=True),
        group_by,
        [column],
        _below=(F.sum, coalesce("_count", lit(0))),
        n=(F.max, "n"),
    )

    def get_value_at(rank: Column) -> Column:
        contains_rank = (rank >= col("_below")) & (rank < col("_below") + col("_count"))
        return F.max(when(contains_rank, col(column).cast("double")))

    def interpolate(p: float) -> Column:
        position = (col("n") - 1) * p
        low = get_value_at(floor(position))
        high = get_value_at(ceil(position))
        return low + (high - low) * F.max(position - floor(position))

    return ranked.groupBy(*group_by).agg(
        coalesce(F.max("n"), lit(0)).alias("n"),
        *[interpolate(p).alias(name) for name, p in quantiles.items()],
    )


def sketched_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return aggregate expressions that estimate the quantiles from one bounded, mergeable sketch."""
    sketch = percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return [
        sketch[index].cast("double").alias(name) for index, name in enumerate(quantiles)
    ]


def approx_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Approximate ``exact_quantiles`` in a single pass that shuffles only sketches."""
    non_null_df = df.where(col(column).isNotNull())
    return non_null_df.groupBy(*group_by).agg(
        count("*").alias("n"), *sketched_quantiles(column, quantiles)
    )


def _iqr_fences(q1: Column, q3: Column, multiplier: float) -> tuple[Column, Column]:
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def flag_outliers(
    df: DataFrame,
    column: str,
    multiplier: float = IQR_MULTIPLIER,
    *,
    exact: bool = True,
) -> DataFrame:
    """Add the table-wide ``lower_fence`` and ``upper_fence`` and an ``is_outlier`` flag.

    An outlier lies strictly outside the fences. Nulls are never outliers.
    """
    quantile_fn = exact_quantiles if exact else approx_quantiles
    quartiles = quantile_fn(df, column, QUARTILES).first()
    lower, upper = _iqr_fences(
        *[lit(quartiles[name]).cast("double") for name in QUARTILES], multiplier
    )
    is_outlier = is_true(~col(column).between(lower, upper))
    return df.withColumns(
        {"lower_fence": lower, "upper_fence": upper, "is_outlier": is_outlier}
    )


def count_outliers(
    df: DataFrame,
    column: str,
    quartiles: DataFrame,
    group_by: Sequence[str],
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Add ``low_outliers`` and ``high_outliers`` counts to each group's row in ``quartiles``."""
    lower, upper = _iqr_fences(col("q1"), col("q3"), multiplier)
    return (
        join_on_keys(
            df.select(*group_by, column),
            materialize(quartiles),
            group_by,
            nulls_match=True,
        )
        .groupBy(*quartiles.columns)
        .agg(
            count_if(col(column) < lower).alias("low_outliers"),
            count_if(col(column) > upper).alias("high_outliers"),
        )
    )
