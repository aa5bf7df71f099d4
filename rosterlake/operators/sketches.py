"""Profiling with fixed-size sketches, for tables too large to shuffle every value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    struct,
    when,
)

from rosterlake.functions.columns import ColumnOrName, sql_name
from rosterlake.functions.dates import month_index, start_of_month
from rosterlake.operators.profiling import aggregate_per_column

# A HyperLogLog sketch of 2**14 registers takes 16 kB and has a standard error of 0.8%. Values are
# hashed first because the sketch supports few types and would skip empty strings.
_HLL_SKETCH_SQL = "hll_sketch_agg(if({0} is null, null, xxhash64({0})), 14)"


def profile_cardinality(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return exact row counts and approximate distinct and duplicate counts for each column."""
    profile = aggregate_per_column(
        df,
        columns or df.columns,
        row_count="count(*)",
        non_null_count="count({0})",
        approx_distinct="least(count({0}), hll_sketch_estimate("
        + _HLL_SKETCH_SQL
        + "))",
    )
    return profile.withColumn(
        "approx_duplicates", col("row_count") - col("approx_distinct")
    )


def estimate_distinct_by_month(
    df: DataFrame, column: str, date_col: ColumnOrName, trailing_months: int = 12
) -> DataFrame:
    """Count ``records`` and estimate distinct values (``in_month``, ``trailing``, ``to_date``) by month.

    The table is scanned once to build one sketch per month. Multi-month estimates merge those sketches.
    """
    monthly = df.groupBy(start_of_month(date_col).alias("month")).agg(
        count("*").alias("records"),
        expr(_HLL_SKETCH_SQL.format(sql_name(column))).alias("_sketch"),
    )
    window = Window.orderBy(month_index("month"))

    def estimate_since(offset: int) -> Column:
        merged = hll_union_agg("_sketch").over(window.rangeBetween(offset, 0))
        return hll_sketch_estimate(merged)

    return monthly.select(
        "month",
        "records",
        hll_sketch_estimate("_sketch").alias("in_month"),
        estimate_since(1 - trailing_months).alias("trailing"),
        estimate_since(Window.unboundedPreceding).alias("to_date"),
    )


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Return each ``value`` whose frequency, ``rows / non_null_rows``, is at least ``min_support``.

    The first pass uses ``2 / min_support`` counters (Karp, Shenker and Papadimitriou, 2003) and has no
    false negatives. The second counts only those candidates, so neither shuffles the other values.
    """
    values = df.select(col(column).alias("value")).where(col("value").isNotNull())
    candidates = values.freqItems(["value"], min_support / 2).first()[0]
    candidate = when(col("value").isin(candidates), col("value")).alias("value")
    counts = values.groupBy(candidate).agg(count("*").alias("rows"))
    return (
        counts.agg(
            collect_list(struct("value", "rows")).alias("_counts"),
            F.sum("rows").alias("non_null_rows"),
        )
        .select(inline("_counts"), "non_null_rows")
        .where(
            col("value").isNotNull()
            & (col("rows") / col("non_null_rows") >= min_support)
        )
    )
