"""Exact table and column profiles. Each scans its table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sequence,
)

from rosterlake.functions.columns import (
    ColumnOrName,
    all_not_null,
    is_true,
    sql_name,
    to_sql_literal,
)
from rosterlake.functions.dates import day_of
from rosterlake.functions.numbers import percentage

MAX_NULL_PERCENTAGE = 5


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = (), **metrics: str
) -> DataFrame:
    """Return one row per group and ``column_name`` with the named aggregates.

    Each metric is a SQL aggregate expression with ``{0}`` as the placeholder for the column.
    """

    def build_struct_sql(column: str) -> str:
        fields = [
            f"{sql.format(sql_name(column))} as {name}" for name, sql in metrics.items()
        ]
        return f"struct({to_sql_literal(column)} as column_name, {', '.join(fields)})"

    results = expr(f"array({', '.join(map(build_struct_sql, columns))}) as _results")
    return df.groupBy(*group_by).agg(results).select(*group_by, inline("_results"))


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count in ``cnt``."""
    return df.agg(count("*").alias("cnt"))


def daily_row_counts(df: DataFrame, timestamp_col: ColumnOrName) -> DataFrame:
    """Return the row count ``cnt`` per ``load_date``, zero-filling gaps between the first and last."""
    counts = df.groupBy(day_of(timestamp_col).alias("load_date")).agg(
        count("*").alias("cnt")
    )
    date_spine = df.agg(
        sequence(F.min(day_of(timestamp_col)), F.max(day_of(timestamp_col))).alias(
            "days"
        )
    )
    zero_counts = date_spine.select(
        explode("days").alias("load_date"), lit(0).alias("cnt")
    )
    return (
        counts.unionByName(zero_counts)
        .groupBy("load_date")
        .agg(F.sum("cnt").alias("cnt"))
    )


def compare_row_counts(
    first_df: DataFrame, second_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``first_rows``, ``second_rows`` and their signed difference ``row_diff`` per group."""
    combined = first_df.select(*group_by, lit(True).alias("_first")).unionByName(
        second_df.select(*group_by, lit(False).alias("_first"))
    )
    counts = combined.groupBy(*group_by).agg(
        count_if("_first").alias("first_rows"),
        count_if(~col("_first")).alias("second_rows"),
    )
    return counts.withColumn("row_diff", col("first_rows") - col("second_rows"))


def profile_nulls(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    group_by: Sequence[str] = (),
    threshold: float = MAX_NULL_PERCENTAGE,
) -> DataFrame:
    """Count rows and nulls per group and column, flagging rounded null percentages over ``threshold``."""
    columns = columns or [name for name in df.columns if name not in group_by]
    counts = aggregate_per_column(
        df, columns, group_by, row_count="count(*)", null_count="count(*) - count({0})"
    )
    null_pct = percentage("null_count", "row_count")
    return counts.withColumns(
        {"null_percentage": null_pct, "over_limit": is_true(null_pct > threshold)}
    )


def column_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the minimum, maximum, mean and counts of each numeric column."""
    return aggregate_per_column(
        df,
        columns,
        min_value="double(min({0}))",
        max_value="double(max({0}))",
        avg_value="avg(double({0}))",
        total_count="count(*)",
        non_null_count="count({0})",
    )


def profile_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row of uniqueness metrics for ``keys``.

    ``duplicate_count`` counts every row with a null in its key as a duplicate, whereas
    ``duplicates_nulls_as_values`` treats null like any other value.
    """
    total_rows = coalesce(F.sum("_rows"), lit(0))
    distinct_keys = count_if(all_not_null(keys))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .agg(
            total_rows.alias("row_count"),
            distinct_keys.alias("distinct_keys"),
            (total_rows - distinct_keys).alias("duplicate_count"),
            (total_rows - count("*")).alias("duplicates_nulls_as_values"),
        )
    )
