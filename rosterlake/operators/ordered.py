"""Skew-tolerant window computations over groups of any size.

A window processes each group in a single task, so only non-hot groups use a plain window. Hot groups
are range-partitioned into consecutive slices that are computed independently, with a few rows
carrying over the state each slice needs from earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_first,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from rosterlake.functions.columns import ColumnOrName, all_not_null, as_column
from rosterlake.operators.skew import find_hot_keys, deterministic_salt
from rosterlake.session import materialize

AggregateFn = Callable[[ColumnOrName], Column]

_SLICE_COLUMN = "_slice"


def _split_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-hot groups, and those of hot groups with a slice ID (``None`` if none)."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    non_hot_df = df.where(lit(False))
    hot_df = df.withColumn(_SLICE_COLUMN, deterministic_salt(df))
    if keys:
        non_hot_df = hot_keys.attach(df, "left_anti")
        hot_df = hot_keys.attach(hot_df, "left_semi")
    num_slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = hot_df.repartitionByRange(
        num_slices, *keys, *order_by, _SLICE_COLUMN
    )
    # Each job resamples the range boundaries, so materialize to keep the slice IDs stable.
    return non_hot_df, materialize(
        repartitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: tuple[AggregateFn, ColumnOrName],
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    Each keyword names a new column and pairs ``F.sum``, ``F.min`` or ``F.max`` with the value to
    aggregate. The first row of a group gets null. Ties in ``order_by`` are ordered arbitrarily.
    """

    def accumulate(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {name: aggregates[name][0](name).over(preceding) for name in aggregates}
        )

    with_values = df.withColumns(
        {name: as_column(value) for name, (_, value) in aggregates.items()}
    )
    non_hot_df, hot_df = _split_hot_groups(with_values, keys, order_by)
    result = accumulate(non_hot_df, Window.partitionBy(*keys).orderBy(*order_by))
    if hot_df is None:
        return result

    per_slice = hot_df.groupBy(*keys, _SLICE_COLUMN).agg(
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
    )
    carry_over = accumulate(per_slice, Window.partitionBy(*keys).orderBy(_SLICE_COLUMN))
    seeded = hot_df.unionByName(
        carry_over.withColumn("_handover", lit(True)), allowMissingColumns=True
    )
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(
        asc_nulls_last("_handover"), *order_by
    )
    hot_result = accumulate(seeded, slice_window).where(col("_handover").isNull())
    return result.unionByName(hot_result.drop(_SLICE_COLUMN, "_handover"))


def add_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    num_rows: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, an array of the non-null values from up to ``num_rows`` preceding rows.

    ``order_by`` must be unique within each group.
    """

    def collect_preceding(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumn(
            output_col, collect_list(value).over(window.rowsBetween(-num_rows, -1))
        )

    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    non_hot_df, hot_df = _split_hot_groups(df, keys, order_by)
    result = collect_preceding(non_hot_df, group_window)
    if hot_df is None:
        return result

    # Only a slice's first rows depend on earlier slices, and only on the last rows of those slices.
    unordered_slice_window = Window.partitionBy(*keys, _SLICE_COLUMN)
    slice_window = unordered_slice_window.orderBy(*order_by)
    position = row_number().over(slice_window)
    flagged = hot_df.withColumns(
        {
            "_head": position <= num_rows,
            "_tail": position > count("*").over(unordered_slice_window) - num_rows,
        }
    )
    non_head_rows = collect_preceding(flagged, slice_window).where(~col("_head"))
    head_rows = collect_preceding(
        flagged.where(col("_head") | col("_tail")), group_window
    ).where("_head")
    return result.unionByName(
        non_head_rows.unionByName(head_rows).drop(_SLICE_COLUMN, "_head", "_tail")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: ColumnOrName,
    right_time: str,
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its time.

    With ``forward``, match the earliest row at or after it instead. Ties on time go to the greatest
    ``right`` row by the remaining columns, or the least with ``forward``. Null keys and times never
    match, and unmatched rows get nulls.

    Both sides are sorted into one timeline and matches are propagated with a running aggregate, so the
    work is linear in the row count regardless of key skew.
    """
    right_cols = [
        right_time,
        *[name for name in right.columns if name not in (*keys, right_time)],
    ]
    candidates = right.where(all_not_null([*keys, right_time])).select(
        *keys, col(right_time).alias("_time"), struct(*right_cols).alias("_offer")
    )
    timeline = left.withColumn("_time", as_column(left_time)).unionByName(
        candidates, allowMissingColumns=True
    )
    is_left = col("_offer").isNull()
    order_by = [desc_nulls_first("_time") if forward else asc("_time"), is_left]
    matched = add_running_aggregates(
        timeline, keys, order_by, _match=(F.min if forward else F.max, "_offer")
    )
    return matched.where(is_left).select(*left.columns, "_match.*")
