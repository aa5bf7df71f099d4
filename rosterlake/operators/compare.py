"""Key-based reconciliation of two sources, and change data capture between consecutive extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, inline, lag, lead, lit, struct, when

from rosterlake.functions.text import concat_matching_names
from rosterlake.sources.literals import inline_rows


def differing_fields(old: Column, new: Column, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, or null if none do."""
    return concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in columns}
    )


def reconcile(
    keys: Sequence[str], columns: Sequence[str], **sources: DataFrame
) -> DataFrame:
    """Compare ``columns`` of two named sources, each unique on ``keys``, using null-safe equality.

    ``status`` is ``only_<name>``, ``differs`` or ``match``, and ``differing_columns`` lists the mismatches.
    Each source's row is included as a struct column named after the source.
    """
    left_name, right_name = sources
    left, right = (
        df.select(*keys, struct("*").alias(name)) for name, df in sources.items()
    )
    in_both = col(left_name).isNotNull() & col(right_name).isNotNull()
    status = (
        when(col(right_name).isNull(), f"only_{left_name}")
        .when(col(left_name).isNull(), f"only_{right_name}")
        .when(col("differing_columns").isNotNull(), "differs")
        .otherwise("match")
    )
    differing_columns = when(
        in_both, differing_fields(col(left_name), col(right_name), columns)
    )
    joined = left.join(right, list(keys), "full")
    return joined.withColumn("differing_columns", differing_columns).withColumn(
        "status", status
    )


def build_run_calendar(
    spark: SparkSession, days: Sequence[date], day_col: str
) -> DataFrame:
    """Return one row per day with its ``previous_day`` and ``next_day``. ``days`` must be in ascending order."""
    rows = zip(days, [None, *days], [*days[1:], None])
    return inline_rows(spark, rows, f"{day_col} date, previous_day date, next_day date")


def capture_changes(
    extracts: DataFrame,
    keys: Sequence[str],
    day_col: str,
    days: Sequence[date],
    columns: Sequence[str],
) -> DataFrame:
    """Derive change events for each key from consecutive full extracts.

    ``extracts`` has one row per key and ``day_col``, and ``days`` lists all extract days in order. The
    ``change_type`` is ``joined``, ``returned``, ``left`` or ``changed``. A changed row also has its
    ``changed_columns``, and its ``old`` and ``new`` values as structs.
    """
    window = Window.partitionBy(*keys).orderBy(day_col)
    values = struct(*columns)
    sequenced = extracts.select(
        *keys,
        day_col,
        values.alias("new"),
        lag(values).over(window).alias("old"),
        lag(day_col).over(window).alias("_seen_before"),
        lead(day_col).over(window).alias("_seen_next"),
    ).join(build_run_calendar(extracts.sparkSession, days, day_col), day_col)

    def build_event(event_day_col: str, change_type: str) -> Column:
        return struct(
            col(event_day_col).alias(day_col), lit(change_type).alias("change_type")
        )

    upsert_event = (
        when(col("previous_day").isNull(), None)
        .when(col("_seen_before").isNull(), build_event(day_col, "joined"))
        .when(
            col("_seen_before") != col("previous_day"), build_event(day_col, "returned")
        )
        .when(col("old") != col("new"), build_event(day_col, "changed"))
    )
    delete_event = when(
        ~col("_seen_next").eqNullSafe(col("next_day")), build_event("next_day", "left")
    )
    is_changed = col("change_type") == "changed"
    details = {
        "changed_columns": differing_fields(col("old"), col("new"), columns),
        "old": col("old"),
        "new": col("new"),
    }
    return (
        sequenced.select(*keys, "old", "new", inline(array(upsert_event, delete_event)))
        .where(col("change_type").isNotNull())
        .withColumns({name: when(is_changed, value) for name, value in details.items()})
    )
