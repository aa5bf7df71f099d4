"""Deduplication of a table to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, row_number, struct

from rosterlake.functions.columns import ColumnOrName
from rosterlake.session import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key. Nulls rank highest; null keys form a group.

    End ``order_by`` with a tiebreaker if the result must be deterministic. Spark also applies the rank
    filter before the shuffle (``WindowGroupLimit``), so each input task shuffles only one row per key,
    regardless of skew.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc_nulls_first, order_by))
    return (
        df.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def deduplicate_and_drop_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key, dropping keys whose rows are not all identical."""
    row = struct(*df.columns)
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
        .where(col("_least") == col("_greatest"))
        .select("_least.*")
    )


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from a manually maintained lookup table without dropping or duplicating rows.

    The columns are null if the key is null, unmatched, or has conflicting lookup rows. Spark broadcasts
    the table if it is below the session's broadcast threshold, and otherwise splits skewed partitions.
    """
    return df.join(
        materialize(
            deduplicate_and_drop_conflicts(lookup_df, key).select(key, *columns)
        ),
        key,
        "left",
    )
