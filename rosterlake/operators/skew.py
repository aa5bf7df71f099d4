"""Hot key detection and salted joins for skewed data.

Keys are identified by hash. A collision only causes a non-hot key to be treated as hot, which adds
a little overhead but does not affect results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from rosterlake.functions.columns import sql_name
from rosterlake.session import materialize_with_count

HOT_KEY_ROWS_SETTING = "spark.rosterlake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# At 16 bytes each, this many hot keys are safe to broadcast. Larger sets use a shuffle join and
# rely on adaptive query execution (AQE) to split skewed partitions.
_MAX_BROADCAST_KEYS = 2_000_000
_SALT_BUCKETS_COLUMN = "_parts"
_SALT_COLUMN = "_salt"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the hot key threshold: the maximum rows per key to send to a single task."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that distributes a key's rows, even if they are exact duplicates.

    Unlike ``rand()``, it does not depend on the order in which a retried task reads its rows.
    """
    return xxhash64(spark_partition_id(), *df.columns)


@dataclass(frozen=True)
class HotKeys:
    """A materialized lookup of a table's hot keys (``_hash``) and salt bucket counts (``_parts``)."""

    hash_sql: str
    table: DataFrame

    def attach(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df`` to the hot keys: ``left_semi`` keeps hot key rows and ``left_anti`` the rest."""
        return df.join(self.table, expr(f"{self.hash_sql} = _hash"), how).drop("_hash")

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count ``_parts``, which is 1 for non-hot keys."""
        return self.attach(df, "left").fillna({_SALT_BUCKETS_COLUMN: 1})


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], fan_out: int = 1, max_rows: float = math.inf
) -> HotKeys | None:
    """Return the keys whose row count times ``fan_out`` exceeds ``spark.rosterlake.hotKeyRows``, if any.

    Runs one pre-aggregated count over the key columns, unless ``max_rows``, a known upper bound on
    rows per key, rules out hot keys. If ``keys`` is empty, all rows are treated as one key.
    """
    rows_per_bucket = max(hot_key_rows(df.sparkSession) // fan_out, 1)
    if max_rows <= rows_per_bucket:
        return None
    # Cast so that a key hashes identically in tables that store it with a different type.
    cast_keys = [
        f"try_cast({sql_name(key)} as {df.schema[key].dataType.simpleString()})"
        for key in keys
    ]
    hash_sql = f"xxhash64({', '.join(cast_keys) or 0})"
    counts = (
        df.groupBy(expr(f"{hash_sql} as _hash"))
        .count()
        .where(col("count") > rows_per_bucket)
    )
    num_buckets = ceil(col("count") / rows_per_bucket).alias(_SALT_BUCKETS_COLUMN)
    hot_keys_df, num_keys = materialize_with_count(counts.select("_hash", num_buckets))
    return (
        HotKeys(
            hash_sql,
            broadcast(hot_keys_df) if num_keys <= _MAX_BROADCAST_KEYS else hot_keys_df,
        )
        if num_keys
        else None
    )


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on key columns with the same names on both sides, preserving ``left``'s column order.

    ``how`` must be inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    renamed = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = " and ".join(
        f"{sql_name(key)} {equality_op} {sql_name(renamed[key])}" for key in keys
    )
    return left.join(right.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    fan_out: int = 1,
    max_rows: float = math.inf,
) -> DataFrame:
    """Run ``join_on_keys`` with salting, for a skewed ``left`` and a ``right`` with few rows per key.

    Each hot key in ``left``, including null, is split into salt buckets, and only that key's ``right``
    rows are replicated to each bucket. AQE cannot do this when ``right`` comes directly from an
    aggregate or a window, as it usually does. ``fan_out`` is the approximate number of rows each hot
    key row produces downstream, and ``max_rows`` is a known upper bound on rows per key.
    """
    hot_keys = find_hot_keys(left, keys, fan_out, max_rows)
    if hot_keys is None:
        return join_on_keys(left, right, keys, how, nulls_match=nulls_match)
    salted_left = hot_keys.with_parts(
        left.withColumn(_SALT_COLUMN, deterministic_salt(left))
    ).withColumn(_SALT_COLUMN, pmod(_SALT_COLUMN, _SALT_BUCKETS_COLUMN))
    replicated_right = hot_keys.with_parts(right).withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), col(_SALT_BUCKETS_COLUMN) - 1))
    )
    joined = join_on_keys(
        salted_left.drop(_SALT_BUCKETS_COLUMN),
        replicated_right.drop(_SALT_BUCKETS_COLUMN),
        [*keys, _SALT_COLUMN],
        how,
        nulls_match=nulls_match,
    )
    return joined.drop(_SALT_COLUMN)
