"""SCD Type 2 history, maintained by comparing the source with the open versions on each run.

=============  ==================================  ================================================
Open version   Source row                          Result
=============  ==================================  ================================================
none           present                             open one at ``updated_at``, or at ``clock``
                                                   if that would overlap a closed version
present        ``updated_at`` after its start      close it and open another at ``updated_at``
present        ``updated_at`` not after its start  no change, even if attributes differ
present        absent                              with hard deletes, close it at ``clock``
=============  ==================================  ================================================

``clock`` is the run timestamp. Each version also stores ``state``, which records why it was closed,
and ``opened_at``, the timestamp of the run that opened it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lead,
    lit,
    raise_error,
    struct,
    when,
)

from rosterlake.functions.columns import all_not_null
from rosterlake.functions.keys import surrogate_key
from rosterlake.sources.tables import Partitioning, PersistentTable

OPEN = "open"
SUPERSEDED = "superseded"
DELETED = "deleted"
METADATA_COLUMNS = ("opened_at", "state")

# Partitioning by state means closed versions are written once and runs never read superseded ones.
STATE_PARTITIONING = Partitioning("state", "state")


def _with_scd_id(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    trailing_cols = ("updated_at", "valid_from", "valid_to", *METADATA_COLUMNS)
    scd_id = surrogate_key(*keys, "valid_from").alias("scd_id")
    return versions.select(
        *[name for name in versions.columns if name not in trailing_cols],
        scd_id,
        *trailing_cols,
    )


def _validate_source(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the source with a check that fails the job on a null key or ``updated_at``."""
    error = raise_error("A snapshot row lacks its key or updated_at")
    is_valid = all_not_null([*keys, "updated_at"])
    return source.withColumn(
        "updated_at", when(is_valid, col("updated_at")).otherwise(error)
    )


def _open_version_columns(valid_from: Column, clock: Column) -> dict[str, Column]:
    null_timestamp = lit(None).cast("timestamp_ntz")
    return {
        "valid_from": valid_from,
        "opened_at": clock,
        "valid_to": null_timestamp,
        "state": lit(OPEN),
    }


def build_initial_snapshot(
    source: DataFrame, keys: Sequence[str], clock: Column
) -> DataFrame:
    """Build a new history with an open version for every source row."""
    return _with_scd_id(
        _validate_source(source, keys).withColumns(
            _open_version_columns(col("updated_at"), clock)
        ),
        keys,
    )


def merge_open_versions(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clock: Column,
    *,
    hard_deletes: bool = False,
) -> DataFrame:
    """Merge the source into the open versions, returning the unchanged, newly closed and new versions.

    ``source`` must have one row per key; a null in the key or in ``updated_at`` is an error. Use
    ``hard_deletes`` only if the source is a full extract. A version never closes before it starts.
    """
    value_cols = [name for name in source.columns if name not in keys]
    state = col("state")
    version = struct(*value_cols, "valid_from", "opened_at")
    current = history.where(state == OPEN).select(*keys, version.alias("_held"))
    incoming = _validate_source(source, keys).select(
        *keys, struct(*value_cols).alias("_offered")
    )
    # For a key with no open version, the latest valid_to always belongs to a deleted version.
    closed = (
        history.where(state == DELETED)
        .groupBy(*keys)
        .agg(F.max("valid_to").alias("_closed_at"))
    )

    old, new = col("_held"), col("_offered")
    is_newer = new["updated_at"] > old["valid_from"]
    closes_at = when(is_newer, new["updated_at"])
    if hard_deletes:
        closes_at = closes_at.when(new.isNull(), greatest(clock, old["valid_from"]))
    overlaps_closed = old.isNull() & (new["updated_at"] < col("_closed_at"))
    opens_at = when(overlaps_closed, clock).otherwise(new["updated_at"])
    new_version = new
    for name, value in _open_version_columns(opens_at, clock).items():
        new_version = new_version.withField(name, value)
    new_state = (
        when(closes_at.isNull(), OPEN).when(is_newer, SUPERSEDED).otherwise(DELETED)
    )
    versions = array(
        old.withField("valid_to", closes_at).withField("state", new_state),
        when(old.isNull() | is_newer, new_version),
    )
    return _with_scd_id(
        incoming.join(closed, list(keys), "left")
        .join(current, list(keys), "full")
        .select(*keys, inline(versions))
        .where(col("valid_from").isNotNull()),
        keys,
    )


def apply_snapshot(
    table: PersistentTable,
    source: DataFrame,
    keys: Sequence[str],
    clock: Column,
    *,
    hard_deletes: bool = False,
    load_id: str | None = None,
) -> None:
    """Apply a snapshot to a history table, committing closed and new versions together.

    The table must be partitioned by ``STATE_PARTITIONING``.
    """
    if table.partition_by != STATE_PARTITIONING:
        raise ValueError(
            f"The history at {table.path} is not partitioned into open and closed"
        )
    if table.has_load(load_id):
        return
    if not table.exists():
        table.replace(build_initial_snapshot(source, keys, clock), load_id=load_id)
        return
    versions = merge_open_versions(
        table.read(), source, keys, clock, hard_deletes=hard_deletes
    )
    table.replace(versions, [OPEN], load_id=load_id)


def find_deletion_periods(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per deletion of a key, with ``deleted_at`` and, if it reappeared, ``returned_at``.

    Both come from version boundaries, so ``returned_at`` can precede ``deleted_at`` for a
    future-dated record.
    """
    window = Window.partitionBy(*keys).orderBy(
        "opened_at", col("state") == OPEN, "valid_from"
    )
    with_returned_at = history.withColumn(
        "returned_at", lead("valid_from").over(window)
    )
    deleted = with_returned_at.where(col("state") == DELETED)
    return deleted.select(*keys, col("valid_to").alias("deleted_at"), "returned_at")
