"""Incremental load strategies for applying a batch to a table.

Each strategy has a DataFrame transformation and a loader that writes to a ``PersistentTable``. A load
creates the table if it does not exist and otherwise rewrites only the partitions the batch affects,
so a table loaded by key must be partitioned by a value derived from that key. Loads read the batch
more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from rosterlake.functions.columns import all_not_null, is_true
from rosterlake.functions.dates import timestamp_literal
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.skew import join_on_keys, salted_join
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import PersistentTable


class DuplicateKeyError(ValueError):
    """Raised when a batch contains more than one row for a merge key."""


def require_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if the batch has duplicate keys, ignoring keys that contain nulls."""
    duplicates = (
        batch.where(all_not_null(keys)).groupBy(*keys).count().where("count > 1")
    )
    if examples := duplicates.orderBy(*keys).take(1):
        raise DuplicateKeyError(
            f"The batch repeats keys, such as {examples[0].asDict()}"
        )


def merge(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing matched rows in full and inserting the rest.

    Keys must be unique on both sides. Keys that contain nulls never match. With ``newer_by``, a row is
    replaced only if the batch row is strictly greater in those columns, with nulls ordered first. If
    the batch is small enough to broadcast, the target is scanned without a shuffle.
    """
    has_key = all_not_null(keys)
    keyed_target = target.where(has_key)
    batch_keys = batch.select(*keys)
    unchanged = join_on_keys(keyed_target, batch_keys, keys, "left_anti").unionByName(
        target.where(~has_key)
    )
    if not newer_by:
        return unchanged.unionByName(batch)
    matched = join_on_keys(keyed_target, batch_keys, keys, "left_semi").withColumn(
        "_stored", lit(True)
    )
    candidates = matched.unionByName(
        batch.where(has_key).withColumn("_stored", lit(False))
    )
    latest = latest_per_key(candidates, keys, [struct(*newer_by, "_stored")]).drop(
        "_stored"
    )
    return unchanged.unionByName(latest).unionByName(batch.where(~has_key))


def delete_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    unique_keys: bool = False,
) -> DataFrame:
    """Delete the target rows whose key appears in the batch, then insert the whole batch.

    Either side may have duplicate keys. If keys are known to be unique, set ``unique_keys`` to skip
    hot key detection. Keys that contain nulls never match.
    """
    if unique_keys:
        return join_on_keys(target, batch.select(*keys), keys, "left_anti").unionByName(
            batch
        )
    return salted_join(
        target, batch.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(batch)


def filter_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target, using null-safe equality."""
    return salted_join(
        batch, target.select(*keys).distinct(), keys, "left_anti", nulls_match=True
    )


def apply_batch(
    table: PersistentTable,
    batch: DataFrame,
    strategy: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    add_columns: bool = False,
    full_refresh: bool = False,
    load_id: str | None = None,
) -> None:
    """Write ``strategy(existing rows, batch)``, or just the batch on an initial load or full refresh.

    New batch columns are ignored unless ``add_columns`` enables schema evolution. Table columns missing
    from the batch are kept and set to null in the batch rows.
    """
    if table.has_load(load_id):
        return
    if full_refresh or not table.exists():
        table.replace(batch, load_id=load_id)
        return
    partitions = table.partitions_of(batch)
    schema = table.schema_for(batch, add_columns)
    table.replace(
        strategy(table.read(partitions).to(schema), batch.to(schema)),
        partitions,
        load_id=load_id,
    )


def merge_into(
    table: PersistentTable,
    batch: DataFrame,
    keys: Sequence[str],
    newer_by: Sequence[str] = (),
    **options,
) -> None:
    """Upsert a batch into a table, rejecting duplicate keys. See ``apply_batch`` for options."""
    require_unique_keys(batch, keys)
    apply_batch(table, batch, partial(merge, keys=keys, newer_by=newer_by), **options)


def delete_insert_into(
    table: PersistentTable,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    unique_keys: bool = False,
    **options,
) -> None:
    """Apply ``delete_insert`` to a table in a single load. See ``apply_batch`` for options."""
    apply_batch(
        table,
        batch,
        partial(delete_insert, keys=keys, unique_keys=unique_keys),
        **options,
    )


def append_unseen(
    table: PersistentTable,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    load_id: str | None = None,
) -> None:
    """Append the batch rows whose key is not yet in the table. Existing rows are never rewritten."""
    if table.has_load(load_id):
        return
    if table.exists():
        batch = filter_new_rows(table.read(table.partitions_of(batch)), batch, keys)
    table.append(batch, load_id=load_id)


def append_deduplicated(
    table: PersistentTable, batch: DataFrame, id_col: str, *, load_id: str | None = None
) -> None:
    """Deduplicate the batch on the non-null ``id_col`` and append the rows not yet in the table."""
    if table.has_load(load_id):
        return
    new_rows = batch.dropDuplicates([id_col])
    if table.exists():
        existing_ids = table.read(table.partitions_of(batch)).select(id_col)
        new_rows = join_on_keys(new_rows, existing_ids, [id_col], "left_anti")
    table.append(new_rows, load_id=load_id)


def overwrite_date_range(
    table: PersistentTable,
    batch: DataFrame,
    date_col: str,
    start_date: date,
    end_date: date,
) -> None:
    """Overwrite ``start_date`` through ``end_date`` (inclusive) of an existing table with ``batch``.

    Outside the range, existing rows are kept and batch rows are ignored. If the table is partitioned,
    it must be partitioned by ``date_col``.
    """
    if end_date < start_date:
        raise ValueError(f"The range from {start_date} to {end_date} is empty")
    table.recover()
    in_range = is_true(col(date_col).between(start_date, end_date))
    days = [
        (start_date + timedelta(days=offset),)
        for offset in range((end_date - start_date).days + 1)
    ]
    partitions = table.partitions_of(inline_rows(table.spark, days, f"{date_col} date"))
    table.replace(
        table.read(partitions).where(~in_range).unionByName(batch.where(in_range)),
        partitions,
    )


def purge_expired(
    table: PersistentTable, timestamp_col: str, now: datetime, days: int
) -> None:
    """Delete the rows whose timestamp is null or earlier than ``now`` minus ``days``.

    Only partitions that contain expired rows are read in full and rewritten.
    """
    table.recover()
    timestamp = col(timestamp_col)
    cutoff = timestamp_literal(now - timedelta(days=days))
    partitions = table.partitions_of(
        table.read().where(timestamp.isNull() | (timestamp < cutoff))
    )
    if partitions != []:
        table.replace(table.read(partitions).where(timestamp >= cutoff), partitions)
