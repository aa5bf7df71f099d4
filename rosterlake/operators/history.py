"""Slowly changing dimension (SCD) Type 2 history built from effective-dated records.

A *record* has a key, a ``valid_from`` and a tiebreaker. A *version* is the record with the greatest
tiebreaker for its key and ``valid_from``. It is valid until ``valid_to`` (exclusive), which is null
for the latest version.

A hot key's records are deduplicated to versions before any window runs over the whole key. At daily
granularity, its window is therefore bounded by the number of days, even if the key has most of the records.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from rosterlake.functions.columns import ColumnOrName, all_of, all_not_null, as_column
from rosterlake.functions.dates import start_of_day, timestamp_literal
from rosterlake.operators.dedupe import latest_per_key
from rosterlake.operators.ordered import as_of_join
from rosterlake.operators.skew import HotKeys, find_hot_keys, join_on_keys, salted_join
from rosterlake.session import materialize
from rosterlake.sources.tables import Partitioning, PersistentTable

# Broadcast a batch's keys up to roughly this count, to avoid shuffling the versions of unaffected keys.
_FEW_KEYS = 100_000
# A lookup sorts and buffers a key's records, so each counts as this many rows in hot key detection.
_LOOKUP_WEIGHT = 10


class BatchProfile(NamedTuple):
    """Statistics for planning a merge: hot keys, approximate key count and earliest ``valid_from``."""

    hot: HotKeys | None
    key_count: int
    earliest: Column


def version_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over each key's versions, ordered by ``valid_from``."""
    return Window.partitionBy(*keys).orderBy("valid_from")


def _versions(records: DataFrame, keys: Sequence[str], tiebreaker: str) -> DataFrame:
    return latest_per_key(records, [*keys, "valid_from"], [tiebreaker])


def _profile_batch(records: DataFrame, keys: Sequence[str]) -> BatchProfile:
    """Collect batch statistics in the same pass that detects hot keys."""
    # Spark prunes an empty stage along with its observed metrics. Adding one all-null row prevents that.
    null_row = records.sparkSession.range(1, numPartitions=1).select()
    key_dates = records.select(*keys, "valid_from").unionByName(
        null_row, allowMissingColumns=True
    )
    observed = key_dates.observe(
        observation := Observation(),
        approx_count_distinct(xxhash64(*keys)).alias("key_count"),
        # Cast to string so the timestamp is not converted to the driver's local time zone.
        F.min("valid_from").cast("string").alias("earliest"),
    )
    hot_keys = find_hot_keys(observed, keys)
    earliest = lit(observation.get["earliest"]).cast(
        records.schema["valid_from"].dataType
    )
    return BatchProfile(hot_keys, observation.get["key_count"], earliest)


def _deduplicate_hot_keys(
    records: DataFrame, keys: Sequence[str], tiebreaker: str, hot_keys: HotKeys | None
) -> DataFrame:
    """Deduplicate only the hot keys' records to versions, so that one shuffle by key can handle the rest."""
    if hot_keys is None:
        return records
    hot_versions = _versions(hot_keys.attach(records, "left_semi"), keys, tiebreaker)
    return hot_keys.attach(records, "left_anti").unionByName(hot_versions)


def _close(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    return versions.withColumn(
        "valid_to", lead("valid_from").over(version_window(keys))
    )


def _not_ended_at(timestamp: Column) -> Column:
    return col("valid_to").isNull() | (timestamp < col("valid_to"))


def build_history(
    records: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Build a gapless Type 2 history from the records, regardless of arrival order."""
    return _close(_versions(records, keys, tiebreaker), keys)


def compute_history_changes(
    history: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    tiebreaker: str,
    *,
    profile: BatchProfile | None = None,
) -> DataFrame:
    """Return the versions to upsert so that ``history`` matches a full rebuild that includes ``records``.

    A late-arriving record splits the version it falls in. ``change_type`` is ``inserted``, ``replaced``
    (by another record) or ``shortened``, and ``old_valid_to`` and ``old_<tiebreaker>`` hold the previous
    values. Versions that end before their key's earliest new record cannot change, so they can be
    omitted from ``history``. Passing a precomputed ``profile`` saves a pass over the records.
    """
    profile = profile or _profile_batch(records, keys)
    if profile.key_count <= _FEW_KEYS:
        history = join_on_keys(
            history, broadcast(records.select(*keys).distinct()), keys, "left_semi"
        )
    stored = history.where(all_of(col(key).isNotNull() for key in keys))
    stored = stored.withColumn("_old", struct(tiebreaker, "valid_to")).drop("valid_to")
    combined = stored.unionByName(
        _deduplicate_hot_keys(records, keys, tiebreaker, profile.hot),
        allowMissingColumns=True,
    )
    old = col("_old")
    earliest = F.min(when(old.isNull(), col("valid_from"))).over(
        Window.partitionBy(*keys)
    )
    has_new_records = F.max(old.isNull()).over(Window.partitionBy(*keys))
    candidates = (
        combined.repartition(*keys)
        .withColumn(
            "_affected",
            has_new_records & (old["valid_to"].isNull() | (earliest < old["valid_to"])),
        )
        .where("_affected")
        .drop("_affected")
        .withColumn("_old", F.max("_old").over(Window.partitionBy(*keys, "valid_from")))
    )
    change_type = (
        when(old.isNull(), "inserted")
        .when(col(tiebreaker) != old[tiebreaker], "replaced")
        .when(~col("valid_to").eqNullSafe(old["valid_to"]), "shortened")
    )
    change_columns = {
        "change_type": change_type,
        f"old_{tiebreaker}": old[tiebreaker],
        "old_valid_to": old["valid_to"],
    }
    rebuilt = build_history(candidates, keys, tiebreaker).withColumns(change_columns)
    return rebuilt.where(col("change_type").isNotNull()).drop("_old")


def merge_into_history(
    table: PersistentTable,
    records: DataFrame,
    keys: Sequence[str],
    tiebreaker: str,
    *,
    load_id: str | None = None,
) -> DataFrame | None:
    """Merge records into a history table and return the changes, or create the table if it does not exist.

    Partition the table by the period of ``valid_to``. Partitions that end before the earliest record are
    then pruned, and only those containing a changed version are rewritten.
    """
    if table.has_load(load_id):
        return None
    if not table.exists():
        by_key = _deduplicate_hot_keys(
            records, keys, tiebreaker, find_hot_keys(records, keys)
        ).repartition(*keys)
        table.replace(build_history(by_key, keys, tiebreaker), load_id=load_id)
        return None
    profile = _profile_batch(records, keys)
    pending_changes = compute_history_changes(
        _scan_versions_since(table, profile.earliest),
        records,
        keys,
        tiebreaker,
        profile=profile,
    )
    changes, affected_partitions = _materialize_changes(
        pending_changes, table.partition_by
    )
    version_key = [*keys, "valid_from"]
    if table.partition_by and table.partition_by.fine:
        merged = _apply_changes_to_partitions(
            table.read(affected_partitions), changes, version_key, table.partition_by
        )
        table.replace(merged, affected_partitions, load_id=load_id, clustered=True)
    else:
        superseded = changes.where(_supersedes_version())
        unchanged = join_on_keys(
            table.read(affected_partitions),
            superseded.select(*version_key),
            version_key,
            "left_anti",
        )
        table.replace(
            unchanged.unionByName(changes.select(*unchanged.columns)),
            affected_partitions,
            load_id=load_id,
        )
    return changes


def _supersedes_version() -> Column:
    return col("change_type") != "inserted"


def _with_old_period(changes: DataFrame, partitioning: Partitioning) -> DataFrame:
    """Add ``_old_period``, the partition value computed from each change's ``old_valid_to``."""
    swap = {"valid_to": col("old_valid_to"), "old_valid_to": col("valid_to")}
    return (
        changes.withColumns(swap)
        .withColumn("_old_period", expr(partitioning.expression))
        .withColumns(swap)
    )


def _materialize_changes(
    changes: DataFrame, partitioning: Partitioning | None
) -> tuple[DataFrame, list | None]:
    """Materialize the changes and, during the same write, collect the partitions with superseded versions."""
    if partitioning is None:
        return materialize(changes), None
    observation = Observation()
    # Wrap in a struct so collect_set keeps the null partition, which holds the open versions.
    partitions = collect_set(when(_supersedes_version(), struct("_old_period"))).alias(
        "touched"
    )
    stored = materialize(
        _with_old_period(changes, partitioning)
        .observe(observation, partitions)
        .drop("_old_period")
    )
    return stored, [partition for (partition,) in observation.get["touched"]]


def _apply_changes_to_partitions(
    stored: DataFrame,
    changes: DataFrame,
    version_key: list[str],
    partitioning: Partitioning,
) -> DataFrame:
    """Upsert the changes into the stored versions and return the result clustered by partition value.

    The single shuffle that clusters the rows also co-locates each superseded version with its tombstone.
    It uses range partitioning, so a large partition is spread over many tasks. One scan of the changes
    produces both the new versions and the tombstones, in which ``_new`` and the attributes are null.
    """
    partition_expr = expr(partitioning.expression)
    is_new = col("_new")
    change_rows = (
        _with_old_period(changes, partitioning)
        .withColumn("_new", explode(lit([True, None])))
        .where(is_new | _supersedes_version())
        .withColumn(
            "_period", when(is_new, partition_expr).otherwise(col("_old_period"))
        )
        .withColumns(
            {
                name: when(is_new, col(name))
                for name in stored.columns
                if name not in version_key
            }
        )
    )
    existing_rows = stored.withColumns({"_period": partition_expr, "_new": lit(False)})
    combined = existing_rows.unionByName(change_rows.select(*existing_rows.columns))
    has_tombstone = F.max(is_new.isNull()).over(
        Window.partitionBy("_period", *version_key)
    )
    return (
        combined.repartitionByRange("_period", *version_key)
        .withColumn("_stays", is_new | ~has_tombstone)
        .where("_stays")
        .select(*stored.columns)
    )


def _scan_versions_since(table: PersistentTable, earliest: Column) -> DataFrame:
    if table.partition_by is None:
        return table.read()
    (min_partition,) = table.partitions_of(
        table.spark.range(1, numPartitions=1).select(earliest.alias("valid_to"))
    )
    partition_col = table.partition_by.column
    return (
        table.scan()
        .where(col(partition_col).isNull() | (col(partition_col) >= min_partition))
        .drop(partition_col)
    )


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions that are valid at ``timestamp``."""
    as_of_time = timestamp_literal(timestamp)
    return history.where((col("valid_from") <= as_of_time) & _not_ended_at(as_of_time))


def latest_record(columns: Sequence[str], tiebreaker: str, condition: Column) -> Column:
    """Return an aggregate expression for a struct of ``columns`` from the latest record matching ``condition``."""
    return max_by(struct(*columns), when(condition, struct("valid_from", tiebreaker)))


def build_versions_as_of(
    records: DataFrame, keys: Sequence[str], tiebreaker: str, timestamp: datetime
) -> DataFrame:
    """Compute ``as_of`` directly from records in one aggregation, without building the history."""
    has_started = col("valid_from") <= timestamp_literal(timestamp)
    non_key_columns = [name for name in records.columns if name not in keys]
    return (
        records.groupBy(*keys)
        .agg(
            latest_record(non_key_columns, tiebreaker, has_started).alias("_version"),
            F.min(when(~has_started, col("valid_from"))).alias("valid_to"),
        )
        .where(col("_version").isNotNull())
        .select(*keys, "_version.*", "valid_to")
    )


def join_records_as_of(
    facts: DataFrame, records: DataFrame, keys: Sequence[str], tiebreaker: str, day: str
) -> DataFrame:
    """Left-join each fact to the version valid on its ``day``, computed directly from records.

    Facts are reduced to one lookup per key and day. One shuffle of the records resolves the lookups, and
    the results are equi-joined back, so no fact is compared with multiple versions.
    """
    dated_facts = facts.withColumn("_day", start_of_day(day))
    observation = Observation()
    # Observing the maximum fact count per lookup lets the join skip its own hot key detection.
    daily_counts = dated_facts.groupBy(*keys, "_day").agg(count("*").alias("_facts"))
    lookups = materialize(
        daily_counts.observe(observation, F.max("_facts").alias("most")).drop("_facts")
    )
    versions = _resolve_version_lookups(lookups, records, keys, tiebreaker)
    max_facts = observation.get["most"] or 0
    return salted_join(
        dated_facts, versions, [*keys, "_day"], "left", max_rows=max_facts
    ).drop("_day")


def _resolve_version_lookups(
    lookups: DataFrame, records: DataFrame, keys: Sequence[str], tiebreaker: str
) -> DataFrame:
    """Return the valid version for each key and ``_day`` in ``lookups``, omitting those without one.

    Versions are deduplicated and forward-filled in the same shuffle and sort.
    """
    attribute_columns = [
        name
        for name in records.columns
        if name not in (*keys, "valid_from", tiebreaker)
    ]
    candidates = _deduplicate_hot_keys(
        records, keys, tiebreaker, find_hot_keys(records, keys, _LOOKUP_WEIGHT)
    )
    combined = (
        lookups.where(col("_day").isNotNull())
        .unionByName(candidates, allowMissingColumns=True)
        .repartition(*keys)
        .withColumn("_moment", coalesce("_day", "valid_from"))
    )
    # Only records have a null ``_day``, so they sort before a lookup with the same timestamp.
    order_by = ["_moment", "_day"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    version = when(
        col("_day").isNull(), struct("valid_from", tiebreaker, *attribute_columns)
    )
    return (
        _versions(combined, [*keys, *order_by], tiebreaker)
        .withColumn("_answer", last(version, ignorenulls=True).over(running_window))
        .where(all_not_null(["_day", "_answer"]))
        .select(*keys, "_day", "_answer.*")
    )


def join_history_as_of(
    facts: DataFrame, history: DataFrame, keys: Sequence[str], event_time: ColumnOrName
) -> DataFrame:
    """Join each fact to the version valid at its ``event_time``, with nulls if there is none.

    The history may have gaps, such as those left by deletes.
    """
    non_empty_versions = history.where(_not_ended_at(col("valid_from")))
    matched = as_of_join(facts, non_empty_versions, keys, event_time, "valid_from")
    is_valid = _not_ended_at(as_column(event_time))
    return matched.withColumns(
        {
            name: when(is_valid, col(name))
            for name in history.columns
            if name not in keys
        }
    )


def build_change_log(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per version and column whose value differs from the previous version."""
    values = struct(*[col(name).cast("string").alias(name) for name in columns])
    with_previous = history.select(
        *keys,
        col("valid_from").alias("changed_at"),
        lag(values).over(version_window(keys)).alias("_old"),
        values.alias("_new"),
    )
    changes = [
        struct(
            lit(name).alias("column_name"),
            col("_old")[name].alias("old_value"),
            col("_new")[name].alias("new_value"),
        )
        for name in columns
    ]
    return (
        with_previous.where(col("_old") != col("_new"))
        .select(*keys, "changed_at", inline(array(*changes)))
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )


def compact(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions with the same values in ``columns``, using null-safe equality."""
    window = version_window(keys)
    values = struct(*columns)
    continues_run = (lag(values).over(window) == values) & (
        lag("valid_to").over(window) == col("valid_from")
    )
    return (
        history.withColumn(
            "_run_start", when(continues_run, None).otherwise(col("valid_from"))
        )
        .withColumn("_run_start", F.max("_run_start").over(window))
        .groupBy(*keys, *columns, "_run_start")
        .agg(
            max_by("valid_to", "valid_from").alias("valid_to"),
            count("*").alias("versions_merged"),
        )
        .withColumnRenamed("_run_start", "valid_from")
    )


def replay_snapshots(
    records: DataFrame, keys: Sequence[str], tiebreaker: str, run_day_col: str
) -> DataFrame:
    """Build, in a single job, the history that loading one snapshot per run day would have produced.

    Each run contributes its latest record per key, which opens a version only if it is dated after those
    of all earlier runs. Late-arriving records are therefore ignored, whereas ``build_history`` inserts them.
    """
    latest_per_run = latest_per_key(
        records, [*keys, run_day_col], ["valid_from", tiebreaker]
    )
    prior_runs = (
        Window.partitionBy(*keys)
        .orderBy(run_day_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    accepted = latest_per_run.withColumn(
        "_newest", F.max("valid_from").over(prior_runs)
    ).where(col("_newest").isNull() | (col("valid_from") > col("_newest")))
    return _close(accepted.drop("_newest"), keys)
