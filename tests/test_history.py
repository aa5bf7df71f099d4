"""SCD Type 2 history tests with hand-computed expected results. All names are fictional."""

import random
import re
from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from rosterlake.functions.dates import timestamp_literal
from rosterlake.operators import history, snapshots
from rosterlake.operators.skew import HOT_KEY_ROWS_SETTING
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import PersistentTable, by_period
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    watching_writes,
)

KEY = ["id"]
RECORDS_SCHEMA = "id int, name string, seq int, valid_from timestamp_ntz"
VERSIONS_SCHEMA = (
    "id int, name string, valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def march(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour)


@pytest.fixture
def take_snapshots(spark, frame, tmp_path):
    """Apply each source as a daily 06:00 snapshot, starting on 11 March, and return the history."""

    def apply_snapshots(sources, **options):
        table = PersistentTable(spark, tmp_path, snapshots.STATE_PARTITIONING)
        for day, rows in enumerate(sources, start=11):
            source_df = frame(rows, "id int, name string, updated_at timestamp_ntz")
            snapshots.apply_snapshot(
                table, source_df, KEY, timestamp_literal(march(day, 6)), **options
            )
        return table.read()

    return apply_snapshots


def test_snapshot_creates_version_only_when_updated_at_advances(take_snapshots):
    first_batch = [
        (1, "Rivers", march(5)),
        (2, "Moss", march(5)),
        (3, "Park", march(5)),
        (4, "Ash", march(5)),
    ]
    second_batch = [
        (1, "Rivers", march(6)),
        (2, "Fern", march(4)),
        (3, "Hill", march(5)),
    ]
    assert collect_sorted_rows(
        take_snapshots([first_batch, second_batch]),
        "id",
        "name",
        "valid_from",
        "valid_to",
    ) == [
        (1, "Rivers", march(5), march(6)),
        (1, "Rivers", march(6), None),
        (2, "Moss", march(5), None),
        (3, "Park", march(5), None),
        (4, "Ash", march(5), None),
    ]


def test_hard_deleted_keys_close_at_snapshot_time_and_reopen_without_overlap(
    take_snapshots,
):
    first_batch = [
        (1, None, march(5)),
        (2, "Moss", march(5)),
        (3, "dated ahead", march(30)),
    ]
    third_batch = [(1, None, march(5)), (2, "Fern", march(13))]
    history_df = take_snapshots([first_batch, [], third_batch], hard_deletes=True)
    assert collect_sorted_rows(history_df, "id", "valid_from", "valid_to") == [
        (1, march(5), march(12, 6)),
        (1, march(13, 6), None),
        (2, march(5), march(12, 6)),
        (2, march(13), None),
        (3, march(30), march(30)),
    ]
    assert collect_sorted_rows(snapshots.find_deletion_periods(history_df, KEY)) == [
        (1, march(12, 6), march(13, 6)),
        (2, march(12, 6), march(13)),
        (3, march(30), None),
    ]


def test_deletion_periods_include_reinserted_future_dated_keys(take_snapshots):
    first_batch = [(1, "same date", march(30)), (2, "earlier date", march(30))]
    third_batch = [(1, "same date", march(30)), (2, "earlier date", march(13))]
    assert collect_sorted_rows(
        snapshots.find_deletion_periods(
            take_snapshots([first_batch, [], third_batch], hard_deletes=True), KEY
        )
    ) == [
        (1, march(30), march(30)),
        (2, march(30), march(13, 6)),
    ]


def test_snapshot_does_not_read_superseded_versions(take_snapshots):
    plans = []
    with watching_writes(plans.append):
        take_snapshots([[(1, "a", march(day))] for day in (1, 2, 3)])
    assert sorted(re.findall(r"PartitionFilters: .*= (\w+)\)", plans[-1])) == [
        "deleted",
        "open",
    ]
    assert plans[-1].count("Location:") == 2


@pytest.mark.parametrize("row", [(None, "no key", march(1)), (1, "no time", None)])
def test_snapshot_rejects_null_key_or_updated_at(take_snapshots, row):
    with pytest.raises(PySparkException, match="lacks its key or updated_at"):
        take_snapshots([[], [row]])


def test_snapshot_requires_table_partitioned_by_state(frame, table):
    with pytest.raises(ValueError, match="open and closed"):
        snapshots.apply_snapshot(
            table, frame([], "id int"), KEY, timestamp_literal(march(1))
        )


def test_late_arriving_record_splits_version_idempotently(frame, table):
    initial_rows = [(1, "a", 1, march(1)), (1, "c", 3, march(9)), (2, "x", 4, march(1))]
    late_rows = [(1, "b", 5, march(4)), (1, "loses the tie", 2, march(9))]
    for batch in (initial_rows, late_rows, late_rows):
        history.merge_into_history(table, frame(batch, RECORDS_SCHEMA), KEY, "seq")
    assert collect_sorted_rows(table.read(), "name", "valid_from", "valid_to") == [
        ("a", march(1), march(4)),
        ("b", march(4), march(9)),
        ("c", march(9), None),
        ("x", march(1), None),
    ]


def test_history_merge_rewrites_only_partitions_with_changed_versions(
    spark, frame, tmp_path
):
    table = PersistentTable(spark, tmp_path, by_period("valid_to", "day"))
    initial_rows = [
        (1, name, day, march(day)) for name, day in zip("abcde", (1, 2, 4, 8, 9))
    ]
    history.merge_into_history(table, frame(initial_rows, RECORDS_SCHEMA), KEY, "seq")
    files_before = set(table.read().inputFiles())
    changes_df = history.merge_into_history(
        table,
        frame([(1, "late", 20, march(3)), initial_rows[3]], RECORDS_SCHEMA),
        KEY,
        "seq",
    )
    history.merge_into_history(table, frame([], RECORDS_SCHEMA), KEY, "seq")
    assert collect_sorted_rows(changes_df, "name", "change_type") == [
        ("b", "shortened"),
        ("late", "inserted"),
    ]
    rewritten_files = files_before - set(table.read().inputFiles())
    assert [file.split("/")[-2] for file in rewritten_files] == [
        "valid_to_day=2024-03-04"
    ]
    assert table.read().count() == 6


def test_history_merge_shuffles_versions_once_by_key_and_once_by_period(
    spark, frame, tmp_path
):
    table = PersistentTable(spark, tmp_path, by_period("valid_to", "day"))
    for days in ((1, 9), (4, 9, 12)):
        plans = []
        batch_df = frame(
            [(1, "a", len(days), march(day)) for day in days], RECORDS_SCHEMA
        )
        with watching_writes(plans.append):
            history.merge_into_history(table, batch_df, KEY, "seq")
        assert len(re.findall(r"\) Exchange\nInput .*name#", "".join(plans))) == 2
    assert collect_sorted_rows(table.read(), "seq", "valid_from", "valid_to") == [
        (2, march(1), march(4)),
        (3, march(4), march(9)),
        (3, march(9), march(12)),
        (3, march(12), None),
    ]


def test_history_merge_scans_changes_once_for_new_and_outdated_versions(
    spark, frame, tmp_path
):
    table = PersistentTable(spark, tmp_path, by_period("valid_to", "day"))
    plans = []
    history.merge_into_history(
        table, frame([(1, "a", 1, march(1))], RECORDS_SCHEMA), KEY, "seq"
    )
    table.partitions_of = Mock(wraps=table.partitions_of)
    with watching_writes(plans.append):
        changes_df = history.merge_into_history(
            table, frame([(1, "b", 2, march(4))], RECORDS_SCHEMA), KEY, "seq"
        )
    assert len(re.findall(r"ReadSchema: .*change_type", plans[-1])) == 1
    assert not any(
        call.args[0].inputFiles() for call in table.partitions_of.call_args_list
    )
    assert collect_sorted_rows(changes_df, "name", "change_type") == [
        ("a", "shortened"),
        ("b", "inserted"),
    ]


@pytest.mark.parametrize("period", [None, "year", "day"])
def test_history_merge_handles_nulls_duplicates_and_empty_batches(
    spark, frame, tmp_path, period
):
    table = PersistentTable(spark, tmp_path, period and by_period("valid_to", period))
    initial_rows = [
        (1, None, 1, march(1)),
        (1, "c", 2, march(9)),
        (2, "x", 3, march(1)),
        (None, "n", 4, march(1)),
    ]
    late_rows = [
        (1, "b", 5, march(4)),
        (2, None, 6, march(1)),
        (None, "m", 7, march(2)),
        (3, "undated", 8, None),
    ]
    for batch in ([], initial_rows, late_rows * 2, []):
        history.merge_into_history(table, frame(batch, RECORDS_SCHEMA), KEY, "seq")
    assert collect_sorted_rows(
        table.read(), "seq", "id", "name", "valid_from", "valid_to"
    ) == [
        (1, 1, None, march(1), march(4)),
        (2, 1, "c", march(9), None),
        (4, None, "n", march(1), None),
        (5, 1, "b", march(4), march(9)),
        (6, 2, None, march(1), None),
        (7, None, "m", march(2), None),
        (8, 3, "undated", None, None),
    ]


@pytest.mark.parametrize(("few_keys", "passes"), [(100, 3), (0, 2)])
def test_history_merge_planning_scans_records_once(
    spark, frame, tmp_path, monkeypatch, few_keys, passes
):
    monkeypatch.setattr(history, "_FEW_KEYS", few_keys)
    table = PersistentTable(spark, tmp_path, by_period("valid_to", "year"))
    history.merge_into_history(
        table, frame([(1, "a", 1, march(1))], RECORDS_SCHEMA), KEY, "seq"
    )
    read_count = spark.sparkContext.accumulator(0)

    def count_read(row):
        read_count.add(1)
        return row

    batch_rdd = spark.sparkContext.parallelize([(1, "b", 2, march(4))], 1).map(
        count_read
    )
    history.merge_into_history(
        table, spark.createDataFrame(batch_rdd, RECORDS_SCHEMA), KEY, "seq"
    )
    assert read_count.value == passes
    assert collect_sorted_rows(table.read(), "name", "valid_to") == [
        ("a", march(4)),
        ("b", None),
    ]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date"])
def test_history_merge_prunes_partitions_before_earliest_record(
    spark, frame, tmp_path, kind
):
    table = PersistentTable(spark, tmp_path, by_period("valid_to", "day"))
    for timestamps in ([march(1), march(2), march(6)], [march(4, 23), march(9)]):
        plans = []
        batch_df = frame([(1, "a", ts.day, ts) for ts in timestamps], RECORDS_SCHEMA)
        typed_df = batch_df.withColumn("valid_from", batch_df.valid_from.cast(kind))
        with watching_writes(plans.append):
            history.merge_into_history(table, typed_df, KEY, "seq")
    assert re.findall(r"PartitionFilters: .* >= ([\d-]+)", "".join(plans)) == [
        "2024-03-04"
    ]
    end_days_df = table.read().selectExpr("seq", "day(valid_to)")
    assert collect_sorted_rows(end_days_df) == [
        (1, 2),
        (2, 4),
        (4, 6),
        (6, 9),
        (9, None),
    ]


def test_fully_filtered_batch_produces_no_history_changes(spark, frame, tmp_path):
    frame([(1, "a", 1, march(1))], RECORDS_SCHEMA).write.parquet(
        str(tmp_path / "records")
    )
    records_df = spark.read.parquet(str(tmp_path / "records"))
    history_df = history.build_history(records_df, KEY, "seq")
    assert (
        collect_sorted_rows(
            history.compute_history_changes(
                history_df, records_df.where("seq > 1"), KEY, "seq"
            )
        )
        == []
    )


@pytest.mark.parametrize(("day", "names"), [(1, []), (3, [("b",)]), (4, [("c",)])])
def test_build_versions_as_of_matches_as_of_on_full_history(frame, day, names):
    records_df = frame(
        [(1, "a", 1, march(2)), (1, "b", 2, march(2)), (1, "c", 0, march(4))],
        RECORDS_SCHEMA,
    )
    expected_df = history.as_of(
        history.build_history(records_df, KEY, "seq"), march(day)
    )
    assert collect_sorted_rows(
        history.build_versions_as_of(records_df, KEY, "seq", march(day))
    ) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(expected_df, "name") == names


@pytest.mark.parametrize(("hot_key_rows", "heavy_branches"), [(6, 1), (6000, 0)])
def test_as_of_join_shuffles_only_hot_key_records_twice(
    spark, hot_key_rows, heavy_branches
):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, str(hot_key_rows))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    records_df = inline_rows(
        session, [(1, "a", day, march(day)) for day in range(1, 9)], RECORDS_SCHEMA
    )
    facts_df = inline_rows(session, [(1, march(3).date())] * 2, "id int, paid date")
    plans = []
    with watching_writes(plans.append):
        joined_df = history.join_records_as_of(facts_df, records_df, KEY, "seq", "paid")
    plan = get_physical_plan(joined_df)
    assert plan.count("Join type: LeftSemi") == heavy_branches
    assert (
        len(re.findall(r"\) Exchange\nInput .*(name|_version|_answer)#", plan))
        == 2 + heavy_branches
    )
    assert not re.search(r"xxhash64\(id#\d+, _day", "".join(plans))
    assert collect_sorted_rows(joined_df, "seq") == [(3,), (3,)]


@pytest.mark.parametrize(("fact_count", "record_count"), [(150, 60), (9, 0), (0, 9)])
def test_as_of_join_matches_brute_force_with_nulls_duplicates_and_hot_keys(
    any_spark, fact_count, record_count
):
    rng = random.Random(0)
    ids = [1] * 6 + [None, 2, 3, 4]
    days = [None, *map(march, range(2, 8))]
    records = [
        (rng.choice(ids), rng.choice("ab"), seq, rng.choice(days))
        for seq in range(record_count)
    ]
    if records:
        records += [*records[:5], (1, None, None, march(4))]
    lookups = [
        (rng.choice([*ids, 5]), rng.choice([*days, march(1), march(9)]))
        for _ in range(fact_count)
    ]

    def sort_key(record):
        """Order by valid_from (nulls first), then by seq (nulls last)."""
        return (record[3] or datetime.min, record[2] is None, record[2])

    def get_expected_row(key, day):
        candidates = [
            row
            for row in records
            if key and day and row[0] == key and sort_key(row)[0] <= day
        ]
        _, name, seq, valid_from = max(candidates, key=sort_key, default=[None] * 4)
        return (key, day and day.date(), valid_from, seq, name)

    expected = [get_expected_row(*lookup) for lookup in lookups]
    facts_df = inline_rows(
        any_spark, [row[:2] for row in expected], "id int, paid date"
    )
    joined_df = history.join_records_as_of(
        facts_df, inline_rows(any_spark, records, RECORDS_SCHEMA), KEY, "seq", "paid"
    )
    assert collect_sorted_rows(joined_df) == sort_rows(expected)


def test_as_of_join_does_not_match_gaps_or_zero_length_versions(frame):
    versions = [
        (1, "a", march(2), march(4)),
        (1, "b", march(6), None),
        (1, "c", march(7), march(7)),
    ]
    facts = [(1, march(day)) for day in (1, 2, 4, 6, 8)] + [(1, None), (None, march(2))]
    joined_df = history.join_history_as_of(
        frame(facts, "id int, at timestamp_ntz"),
        frame(versions, VERSIONS_SCHEMA),
        KEY,
        "at",
    )
    names = [name for _, _, name in collect_sorted_rows(joined_df, "id", "at", "name")]
    assert names == [None, None, None, "a", None, "b", "b"]


def test_compaction_merges_identical_adjacent_versions_but_preserves_gaps(frame):
    versions = [
        (1, None, march(1), march(2)),
        (1, None, march(2), march(3)),
        (1, None, march(5), march(6)),
        (1, "", march(6), None),
    ]
    assert collect_sorted_rows(
        history.compact(frame(versions, VERSIONS_SCHEMA), KEY, ["name"])
    ) == [
        (1, None, march(1), march(3), 2),
        (1, None, march(5), march(6), 1),
        (1, "", march(6), None, 1),
    ]
