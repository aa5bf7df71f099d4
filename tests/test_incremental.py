"""Tests for incremental loads: merge, delete+insert, append, backfill and retention."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.operators import incremental
from rosterlake.sources.literals import inline_rows
from rosterlake.sources.tables import PersistentTable, by_hash, by_period
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "id int, version int, name string"
KEY = ["id"]

keyed_values = st.dictionaries(st.integers(0, 5), st.none() | st.integers(0, 3))


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(stored=keyed_values, offered=keyed_values)
def test_merge_and_delete_insert_both_upsert_on_unique_keys(spark, stored, offered):
    target_df, batch_df = (
        inline_rows(spark, d.items(), "id int, value int") for d in (stored, offered)
    )
    merged_df = incremental.merge(target_df, batch_df, KEY)
    expected = sort_rows((stored | offered).items())
    assert (
        collect_sorted_rows(incremental.merge(merged_df, batch_df, KEY))
        == collect_sorted_rows(merged_df)
        == expected
    )
    assert (
        collect_sorted_rows(incremental.delete_insert(target_df, batch_df, KEY))
        == expected
    )


def test_merge_with_newer_by_updates_only_from_strictly_newer_rows(frame):
    target_df = frame(
        [(1, 5, "old"), (2, 5, "old"), (3, 5, "old"), (None, 5, "old")], SCHEMA
    )
    batch_df = frame(
        [(1, 6, None), (2, 5, "new"), (3, None, "new"), (None, 1, "new")], SCHEMA
    )
    merged_df = incremental.merge(target_df, batch_df, KEY, newer_by=["version"])
    expected = [(None, "new"), (None, "old"), (1, None), (2, "old"), (3, "old")]
    assert collect_sorted_rows(merged_df, "id", "name") == expected


def test_merge_rejects_duplicate_keys_but_allows_multiple_null_keys(frame, table):
    incremental.merge_into(table, frame([(None, 1, "a"), (None, 1, "a")], SCHEMA), KEY)
    with pytest.raises(incremental.DuplicateKeyError, match="'id': 7"):
        incremental.merge_into(table, frame([(7, 1, "a"), (7, 2, "b")], SCHEMA), KEY)
    assert table.read().count() == 2


def test_merge_rewrites_only_affected_buckets(spark, frame, tmp_path):
    table = PersistentTable(spark, tmp_path, by_hash("id", 4))
    incremental.merge_into(
        table, frame([(n, 1, "old") for n in range(40)], SCHEMA), KEY
    )
    files_before = set(table.read().inputFiles())
    incremental.merge_into(table, frame([(7, 2, "new")], SCHEMA), KEY)
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert collect_sorted_rows(table.read(), "id", "version") == [
        (n, 1 + (n == 7)) for n in range(40)
    ]


@pytest.mark.parametrize("partitioning", [None, by_hash("id", 4)])
@pytest.mark.parametrize(
    "load", [incremental.merge_into, incremental.delete_insert_into]
)
def test_upsert_evolves_schema_only_with_add_columns(
    spark, frame, tmp_path, load, partitioning
):
    table = PersistentTable(spark, tmp_path, partitioning)
    evolved_schema = "id int, grade string"
    load(table, frame([(n,) for n in range(5)], "id int"), KEY)
    load(table, frame([(1, "ignored")], evolved_schema), KEY)
    assert table.read().columns == ["id"]
    load(table, frame([(2, "b"), (3, "c")], evolved_schema), KEY, add_columns=True)
    load(table, frame([(3,)], "id int"), KEY)
    assert collect_sorted_rows(table.read()) == [
        (0, None),
        (1, None),
        (2, "b"),
        (3, None),
        (4, None),
    ]


def test_full_refresh_discards_existing_rows(frame, table):
    incremental.merge_into(table, frame([(1, 1, "a")], SCHEMA), KEY)
    incremental.merge_into(table, frame([(2, 1, "b")], SCHEMA), KEY, full_refresh=True)
    assert collect_sorted_rows(table.read()) == [(2, 1, "b")]


def test_delete_insert_replaces_all_rows_for_matching_keys(any_spark):
    target_df = inline_rows(
        any_spark, [(1, 0, "x"), (2, 0, "x"), (None, 0, "x")] * 9, SCHEMA
    )
    batch_df = inline_rows(
        any_spark, [(1, 1, "y"), (1, 1, "y"), (None, 1, "y")], SCHEMA
    )
    expected = [(2, 0), (None, 0)] * 9 + [(1, 1), (1, 1), (None, 1)]
    assert collect_sorted_rows(
        incremental.delete_insert(target_df, batch_df, KEY), "id", "version"
    ) == sort_rows(expected)


def test_append_skips_existing_keys_but_keeps_duplicates_within_batch(frame, table):
    incremental.append_unseen(table, frame([(None, 1, "a")], SCHEMA), KEY)
    for _ in range(2):
        incremental.append_unseen(
            table, frame([(None, 2, "b"), (1, 2, "b"), (1, 3, "c")], SCHEMA), KEY
        )
    assert collect_sorted_rows(table.read()) == [
        (None, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
    ]


@pytest.mark.parametrize("partitioning", [None, by_period("day", "month")])
def test_overwrite_date_range_replaces_entire_range_and_preserves_other_dates(
    spark, frame, tmp_path, partitioning
):
    days = [
        None,
        date(2022, 1, 30),
        date(2022, 1, 31),
        date(2022, 2, 9),
        date(2022, 3, 2),
    ]
    table = PersistentTable(spark, tmp_path, partitioning)
    table.replace(frame([(day, "old") for day in days], "day date, name string"))
    batch_df = frame([(days[2], "new"), (days[4], "new")], "day date, name string")
    for _ in range(2):
        incremental.overwrite_date_range(
            table, batch_df, "day", date(2022, 1, 31), date(2022, 3, 1)
        )
    assert collect_sorted_rows(table.read()) == [
        (None, "old"),
        (days[1], "old"),
        (days[2], "new"),
        (days[4], "old"),
    ]


def test_overwrite_date_range_does_not_create_partially_loaded_table(frame, table):
    day = date(2022, 1, 31)
    with pytest.raises(FileNotFoundError):
        incremental.overwrite_date_range(
            table, frame([(day,)], "day date"), "day", day, day
        )


def test_retention_purge_keeps_rows_at_cutoff_and_is_idempotent(spark, frame, tmp_path):
    retained_rows = [(datetime(2022, 9, 3, 6),), (datetime(2030, 1, 1),)]
    expired_rows = [
        (datetime(2022, 9, 3, 5, 59, 59),),
        (datetime(2020, 1, 1),),
        (None,),
    ]
    table = PersistentTable(spark, tmp_path, by_period("at", "month"))
    table.replace(frame(retained_rows + expired_rows, "at timestamp_ntz"))
    incremental.purge_expired(table, "at", datetime(2022, 9, 5, 6), days=2)
    files_before_rerun = set(table.read().inputFiles())
    incremental.purge_expired(table, "at", datetime(2022, 9, 5, 6), days=2)
    assert collect_sorted_rows(table.read()) == retained_rows
    assert (
        collect_sorted_rows(
            spark.read.parquet(*map(str, tmp_path.rglob("part-*.parquet"))), "at"
        )
        == retained_rows
    )
    assert set(table.read().inputFiles()) == files_before_rerun
