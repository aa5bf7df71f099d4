"""Tests for persistent tables, input file validation and the shared staging directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from rosterlake.session import (
    materialize_with_cleanup,
    materialize,
    run_concurrently,
    get_shared_dir,
    temporary_stages,
)
from rosterlake.sources.deliveries import (
    DeliverySchemaError,
    read_csv_list,
    read_delivery,
)
from rosterlake.sources.files import HadoopDirectory
from rosterlake.sources.tables import Partitioning, PersistentTable, by_period
from tests.awkward import write_table
from tests.support import get_physical_plan, collect_sorted_rows

SCHEMA = "id int, name string"
PARTITION_BY_NAME = Partitioning("name", "name")


def test_replace_accepts_rows_derived_from_same_table(spark, frame, table):
    table.replace(frame([(1, "a"), (2, "b")], SCHEMA))
    table.replace(table.read().where("id = 2"))
    assert collect_sorted_rows(PersistentTable(spark, table.path).read()) == [(2, "b")]
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [(2, "b")]


def test_table_is_queryable_by_name_with_partition_pruning(spark, frame, tmp_path):
    january = date(2022, 1, 9)
    february = date(2022, 2, 9)
    table = PersistentTable(spark, tmp_path, by_period("day", "month"), name="visits")
    table.replace(frame([(1, january), (2, february), (3, None)], "id int, day date"))
    table.replace(frame([(4, february)], "id int, day date"), [date(2022, 2, 1)])
    for df in (spark.table("visits"), spark.read.parquet(table.path)):
        assert collect_sorted_rows(df, "id", "day") == [
            (1, january),
            (3, None),
            (4, february),
        ]
    plan = get_physical_plan(
        spark.sql("select id from visits where day = date '2022-02-09'")
    )
    assert re.search(r"PartitionFilters: .*day_month\S* <?=>? 2022-02-01", plan)


@pytest.mark.parametrize("renames", range(6))
def test_write_interrupted_between_renames_recovers_on_retry(
    spark, frame, tmp_path, monkeypatch, renames
):
    PersistentTable(spark, tmp_path, PARTITION_BY_NAME).replace(
        frame([(1, "a"), (2, "b")], SCHEMA)
    )
    move = HadoopDirectory.move
    allowed_renames = iter(range(renames))

    def load():
        df = frame([(3, "a"), (4, "b"), (5, "c")], SCHEMA)
        PersistentTable(spark, tmp_path).replace(df, ["a"], load_id="second")

    def move_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "move", move_or_fail)
        load()
    with pytest.raises(BlockingIOError):
        PersistentTable(spark, tmp_path).read()
    load()
    assert collect_sorted_rows(PersistentTable(spark, tmp_path).read()) == [
        (2, "b"),
        (3, "a"),
        (4, "b"),
        (5, "c"),
    ]


@pytest.mark.parametrize("write", [PersistentTable.replace, PersistentTable.append])
def test_failed_write_leaves_table_unchanged(spark, frame, table, write):
    table.replace(frame([(1, "a")], SCHEMA))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "int(id)", "if(id < 3, 'b', raise_error('x')) name"
    )
    with pytest.raises(PySparkException):
        write(table, failing_df)
    assert collect_sorted_rows(PersistentTable(spark, table.path).read()) == [(1, "a")]


def test_append_is_idempotent_per_load_id_across_restarts(spark, frame, table):
    table.append(frame([(1, "a")], SCHEMA), load_id="first")
    table.replace(table.read())
    reopened_table = PersistentTable(spark, table.path)
    reopened_table.append(frame([(1, "a")], SCHEMA), load_id="first")
    reopened_table.append(frame([(1, "a")], SCHEMA), load_id="second")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (1, "a")]


def test_append_ignores_new_columns_unless_schema_evolution_is_enabled(frame, table):
    table.append(frame([(1, "a")], SCHEMA))
    table.append(frame([(True, 2)], "flag boolean, id int"))
    assert table.read().columns == ["id", "name"]
    table.append(frame([(True, 3)], "flag boolean, id int"), add_columns=True)
    assert collect_sorted_rows(table.read()) == [
        (1, "a", None),
        (2, None, None),
        (3, None, True),
    ]


def test_empty_append_leaves_table_unchanged(frame, table):
    table.append(frame([(1, "a")], SCHEMA))
    table.append(table.read().where(lit(False)))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_truncate_preserves_schema_and_does_not_create_missing_table(frame, table):
    assert not table.truncate_if_exists()
    assert not Path(table.path).exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(frame([(1, "a")], SCHEMA), load_id="first")
    assert table.truncate_if_exists()
    assert table.read().dtypes == [("id", "int"), ("name", "string")]
    assert table.read().count() == 0
    table.append(frame([(1, "a")], SCHEMA), load_id="first")
    assert table.read().count() == 1


def test_partition_overwrite_preserves_files_in_other_partitions(
    spark, frame, tmp_path
):
    january = date(2022, 1, 9)
    february = date(2022, 2, 9)
    initial_table = PersistentTable(spark, tmp_path, by_period("day", "month"))
    initial_table.replace(frame([(january,), (february,), (None,)], "day date"))
    table = PersistentTable(spark, tmp_path)
    files_before = set(table.read().inputFiles())
    table.replace(
        frame([], "day date"), table.partitions_of(frame([(january,)], "day date"))
    )
    assert collect_sorted_rows(table.read()) == [(None,), (february,)]
    assert set(table.read().inputFiles()) < files_before


def test_partition_values_support_special_characters(spark, frame, tmp_path):
    rows = [(1, "a/b=c%"), (2, "[x]*{y}"), (3, " é")]
    table = PersistentTable(spark, tmp_path, PARTITION_BY_NAME)
    table.replace(frame(rows, SCHEMA))
    assert [collect_sorted_rows(table.read([name]))[0] for _, name in rows] == rows


def test_table_instance_deletes_only_its_own_files(spark, frame, tmp_path):
    other_writer, writer = (
        PersistentTable(spark, tmp_path, PARTITION_BY_NAME) for _ in range(2)
    )
    other_writer.replace(frame([(0, "a")], SCHEMA))
    for row_id in (1, 2):
        writer.replace(frame([(row_id, "a")], SCHEMA))
    other_writer.append(frame([(3, "a")], SCHEMA))
    writer.replace(frame([(4, "a")], SCHEMA))
    on_disk_df = spark.read.parquet(*map(str, tmp_path.rglob("part-*.parquet")))
    assert collect_sorted_rows(on_disk_df, "id") == [(0,), (2,), (3,), (4,)]
    orphaned_df = spark.read.parquet(*writer.unused_folders(), recursiveFileLookup=True)
    assert collect_sorted_rows(orphaned_df, "id") == [(0,), (2,), (3,)]


def test_discard_rejects_paths_not_created_by_instance(spark, tmp_path):
    (tmp_path / "precious").mkdir()
    with pytest.raises(PermissionError):
        HadoopDirectory(spark, tmp_path).discard("precious")
    assert (tmp_path / "precious").exists()


def test_read_delivery_rejects_missing_column(spark, frame, tmp_path):
    path = str(tmp_path / "delivery")
    frame([(1, True)], "id int, spare boolean").write.parquet(path)
    assert collect_sorted_rows(read_delivery(spark, path, "id int")) == [(1,)]
    with pytest.raises(DeliverySchemaError, match="lacks name"):
        read_delivery(spark, path, SCHEMA)


@pytest.mark.parametrize("short", ["a b%.parquet", "z b%.parquet"])
def test_read_delivery_accepts_all_null_column_but_rejects_file_missing_column(
    spark, tmp_path, short
):
    write_table(tmp_path / "m.parquet", SCHEMA, [(1, "a")])
    write_table(tmp_path / "n n%.parquet", SCHEMA, [(2, None)])
    assert read_delivery(spark, str(tmp_path), SCHEMA).count() == 2
    write_table(tmp_path / short, "id int", [(3,)])
    with pytest.raises(DeliverySchemaError, match="lacks name"):
        read_delivery(spark, str(tmp_path), SCHEMA)


def test_read_csv_list_preserves_quotes_newlines_and_whitespace(spark, tmp_path):
    (tmp_path / "list.csv").write_text('id,name\n1," a ""b"",\nc "\n2,')
    df = read_csv_list(spark, str(tmp_path / "list.csv"), SCHEMA)
    assert collect_sorted_rows(df) == [(1, ' a "b",\nc '), (2, None)]


# These files are malformed on purpose.
@pytest.mark.parametrize(
    "text", ["name,id\n1,a", "id,name\none,a", "id,name\n1,a,b", "id,name\n1"]
)
def test_malformed_csv_is_not_persisted(spark, table, tmp_path, text):
    (tmp_path / "list.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.replace(read_csv_list(spark, str(tmp_path / "list.csv"), SCHEMA))
    assert not table.exists()


def test_materialize_writes_to_configured_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_materialize_with_cleanup_retains_only_final_result(spark):
    def list_staging_dirs():
        return set(Path(get_shared_dir(spark)).glob("stages/*"))

    def build_staged_union():
        first_df, second_df = run_concurrently(
            spark, *[lambda: materialize(spark.range(2))] * 2
        )
        return first_df.union(second_df)

    initial_staging_dirs = list_staging_dirs()
    with temporary_stages():
        assert materialize_with_cleanup(build_staged_union).count() == 4
        assert len(list_staging_dirs() - initial_staging_dirs) == 1
    assert list_staging_dirs() == initial_staging_dirs


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
