"""Plain Parquet tables with staged writes and rename-based commits.

Spark cannot overwrite a directory that the same job reads, and a failed overwrite loses the existing
data. Each load is therefore written under ``_staged/`` and committed by renaming once it is complete.
The table is an ordinary, optionally partitioned directory that any Parquet reader can open. Only one
application may write to it at a time and, as with Spark's own overwrites, a scan must not overlap a
load that replaces rows.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from rosterlake.functions.columns import sql_name
from rosterlake.functions.dates import Period
from rosterlake.sources.files import HadoopDirectory
from rosterlake.sources.literals import inline_rows

_DESCRIPTION = "_table.json"
_PENDING = "_pending.json"
_STAGED, _REPLACED = "_staged", "_replaced"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A partition column and the SQL expression that derives it, which may be the column itself.

    Set ``fine`` when there are more than about a dozen partition values, to shuffle rows by partition
    before writing. Without the shuffle, every task would write a small file to every partition.
    """

    column: str
    expression: str
    fine: bool = False


def by_period(column: str, period: Period) -> Partitioning:
    """Partition by ``column`` truncated to the year, month or day, as ``<column>_<period>``."""
    date_sql = f"date({sql_name(column)})"
    expression = date_sql if period == "day" else f"trunc({date_sql}, '{period}')"
    return Partitioning(f"{column}_{period}", expression, fine=period != "year")


def by_hash(column: str, buckets: int) -> Partitioning:
    """Partition into hash buckets, for tables that are updated by key in small batches."""
    return Partitioning(
        f"{column}_bucket",
        f"pmod(xxhash64(string({sql_name(column)})), {buckets})",
        True,
    )


class PersistentTable:
    """A Parquet table at ``path``, which may not exist yet. Its partitioning is fixed at creation.

    Writes accept an optional ``load_id``. Repeating the table's latest ID is a no-op, which makes
    restarted runs and replayed micro-batches idempotent. If ``name`` is set, every load registers a
    temporary view for ``spark.table(name)``. ``measures`` are the aggregates that ``figures`` returns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Partitioning | None = None,
        *,
        name: str | None = None,
        measures: Sequence[Column] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self._folder = HadoopDirectory(spark, path)
        self._new_partitioning = partition_by
        self.measures = measures
        self._observed: Observation | None = None
        # This instance's latest load, and the files and directories written solely by this instance.
        self._own_load: str | None = None
        self._own_entries: set[str] = set()

    @property
    def path(self) -> str:
        """The table's storage location."""
        return self._folder.path

    @property
    def partition_by(self) -> Partitioning | None:
        """The table's partitioning, or ``None`` if it is unpartitioned."""
        fields = self._describe().get("partition_by", self._new_partitioning)
        return fields and Partitioning(*fields)

    @property
    def schema(self) -> StructType:
        """The table's schema, excluding any derived partition column."""
        return self._schema("columns")

    def exists(self) -> bool:
        """Return whether the table has a completed or pending commit."""
        return self._folder.exists(_DESCRIPTION) or self._folder.exists(_PENDING)

    def has_load(self, load_id: str | None) -> bool:
        """Run ``recover``, then return whether ``load_id`` is the latest recorded ID. For writers only."""
        self.recover()
        return load_id is not None and self._describe().get("load_id") == load_id

    def partitions_of(self, df: DataFrame) -> list | None:
        """Return the partition values for ``df``, or ``None`` (the whole table) if unpartitioned."""
        if (partition_by := self.partition_by) is None:
            return None
        return [
            row[0]
            for row in df.selectExpr(partition_by.expression).distinct().collect()
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions``."""
        df = self._files()
        if partitions is not None:
            column = col(self.partition_by.column)
            values = [value for value in partitions if value is not None]
            df = df.where(
                column.isin(values) | (column.isNull() & lit(None in partitions))
            )
        return df.select(*map(sql_name, self.schema.names))

    def scan(self) -> DataFrame:
        """Read the table, including its partition column.

        The partition expression is added to the plan as a predicate, so equality filters on the source
        column also prune partitions, such as when selecting one day of a table partitioned by month.
        """
        if (partition_by := self.partition_by) is None:
            return self._files()
        return self._files().where(
            f"{sql_name(partition_by.column)} <=> ({partition_by.expression})"
        )

    def register(self) -> None:
        """Register the table as a temporary view if it exists and has a name."""
        if self.name and self.exists():
            self.scan().createOrReplaceTempView(sql_name(self.name))

    def figures(self) -> DataFrame:
        """Return ``measures`` as one row. No scan is needed after a full overwrite by this instance."""
        metrics_df = self.read().agg(*self.measures)
        if self._observed is not None and self._describe()["staged"] == self._own_load:
            return inline_rows(
                self.spark, [self._observed.get.values()], metrics_df.schema
            )
        return inline_rows(self.spark, metrics_df.collect(), metrics_df.schema)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        *,
        load_id: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the whole table, or only ``partitions``, with ``df``.

        ``df`` may be derived from the table itself. Rows outside ``partitions`` are appended. Set
        ``clustered`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        if self.has_load(load_id):
            return
        if partitions is not None:
            df = df.to(self.schema_for(df, add_columns=True))
        self._load(df, partitions, load_id, clustered)

    def append(
        self, df: DataFrame, *, add_columns: bool = False, load_id: str | None = None
    ) -> None:
        """Append ``df``, matching columns by name and filling missing columns with nulls.

        Extra columns are ignored unless ``add_columns`` enables schema evolution. Existing files are
        not rewritten: the new columns read as null for their rows.
        """
        if not self.has_load(load_id):
            self._load(df.to(self.schema_for(df, add_columns)), [], load_id)

    def schema_for(self, df: DataFrame, add_columns: bool) -> StructType:
        """Return the schema the table will have after ``df`` is written."""
        if not self.exists():
            return df.schema
        current_schema = self.schema
        new_fields = [
            field
            for field in df.schema.toNullable()
            if field.name not in current_schema.names
        ]
        return (
            StructType(current_schema.fields + new_fields)
            if add_columns
            else current_schema
        )

    def truncate_if_exists(self) -> bool:
        """Truncate the table, keeping its schema, and return whether it existed.

        This also resets the latest load ID, so that load can be rerun.
        """
        self.recover()
        existed = self.exists()
        if existed:
            self._load(inline_rows(self.spark, [], self.schema), None, "truncated")
        return existed

    def recover(self) -> None:
        """Complete the remaining renames of an interrupted commit, if there is one."""
        if self._folder.exists(_PENDING):
            self._move_into_place(json.loads(self._folder.read_text(_PENDING)))

    def unused_folders(self) -> list[str]:
        """List directories that are safe to delete: failed loads and replaced data from earlier runs."""
        paths = [
            f"{root}/{name}"
            for root in (_REPLACED, _STAGED)
            for name in self._folder.entries(root)
        ]
        return (
            []
            if self._folder.exists(_PENDING)
            else sorted(map(self._folder.locate, paths))
        )

    def _describe(self) -> dict:
        for name in (_PENDING, _DESCRIPTION):
            if self._folder.exists(name):
                return json.loads(self._folder.read_text(name))
        return {}

    def _schema(self, schema_key: str) -> StructType:
        if not (metadata := self._describe()):
            raise FileNotFoundError(f"There is no table at {self.path}")
        return StructType.fromJson(metadata[schema_key])

    def _files(self) -> DataFrame:
        if self._folder.exists(_PENDING):
            raise BlockingIOError(
                f"A load of {self.path} is being published; if it stopped, run it again"
            )
        return self.spark.read.schema(self._schema("stored_columns")).parquet(self.path)

    def _load(
        self,
        df: DataFrame,
        partitions: Collection | None,
        load_id: str | None,
        clustered: bool = False,
    ) -> None:
        staging_dir = self._folder.new_name(_STAGED)
        partition_by = self.partition_by
        output_df, observation = df, None
        if partition_by:
            output_df = df.withColumn(
                partition_by.column, expr(partition_by.expression)
            )
            if partition_by.fine and not clustered:
                # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
                output_df = output_df.hint("rebalance", partition_by.column)
        if self.measures and partitions is None:
            output_df = output_df.observe(observation := Observation(), *self.measures)
        writer = (
            output_df.write.partitionBy(partition_by.column)
            if partition_by
            else output_df.write
        )
        writer.parquet(self._folder.locate(f"{staging_dir}/new"))
        metadata = {
            "columns": df.schema.toNullable().jsonValue(),
            "stored_columns": output_df.schema.toNullable().jsonValue(),
            "partition_by": partition_by,
            "load_id": load_id or self._describe().get("load_id"),
            "staged": staging_dir,
        }
        self._publish(metadata, partitions)
        self._observed = observation
        self.register()

    def _publish(self, metadata: dict, partitions: Collection | None) -> None:
        """Commit a fully staged load. Replaced files are deleted only if this instance wrote them."""
        staging_dir = metadata["staged"]
        if self._describe().get("staged") != self._own_load:
            self._own_entries = set()
        existing = self._data_entries(".")
        incoming = self._data_entries(f"{staging_dir}/new")
        replaced = existing
        if partitions is not None:
            partition_values = {
                _NULL_PARTITION if value is None else str(value) for value in partitions
            }
            replaced = {
                name
                for name in existing
                if unquote(name.partition("=")[2]) in partition_values
            }

        trash_dir = f"{staging_dir}/old"
        archive_dir = staging_dir.replace(_STAGED, _REPLACED, 1)
        metadata["set_aside"] = {
            name: f"{trash_dir if name in self._own_entries else archive_dir}/{name}"
            for name in replaced | ({_DESCRIPTION} if self.exists() else set())
        }
        self._folder.publish(_PENDING, json.dumps(metadata).encode())
        self._move_into_place(metadata)
        self._folder.discard(staging_dir)
        self._own_load = staging_dir
        self._own_entries -= replaced
        self._own_entries |= {_DESCRIPTION, *(incoming - (existing - replaced))}

    def _move_into_place(self, metadata: dict) -> None:
        """Apply a commit's renames. Each step is idempotent, so the next writer can resume after a crash."""
        table_dir = self._folder
        source_dir = f"{metadata['staged']}/new"
        for name, backup_path in metadata["set_aside"].items():
            if not table_dir.exists(backup_path):
                table_dir.move(name, backup_path)
        existing = self._data_entries(".")
        for entry in self._data_entries(source_dir):
            if entry not in existing:
                table_dir.move(f"{source_dir}/{entry}", entry)
                continue
            for name in self._data_entries(f"{source_dir}/{entry}"):
                table_dir.move(f"{source_dir}/{entry}/{name}", f"{entry}/{name}")
        table_dir.move(_PENDING, _DESCRIPTION)

    def _data_entries(self, name: str) -> set[str]:
        return {
            entry
            for entry in self._folder.entries(name)
            if entry.startswith("part-") or "=" in entry
        }
