"""Pairwise text comparison within candidate groups of any size, using tasks of bounded size.

An oversized group is hash-partitioned. The first pass compares the members of each partition with each
other and with the group's leader, which resolves a group of duplicates in linear time. Later passes compare
only the unresolved members against a growing range of partitions until all are covered, so no relevant
comparison is skipped. Pairs exist only as arrays inside a task, which returns at most one row per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rosterlake.llm.tasks import (
    SLICE_BYTES,
    Columns,
    split_by_size,
    map_batches,
    iter_complete_groups,
)
from rosterlake.llm.words import RaggedArray
from rosterlake.operators.shaping import union_all
from rosterlake.session import materialize, materialize_with_count

PART_BYTES_SETTING = "spark.rosterlake.tilePartBytes"
DEFAULT_PART_BYTES = 4 << 20

# Every text counts as at least this many bytes, which also bounds the row count of a partition.
_MIN_WEIGHT = 4096
# Each later pass multiplies the total number of partitions covered by this factor.
_GROWTH_FACTOR = 16
_TILE_KEYS = ("group", "row_part", "column_part")

Compare = Callable[[pa.RecordBatch, np.ndarray], Columns]


class Tiling:
    """Splits candidate groups (rows of ``group``, ``member``, ``offers`` and ``text``) into comparison tiles.

    Every member is a query (``asks``) against the match targets (``offers``) in its group. The target
    with the smallest ``member`` is the leader. A ``compare`` function receives a batch of complete
    tiles, with ``member``, ``asks``, ``offers`` and ``text``, and the offsets of the tile boundaries.
    """

    def __init__(self, members: DataFrame) -> None:
        self._part_bytes = int(
            members.sparkSession.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES))
        )
        weight = greatest(octet_length("text"), lit(_MIN_WEIGHT))
        self._members = materialize(members.withColumn("weight", weight))
        group_stats = self._members.groupBy("group").agg(
            self._parts().alias("parts"),
            F.min(when(col("offers"), col("member"))).alias("leader"),
        )
        self._crowds, self._crowd_count = materialize_with_count(
            group_stats.where("parts > 1")
        )

    def has_crowds(self) -> bool:
        """Return whether any group spans multiple partitions. If none does, the first pass is sufficient."""
        return self._crowd_count > 0

    def crowded(self) -> DataFrame:
        """Return the members of groups that span multiple partitions."""
        return self._members.join(self._crowds, "group")

    def overflowing(self, members: DataFrame) -> DataFrame:
        """Return each ``group`` whose rows in ``members``, a subset of ``crowded()``, exceed one partition."""
        return (
            members.groupBy("group")
            .agg(self._parts().alias("parts"))
            .where("parts > 1")
            .select("group")
        )

    def one_part(self, members: DataFrame, keys: list[str]) -> DataFrame:
        """Sample about one partition of rows per key, and at least one row, from a subset of ``crowded()``."""
        key_stats = members.groupBy(*keys).agg(
            self._parts().alias("parts"), F.min("member").alias("leader")
        )
        is_sampled = (_partition_id("parts") == 0) | (col("member") == col("leader"))
        return (
            members.drop("parts", "leader")
            .join(materialize(key_stats), keys)
            .where(is_sampled)
        )

    def first_pass(self, compare: Compare, schema: str) -> DataFrame:
        """Compare the members of each partition with each other and with their group's leader."""
        is_leader = col("member") == col("leader")
        partition_ids = when(is_leader, _all_partition_ids("parts")).otherwise(
            array(_partition_id("parts"))
        )
        partitioned = self._members.join(self._crowds, "group", "left").withColumn(
            "row_part", explode(partition_ids)
        )
        return _map_tiles(
            partitioned.withColumns({"column_part": lit(0), "asks": lit(True)}),
            compare,
            schema,
        )

    def later_passes(
        self, unresolved: DataFrame, compare: Compare, schema: str, is_resolved: Column
    ) -> DataFrame:
        """Compare a subset of ``crowded()`` with the match targets in their groups, including the leader.

        A ``member`` of a ``group`` skips the remaining passes once it has a result satisfying ``is_resolved``.
        """
        results, start, stop = [], 0, _GROWTH_FACTOR
        unresolved = materialize(unresolved)
        while True:
            results.append(
                materialize(
                    _map_tiles(self._crossing(unresolved, start, stop), compare, schema)
                )
            )
            pending = unresolved.where(col("parts") > stop)
            if self._crowds.where(col("parts") > stop).isEmpty():
                return union_all(results)
            unresolved = materialize(
                pending.join(
                    results[-1].where(is_resolved), ["group", "member"], "left_anti"
                )
            )
            start, stop = stop, stop * _GROWTH_FACTOR

    def _crossing(self, unresolved: DataFrame, start: int, stop: int) -> DataFrame:
        """Build the tiles that pair unresolved members with the target partitions in ``[start, stop)``."""
        group_stats = materialize(
            unresolved.groupBy(*self._crowds.columns).agg(
                self._parts().alias("row_parts")
            )
        )
        target_partitions = sequence(lit(start), least("parts", lit(stop)) - 1)
        queries = (
            unresolved.select(*self._members.columns)
            .join(group_stats, "group")
            .withColumns(
                {
                    "asks": lit(True),
                    "offers": lit(False),
                    "row_part": _partition_id("row_parts"),
                }
            )
            .withColumn("column_part", explode(target_partitions))
        )
        is_leader = col("member") == col("leader")
        member_partition = _partition_id("parts")
        targets = (
            self._members.join(group_stats, "group")
            .where(
                col("offers") & (is_leader | member_partition.between(start, stop - 1))
            )
            .withColumn("asks", is_leader)
            .withColumn("row_part", explode(_all_partition_ids("row_parts")))
            .withColumn(
                "column_part",
                explode(
                    when(is_leader, target_partitions).otherwise(
                        array(member_partition)
                    )
                ),
            )
        )
        return queries.unionByName(targets)

    def _parts(self) -> Column:
        return least(ceil(F.sum("weight") / self._part_bytes), count("*"))


def _partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("member"), coalesce(num_partitions_col, lit(1)))


def _all_partition_ids(num_partitions_col: str) -> Column:
    return sequence(lit(0), col(num_partitions_col) - 1)


def _map_tiles(df: DataFrame, compare: Compare, schema: str) -> DataFrame:
    """Repartition by tile and apply ``compare``, batching small tiles into a single call."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in iter_complete_groups(batches, _TILE_KEYS):
            for start, stop in split_by_size(
                RaggedArray(batch["weight"].to_numpy(), offsets).sums(), SLICE_BYTES
            ):
                bounds = offsets[start : stop + 1]
                yield compare(
                    batch.slice(bounds[0], bounds[-1] - bounds[0]), bounds - bounds[0]
                )

    tiles = df.select(*_TILE_KEYS, "member", "asks", "offers", "weight", "text")
    return map_batches(
        tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS),
        process_partition,
        schema,
    )
