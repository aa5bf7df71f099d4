"""Pack documents into training sequences with best-fit decreasing, using lower bounds to certify optimality.

Document pieces are hash-partitioned into groups of bounded size, and each partition is packed in one task.
Dual feasible functions (Fekete and Schepers, 2001) give a lower bound on a partition's sequence count. A
partition that meets the bound is optimal and final. Underfilled sequences from the other partitions are
repartitioned and repacked, so that documents from different partitions can share a sequence.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from rosterlake.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    slice_batches,
    sanitize_text,
)
from rosterlake.llm.tokens import LOOKUP_BYTES, Encoder, serialize_token_ids
from rosterlake.llm.words import RaggedArray, concat_ranges
from rosterlake.session import materialize

PLACEMENT_SCHEMA = "sequence_id long, offset long, fill long, certified boolean"

_ROUNDING_STEPS = 20
# A sequence id encodes the pass, the partition and the sequence's index within that partition.
_NUMBER_BITS = 26
_PARTITION_BITS = 32
_PASS_BITS = 5


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, placing items longest first into the fullest bin with enough space."""
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_id = open_bins.pop(position)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required.

    A dual feasible function transforms lengths so that items that fit in a bin together still do, so the
    transformed total also bounds the bin count. Two families are composed. The first drops items below a
    threshold and assigns a full bin to items that leave less free space than that threshold. The second
    rounds lengths down to multiples of 1/k of a bin, using k + 1 steps per bin.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.r_[
        0, np.minimum(sizes, capacity - sizes + 1).clip(max=(capacity + 1) // 2)
    ]
    small_end = sizes.searchsorted(thresholds)
    large_start = sizes.searchsorted(capacity - thresholds, "right")
    full_bins = np.r_[np.cumsum(counts[::-1])[::-1], 0][large_start]

    steps = np.arange(1, _ROUNDING_STEPS + 1)[:, None]
    quotients, remainders = np.divmod(sizes * (steps + 1), capacity)
    rounded = np.vstack(
        [sizes, np.where(remainders == 0, sizes * steps, quotients * capacity)]
    )
    scales = np.vstack([[1], steps]) * capacity
    prefix_sums = np.pad(np.cumsum(rounded * counts, axis=1), ((0, 0), (1, 0)))
    return int(
        (
            full_bins
            - (prefix_sums[:, small_end] - prefix_sums[:, large_start]) // scales
        ).max()
    )


@dataclass(frozen=True)
class Packer:
    """Packs pieces into sequences of ``capacity`` tokens, with about ``partition_pieces`` pieces per task.

    The initial pass is followed by up to ``exchanges`` repacking passes. Repacking never increases the
    sequence count, and stops early once every partition is certified optimal or a pass makes no improvement.
    """

    capacity: int = 4096
    partition_pieces: int = 8192
    exchanges: int = 3

    def __post_init__(self) -> None:
        if (
            self.capacity < 1
            or self.partition_pieces < 1
            or not 0 <= self.exchanges < 1 << _PASS_BITS
        ):
            raise ValueError(
                "capacity and partition_pieces must be positive, and exchanges from 0 to 31"
            )

    def cut(self, docs_df: DataFrame, encoder: Encoder) -> DataFrame:
        """Tokenize documents into pieces: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

        Only documents longer than a sequence are split, and no tokens are dropped. ``ids`` are
        little-endian unsigned 32-bit integers. Null or empty text yields one piece with the end token id.
        Duplicate rows and null ids get no special handling, and empty input returns no rows.
        """

        def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches, LOOKUP_BYTES):
                ids = encoder.encode(batch["text"])
                counts = -(-ids.sizes // self.capacity)
                rows = np.repeat(np.arange(len(ids)), counts)
                piece_indices = concat_ranges(np.zeros_like(counts), counts)
                starts = piece_indices * self.capacity
                pieces = RaggedArray(
                    ids.values, np.append(ids.offsets[rows] + starts, len(ids.values))
                )
                yield batch["doc_id"].take(
                    rows
                ), piece_indices, starts, pieces.sizes, serialize_token_ids(pieces)

        schema = "doc_id long, piece int, start long, length long, ids binary"
        return map_batches(
            docs_df.select("doc_id", sanitize_text()), tokenize_and_split, schema
        )

    def pack(self, pieces_df: DataFrame) -> DataFrame:
        """Assign each row to a sequence. A ``length`` outside 1 to ``capacity`` raises an error.

        Adds ``sequence_id``, the ``offset`` within the sequence, the sequence's token count (``fill``) and
        whether its last partition was ``certified`` optimal, replacing any existing columns with these
        names. All other columns are carried through the shuffles, so drop unneeded ones first.
        """
        placement_schema = StructType.fromDDL(PLACEMENT_SCHEMA)
        pieces_df = pieces_df.drop(*placement_schema.names)
        keyed_df = materialize(
            pieces_df.select(
                struct("*").alias("row"),
                col("length").cast("long"),
                xxhash64("*").alias("lot"),
            )
        )
        schema = StructType([*keyed_df.schema.fields, *placement_schema.fields])
        packed_df = self._pass(keyed_df, col("lot"), keyed_df.count(), 0, schema)

        finalized_dfs = []
        needs_repack = ~col("certified") & (col("fill") < self.capacity)
        for pass_index in range(1, self.exchanges + 1):
            from_last_pass = col("sequence_id") >= (pass_index - 1) << (
                _PARTITION_BITS + _NUMBER_BITS
            )
            num_to_repack, num_moved = packed_df.agg(
                count_if(needs_repack), count_if(from_last_pass)
            ).first()
            if not num_to_repack or not num_moved:
                break
            finalized_dfs.append(packed_df.where(~needs_repack))
            partition_key = xxhash64("sequence_id", lit(pass_index))
            packed_df = self._pass(
                packed_df.where(needs_repack),
                partition_key,
                num_to_repack,
                pass_index,
                schema,
            )
        return reduce(DataFrame.unionByName, finalized_dfs, packed_df).select(
            "row.*", *placement_schema.names
        )

    def _pass(
        self,
        df: DataFrame,
        partition_key: Column,
        num_rows: int,
        pass_index: int,
        schema: StructType,
    ) -> DataFrame:
        def pack_partition(batch: pa.RecordBatch) -> Columns:
            lengths = batch["length"].fill_null(0).to_numpy()
            if lengths.min() < 1 or lengths.max() > self.capacity:
                raise ValueError(f"Lengths must be from 1 to {self.capacity}")
            bins, offsets = best_fit_decreasing(lengths, self.capacity)
            bins += (
                (pass_index << _PARTITION_BITS) + batch["partition"][0].as_py()
            ) << _NUMBER_BITS
            if pass_index and len(np.unique(bins)) >= len(
                batch["sequence_id"].unique()
            ):
                bins = batch["sequence_id"].to_numpy()
                offsets = batch["offset"].to_numpy()
            unique_bins, bin_indices = np.unique(bins, return_inverse=True)
            fills = np.bincount(bin_indices, lengths).astype(np.int64)[bin_indices]
            certified = np.full(
                len(bins), len(unique_bins) == lower_bound(lengths, self.capacity)
            )
            return batch["row"], lengths, batch["lot"], bins, offsets, fills, certified

        num_partitions = max(math.ceil(num_rows / self.partition_pieces), 1)
        partitioned_df = df.withColumn(
            "partition", pmod(partition_key, lit(num_partitions))
        )
        return materialize(
            map_groups(
                partitioned_df, ["partition"], pack_partition, schema, order=["lot"]
            )
        )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces' token ids into training rows: ``sequence_id``, ``ids`` and ``segments``.

    ``segments`` lists each piece's ``offset``, ``length``, ``doc_id`` and ``piece``, for attention masks.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda piece: piece.dropFields("ids")).alias("segments"),
        )
    )
