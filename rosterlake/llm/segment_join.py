"""Segment-based similarity join on lines that never materializes or shuffles the probes.

A line has about as many probes as characters, so their hashes are many times larger than its text. The
text is shuffled instead, and probes are generated inside the task that holds their index partition.

An index partition is a *cell*. The segments of a length class are split into *bands* by their distance from
the ends of the line, and a band receives only the excerpt of each line that its probes cover. If even the
narrowest bands are too large, their lines are hashed into buckets (the ``share`` column) and also probe the
other buckets. Cells are joined in sequential *waves*, each of which shuffles a fixed multiple of the text
size and then releases its shuffle data.

The join runs twice. The first pass uses excerpts to find candidate lines that may have a match. The second
shuffles only the candidates, but in full, so a line containing boilerplate can be indexed by its other text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from rosterlake.llm.segment_index import (
    PADDING,
    Band,
    LineBatch,
    find_groups,
    find_suspects,
)
from rosterlake.llm.tasks import (
    SLICE_BYTES,
    Columns,
    split_by_size,
    map_batches,
    slice_batches,
)
from rosterlake.llm.words import RaggedArray
from rosterlake.operators.shaping import union_all
from rosterlake.session import materialize_with_cleanup, materialize

if TYPE_CHECKING:
    from rosterlake.llm.line_dedup import EditJoin

CELL_SEGMENTS_SETTING = "spark.rosterlake.cellSegments"
DEFAULT_CELL_SEGMENTS = 1 << 22

_CELL_KEYS = ("low", "band", "share")
_BLOCK_SCHEMA = "low long, band int, share int, visiting boolean, block binary"
_CANDIDATE_SCHEMA = "doc_id long, line_no int"
_MEMBER_SCHEMA = f"group long, {_CANDIDATE_SCHEMA}"
_LETTER_CLASSES = 32
# Per-excerpt overhead: the line's key, length and character histogram.
_ROW_BYTES = 16 + _LETTER_CLASSES
# Maximum shuffle size of a wave, as a multiple of the input size.
_WAVE_SIZE = 1.8
_PARTITION_BATCH_SIZE = 8 << 20
_DECODE_BATCH_SIZE = 1 << 16

Cell = tuple[int, int, int]


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions each length class into cells of about ``capacity`` segments.

    ``lines`` holds the line count per class. If ``whole`` is set, cells receive full lines and a class
    is split by hash bucket only.
    """

    method: EditJoin
    lines: Counter[int]
    capacity: int
    whole: bool

    def of_class(self, low: int) -> tuple[list[Band], int]:
        """Return the bands of the length class starting at ``low`` and the number of buckets per band."""
        layout = Band(
            *self.method.layout(*next(self.method.length_classes(low, low)), True)
        )
        num_cells = max(
            math.ceil(self.lines[low] * layout.in_place.sum() / self.capacity), 1
        )
        zone_depths = layout.zones // 2
        num_bands = 1 if self.whole else min(num_cells, int(zone_depths.max()) + 1)
        band_ids = zone_depths * num_bands // (zone_depths.max() + 1)
        return [
            layout.only(band_ids == band_id) for band_id in range(num_bands)
        ], math.ceil(num_cells / num_bands)


def find_candidate_lines(
    lines: DataFrame, lengths: DataFrame, method: EditJoin
) -> DataFrame:
    """Return candidate ``doc_id`` and ``line_no`` rows that cover both lines of every near-duplicate pair.

    A line appears at most once per cell. ``lines`` has ``doc_id``, ``line_no`` and ``line``.
    ``lengths`` has each line's ``length`` and is used only to size the cells.
    """
    return _run_segment_join(lines, lengths, method, whole=False)


def find_candidate_groups(candidates: DataFrame, method: EditJoin) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``line_no`` rows in which every near-duplicate pair shares a group.

    ``candidates`` has ``doc_id``, ``line_no``, ``line`` and ``length``.
    """
    return _merge_overlapping(
        materialize(
            _run_segment_join(candidates, candidates, method, whole=True).distinct()
        )
    )


def low_bytes(lines: pa.Array) -> RaggedArray:
    """Return the low byte of every code point in each line."""
    codepoints = np.frombuffer(
        str(RaggedArray.of_bytes(lines).values.data, "utf-8").encode("utf-32-le"), "<u4"
    )
    return RaggedArray.of(codepoints.astype(np.uint8), pc.utf8_length(lines).to_numpy())


def code_points(lines: list[str]) -> RaggedArray:
    """Return the code points of each line."""
    codepoints = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
    return RaggedArray.of(codepoints, np.array([len(line) for line in lines]))


def histograms(codepoints: RaggedArray, num_bins: int) -> np.ndarray:
    """Return a character histogram for each line. ``num_bins`` must be a power of two."""
    bin_indices = np.repeat(np.arange(len(codepoints)) * num_bins, codepoints.sizes)
    bin_indices += codepoints.values & (num_bins - 1)
    return (
        np.bincount(bin_indices, minlength=len(codepoints) * num_bins)
        .astype(np.int32)
        .reshape(len(codepoints), num_bins)
    )


def _run_segment_join(
    lines: DataFrame, lengths: DataFrame, method: EditJoin, whole: bool
) -> DataFrame:
    # Seven significant bits of the length are enough for sizing, and keep the collect under 2000 rows for any input.
    shift_expr = "greatest(length(bin(length)) - 7, 0)"
    length_counts = (
        lengths.groupBy(
            expr(f"shiftleft(shiftright(length, {shift_expr}), {shift_expr})")
        )
        .count()
        .collect()
    )
    index_counts, probe_counts = Counter(), Counter()
    for length, count in length_counts:
        lower_bounds = [
            low
            for low, _ in method.length_classes(
                int(_min_match_length(method, length)), length
            )
        ]
        index_counts[lower_bounds[-1]] += count
        probe_counts.update(dict.fromkeys(lower_bounds, count))
    capacity = int(
        lines.sparkSession.conf.get(CELL_SEGMENTS_SETTING, str(DEFAULT_CELL_SEGMENTS))
    )
    partitioner = CellPartitioner(method, index_counts, capacity, whole)
    waves = _plan_waves(
        partitioner,
        probe_counts,
        sum((length + _ROW_BYTES) * count for length, count in length_counts),
    )
    return materialize_with_cleanup(lambda: _join_waves(lines, partitioner, waves))


def _min_match_length(method: EditJoin, length: np.ndarray | int) -> np.ndarray:
    """Return the shortest length that a line of ``length`` can match.

    The longer line of a pair is the probe side, so it only probes classes from this length up to its own.
    """
    return np.maximum(length - method.edits(length), method.min_near_length)


def _plan_waves(
    partitioner: CellPartitioner, probe_counts: Counter[int], total_size: int
) -> list[tuple[Cell, Cell]]:
    """Return contiguous half-open cell ranges, one per wave, that cover every possible cell."""
    cell_keys, sizes = [], []
    for low, count in sorted(probe_counts.items()):
        bands, num_buckets = partitioner.of_class(low)
        for band_id, band in enumerate(bands):
            excerpt_width = min(band.width, low)
            cell_keys += [(low, band_id, bucket) for bucket in range(num_buckets)]
            sizes += [count * (excerpt_width + _ROW_BYTES)] * num_buckets
    boundaries = [
        cell_keys[start]
        for start, _ in split_by_size(np.array(sizes), int(_WAVE_SIZE * total_size))
        if start
    ]
    return list(zip([(0, 0, 0), *boundaries], [*boundaries, (1 << 32, 0, 0)]))


def _join_waves(
    lines: DataFrame, partitioner: CellPartitioner, waves: list[tuple[Cell, Cell]]
) -> DataFrame:
    """Join each wave and union the results, materializing the input first if it is read more than once."""
    if len(waves) == 1:
        return _join_wave(lines, partitioner, *waves[0])
    method = partitioner.method
    length = col("length")
    results = []
    materialized_lines = materialize(lines.withColumn("length", F.length("line")))
    for start, stop in waves:
        max_length = next(method.length_classes(stop[0], stop[0]))[1]
        wave_lines = materialized_lines.where(
            (length >= start[0]) & (length - method.edits_column(length) <= max_length)
        )
        results.append(materialize(_join_wave(wave_lines, partitioner, start, stop)))
    return union_all(results)


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Merge overlapping groups to avoid comparing the same lines repeatedly.

    A group is merged into another if that is the largest group for more than half of its lines.
    """
    line_keys = ["doc_id", "line_no"]
    group_sizes = materialize(members.groupBy("group").count())
    largest_group = F.max(struct("count", "group")).over(
        Window.partitionBy(*line_keys)
    )["group"]
    merge_targets = (
        members.join(group_sizes, "group")
        .withColumn("into", largest_group)
        .groupBy("group", "into", "count")
        .agg(F.count("*").alias("shared"))
        .where((2 * col("shared") > col("count")) & (col("into") != col("group")))
    )
    with_targets = members.join(
        materialize(merge_targets.select("group", "into")), "group", "left"
    )
    return with_targets.select(
        coalesce("into", "group").alias("group"), *line_keys
    ).distinct()


def _join_wave(
    lines: DataFrame, partitioner: CellPartitioner, start: Cell, stop: Cell
) -> DataFrame:
    partition_fn = partial(_partition_lines, partitioner, start, stop)
    blocks = map_batches(
        lines.select("doc_id", "line_no", "line"), partition_fn, _BLOCK_SCHEMA
    )
    sorted_blocks = blocks.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, "visiting"
    )
    return map_batches(
        sorted_blocks,
        partial(_join_cells, partitioner),
        _MEMBER_SCHEMA if partitioner.whole else _CANDIDATE_SCHEMA,
    )


def _partition_lines(
    partitioner: CellPartitioner,
    start: Cell,
    stop: Cell,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield serialized blocks of indexed lines and probe-only (``visiting``) lines for each cell in the range."""
    method = partitioner.method
    get_class_layout = lru_cache(maxsize=None)(partitioner.of_class)
    for batch in slice_batches(batches, _PARTITION_BATCH_SIZE):
        (lines, text), output_rows = _describe(batch), []
        lengths = lines.lengths.astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        min_length = _min_match_length(method, lengths.min())
        for low, high in method.length_classes(int(min_length), int(lengths.max())):
            max_length = high + int(method.edits(high))
            rows = np.flatnonzero((lengths >= low) & (lengths <= max_length))
            if not len(rows):
                continue
            bands, num_buckets = get_class_layout(low)
            bucket_ids = np.where(
                lengths[rows] <= high,
                lines.place_hashes(rows) % num_buckets,
                num_buckets,
            )
            for band_id, bucket in np.ndindex(len(bands), num_buckets):
                for probe_only, indices in (
                    (False, rows[bucket_ids == bucket]),
                    (True, rows[bucket_ids > bucket]),
                ):
                    if len(indices) and start <= (low, band_id, bucket) < stop:
                        extract_text = (
                            partial(_pad_lines, max_length + PADDING)
                            if partitioner.whole
                            else bands[band_id].excerpts
                        )
                        block = _serialize_lines(
                            lines.take(indices)._replace(
                                texts=extract_text(
                                    text, starts[indices], lengths[indices]
                                )
                            )
                        )
                        output_rows.append((low, band_id, bucket, probe_only, block))
        if output_rows:
            yield list(map(list, zip(*output_rows)))


def _describe(rows: pa.RecordBatch) -> tuple[LineBatch, np.ndarray]:
    """Return the line metadata, with histogram counts truncated to the low byte, and the concatenated text."""
    texts = [
        low_bytes(batch["line"]) for batch in slice_batches([rows], _DECODE_BATCH_SIZE)
    ]
    lengths = np.concatenate([text.sizes for text in texts]).astype(np.int32)
    char_counts = np.vstack(
        [histograms(text, _LETTER_CLASSES) for text in texts]
    ).astype(np.int8)
    lines = LineBatch(
        rows["doc_id"].to_numpy(),
        rows["line_no"].to_numpy(),
        lengths,
        char_counts,
        char_counts[:, :0],
    )
    # Reading a padded line may run past the end of the last line.
    padding = np.zeros(int(lengths.max()) + PADDING, np.uint8)
    return lines, np.concatenate([*(text.values for text in texts), padding])


def _pad_lines(
    width: int, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Extract the given lines from ``text`` and zero-pad each to ``width``."""
    rows = sliding_window_view(text, width)[starts]
    min_length = lengths.min()
    rows[:, min_length:] *= np.arange(min_length, width) < lengths[:, None]
    return rows


def _serialize_lines(lines: LineBatch) -> bytes:
    list_columns = [
        pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
        for matrix in lines[3:]
    ]
    batch = pa.record_batch([*lines[:3], *list_columns], list(LineBatch._fields))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_lines(blocks: Iterable[bytes]) -> Iterator[LineBatch]:
    """Deserialize blocks into line batches large enough for vectorized processing."""
    buffered, buffered_size, options = [], 0, pa.ipc.IpcReadOptions(use_threads=False)
    for block in blocks:
        columns = pa.ipc.open_stream(block, options=options).read_next_batch().columns
        matrices = [
            column.flatten().to_numpy().reshape(len(column), -1)
            for column in columns[3:]
        ]
        buffered.append(
            LineBatch(*(column.to_numpy() for column in columns[:3]), *matrices)
        )
        buffered_size += buffered[-1].texts.size
        if buffered_size >= SLICE_BYTES:
            yield from (
                lines for _, lines in LineBatch.joined(buffered).parts(2 * SLICE_BYTES)
            )
            buffered, buffered_size = [], 0
    if buffered:
        yield LineBatch.joined(buffered)


def _join_cells(
    partitioner: CellPartitioner, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    find_candidates = find_groups if partitioner.whole else find_suspects
    rows = (
        row
        for batch in slice_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )
    for (low, band_id, _), cell_rows in groupby(rows, lambda row: row[:3]):
        join_sides = groupby(cell_rows, lambda row: row[3])
        probe_only, indexed_rows = next(join_sides)
        if not probe_only:
            indexed_lines = LineBatch.joined(
                _deserialize_lines(row[4] for row in indexed_rows)
            )
            probe_batches = (
                lines
                for _, probe_rows in join_sides
                for lines in _deserialize_lines(row[4] for row in probe_rows)
            )
            yield from find_candidates(
                partitioner.method,
                low,
                partitioner.of_class(low)[0][band_id],
                indexed_lines,
                probe_batches,
            )
