"""Removing repeated and nearly repeated lines by a segment-partition edit join (Li and others,
"Pass-Join", 2011).

If a line is cut into one segment more than the edits allowed, a near copy holds one of the segments
unchanged, and close to its old place.

1. Equal lines collapse to their first occurrence, before any shuffle where they share a task.
2. Each distinct line indexes its segments and probes with the few substrings that could match one.
   Lengths within an eighth of each other share one cut, so a line probes one or two indexes, not one
   for every length. ``segment_join`` spreads them over tasks, and drops lines that meet by chance.
   Those that share a stock phrase are joined by their rarest segments instead.
3. The lines of the buckets that were hit are fetched and verified by banded bit-parallel edit distance,
   in tiles of bounded size. One earlier match is enough, so no pairs are produced.
4. Lines that fill in one template share a segment without matching. The argument holds for any cut, so
   such a crowd is joined again under cuts that give each segment a share of what its lines differ in.
   A crowd of near copies is not, since no cut would split it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from rosterlake.llm.segment_index import Band
from rosterlake.llm.segment_join import (
    find_candidate_groups,
    code_points,
    histograms,
    low_bytes,
    find_candidate_lines,
)
from rosterlake.llm.tasks import Columns, split_by_size, map_groups, sanitize_text
from rosterlake.llm.tiles import Tiling
from rosterlake.llm.words import mix64, concat_ranges
from rosterlake.operators.shaping import union_all
from rosterlake.session import (
    materialize_with_cleanup,
    materialize,
    materialize_with_count,
)

_LINE_KEYS = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest", "second_digest"]
_MATCH_SCHEMA = "group long, member struct<doc_id: long, line_no: int>"
_SEGMENTATION_SCHEMA = (
    "group long, length int, bounds array<int>, pairs long, meetings long"
)
_CODE_POINT_BITS = 21
_LETTER_CLASSES = 64
_PAIRS_PER_BATCH = 1 << 18
_LANES_PER_BATCH = 1 << 13
_BAND_CELLS_PER_BATCH = 1 << 22
_MIN_LANES = 3
# From this many pairs on, arrays are faster than long integers, if a band needs few words.
_MIN_ARRAY_LANES = 256
_MAX_WORDS = 8
# The bits that are left of a word which is read from any byte and shifted to any bit of that.
_WORD_BITS = 56
_TABLE_BYTES = 32 << 20
_COLUMNS_PER_BATCH = 32
# The segments in each half of a line fall into at most this many zones.
_ZONES = 12
# A new cut takes about the cube of its edits in probes for a line. This many cost as much as meeting a part.
_PROBES_PER_PART = 500


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Whether the Levenshtein distance is at most ``limit``.

    This is Myers' bit-vector algorithm on Hyyrö's diagonal band: one bit for each of the
    ``2 * limit + 1`` cells of a column that a cheap enough alignment can cross.
    """
    distance = abs(len(first) - len(second))
    if distance > limit:
        return False
    first, second = _strip_common_affixes(first, second)
    width = 2 * limit + 1
    band = (1 << width) - 1
    last_diagonal = 1 << (limit + len(first) - len(second))
    falls = (1 << limit) - 1
    rises = band ^ falls
    # For each character, the column in which it last entered the band and its bits in that column.
    entered: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(second)):
        if column + limit < len(first):
            seen, bits = entered.get(first[column + limit], (column, 0))
            entered[first[column + limit]] = column, bits >> (column - seen) | 1 << (
                width - 1
            )
        if column < 0:
            continue
        seen, bits = entered.get(second[column], (column, 0))
        equal = bits >> (column - seen)
        level = ((((equal & rises) + rises) ^ rises) | equal | falls) & band
        across_rises = falls | ~(level | rises)
        across_falls = level & rises
        falls = across_rises & (level >> 1)
        rises = (across_falls | ~(across_rises | level >> 1)) & band
        if not level & last_diagonal:
            distance += 1
            if distance > limit:
                return False
    return True


def batch_within_edit_distance(
    pairs: list[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    """``within_edits`` for many pairs. Those of about the same length are worked out side by side."""
    lengths = np.array(
        [(len(first), len(second)) for first, second in pairs], np.int64
    ).reshape(-1, 2)
    close = np.ptp(lengths, axis=1) <= limits
    longer = lengths.max(axis=1)
    sizes = np.maximum(longer, _BAND_CELLS_PER_BATCH // _LANES_PER_BATCH)
    for rows in _batch_by_length(np.flatnonzero(close), longer, sizes):
        many = (
            len(rows) >= _MIN_ARRAY_LANES
            and limits[rows].max() < _MAX_WORDS * _WORD_BITS
        )
        compare = _within_distance_numpy if many else _within_distance_bigint
        close[rows] = compare([pairs[row] for row in rows.tolist()], limits[rows])
    return close


def _batch_by_length(
    rows: np.ndarray, lengths: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """The rows in sets of about one length, whose sizes add up to a bounded number of cells."""
    magnitudes = np.frexp(lengths[rows])[1]
    for magnitude in np.unique(magnitudes):
        alike = rows[magnitudes == magnitude]
        yield from (
            alike[start:stop]
            for start, stop in split_by_size(sizes[alike], _BAND_CELLS_PER_BATCH)
        )


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Two lines without their common start and end, which keeps their distance."""
    for _ in range(2):
        shared, most = 0, min(len(first), len(second))
        while shared < most:
            middle = (shared + most + 1) // 2
            if first[shared:middle] == second[shared:middle]:
                shared = middle
            else:
                most = middle - 1
        first = first[shared:][::-1]
        second = second[shared:][::-1]
    return first, second


def _within_distance_numpy(
    pairs: list[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    """The steps of ``within_edits`` on arrays, for pairs whose lengths differ by at most their limit.

    Where each character stands in a line is tabled once for all its pairs. A band has only the ``limit + 1``
    diagonals from which the last can still be reached, and a pair leaves as soon as it is over its limit.
    """
    (firsts, down), (seconds, across) = map(_factorize_lines, zip(*pairs))
    surpluses = code_points(firsts).sizes[down] - code_points(seconds).sizes[across]
    columns = max(map(len, seconds))
    most = int(limits.max())
    words = np.arange(most // _WORD_BITS + 1)[:, None] * _WORD_BITS
    span = (most + columns + len(words) * _WORD_BITS) // 8 + 2
    points = code_points(
        [line.ljust(columns + most) for line in firsts]
    ).values.reshape(len(firsts), -1)
    present = np.r_[np.bincount(points.ravel()) > 0, False]
    codes = (np.cumsum(present) * present).astype(np.int32)
    kinds = int(present.sum()) + 1
    if len(firsts) * kinds * span > _TABLE_BYTES:
        return _within_distance_bigint(pairs, limits)
    table = np.zeros((len(firsts), kinds * span), np.uint8)
    places = np.arange(points.shape[1]) + most
    offsets = places >> 3
    bits = (1 << (places & 7)).astype(np.uint8)
    for row, line in zip(table, points):
        np.add.at(row, codes.take(line) * span + offsets, bits)
    eights = np.ndarray(table.size - 7, "<i8", table, strides=(1,))
    points = code_points([line.ljust(columns) for line in seconds]).values.reshape(
        len(seconds), columns
    )
    letters = codes.take(points.T, mode="clip") * span

    def lowest(count: np.ndarray) -> np.ndarray:
        return (1 << np.clip(count - words, 0, _WORD_BITS)) - 1

    band = (1 << _WORD_BITS) - 1
    lanes = np.arange(len(pairs))
    under = (limits - surpluses) // 2
    starts = down * kinds * span * 8 + most - under + words
    spare = limits - np.abs(surpluses)
    falls = lowest(under)
    last_diagonals = lowest(under + surpluses + 1) ^ lowest(under + surpluses)
    rises = band ^ falls
    for first in range(0, columns, _COLUMNS_PER_BATCH):
        block = letters[first : first + _COLUMNS_PER_BATCH]
        levels = np.zeros(rises.shape, np.int8)
        for column in block:
            equal = eights[(starts >> 3) + column.take(across)] >> (starts & 7)
            carried = (equal & rises) + rises
            for word in range(1, len(words)):
                carried[word] += carried[word - 1] >> _WORD_BITS
            level = ((carried ^ rises) | equal | falls) & band
            across_rises = falls | band ^ (level | rises)
            across_falls = level & rises
            below = level >> 1
            for word in range(1, len(words)):
                below[word - 1] |= (level[word] & 1) << (_WORD_BITS - 1)
            falls = across_rises & below
            rises = across_falls | band ^ (across_rises | below)
            levels += level & last_diagonals != 0
            starts += 1
        spare += levels.sum(axis=0) - len(block)
        state, left = (
            lanes,
            across,
            starts,
            spare,
            rises,
            falls,
            last_diagonals,
        ), np.flatnonzero(spare >= 0)
        lanes, across, starts, spare, rises, falls, last_diagonals = (
            part.take(left, -1) for part in state
        )
        if not len(lanes):
            break
    return np.bincount(lanes, minlength=len(pairs)) > 0


def _factorize_lines(lines: tuple[str, ...]) -> tuple[list[str], np.ndarray]:
    """The distinct lines, and the position of each line among them."""
    numbers = {line: number for number, line in enumerate(dict.fromkeys(lines))}
    return list(numbers), np.fromiter(map(numbers.get, lines), np.int64, len(lines))


def _within_distance_bigint(
    pairs: list[tuple[str, str]], limits: np.ndarray
) -> np.ndarray:
    """The same for few pairs, wide bands or large alphabets."""
    pairs = [_strip_common_affixes(*pair) for pair in pairs]
    longer = np.array([max(map(len, pair)) for pair in pairs])
    close = longer <= limits
    for rows in _batch_by_length(
        np.flatnonzero(~close), longer, longer * (2 * limits + 8)
    ):
        if len(rows) < _MIN_LANES:
            close[rows] = [
                within_edit_distance(*pairs[row], int(limits[row])) for row in rows
            ]
        else:
            distances = _banded_distances(
                [pairs[row] for row in rows], int(limits[rows].max())
            )
            close[rows] = distances <= limits[rows]
    return close


def _banded_distances(pairs: list[tuple[str, str]], limit: int) -> np.ndarray:
    """The distances of pairs whose lengths differ by at most ``limit``. They are exact up to that.

    These are the steps of ``within_edits``, on integers that have a lane for each pair's band. Both lines
    of a pair are padded alike, which keeps their distance.
    """
    seconds, firsts = zip(*(sorted(pair, key=len) for pair in pairs))
    columns = max(1, *map(len, seconds))
    width = 2 * limit + 1
    # A lane has room for a carry above the band, and for a count of columns above its last diagonal.
    lane = (max(width, limit + columns.bit_length()) // 8 + 1) * 8
    down = code_points(
        [("\0" * limit + first).ljust(columns + lane - 1) for first in firsts]
    ).values
    across = code_points([second.ljust(columns) for second in seconds]).values
    kind = np.min_scalar_type(max(down.max(), across.max()) + 1)
    down, across = (
        points.astype(kind).reshape(len(pairs), -1) for points in (down, across)
    )
    down[:, :limit] = np.iinfo(kind).max
    equals = np.packbits(
        sliding_window_view(down, lane, axis=1) == across[:, :, None], bitorder="little"
    )

    lowest = int.from_bytes((1).to_bytes(lane // 8, "little") * len(pairs), "little")
    surpluses = [len(first) - len(second) for first, second in zip(firsts, seconds)]
    places = [
        number * lane + limit + surplus for number, surplus in enumerate(surpluses)
    ]
    band = (lowest << width) - lowest
    last_diagonals = sum(1 << place for place in places)
    falls, levels = (lowest << limit) - lowest, 0
    rises = band ^ falls
    for column in equals.view(f"V{lane // 8}").reshape(len(pairs), columns).T.copy():
        equal = int.from_bytes(column.tobytes(), "little")
        level = ((((equal & rises) + rises) ^ rises) | equal | falls) & band
        across_rises = falls | band ^ (level | rises)
        across_falls = level & rises
        below = level >> 1 & band
        falls = across_rises & below
        rises = across_falls | band ^ (across_rises | below)
        levels += level & last_diagonals
    count = (1 << columns.bit_length()) - 1
    return np.array(surpluses) + columns - [levels >> place & count for place in places]


def choose_segment_bounds(lines: list[str], segments: int) -> list[int]:
    """The bounds of segments that each tell some lines of one length apart about equally well.

    A column is worth the collision entropy that it adds to the columns before it, so fixed text is worth
    next to nothing even where it is shifted. The count starts afresh before it runs out of lines to split.
    """
    points = code_points(lines).values.reshape(len(lines), len(lines[0]))
    gains = np.zeros(points.shape[1])
    classes = np.zeros(len(lines), np.int64)
    known = 0.0
    for column in np.flatnonzero((points != points[0]).any(axis=0)):
        extended = classes << _CODE_POINT_BITS | points[:, column]
        _, classes, sizes = np.unique(extended, return_inverse=True, return_counts=True)
        bits = -np.log2(np.square(sizes / len(lines)).sum())
        gains[column], known = bits - known, bits
        if 4 * len(sizes) > len(lines):
            classes, known = np.zeros_like(classes), 0.0
    inner = (np.cumsum(gains) - gains / 2).searchsorted(
        gains.sum() * np.arange(1, segments) / segments
    )
    return [0, *sorted(inner.tolist()), len(gains)]


@dataclass(frozen=True)
class EditJoin:
    """Which lines count as repeats. Lengths are in code points, without the spaces around a line.

    A line shorter than ``min_length`` is a repeat if it has a letter or digit and an earlier document has
    it too, so a closing brace is left alone. Two lines of at least ``min_near_length`` match if the
    insertions, deletions and substitutions between them are at most ``edit_percent`` of the shorter one's
    length, or ``max_edits`` if that is more. Lines in between match only if they are equal. A crowded
    bucket is cut anew up to ``recuts`` times before the rest of it is compared in full, which changes the
    cost and never the result.
    """

    max_edits: int = 2
    min_length: int = 10
    min_near_length: int = 30
    recuts: int = 2
    edit_percent: int = 5

    def __post_init__(self) -> None:
        if self.max_edits < 0 or self.min_length < 1:
            raise ValueError("max_edits must be at least 0 and min_length at least 1")
        if self.min_near_length < max(self.min_length, 6 * (self.max_edits + 1)):
            raise ValueError(
                "min_near_length must reach min_length and allow 6 characters per segment"
            )
        if not 0 <= self.edit_percent <= 12:
            raise ValueError(
                "edit_percent must be from 0 to 12, to allow about 6 characters per segment"
            )

    def is_long(self, line: Column) -> Column:
        """Whether a line reaches ``min_length``."""
        return F.length(F.left(trim(line), lit(self.min_length))) == self.min_length

    def is_compared(self, line: Column) -> Column:
        """Whether a line can be a repeat at all."""
        return self.is_long(line) | line.rlike(r"[\p{L}\p{N}]")

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        """The edits allowed between lines of which the shorter has this length."""
        return np.maximum(length * self.edit_percent // 100, self.max_edits)

    def edits_column(self, length: Column) -> Column:
        """``edits`` for a column of lengths."""
        share = floor(length.cast("long") * self.edit_percent / 100)
        return greatest(share, lit(self.max_edits)).cast("int")

    def length_classes(self, shortest: int, longest: int) -> Iterator[tuple[int, int]]:
        """The first and last length of the classes in a range. Those of a class share their leading bits."""
        while shortest <= longest:
            width = 1 << max(
                shortest.bit_length() - 4, max(2 * self.max_edits - 1, 0).bit_length()
            )
            shortest += width - shortest % width
            yield shortest - width, shortest - 1

    def layout(
        self, low: int, high: int, shifted: bool
    ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """A class's segment size, and each substring's distance from an end, zone and if it is in place.

        Some segment that survives in a near copy has no more edits before it than segments, and the same
        holds after it. So each is placed from the nearer end and moves at most that far. Even zones count
        from the start and odd ones from the end. The segments of a zone share their probes, which keeps
        those of a long line in proportion to its length.
        """
        segments = int(self.edits(high)) + 1
        size = low // segments
        numbers = np.arange(segments)
        ranks = numbers // 2
        zones = ranks // (ranks[-1] // _ZONES + 1) * 2 + numbers % 2
        if not shifted:
            return size, ranks * size, zones, np.ones(segments, bool)
        zones, firsts, held = np.unique(zones, return_index=True, return_counts=True)
        first = ranks[firsts]
        last = ranks[firsts] + held - 1
        counts = last * (size + 1) - first * (size - 1) + 1
        distances = concat_ranges(first * (size - 1), counts)
        inside = (distances >= size * first.repeat(counts)) & (
            distances <= size * last.repeat(counts)
        )
        return size, distances, zones.repeat(counts), inside & (distances % size == 0)

    def segment_keys(
        self, lines: pa.Array, shifted: bool
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each class: the positions of some lines, a row of hashes for each, and which are its own.

        The hashes are of a line's own segments, or if ``shifted`` of all that can be a close line's segment.
        """
        text = low_bytes(lines)
        lengths = text.sizes
        reach = self.edits(lengths) if shifted else 0
        shortest = np.maximum(lengths - reach, self.min_near_length)
        longest = lengths + reach
        for low, high in self.length_classes(int(shortest.min()), int(longest.max())):
            rows = np.flatnonzero((shortest <= high) & (longest >= low))
            if len(rows):
                band = Band(*self.layout(low, high, shifted))
                length = lengths[rows, None]
                own = band.in_place & ((length >= low) & (length <= high))
                excerpts = band.excerpts(text.values, text.offsets[rows], lengths[rows])
                yield rows, band.hasher(low)(excerpts), own

    def fitted_keys(self, shifted: bool) -> Column:
        """Hashes of the substrings of ``text`` that can be a segment of a ``group``'s line of a ``length``.

        The segments lie between ``bounds``. They are taken in place, or if ``shifted`` wherever the edits
        before and after the first surviving one can have moved it.
        """
        surplus = F.length("text") - col("length")
        edits = array_size("bounds") - 2

        def keys(before: Column) -> Column:
            start = get("bounds", before)
            stop = get("bounds", before + 1)
            shifts = sequence(-before, before) if shifted else array(lit(0))
            return transform(
                F.filter(
                    shifts, lambda shift: F.abs(surplus - shift) <= edits - before
                ),
                lambda shift: xxhash64(
                    "group",
                    "length",
                    before,
                    substring("text", start + shift + 1, stop - start),
                ),
            )

        return flatten(transform(sequence(lit(0), edits), keys))

    def fit_cut(self, rows: pa.RecordBatch) -> Columns:
        """The ``group`` and ``length`` of some lines, and the ``bounds`` of their telling cut.

        Then their number of ``pairs``, and of ``meetings``: the times that a pair has the same segment.
        """
        lines = rows["text"].to_pylist()
        bounds = choose_segment_bounds(
            lines, int(self.edits(rows["length"][0].as_py())) + 1
        )
        buckets = (
            Counter(line[start:stop] for line in lines)
            for start, stop in pairwise(bounds)
        )
        meetings = sum(comb(size, 2) for sizes in buckets for size in sizes.values())
        return (
            rows["group"][:1],
            rows["length"][:1],
            [bounds],
            [comb(len(lines), 2)],
            [meetings],
        )

    def match_tiles(self, rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """The asking members that are close to an earlier member on offer in their tile."""
        lines = rows["text"].to_pylist()
        asks, offers = (
            rows[name].to_numpy(zero_copy_only=False) for name in ("asks", "offers")
        )
        tiles = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        keys = np.stack(
            [
                *(
                    rows["member"].field(name).to_numpy()
                    for name in reversed(_LINE_KEYS)
                ),
                tiles,
            ]
        )
        order = np.lexsort(keys)
        offered = np.flatnonzero(offers[order])
        asking = np.flatnonzero(asks[order])
        firsts = offered.searchsorted(offsets[tiles[asking]])
        counts = offered.searchsorted(asking) - firsts
        letters = histograms(code_points(lines), _LETTER_CLASSES)
        parities = _bigram_parities(lines)[order]
        edits = self.edits(np.array([len(line) for line in lines]))[order]

        matched = np.zeros(len(lines), bool)
        texts = np.array(lines, object)
        for start, stop in split_by_size(counts, _PAIRS_PER_BATCH):
            later = np.repeat(asking[start:stop], counts[start:stop])
            earlier = offered[concat_ranges(firsts[start:stop], counts[start:stop])]
            limits = np.minimum(edits[later], edits[earlier])
            # An edit adds at most one character and two adjacent pairs, and removes at most as many.
            likely = np.bitwise_count(parities[later] ^ parities[earlier]) <= 4 * limits
            later = order[later[likely]]
            earlier = order[earlier[likely]]
            limits = limits[likely]
            gaps = _histogram_distances(letters, later, earlier)
            likely = np.flatnonzero(
                (gaps <= 2 * limits) & (keys[:, later] != keys[:, earlier]).any(axis=0)
            )
            # A line tries its likeliest partners first, and ever more of them while it has no match.
            likely = likely[np.lexsort((gaps[likely], later[likely]))]
            turns = np.frexp(
                np.arange(len(likely)) - later[likely].searchsorted(later[likely])
            )[1]
            for turn in np.unique(turns):
                tried = likely[(turns == turn) & ~matched[later[likely]]]
                pairs = list(
                    zip(texts[later[tried]].tolist(), texts[earlier[tried]].tolist())
                )
                matched[
                    later[tried][batch_within_edit_distance(pairs, limits[tried])]
                ] = True
        return rows.select(["group", "member"]).filter(matched).columns


def find_repeated_lines(docs: DataFrame, method: EditJoin = EditJoin()) -> DataFrame:
    """Each line that matches an earlier one: ``doc_id``, ``line_no`` from 0, and whether it is ``exact``.

    Lines end at line feeds and are ordered by ``doc_id`` and position, so a line can also repeat one of
    its own document, or one that is itself a repeat.
    """
    docs = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), "text"
    )
    return materialize_with_cleanup(lambda: _find_duplicates(docs, method))


def dedup_lines(docs: DataFrame, method: EditJoin = EditJoin()) -> DataFrame:
    """For each row: ``doc_id``, ``text`` without its repeated lines, ``n_exact`` and ``n_near`` removed.

    All other lines keep their order and form. Null and empty texts stay as they are, and lines and texts
    of any length are compared whole. Rows with the same id are one document and lose the same line
    numbers. A row without an id is compared with nothing. An empty table gives no rows.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), method).select(
        "row.doc_id",
        "text",
        *[coalesce(name, lit(0)).alias(name) for name in ("n_exact", "n_near")],
    )


def drop_repeated_lines(docs: DataFrame, method: EditJoin = EditJoin()) -> DataFrame:
    """The rows with all their columns and the text that ``dedup_lines`` gives.

    A document that loses every line of ``min_length`` has nothing of its own and is dropped. So is one
    with only shorter lines that loses all that have a letter or digit.
    """
    has_own = exists("kept", method.is_long) | (
        ~exists("lines", method.is_long) & exists("kept", method.is_compared)
    )
    remaining = _rewrite_documents(docs, method).where(col("kept").isNull() | has_own)
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_documents(docs: DataFrame, method: EditJoin) -> DataFrame:
    """Each ``row`` with its new ``text`` and, if it lost lines, their counts and those ``kept``."""
    removals = (
        find_repeated_lines(docs, method)
        .groupBy("doc_id")
        .agg(
            collect_set("line_no").alias("removed"),
            count_if("exact").alias("n_exact"),
            count_if(~col("exact")).alias("n_near"),
        )
    )
    rows = docs.select("doc_id", struct("*").alias("row")).join(
        removals, "doc_id", "left"
    )
    rows = rows.withColumn(
        "lines", when(col("removed").isNotNull(), split("row.text", "\n"))
    )
    numbers = array_except(sequence(lit(0), array_size("lines") - 1), "removed")
    # As a generator's output, the kept lines are worked out once however often they are used.
    kept = explode(array(transform(numbers, lambda number: get("lines", number))))
    return rows.withColumn("kept", kept).withColumn(
        "text", coalesce(array_join("kept", "\n"), "row.text")
    )


def _find_duplicates(docs: DataFrame, method: EditJoin) -> DataFrame:
    lines = (
        docs.select("doc_id", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", trim("line"))
        .where(method.is_compared(col("line")))
        .withColumns(
            {"digest": xxhash64("line"), "second_digest": xxhash64(lit(1), "line")}
        )
    )
    hashed = lines.select(
        *_LINE_KEYS, *_DIGEST_COLUMNS, F.length("line").alias("length")
    )
    judged = materialize_with_cleanup(
        lambda: _flag_exact_duplicates(materialize(hashed), method)
    )
    exact = judged.where("copy").select(*_LINE_KEYS)

    firsts = judged.where(~col("copy") & (col("length") >= method.min_near_length))
    # Rows with the same id can have different lines in one place.
    copies = (
        judged.groupBy(*_LINE_KEYS)
        .agg(F.min("copy").alias("copy"))
        .where("copy")
        .select(*_LINE_KEYS)
    )
    places = find_candidate_lines(
        _get_distinct_lines(docs, copies, method), firsts, method
    )
    suspects = materialize(_lookup_lines(places, docs, method))
    candidates = materialize_with_cleanup(
        lambda: find_candidate_groups(suspects, method)
    )
    near = _find_near_duplicates(Tiling(_with_texts(candidates, suspects)), method)
    marked = exact.withColumn("exact", lit(True)).union(
        near.select("member.*", lit(False))
    )
    return marked.groupBy(*_LINE_KEYS).agg(F.max("exact").alias("exact"))


def _find_near_duplicates(tiling: Tiling, method: EditJoin) -> DataFrame:
    """Each ``member`` that is close to an earlier one of its ``group``."""
    found, recuts = [], 0
    while tiling.has_crowds():
        found.append(materialize(tiling.first_pass(method.match_tiles, _MATCH_SCHEMA)))
        unmatched = tiling.crowded().join(
            union_all(found).select("member"), "member", "left_anti"
        )
        pays = F.pow(
            method.edits_column(F.length("text")), 3
        ) <= _PROBES_PER_PART * col("parts")
        stubborn, count = materialize_with_count(
            tiling.overflowing(unmatched.where(pays)).where(lit(recuts < method.recuts))
        )
        if count:
            stubborn, count = materialize_with_count(
                _plan_group_splits(tiling, stubborn, method)
            )
        rest = unmatched.join(stubborn, "group", "left_anti")
        found.append(
            tiling.later_passes(rest, method.match_tiles, _MATCH_SCHEMA, lit(True))
        )
        if not count:
            return union_all(found)
        offered = tiling.crowded().where("offers").join(stubborn, "group", "left_semi")
        asking = unmatched.join(stubborn, "group", "left_semi")
        tiling = Tiling(_split_groups(stubborn, offered, asking, method))
        recuts = recuts + 1
    return union_all([*found, tiling.first_pass(method.match_tiles, _MATCH_SCHEMA)])


def _plan_group_splits(
    tiling: Tiling, groups: DataFrame, method: EditJoin
) -> DataFrame:
    """The ``bounds`` for each ``length`` in each ``group`` that a new cut would spare most of its pairs.

    A cut is fitted to one part's worth of lines. Near copies share many segments under any cut, and would
    only be stored and compared again for each of them.
    """
    offered = tiling.crowded().where("offers").join(groups, "group", "left_semi")
    index = ["group", "length"]
    sample = tiling.one_part(offered.withColumn("length", F.length("text")), index)
    fitted = materialize(
        map_groups(sample, index, method.fit_cut, _SEGMENTATION_SCHEMA)
    )
    judged = fitted.groupBy("group").agg(
        (2 * F.sum("meetings") <= F.sum("pairs")).alias("splits")
    )
    return fitted.join(judged.where("splits"), "group", "left_semi").select(
        *index, "bounds"
    )


def _split_groups(
    fitted: DataFrame, offered: DataFrame, asking: DataFrame, method: EditJoin
) -> DataFrame:
    """Smaller groups in which each asking line still meets every earlier offered line that is close to it."""
    texts = (
        offered.select("member", "text")
        .union(asking.select("member", "text"))
        .distinct()
    )
    index = ["group", "length"]
    length = F.length("text")
    offered = offered.withColumn("length", length)
    edits = method.edits_column(length)
    lengths = explode(sequence(length - edits, length + edits))
    lines = offered.unionByName(
        asking.withColumn("length", lengths).withColumn("offers", lit(False))
    )
    keys = when(col("offers"), method.fitted_keys(False)).otherwise(
        method.fitted_keys(True)
    )
    entries = materialize(
        lines.join(fitted, index).select(
            explode(keys).alias("group"), "member", "offers"
        )
    )
    first_offered = F.min(when(col("offers"), col("member")))
    last_asking = F.max(when(~col("offers"), col("member")))
    hit = (
        entries.groupBy("group")
        .agg((first_offered < last_asking).alias("hit"))
        .where("hit")
    )
    return (
        entries.join(materialize(hit), "group", "left_semi")
        .groupBy("group", "member")
        .agg(F.max("offers").alias("offers"))
        .join(texts, "member")
    )


def _flag_exact_duplicates(lines: DataFrame, method: EditJoin) -> DataFrame:
    """Each line's place and ``length``, and whether it is an exact ``copy`` of an earlier one."""
    originals = (
        lines.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min(struct(*_LINE_KEYS)).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    other_doc, other_number = (
        col(name) != col("original")[name] for name in _LINE_KEYS
    )
    copy = coalesce(
        other_doc | (other_number & (col("length") >= method.min_length)), lit(False)
    )
    joined = lines.join(materialize(originals), _DIGEST_COLUMNS, "left")
    return joined.select(*_LINE_KEYS, "length", copy.alias("copy"))


def _get_distinct_lines(
    docs: DataFrame, copies: DataFrame, method: EditJoin
) -> DataFrame:
    """Each ``line`` that can have near copies, with its place."""
    numbers = copies.groupBy("doc_id").agg(collect_set("line_no").alias("copies"))
    others = array_except(
        sequence(lit(0), array_size("lines") - 1), coalesce("copies", array())
    )
    return _fetch_document_lines(docs.join(numbers, "doc_id", "left"), others, method)


def _lookup_lines(places: DataFrame, docs: DataFrame, method: EditJoin) -> DataFrame:
    """Each ``line`` at some places, with its ``length``, however often its place is named."""
    # The numbers grow with the corpus, so they are not broadcast. A hash join spares sorting the texts.
    wanted = (
        places.groupBy("doc_id")
        .agg(collect_set("line_no").alias("wanted"))
        .hint("shuffle_hash")
    )
    return _fetch_document_lines(
        docs.join(wanted, "doc_id"), col("wanted"), method
    ).withColumn("length", F.length("line"))


def _fetch_document_lines(
    docs: DataFrame, numbers: Column, method: EditJoin
) -> DataFrame:
    """Those of a document's ``lines`` that have one of the numbers and can have near copies."""

    def numbered(number: Column) -> Column:
        return struct(number.alias("line_no"), trim(get("lines", number)).alias("line"))

    return (
        docs.withColumn("lines", explode(array(split("text", "\n"))))
        .select("doc_id", inline(transform(numbers, numbered)))
        .where(
            F.length(F.left("line", lit(method.min_near_length)))
            == method.min_near_length
        )
        .select(*_LINE_KEYS, sanitize_text("line"))
    )


def _with_texts(candidates: DataFrame, lines: DataFrame) -> DataFrame:
    return candidates.join(lines, _LINE_KEYS).select(
        "group",
        struct(*_LINE_KEYS).alias("member"),
        lit(True).alias("offers"),
        col("line").alias("text"),
    )


def _histogram_distances(
    letters: np.ndarray, ones: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """For pairs of lines, twice the most letters that one has and the other lacks."""
    gaps = np.zeros(len(ones), np.int64)
    for start in range(0, len(ones), _LANES_PER_BATCH):
        some = slice(start, start + _LANES_PER_BATCH)
        change = letters.take(ones[some], axis=0) - letters.take(others[some], axis=0)
        gaps[some] = np.einsum("ij->i", np.abs(change)) + np.abs(
            np.einsum("ij->i", change)
        )
    return gaps


def _bigram_parities(lines: list[str]) -> np.ndarray:
    """For each line, a bit for each of 64 classes of adjacent characters that it has an odd number of.

    What two lines have in common cancels out, however long it is.
    """
    points = code_points([f"\n{line}" for line in lines])
    pairs = points.values.astype(np.uint64) << _CODE_POINT_BITS | np.roll(
        points.values, -1
    )
    return np.bitwise_xor.reduceat(
        np.uint64(1) << (mix64(pairs) & 63), points.offsets[:-1]
    )
