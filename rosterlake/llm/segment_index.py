"""Build and probe a segment index over the lines of one ``segment_join`` cell.

Texts store only the low byte of each code point. This never increases edit distance, so no matches are lost.

Boilerplate and near-duplicates cause increasing bucket skew as a corpus grows. Pairs are never enumerated
for an *oversized* bucket. Its lines are instead split into more, shorter segments than required and indexed
by only the rarest. Any segments work, provided they do not overlap and outnumber the allowed edits. This
separates lines that merely share a phrase, while near-duplicates stay together and are emitted as one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import starmap
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rosterlake.llm.key_filter import KeyFilter
from rosterlake.llm.tasks import SLICE_BYTES, Columns, split_by_size
from rosterlake.llm.words import HASH_STEP, mix64, concat_ranges

if TYPE_CHECKING:
    from rosterlake.llm.line_dedup import EditJoin

# Full lines have at least this many trailing zero bytes, so that no substring is truncated.
PADDING = 8

_HASH_BATCH_SIZE = 1 << 15
_PAIRS_PER_BATCH = 1 << 15
# Buckets with more lines than this are oversized.
_RARE_BUCKET = 8
# Divisors applied to the segment size at successive refinement levels.
_REFINEMENT_FACTORS = (1.4, 2, 3, 5)
# If refinement fails, all lines in buckets larger than this are emitted without pairwise filtering.
_SCREENED_BUCKET = 64
_COUNTER_BITS = 23


class LineBatch(NamedTuple):
    """A columnar batch of a cell's lines. Each row of ``texts`` holds the bytes of an excerpt or a full line."""

    doc_ids: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    letters: np.ndarray
    texts: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable[LineBatch]) -> LineBatch:
        """Concatenate the batches."""
        return cls(*map(np.concatenate, zip(*batches)))

    def take(self, rows: np.ndarray | slice) -> LineBatch:
        """Return a batch of the selected rows."""
        return LineBatch(*(column[rows] for column in self))

    def parts(self, size: int) -> Iterator[tuple[slice, LineBatch]]:
        """Yield row slices and their sub-batches, each with about ``size`` bytes of text."""
        return ((rows, self.take(rows)) for rows in _steps(*self.texts.shape, size))

    def place_hashes(self, rows: np.ndarray) -> np.ndarray:
        """Hash the document id and line number of each selected row."""
        hashes = mix64(
            mix64(self.doc_ids[rows].view(np.uint64))
            + self.numbers[rows].astype(np.uint64)
        )
        return hashes.view(np.int64)


Hasher = Callable[[LineBatch], np.ndarray]


class Band(NamedTuple):
    """A set of substrings of the same ``size``, as defined by ``EditJoin.layout``."""

    size: int
    distances: np.ndarray
    zones: np.ndarray
    in_place: np.ndarray

    @property
    def width(self) -> int:
        """The length of an excerpt."""
        return 2 * (int(np.ptp(self.distances)) + self.size)

    def only(self, selection: np.ndarray) -> Band:
        """Return a band containing only the selected substrings."""
        return Band(
            self.size,
            self.distances[selection],
            self.zones[selection],
            self.in_place[selection],
        )

    def excerpts(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Extract the spans that the band's substrings cover from both ends of each line in ``text``."""
        min_distance = int(self.distances.min())
        half_width = self.width // 2
        offsets = np.stack(
            [starts + min_distance, starts + lengths - min_distance - half_width],
            axis=1,
        )
        return sliding_window_view(text, half_width)[offsets].reshape(
            len(starts), self.width
        )

    def hasher(
        self, low: int, selection: np.ndarray | slice = np.s_[:]
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Build a hasher for the selected excerpt substrings, salted by zone and length class start ``low``."""
        offsets = self.distances[selection] - self.distances.min()
        zones = self.zones[selection]
        starts = np.where(zones % 2, self.width - self.size - offsets, offsets)
        salts = mix64((low << 8 | zones).astype(np.uint64))
        return lambda excerpts: _hashes(excerpts, starts, self.size) + salts


def find_suspects(
    method: EditJoin,
    low: int,
    band: Band,
    own: LineBatch,
    probe_batches: Iterable[LineBatch],
) -> Iterator[Columns]:
    """Yield the document id and line number of each candidate line once, using only excerpts.

    A line is a candidate if it hits an oversized bucket or has a likely match.
    """
    hash_segments = band.hasher(low, band.in_place)
    hash_shifted = band.hasher(low, ~band.in_place)
    index = _SegmentIndex(
        own, np.arange(len(own.lengths)), lambda batch: hash_segments(batch.texts)
    )
    build_mask = np.zeros(len(own.lengths), bool)
    hash_all = band.hasher(low)

    def mark_candidates(
        lines: LineBatch, probe_mask: np.ndarray, rows: np.ndarray, buckets: np.ndarray
    ) -> None:
        oversized = index.sizes[buckets] > _RARE_BUCKET
        probe_mask[rows[oversized]] = True
        for probe_rows, build_rows in index.pairs(
            rows[~oversized], buckets[~oversized]
        ):
            candidates = np.flatnonzero(
                ~(probe_mask[probe_rows] & build_mask[build_rows])
            )
            candidates = candidates[
                _filter_candidate_pairs(
                    method, lines, probe_rows[candidates], own, build_rows[candidates]
                )
            ]
            probe_mask[probe_rows[candidates]] = build_mask[build_rows[candidates]] = (
                True
            )

    mark_candidates(own, build_mask, *index.entries(1))
    for rows, lines in own.parts(SLICE_BYTES):
        mark_candidates(
            lines,
            build_mask[rows],
            *index.probe(lines, lambda batch: hash_shifted(batch.texts)),
        )
    for lines in probe_batches:
        probe_mask = np.zeros(len(lines.lengths), bool)
        mark_candidates(
            lines, probe_mask, *index.probe(lines, lambda batch: hash_all(batch.texts))
        )
        yield lines.doc_ids[probe_mask], lines.numbers[probe_mask]
    yield own.doc_ids[build_mask], own.numbers[build_mask]


def find_groups(
    method: EditJoin,
    low: int,
    band: Band,
    own: LineBatch,
    probe_batches: Iterable[LineBatch],
) -> Iterator[Columns]:
    """Group full lines so that similar lines share a group, yielding group ids, document ids and line numbers.

    Near-duplicates collide in many buckets, so matching indexed lines are merged into one group and each
    is emitted once.
    """
    own = own.take(np.lexsort((own.numbers, own.doc_ids)))
    levels = list(_build_index_levels(low, band, own))
    build_ngrams = _ngram_bitsets(own)
    parents = np.arange(len(own.lengths))
    matched = np.zeros(len(own.lengths), bool)

    def find_pairs(
        lines: LineBatch, ngrams: np.ndarray, probe_groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs of probe and build rows, skipping pairs already in the same group."""
        pending_rows = np.arange(len(lines.lengths))
        for index, probe_hasher, max_bucket_size, deferred in levels:
            rows, buckets = index.probe(lines.take(pending_rows), probe_hasher)
            rows = pending_rows[rows]
            oversized = index.sizes[buckets] > max_bucket_size
            if index is levels[-1].index:
                # The first line represents an oversized bucket, since the rest pair with it when they probe.
                yield rows[oversized], index.firsts(buckets[oversized])
            needs_refinement = (
                np.bincount(rows[oversized], minlength=len(lines.lengths)) > 0
            )
            for probe_rows, build_rows in index.pairs(
                rows[~oversized], buckets[~oversized]
            ):
                is_new = (probe_groups[probe_rows] != parents[build_rows]) & ~(
                    needs_refinement[probe_rows] & deferred[build_rows]
                )
                probe_rows, build_rows = _distinct_pairs(
                    probe_rows[is_new], build_rows[is_new]
                )
                candidates = _filter_candidate_pairs(
                    method, lines, probe_rows, own, build_rows
                )
                probe_rows = probe_rows[candidates]
                build_rows = build_rows[candidates]
                max_edits = method.edits(
                    np.minimum(
                        lines.lengths[probe_rows],
                        own.lengths[build_rows],
                        dtype=np.int64,
                    )
                )
                similar = (
                    _count_unshared_ngrams(ngrams, probe_rows, build_ngrams, build_rows)
                    <= _choose_ngram_size(own) * max_edits
                )
                yield probe_rows[similar], build_rows[similar]
            pending_rows = np.flatnonzero(needs_refinement)
            if not len(pending_rows):
                return

    for row_slice, lines in own.parts(SLICE_BYTES):
        for probe_rows, build_rows in find_pairs(
            lines, build_ngrams[row_slice], parents[row_slice]
        ):
            matched[probe_rows + row_slice.start] = matched[build_rows] = True
            _union_trees(parents, probe_rows + row_slice.start, build_rows)
    _find_roots(parents, np.arange(len(parents)))
    for lines in probe_batches:
        probe_groups, memberships = np.full(len(lines.lengths), -1), []
        for probe_rows, build_rows in find_pairs(
            lines, _ngram_bitsets(lines), probe_groups
        ):
            matched[build_rows], probe_groups[probe_rows] = True, parents[build_rows]
            memberships.append(_distinct_pairs(parents[build_rows], probe_rows))
        if memberships:
            groups, rows = _distinct_pairs(*map(np.concatenate, zip(*memberships)))
            yield own.place_hashes(groups), lines.doc_ids[rows], lines.numbers[rows]
    yield own.place_hashes(parents[matched]), own.doc_ids[matched], own.numbers[matched]


def _distinct_pairs(
    left_rows: np.ndarray, right_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs of row indices."""
    pairs = np.sort(left_rows << 32 | right_rows)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & ((1 << 32) - 1)


def _union_trees(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair of rows under the lower-indexed root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.maximum(left, right)[disjoint],
            np.minimum(left, right)[disjoint],
        )
        np.minimum.at(parents, left, right)


def _find_roots(parents: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return each row's union-find root, applying path compression in place."""
    while ((ancestors := parents[parents[rows]]) != parents[rows]).any():
        parents[rows] = ancestors
    return ancestors


class _SegmentIndex:
    """An inverted index from segment hashes to buckets of a cell's ``rows``, which must be in ascending order."""

    def __init__(
        self, lines: LineBatch, rows: np.ndarray, segment_hasher: Hasher
    ) -> None:
        self._line_bits = int(rows[-1]).bit_length()
        keys = np.concatenate(
            [segment_hasher(batch) for _, batch in lines.parts(_HASH_BATCH_SIZE)]
        )
        # Replace each key's low bits with its row index, so a plain sort suffices instead of an argsort.
        keys >>= self._line_bits
        keys <<= self._line_bits
        keys |= rows.astype(np.uint64)[:, None]
        keys = keys.ravel()
        keys.sort()
        keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
        self._owners = (keys & ((1 << self._line_bits) - 1)).astype(np.int32)
        keys >>= self._line_bits
        offsets = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True]).astype(
            np.int32
        )
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self._keys = keys[self._starts]
        self._filter = KeyFilter(self._keys.view(np.int64))

    def entries(self, size_threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and bucket of each entry in buckets larger than ``size_threshold``."""
        buckets = np.flatnonzero(self.sizes > size_threshold)
        sizes = self.sizes[buckets]
        return self._owners[
            concat_ranges(self._starts[buckets], sizes)
        ], buckets.repeat(sizes)

    def firsts(self, buckets: np.ndarray) -> np.ndarray:
        """Return the first row in each of the given buckets."""
        return self._owners[self._starts[buckets]]

    def probe(
        self, lines: LineBatch, probe_hasher: Hasher
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row in ``lines`` and the matching bucket for each probe key found in the index."""
        candidates = []
        for rows, batch in lines.parts(_HASH_BATCH_SIZE):
            keys = probe_hasher(batch) >> self._line_bits
            hits = np.flatnonzero(self._filter.may_have(keys.view(np.int64)))
            candidates.append((keys.take(hits), hits // keys.shape[1] + rows.start))
        keys, rows = map(np.concatenate, zip(*candidates))
        order = keys.argsort()
        keys, rows = keys[order], rows[order]
        buckets = self._keys.searchsorted(keys)
        found = self._keys.take(buckets, mode="clip") == keys
        return rows[found], buckets[found]

    def pairs(
        self, rows: np.ndarray, buckets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each probe row with every row in its bucket, yielding the pairs in batches."""
        starts = self._starts[buckets]
        sizes = self.sizes[buckets]
        for chunk in starmap(slice, split_by_size(sizes, _PAIRS_PER_BATCH)):
            yield rows[chunk].repeat(sizes[chunk]), self._owners[
                concat_ranges(starts[chunk], sizes[chunk])
            ]


class _IndexLevel(NamedTuple):
    """An index with its probe hasher, bucket size limit and mask of lines deferred to the next level."""

    index: _SegmentIndex
    probes: Hasher
    limit: int
    deferred: np.ndarray


def _build_index_levels(low: int, band: Band, own: LineBatch) -> Iterator[_IndexLevel]:
    """Yield indexes on progressively shorter segments, each covering the previous level's oversized buckets.

    Lines with too little distinctive content for these levels fall back to a final index on regular segments.
    """
    rows, lines = np.arange(len(own.lengths)), own
    for size in dict.fromkeys(
        max(int(band.size / factor), 1) for factor in _REFINEMENT_FACTORS
    ):
        index = _SegmentIndex(
            lines,
            rows,
            _make_rare_segment_hasher(lines, size, int(band.in_place.sum())),
        )
        deferred = (
            np.bincount(index.entries(_RARE_BUCKET)[0], minlength=len(own.lengths)) > 0
        )
        yield _IndexLevel(
            index, partial(_hash_substrings, size), _RARE_BUCKET, deferred
        )
        if not deferred.any():
            return
        rows = np.flatnonzero(deferred)
        lines = own.take(deferred)

    def hash_excerpts(
        hasher: Callable[[np.ndarray], np.ndarray], batch: LineBatch
    ) -> np.ndarray:
        starts = np.arange(0, batch.texts.size, batch.texts.shape[1])
        return hasher(band.excerpts(batch.texts.ravel(), starts, batch.lengths))

    index = _SegmentIndex(
        lines, rows, partial(hash_excerpts, band.hasher(low, band.in_place))
    )
    yield _IndexLevel(
        index,
        partial(hash_excerpts, band.hasher(low)),
        _SCREENED_BUCKET,
        np.zeros_like(deferred),
    )


def _make_rare_segment_hasher(lines: LineBatch, size: int, num_segments: int) -> Hasher:
    """Build a hasher for each line's ``num_segments`` rarest fixed-size segments, by frequency in ``lines``."""
    starts = np.arange(0, int(lines.lengths.max()) - size + 1, size)
    bits = min((len(lines.lengths) * len(starts)).bit_length() + 1, _COUNTER_BITS)
    counters = np.zeros(1 << bits, np.int32)
    for _, batch in lines.parts(_HASH_BATCH_SIZE):
        slots = (_hashes(batch.texts, starts, size) >> (64 - bits)).view(np.int64)
        np.add.at(counters, slots.ravel(), np.int32(1))

    def hash_rarest_segments(batch: LineBatch) -> np.ndarray:
        keys = _hashes(batch.texts, starts, size)
        counts = counters.take((keys >> (64 - bits)).view(np.int64))
        counts[starts + size > batch.lengths[:, None]] = np.iinfo(np.int32).max
        return np.take_along_axis(
            keys,
            counts.argpartition(num_segments - 1, axis=1)[:, :num_segments],
            axis=1,
        )

    return hash_rarest_segments


def _hashes(texts: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash each row's substrings at ``starts``. Long substrings use only their first and last 8 bytes."""
    texts = (
        np.pad(texts, ((0, 0), (0, 8 - size)))
        if size < 8
        else np.ascontiguousarray(texts)
    )
    num_rows, width = texts.shape
    uint64_windows = np.ndarray(
        (num_rows, width - 7), "<u8", texts, strides=(width, 1)
    ).copy()
    keys = uint64_windows.take(starts, axis=1)
    if size < 8:
        keys &= (1 << 8 * size) - 1
    keys *= HASH_STEP
    keys ^= keys >> 32
    if size > 8:
        keys += uint64_windows.take(starts + (size - 8), axis=1)
    keys *= HASH_STEP
    return keys


def _hash_substrings(size: int, lines: LineBatch) -> np.ndarray:
    return _hashes(lines.texts, np.arange(lines.texts.shape[1] - size + 1), size)


def _filter_candidate_pairs(
    method: EditJoin,
    lines: LineBatch,
    rows: np.ndarray,
    own: LineBatch,
    build_rows: np.ndarray,
) -> np.ndarray:
    """Return the indices of pairs that pass the length and character histogram filters, excluding self-pairs.

    An edit adds at most one character and removes at most one. Count overflow can only underestimate distance.
    """
    histogram_diff = lines.letters.take(rows, axis=0) - own.letters.take(
        build_rows, axis=0
    )
    histogram_diff = np.einsum(
        "ij->i", np.abs(histogram_diff).view(np.uint8).astype(np.uint16)
    )
    probe_lengths = lines.lengths[rows].astype(np.int64)
    build_lengths = own.lengths[build_rows]
    length_diff = np.abs(probe_lengths - build_lengths)
    max_edits = method.edits(np.minimum(probe_lengths, build_lengths))
    candidates = np.flatnonzero(
        (length_diff <= max_edits) & (histogram_diff + length_diff <= 2 * max_edits)
    )
    rows = rows[candidates]
    build_rows = build_rows[candidates]
    return candidates[
        (lines.doc_ids[rows] != own.doc_ids[build_rows])
        | (lines.numbers[rows] != own.numbers[build_rows])
    ]


def _choose_ngram_size(lines: LineBatch) -> int:
    """Choose an n-gram size at which unrelated lines of this length share few n-grams."""
    return min(max(lines.texts.shape[1].bit_length() - 5, 2), PADDING)


def _ngram_bitsets(lines: LineBatch) -> np.ndarray:
    """Build a bitset of n-gram hashes for each full line."""
    bits = max(lines.texts.shape[1].bit_length() + 1, 6)
    bitsets = []
    for _, batch in lines.parts(_HASH_BATCH_SIZE):
        slots = (
            _hash_substrings(_choose_ngram_size(lines), batch) >> (64 - bits)
        ).view(np.int64)
        slots += np.arange(len(slots))[:, None] << bits
        bitmap = np.zeros(len(slots) << bits, bool)
        bitmap[slots.ravel()] = True
        bitsets.append(np.packbits(bitmap).view(np.uint64).reshape(len(slots), -1))
    return np.concatenate(bitsets)


def _count_unshared_ngrams(
    ngrams: np.ndarray,
    rows: np.ndarray,
    build_ngrams: np.ndarray,
    build_rows: np.ndarray,
) -> np.ndarray:
    """Return the size of the larger one-sided bitset difference per pair. An edit changes at most n n-grams."""
    unshared_counts = np.zeros(len(rows), np.int64)
    for chunk in _steps(len(rows), ngrams.shape[1], _HASH_BATCH_SIZE):
        left = ngrams[rows[chunk]]
        right = build_ngrams[build_rows[chunk]]
        unshared_counts[chunk] = (
            np.bitwise_count([left & ~right, right & ~left]).sum(axis=2).max(axis=0)
        )
    return unshared_counts


def _steps(rows: int, width: int, size: int) -> Iterator[slice]:
    """Split a table's rows into slices of about ``size`` values each."""
    step = max(size // width, 1)
    return (slice(start, start + step) for start in range(0, rows, step))
