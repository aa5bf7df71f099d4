"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

The containment of an item in a document is the fraction of the item's word shingles found in the
document. Jaccard similarity is close to zero for long documents, so signatures are not compared
directly. Instead, the search relies on each of an item's min-hashes occurring in a document with
probability equal to the containment, regardless of document length.

As in LSH Ensemble (Zhu et al., 2016), the indexed sets are partitioned by size, and the search
parameters are tuned to each partition's bounds: the sketch size, the minimum number of hits and the
minimum document size. Candidates are verified against the full shingle sets.

A verbatim excerpt of an item can fall below any containment threshold. To detect excerpts, each item's
fixed-length passages (word n-grams) are also indexed and matched exactly against the document's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length

from rosterlake.llm.tasks import (
    Columns,
    filter_texts,
    map_batches,
    slice_batches,
    sanitize_text,
)
from rosterlake.llm.words import (
    PUNCTUATION_AS_SPACE,
    RaggedArray,
    concat_ranges,
    build_shingle_sets,
    hash_ngrams,
    hash_words,
)
from rosterlake.operators.ordered import add_running_aggregates
from rosterlake.session import materialize

_MATCH_SCHEMA = "doc_id long, item_id long, n_shared long, containment double"


@dataclass(frozen=True)
class Containment:
    """Match criteria and search parameters for benchmark leak detection.

    An item has leaked into a document that contains at least ``threshold`` of its ``width``-word shingles,
    ignoring case and ASCII punctuation. Each item's sketch holds up to ``sketch_size`` min-hashes, and the
    false negative rate is at most ``miss_rate``. The benchmark is broadcast in blocks of ``block_bytes``
    of text, plus at most one item, and each block takes one pass over the documents.

    If ``passage_words`` is set, a document also matches when it contains that many consecutive words of
    an item, regardless of line breaks or containment.
    """

    threshold: float = 0.8
    width: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-9
    block_bytes: int = 16 << 20
    passage_words: int | None = None

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be in (0, 1]")
        if (1 - self.threshold) ** self.sketch_size > self.miss_rate:
            raise ValueError(
                "sketch_size is too small for this threshold and miss_rate"
            )
        if self.passage_words is not None and self.passage_words < self.width:
            raise ValueError("passage_words must be at least width")

    def words(self, texts: pa.Array) -> RaggedArray:
        """Split each text into lowercase words and hash them."""
        return hash_words(pc.utf8_lower(texts), PUNCTUATION_AS_SPACE)

    def needed(self, size: int) -> int:
        """Return the minimum overlap required to match an item with ``size`` shingles."""
        return math.ceil(Fraction(self.threshold).limit_denominator(10_000) * size)

    def tune(self, min_size: int, max_size: int) -> tuple[int, int]:
        """Return the number of min-hashes and required hits for items in the given size range."""
        max_missing = max_size - self.needed(max_size)
        num_hashes = min(2 * max_missing + 1, min_size, self.sketch_size)
        hits, miss_prob = 0, 0.0
        while hits < num_hashes:
            miss_prob += (
                math.comb(num_hashes, hits)
                * self.threshold**hits
                * (1 - self.threshold) ** (num_hashes - hits)
            )
            if miss_prob > self.miss_rate:
                break
            hits += 1
        hits = max(hits, num_hashes - max_missing)
        return (
            (num_hashes, hits) if hits else (min(max_missing + 1, self.sketch_size), 1)
        )


class _Postings:
    """Inverted index from hashes to the items that contain them."""

    def __init__(self, items: RaggedArray) -> None:
        order = np.argsort(items.values)
        self._hashes = items.values[order]
        self._owners = items.owners()[order]
        self._maybe = np.zeros(1 << max(16, (8 * len(order)).bit_length()), bool)
        self._maybe[self._slots(self._hashes)] = True

    def hits(
        self, documents: RaggedArray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row index, matching items, hits per item) for each document with an indexed hash."""
        positions = np.flatnonzero(self._maybe[self._slots(documents.values)])
        starts = self._hashes.searchsorted(documents.values[positions])
        counts = (
            self._hashes.searchsorted(documents.values[positions], "right") - starts
        )
        positions, starts, counts = (
            values[counts > 0] for values in (positions, starts, counts)
        )
        bounds = positions.searchsorted(documents.offsets)
        for row in np.flatnonzero(np.diff(bounds)):
            span = slice(bounds[row], bounds[row + 1])
            yield row, *np.unique(
                self._owners[concat_ranges(starts[span], counts[span])],
                return_counts=True,
            )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._maybe) - 1)


class ItemIndex:
    """Index of benchmark items by min-hash and passage, with full shingle sets for verification."""

    def __init__(self, ids: pa.Array, texts: pa.Array, config: Containment) -> None:
        words = config.words(texts)
        self._ids = ids
        self._method = config
        self._items = build_shingle_sets(words, config.width)
        sizes = self._items.sizes
        sketch_sizes, self._hits, self._least_size = np.zeros((3, len(sizes)), np.int64)
        partitions = np.frexp(sizes)[1]
        for partition in np.unique(partitions[sizes > 0]):
            mask = partitions == partition
            min_size = int(sizes[mask].min())
            max_size = int(sizes[mask].max())
            sketch_sizes[mask], self._hits[mask] = config.tune(min_size, max_size)
            self._least_size[mask] = config.needed(min_size)

        # The sets are sorted by hash, so their first values are their min-hashes.
        sketch_sizes = np.minimum(sketch_sizes, sizes)
        sketches = RaggedArray.of(
            self._items.values[concat_ranges(self._items.offsets[:-1], sketch_sizes)],
            sketch_sizes,
        )
        self._sketches = _Postings(sketches)
        self._passages = None
        if config.passage_words:
            self._passages = _Postings(
                hash_ngrams(words, config.passage_words).distinct()
            )

    def search(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
        """Return the row index, item id, shared shingle count and containment of each leak as arrays."""
        words = self._method.words(texts)
        documents = build_shingle_sets(words, self._method.width)
        passage_matches = set(self._quotations(words))
        matches = []
        for row, item in sorted(passage_matches.union(self._candidates(documents))):
            document = documents[row]
            shingles = self._items[item]
            overlap = np.count_nonzero(
                document.take(document.searchsorted(shingles), mode="clip") == shingles
            )
            if (row, item) in passage_matches or overlap >= self._method.needed(
                len(shingles)
            ):
                matches.append((row, item, overlap))
        rows, items, overlap = np.array(matches, np.int64).reshape(-1, 3).T
        return rows, self._ids.take(items), overlap, overlap / self._items.sizes[items]

    def _candidates(self, documents: RaggedArray) -> Iterator[tuple[int, int]]:
        sizes = documents.sizes
        for row, items, hits in self._sketches.hits(documents):
            for item in items[
                (hits >= self._hits[items]) & (sizes[row] >= self._least_size[items])
            ]:
                yield row, item

    def _quotations(self, words: RaggedArray) -> Iterator[tuple[int, int]]:
        if self._passages is not None:
            for row, items, _ in self._passages.hits(
                hash_ngrams(words, self._method.passage_words).distinct()
            ):
                for item in items:
                    yield row, item


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: Containment = Containment()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``n_shared`` and ``containment`` for each document and leaked item.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Documents are never truncated or shuffled.
    Null texts and texts without words match nothing, and an item shorter than a shingle matches only a
    document with exactly the same words. Benchmark rows are deduplicated, duplicate documents are each
    reported, and null ids are preserved. The result is empty if either input is empty.
    """
    sanitized_docs = docs.select("doc_id", sanitize_text())
    leaks = None
    for index in _broadcast_indexes(benchmark, config):
        block_leaks = map_batches(
            sanitized_docs, partial(_find_leaks_in_batches, index), _MATCH_SCHEMA
        )
        leaks = (
            block_leaks
            if leaks is None
            else materialize(leaks).unionByName(block_leaks)
        )
    return leaks


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Containment = Containment()
) -> DataFrame:
    """Drop the documents that ``find_leaks`` would flag, preserving all columns."""
    for block_id, index in enumerate(_broadcast_indexes(benchmark, config)):
        docs = filter_texts(
            materialize(docs) if block_id else docs, partial(_mark_clean, index)
        )
    return docs


def _find_leaks_in_batches(
    index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        rows, *match_cols = index.value.search(batch["text"])
        yield batch["doc_id"].take(rows), *match_cols


def _mark_clean(index: Broadcast, texts: pa.Array) -> np.ndarray:
    return np.bincount(index.value.search(texts)[0], minlength=len(texts)) == 0


def _broadcast_indexes(
    benchmark: DataFrame, config: Containment
) -> Iterator[Broadcast]:
    """Yield a broadcast index for each benchmark block, or one empty index for an empty benchmark.

    Each broadcast is unpersisted from the executors once the caller has advanced past the next one.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_text()).distinct()
    with_offsets = add_running_aggregates(
        items, [], ["item_id", "text"], before=(F.sum, octet_length("text") + 8)
    )
    blocks = materialize(
        with_offsets.withColumn(
            "block", expr(f"coalesce(before, 0) div {config.block_bytes}")
        )
    )
    previous_index = None
    for block_id in sorted(
        row.block for row in blocks.select("block").distinct().collect()
    ) or [0]:
        table = (
            blocks.where(col("block") == block_id).select("item_id", "text").toArrow()
        )
        ids, texts = (column.combine_chunks() for column in table.columns)
        index = benchmark.sparkSession.sparkContext.broadcast(
            ItemIndex(ids, texts, config)
        )
        yield index
        if previous_index is not None:
            previous_index.unpersist()
        previous_index = index
