"""Near-duplicate document detection with min-max hashing (Ji et al., "Min-Max Hash for Jaccard
Similarity", 2013).

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations per signature
and slightly lowers its variance.

1. Sketch every text in one pass. Deduplicate documents with identical shingle sets to the smallest id.
2. Bucket the remaining documents by signature band (LSH). Buckets with the same smallest id form one
   candidate group, so a pair that shares many bands is still compared only about once.
3. Verify groups on their full shingle sets, in tiles that return spanning trees rather than pairs.
4. Merge the trees into connected components.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
)

from rosterlake.llm.tasks import Columns, map_texts, sanitize_text
from rosterlake.llm.tiles import Tiling
from rosterlake.llm.words import (
    HASH_STEP,
    RaggedArray,
    mix64,
    build_shingle_sets,
    hash_words,
)
from rosterlake.operators.clusters import contract_to_stars
from rosterlake.operators.shaping import union_all
from rosterlake.session import materialize_with_cleanup, materialize

_LOWER_CASE = bytes(range(256)).lower()
_SHINGLES_PER_BATCH = 2048
_TREE_SCHEMA = "group long, member long, root long"


@dataclass(frozen=True)
class MinMaxHash:
    """Matching rules and candidate generation for near-duplicate documents.

    Two texts match if the Jaccard similarity of their ``width``-word shingle sets, after ASCII
    lowercasing, is at least ``threshold``. The number of bands is chosen so that a pair exactly at the
    threshold has a false negative probability of about ``miss_rate``.
    """

    threshold: float = 0.8
    width: int = 5
    permutations_per_band: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")

    @property
    def bands(self) -> int:
        """The number of LSH bands per signature."""
        collision_prob = self.threshold ** (2 * self.permutations_per_band)
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def reaches(self, intersection, union):
        """Check ``intersection / union >= threshold`` using integer arithmetic, for arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * ratio.denominator >= union * ratio.numerator

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return the shingle set of each text."""
        return build_shingle_sets(hash_words(texts, _LOWER_CASE), self.width)

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return the minimum and maximum hash for each permutation and set, packed into one uint64."""
        seeds = mix64(
            np.arange(1, self.bands * self.permutations_per_band + 1, dtype=np.uint64)
            * HASH_STEP
        )
        non_empty = np.flatnonzero(shingle_sets.sizes)
        starts = shingle_sets.offsets[non_empty]
        values = mix64(shingle_sets.values).astype(np.uint32)
        permuted = np.empty_like(values)
        min_max = np.zeros((len(seeds), len(shingle_sets), 2), np.uint32)
        for row, multiplier in zip(min_max, seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            row[non_empty, 0] = np.minimum.reduceat(permuted, starts)
            row[non_empty, 1] = np.maximum.reduceat(permuted, starts)
        return min_max.view(np.uint64)[:, :, 0]

    def sketch(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count, 128-bit shingle set digest and band keys."""
        shingle_sets = self.sets(texts)
        keys = np.arange(self.bands, dtype=np.uint64)[:, None] * HASH_STEP
        for min_max in self.signatures(shingle_sets).reshape(
            self.permutations_per_band, self.bands, -1
        ):
            keys = mix64(keys + min_max)
        bands = pa.FixedSizeListArray.from_arrays(
            keys.T.ravel().view(np.int64), self.bands
        )
        return (
            shingle_sets.sizes,
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            bands,
        )

    def span_tiles(self, batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        """Map each member to the smallest member connected to it by verified matches within its tile."""
        shingle_sets = self.sets(batch["text"])
        members = batch["member"].to_numpy()
        is_probe, is_indexed = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "offers")
        )
        roots = members.copy()
        for start, stop in pairwise(offsets.tolist()):
            tile = shingle_sets.rows(start, stop)
            left = np.flatnonzero(is_probe[start:stop])
            right = np.flatnonzero(is_indexed[start:stop])
            overlaps = _count_shared_shingles(tile, left, right)
            edges = np.nonzero(
                self.reaches(
                    overlaps, tile.sizes[left, None] + tile.sizes[right] - overlaps
                )
            )
            roots[start:stop] = _propagate_min_labels(
                members[start:stop], left[edges[0]], right[edges[1]]
            )
        return batch["group"], members, roots


def find_near_duplicate_groups(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the connected component, and only that document is ``kept``. A
    text shorter than the shingle width forms a single shingle. Null texts and texts without words have no
    shingles and never match. Texts are never truncated. Rows with the same id are treated as one document
    and share a result. Rows with a null id never match, have no component and are kept. Empty input
    produces empty output.
    """
    sketches = _sketches(docs, method)
    components = materialize_with_cleanup(
        lambda: _find_connected_components(docs, sketches, method)
    )
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("low", "doc_id").alias("component_id"),
        col("low").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns and one row per non-null id."""
    components = materialize_with_cleanup(
        lambda: _find_connected_components(docs, _sketches(docs, method), method)
    )
    canonical_docs = docs.where(col("doc_id").isNotNull()).join(
        components.select("doc_id"), "doc_id", "left_anti"
    )
    return docs.where(col("doc_id").isNull()).unionByName(
        canonical_docs.dropDuplicates(["doc_id"])
    )


def _sketches(docs: DataFrame, method: MinMaxHash) -> DataFrame:
    return materialize(
        map_texts(
            docs, method.sketch, "n_shingles long, digest binary, bands array<long>"
        )
    )


def _find_connected_components(
    docs: DataFrame, sketches: DataFrame, method: MinMaxHash
) -> DataFrame:
    """Map each ``doc_id`` to its component's smallest id, ``low``, omitting the smallest id itself."""
    sketches = sketches.where("doc_id is not null and n_shingles > 0")
    by_digest = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("root"), count("*").alias("copies")
    )
    sketches = sketches.join(
        materialize(by_digest.where("copies > 1").drop("copies")), "digest", "left"
    )
    exact_edges = sketches.where("doc_id != root").select(
        col("doc_id").alias("member"), "root"
    )

    members = _find_candidate_groups(sketches.where("root is null or root = doc_id"))
    with_texts = members.join(docs.select("doc_id", sanitize_text()), "doc_id").select(
        explode("groups").alias("group"),
        col("doc_id").cast("long").alias("member"),
        lit(True).alias("offers"),
        "text",
    )
    return _merge_trees(
        exact_edges.unionByName(
            _build_verified_trees(Tiling(with_texts), method).drop("group")
        )
    )


def _merge_trees(edges: DataFrame) -> DataFrame:
    """Resolve edges from ``member`` to a smaller ``root`` into the smallest id of each component.

    Most members are leaves with no incoming edges. They only connect their roots to each other, so the
    iterative contraction runs on the roots alone, regardless of how many duplicates each has.
    """
    by_member = edges.where("member != root").groupBy(col("member").alias("doc_id"))
    members = materialize(
        by_member.agg(F.min("root").alias("root"), collect_set("root").alias("roots"))
    )
    root_edges = materialize(
        members.select(
            explode("roots").alias("high"), col("root").alias("low")
        ).distinct()
    )
    roots = root_edges.select(col("high").alias("doc_id")).distinct()
    internal_edges = members.join(roots, "doc_id", "left_semi").selectExpr(
        "doc_id as high", "root as low"
    )
    stars = contract_to_stars(
        root_edges.where("high != low").unionByName(internal_edges)
    )

    leaves = members.join(roots, "doc_id", "left_anti").join(
        stars, col("root") == col("high"), "left"
    )
    return leaves.selectExpr("doc_id", "coalesce(low, root) as low").union(
        stars.select("high", "low")
    )


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that shares an LSH bucket, with each shared bucket's smallest id in ``groups``."""
    entries = sketches.select("doc_id", explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = materialize(buckets.where("size > 1").drop("size"))
    return (
        entries.join(shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(collect_set("leader").alias("groups"))
    )


def _build_verified_trees(tiling: Tiling, method: MinMaxHash) -> DataFrame:
    trees = tiling.first_pass(method.span_tiles, _TREE_SCHEMA)
    if not tiling.has_crowds():
        return trees
    trees = materialize(trees)
    # Only members not yet connected to their group's smallest id need further passes.
    candidates = _prune_candidates(tiling.crowded(), method)
    unresolved_keys = candidates.join(
        trees.where("root != group"), ["group", "member"], "left_semi"
    )
    unresolved = tiling.crowded().join(
        unresolved_keys, ["group", "member"], "left_semi"
    )
    return trees.unionByName(
        tiling.later_passes(
            unresolved, method.span_tiles, _TREE_SCHEMA, expr("root = group")
        )
    )


def _prune_candidates(members: DataFrame, method: MinMaxHash) -> DataFrame:
    """Return ``group`` and ``member`` for members whose Jaccard upper bound meets the threshold.

    Shingles unique to a member add to the union of every pair but never to the intersection. Any match is
    at least as large as the group's smallest member, so its size beyond the shared shingles also adds to
    the union. This prunes, in linear time, large groups of texts that only share a template, as well as
    copies that were edited too heavily to match.
    """

    def extract_shingles(texts: pa.Array) -> Columns:
        shingle_sets = method.sets(texts)
        return shingle_sets.sizes, pa.LargeListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.values.view(np.int64)
        )

    texts = members.select("member", "text").distinct()
    shingle_sets = materialize(
        map_texts(
            texts, extract_shingles, "size long, shingles array<long>", keep=["member"]
        )
    )
    unique_shingles = (
        shingle_sets.select("member", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("member").alias("member"), count("*").alias("holders"))
        .where("holders = 1")
    )
    size, shared = col("size"), col("shared")
    counts = (
        union_all(
            [
                shingle_sets.select("member", "size"),
                unique_shingles.select("member", "holders"),
            ]
        )
        .groupBy("member")
        .agg(
            F.min(size).alias("size"), (F.sum(size) - count("holders")).alias("shared")
        )
        .where(method.reaches(shared, size))
    )
    candidates = materialize(members.select("group", "member").join(counts, "member"))
    min_sizes = materialize(
        candidates.groupBy("group").agg(F.min(size).alias("smallest"))
    )
    min_union = size + greatest(col("smallest") - shared, lit(0))
    eligible = candidates.join(min_sizes, "group").where(
        method.reaches(shared, min_union)
    )
    return eligible.select("group", "member")


def _count_shared_shingles(
    shingle_sets: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the shingle sets indexed by ``left`` and ``right``.

    Multiplies incidence matrices restricted to shingles that occur more than once, so a set's intersection
    with itself may be undercounted.
    """
    order = np.argsort(shingle_sets.values)
    sorted_shingles = shingle_sets.values[order]
    equals_previous = np.r_[False, sorted_shingles[1:] == sorted_shingles[:-1], False][
        : len(sorted_shingles) + 1
    ]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = shingle_sets.owners()[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(columns.max(initial=-1)) + 1
    for offset in range(0, n_columns, _SHINGLES_PER_BATCH):
        start, stop = np.searchsorted(columns, [offset, offset + _SHINGLES_PER_BATCH])
        incidence = np.zeros(
            (len(shingle_sets), min(_SHINGLES_PER_BATCH, n_columns - offset)),
            np.float32,
        )
        incidence[set_ids[start:stop], columns[start:stop] - offset] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _propagate_min_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest label in each node's connected component, given edges ``left`` to ``right``."""
    labels = labels.copy()
    while (mismatched := labels[left] != labels[right]).any():
        np.minimum.at(labels, left[mismatched], labels[right[mismatched]])
        np.minimum.at(labels, right[mismatched], labels[left[mismatched]])
    return labels
