"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a fixed random vector of +1 and -1. An n-gram's vector is the product of its letters'
vectors, each rotated by its position, and a text's profile is the sum over its n-grams. A language's
prototype is the sum of its training texts' profiles, and a text is assigned the language whose prototype
has the highest cosine similarity. The model is one vector per language, regardless of corpus size.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from rosterlake.llm.tasks import (
    Columns,
    split_by_size,
    map_batches,
    map_texts,
    slice_batches,
    sanitize_text,
)
from rosterlake.llm.words import HASH_STEP, RaggedArray, mix64, concat_ranges

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_SEPARATOR = ord(" ")
_NGRAMS_PER_BATCH = 256
# Batch size in letters for n-gram counting. Each text counts as at least 1/256 of a batch.
_LETTERS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Language labels in alphabetical order, with a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's predicted language and its cosine similarity, clipped to [0, 1]."""
        dimensions = self.prototypes.shape[1]
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for start, ngrams, weights in (
            _iter_weighted_ngrams(texts) if self.languages else ()
        ):
            profiles = bundle(ngrams, weights, dimensions)
            norms = np.linalg.norm(profiles, axis=1)
            rows = np.flatnonzero(norms)
            similarities = (
                profiles[rows] @ self.prototypes.T / norms[rows, None]
            ).round(9)
            label_indices[start + rows] = similarities.argmax(axis=1)
            scores[start + rows] = similarities.max(axis=1).clip(0, 1)
        return pa.array([*self.languages, UNDETERMINED]).take(label_indices), scores


def train_languages(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Train language prototypes on the ``text`` and ``lang`` columns in a single pass.

    Rows with a null label or no letters are ignored. Each task pre-aggregates its profiles, so only one
    vector per task and language is shuffled. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` labels.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(dimensions, np.int64)
        )
        for batch in slice_batches(batches):
            labels = batch["lang"].to_numpy(zero_copy_only=False)
            for start, ngrams, weights in _iter_weighted_ngrams(batch["text"]):
                row_labels = labels[start : start + len(weights)]
                unique_labels = np.unique(row_labels)
                label_weights = (unique_labels[:, None] == row_labels).astype(
                    np.float32
                ) @ weights
                for language, profile in zip(
                    unique_labels, bundle(ngrams, label_weights, dimensions)
                ):
                    totals[language] += profile.astype(np.int64)
            _validate_language_count(len(totals))
        yield list(totals), list(totals.values())

    labelled_df = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text()
    )
    profile_sums = (
        map_batches(labelled_df, sum_profiles, "lang string, profile array<long>")
        .select("lang", posexplode("profile"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"])
        .take(MAX_LANGUAGES + 1)
    )
    _validate_language_count(len(profile_sums))
    profiles = {
        language: profile for language, profile in sorted(profile_sums) if any(profile)
    }
    prototypes = np.array(list(profiles.values()), float).reshape(-1, dimensions)
    return LanguageModel(
        tuple(profiles), prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each row, using only its full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Duplicate rows and null ids are processed like any other
    row, and empty input returns no rows.
    """
    return map_texts(docs, model.predict, "lang_pred string, score double")


def bundle(ngrams: np.ndarray, weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the weighted sum of the ``ngrams`` hypervectors for each row of ``weights``.

    Vectors are bit-packed, with a set bit encoding -1, so their element-wise product is an XOR.
    """
    ngram_vectors = np.zeros((len(ngrams), dimensions // 64), np.uint64)
    for position in range(_NGRAM_SIZE):
        letters, letter_indices = np.unique(
            (ngrams >> position * _LETTER_BITS) % (1 << _LETTER_BITS),
            return_inverse=True,
        )
        counters = (letters[:, None] * dimensions + np.arange(dimensions // 64)).astype(
            np.uint64
        )
        ngram_vectors ^= np.roll(mix64(counters * HASH_STEP), position, axis=1)[
            letter_indices
        ]

    negative_sums = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        bits = np.unpackbits(
            ngram_vectors[start : start + _NGRAMS_PER_BATCH].view(np.uint8), axis=1
        )
        negative_sums += weights[:, start : start + _NGRAMS_PER_BATCH] @ bits.astype(
            np.float32
        )
    return weights.sum(axis=1, keepdims=True, dtype=float) - 2 * negative_sums


def _iter_weighted_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start index, distinct n-grams and text-by-n-gram weight matrix for each batch of texts.

    An n-gram's weight is the rounded square root of its count, so a repeated word cannot dominate.
    """
    letters = _normalize_letters(texts)
    for start, stop in split_by_size(
        np.maximum(letters.sizes, _LETTERS_PER_BATCH // 256), _LETTERS_PER_BATCH
    ):
        batch = letters.rows(start, stop)
        packed = batch.values.astype(np.int64)
        for _ in range(1, _NGRAM_SIZE):
            packed = (packed[1:] << _LETTER_BITS) | batch.values[
                : max(len(packed) - 1, 0)
            ]
        sizes = np.maximum(batch.sizes - _NGRAM_SIZE + 1, 0)
        encoded = pa.array(
            packed[concat_ranges(batch.offsets[:-1], sizes)]
        ).dictionary_encode()
        ngrams = encoded.dictionary.to_numpy()
        flat_indices = (
            np.repeat(np.arange(len(batch)) * len(ngrams), sizes)
            + encoded.indices.to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=len(batch) * len(ngrams)).astype(
            np.float32
        )
        yield start, ngrams, np.rint(np.sqrt(counts)).reshape(len(batch), len(ngrams))


def _normalize_letters(texts: pa.Array) -> RaggedArray:
    """Lowercase each text, pad both ends, and collapse each run of non-letters into one separator."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    folded = RaggedArray.of(
        _case_folding_table().take(code_points),
        np.array([len(text) for text in padded]),
    )
    keep_mask = folded.values != _SEPARATOR
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[folded.offsets[:-1]] = True
    return RaggedArray.of(
        folded.values[keep_mask], folded.sizes - folded.count(~keep_mask)
    )


@cache
def _case_folding_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0]) if char.isalpha() else _SEPARATOR for char in characters),
        np.int32,
    )


def _validate_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
