"""Word lists for the quality rules: matching listed words in texts and learning new ones from labelled data.

Matching is case-insensitive, and punctuation is treated as whitespace.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    get,
    inline,
    log,
    lower,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from rosterlake.llm.tasks import sanitize_text
from rosterlake.llm.words import PUNCTUATION_AS_SPACE, RaggedArray, hash_words
from rosterlake.session import materialize, temporary_stages

# Latin-1 symbols and the General Punctuation block: curly quotes, dashes, guillemets, etc.
_UNICODE_PUNCTUATION = r"\x{A0}-\x{BF}\x{2000}-\x{206F}"
_STEM_LENGTH = 5
# Family-wise error rate across all tested words and stems.
_SIGNIFICANCE_LEVEL = 0.01


class WordList:
    """A list of words, stored and matched by hash."""

    def __init__(self, words: Sequence[str]) -> None:
        hashes = _hash_normalized_words(pa.array(words, pa.string()))
        if (hashes.sizes != 1).any():
            raise ValueError("Each entry of a word list must be one word")
        self._hashes = pa.array(hashes.values)

    def find(self, texts: pa.Array) -> RaggedArray:
        """Return the hashes of the listed words found in each text, in order and including duplicates."""
        word_hashes = _hash_normalized_words(texts)
        is_listed = pc.is_in(word_hashes.values, self._hashes).to_numpy(
            zero_copy_only=False
        )
        return RaggedArray.of(
            word_hashes.values[is_listed], word_hashes.count(is_listed)
        )


def learn_toxic_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 20_000,
    min_odds: int = 4,
    clean_share: float = 0.002,
    max_words: int = 10_000,
) -> list[str]:
    """Return words that indicate toxic documents, sorted by descending toxic count, then alphabetically.

    ``labels`` has a ``doc_id`` and a ``toxic`` flag of 0 or 1. At most ``sample_rows`` labelled ids are
    sampled by hash and broadcast, and at most ``max_words`` words are returned. Each word's clean document
    count gets add-one smoothing. A word is selected if that count is at most ``clean_share`` of the clean
    documents and its toxic count is at least ``min_odds`` times as high. Toxic documents in which the word
    has the same context (previous and next word) count once, so duplicates add no evidence.

    A small sample cannot establish that a word is that rare. A word is therefore also selected if its clean
    count is consistent with that limit and it reaches ``min_odds`` with statistical significance, either
    alone or pooled with the words that share its five-letter stem.

    Null ids and labels are ignored, an id with conflicting labels is toxic, null and empty texts have no
    words, and texts are never truncated. Empty tables or too few labels yield an empty list.
    """
    valid_labels = labels.where("doc_id is not null and toxic is not null")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    with temporary_stages():
        sample = materialize(
            docs.select("doc_id", sanitize_text()).join(
                broadcast(sampled_labels), "doc_id"
            )
        )
        max_clean_docs = clean_share * sample.where("not toxic").count()
        contexts, clean_counts = _extract_word_stats(sample)
        contexts, clean_counts = materialize(contexts), materialize(clean_counts)
        word_counts = materialize(_count_by_label(contexts, clean_counts, col("word")))
        vocab_size, total_toxic, total_clean = word_counts.agg(
            count("*"), F.sum("toxic"), F.sum("clean")
        ).first()
        if not total_toxic or not total_clean:
            return []
        stem = substring("word", 1, _STEM_LENGTH)
        clean_count = col("clean")
        is_significant = _is_significant(
            min_odds, total_toxic / (total_toxic + total_clean), 2 * vocab_size
        )
        stems = (
            _count_by_label(contexts, clean_counts, stem)
            .where(is_significant)
            .select(col("word").alias("stem"))
        )
        meets_thresholds = (clean_count + 1 <= max_clean_docs) & (
            col("toxic") >= min_odds * (clean_count + 1)
        )
        may_be_rare = clean_count <= max_clean_docs + 3 * math.sqrt(max_clean_docs)
        toxic_words = (
            word_counts.where("toxic > 0")
            .join(stems, stem == col("stem"), "left")
            .where(
                meets_thresholds
                | (may_be_rare & (is_significant | col("stem").isNotNull()))
            )
        )
        return [
            row.word
            for row in toxic_words.orderBy(desc("toxic"), "word").take(max_words)
        ]


def _is_significant(min_odds: int, toxic_share: float, num_tests: int) -> Column:
    """Check that the counts span several toxic documents, reach ``min_odds`` and are significant.

    The test uses the Chernoff bound with a Bonferroni correction for ``num_tests`` comparisons.
    """
    toxic_count = col("toxic")
    clean_count = col("clean") + 1
    log_likelihood_ratio = sum(
        observed * log(observed / ((toxic_count + clean_count) * share))
        for observed, share in (
            (toxic_count, toxic_share),
            (clean_count, 1 - toxic_share),
        )
    )
    required_odds = min_odds * max(1, toxic_share / (1 - toxic_share))
    return (
        col("spread")
        & (toxic_count >= required_odds * clean_count)
        & (log_likelihood_ratio >= math.log(num_tests / _SIGNIFICANCE_LEVEL))
    )


def _count_by_label(
    contexts: DataFrame, clean_counts: DataFrame, key: Column
) -> DataFrame:
    """Count distinct ``toxic`` contexts and sum ``clean`` counts per ``key``, which is aliased to ``word``.

    ``spread`` is true if the toxic contexts come from more than one document.
    """
    toxic_by_key = contexts.groupBy(key.alias("word")).agg(
        count_distinct("setting").alias("toxic"),
        (F.min("doc_id") < F.max("doc_id")).alias("spread"),
    )
    clean_by_key = clean_counts.groupBy(key.alias("word")).agg(
        F.sum("clean").alias("clean")
    )
    return toxic_by_key.join(clean_by_key, "word", "full").fillna(0)


def _extract_word_stats(sample: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a context hash (``setting``) per word and toxic document, and ``clean`` document counts per word."""
    tokens = split(lower("text"), rf"[\s\p{{Punct}}{_UNICODE_PUNCTUATION}]+")
    tokenized = sample.select(
        "doc_id", "toxic", explode(array(array_remove(tokens, ""))).alias("words")
    )
    contexts = transform(
        "words",
        lambda word, index: struct(
            word.alias("word"),
            xxhash64(get("words", index - 1), get("words", index + 1)).alias("setting"),
        ),
    )
    toxic_contexts = (
        tokenized.where("toxic")
        .select("doc_id", inline(contexts))
        .groupBy("doc_id", "word")
        .agg(F.min("setting").alias("setting"))
    )
    clean_words = tokenized.where("not toxic").select(
        explode(array_distinct("words")).alias("word")
    )
    return toxic_contexts, clean_words.groupBy("word").agg(count("*").alias("clean"))


def _hash_normalized_words(texts: pa.Array) -> RaggedArray:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[{_UNICODE_PUNCTUATION}]", " "
    )
    return hash_words(normalized, PUNCTUATION_AS_SPACE)
