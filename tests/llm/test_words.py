"""Tests that word hashing, shingling and batch slicing match their reference definitions."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rosterlake.llm.tasks import split_by_size, iter_complete_groups
from rosterlake.llm.words import build_shingle_sets, hash_words
from tests.llm.support import shingles_of, split_words

WORDS = st.sampled_from(
    [
        "a",
        "b",
        "é",
        "\x00",
        "abcdefgh",
        "abcdefghi",
        "abcdefgh" * 3,
        " ",
        "\n",
        "\t ",
        "\xa0",
    ]
)
TEXTS = st.lists(st.lists(WORDS, max_size=40).map("".join), min_size=1, max_size=6)


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_words(pa.array(["skipped", *texts]).slice(1))
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(TEXTS)
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    hashed_sets = [
        set(values) for values in build_shingle_sets(hash_words(pa.array(texts)), 5)
    ]
    reference_sets = [shingles_of(text) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_split_by_size_respects_limit_and_isolates_oversized_items():
    assert list(split_by_size(np.array([3, 3, 20, 0, 6, 1]), 6)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_groups_spanning_batches_are_not_split():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2, 3], [3], [3, 4])
    ]
    groups = [
        rows["key"][start:stop].to_pylist()
        for rows, offsets in iter_complete_groups(batches, ["key"])
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert groups == [[1, 1, 1], [2], [3, 3, 3], [4]]
