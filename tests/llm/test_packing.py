"""Tests for sequence packing: validity, lower bounds, and sequence savings from exchange rounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rosterlake.llm.packing import (
    Packer,
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
)
from tests.llm.support import make_edge_case_rows
from tests.support import sort_rows, collect_sorted_rows

DOC_LENGTHS_SCHEMA = "doc_id long, length long, offset string"


def min_bin_count(lengths, capacity):
    packings = {()}
    for length in lengths:
        packings = {
            tuple(sorted((*fills[:bin_index], fill + length, *fills[bin_index + 1 :])))
            for fills in packings
            for bin_index, fill in enumerate((*fills, 0))
            if fill + length <= capacity
        }
    return min(map(len, packings))


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    rows = collect_sorted_rows(packed_df, "sequence_id", "offset", "length", "fill")
    for sequence_id, offset, length, _ in rows:
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert all(
        end_offsets[sequence_id] == fill <= capacity for sequence_id, *_, fill in rows
    )
    return len(end_offsets)


@settings(max_examples=500, deadline=None)
@given(st.integers(1, 24), st.data())
def test_optimum_is_between_lower_bound_and_best_fit(capacity, data):
    lengths = data.draw(st.lists(st.integers(1, capacity), min_size=1, max_size=8))
    bins, _ = best_fit_decreasing(np.array(lengths), capacity)
    bound = lower_bound(np.array(lengths), capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= min_bin_count(lengths, capacity)
        <= bins.max() + 1
    )
    assert np.bincount(bins, lengths).max() <= capacity


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([80] * 5 + [25] * 4), 100) == 6


def test_best_fit_chooses_the_fullest_bin():
    bins, offsets = best_fit_decreasing(np.array([1, 7, 5, 4]), 10)
    assert (bins.tolist(), offsets.tolist()) == ([1, 0, 1, 1], [9, 0, 0, 5])


def test_exchanges_reduce_sequence_count_independently_of_input_partitioning(frame):
    rng = random.Random(0)
    chunks_df = frame(
        [(doc_id, rng.randint(20, 60), "clash") for doc_id in range(3000)],
        DOC_LENGTHS_SCHEMA,
    )
    single_pass_df = Packer(100, partition_pieces=40, exchanges=0).pack(chunks_df)
    packer = Packer(100, partition_pieces=40)
    multi_pass_df = packer.pack(chunks_df)
    assert collect_sorted_rows(
        multi_pass_df, "doc_id", "length"
    ) == collect_sorted_rows(chunks_df, "doc_id", "length")
    assert validate_and_count_sequences(
        multi_pass_df, 100
    ) < validate_and_count_sequences(single_pass_df, 100)
    assert set(collect_sorted_rows(single_pass_df.where("certified"))) <= set(
        collect_sorted_rows(multi_pass_df)
    )
    assert collect_sorted_rows(
        packer.pack(chunks_df.repartition(5))
    ) == collect_sorted_rows(multi_pass_df)


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(
    corpus, encoder, whole_ids
):
    rows = [*make_edge_case_rows(), (100, "a " * 4095), (101, "a " * 4096)]
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            np.array(ids[start : start + 4096], "<u4").tobytes(),
        )
        for doc_id, ids in ((doc_id, whole_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 4096)
    ]
    packed_df = Packer().pack(Packer().cut(corpus(rows), encoder))
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)
    assert validate_and_count_sequences(packed_df, 4096) == math.ceil(
        sum(row[3] for row in expected) / 4096
    )

    unpacked = [
        (
            segment.doc_id,
            segment.piece,
            sequence.ids[4 * segment.offset : 4 * (segment.offset + segment.length)],
        )
        for sequence in assemble_sequences(packed_df).collect()
        for segment in sequence.segments
    ]
    assert sort_rows(unpacked) == sort_rows(
        (row[0], row[1], row[4]) for row in expected
    )


@pytest.mark.parametrize("length", [None, 11])
def test_null_or_oversized_chunk_length_raises(frame, length):
    with pytest.raises(PythonException, match="Lengths must be"):
        Packer(10).pack(frame([(1, length, None)], DOC_LENGTHS_SCHEMA))


def test_empty_table(corpus, encoder):
    assert Packer().pack(Packer().cut(corpus([]), encoder)).collect() == []
