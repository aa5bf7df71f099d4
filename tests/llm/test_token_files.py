"""Tests that token files round-trip token IDs exactly and that corruption is detected."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlake.llm.range_coder import MAX_ID, decode_ids, encode_ids
from rosterlake.llm.token_files import (
    CorruptBlockError,
    pack_block,
    read_token_files,
    unpack_block,
    write_token_files,
)
from rosterlake.llm.tokens import Encoder, resolve_tokenizer_path
from rosterlake.llm.words import RaggedArray
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_rows, generate_text
from tests.support import sort_rows


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        st.sampled_from([0, 1, 7, MAX_ID]) | st.integers(0, 60_000),
        min_size=1,
        max_size=60,
    )
)
def test_short_blocks_round_trip(ids):
    assert decode_ids(encode_ids(np.array(ids))).tolist() == ids


@pytest.mark.parametrize("count", [511, 512, 513, 400_001])
def test_long_blocks_round_trip(count):
    rng = np.random.default_rng(count)
    for ids in (
        rng.zipf(1.3, count) % 50_000,
        rng.integers(0, 300_000, count),
        np.zeros(count, int),
    ):
        assert np.array_equal(decode_ids(encode_ids(ids)), ids)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    first, second = rng.integers(0, 32, (2, 100_000))

    def bits_per_triple(third):
        return (
            8
            * len(
                encode_ids(np.stack([first, 32 + second, 64 + third], axis=1).ravel())
            )
            / len(first)
        )

    baseline_bits = bits_per_triple(rng.integers(0, 32, len(first)))
    assert baseline_bits < 1.05 * 3 * np.log2(96)
    assert bits_per_triple(second) < baseline_bits - 5
    assert bits_per_triple((first + second) % 32) < baseline_bits - 5


def test_detects_corruption_at_every_byte_offset():
    block = pack_block(
        pa.array([4, None]), RaggedArray.of(np.array([9, 8, 1, 1]), np.array([3, 1]))
    )
    assert unpack_block(block)[0].to_pylist() == [4, None]
    # Simulate corruption by truncating the block or flipping one bit.
    for offset in range(len(block)):
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                unpack_block(corrupted)


def test_whitespace_preserving_tokenizer_receives_unsplit_texts():
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        [*encoding.ids, 9] for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert [
        ids.tolist() for ids in Encoder(path, 9).encode(pa.array(texts))
    ] == expected


def test_document_order_is_preserved_across_shards_and_blocks(
    spark, corpus, encoder, whole_ids, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        (50, "a tie"),
        *[(900 - 7 * n, generate_text(n, n)) for n in range(60)],
    ]
    expected, start = [], 0
    for doc_id, text in sort_rows((doc_id, text or "") for doc_id, text in rows):
        ids = whole_ids(text)
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_token_files(corpus(rows), str(tmp_path), encoder, block_bytes=1500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks = spark.read.parquet(str(tmp_path / "blocks"))
    assert blocks.count() > blocks.select("shard").distinct().count() > 3
    assert read_token_files(spark, str(tmp_path)).orderBy("start").collect() == expected


def test_empty_table(spark, corpus, encoder, tmp_path):
    write_token_files(corpus([]), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
