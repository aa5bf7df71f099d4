"""Write and read a corpus as range-coded token ids in document order.

A corpus directory has two tables, both committed by Spark's own writer, so a lost executor leaves no
partial file. ``blocks`` has one file per shard (a range of document ids) and one row per block.
``shards`` holds each shard's start offset in the token stream and is written last.

A block holds complete documents and can be decoded independently. All integers are little-endian:

====================  ==========================================================================
4 bytes               magic bytes ``RLT1``
uint32                CRC-32 of everything after it
uint32                CRC-32 of the decoded token ids, as unsigned 32-bit integers
uint32                size of the document index in bytes
document index        deflated int64s: document ids, id validity flags, token counts
remaining bytes       token ids, encoded by ``rosterlake.llm.range_coder``
====================  ==========================================================================
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rosterlake.llm.range_coder import decode_ids, encode_ids
from rosterlake.llm.tasks import Columns, map_batches, slice_batches, sanitize_text
from rosterlake.llm.tokens import (
    TOKEN_ID_DTYPE,
    LOOKUP_BYTES,
    Encoder,
    serialize_token_ids,
)
from rosterlake.llm.words import RaggedArray
from rosterlake.operators.ordered import add_running_aggregates

_MAGIC = b"RLT1"
_ENVELOPE = struct.Struct("<4sI")
_HEADER = struct.Struct("<II")
_BLOCK_SCHEMA = "shard int, block_start long, n_tokens long, block binary"
_SHARD_SCHEMA = "shard int, shard_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Blocks are large and already compressed, so Parquet is only a container, with a few blocks per row group.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class CorruptBlockError(ValueError):
    """Raised when a token block fails format or checksum validation."""


def pack_block(doc_ids: pa.Array, token_ids: RaggedArray) -> bytes:
    """Serialize the given documents into a block."""
    index_columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_valid().to_numpy(zero_copy_only=False),
        token_ids.sizes,
    ]
    doc_index = zlib.compress(np.stack(index_columns).astype("<i8").tobytes())
    checksum = zlib.crc32(np.ascontiguousarray(token_ids.values, TOKEN_ID_DTYPE))
    payload = (
        _HEADER.pack(checksum, len(doc_index))
        + doc_index
        + encode_ids(token_ids.values)
    )
    return _ENVELOPE.pack(_MAGIC, zlib.crc32(payload)) + payload


def unpack_block(block: bytes) -> tuple[pa.Array, RaggedArray]:
    """Decode a block into document ids and token ids, verifying both checksums."""
    payload = memoryview(block)[_ENVELOPE.size :]
    if block[: _ENVELOPE.size] != _ENVELOPE.pack(_MAGIC, zlib.crc32(payload)):
        raise CorruptBlockError("A token block is damaged or of another format")
    checksum, index_size = _HEADER.unpack_from(payload)
    doc_index = zlib.decompress(payload[_HEADER.size : _HEADER.size + index_size])
    doc_ids, has_id, lengths = np.frombuffer(doc_index, "<i8").reshape(3, -1)
    token_ids = np.ascontiguousarray(
        decode_ids(payload[_HEADER.size + index_size :]), TOKEN_ID_DTYPE
    )
    if zlib.crc32(token_ids) != checksum:
        raise CorruptBlockError(
            "A token block does not decode to the ids that were written"
        )
    return pa.array(doc_ids, mask=has_id == 0), RaggedArray.of(token_ids, lengths)


def write_token_files(
    docs: DataFrame, path: str, encoder: Encoder, block_bytes: int = LOOKUP_BYTES
) -> None:
    """Tokenize the documents and write them in ascending ``doc_id`` order to the new directory ``path``.

    There are at most ``spark.sql.shuffle.partitions`` shards. A block holds about ``block_bytes`` of
    text, or a single larger document. Null or empty text is encoded as just the end id. Null ids sort
    first, rows with duplicate ids are all written, ordered by text, and an empty input produces a
    corpus with no blocks.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        block_start = 0
        for batch in slice_batches(batches, block_bytes):
            token_ids = encoder.encode(batch["text"])
            yield [shard], [block_start], [len(token_ids.values)], [
                pack_block(batch["doc_id"], token_ids)
            ]
            block_start += len(token_ids.values)

    input_df = docs.select(col("doc_id").cast("long"), sanitize_text())
    sorted_df = input_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_batches(sorted_df, encode_partition, _BLOCK_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).format("parquet").save(f"{path}/blocks")

    shard_sizes = (
        _read_blocks(docs.sparkSession, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shards = add_running_aggregates(
        shard_sizes, [], ["shard"], shard_start=(F.sum, "size")
    )
    shards.fillna(0).drop("size").write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's offset in the token stream, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt block fails the job with ``CorruptBlockError``.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["block"]):
                doc_ids, token_ids = unpack_block(block.as_py())
                yield doc_ids, start + token_ids.offsets[
                    :-1
                ], token_ids.sizes, serialize_token_ids(token_ids)

    blocks_with_offsets = _read_blocks(spark, path).join(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards"), "shard"
    )
    return map_batches(
        blocks_with_offsets.selectExpr("shard_start + block_start as start", "block"),
        decode_partition,
        _DOCUMENT_SCHEMA,
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
