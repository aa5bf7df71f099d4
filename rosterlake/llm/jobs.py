"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from rosterlake.llm.decontamination import find_leaks
from rosterlake.llm.extraction import extract_main_text
from rosterlake.llm.language import identify_languages, train_languages
from rosterlake.llm.line_dedup import dedup_lines
from rosterlake.llm.near_dedup import MinMaxHash, find_near_duplicate_groups
from rosterlake.llm.packing import Packer
from rosterlake.llm.quality import Rule, assess_quality, build_prose_rules
from rosterlake.llm.token_counts import count_tokens, read_vocabulary
from rosterlake.llm.token_files import read_token_files, write_token_files
from rosterlake.llm.tokens import Encoder, resolve_tokenizer_path
from rosterlake.llm.word_lists import learn_toxic_words
from rosterlake.session import new_temp_path
from rosterlake.sources.files import HadoopDirectory

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
WORD_PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinMaxHash(threshold)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 20% ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    predictions = identify_languages(docs, train_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain benchmark items, with the item id and containment of each match."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> tuple[Rule, ...]:
    """Build the prose quality rules, with toxic words learned from the ``labels`` table if it exists."""
    if not HadoopDirectory(spark, data_dir).exists("labels.parquet"):
        return build_prose_rules()
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return build_prose_rules(learn_toxic_words(docs, labels))


def assess_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail result. Drops the timing-dependent ``rejected_by``."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(docs, quality_rules(spark, data_dir)).drop("rejected_by")


def count_word_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedily matched word pieces in each document."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(WORD_PIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document with a checksum of its token ids."""
    output_dir = output_dir or new_temp_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        _create_encoder(tokenizer_dir),
    )
    return _with_checksum(read_token_files(spark, output_dir))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return build_packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    packer = Packer()
    return packer.pack(_with_checksum(packer.cut(docs, _create_encoder(tokenizer_dir))))


def _create_encoder(tokenizer_dir: str | None) -> Encoder:
    return Encoder(resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
