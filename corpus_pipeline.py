"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. ``sf_dir`` is the directory containing ``documents.parquet``,
``benchmark.parquet`` and, optionally, ``labels.parquet``, from which the quality rules learn additional
offensive terms.

The first stage filters out null and empty texts. Texts are never truncated, and extra columns and nulls
in other columns are passed through. Rows with duplicate ids are deduplicated in the near-duplicate
stage. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rosterlake.llm.decontamination import Containment, drop_contaminated
from rosterlake.llm.jobs import build_packing_plan, quality_rules, read_table
from rosterlake.llm.line_dedup import drop_repeated_lines
from rosterlake.llm.near_dedup import drop_near_duplicates
from rosterlake.llm.quality import drop_low_quality
from rosterlake.session import materialize_with_cleanup, get_session

LEAKED_PASSAGE_WORDS = 13


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule, including those with null or empty text."""
    return drop_low_quality(docs, quality_rules(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate lines, keeping the first occurrence of each.

    Documents with no original lines are dropped. If present, ``n_chars`` is recomputed from the
    remaining text.
    """
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a full benchmark item or 13 consecutive words from one.

    Partial matches count because line deduplication can leave only some of an item's lines in a document.
    """
    method = Containment(passage_words=LEAKED_PASSAGE_WORDS)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), method)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of at most 4096 tokens."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and plan its training sequences."
    )
    parser.add_argument("--input", required=True, metavar="FOLDER")
    parser.add_argument("--output", required=True, metavar="FOLDER")
    arguments = parser.parse_args()
    run(get_session("corpus pipeline"), arguments.input).write.parquet(arguments.output)
