"""Test the corpus jobs on the sample tables against reference SQL or direct tokenizer output."""

import html
import math
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pytest

from rosterlake.llm import jobs, jobs_sql
from tests.support import (
    assert_same_rows,
    sort_rows,
    collect_sorted_rows,
    get_sample_data_dir,
)


@pytest.fixture(scope="module")
def data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="module")
def encoded(spark, data, whole_ids):
    documents = collect_sorted_rows(
        jobs.read_table(spark, data, "documents"), "doc_id", "text"
    )
    return [(doc_id, np.array(whole_ids(text), "<u4")) for doc_id, text in documents]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATE_GROUPS),
        (jobs.benchmark_leaks, jobs_sql.LEAKED_ITEMS),
    ],
    ids=["near duplicates", "benchmark leaks"],
)
def test_job_matches_reference_sql(spark, data, job, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{data}/{name}.parquet").create_view(name)
        expected = conn.sql(sql)
        expected_columns = expected.columns
        expected_rows = sort_rows(expected.fetchall())
    result = job(spark, data)
    assert result.columns == expected_columns
    assert_same_rows(collect_sorted_rows(result), expected_rows)


def test_exported_token_ids_match_tokenizer(spark, data, encoded):
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert collect_sorted_rows(jobs.export_token_ids(spark, data)) == expected


def test_packs_all_tokens_with_near_optimal_sequence_count(spark, data, encoded):
    chunks = [
        (doc_id, start, ids[start:][:4096])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 4096)
    ]
    packed_df = jobs.pack_sequences(spark, data)
    assert collect_sorted_rows(packed_df, "doc_id", "start", "ids_crc32") == [
        (*key, zlib.crc32(ids)) for *key, ids in chunks
    ]
    min_sequences = math.ceil(sum(len(ids) for _, ids in encoded) / 4096)
    assert packed_df.select("sequence_id").distinct().count() <= min_sequences + 1


def test_extracted_page_texts_match_article_elements(spark, data):
    def parse_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search(r"<article>(.*)</article>", page, re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = collect_sorted_rows(
        jobs.read_table(spark, data, "pages"), "page_id", "html"
    )
    expected = [(page_id, parse_article(page)) for page_id, page in pages]
    assert (
        collect_sorted_rows(jobs.extract_page_texts(spark, data), "page_id", "text")
        == expected
    )
