"""Tests for whole-word matching and for learning only toxic words with sufficient support."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, crc32

from rosterlake.llm.jobs import read_table
from rosterlake.llm.quality import assess_quality, build_prose_rules
from rosterlake.llm.word_lists import WordList, learn_toxic_words
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import get_sample_data_dir

LABELS_SCHEMA = "doc_id long, toxic int"


def test_matches_whole_words_ignoring_case_and_punctuation():
    texts = pa.array(["«Zébré», zébré! “ZÉBRÉ”", "zébrés unzébré", "", "gnu—gnu"])
    assert WordList(["zébré", "Gnu"]).find(texts).sizes.tolist() == [3, 0, 0, 2]
    assert WordList([]).find(texts).sizes.tolist() == [0, 0, 0, 0]
    with pytest.raises(ValueError):
        WordList(["two words"])


def test_learning_ignores_duplicate_documents_and_common_words(corpus):
    # Synthetic data: "zorp" and "blick" are placeholders for insults.
    toxic = [f"the before{n} Zorp, {n} blick after{n}" for n in range(5)] + [
        f"wombat {generate_text(1, 9)}"
    ] * 30
    clean = [f"the {generate_text(n, 9)}" for n in range(100, 120)]
    docs = corpus([*enumerate(toxic + clean, 100), *make_edge_case_rows()])
    label_rows = [
        *enumerate([1] * len(toxic) + [0] * len(clean), 100),
        (100, 0),
        (101, None),
    ]
    labels = corpus(
        [*label_rows, *[(doc_id, 1) for doc_id, _ in make_edge_case_rows()]],
        LABELS_SCHEMA,
    )
    assert learn_toxic_words(docs, labels, clean_share=0.1) == ["blick", "zorp"]
    assert learn_toxic_words(docs, labels) == []
    assert learn_toxic_words(docs, labels, sample_rows=3, clean_share=1) == []


def test_learned_words_filter_held_out_toxic_documents_across_languages(spark):
    docs, labels = (
        read_table(spark, get_sample_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    rules = build_prose_rules(learn_toxic_words(docs, labels.where(~is_held_out)))
    assessed_df = assess_quality(docs.where(is_held_out), rules).where(
        "not base_failed"
    )
    labelled_df = assessed_df.join(labels.where("quality = 1"), "doc_id").join(
        docs, "doc_id"
    )
    rates_df = labelled_df.groupBy("toxic", col("lang") == "en").agg(
        avg(col("kept").cast("int"))
    )
    pass_rates = {
        (toxic, is_english): rate for toxic, is_english, rate in rates_df.collect()
    }
    assert min(pass_rates[0, True], pass_rates[0, False]) > 0.99
    assert max(pass_rates[1, True], pass_rates[1, False]) < 0.25


def test_learns_non_english_toxic_words_from_small_training_set(spark):
    def read_tables(scale_factor):
        return [
            read_table(spark, get_sample_data_dir(scale_factor), name)
            for name in ("documents", "labels")
        ]

    def compute_pass_rates(docs, labels):
        assessed_df = assess_quality(docs.where("lang != 'en'"), rules).where(
            "not base_failed"
        )
        labelled_df = assessed_df.join(labels.where("quality = 1"), "doc_id")
        return dict(
            labelled_df.groupBy("toxic").agg(avg(col("kept").cast("int"))).collect()
        )

    (train_docs, train_labels), (eval_docs, eval_labels) = read_tables(
        "sf0.01"
    ), read_tables("sf0.1")
    rules = build_prose_rules(learn_toxic_words(train_docs, train_labels))
    held_out_docs = eval_docs.join(train_docs, "text", "left_anti")
    for pass_rates in (
        compute_pass_rates(train_docs, train_labels),
        compute_pass_rates(held_out_docs, eval_labels),
    ):
        assert pass_rates[0] > 0.98 and pass_rates[1] < 0.35


def test_empty_tables(corpus):
    assert learn_toxic_words(corpus([]), corpus([], LABELS_SCHEMA)) == []
