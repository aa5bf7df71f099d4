"""Test language identification: n-gram hypervector encoding and prediction on held-out texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from rosterlake.llm.jobs import languages, read_table
from rosterlake.llm.language import bundle, identify_languages, train_languages
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows, get_sample_data_dir

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


def make_ngram_vectors(*ngrams):
    packed = np.array(
        [
            sum(ord(char) << 21 * pos for pos, char in enumerate(ngram))
            for ngram in ngrams
        ]
    )
    return bundle(packed, np.eye(len(ngrams), dtype=np.float32), 2048)


def test_binding_is_multiplicative_and_order_sensitive():
    abc, abd, xbc, xbd, cba = make_ngram_vectors("abc", "abd", "xbc", "xbd", "cba")
    assert set(abc) == {-1, 1}
    assert (abc * abd == xbc * xbd).all()
    assert abs(abc @ cba) < 0.1 * len(abc)


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.01")
    result = (
        languages(spark, data_dir)
        .join(read_table(spark, data_dir, "documents"), "doc_id")
        .where("held_out")
    )
    count, accuracy = result.agg(
        F.count("*"), avg(expr("int(lang = lang_pred)"))
    ).first()
    assert count > 100 and accuracy > 0.96


def test_handles_edge_case_rows_and_ties(corpus):
    russian = "съешь же ещё этих мягких булок"
    training_rows = [
        (1, generate_text(1, 300), "xb"),
        (2, generate_text(1, 300), "xa"),
        (3, russian, "ru"),
    ]
    model = train_languages(
        corpus(
            [*training_rows, (4, "123", "digits"), (5, None, "none"), (6, "abc", None)],
            LABELLED_DOCS_SCHEMA,
        )
    )
    assert model.languages == ("ru", "xa", "xb")

    rows = [*make_edge_case_rows(), (100, "12 + 34 = ² …"), (101, russian.upper())]
    result = collect_sorted_rows(identify_languages(corpus(rows), model))
    assert len(result) == len(rows) and all(0 <= score <= 1 for *_, score in result)
    assert [row for row in result if row[1] == "und"] == [
        (doc_id, "und", 0.0) for doc_id in (0, 1, 2, 100)
    ]
    assert {language for doc_id, language, _ in result if doc_id in (40, 50, None)} == {
        "xa"
    }
    assert result[-1] == (101, "ru", pytest.approx(1))


def test_empty_tables(corpus):
    model = train_languages(corpus([], LABELLED_DOCS_SCHEMA))
    assert collect_sorted_rows(
        identify_languages(corpus([(1, "some text")]), model)
    ) == [(1, "und", 0.0)]
    assert identify_languages(corpus([]), model).collect() == []
