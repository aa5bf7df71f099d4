"""Tests that quality metrics match their definitions and short-circuiting rules preserves results."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from rosterlake.llm import quality
from rosterlake.llm.jobs import assess_document_quality, read_table
from rosterlake.llm.quality import (
    Batch,
    Rule,
    assess_quality,
    drop_low_quality,
    find_first_rejections,
    order_rules,
)
from tests.llm.support import make_edge_case_rows, generate_text, split_words
from tests.support import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_sample_data_dir,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "é# ", "a b c d ", "\n", "\r", " "])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_metrics_match_reference_implementation(texts):
    batch = Batch(pa.array(["skipped", *texts]).slice(1))
    actual = zip(*[batch[metric] for metric in quality.BASE_METRICS.values()])
    assert list(actual) == [compute_expected_metrics(text) for text in texts]


def test_edge_case_rows_and_base_thresholds(corpus):
    passage = generate_text(1, 15)
    rows = [
        *make_edge_case_rows(),
        (100, generate_text(2, 19)),
        (101, generate_text(2, 20)),
        (102, f"{passage} {generate_text(3, 70)} {passage}"),
        (103, f"{passage} {generate_text(3, 69)} {passage}"),
    ]
    expected = []
    for doc_id, text in rows:
        metrics = compute_expected_metrics(text)
        failed = metrics[0] < 20 or 100 * metrics[4] > 30 * metrics[0]
        expected.append((doc_id, *metrics, failed, not failed))
    result = assess_quality(corpus(rows)).drop("rejected_by")
    assert collect_sorted_rows(result) == sort_rows(expected)
    assert [row[-1] for row in expected[-4:]] == [False, True, True, False]
    assert "Exchange" not in get_physical_plan(result)


def test_each_rule_rejects_its_low_quality_sample(corpus):
    words = generate_text(4, 60).split()
    # Synthetic data: one deliberately low-quality text per rule.
    low_quality_texts = {
        "symbols": " | ".join(words),
        "repeated_lines": "\n".join(
            f"{' '.join(words[n : n + 12])}\nx\n{n}\nx\nx\nx\nx"
            for n in range(0, 60, 12)
        ),
        "stutter": " ".join(word for word in words for _ in range(3)),
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(str(number**3) for number in range(60)),
        "short_words": " ".join(chr(0x4E00 + number) for number in range(60)),
        "long_words": " ".join(word * 5 for word in words),
        "insults": " ".join([*words, "Idiot,", "moron"]),
    }
    for rule in quality.PROSE_RULES:
        assert rule.rejects(
            Batch(pa.array([low_quality_texts[rule.name], " ".join(words)]))
        ).tolist() == [True, False]
    docs = corpus(
        [
            *enumerate(low_quality_texts.values()),
            (20, " ".join(["trash", *words, "trash"])),
            (21, None),
        ]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "kept", "`a.b`") == [
        (20, "kept", "a.b")
    ]


def test_repeated_insult_counts_only_for_builtin_words():
    # Synthetic data: "zorp" is a placeholder for a learned insult.
    cases = [
        ("loser", 4, 180),
        ("trash", 2, 21),
        ("trash", 1, 21),
        ("loser", 3, 900),
        ("zorp", 4, 180),
    ]
    texts = pa.array(
        [
            f"{word} " * repeats + generate_text(5, length)
            for word, repeats, length in cases
        ]
    )
    rules = {rule.name: rule for rule in quality.build_prose_rules(["zorp"])}
    assert rules["insults"].rejects(Batch(texts)).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_rules_are_ordered_by_rejection_per_cost():
    def make_rule(name, cost, rejected_texts):
        def rejects(batch):
            sum(range(cost))
            return np.isin(batch.texts.to_pylist(), list(rejected_texts))

        return Rule(name, rejects)

    rules = [
        make_rule("idle", 0, ""),
        make_rule("dear", 3_000_000, "abc"),
        make_rule("covered", 100_000, "a"),
        make_rule("cheap", 50_000, "ab"),
    ]
    steps = order_rules(pa.array(list("abcd")), rules)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.5),
        ("dear", 0.5),
        ("idle", 0),
        ("covered", 0),
    ]


def test_later_rules_skip_rejected_rows():
    evaluated_texts = []

    def spy_rejects(batch):
        evaluated_texts.extend(batch.texts.to_pylist())
        return batch[quality.n_words] > 2

    rules = [
        Rule("single", lambda batch: batch[quality.n_words] == 1),
        Rule("watch", spy_rejects),
    ]
    assert find_first_rejections(
        Batch(pa.array(["a", "a b", "c", "a b c"])), rules
    ).tolist() == [0, 2, 0, 1]
    assert evaluated_texts == ["a b", "a b c"]


def test_filter_results_agree_with_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assessed_df = assess_document_quality(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    rates_df = (
        assessed_df.where("n_words >= 20")
        .groupBy("quality", "toxic")
        .agg(avg(col("kept").cast("int")))
    )
    pass_rates = {
        (high_quality, toxic): rate for high_quality, toxic, rate in rates_df.collect()
    }
    assert (
        pass_rates[1, 0] > 0.98 and pass_rates[0, 0] < 0.1 and pass_rates[1, 1] < 0.35
    )


def test_empty_table(corpus):
    assert assess_quality(corpus([])).collect() == []
