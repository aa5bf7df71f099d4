"""Tests that each pipeline stage removes its target content and leaves clean documents unchanged."""

import textwrap

import corpus_pipeline
from rosterlake.llm.line_dedup import within_edit_distance
from rosterlake.session import materialize
from tests.llm.support import generate_text, replace_random_words
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(99, 25)


def write_tables(data_dir, frame, docs, benchmark_text=BENCHMARK_TEXT):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    frame([(1, benchmark_text), (2, None)], "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_stages_apply_in_order(spark, corpus, frame, whole_ids, tmp_path):
    footer = generate_text(98, 60)
    texts = {
        1: f"{generate_text(1, 100)}\n{footer}",
        2: f"{generate_text(2, 100)}\n{footer}",
        3: generate_text(3, 30_000),
        4: None,
        5: "",
        6: "spam " * 50,
        7: generate_text(3, 30_000),
        8: replace_random_words(generate_text(2, 100), 0, 2),
        9: f"{generate_text(9, 100)} {BENCHMARK_TEXT} {generate_text(10, 100)}",
        10: textwrap.fill(replace_random_words(generate_text(2, 100), 0, 2), 200),
    }
    docs = corpus(
        [(doc_id, texts[doc_id], None, None, None) for doc_id in [*texts, 1]],
        DOCUMENTS_SCHEMA,
    )
    data_dir = write_tables(tmp_path, frame, docs)

    doc_ids_by_stage, filtered_df = [], docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, filtered_df, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        doc_ids_by_stage.append(
            [doc_id for doc_id, in collect_sorted_rows(filtered_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        [1, 1, 2, 3, 7, 8, 9, 10],
        [1, 1, 2, 3, 9, 10],
        [1, 2, 3, 9],
        [1, 2, 3],
    ]
    expected = [(1, texts[1]), (2, generate_text(2, 100)), (3, texts[3])]
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "n_chars") == [
        (doc_id, text, len(text)) for doc_id, text in expected
    ]

    token_counts_df = (
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length")
    )
    assert collect_sorted_rows(token_counts_df) == [
        (doc_id, len(whole_ids(text))) for doc_id, text in expected
    ]


def test_benchmark_contamination_is_detected_after_line_dedup(spark, frame, tmp_path):
    benchmark_text = "\n".join(generate_text(seed, 20) for seed in (90, 91, 92))
    texts = [
        *(
            f"{generate_text(n, 100)} {benchmark_text} {generate_text(10 + n, 100)}"
            for n in range(2)
        ),
        generate_text(2, 100),
    ]
    docs = frame(
        [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, write_tables(tmp_path, frame, docs, benchmark_text)),
        "doc_id",
    ) == [(2,)]


def test_line_dedup_does_not_broadcast_index_from_driver(spark, corpus, monkeypatch):
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or broadcast(value),
    )
    docs = corpus(
        [
            (1, generate_text(1, 30)),
            (2, f"{generate_text(1, 30)}!"),
            (3, generate_text(3, 30)),
        ]
    )
    assert collect_sorted_rows(
        corpus_pipeline.remove_repeated_lines(spark, docs, ""), "doc_id"
    ) == [(1,), (3,)]
    assert broadcast_values == []


def test_line_dedup_stores_each_near_duplicate_once(spark, corpus, small_tiles, tiled):
    lines = [replace_random_words(generate_text(0, 22), seed, 2) for seed in range(120)]
    expected = [
        (n,)
        for n, line in enumerate(lines)
        if not any(
            within_edit_distance(line, other, min(len(line), len(other)) // 20)
            for other in lines[:n]
        )
    ]
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, corpus(list(enumerate(lines))), ""
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == expected
    assert 0 < sum(tiled) <= len(lines)


def test_empty_table(spark, frame, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, frame, frame([], DOCUMENTS_SCHEMA))
        ).collect()
        == []
    )
