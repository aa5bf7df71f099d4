"""Test the containment search against a brute-force comparison of all item-document pairs."""

import re
import string

import pytest

from rosterlake.llm.decontamination import Containment, drop_contaminated, find_leaks
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    shingles_of,
)
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(docs, items, min_percent):
    def get_shingles(text):
        return shingles_of(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
        )

    item_sets = [(item_id, get_shingles(text)) for item_id, text in set(items)]
    return sort_rows(
        (
            doc_id,
            item_id,
            len(item_set & doc_set),
            len(item_set & doc_set) / len(item_set),
        )
        for doc_id, doc_set in ((doc_id, get_shingles(text)) for doc_id, text in docs)
        for item_id, item_set in item_sets
        if item_set and 100 * len(item_set & doc_set) >= min_percent * len(item_set)
    )


@pytest.mark.parametrize(("percent", "block_bytes"), [(80, 1 << 20), (50, 9000)])
def test_matches_brute_force_for_exact_edited_and_split_items(
    corpus, frame, percent, block_bytes
):
    items = [
        (size, generate_text(size, size))
        for size in (5, 6, 9, 14, 19, 24, 40, 70, 130, 400, 900, 1500)
    ]
    passages = [
        replace_random_words(text, seed, seed * size // 60)
        for size, text in items
        for seed in range(9)
    ]
    passages += [
        text.replace(" ", f" {generate_text(0, 300)} ", 1) for _, text in items
    ]
    docs = [
        (
            n,
            f"{generate_text(2000 + n, 50 * n)} ({passage.upper()}), {generate_text(n, 3)}",
        )
        for n, passage in enumerate(passages)
    ]
    method = Containment(percent / 100, block_bytes=block_bytes)
    expected = brute_force_overlaps(docs, items, percent)
    assert 40 < len(expected) < len(docs)
    assert (
        collect_sorted_rows(
            find_leaks(corpus(docs), frame(items, ITEMS_SCHEMA), method)
        )
        == expected
    )
    clean_df = drop_contaminated(corpus(docs), frame(items, ITEMS_SCHEMA), method)
    assert {row.doc_id for row in clean_df.collect()} == {n for n, _ in docs} - {
        row[0] for row in expected
    }


def test_detects_leaked_passage_at_any_item_offset(corpus, frame):
    item = "\n".join(generate_text(seed, 10) for seed in range(6))
    passages = [
        item.split()[start : start + count] for count in (13, 12) for start in range(48)
    ]
    docs_df = corpus(
        [
            (n, f"before ({', '.join(passage).upper()}) after")
            for n, passage in enumerate(passages)
        ]
    )
    leaks_df = find_leaks(
        docs_df,
        frame([(7, item), (8, None)], ITEMS_SCHEMA),
        Containment(passage_words=13),
    )
    assert collect_sorted_rows(leaks_df) == [(n, 7, 9, 9 / 56) for n in range(48)]


def test_handles_edge_case_documents_and_items(corpus, frame):
    suffix = " ".join(generate_text(40, 150_000).split()[-12:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, ""),
        (4, "ONE!"),
        (5, "line"),
        (None, generate_text(50, 9)),
        (6, generate_text(60, 30)),
    ]
    leaks_df = find_leaks(corpus(make_edge_case_rows()), frame(items, ITEMS_SCHEMA))
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id") == [
        (None, 6),
        (3, 4),
        (40, 1),
        (50, None),
        (50, None),
    ]
    assert "Exchange" not in get_physical_plan(leaks_df)
    clean_df = drop_contaminated(
        corpus(make_edge_case_rows()), frame(items, ITEMS_SCHEMA)
    )
    assert clean_df.columns == corpus([]).columns
    assert collect_sorted_rows(
        clean_df.where("doc_id between 0 and 1"), "text", "item_id"
    ) == [(None, "item_id"), ("", "item_id")]


def test_empty_tables(corpus, frame):
    assert (
        find_leaks(corpus([]), frame([(1, "a b c d e")], ITEMS_SCHEMA)).collect() == []
    )
    assert (
        drop_contaminated(corpus([(1, "a b c d e")]), frame([], ITEMS_SCHEMA)).count()
        == 1
    )
