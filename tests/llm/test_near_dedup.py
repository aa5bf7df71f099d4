"""Tests that near-duplicate clusters match a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm.near_dedup import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rosterlake.llm.tiles import Tiling
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    replace_random_words,
    shingles_of,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force_clusters(rows, threshold_percent):
    shingle_sets = [(doc_id, shingles_of(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        overlap = len(a & b)
        if (
            None not in (id_a, id_b)
            and overlap
            and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)
        ):
            low, high = sorted((component[id_a], component[id_b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sort_rows(
        (doc_id, len(a), component[doc_id], component[doc_id] == doc_id)
        for doc_id, a in shingle_sets
    )


def test_clustering_handles_threshold_boundary_transitive_matches_and_edge_cases(
    corpus,
):
    words = [f"w{i}" for i in range(200)]
    rows = [
        *make_edge_case_rows(),
        (100, " ".join(words[:104])),
        (101, " ".join(words[:89])),
        (102, " ".join(words[16:104])),
        (103, " ".join(words[:78]).upper()),
        (110, "ONE"),
        (111, "\none\n"),
        (112, ""),
        (113, "É"),
        (114, "é"),
        (115, replace_random_words(generate_text(40, 150_000), 1, 900)),
        (116, generate_text(60, 30)),
    ]
    result = collect_sorted_rows(
        find_near_duplicate_groups(corpus(rows), MinMaxHash(0.85))
    )
    assert result == brute_force_clusters(rows, 85)
    component = {doc_id: label for doc_id, _, label, _ in result}
    assert [
        component[doc_id] for doc_id in (101, 102, 103, 110, 112, 114, 115, 116)
    ] == [
        100,
        102,
        100,
        3,
        112,
        114,
        40,
        116,
    ]


def test_oversized_buckets_match_brute_force(corpus, small_tiles):
    base = generate_text(1, 140)
    variants = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(90)]
    derived_variants = [
        replace_random_words(variant, seed, 2)
        for seed, variant in enumerate(variants[2::4], 500)
    ]
    templated = [f"{base} {generate_text(seed, 40)}" for seed in range(30)]
    rows = list(enumerate([*variants, *derived_variants, *templated, *[base] * 40]))
    assert collect_sorted_rows(
        find_near_duplicate_groups(corpus(rows), MinMaxHash(0.85))
    ) == brute_force_clusters(rows, 85)


def test_duplicates_and_shared_templates_skip_cross_tile_comparisons(
    corpus, small_tiles, monkeypatch
):
    words = generate_text(1, 140).split()

    def make_variant(seed, num_edits):
        positions = {seed % 20 + 25 * i for i in range(num_edits)}
        return " ".join(
            f"own{seed}" if pos in positions else word
            for pos, word in enumerate(words, -5)
        )

    def spy_later_passes(tiling, unresolved_df, *args, original=Tiling.later_passes):
        unresolved_counts.append(unresolved_df.select("member").distinct().count())
        return original(tiling, unresolved_df, *args)

    templated = [
        f"{make_variant(0, 0)} {generate_text(seed + 2, 40)}" for seed in range(30)
    ]
    rows = list(
        enumerate(
            [
                make_variant(0, 0),
                *[make_variant(seed, 3) for seed in range(40)],
                *templated,
            ]
        )
    )
    unresolved_counts = []
    monkeypatch.setattr(Tiling, "later_passes", spy_later_passes)
    assert collect_sorted_rows(
        find_near_duplicate_groups(corpus(rows), MinMaxHash(0.85))
    ) == brute_force_clusters(rows, 85)
    assert unresolved_counts == [0]


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(corpus):
    text = generate_text(2, 100)
    docs = corpus(
        [
            (3, text),
            (3, text),
            (4, replace_random_words(text, 0, 1)),
            (5, None),
            (None, text),
            (None, text),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "low") == [
        (None, "low"),
        (None, "low"),
        (3, "low"),
        (5, "low"),
    ]


def test_empty_table(corpus):
    assert find_near_duplicate_groups(corpus([])).collect() == []


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hasher = MinMaxHash(threshold=0.5)
    texts = [generate_text(3, 300), replace_random_words(generate_text(3, 300), 0, 20)]
    a, b = map(shingles_of, texts)
    min_max_hashes = np.ascontiguousarray(
        hasher.signatures(hasher.sets(pa.array(texts)))
    ).view(np.uint32)
    match_rates = (min_max_hashes[:, :2] == min_max_hashes[:, 2:]).mean(axis=0)
    assert match_rates == pytest.approx([len(a & b) / len(a | b)] * 2, abs=0.04)
