"""Test line deduplication against a brute-force comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlake.llm import segment_join
from rosterlake.llm.line_dedup import (
    EditJoin,
    dedup_lines,
    drop_repeated_lines,
    batch_within_edit_distance,
    find_repeated_lines,
    choose_segment_bounds,
    within_edit_distance,
)
from rosterlake.llm.segment_join import CELL_SEGMENTS_SETTING
from rosterlake.llm.tiles import Tiling
from tests.llm.support import make_edge_case_rows, generate_text
from tests.support import sort_rows, collect_sorted_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(line, rng, num_edits):
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
        )
        line = line[:pos] + rng.choice(["", "é", "😀"]) + line[pos + rng.randrange(2) :]
    return line


def brute_force_duplicate_lines(rows, method):
    def get_edit_limit(*lines):
        return max(method.max_edits, min(map(len, lines)) * method.edit_percent // 100)

    seen, duplicates = set(), []
    for doc_id, text in sorted(rows):
        for line_no, line in enumerate(line.strip(" ") for line in text.split("\n")):
            near_matches = (
                min(len(line), len(other)) >= method.min_near_length
                and within_edit_distance(line, other, get_edit_limit(line, other))
                for other in seen
            )
            if len(line) >= method.min_length and (line in seen or any(near_matches)):
                duplicates.append((doc_id, line_no, line in seen))
            seen.add(line)
    return duplicates


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 4))
def test_banded_edit_distance_matches_reference(left, right, limit):
    assert within_edit_distance(left, right, limit) == (
        edit_distance(left, right) <= limit
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.text("a \0ÿ😀", max_size=7)] * 2, st.integers(0, 4)), min_size=20
    )
)
def test_batch_edit_distance_matches_reference(cases):
    within_limit = batch_within_edit_distance(
        [case[:2] for case in cases], np.array([case[2] for case in cases])
    )
    assert within_limit.tolist() == [
        edit_distance(left, right) <= limit for left, right, limit in cases
    ]


def test_batch_edit_distance_evaluates_long_pairs_independently():
    rng = random.Random(0)
    lines = [generate_text(n, rng.randint(20, 200)) for n in range(400)]
    pairs = [
        (line, rng.choice([add_typos(line, rng, rng.randint(0, 60)), line[::-1]]))
        for line in lines
    ]
    for max_limit in (2, 60):
        limits = [rng.randint(0, max_limit) for _ in pairs]
        expected = [
            within_edit_distance(*pair, limit) for pair, limit in zip(pairs, limits)
        ]
        assert batch_within_edit_distance(pairs, np.array(limits)).tolist() == expected


@pytest.mark.parametrize("edits", [0, 3, 55, 56, 130])
def test_batch_edit_distance_is_exact_at_limit_boundary(edits):
    rng = random.Random(edits)
    line = generate_text(edits, 90)[:330]
    variants = [
        add_typos(line, rng, edits),
        "#" * edits + line,
        line + " " * edits,
        line[edits:] + "é" * edits,
    ]
    cases = [(line, variant, edit_distance(line, variant)) for variant in variants]
    cases += [(variant, line, distance) for _, variant, distance in cases] + [
        ("", "", 0),
        ("", "a", 1),
    ]
    batch = [
        (case, max(case[2] - delta, 0)) for case in cases for delta in (0, 1)
    ] * 300
    within_limit = batch_within_edit_distance(
        [case[:2] for case, _ in batch], np.array([limit for _, limit in batch])
    )
    assert within_limit.tolist() == [case[2] <= limit for case, limit in batch]


def test_partitioned_join_finds_all_matches_across_length_bands(spark, corpus):
    rng = random.Random(0)
    originals = [
        generate_text(n, 300)[: length + n % 9]
        for n, length in enumerate([58, 124, 250, 700] * 15)
    ]
    lines = [
        *originals,
        *[
            add_typos(line, rng, len(line) // 20 + rng.randrange(3))
            for line in originals
        ],
    ]
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    expected = brute_force_duplicate_lines(rows, EditJoin())
    assert 30 < len(expected) < 60
    spark.conf.set(CELL_SEGMENTS_SETTING, "50")
    try:
        assert collect_sorted_rows(find_repeated_lines(corpus(rows))) == expected
    finally:
        spark.conf.unset(CELL_SEGMENTS_SETTING)


def test_does_not_fetch_lines_sharing_only_a_prefix(corpus, monkeypatch):
    fetched_ids, original_init = [], Tiling.__init__

    def spy_init(tiling, members):
        fetched_ids.extend(members.select("member.doc_id").collect())
        original_init(tiling, members)

    monkeypatch.setattr(Tiling, "__init__", spy_init)
    rows = [
        (n, f"As was said before, and again: {generate_text(n, 40)}"[:100])
        for n in range(40)
    ]
    rows.append((40, f"{rows[7][1]}!"))
    assert collect_sorted_rows(find_repeated_lines(corpus(rows))) == [(40, 0, False)]
    assert sorted(fetched_ids) == [(7,), (40,)]


def test_prunes_hot_bucket_lines_sharing_only_a_prefix(corpus, tiled):
    rows = [
        (n, f"As was said before, and again: {generate_text(n, 40)}"[:100])
        for n in range(600)
    ]
    original = rows[8][1]
    rows.append(
        (
            600,
            "".join(
                "#" if pos > 31 and pos % 14 == 8 else char
                for pos, char in enumerate(original)
            ),
        )
    )
    assert collect_sorted_rows(find_repeated_lines(corpus(rows))) == [(600, 0, False)]
    assert tiled == [2]


def test_near_duplicates_do_not_cause_join_fan_out(corpus, monkeypatch):
    counts = []
    original_join_wave = segment_join._join_wave

    def spy_join_wave(*args):
        counts.append(original_join_wave(*args).count())
        return original_join_wave(*args)

    monkeypatch.setattr(segment_join, "_join_wave", spy_join_wave)
    rng = random.Random(0)
    rows = [(n, add_typos(generate_text(0, 90)[:304], rng, 9)) for n in range(300)]
    assert collect_sorted_rows(
        find_repeated_lines(corpus(rows))
    ) == brute_force_duplicate_lines(rows, EditJoin())
    assert 0 < max(counts) <= len(rows)


def test_finds_all_matches_in_partitioned_hot_buckets_for_any_prefix_length(
    spark, corpus
):
    rng = random.Random(0)
    originals = [
        generate_text(prefix_len, 40)[:prefix_len]
        + generate_text(n + 200, 40)[: 94 - prefix_len + n % 5]
        for prefix_len in (30, 55, 75, 90)
        for n in range(70)
    ]
    lines = [
        *originals,
        *[add_typos(line, rng, rng.randint(3, 6)) for line in originals],
    ]
    rng.shuffle(lines)
    rows = list(enumerate(lines))
    spark.conf.set(CELL_SEGMENTS_SETTING, "700")
    try:
        assert collect_sorted_rows(
            find_repeated_lines(corpus(rows))
        ) == brute_force_duplicate_lines(rows, EditJoin())
    finally:
        spark.conf.unset(CELL_SEGMENTS_SETTING)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_matches_brute_force_across_edit_positions_and_line_lengths(corpus, max_edits):
    rng = random.Random(max_edits)
    originals = [generate_text(length, 40)[:length] for length in range(24, 140)]
    lines = [
        add_typos(line, rng, rng.randint(0, max_edits + 1))
        for line in originals
        for _ in range(5)
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::50])) for doc_id in range(50)]
    method = EditJoin(max_edits)
    assert collect_sorted_rows(
        find_repeated_lines(corpus(rows), method)
    ) == brute_force_duplicate_lines(rows, method)


def test_word_substitution_is_near_duplicate_only_in_long_lines(corpus):
    lines = [
        f"{generate_text(n, n)} {word} {generate_text(-n - 1, n)}"
        for n in (4, 12, 40, 900)
        for word in ("it", "seven")
    ]
    assert collect_sorted_rows(find_repeated_lines(corpus(list(enumerate(lines))))) == [
        (n, 0, False) for n in (3, 5, 7)
    ]


@pytest.mark.parametrize("method", [EditJoin(), EditJoin(0), EditJoin(edit_percent=12)])
def test_probe_keys_match_a_segment_key_at_max_edits(method):
    def get_keys(line, shifted):
        return {
            key
            for _, keys, _ in method.segment_keys(pa.array([line]), shifted)
            for key in keys.flat
        }

    rng = random.Random(0)
    for length in [*range(36, 300), *range(300, 4000, 97)]:
        line, edits = generate_text(length, length)[:length], int(method.edits(length))
        step = length // edits
        evenly_edited = (
            "".join(f"{line[n * step :][:step]}#" for n in range(edits))
            + line[edits * step :]
        )
        for variant in (
            add_typos(line, rng, edits),
            "#" * edits + line,
            line + "#" * edits,
            evenly_edited,
        ):
            assert get_keys(line, False) & get_keys(variant, True)
            assert len(variant) < length or get_keys(variant, False) & get_keys(
                line, True
            )


def test_resegmentation_preserves_matches_between_long_lines(corpus, small_tiles):
    rng = random.Random(0)
    fields = [f"{rng.getrandbits(160):x}" for _ in range(20)]
    edited_fields = [
        add_typos(field, rng, rng.randint(0, 8)) for field in fields for _ in range(3)
    ]
    rows = list(enumerate(f"{generate_text(0, 14)} {field}" for field in edited_fields))
    method = EditJoin(recuts=1)
    assert collect_sorted_rows(
        find_repeated_lines(corpus(rows), method)
    ) == brute_force_duplicate_lines(rows, method)


def test_finds_all_matches_in_hot_bucket(corpus, small_tiles):
    rng = random.Random(0)
    rows = [
        (doc_id, f"Thank you for your order, number {rng.randrange(10**5):05}")
        for doc_id in range(150)
    ]
    expected = brute_force_duplicate_lines(rows, EditJoin())
    assert 30 < len(expected) < 120
    assert collect_sorted_rows(find_repeated_lines(corpus(rows))) == expected


def test_segment_bounds_split_variable_field_of_template():
    rng = random.Random(0)
    lines = [
        f"Your parcel has the number {rng.getrandbits(48):012x}. Keep it safe."
        for _ in range(1000)
    ]
    assert choose_segment_bounds(lines, 3) == [0, 31, 35, 54]
    assert choose_segment_bounds(["same", "same"], 2) == [0, 0, 4]
    assert choose_segment_bounds([""], 2) == [0, 0, 0]


@pytest.mark.parametrize("max_edits", [2, 3])
def test_resegmentation_preserves_matches_across_line_lengths(
    corpus, small_tiles, max_edits
):
    rng = random.Random(max_edits)
    fields = [f"{rng.getrandbits(64):x}"[: rng.randint(10, 14)] for _ in range(40)]
    edited_fields = [
        add_typos(field, rng, rng.randint(0, max_edits))
        for field in fields
        for _ in range(4)
    ]
    rows = list(
        enumerate(
            f"This message was sent to you under number {field}"
            for field in edited_fields
        )
    )
    method = EditJoin(max_edits, recuts=1)
    assert collect_sorted_rows(
        find_repeated_lines(corpus(rows), method)
    ) == brute_force_duplicate_lines(rows, method)


def test_template_with_unique_fields_avoids_all_pairs_comparison(
    corpus, small_tiles, monkeypatch
):
    compared_counts = []
    original_later_passes = Tiling.later_passes

    def spy_later_passes(tiling, unresolved_df, *args):
        compared_counts.append(unresolved_df.count())
        return original_later_passes(tiling, unresolved_df, *args)

    monkeypatch.setattr(Tiling, "later_passes", spy_later_passes)
    rng = random.Random(0)
    rows = [
        (n, f"This message was sent to you under number {rng.getrandbits(80):020x}")
        for n in range(200)
    ]
    rows.append((200, f"{rows[77][1][:-1]}!"))
    assert collect_sorted_rows(find_repeated_lines(corpus(rows))) == [(200, 0, False)]
    assert sum(compared_counts) < 20


def test_resegments_template_with_short_field_and_preserves_matches(
    corpus, small_tiles, tiled
):
    rng = random.Random(0)
    fields = [f"{rng.getrandbits(24):06x}" for _ in range(100)]
    fields += [add_typos(field, rng, rng.randint(1, 3)) for field in fields[:30]]
    rows = list(enumerate(f"{'=' * 50}{field}" for field in fields))
    assert collect_sorted_rows(
        find_repeated_lines(corpus(rows))
    ) == brute_force_duplicate_lines(rows, EditJoin())
    assert len(tiled) > 1


def test_removes_duplicate_lines_and_preserves_remaining_text(corpus):
    notice = "Subscribe to our newsletter for weekly updates"
    rows = [
        (2, f"}}\n  {notice}  \n\nSecond story line\n{notice}!\n}}"),
        (1, f"{notice}\nFirst story line\n}}\nFirst story line"),
        (3, f"Second story line\n}}\n{notice[1:]}"),
        (4, "Second story lime"),
    ]
    assert collect_sorted_rows(dedup_lines(corpus(rows))) == [
        (1, f"{notice}\nFirst story line\n}}", 1, 0),
        (2, "}\n\nSecond story line\n}", 1, 1),
        (3, "}", 1, 1),
        (4, "Second story lime", 0, 0),
    ]
    deduped_df = drop_repeated_lines(corpus([*rows, (5, None), (6, "}")]))
    assert deduped_df.columns == corpus(rows).columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "kept") for doc_id in (1, 2, 4, 5, 6)
    ]


def test_drops_short_lines_with_words_if_seen_in_earlier_document(corpus):
    rows = [(n, f"Share\n{generate_text(n, 9)}\n}}\n 分享 ") for n in range(5)] + [
        (5, "Share\nMine"),
        (6, "Share"),
    ]
    expected = [
        rows[0],
        *[(n, f"{generate_text(n, 9)}\n}}") for n in range(1, 5)],
        (5, "Mine"),
    ]
    assert (
        collect_sorted_rows(drop_repeated_lines(corpus(rows)), "doc_id", "text")
        == expected
    )


def test_preserves_edge_case_rows_and_compares_long_lines_without_truncation(corpus):
    long_line = generate_text(40, 150_000)
    extra_rows = [
        (70, f"{long_line[:-1]}#"),
        (71, f"{long_line[:-5]}%%%%%"),
        (72, generate_text(60, 30)),
    ]
    too_many_edits = len(long_line) // 20 + 1
    extra_rows.append((73, long_line[:-too_many_edits] + "@" * too_many_edits))
    expected = [(*row, 0, 0) for row in [*make_edge_case_rows(), *extra_rows[2:]]] + [
        (70, "", 0, 1),
        (71, "", 0, 1),
    ]
    assert collect_sorted_rows(
        dedup_lines(corpus([*make_edge_case_rows(), *extra_rows]))
    ) == sort_rows(expected)


def test_empty_table(corpus):
    assert dedup_lines(corpus([])).collect() == []
