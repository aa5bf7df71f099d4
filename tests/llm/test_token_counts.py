"""Tests that the automaton's token counts match greedy longest-match (WordPiece) tokenization."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from rosterlake.llm.jobs import WORD_PIECE_MODEL_FILE
from rosterlake.llm.token_counts import PieceAutomaton, count_tokens, read_vocabulary
from rosterlake.llm.tokens import WordCache, resolve_tokenizer_path
from tests.llm.support import make_edge_case_rows
from tests.support import sort_rows, collect_sorted_rows

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def count_tokens_greedy(word, vocabulary):
    count, start = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        match_ends = [
            end
            for end in range(start + 1, len(word) + 1)
            if prefix + word[start:end] in vocabulary
        ]
        if not match_ends:
            return None
        count, start = count + 1, max(match_ends)
    return count


@settings(max_examples=600)
@given(st.sets(PIECES, max_size=25), st.text("abc", min_size=1, max_size=12))
def test_counts_match_greedy_tokenization(pieces, word):
    for vocabulary in (pieces, pieces | {"a", "b", "##a", "##b", "##c"}):
        assert PieceAutomaton(vocabulary).count(word) == count_tokens_greedy(
            word, vocabulary
        )


def test_counts_match_wordpiece_tokenizer(corpus):
    vocabulary = read_vocabulary(resolve_tokenizer_path(WORD_PIECE_MODEL_FILE))
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_to_id, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    rows = [
        (doc_id, text)
        for doc_id, text in make_edge_case_rows()
        if "x" * 100 not in (text or "")
    ]
    encodings = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in rows]
    expected = [
        (doc_id, len(set(encoding.word_ids)), len(encoding), encoding.ids.count(0))
        for doc_id, encoding in encodings
    ]
    assert collect_sorted_rows(count_tokens(corpus(rows), vocabulary)) == sort_rows(
        expected
    )


def test_very_long_word_and_empty_table(corpus, tmp_path):
    (tmp_path / "vocab.txt").write_text("x\n##x\n##xxx\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    assert collect_sorted_rows(
        count_tokens(corpus([(1, "x" * 300_003 + " xy")]), vocabulary)
    ) == [(1, 2, 100_004, 1)]
    assert count_tokens(corpus([]), vocabulary).collect() == []


def test_word_cache_computes_each_word_once_until_full():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return [len(word) for word in words]

    cache = WordCache(compute_lengths, pa.int8(), max_bytes=30)
    for text in ("a bb a", "bb ccc", "d" * 20, "a"):
        assert cache.look_up(pa.array([text]))[0].to_pylist() == [
            len(word) for word in text.split()
        ]
    assert cache_misses == ["a", "bb", "ccc", "d" * 20, "a"]
