"""WordPiece token counts using a linear-time longest-match automaton (Song et al., "Fast WordPiece", 2021).

Greedy WordPiece tokenization repeatedly takes the longest matching prefix of a word, which takes
quadratic time if each match starts from scratch. Here every node of the vocabulary trie stores a failure
link, where matching resumes when the next character has no edge, and the number of pieces completed by
following it. Each character is read once, and the pieces themselves are never materialized.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from rosterlake.llm.tasks import Columns, map_texts
from rosterlake.llm.tokens import LOOKUP_BYTES, WordCache
from rosterlake.llm.words import RaggedArray

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD = 0, 1
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_PUNCTUATION = r"\p{P}" + regex.escape(string.punctuation, special_only=False)
_WORD = regex.compile(rf"[{_PUNCTUATION}]|[^\p{{White_Space}}{_PUNCTUATION}]+")
_COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class PieceAutomaton:
    """A trie with failure links over a vocabulary whose continuation pieces start with ``##``."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._edges)
        self._pops = [0] * len(self._edges)

        bfs_queue = [_WORD_START, _INSIDE_WORD]
        for parent in bfs_queue:
            for char, node in self._edges[parent].items():
                bfs_queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._pops[node] = _INSIDE_WORD, 1
                    continue
                link = self._failure[parent]
                pops = self._pops[parent]
                while link is not None and char not in self._edges[link]:
                    link, pops = self._failure[link], pops + self._pops[link]
                if link is not None:
                    self._failure[node], self._pops[node] = (
                        self._edges[link][char],
                        pops,
                    )

    def count(self, word: str) -> int | None:
        """Return the number of pieces in ``word``, or None if greedy matching fails."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, num_pieces = _WORD_START, 0
        for char in word:
            while char not in edges[node]:
                node, num_pieces = failure[node], num_pieces + pops[node]
                if node is None:
                    return None
            node = edges[node][char]
        while node != _INSIDE_WORD:
            node, num_pieces = failure[node], num_pieces + pops[node]
            if node is None:
                return None
        return num_pieces

    def _insert(self, piece: str) -> int:
        chars = piece.removeprefix(CONTINUATION_PREFIX) or piece
        node = _WORD_START if chars == piece else _INSIDE_WORD
        for char in chars:
            node = self._edges[node].setdefault(char, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file with one per line, or from a SentencePiece ``.model`` file.

    A SentencePiece piece is word-initial if it starts with the space marker and a continuation
    otherwise. Single characters can be both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split()
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(len(model)):
        if not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            piece = model.id_to_piece(piece_id)
            pieces.add(
                piece[1:]
                if piece.startswith(_SPACE_MARK)
                else CONTINUATION_PREFIX + piece
            )
            if len(piece) == 1:
                pieces.add(piece)
    return sorted(piece for piece in pieces if piece and _SPACE_MARK not in piece)


def count_tokens(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on whitespace, and each punctuation mark is a word. Case is preserved. A word that
    cannot be tokenized counts as one unknown token. Texts and words are never truncated. Null or empty
    text gives zero counts, duplicate rows and null ids are processed like any other row, and an empty
    input returns no rows.
    """
    pieces = tuple(vocabulary)

    def count_batch(texts: pa.Array) -> Columns:
        counts, offsets = _get_token_counter(pieces).look_up(texts)
        return [
            RaggedArray(counts.field(name).to_numpy(), offsets).sums()
            for name in _COUNT_COLUMNS
        ]

    return map_texts(
        docs,
        count_batch,
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
        limit=LOOKUP_BYTES,
    )


@lru_cache(maxsize=1)
def _get_token_counter(pieces: tuple[str, ...]) -> WordCache:
    """Return the worker's automaton-backed cache of token counts, which is reused across tasks."""
    automaton = PieceAutomaton(pieces)

    def count_span(span: str) -> tuple[int, int, int]:
        counts = [automaton.count(word) for word in _WORD.findall(span)]
        num_unknown = counts.count(None)
        return len(counts), sum(filter(None, counts)) + num_unknown, num_unknown

    return WordCache(
        lambda spans: list(map(count_span, spans)),
        pa.struct([(name, pa.int32()) for name in _COUNT_COLUMNS]),
    )
