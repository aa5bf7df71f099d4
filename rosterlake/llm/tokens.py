"""Encode texts as token ids, using a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterlake.llm.words import RaggedArray

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger lookup batches have a lower proportion of distinct words.
LOOKUP_BYTES = 6 << 20

_CACHE_BYTES = 64 << 20
_WORD_BATCH_SIZE = 1024
_WHITESPACE_PROBE_TEXT = " It's  a\ttest,\n\n(of 2 \r\nkinds)\x0b- !\x0cend "
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = '.,:;!?")]*#$%&'
_PLAIN_WORD_PATTERN = re.compile(
    f"([{_LETTERS}]+)([{re.escape(_TRAILING_PUNCTUATION)}]*)"
)

EncodeFn = Callable[[list[str]], list]


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / filename)


class WordCache:
    """Caches the result of ``compute_fn`` per word. When full, it evicts all words not in the latest lookup."""

    def __init__(
        self, compute_fn: EncodeFn, kind: pa.DataType, max_bytes: int = _CACHE_BYTES
    ) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = pa.array([], kind)

    def look_up(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the value for every word in ``texts`` and the offsets at which each text's words start."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = word_lists.flatten().dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, value_set=dict_encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(dict_encoded.dictionary.take(misses))
        values = self._values.take(cache_indices)
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._words, self._values = dict_encoded.dictionary, values
        return values.take(dict_encoded.indices), word_lists.offsets.to_numpy()

    def _learn(self, words: pa.Array) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        new_values = [
            pa.array(
                self._compute(word_list[start : start + _WORD_BATCH_SIZE]),
                self._values.type,
            )
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._values = pa.concat_arrays([self._values, *new_values])


class Encoder:
    """Encodes documents with a ``tokenizers`` JSON file, read on the driver, and appends ``end_id`` to each.

    No other special tokens are added. The ids always match those from encoding each text in full:
    texts are split into words only if the tokenizer discards whitespace.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, followed by ``end_id``."""
        encode_batch, cache = _load(self._definition)
        if cache is None:
            token_ids = pa.array(encode_batch(texts.to_pylist()), pa.list_(pa.uint32()))
            text_offsets = np.arange(len(texts) + 1)
        else:
            token_ids, text_offsets = cache.look_up(texts)
        token_offsets = token_ids.offsets.to_numpy()[text_offsets]
        terminated_ids = np.insert(
            token_ids.values.to_numpy(), token_offsets[1:], self.end_id
        )
        return RaggedArray(
            terminated_ids, token_offsets + np.arange(len(token_offsets))
        )


def serialize_token_ids(token_ids: RaggedArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    buffers = [
        TOKEN_ID_DTYPE.itemsize * token_ids.offsets.astype(np.int64),
        np.ascontiguousarray(token_ids.values, TOKEN_ID_DTYPE),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(token_ids), [None, *map(pa.py_buffer, buffers)]
    )


@lru_cache(maxsize=1)
def _load(tokenizer_json: str) -> tuple[EncodeFn, WordCache | None]:
    """Return the worker's encode function and word cache, both of which are reused across tasks.

    The cache is None if words cannot be encoded independently.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    full_text_ids, *per_word_ids = encode_batch(
        [_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split()]
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if full_text_ids != sum(per_word_ids, []) or any(
        token.split() != [token] for token in added_tokens
    ):
        return encode_batch, None

    encode_words = _with_plain_word_fast_path(tokenizer, encode_batch)
    probe_words = [
        _LETTERS,
        _LETTERS + _TRAILING_PUNCTUATION,
        *(word + mark for word in ("Zaz", "Été") for mark in _TRAILING_PUNCTUATION),
    ]
    has_plain_added_token = any(
        set(token) <= set(_LETTERS + _TRAILING_PUNCTUATION) for token in added_tokens
    )
    if has_plain_added_token or encode_words(probe_words) != encode_batch(probe_words):
        encode_words = encode_batch
    return encode_batch, WordCache(encode_words, pa.list_(pa.uint32()))


def _with_plain_word_fast_path(
    tokenizer: Tokenizer, encode_batch: EncodeFn
) -> EncodeFn:
    """Wrap ``encode_batch`` with a fast path that passes plain words directly to the tokenizer model.

    A plain word is Latin letters with optional trailing punctuation. Normalization and pre-tokenization
    cost twice as much as tokenization itself, and for such words they reduce to a per-letter translation.
    """

    def normalize_letter(letter: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        parts = (
            tokenizer.pre_tokenizer.pre_tokenize_str(text)
            if tokenizer.pre_tokenizer
            else [(text, None)]
        )
        return "".join(part for part, _ in parts)

    translation_table = {ord(letter): normalize_letter(letter) for letter in _LETTERS}
    tokenize = tokenizer.model.tokenize
    encode_punctuation = lru_cache(maxsize=4096)(
        lambda punctuation: encode_batch([punctuation])[0]
    )

    def encode(words: list[str]) -> list[list[int]]:
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_ids = iter(
            encode_batch([word for word, match in zip(words, matches) if not match])
        )
        return [
            (
                [token.id for token in tokenize(match[1].translate(translation_table))]
                + encode_punctuation(match[2])
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    return encode
