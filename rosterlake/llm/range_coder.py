"""An adaptive context-mixing range coder for one block of token ids.

Three predictions are mixed for every id: the frequencies of the ids so far (order 0), the id that
usually follows the previous one (order 1), and the id that usually follows the previous two (order 2).
Weights are learned from each prediction's hit rate at each confidence level. The model is reset for
every block, is never stored, and uses only integer arithmetic, so decoding is platform-independent.

The ids are split into lanes that share the model, each with its own range coder. Lanes advance in
lockstep, so each step takes only a few vectorized operations.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_ID = (1 << 22) - 1

_IDS_PER_LANE = 512
_WEIGHT_BITS = 7
_ORDER2_BITS = 17
_CONTEXT_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B))
_REFRESH_STEPS = 32
# Deltas for confidence levels 0 to 3: the first four apply after a miss, the last four after a hit.
_CONFIDENCE_STEPS = np.array([0, -1, -1, -1, 1, 1, 1, 0], np.int32)
_WORD_BITS = np.uint64(32)
_WORD_LIMIT = np.uint64(1 << 32)
_FULL_RANGE = np.uint64((1 << 64) - 1)
# Header fields: id count, alphabet size, and byte size of the compressed alphabet and lane lengths.
_HEADER = struct.Struct("<QII")


class _Mixer:
    """Context-mixing model of each lane's next symbol, with frequencies that sum to ``2 ** bits``.

    Each context entry stores ``4 * predicted_symbol + confidence``. A prediction's probability mass is
    placed at the start of its symbol's interval.
    """

    def __init__(self, symbols: int, num_lanes: int) -> None:
        self._order0_bits = min(max(16, symbols.bit_length() + 3), 30 - _WEIGHT_BITS)
        self.bits = np.uint64(self._order0_bits + _WEIGHT_BITS)
        self._counts = np.ones(symbols, np.int64)
        self._tables = [
            np.zeros(symbols, np.int32),
            np.zeros(1 << _ORDER2_BITS, np.int32),
        ]
        self._contexts = [np.zeros(num_lanes, np.intp)] * 2
        self._previous = np.zeros(num_lanes, np.uint32)
        self._outcomes = np.tile([2, 1, 1, 0], (32, 1))
        self._recent: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._predict()

    def symbol_at(self, cum_freq: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's cumulative frequency."""
        (order1, order2), (order1_mass, order2_mass) = self._guesses, self._shares
        order1_offset = (
            cum_freq
            - self._weight * self._starts.take(order1)
            - order2_mass * (order2 < order1)
        )
        order2_offset = (
            cum_freq
            - self._weight * self._starts.take(order2)
            - order1_mass * (order1 <= order2)
        )
        cum_freq = cum_freq - np.minimum(np.maximum(order1_offset, 0), order1_mass)
        cum_freq -= np.minimum(np.maximum(order2_offset, 0), order2_mass)
        return self._symbols.take(cum_freq // self._weight)

    def advance(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each symbol's current interval, and update the model."""
        index = symbol.astype(np.intp)
        start = self._weight * self._starts.take(index)
        width = self._weight * self._widths.take(index)
        outcome = self._state
        for order in (0, 1):
            prediction = self._guesses[order]
            confidence = self._confidences[order]
            mass = self._shares[order]
            hit = (prediction == symbol).astype(np.int32)
            start += mass * (prediction < symbol)
            width += mass * hit
            outcome = 2 * outcome + hit
            prediction = prediction + (symbol - prediction) * (confidence == 0)
            confidence = confidence + _CONFIDENCE_STEPS.take(confidence + 4 * hit)
            self._tables[order][self._contexts[order]] = 4 * prediction + confidence

        current = symbol.view(np.uint32)
        context_hash = (
            self._previous * _CONTEXT_FACTORS[0] + current
        ) * _CONTEXT_FACTORS[1]
        self._previous, self._contexts = current, [
            index,
            (context_hash >> (32 - _ORDER2_BITS)).astype(np.intp),
        ]
        self._recent.append((index, outcome))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        self._predict()
        return start.astype(np.uint64), width.astype(np.uint64)

    def _predict(self) -> None:
        entries = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> 2 for entry in entries]
        self._confidences = [entry & 3 for entry in entries]
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._state = (
            8 * self._confidences[0] + 2 * self._confidences[1] + predictions_agree
        )
        state = self._state.astype(np.intp)
        weights = [weight_table.take(state) for weight_table in self._weights]
        self._weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._shares = [weight << self._order0_bits for weight in weights]

    def _refresh(self) -> None:
        """Update the order-0 distribution and mixing weights from the buffered steps."""
        if self._recent:
            symbols, outcomes = map(np.concatenate, zip(*self._recent))
            self._counts += np.bincount(symbols, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._recent = []
        total = 1 << self._order0_bits
        widths = 1 + self._counts * (total - len(self._counts)) // self._counts.sum()
        widths[widths.argmax()] += total - widths.sum()
        self._widths, self._starts = widths.astype(np.int32), (
            np.cumsum(widths) - widths
        ).astype(np.int32)
        self._symbols = np.repeat(np.arange(len(widths), dtype=np.int32), widths)

        _, order2_only_hits, order1_only_hits, joint_hits = self._outcomes.T
        self._weights = [
            ((hits << _WEIGHT_BITS) // self._outcomes.sum(axis=1)).astype(np.int32)
            for hits in (order1_only_hits, order2_only_hits + joint_hits)
        ]


def encode_ids(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids in the range 0 to ``MAX_ID``."""
    if not len(ids) or ids.max() > MAX_ID:
        raise ValueError(f"Expected one or more ids up to {MAX_ID}")
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    num_lanes, num_steps = _lane_layout(len(ids))
    symbols = np.pad(
        (np.cumsum(is_present, dtype=np.int32) - 1)[ids],
        (0, num_lanes * num_steps - len(ids)),
        "edge",
    )

    mixer = _Mixer(len(alphabet), num_lanes)
    low, range_size, carry = (
        np.zeros(num_lanes, np.uint64),
        np.full(num_lanes, _FULL_RANGE),
        np.zeros(num_lanes, bool),
    )
    words = np.zeros((num_lanes, num_steps + 2), np.uint32)
    carries = np.zeros((num_lanes, num_steps + 2), bool)
    word_counts = np.zeros(num_lanes, np.intp)

    def emit_words(lanes: np.ndarray) -> None:
        positions = lanes * (num_steps + 2) + word_counts[lanes]
        words.ravel()[positions], carries.ravel()[positions] = (
            low[lanes] >> _WORD_BITS,
            carry[lanes],
        )
        word_counts[lanes] += 1
        carry[lanes] = False
        low[lanes] <<= _WORD_BITS
        range_size[lanes] <<= _WORD_BITS

    for symbol in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        start, width = mixer.advance(symbol)
        range_size >>= mixer.bits
        start *= range_size
        low += start
        carry |= low < start
        range_size *= width
        emit_words(np.flatnonzero(range_size < _WORD_LIMIT))
    emit_words(np.arange(num_lanes))
    emit_words(np.arange(num_lanes))

    is_written = np.arange(num_steps + 2) < word_counts[:, None]
    encoded, positions = words[is_written], np.flatnonzero(carries[is_written])
    while len(positions):
        positions = positions - 1
        encoded[positions] += 1
        positions = positions[encoded[positions] == 0]
    tables = zlib.compress(
        np.concatenate([np.diff(alphabet, prepend=0), word_counts])
        .astype("<u4")
        .tobytes()
    )
    return (
        _HEADER.pack(len(ids), len(alphabet), len(tables))
        + tables
        + encoded.astype("<u4").tobytes()
    )


def decode_ids(data: bytes | memoryview) -> np.ndarray:
    """Decompress a block of token ids produced by ``encode_ids``."""
    num_ids, alphabet_size, table_bytes = _HEADER.unpack_from(data)
    tables = np.frombuffer(
        zlib.decompress(data[_HEADER.size : _HEADER.size + table_bytes]), "<u4"
    )
    alphabet = np.cumsum(tables[:alphabet_size], dtype=np.uint32)
    word_counts = tables[alphabet_size:].astype(np.intp)
    encoded = np.frombuffer(data, "<u4", offset=_HEADER.size + table_bytes).astype(
        np.uint64
    )
    num_lanes, num_steps = _lane_layout(num_ids)

    mixer = _Mixer(alphabet_size, num_lanes)
    positions = np.cumsum(word_counts) - word_counts + 2
    value = (encoded[positions - 2] << _WORD_BITS) | encoded[positions - 1]
    range_size = np.full(num_lanes, _FULL_RANGE)
    symbols = np.empty((num_steps, num_lanes), np.int32)
    for symbol in symbols:
        range_size >>= mixer.bits
        symbol[:] = mixer.symbol_at((value // range_size).astype(np.int32))
        start, width = mixer.advance(symbol)
        value -= start * range_size
        range_size *= width
        refill_lanes = np.flatnonzero(range_size < _WORD_LIMIT)
        value[refill_lanes] = (value[refill_lanes] << _WORD_BITS) | encoded[
            positions[refill_lanes]
        ]
        range_size[refill_lanes] <<= _WORD_BITS
        positions[refill_lanes] += 1
    return alphabet[symbols.T.ravel()[:num_ids]]


def _lane_layout(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)
