"""A Bloom filter over hash keys that lets a task skip most lookups in a sorted index.

It has no false negatives. Its size scales with the number of keys, so it does not saturate.
"""

from __future__ import annotations

import numpy as np

from rosterlake.llm.words import mix64

_KEYS_PER_WORD = 4
_MASK_BITS = 12
# Precomputed 64-bit masks with up to five bits set, indexed by a key's low bits.
_MASKS = np.bitwise_or.reduce(
    1 << (mix64(np.arange(5 << _MASK_BITS, dtype=np.uint64)).reshape(5, -1) & 63)
)


class KeyFilter:
    """Bloom filter for signed 64-bit keys. A key's low bits select a mask and the next bits select a word."""

    def __init__(self, keys: np.ndarray) -> None:
        self._words = np.zeros(
            1 << (len(keys) // _KEYS_PER_WORD).bit_length(), np.uint64
        )
        np.bitwise_or.at(self._words, self._slots(keys), _get_masks(keys))

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean array marking the keys that may be in the filter."""
        masks = _get_masks(keys)
        return self._words.take(self._slots(keys)) & masks == masks

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> _MASK_BITS) & (len(self._words) - 1)


def _get_masks(keys: np.ndarray) -> np.ndarray:
    return _MASKS.take(keys & (len(_MASKS) - 1))
