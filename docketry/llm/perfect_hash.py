"""A minimal perfect hash function over 128-bit keys, using about three bits per key.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move to
the next, smaller level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from itertools import pairwise

import numpy as np

from docketry.llm.arrays import mix64, counts_to_offsets

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps `n` distinct keys, given as rows of two unsigned longs, onto the slots 0 to `n - 1`."""

    def __init__(self, level_starts: np.ndarray, words: np.ndarray):
        self._level_starts = level_starts
        self._words = words
        self._ranks = counts_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _places(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        words = np.concatenate([np.zeros(0, "<u8"), *levels])
        return cls(counts_to_offsets([len(level) for level in levels]), words)

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<i8")
        header_end = 1 + values[0]
        return cls(values[1:header_end], values[header_end:].view("<u8"))

    def to_bytes(self) -> bytes:
        header = np.append(len(self._level_starts), self._level_starts).astype("<i8")
        return header.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self._level_starts.tolist())):
            if not len(pending):
                break
            positions = _places(keys[pending], level, 64 * (end - start))
            idx = start + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = self._words[idx] & mask != 0
            ranks = self._ranks[idx] + np.bitwise_count(self._words[idx] & (mask - 1))
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
        return slots


def _places(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % num_bits).astype(np.int64)
