"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docketry.llm.arrays import (
    GOLDEN_RATIO_64,
    Lists,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_alphabet(*patterns: bytes) -> bytes:
    """Build a byte-to-class lookup table. A word is a maximal run of bytes in the same class.

    Each of `patterns` defines one character class; unmatched bytes are delimiters.
    """
    table = bytearray(256)
    for class_id, pattern in enumerate(patterns, 1):
        for match in re.finditer(pattern, bytes(range(256))):
            table[match.start()] = class_id
    return bytes(table)


# All non-ASCII characters are treated as letters.
_LETTER_OR_DIGIT = rb"[0-9A-Za-z\x80-\xFF]"
ALPHANUMERIC = build_alphabet(_LETTER_OR_DIGIT)
WORDS_AND_SYMBOLS = build_alphabet(_LETTER_OR_DIGIT, rb"[!-/:-@\[-`{-~]")
NON_SPACE = build_alphabet(rb"[^\x20\x09-\x0D]")


class Words(NamedTuple):
    """The words of a batch of texts as byte ranges of `data`, grouped into texts by `offsets`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Lists:
        """Return the 64-bit hashes of each text's words."""
        return Lists(hash_ranges(self.data, self.starts, self.ends), self.offsets)

    def spelled(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all words by default) as a binary array."""
        if not len(self.starts):
            return pa.array([], pa.large_binary())
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )


def concat_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def split_words(texts: pa.Array, alphabet: bytes, *, lower: bool = True) -> Words:
    """Split each text into words using a `build_alphabet` table, lower-casing A-Z if `lower`."""
    data, offsets = concat_utf8(texts)
    char_classes = np.frombuffer(data.translate(alphabet), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(char_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    return Words(
        data.lower() if lower else data, starts, ends, np.searchsorted(starts, offsets)
    )


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range of `data`, processed in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    tail_hashes = hash_blocks(
        starts[range_ids] + block_offsets, lengths[range_ids] - block_offsets
    )
    hashes[long_ranges] = mix64(
        hashes[long_ranges]
        + np.add.reduceat(tail_hashes, counts_to_offsets(extra_blocks)[:-1])
    )
    return hashes


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of `width` hashes starting at each position, zero-padding the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-step] += hashes[step:]
    return mix64(combined)


def shingles(words: Lists, width: int) -> Lists:
    """Hash every shingle of `width` words. A shorter, non-empty text yields a single shingle."""
    sizes = words.sizes
    # Zero-pad between texts so that shingles cannot cross text boundaries.
    starts = counts_to_offsets(sizes + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = words.values
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Lists(
        rolling_hashes(padded, width)[concat_ranges(starts[:-1], counts)],
        counts_to_offsets(counts),
    )


class WordCache:
    """Memoizes an expensive per-word function, clearing the cache once it exceeds `max_bytes`.

    Words are looked up by hash and then compared by value, so a collision is only a cache miss.
    """

    def __init__(self, compute: Callable[[pa.Array], Lists], max_bytes: int = 40 << 20):
        self._compute = compute
        self._max_bytes = max_bytes
        self._numbers = None

    def results(self, words: Words) -> Lists:
        """Return the concatenated per-word results for each text."""
        if (
            self._numbers is None
            or self._spellings.size + self._results.size > self._max_bytes
        ):
            self._clear()
        slots = words.hashes().values % len(self._numbers)
        word_ids = self._numbers[slots]
        is_miss = pc.not_equal(
            _as_binary(self._spellings.lists()).take(word_ids), words.spelled()
        )
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))

        new_words = words.spelled(misses).dictionary_encode()
        word_ids[misses] = (
            self._learn(new_words.dictionary) + new_words.indices.to_numpy()
        )
        self._numbers[slots[misses]] = word_ids[misses]
        word_results = self._results.lists().take(word_ids)
        return Lists(word_results.values, word_results.offsets[words.offsets])

    def _learn(self, distinct_words: pa.Array) -> int:
        """Compute and cache results for `distinct_words`, and return the id of the first word."""
        data, offsets = concat_utf8(distinct_words)
        self._results.extend(self._compute(distinct_words))
        return self._spellings.extend(Lists(np.frombuffer(data, np.uint8), offsets))

    def _clear(self) -> None:
        self._numbers = np.zeros(self._max_bytes // 10, np.int32)
        self._spellings, self._results = _GrowableLists(), _GrowableLists()
        # Unused slots point to an empty-string sentinel, which never matches a real word.
        self._learn(pa.array([b""], pa.large_binary()))


class _GrowableLists:
    """Append-only lists that grow in place, without copying existing data on every append."""

    def __init__(self):
        self._values = bytearray()
        self._offsets = bytearray(4)
        self._dtype = np.dtype(np.uint8)

    @property
    def size(self) -> int:
        return len(self._values) + len(self._offsets)

    def lists(self) -> Lists:
        """Return a zero-copy view, which must be released before the next `extend`."""
        values = np.frombuffer(self._values, self._dtype)
        return Lists(values, np.frombuffer(self._offsets, np.int32))

    def extend(self, new_lists: Lists) -> int:
        """Append `new_lists` and return the index of the first appended list."""
        first_index, self._dtype = len(self._offsets) // 4 - 1, new_lists.values.dtype
        ends = len(self._values) // self._dtype.itemsize + new_lists.offsets[1:]
        self._offsets += ends.astype(np.int32).tobytes()
        self._values += new_lists.values.tobytes()
        return first_index


def _as_binary(word_bytes: Lists) -> pa.Array:
    buffers = [None, pa.py_buffer(word_bytes.offsets), pa.py_buffer(word_bytes.values)]
    return pa.Array.from_buffers(pa.binary(), len(word_bytes.offsets) - 1, buffers)
