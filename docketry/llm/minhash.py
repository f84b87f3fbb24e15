"""MinHash sketches of texts, and near-duplicate matching within a bounded batch."""

import math
from bisect import bisect_right
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa

from docketry.llm.arrays import GOLDEN_RATIO_64, Lists, mix64
from docketry.llm.tasks import iter_chunks
from docketry.llm.words import NON_SPACE, shingles, split_words

SKETCH_SCHEMA = "struct<n_shingles: long, set_key: binary, buckets: array<long>>"


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard index of at least `similarity`.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms one shingle. Shingles are stored as 64-bit hashes. The LSH bands and
    the signature filter are each sized for a false negative rate below `miss_rate` at the
    threshold; the rate is far lower for more similar pairs. Matches are verified on the full sets.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    permutations: int = 256
    miss_rate: float = 5e-6
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self._band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                "The similarity must be in (0, 1], with enough permutations for it."
            )

    @property
    def band_rows(self) -> int:
        """The maximum rows per band that satisfies `miss_rate`, minimizing false positives."""
        band_sizes = range(1, self.permutations + 1)
        return max(
            rows for rows in band_sizes if self._band_miss_rate(rows) <= self.miss_rate
        )

    @property
    def min_agreement(self) -> int:
        """The number of equal signature values required before two sets are compared exactly."""
        n, p = self.permutations, self.similarity
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return bisect_right(list(accumulate(binomial_pmf)), self.miss_rate)

    def sets(self, texts: pa.Array) -> Lists:
        """Return the distinct shingles of each text."""
        return shingles(
            split_words(texts, NON_SPACE).hashes(), self.shingle_words
        ).tallied()[0]

    def signatures(self, sets: Lists) -> np.ndarray:
        """Return each set's minimum under every hash function `a * x + b` mod 2^32 (`a` odd)."""
        coeffs = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (self.permutations, 2), "u4"
        )
        values = sets.values.astype(np.uint32)
        is_nonempty = sets.sizes > 0
        hashed = np.empty_like(values)
        starts = sets.offsets[:-1][is_nonempty]
        min_hashes = np.empty((self.permutations, len(starts)), np.uint32)
        for (a, b), row in zip(coeffs, min_hashes):
            np.multiply(values, a | 1, out=hashed)
            hashed += b
            np.minimum.reduceat(hashed, starts, out=row)
        signatures = np.zeros((len(is_nonempty), self.permutations), np.uint32)
        signatures[is_nonempty] = min_hashes.T
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's LSH bucket keys by hashing every band with its band number."""
        rows = self.band_rows
        num_bands = self.permutations // rows
        keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(rows):
            keys = mix64(keys + signatures[:, row * num_bands : (row + 1) * num_bands])
        return keys.view(np.int64)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a `SKETCH_SCHEMA` struct per text. Identical sets share a 128-bit `set_key`."""
        sets = self.sets(texts)
        sums = [
            sets.sums(values, np.uint64) for values in (sets.values, mix64(sets.values))
        ]
        keys = pa.array([key.tobytes() for key in np.column_stack(sums)], pa.binary())
        buckets = self.buckets(self.signatures(sets))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * buckets.shape[1]
        fields = [
            pa.array(sets.sizes),
            keys,
            pa.ListArray.from_arrays(offsets, buckets.ravel()),
        ]
        return pa.StructArray.from_arrays(fields, ["n_shingles", "set_key", "buckets"])

    def merge_linked(
        self, texts: pa.Array, labels: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Return a copy of `labels` with the labels of matching texts merged into the smallest.

        Pairs that have the same `sides` value or already share a label are skipped, so a cluster
        of duplicates costs one comparison per member.
        """
        parts = [self.sets(chunk) for chunk in iter_chunks(texts)]
        signatures = np.concatenate([self.signatures(part) for part in parts])
        buckets = self.buckets(signatures)
        sets = Lists.joined(parts)
        labels = labels.copy()
        sizes = sets.sizes
        min_agreement = self.min_agreement
        numer, denom = Fraction(str(self.similarity)).as_integer_ratio()

        # Shingles unique to one text in this batch cannot contribute to an intersection.
        shingle_ids = pa.array(sets.values).dictionary_encode().indices.to_numpy()
        doc_freqs = np.bincount(shingle_ids)
        shared = Lists(shingle_ids, sets.offsets).where(doc_freqs[shingle_ids] > 1)
        candidates = np.flatnonzero(
            (denom * shared.sizes >= numer * sizes) & (sizes > 0)
        )
        in_current = np.zeros(len(doc_freqs), bool)
        for next_pos, i in enumerate(candidates, 1):
            others = candidates[next_pos:]
            others = others[(labels[others] != labels[i]) & (sides[others] != sides[i])]
            others = others[(buckets[others] == buckets[i]).any(axis=1)]
            others = others[
                (signatures[others] == signatures[i]).sum(axis=1) >= min_agreement
            ]
            if not len(others):
                continue
            current_shingles = shared.values[shared.offsets[i] : shared.offsets[i + 1]]
            other_shingles = shared.take(others)
            in_current[current_shingles] = True
            overlaps = other_shingles.sums(in_current[other_shingles.values], np.int64)
            in_current[current_shingles] = False
            matches = others[
                denom * overlaps >= numer * (sizes[i] + sizes[others] - overlaps)
            ]
            labels_to_merge = np.append(labels[matches], labels[i])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def _band_miss_rate(self, rows: int) -> float:
        return (1 - self.similarity**rows) ** (self.permutations // rows)
