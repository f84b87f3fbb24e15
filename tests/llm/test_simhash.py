import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from docketry.llm.simhash import fingerprint, find_near_pairs, with_neighbours
from docketry.llm.words import WORDS_AND_SYMBOLS, shingles, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, plan_of

FINGERPRINTS_SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def voted(text) -> int:
    """Compute a reference SimHash fingerprint by looping over each term and bit."""
    hashes = split_words(pa.array([text], pa.string()), WORDS_AND_SYMBOLS).hashes()
    bit_weights = [0] * 64
    for term, count in Counter(shingles(hashes, 2).values.tolist()).items():
        for bit in range(64):
            bit_weights[bit] += round(256 * count**0.5) * (1 if term >> bit & 1 else -1)
    return to_signed_int64(
        sum(1 << bit for bit, weight in enumerate(bit_weights) if weight > 0)
    )


def test_fingerprint_matches_weighted_simhash_reference(spark):
    rng = random.Random(0)
    original = words(rng, 600)
    unrelated = words(rng, 600)
    texts = [
        " ".join(text)
        for text in (original, replace_random_words(rng, original, 3), unrelated)
    ]
    texts += [texts[0].upper(), *EDGE_CASE_TEXTS]
    docs = table(spark, enumerate(texts)).coalesce(1)
    fingerprints = [
        value for _, value in sorted(docs.select("doc_id", fingerprint()).collect())
    ]
    assert fingerprints == list(map(voted, texts))
    assert fingerprints[0] == fingerprints[3] and fingerprints[4:7] == [0, 0, 0]
    assert (
        hamming_distance(fingerprints[0], fingerprints[1])
        < 8
        < 20
        < hamming_distance(fingerprints[0], fingerprints[2])
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(3, 256), (3, 4), (6, 30)])
def test_finds_all_pairs_within_radius_in_oversized_buckets(spark, radius, max_bucket):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    fingerprints = []
    for centre in rng.choices(centres, [6, 1, 1, 1], k=300):
        flipped_bits = rng.sample(range(64), rng.randrange(5))
        fingerprints.append(
            to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits))
        )
    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
    ]
    actual = find_near_pairs(
        table(spark, enumerate([*fingerprints, None]), FINGERPRINTS_SCHEMA),
        radius,
        max_bucket,
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[2] <= radius])


def test_unsplittable_cluster_uses_tiled_comparison(spark):
    fingerprints = [0, *(to_signed_int64(1 << bit) for bit in range(64))]
    actual = find_near_pairs(
        table(spark, enumerate(fingerprints), FINGERPRINTS_SCHEMA),
        radius=1,
        max_bucket=2,
    )
    assert "across" in plan_of(actual)
    assert_same_rows(actual, [(*sorted([0, other]), 1) for other in fingerprints[1:]])


def test_counts_neighbours_for_every_row(spark):
    rows = [(1, 0b111), (2, 0), (2, 0), (None, 0), (3, 0b1111), (4, -1), (5, None)]
    docs = with_conflicting_columns(
        table(spark, rows, FINGERPRINTS_SCHEMA), "n_near", "rows", "other"
    )
    actual = with_neighbours(docs).select("doc_id", "n_near", "first_near_id", "rows")
    expected = [(1, 4, 1), (2, 3, 1), (2, 3, 1), (None, 3, 1), (3, 1, 1)]
    expected += [(4, 0, 4), (5, None, None)]
    assert_same_rows(actual, [(*row, "mine") for row in expected])
    assert with_neighbours(docs.limit(0)).count() == 0
