import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from docketry.llm import queries
from docketry.llm.components import connected_components
from docketry.llm.minhash import MinHash
from docketry.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from docketry.operators.workspace import Workspace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def find_component_min_ids(edges) -> dict:
    neighbours, min_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in min_ids:
                min_ids[node] = root
                stack += neighbours[node]
    return min_ids


def brute_force_groups(docs, minhash: MinHash) -> list[tuple]:
    """Compute near-duplicate groups from the exact Jaccard similarity of all shingle set pairs."""
    shingles, shingle_size = {}, minhash.shingle_words
    for doc_id, text in docs:
        tokens = tuple((text or "").encode().lower().split())
        starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        shingles[doc_id] = {tokens[start : start + shingle_size] for start in starts}
    numerator, denominator = Fraction(str(minhash.similarity)).as_integer_ratio()

    def is_near_duplicate(left: set, right: set) -> bool:
        min_size, max_size = sorted([len(left), len(right)])
        overlap = (
            len(left & right) if denominator * min_size >= numerator * max_size else 0
        )
        return overlap > 0 and denominator * overlap >= numerator * (
            min_size + max_size - overlap
        )

    edges = [
        pair
        for pair in combinations(shingles, 2)
        if is_near_duplicate(*map(shingles.get, pair))
    ]
    min_ids = find_component_min_ids(edges)
    return [
        (doc, len(shingles[doc]), min_ids.get(doc, doc), min_ids.get(doc, doc) == doc)
        for doc in shingles
    ]


def test_connected_components_handles_chains_hubs_and_degenerate_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 2000), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (-3, 7),
        (7, -3),
    ]
    edges_df = table(spark, [*edges, (9, 9), (None, 7)], "a long, b long")
    with Workspace() as workspace:
        actual = connected_components(edges_df, workspace).collect()
    expected = [
        (node, min_id)
        for node, min_id in find_component_min_ids(edges).items()
        if node != min_id
    ]
    assert_same_rows(actual, expected)


def test_signature_agreement_matches_independent_hash_functions():
    minhash = MinHash(shingle_words=1)
    rng = random.Random(0)
    agreements = []
    for _ in range(300):
        union = words(rng, 20, 10**12)
        texts = pa.array([" ".join(union[:18]), " ".join(union[2:])])
        left_signature, right_signature = minhash.signatures(minhash.sets(texts))
        agreements.append((left_signature == right_signature).sum())
    assert np.mean(agreements) == pytest.approx(0.8 * 256, rel=0.01)
    assert np.std(agreements) == pytest.approx((256 * 0.8 * 0.2) ** 0.5, rel=0.15)
    assert min(agreements) >= minhash.min_agreement


def test_groups_spanning_many_blocks_match_brute_force(spark):
    rng, minhash = random.Random(1), MinHash()
    original, shared_prefix, mutated = (words(rng, size) for size in (100, 60, 100))
    texts = [replace_random_words(rng, original, rng.randrange(5)) for _ in range(120)]
    texts += [shared_prefix + words(rng, rng.randrange(3, 20)) for _ in range(60)]
    for _ in range(12):
        texts.append(mutated := replace_random_words(rng, mutated, 2))
    # These two have 8 of 10 shingles in common, which is exactly the threshold.
    texts += [
        boundary_words := words(rng, 14),
        boundary_words[:12],
        *(words(rng, 30) for _ in range(20)),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " more",
        "TWO  words",
    ]
    docs = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    actual = near_duplicate_groups(table(spark, docs), minhash, block_values=6_000)
    assert_same_rows(actual, brute_force_groups(docs, minhash))


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (2, "A  b"),
        (3, "c d"),
        (3, "e"),
        (4, "e"),
    ]
    rows += [(None, "a b"), (5, None), (6, None), (7, "f")]
    docs = with_conflicting_columns(table(spark, rows), "kept", "component", "sketch")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "a b"), (None, "a b"), (5, None), (6, None), (7, "f")]
    assert_same_rows(
        deduplicated.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in expected],
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    expected = brute_force_groups(
        docs.collect(), MinHash(shingle_words=3, similarity=0.85)
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
