import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from docketry.llm.arrays import Lists, counts_to_offsets, batch_slices
from docketry.llm.frames import search_sorted, with_running_totals
from docketry.llm.words import ALPHANUMERIC, NON_SPACE, WordCache, shingles, split_words
from tests.llm.corpus import table

TEXTS = st.lists(st.none() | st.text("abAB1é文\0-. \n", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_regex_tokenization(texts):
    actual = split_words(pa.array(["skipped", *texts])[1:], ALPHANUMERIC)
    lowercased = [(text or "").encode().lower() for text in texts]
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]
    tokens = actual.spelled().to_pylist()
    hashes = actual.hashes()
    assert tokens == sum(expected, [])
    assert hashes.sizes.tolist() == list(map(len, expected))
    assert (
        len(set(zip(tokens, hashes.values)))
        == len(set(tokens))
        == len(set(hashes.values))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [f"{'a' * pos}b{'a' * (40 - pos)}" for pos in range(41)]
    variants += ["a" * n for n in range(1, 42)]
    hashes = split_words(pa.array([*variants, "a\0", "a\0\0"]), NON_SPACE).hashes()
    assert len(set(hashes.values)) == len(variants) + 2


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingles_do_not_cross_document_boundaries(texts, width):
    hashes = split_words(pa.array(texts, pa.string()), NON_SPACE).hashes()
    distinct, counts = shingles(hashes, width).tallied()
    expected = []
    for words in (tuple((text or "").encode().lower().split()) for text in texts):
        starts = range(max(len(words) - width + 1, bool(words)))
        expected.append(Counter(words[start : start + width] for start in starts))
    actual = [
        sorted(doc_counts) for doc_counts in Lists(counts, distinct.offsets).each()
    ]
    assert actual == [sorted(doc_counts.values()) for doc_counts in expected]
    assert len(set(distinct.values)) == len(set().union(*expected))


def test_batches_fit_size_limit_or_contain_single_item():
    batches = batch_slices(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@given(st.lists(TEXTS, max_size=5))
@settings(deadline=None)
def test_word_cache_returns_correct_results_when_full(batches):
    def to_byte_lists(words: pa.Array) -> Lists:
        word_bytes = words.to_pylist()
        offsets = counts_to_offsets([len(word) for word in word_bytes])
        return Lists(np.frombuffer(b"".join(word_bytes), np.uint8), offsets)

    cache = WordCache(to_byte_lists, max_bytes=160)
    for texts in batches:
        results = cache.results(
            split_words(pa.array(texts, pa.string()), NON_SPACE, lower=False)
        )
        expected = [b"".join((text or "").encode().split()) for text in texts]
        assert [result.tobytes() for result in results.each()] == expected


def test_running_totals_span_partitions_with_skewed_leading_key(spark):
    rows = [("hot" if i % 3 else f"k{i}", i, i % 7) for i in range(300)]
    totals = with_running_totals(
        table(spark, rows, "k string, n long, size long"),
        ["k", "n"],
        before=col("size"),
    )
    totals = totals.withColumn("band", search_sorted(col("n"), [10, 10, 200])).collect()
    expected = counts_to_offsets([size for *_, size in sorted(rows)])[:-1].tolist()
    assert [row.before for row in sorted(totals)] == expected
    assert all(row.band == 2 * (row.n >= 10) + (row.n >= 200) for row in totals)
