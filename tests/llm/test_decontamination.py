import random
import re

import pytest

from docketry.llm import queries
from docketry.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    run_corpus_sql,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, plan_of

ITEMS_SCHEMA = "item_id long, text string"
ITEM = "a b c d e f g h i j k l m n"


def split(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text, items, rule):
    """Return (n_words, hit positions, item IDs), checking every window that shares a word with an item."""
    doc_words = split(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        window_size = min(len(item_words), rule.window_words)
        item_vocab = set(item_words)
        shared_positions = [
            pos for pos, word in enumerate(doc_words) if word in item_vocab
        ]
        candidate_starts = {
            pos - offset for pos in shared_positions for offset in range(window_size)
        }
        if not shared_positions:
            continue
        max_mismatches = min(
            rule.changed_words, window_size // min(window_size, rule.shingle_words) - 1
        )
        for item_start in range(len(item_words) - window_size + 1):
            for doc_start in (
                pos
                for pos in candidate_starts
                if 0 <= pos <= len(doc_words) - window_size
            ):
                pairs = zip(
                    doc_words[doc_start : doc_start + window_size],
                    item_words[item_start:],
                )
                if (
                    sum(doc_word != item_word for doc_word, item_word in pairs)
                    <= max_mismatches
                ):
                    hits.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), sorted(hits), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    ("rule", "block_bytes"),
    [
        (ContaminationRule(), 1 << 20),
        (ContaminationRule(), 400),
        (ContaminationRule(window_words=9, changed_words=2, shingle_words=2), 1 << 20),
    ],
    ids=["exact", "in blocks", "with changed words"],
)
def test_hits_match_brute_force(spark, rule, block_bytes):
    rng = random.Random(1)
    passages = [words(rng, size, 40) for size in (1, 2, 3, 5, 12, 13, 14, 30, 30, 45)]
    passages += [["w1", "w2"] * 10, passages[-1][:20] + words(rng, 10, 40)]
    items = [(i + 5, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        items[7],
        (None, ITEM),
        (90, None),
        (91, ""),
        (92, "?!"),
        (93, "çödé\u00a0文字"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        ITEM,
        "a b c d e f g",
        "h i j k l m n",
        EDGE_CASE_TEXTS[-1] + " " + items[6][1],
    ]
    for _ in range(80):
        passage = rng.choice(passages)
        passage = replace_random_words(
            rng, passage, rng.randrange(min(len(passage), 3))
        )
        padding = [words(rng, rng.randrange(12), 400) for _ in range(2)]
        doc_words = padding[0] + passage[rng.randrange(3) :] + padding[1]
        texts.append(rng.choice([" ", ",\n", "-"]).join(doc_words).title())

    docs = table(spark, enumerate(texts)).coalesce(2)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    actual = find_contamination(docs, benchmark, rule, block_bytes).collect()
    assert len(actual) == len(texts)
    for row in actual:
        hits = [pos for span in row.spans for pos in range(*span)]
        assert (row.n_words, hits, row.item_ids) == brute_force_matches(
            row.text, items, rule
        )
        assert row.n_hit == len(hits)


def test_contamination_threshold_is_five_percent_of_words(spark):
    window = ITEM[:-2]
    rows = [
        (1, window + " z" * 247),
        (2, window + " z" * 248),
        (None, ITEM),
        (3, None),
        (3, None),
    ]
    docs = with_conflicting_columns(table(spark, rows), "n_hit")
    benchmark = table(spark, [(0, ITEM)], ITEMS_SCHEMA)
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_same_rows(clean_docs, docs.where("doc_id > 1"))
    actual = find_contamination(docs, benchmark).where("doc_id = 1").first()
    assert (actual.n_hit, actual.row, actual.spans) == (13, "mine", [(0, 13)])


def test_handles_empty_tables(spark):
    docs = table(spark, [(1, ITEM)])
    benchmark = table(spark, [(0, ITEM)], ITEMS_SCHEMA)
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    actual = find_contamination(docs, benchmark.limit(0)).collect()
    assert actual == [(1, ITEM, 14, 0, [], [], False)]


def test_benchmark_overlap_matches_reference_sql_without_shuffle(spark, sample_dir):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert "Exchange" not in plan_of(result)
    assert_same_rows(result, run_corpus_sql(queries.BENCHMARK_OVERLAP_SQL, sample_dir))
    assert result.where("contaminated").count() > 0
