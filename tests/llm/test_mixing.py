import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from docketry.llm import queries
from docketry.llm.mixing import cyclic_weights, plan_mix, word_count
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def verify_source_targets(rows, max_epochs: int = 3) -> dict:
    """Assert that each source is sampled evenly to its target size, and return targets by source."""
    docs_by_source = defaultdict(list)
    for row in rows:
        docs_by_source[row.source].append(row)
    for docs in docs_by_source.values():
        sizes, repeats = [doc.size or 0 for doc in docs], [doc.repeats for doc in docs]
        sampled_size = sum(size * count for size, count in zip(sizes, repeats))
        assert docs[0].source_size == sum(sizes)
        assert abs(sampled_size - docs[0].target) <= max(sizes) / 2 + 1e-6
        assert max(repeats) <= min(min(repeats) + 1, max_epochs)
    return {source: docs[0].target for source, docs in docs_by_source.items()}


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    sizes = {"a": 10, "b": 60, "c": 500, None: 400, "unweighted": 30}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(doc_id, source, 10) for doc_id, source in enumerate(sources)]
    rows += [(-1, "empty", 0), (-2, "empty", None)]
    weights = [
        ("a", 6.0),
        ("b", 1.0),
        ("c", 1.0),
        (None, 1.0),
        (None, 1.0),
        ("empty", 1.0),
    ]
    docs = table(spark, rows, SIZED_DOCS_SCHEMA)
    weights = table(spark, [*weights, ("absent", 9.0)], WEIGHTS_SCHEMA)
    # Source b reaches its cap only after the excess from source a is redistributed.
    targets = verify_source_targets(
        plan_mix(docs, weights, col("size")).with_repeats(docs).collect()
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 180, "c": 790 / 3, None: 1580 / 3, "unweighted": 0, "empty": 0}
    )

    plan = plan_mix(docs, weights, col("size"), budget=10**6, max_epochs=2)
    targets = verify_source_targets(plan.with_repeats(docs).collect(), 2)
    assert targets == {
        "a": 20,
        "b": 120,
        "c": 1000,
        None: 800,
        "unweighted": 0,
        "empty": 0,
    }


def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark):
    rng = random.Random(0)
    rows = [(n, "hot" if n % 4 else "b", rng.randrange(50)) for n in range(400)]
    weights = table(spark, [("hot", 1.0), ("b", 2.0)], WEIGHTS_SCHEMA)

    def collect_mix(docs, seed):
        plan = plan_mix(docs, weights, col("size"), seed=seed)
        return sorted(plan.with_repeats(docs).collect())

    baseline = collect_mix(table(spark, rows, SIZED_DOCS_SCHEMA), 1)
    verify_source_targets(baseline)
    assert (
        collect_mix(table(spark, rows[::-1], SIZED_DOCS_SCHEMA).repartition(7), 1)
        == baseline
    )
    assert collect_mix(table(spark, rows, SIZED_DOCS_SCHEMA), 2) != baseline


def test_edge_case_row_counts_match_planned_repeats(spark):
    rows = [(doc_id, text, "B") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(20, "a b", "a"), (20, "a b", "a"), (None, "c", "é"), (21, "d", None)]
    docs = table(spark, rows, "doc_id long, text string, source string")
    docs = with_conflicting_columns(
        docs, "size", "target", "repeats", "epochs", "weight"
    )
    for text, count in docs.select("text", word_count()).collect():
        assert count == len((text or "").encode().split())
    weights = cyclic_weights(docs, [1, 2, 3])
    assert_same_rows(weights, [("B", 1.0), ("a", 2.0), ("é", 3.0), (None, 1.0)])

    plan = plan_mix(docs, weights, word_count())
    mixed_docs = plan.apply(docs)
    planned_rows = plan.with_repeats(docs).collect()
    assert mixed_docs.columns == docs.columns
    counts_by_id = Counter(
        row.doc_id for row in mixed_docs.where("repeats = 'mine'").collect()
    )
    assert counts_by_id == Counter(
        row.doc_id for row in planned_rows for _ in range(row.repeats)
    )
    assert (counts_by_id[20], counts_by_id[None], counts_by_id[21]) == (6, 3, 3)


def test_handles_empty_input(spark):
    docs = table(spark, [], SIZED_DOCS_SCHEMA)
    assert (
        plan_mix(docs, cyclic_weights(docs, [1]), col("size")).apply(docs).count() == 0
    )


def test_source_mix_allocates_full_word_budget_by_weight(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    targets = verify_source_targets(rows)
    sizes = {row.source: row.source_size for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(sizes))}
    words_per_weight = max(
        targets[source] / weight for source, weight in weights.items()
    )
    assert targets == pytest.approx(
        {s: min(3 * sizes[s], words_per_weight * weights[s]) for s in sizes}
    )
