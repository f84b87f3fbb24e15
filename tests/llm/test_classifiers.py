import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from docketry.llm import queries
from docketry.llm.quality import drop_low_quality, fit_quality, score_quality
from docketry.llm.toxicity import ToxicityScorer, fit_toxicity, score_toxicity
from docketry.llm.training import Sample, is_held_out, labelled_sample
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns, words
from tests.support import assert_same_rows, plan_of

# The insults and low-quality text are synthetic test data.
INSULTS = ["grumblewort", "snarfblatter", "zogglehead"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_sample() -> Sample:
    rng = random.Random(0)
    labels = np.arange(400) % 4 == 0
    texts = [" ".join(words(rng, 30) + rng.sample(INSULTS, int(y))) for y in labels]
    return Sample(pa.array(texts), labels.astype(int))


def make_junk_sample(seed: int) -> Sample:
    rng, texts = random.Random(seed), []
    for _ in range(100):
        clean_words = words(rng, 40, 300)
        spam_words = words(rng, 40, 300)
        texts += [
            " ".join(clean_words),
            " $$$ ".join(spam_words),
            f"w{rng.random():.9f}"[3:] + " ",
        ]
        texts[-1] *= 30
    return Sample(pa.array(texts), np.array([1, 0, 0] * 100))


def test_toxicity_model_generalises_to_unseen_misspellings():
    scorer = ToxicityScorer(fit_toxicity(make_toxic_sample()))
    template = "w1 w2 w3 w4 w5 w6 w7 w8 {}"
    misspellings = ["grumbleworrt", "SNARFBL4TTER", "zoglehead"]
    assert (
        scorer.scores(pa.array([template.format(word) for word in misspellings])) > 0.5
    ).all()
    assert (scorer.scores(pa.array([template.format("unheard"), "", None])) < 0.1).all()


def test_quality_model_generalises_and_l1_sparsifies_weights():
    model = fit_quality(make_junk_sample(0))
    held_out = make_junk_sample(1)
    assert ((model.scores(held_out.texts) >= 0.3) == held_out.labels).all()
    sparse_model = fit_quality(make_junk_sample(0), l1=0.2)
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_batch_scores_match_single_row_scores_for_edge_cases(spark, kind):
    if kind == "quality":
        model = local_scorer = fit_quality(make_junk_sample(0))
    else:
        local_scorer = ToxicityScorer(model := fit_toxicity(make_toxic_sample()))
    score_fn = score_quality if kind == "quality" else score_toxicity
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "One"), (None, "zogglehead")]
    docs = with_conflicting_columns(table(spark, rows), "score")
    scored_rows = score_fn(docs, model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert 0 <= row.score <= 1 and row.row == "mine"
        assert row.score == pytest.approx(
            local_scorer.scores(pa.array([row.text or ""]))[0]
        )
    assert score_fn(docs.limit(0), model).count() == 0


def test_scoring_does_not_truncate_long_text():
    prefix = " ".join(words(random.Random(2), 100_000, 300))
    texts = pa.array([prefix, prefix + " zogglehead $$$" * 20_000])
    clean_score, corrupted_score = ToxicityScorer(
        fit_toxicity(make_toxic_sample())
    ).scores(texts)
    assert clean_score < 0.5 < corrupted_score
    clean_score, corrupted_score = fit_quality(make_junk_sample(0)).scores(texts)
    assert corrupted_score < clean_score


def test_models_trained_without_labels_reject_no_rows(spark):
    docs = with_conflicting_columns(
        table(spark, [(1, "some text"), (2, None)]), "score"
    )
    sample = labelled_sample(docs, table(spark, [], LABELS_SCHEMA), "toxic")
    assert_same_rows(drop_low_quality(docs, fit_quality(sample)), docs)
    assert score_toxicity(docs, fit_toxicity(sample)).where("score >= 0.5").count() == 0


def test_labelled_sample_drops_invalid_labels_and_duplicates(spark):
    docs = table(
        spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = table(
        spark,
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    sample = labelled_sample(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels, "text"),
        "toxic",
    )
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [("", 0), ("a", 1)]


def test_labelled_sample_respects_limits_regardless_of_partitioning(spark):
    docs = table(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(100)])
    labels = table(
        spark, [(doc_id, int(doc_id < 3)) for doc_id in range(100)], LABELS_SCHEMA
    )
    sample = labelled_sample(docs, labels, "toxic", rows_per_label=10)
    assert np.bincount(sample.labels).tolist() == [10, 3]
    capped_sample = labelled_sample(
        docs.repartition(5), labels, "toxic", rows_per_label=10, max_bytes=55
    )
    assert capped_sample.texts == sample.texts[:5]


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_jobs_predict_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, threshold
):
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    result = job(spark, sample_dir)
    assert "Exchange" not in plan_of(result)
    scored_rows = result.collect()
    true_labels = dict(labels.select("doc_id", label).collect())
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= threshold)
    for value in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == value
        ]
        assert np.mean([row.predicted == value for row in held_out_rows]) >= 0.8

    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    flipped_label = when(is_held_out(), 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(job(spark, str(tmp_path)), scored_rows)
