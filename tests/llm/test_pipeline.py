from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest

import corpus_pipeline
from docketry.llm.queries import CORPUS_SCHEMAS, read_corpus_table
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import local_files


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, tmp_path):
    docs, labels, benchmark = (
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_docs = (
        docs.join(labels, "doc_id")
        .where("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
    )
    text = high_quality_docs.first().text
    benchmark_text = benchmark.first().text
    reversed_words = text.split()[::-1]
    # Synthetic documents: one to trigger each filter, plus one that passes them all.
    synthetic_docs = {
        "junk": " $$$ ".join(reversed_words),
        "copy": f"{text} and more",
        "leak": " ".join([*reversed_words[:150], benchmark_text]),
        "clean": " ".join(reversed_words),
    }
    ids = {name: 10**6 + i for i, name in enumerate(synthetic_docs)}
    rows = [
        (ids[name], text, "en", "src1", len(text))
        for name, text in synthetic_docs.items()
    ]
    docs = docs.union(table(spark, rows, CORPUS_SCHEMAS["documents"]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(Path(sample_dir, name))

    result = corpus_pipeline.run(spark, str(tmp_path))
    stage_counts = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = spark.read.parquet(
            str(local_files(result)[0].parent.with_name(name))
        )
        assert stage_output.dtypes == docs.dtypes
        stage_counts.append(
            Counter(row.doc_id for row in stage_output.select("doc_id").collect())
        )
    retained_names = [
        {name for name in ids if ids[name] in counts} for counts in stage_counts[:3]
    ]
    assert retained_names == [{"copy", "leak", "clean"}, {"leak", "clean"}, {"clean"}]
    assert (
        set(stage_counts[3])
        < set(stage_counts[2])
        < set(stage_counts[1])
        < set(stage_counts[0])
    )
    assert 1 < max(stage_counts[3].values()) <= 3

    token_rows = sorted(result.collect(), key=lambda row: (row.doc_id, row.copy))
    assert Counter(row.doc_id for row in token_rows) == stage_counts[3]
    assert [row.start for row in token_rows] == [
        0,
        *accumulate(row.n_tokens for row in token_rows[:-1]),
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    rows = [(-i, text, None, "src", None) for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    rows += [rows[4], (None, None, None, None, None)]
    docs = with_conflicting_columns(
        table(spark, rows, CORPUS_SCHEMAS["documents"]), "score", "kept", "size"
    )
    result = stage(spark, docs, sample_dir)
    if name != "token_output":
        assert result.dtypes == docs.dtypes
    # Deduplication drops the repeated row; mixing drops the null source, which has no words.
    assert result.count() == len(rows) - (name in ("near_dedup", "mixing"))
    assert stage(spark, docs.limit(0), sample_dir).count() == 0
