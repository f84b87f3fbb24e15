"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Every stage takes (spark, docs, data_dir) and processes the full output of the previous stage. All
but the last preserve the input columns. See each stage's operator for how it handles nulls,
duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from docketry.llm.decontamination import drop_contaminated
from docketry.llm.mixing import cyclic_weights, plan_mix, word_count
from docketry.llm.near_duplicates import drop_near_duplicates
from docketry.llm.quality import drop_low_quality, fit_quality
from docketry.llm.queries import (
    SOURCE_WEIGHTS,
    export_tokens,
    read_corpus_table,
    training_sample,
)
from docketry.storage.scratch import new_run_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    return drop_low_quality(
        docs, fit_quality(training_sample(docs, data_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% shared five-word shingles).

    Texts with no words never count as near-duplicates. Only one row is kept per id.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document up to three times so each source's share of words matches its weight.

    Upsampled documents appear as duplicate rows. Null is treated as its own source.
    """
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), word_count()).apply(
        docs
    )


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a token store and return a listing read from it."""
    return export_tokens(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table of a data folder and return the final output.

    Each stage's output is written as Parquet to a new folder under `spark.checkpoint.dir` and read
    back by the next stage. A stage's scratch tables are removed once its output is written.
    """
    run_folder = new_run_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet((run_folder / name).path)
        docs = (run_folder / name).read_parquet(result.schema)
    return docs
