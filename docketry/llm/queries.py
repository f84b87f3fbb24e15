"""Entry points for the corpus jobs, each taking (spark, data_dir) and using default settings.

Where a job's result can be expressed in SQL, a constant next to it holds the DuckDB query.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from docketry.llm.decontamination import find_contamination
from docketry.llm.encoding import Encoder
from docketry.llm.minhash import MinHash
from docketry.llm.mixing import cyclic_weights, plan_mix, word_count
from docketry.llm.near_duplicates import near_duplicate_groups
from docketry.llm.quality import QUALITY_THRESHOLD, fit_quality, score_quality
from docketry.llm.sharding import plan_shards
from docketry.llm.token_store import write_token_store
from docketry.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from docketry.llm.training import Sample, is_held_out, labelled_sample
from docketry.llm.url_templates import Rule, classify_urls, contains_keywords
from docketry.sources.tables import find_table
from docketry.storage.scratch import materialize, new_run_folder

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

NUM_SHARDS = 8
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN_ID = 2
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
GAMBLING_WORDS = (
    "bets",
    "betting",
    "casino",
    "gambling",
    "jackpot",
    "poker",
    "roulette",
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return find_table(spark, data_dir, table_name).read_parquet(
        CORPUS_SCHEMAS[table_name]
    )


def training_sample(docs: DataFrame, data_dir: str, label_col: str) -> Sample:
    """Return a bounded sample of the labelled documents, excluding the held-out set."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return labelled_sample(docs, labels.where(~is_held_out()), label_col)


def export_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write `docs` to a token store in a new run folder, then read back per-document metadata.

    `tokenizer_dir` defaults to the environment variable `TOKENIZER_DIR`.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    encoder = Encoder(tokenizer_file, END_TOKEN_ID, by_word=True)
    store = write_token_store(
        docs, new_run_folder(docs.sparkSession, "tokens"), encoder
    )
    return store.fetch(store.keys()).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32", "copy"
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT DISTINCT id AS item_id, least(len(words), 13) AS width, unnest([
        array_to_string(words[i : i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))
    ]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM split, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
          FROM stretches JOIN windows USING (width, phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(hits.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size."""
    manifest = plan_shards(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    ).manifest
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity(training_sample(docs, data_dir, "toxic"))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality(training_sample(docs, data_dir, "quality"))
    return _select_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


URL_RULE_MATCHES_SQL = r"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, max_by(rule_host || rule_path, len(rule_host || rule_path)) AS rule
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its path template.

    Template verdicts are learned from rule verdicts and from gambling keywords on the other pages.
    """
    is_gambling = contains_keywords(col("html"), GAMBLING_WORDS).alias("gambling")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", is_gambling
    )
    classified = classify_urls(materialize(pages), URL_RULES, is_bad=col("gambling"))
    return classified.drop("url", "gambling")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a source mix capped at three epochs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    plan = plan_mix(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), col("size"))
    return plan.with_repeats(sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and read each back through the index."""
    return export_tokens(read_corpus_table(spark, data_dir, "documents")).drop("copy")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingle sets have a Jaccard index of at least 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHash(shingle_words=3, similarity=0.85))
