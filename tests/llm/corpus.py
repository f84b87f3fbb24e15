"""Helpers for building small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.llm.queries import CORPUS_SCHEMAS

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "One",
    "two WORDS",
    "Ünï çödé\u00a0文字 🙂 e\u0301 İ ΣΑΣ \x00 end",
    "x" * 70_000,
    " ".join(f"long{i % 9973}" for i in range(120_000)),
]


def table(spark: SparkSession, rows, schema: str = DOCS_SCHEMA) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `extra_columns` and columns that collide with operator internals, all set to "mine"."""
    internal_columns = (
        "row",
        "key",
        "start",
        "count",
        "draw",
        "id",
        "label",
        "_salt",
        "slice_no",
    )
    return df.withColumns(
        {name: lit("mine") for name in (*internal_columns, *extra_columns)}
    )


def words(rng: random.Random, count: int, vocab_size: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: list[str], num_replacements: int
) -> list[str]:
    """Return a copy of `original` with `num_replacements` randomly chosen words replaced."""
    modified = list(original)
    for index in rng.sample(range(len(modified)), num_replacements):
        modified[index] = f"new{rng.randrange(10**9)}"
    return modified


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
