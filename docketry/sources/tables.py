"""Readers for the input tables: Parquet files or folders at `<data_dir>/<table>.parquet`."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from docketry.schema import CASE_SCHEMA, CASE_TABLE
from docketry.session import session_setting
from docketry.storage.commits import finish_swaps
from docketry.storage.files import Folder

PAGES_SCHEMA = (
    "response_id bigint, pull_id bigint, court string, url string, status int, "
    "fetched_at timestamp, body string"
)
FILES_SCHEMA = "file_path string, modified_at timestamp, content string"
LINES_SCHEMA = "line_id bigint, file_name string, landed_at timestamp, line string"
COURTS_SCHEMA = "court string, short_name string, tier string, configured boolean"

TABLE_SCHEMAS = {
    CASE_TABLE: CASE_SCHEMA,
    "federal_pages": PAGES_SCHEMA,
    "state_files": FILES_SCHEMA,
    "federal_lines": LINES_SCHEMA,
    "state_lines": LINES_SCHEMA,
    "federal_courts": COURTS_SCHEMA,
}

_FOLDER_METADATA_KEY = "docketry.folder"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the default path of a table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def find_table(spark: SparkSession, data_dir: str, table_name: str) -> Folder:
    """Resolve a table's location. The `.parquet` suffix is optional; warehouse stores omit it."""
    default = Folder(spark, table_path(data_dir, table_name))
    fallback = Folder(spark, data_dir) / table_name
    finish_swaps(Folder(spark, data_dir))
    table = fallback if not default.exists() and fallback.exists() else default
    finish_swaps(table)
    return table


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return find_table(spark, data_dir, table_name).read_parquet(
        TABLE_SCHEMAS[table_name]
    )


def read_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unified case table written by previous loads."""
    return read_table(spark, data_dir, CASE_TABLE)


def read_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the landed lines as a (federal, state) pair of DataFrames."""
    return read_table(spark, data_dir, "federal_lines"), read_table(
        spark, data_dir, "state_lines"
    )


def stream_reader(
    spark: SparkSession, bytes_per_batch: int = 256 << 30
) -> DataStreamReader:
    """Create a stream reader that picks up existing and new files regardless of their age.

    A backlog is processed in micro-batches of `bytes_per_batch`, which limits how much data is
    reprocessed after a restart.
    """
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a stream."""
    return stream_parquet(
        find_table(spark, data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_parquet(table: Folder, schema: StructType | str) -> DataFrame:
    """Read a Parquet file, or a folder such as the partitioned store, as a stream."""
    reader = stream_reader(table.spark).schema(schema)
    if not table.is_file():
        finish_swaps(table)
        df = reader.option("basePath", table.path).parquet(table.pattern)
        metadata = {_FOLDER_METADATA_KEY: table.path}
        return df.select(
            [df[name].alias(name, metadata=metadata) for name in df.columns]
        )
    # Streaming requires a literal path to be a directory, but a glob can match a single file.
    with skip_stream_metadata_lookup(table.spark):
        return reader.parquet(table.pattern + "{}")


def get_stream_folder(stream_df: DataFrame) -> Folder | None:
    """Return the source folder that `stream_parquet` stored in the column metadata, if any."""
    paths = [field.metadata.get(_FOLDER_METADATA_KEY) for field in stream_df.schema]
    return next((Folder(stream_df.sparkSession, path) for path in paths if path), None)


def skip_stream_metadata_lookup(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable Spark's file sink metadata lookup, which fails on globs with a verbose warning."""
    return session_setting(
        spark, "spark.sql.streaming.fileStreamSink.ignoreMetadata", "true"
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(*null_columns).limit(0)
