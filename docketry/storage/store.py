"""The Parquet store for cases in the unified schema, partitioned by source, year and month."""

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json
from pyspark.sql.types import StructType

from docketry.schema import CASE_SCHEMA, PARTITION_COLUMNS
from docketry.session import session_setting
from docketry.sources.tables import create_empty_df
from docketry.storage.commits import (
    ExactlyOnceAppender,
    finish_swaps,
    replace_subfolders,
)
from docketry.storage.files import NO_CHECKSUM_OPTIONS, Folder

YearMonth = tuple[int, int]

# The null placeholder and the escaped characters in Hive-style partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\[\\\]^{\x7F]"""


class MissingStoreError(FileNotFoundError):
    """Raised when no data has been loaded into the store yet."""

    def __init__(self, folder: Folder):
        super().__init__(
            f"No Parquet store at {folder}. Load data first, with mode 'full'."
        )


class CaseStore:
    """Reads and writes the Parquet store in a given folder."""

    def __init__(
        self,
        folder: Folder,
        partition_columns: Sequence[str] = PARTITION_COLUMNS,
        schema: StructType = CASE_SCHEMA,
    ):
        self.folder = folder
        self.partition_columns = tuple(partition_columns)
        self.schema = schema

    def at(self, folder: Folder) -> "CaseStore":
        """Return a store with the same schema and partitioning in another folder."""
        return CaseStore(folder, self.partition_columns, self.schema)

    def exists(self) -> bool:
        return self.folder.exists()

    def create(self, df: DataFrame) -> None:
        """Write a new store. Fails if the folder already exists."""
        self._write(df, "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Append rows. Not idempotent: rerunning a load creates duplicates."""
        finish_swaps(self.folder)
        self._write(df, "append")

    def append_once(self, df: DataFrame, load_name: str) -> None:
        """Append `df` exactly once per `load_name`, even when retrying an interrupted load."""
        finish_swaps(self.folder)
        ExactlyOnceAppender(self.folder).append(
            load_name,
            lambda load_dir: self.at(load_dir / ExactlyOnceAppender.ROWS).create(df),
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others untouched."""
        if not self.partition_columns:
            raise ValueError("An unpartitioned store has no partitions to replace.")
        replace_subfolders(
            self.folder,
            lambda staging_dir: self.at(staging_dir).create(df),
            len(self.partition_columns),
        )

    def rewrite_partitions_of(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        once_as: str | None = None,
    ) -> None:
        """Apply `transform` to the stored partitions that `df` touches, without reading others.

        Transformed rows must stay within those partitions, and may leave some of them empty.
        `once_as` is an idempotency key: a rewrite with the same key is never applied twice.
        """
        partitions = self._partitions_of(df)

        def write_partitions(staging_dir: Folder) -> None:
            self.at(staging_dir).create(transform(self._read_partitions(partitions)))
            for partition in partitions:
                segments = [
                    _partition_folder_name(name, partition[name])
                    for name in self.partition_columns
                ]
                (staging_dir / "/".join(segments)).make()

        if partitions:
            replace_subfolders(
                self.folder, write_partitions, len(self.partition_columns), once_as
            )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the stored partitions that `df` touches."""
        return self._read_partitions(self._partitions_of(df))

    def read(self) -> DataFrame:
        """Read all stored rows with the declared schema."""
        return self._as_declared(self._scan())

    def read_months(self, source: str, start: YearMonth, end: YearMonth) -> DataFrame:
        """Read one source's rows from `start` to `end` inclusive, pruning all other partitions."""
        year, month = col("year"), col("month")
        partition_filter = (
            (col("source") == source)
            & month.isNotNull()
            & ((year > start[0]) | ((year == start[0]) & (month >= start[1])))
            & ((year < end[0]) | ((year == end[0]) & (month <= end[1])))
        )
        return self._as_declared(self._scan().where(partition_filter))

    def inventory(self) -> DataFrame:
        """Return the row count, data file count and total bytes per partition."""
        file_stats_df = (
            self._as_declared(
                self._scan(), "_metadata.file_name", "_metadata.file_size"
            )
            .groupBy(*self.partition_columns, "file_name", "file_size")
            .count()
        )
        return file_stats_df.groupBy(*self.partition_columns).agg(
            F.sum("count").alias("row_count"),
            count("*").alias("file_count"),
            F.sum("file_size").alias("total_bytes"),
        )

    def files(self) -> DataFrame:
        """Return `file_path` and `row_count` per data file; empty if the store does not exist."""
        if not self.exists():
            return create_empty_df(
                self.folder.spark, "file_path string, row_count bigint"
            )
        return (
            self._scan()
            .groupBy("_metadata.file_path")
            .agg(count("*").alias("row_count"))
        )

    def _partition_key(self) -> Column:
        if not self.partition_columns:
            raise ValueError("An unpartitioned store has no partitions to rewrite.")
        return to_json(struct(*self.partition_columns))

    def _partitions_of(self, df: DataFrame) -> list[Row]:
        """Collect one row per distinct partition, regardless of the size of `df`."""
        partitions_df = df.select(*self.partition_columns).distinct()
        return partitions_df.withColumn("key", self._partition_key()).collect()

    def _read_partitions(self, partitions: list[Row]) -> DataFrame:
        return self.read().where(
            self._partition_key().isin([row.key for row in partitions])
        )

    def _scan(self) -> DataFrame:
        if not self.exists():
            raise MissingStoreError(self.folder)
        finish_swaps(self.folder)
        return self.folder.read_parquet(self.schema)

    def _as_declared(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        # Partition paths encode '' and null identically, and `source` is never null.
        source = coalesce("source", lit("")).alias("source")
        columns = [
            source if name == "source" else name for name in self.schema.fieldNames()
        ]
        return df.select(*columns, *extra_columns)

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalancing coalesces a small partition into one file and splits skewed ones across tasks.
        conformed_df = df.select(*self.schema.fieldNames()).to(self.schema)
        rebalanced_df = conformed_df.hint("rebalance", *self.partition_columns)
        writer = rebalanced_df.write.mode(mode).options(**NO_CHECKSUM_OPTIONS)
        with small_write_tasks(df.sparkSession):
            writer.partitionBy(*self.partition_columns).parquet(self.folder.path)


def small_write_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower AQE's minimum partition size from the 1 MB default to keep small writes parallel.

    File creation dominates write time when a small load spans hundreds of months. Jobs that write
    a store concurrently with other work should enter this first, so no thread changes the setting.
    """
    return session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def _partition_folder_name(column: str, value: object) -> str:
    text = "" if value is None else str(value)
    escaped = re.sub(
        _PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", text
    )
    return f"{column}={escaped or _NULL_PARTITION}"
