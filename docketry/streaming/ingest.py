"""Exactly-once streaming ingestion of landed lines and bulk files into the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.normalize import with_federal_columns, with_state_columns
from docketry.schema import CASE_COLUMNS
from docketry.sources import bulk_tree
from docketry.sources.landing import reject_reason
from docketry.sources.rejects import reject, split_rejects
from docketry.storage.files import Folder
from docketry.storage.parquet_files import append_once
from docketry.storage.store import CaseStore
from docketry.streaming.runner import start_batches


def start_federal_ingest(
    lines_df: DataFrame,
    store: CaseStore,
    rejects_dir: Folder,
    checkpoint_dir: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream valid federal records into the store and invalid lines into `rejects_dir`."""

    def parse_batch(batch_df: DataFrame, _: str) -> DataFrame:
        parsed_df = with_federal_columns(batch_df).withColumn("reason", reject_reason())
        return parsed_df.select(*CASE_COLUMNS, reject(*batch_df.columns))

    return _start_ingest(
        lines_df, parse_batch, store, rejects_dir, checkpoint_dir, interval
    )


def start_state_ingest(
    files_df: DataFrame,
    store: CaseStore,
    rejects_dir: Folder,
    checkpoint_dir: Folder,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream valid bulk file records into the store and invalid ones into `rejects_dir`.

    For folder-backed streams, files that Spark's file source skips are loaded with the next batch.
    """
    archive_path = bulk_tree.get_stream_archive_path(files_df)

    def parse_batch(batch_df: DataFrame, batch_name: str) -> DataFrame:
        if archive_path:
            root = Folder(batch_df.sparkSession, archive_path)
            manifest_dir = (
                Folder(batch_df.sparkSession, checkpoint_dir.path) / "passed_over"
            )
            batch_df = batch_df.unionByName(
                _find_new_skipped_files(root, manifest_dir, batch_name)
            )
        parsed_df = bulk_tree.with_reject_reason(
            with_state_columns(bulk_tree.explode_bulk_items(batch_df))
        )
        return parsed_df.select(*CASE_COLUMNS, reject("file_path", "item_no"))

    return _start_ingest(
        files_df, parse_batch, store, rejects_dir, checkpoint_dir, interval
    )


def _find_new_skipped_files(
    root: Folder, manifest_dir: Folder, batch_name: str
) -> DataFrame:
    """Record and read skipped files no earlier batch has claimed. A retry gets the same files."""
    skipped_df = bulk_tree.list_stream_skipped_files(root).withColumn(
        "batch", lit(batch_name)
    )
    if manifest_dir.exists():
        skipped_df = skipped_df.join(
            manifest_dir.read_parquet(skipped_df.schema), "file_path", "left_anti"
        )
    append_once(skipped_df, manifest_dir, batch_name)
    claimed_df = manifest_dir.read_parquet(skipped_df.schema).where(
        col("batch") == batch_name
    )
    return bulk_tree.read_listed_files(root, claimed_df.drop("batch"))


def _start_ingest(
    stream_df: DataFrame,
    parse_batch: Callable[[DataFrame, str], DataFrame],
    store: CaseStore,
    rejects_dir: Folder,
    checkpoint_dir: Folder,
    interval: str | None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        parsed_df = parse_batch(batch_df, batch_name).persist()
        valid_df, rejects_df = split_rejects(parsed_df)
        try:
            store.append_once(valid_df, batch_name)
            append_once(rejects_df, rejects_dir, batch_name)
        finally:
            parsed_df.unpersist()

    return start_batches(stream_df, checkpoint_dir, write_batch, interval)
