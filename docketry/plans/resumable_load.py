"""A bulk load that can resume after any interruption without losing or duplicating rows."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, spark_partition_id

from docketry.operators.archive import archive_cases
from docketry.operators.lookups import Lookup
from docketry.sources.bulk_tree import filter_case_files
from docketry.storage.commits import ExactlyOnceAppender, finish_swaps
from docketry.storage.files import Folder, unique_name
from docketry.storage.scratch import materialize, scratch_scope
from docketry.storage.store import CaseStore

log = logging.getLogger(__name__)

_STEP_LABEL = "bulk"
_FOLDER_LIST = "folders"


@scratch_scope()
def load_pending_folders(
    files: DataFrame, store: CaseStore, steps: int = 8, stop_after: int | None = None
) -> int:
    """Load the archive folders not committed by an earlier run and return the number loaded.

    Folders are range-partitioned by name into `steps` steps, so a failure loses only the current
    step's work. Each step commits its rows and folder list atomically, keeping the checkpoint
    consistent with the store. `stop_after` limits the number of steps run, to fit a batch window.
    """
    if steps < 1:
        raise ValueError("A load needs at least one step.")
    finish_swaps(store.folder)
    appender = ExactlyOnceAppender(store.folder)
    if last_commit := next(appender.log.newest_first(f"{_STEP_LABEL}_*"), None):
        appender.publish(last_commit)

    prefix = concat("folder", lit("/"))
    pending_df = materialize(
        find_pending_folders(files, store)
        .repartitionByRange(steps, prefix)
        .withColumn("step_no", spark_partition_id())
    )
    ranges_df = pending_df.groupBy("step_no").agg(
        F.min(prefix), F.max(prefix), count("*")
    )
    step_ranges = sorted(ranges_df.collect())

    n_loaded = 0
    for step_no, min_prefix, max_prefix, n_folders in step_ranges[:stop_after]:
        # The range filter is pushed down to the scan, skipping other steps' files.
        # "0" sorts right after "/", so the upper bound covers every path in the last folder.
        step_files_df = files.where(
            col("file_path").between(min_prefix, max_prefix[:-1] + "0")
        )
        _commit_step(
            step_files_df,
            pending_df.where(col("step_no") == step_no).select("folder"),
            store,
        )
        n_loaded += n_folders
        log.info(
            "Stored %d folders of the bulk archive, from %s to %s",
            n_folders,
            min_prefix,
            max_prefix,
        )
    if not step_ranges:
        log.info("Every folder of the bulk archive is stored already")
    return n_loaded


def find_pending_folders(files: DataFrame, store: CaseStore) -> DataFrame:
    """Return each archive `folder` not yet loaded by a committed step."""
    folders_df = filter_case_files(files).select("folder").distinct()
    steps = ExactlyOnceAppender(store.folder).log.newest_first(f"{_STEP_LABEL}_*")
    checkpoint_paths = [(step / _FOLDER_LIST).pattern for step in steps]
    if not checkpoint_paths:
        return folders_df
    committed_df = files.sparkSession.read.schema("folder string").parquet(
        *checkpoint_paths
    )
    return folders_df.join(committed_df, "folder", "left_anti")


def _commit_step(files: DataFrame, folders_df: DataFrame, store: CaseStore) -> None:
    def write_step(step_dir: Folder) -> None:
        with Lookup(folders_df, "folder") as lookup:
            store.at(step_dir / ExactlyOnceAppender.ROWS).create(
                archive_cases(lookup.matched(filter_case_files(files)))
            )
        folders_df.write.parquet((step_dir / _FOLDER_LIST).path)

    ExactlyOnceAppender(store.folder).append(unique_name(_STEP_LABEL), write_step)
