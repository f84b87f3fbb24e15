"""Roll back an erroneous load from the store."""

import hashlib
import logging

from pyspark.sql import DataFrame

from docketry.operators.normalize import NORMALIZERS
from docketry.schema import CASE_SCHEMA
from docketry.storage.commits import CommitLog
from docketry.storage.files import Folder
from docketry.storage.parquet_files import save_compacted
from docketry.storage.scratch import ScratchTable
from docketry.storage.store import CaseStore

log = logging.getLogger(__name__)


def rollback_load(
    store: CaseStore, source: str, file_name: str, lines_df: DataFrame
) -> DataFrame:
    """Remove one identical stored row per record in a landing file and return the removed rows.

    `lines_df` holds the landed lines for `source`. Duplicates and other versions written by other
    loads are preserved, and only affected partitions are rewritten. The load's name and removed
    rows are recorded under `_undone/` in the store. The rollback is idempotent: it is applied only
    once, even if called repeatedly or retried after an interruption.
    """

    def write_rollback_entry(commit_dir: Folder) -> None:
        with ScratchTable(
            NORMALIZERS[source](lines_df.where(lines_df.file_name == file_name))
        ) as loaded_df:
            save_compacted(
                store.read_partitions_of(loaded_df).intersectAll(loaded_df),
                commit_dir / "rows",
            )
        commit_dir.create_file("load.txt", f"{source}/{file_name}")

    commit_name = (
        f"undo_{hashlib.sha256(f'{source}/{file_name}'.encode()).hexdigest()[:32]}"
    )
    commit_dir = CommitLog(store.folder / "_undone").commit(
        commit_name, write_rollback_entry
    )
    removed_df = (commit_dir / "rows").read_parquet(CASE_SCHEMA)
    store.rewrite_partitions_of(
        removed_df, lambda df: df.exceptAll(removed_df), once_as=commit_name
    )
    log.info(
        "Undid the load %s of %s: %d rows removed",
        file_name,
        source,
        removed_df.count(),
    )
    return removed_df
