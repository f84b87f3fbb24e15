"""Publish dataset releases that conform to the data dictionary: one valid row per case."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, struct

from docketry.operators.releases import split_release_and_rejects, with_repairs
from docketry.operators.validation import rule_violations
from docketry.operators.workspace import Workspace
from docketry.schema import CASE_COLUMNS, CASE_SCHEMA, CASE_TABLE
from docketry.storage.commits import CommitLog
from docketry.storage.files import Folder, unique_name
from docketry.storage.parquet_files import save_compacted
from docketry.storage.store import CaseStore

log = logging.getLogger(__name__)


class ReleaseStore:
    """A folder of releases, each committed only after it has been written and validated."""

    def __init__(self, folder: Folder):
        self._log = CommitLog(folder)

    def publish(self, cases_df: DataFrame) -> None:
        """Fill in incomplete dates and publish. On failure, the previous release stays current."""
        self._log.commit(
            unique_name("release"), lambda folder: _write_release(cases_df, folder)
        )

    def store(self) -> CaseStore:
        """Return the case store for the latest release."""
        return CaseStore(self._newest() / CASE_TABLE)

    def left_out(self) -> DataFrame:
        """Return the latest release's rejected rows with their original values and a `reason`."""
        return (self._newest() / "left_out").read_parquet(
            f"{CASE_SCHEMA.toDDL()}, reason string"
        )

    def _newest(self) -> Folder:
        if not (latest_dir := self._log.newest()):
            raise FileNotFoundError(
                f"Nothing has been released at {self._log.folder} yet."
            )
        return latest_dir


def _write_release(cases_df: DataFrame, folder: Folder) -> None:
    store = CaseStore(folder / CASE_TABLE)
    with Workspace() as workspace:
        repaired_df = workspace.table(with_repairs(cases_df))
        release_df, rejected_df = split_release_and_rejects(repaired_df, workspace)
        release_df = workspace.table(release_df)
        if not rule_violations(release_df, workspace).isEmpty():
            raise RuntimeError(
                "The release breaks the data dictionary and was not published."
            )
        store.create(release_df)
        n_released = release_df.count()
        n_rejected = save_compacted(rejected_df, folder / "left_out").count()
        is_changed = struct(*CASE_COLUMNS) != col("stored")
        n_read, n_repaired = repaired_df.select(
            count("*"), count_if(is_changed)
        ).first()
    counts = f"read {n_read}, repaired {n_repaired}, left out {n_rejected}, released {n_released}"
    if n_released + n_rejected != n_read:
        raise RuntimeError(f"The rows of the release do not add up: {counts}.")
    log.info("Rows %s", counts)
