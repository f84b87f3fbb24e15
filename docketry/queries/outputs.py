"""Helpers for locating a query's input store and creating per-run output locations."""

from pyspark.sql import DataFrame, SparkSession

from docketry.schema import CASE_TABLE
from docketry.settings import StorageSettings
from docketry.sources.tables import find_table
from docketry.storage.files import Folder, unique_name
from docketry.storage.scratch import new_run_folder
from docketry.storage.store import CaseStore
from docketry.storage.warehouse import Warehouse


def get_input_store(spark: SparkSession, data_dir: str) -> CaseStore:
    """Return the case store under `data_dir`. The store may not exist."""
    return CaseStore(find_table(spark, data_dir, CASE_TABLE))


def build_storage_settings(folder: Folder, rerun: str = "append") -> StorageSettings:
    """Build storage settings with all outputs under `folder` and a unique table name."""
    return StorageSettings(
        raw_dir=(folder / "raw").path,
        processed_dir=(folder / "processed").path,
        table=unique_name(CASE_TABLE),
        rerun=rerun,
    )


def create_warehouse(
    spark: SparkSession, label: str, rerun: str = "append"
) -> Warehouse:
    """Create an empty warehouse in a new run folder."""
    return Warehouse(spark, build_storage_settings(new_run_folder(spark, label), rerun))


def create_store(cases_df: DataFrame, label: str) -> CaseStore:
    """Write `cases_df` to a new partitioned store and return the store."""
    store = CaseStore(new_run_folder(cases_df.sparkSession, label) / CASE_TABLE)
    store.create(cases_df)
    return store
