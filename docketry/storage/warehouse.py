"""Storage layout for all load and analytics outputs.

<raw_dir>/<source>/<run>/                    landed JSON lines and rejected records
<processed_dir>/parquet/court_metadata/      the case store
<processed_dir>/parquet/<name>/              other tables written by the built-in jobs
<processed_dir>/csv/<label>_<time>/          one flat export per load
<processed_dir>/table/<table>/               SQL table data files
<processed_dir>/analytics/<report>/          saved reports
<processed_dir>/rejects/<run>/               rejected records with no landing folder
<processed_dir>/log/<run>/                   run audit logs
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from docketry.schema import CASE_TABLE, SOURCES
from docketry.settings import StorageSettings
from docketry.storage.files import Folder, unique_name
from docketry.storage.sql_table import SqlTable
from docketry.storage.store import CaseStore


@dataclass(frozen=True)
class StorageStatus:
    """The existence and location of each warehouse output."""

    store_exists: bool
    store_path: str
    table_exists: bool
    table_name: str
    table_path: str
    csv_exports: list[str]


class Warehouse:
    """The tables and output folders defined by the storage settings."""

    def __init__(self, spark: SparkSession, settings: StorageSettings):
        self.spark = spark
        self.settings = settings
        processed_dir = Folder(spark, settings.processed_dir)
        self.raw = Folder(spark, settings.raw_dir)
        self.tables = processed_dir / "parquet"
        self.store = CaseStore(self.tables / CASE_TABLE, settings.partition_cols)
        self.exports = processed_dir / "csv"
        self.table = SqlTable(settings.table, processed_dir / "table" / settings.table)
        self.reports = processed_dir / "analytics"
        self.rejects = processed_dir / "rejects"
        self.log = processed_dir / "log"

    def new_run_name(self, label: str) -> str:
        """Return `label` with a timestamp, adding a unique suffix if that name is already used."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", label, re.ASCII):
            raise ValueError(
                f"A label holds letters and digits, joined by '_' or '-': {label!r}"
            )
        full_name = unique_name(label)
        short_name = full_name.rpartition("_")[0]
        roots = [self.exports, self.rejects, *(self.raw / source for source in SOURCES)]
        return (
            full_name
            if any((root / short_name).exists() for root in roots)
            else short_name
        )

    def status(self) -> StorageStatus:
        """Report which outputs exist and their locations."""
        return StorageStatus(
            store_exists=self.store.exists(),
            store_path=self.store.folder.path,
            table_exists=self.table.exists(),
            table_name=self.table.name,
            table_path=self.table.folder.path,
            csv_exports=[(self.exports / name).path for name in self.exports.names()],
        )
