"""The append-only catalog table that exposes loaded rows to SQL users."""

import re

from pyspark.sql import DataFrame

from docketry.schema import CASE_COLUMNS, CASE_SCHEMA
from docketry.storage.files import Folder


class SqlTable:
    """An external Parquet table in the session's current database.

    The folder is the source of truth. Without a metastore, table definitions do not persist across
    sessions, so the table is registered again whenever it is missing from the catalog.
    """

    def __init__(self, name: str, folder: Folder):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"A table name holds letters, digits and '_' only: {name!r}"
            )
        self.folder = folder
        # Qualify the name with the database so that a temporary view cannot shadow it.
        self.name = f"{folder.spark.catalog.currentDatabase()}.{name}"

    def exists(self) -> bool:
        return self.folder.exists()

    def append(self, cases_df: DataFrame) -> None:
        """Append rows without deduplication, creating the table on first use."""
        self._attach()
        cases_df.select(*CASE_COLUMNS).write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Read the table through the catalog."""
        if not self.exists():
            raise FileNotFoundError(
                f"Table {self.name} has no data at {self.folder} yet."
            )
        self._attach()
        return self.folder.spark.table(self.name)

    def _attach(self) -> None:
        spark = self.folder.spark
        # The catalog would resolve a relative path against its own warehouse directory.
        location = self.folder.absolute()
        if not spark.catalog.tableExists(self.name):
            self.folder.make()
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({CASE_SCHEMA.toDDL()}) USING parquet "
                "LOCATION :folder TBLPROPERTIES ('docketry.folder' = :folder)",
                {"folder": location},
            )
            return
        registered_location = (
            spark.sql(f"SHOW TBLPROPERTIES {self.name} ('docketry.folder')")
            .first()
            .value
        )
        if registered_location != location:
            raise ValueError(
                f"Table {self.name} exists, but is not the one kept at {self.folder}."
            )
