"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from docketry.storage.files import (
    NO_CHECKSUM_OPTIONS,
    Folder,
    TemporaryFolder,
    unique_name,
)

# Scratch table folders pending cleanup by the innermost `scratch_scope`.
_scoped_folders: ContextVar[set[TemporaryFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docketry-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path) / "docketry"


def new_run_folder(spark: SparkSession, label: str) -> Folder:
    """Return a unique output folder for a run. It is retained after the application exits."""
    return get_shared_folder(spark) / unique_name(label)


class ScratchTable:
    """A DataFrame materialized to the shared folder so that it survives executor loss.

    The table is deleted when its `with` block ends, its enclosing `scratch_scope` ends or the
    application exits, whichever comes first.
    """

    def __init__(self, rows: DataFrame, **options: str):
        self.folder = TemporaryFolder(get_shared_folder(rows.sparkSession), "scratch")
        self._scope = _scoped_folders.get(set())
        self._scope.add(self.folder)
        rows.write.mode("append").options(**NO_CHECKSUM_OPTIONS, **options).parquet(
            self.folder.path
        )
        self.rows = self.folder.read_parquet(rows.schema)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self.folder.remove()
        self._scope.discard(self.folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a scratch table to truncate lineage and avoid recomputation."""
    return ScratchTable(rows).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all scratch tables created in a block or decorated function when it exits.

    DataFrames built in the scope may depend on those tables, so write or collect them within it.
    """
    folders: set[TemporaryFolder] = set()
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialized(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to eagerly materialize its result and delete intermediate scratch tables."""

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, operator(*args, **kwargs))

    return wrapper
