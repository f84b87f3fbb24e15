"""Plain Parquet tables for results such as rejects, histories and resume points."""

from pyspark.sql import DataFrame

from docketry.storage.commits import ExactlyOnceAppender
from docketry.storage.files import Folder


def save_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Write `df` to a new folder and return a DataFrame backed by the written files."""
    df.write.parquet(folder.path)
    return folder.read_parquet(df.schema)


def save_compacted(df: DataFrame, folder: Folder) -> DataFrame:
    """Rebalance `df` before calling `save_table`, to avoid writing one small file per task."""
    return save_table(df.hint("rebalance"), folder)


def append_once(df: DataFrame, folder: Folder, load_name: str) -> None:
    """Append `df` exactly once per `load_name`, even when retrying an interrupted load."""
    ExactlyOnceAppender(folder).append(
        load_name,
        lambda load_dir: save_compacted(df, load_dir / ExactlyOnceAppender.ROWS),
    )
