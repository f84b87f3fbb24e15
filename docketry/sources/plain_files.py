"""List and read whole files on the executors, including hidden and empty files."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame

from docketry.session import get_shuffle_partitions
from docketry.storage.files import Folder

_LISTING_SCHEMA = "file_path string, modified_at timestamp, size long"
_BATCH_BYTES = 16 << 20

Batches = Iterator[pa.RecordBatch]


def list_files(root: Folder, folders: Sequence[str], suffix: str) -> DataFrame:
    """List the files in `folders` that end with `suffix`, as (file_path, modified_at, size).

    Paths are relative to `root`. Missing folders are skipped.
    """
    uri = root.uri()

    def list_folders(batches: Batches) -> Batches:
        fs, base_path = FileSystem.from_uri(uri)
        for folder in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            if fs.get_file_info(f"{base_path}/{folder}").type != FileType.Directory:
                continue
            entries = fs.get_file_info(FileSelector(f"{base_path}/{folder}"))
            files = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(suffix)
            ]
            paths = pa.array(
                [f"{folder}/{file.base_name}" for file in files], pa.string()
            )
            mtimes = pa.array([file.mtime for file in files], pa.timestamp("us", "UTC"))
            sizes = pa.array([file.size for file in files], pa.int64())
            yield pa.record_batch(
                {"file_path": paths, "modified_at": mtimes, "size": sizes}
            )

    folders_df = root.spark.createDataFrame(pa.table({"folder": list(folders)}))
    return folders_df.mapInArrow(list_folders, _LISTING_SCHEMA)


def read_files(root: Folder, listing_df: DataFrame) -> DataFrame:
    """Add each file's binary `content` to the output of `list_files`; null if it is unreadable."""
    uri, target_batch_bytes = root.uri(), _BATCH_BYTES

    def read_contents(batches: Batches) -> Batches:
        fs, base_path = FileSystem.from_uri(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for processed_count, path in enumerate(batch["file_path"].to_pylist(), 1):
                try:
                    with fs.open_input_file(f"{base_path}/{path}") as file:
                        contents.append(file.read())
                    buffered_bytes += len(contents[-1])
                except (FileNotFoundError, PermissionError):
                    contents.append(None)
                if buffered_bytes >= target_batch_bytes or processed_count == len(
                    batch
                ):
                    batch_slice = batch[
                        processed_count - len(contents) : processed_count
                    ]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    repartitioned_df = listing_df.repartition(
        get_shuffle_partitions(root.spark), "file_path"
    )
    return repartitioned_df.mapInArrow(
        read_contents, f"{_LISTING_SCHEMA}, content binary"
    )
