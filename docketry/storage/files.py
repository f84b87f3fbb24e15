"""File utilities that work on any file system Spark can write to."""

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import cached_property, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Disable Hadoop's checksum sidecar files on local disks; Parquet has its own checksums.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def unique_name(label: str) -> str:
    """Generate a unique, timestamped name such as `opinions_20260107_191843_5f0c2a9e41b7`."""
    return f"{label}_{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:12]}"


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed through Spark's Hadoop client."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.absolute().rpartition("/")[0])

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat paths as globs."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    def uri(self) -> str:
        """Return the absolute path as a URI compatible with Arrow's file systems."""
        return quote(self.absolute().replace("s3a://", "s3://", 1), safe="/:@")

    def make(self) -> None:
        fs, path = self._resolve(self.path)
        fs.mkdirs(path)

    def exists(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        fs, path = self._resolve(self.path)
        return fs.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._resolve(self.path)
        return fs.getContentSummary(path).getLength()

    def count(self, pattern: str = "*") -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*", *, descending: bool = False) -> Iterator[str]:
        """Lazily yield the names of entries that match a glob pattern, in sorted order."""
        matches = self._matches(pattern)
        indices = range(len(matches))
        for index in reversed(indices) if descending else indices:
            yield matches[index].getPath().getName()

    def create_file(self, name: str, text: str = "") -> None:
        """Create a small text file. Fails if the file already exists."""
        fs, path = self._resolve(f"{self.path}/{name}")
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_file(self, name: str) -> str:
        """Return the contents of a small text file."""
        fs, path = self._resolve(f"{self.path}/{name}")
        if not fs.exists(path):
            raise FileNotFoundError(f"No such file: {self.path}/{name}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read this folder as Parquet. The explicit schema avoids a schema inference job."""
        return self.spark.read.schema(schema).parquet(self.pattern)

    def move_file(self, name: str, target: "Folder") -> None:
        """Move a file from this folder into `target`."""
        target.make()
        fs, path = self._resolve(f"{self.path}/{name}")
        self._rename(fs, path, self._hadoop_path(f"{target}/{name}"))

    def move_data_into(
        self, target: "Folder", replace_depth: int = 0, archive: "Folder | None" = None
    ) -> None:
        """Move the data files under this folder into `target`, preserving relative paths.

        Folders that exist on both sides are merged, except at `replace_depth`, where the target's
        folder is moved to `archive` and replaced. Nothing is deleted, and an interrupted move is
        safe to retry.
        """
        fs, source_root = self._resolve(self.path)
        _, target_root = self._resolve(target.path)
        move = partial(self._rename, fs)

        def merge_folder(folder: str) -> list[str]:
            """Move the entries that need no merging, and return the subfolders that do."""
            to_merge = []
            for status in fs.listStatus(source_root.suffix(folder)):
                path = status.getPath()
                name = path.getName()
                if name.startswith(("_", ".")):
                    continue
                relative_path = f"{folder}/{name}"
                target_path = target_root.suffix(relative_path)
                if not fs.exists(target_path):
                    move(path, target_path)
                elif relative_path.count("/") == replace_depth:
                    archive_path = self._hadoop_path(f"{archive}{relative_path}")
                    fs.mkdirs(archive_path.getParent())
                    move(target_path, archive_path)
                    move(path, target_path)
                elif status.isDirectory():
                    to_merge.append(relative_path)
            return to_merge

        # File system calls are I/O-bound, so process the folders at each depth concurrently.
        pending = [""] if fs.exists(source_root) else []
        with ThreadPoolExecutor() as pool:
            while pending:
                pending = [
                    folder
                    for dirs in pool.map(merge_folder, pending)
                    for folder in dirs
                ]

    def _rename(self, fs, path, target_path) -> None:
        if not fs.rename(path, target_path):
            raise OSError(
                f"Could not move {path.toString()} to {target_path.toString()}"
            )

    def _matches(self, pattern: str):
        fs, path = self._resolve(f"{self.pattern}/{pattern}")
        return fs.globStatus(path) or []

    def _resolve(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when the Spark application exits."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent}/{unique_name(label)}")
        fs, path = self._resolve(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        fs, path = self._resolve(self.path)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
