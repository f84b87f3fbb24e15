"""A keyed merge-on-read table that supports batch upserts without a full rewrite."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from docketry.storage.commits import CommitLog
from docketry.storage.files import Folder

# Manifest file in each part, listing the earlier parts that are still active.
_EARLIER = "_earlier"


class MergedTable:
    """A table that stores each batch as a separate part and merges the parts on read.

    `merge` must reduce the rows of each key to one row with the same columns, regardless of how
    the rows were batched. Once there are `max_parts` parts, the recent small ones are compacted
    with the next batch. A large part is rewritten only when newer parts total half its size.
    Superseded parts are retained for readers that still reference them.
    """

    def __init__(
        self,
        folder: Folder,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 16,
    ):
        self.folder = folder
        self._log = CommitLog(folder)
        self._merge = merge
        self._max_parts = max_parts

    def apply(self, updates_df: DataFrame, batch_name: str) -> bool:
        """Upsert rows with unique keys. Return False if `batch_name` was already applied."""
        if self._log.find(batch_name):
            return False
        parts = self._parts()
        to_compact = (
            _select_parts_to_compact(parts) if len(parts) >= self._max_parts else []
        )
        if to_compact:
            reader = updates_df.sparkSession.read.schema(updates_df.schema)
            existing_df = reader.parquet(*[part.pattern for part in to_compact])
            updates_df = self._merge(existing_df.unionByName(updates_df))

        def write_part(part_dir: Folder) -> None:
            updates_df.write.parquet(part_dir.path)
            part_dir.create_file(
                _EARLIER, " ".join(part.name for part in parts[len(to_compact) :])
            )

        self._log.commit(batch_name, write_part)
        return True

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"Nothing has been stored at {self.folder} yet.")
        df = self.folder.spark.read.parquet(*[part.pattern for part in parts])
        return df if len(parts) == 1 else self._merge(df)

    def _parts(self) -> list[Folder]:
        """Return the active parts, newest first."""
        latest = self._log.newest()
        if latest is None:
            return []
        return [
            latest,
            *[self.folder / name for name in latest.read_file(_EARLIER).split()],
        ]


def _select_parts_to_compact(parts: list[Folder]) -> list[Folder]:
    """Select the newest parts, stopping before one over twice the total size of all newer ones."""
    newer_bytes = 0
    for index, part in enumerate(parts):
        size = part.size()
        if index and size > 2 * newer_bytes:
            return parts[:index]
        newer_bytes += size
    return parts
