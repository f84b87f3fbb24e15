"""Idempotent writes that are safe to retry after a job fails at any point."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator

from docketry.storage.files import Folder, unique_name

Writer = Callable[[Folder], object]

_REPLACED_DIR = "_replaced"
_SWAPPING = f"{_REPLACED_DIR}/swapping"
_SWAPPED = f"{_REPLACED_DIR}/swapped"


class CommitLog:
    """An ordered log of named commits, each a folder that becomes visible once fully written.

    Every attempt writes to its own folder and then creates an empty marker file. Unlike a folder
    rename, file creation is atomic even on object stores. A failed attempt has no marker, so its
    folder is never read. Concurrent writers must not use the same commit name.

    Each attempt is indexed by name and sequence number before its marker is created. Lookups use
    these indexes, so a micro-batch never has to list the markers of all previous batches.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._markers = folder / "committed"
        self._by_name = folder / "attempts/by_name"
        self._by_number = folder / "attempts/by_number"

    def commit(self, name: str, write_fn: Writer) -> Folder:
        """Run `write_fn` on a new folder unless `name` is already committed. Return the folder."""
        if not re.fullmatch(r"[\w-]+", name):
            raise ValueError(
                f"A commit name holds letters, digits, '_' and '-' only: {name!r}"
            )
        if committed := self.find(name):
            return committed
        sequence_number = self._length()
        attempt_id = f"{sequence_number:010d}.{name}.{uuid.uuid4().hex[:12]}"
        write_fn(self.folder / attempt_id)
        (self._by_name / name).create_file(attempt_id)
        (self._by_number / str(sequence_number)).create_file(attempt_id)
        self.mark_done(attempt_id)
        return self.folder / attempt_id

    def mark_done(self, attempt_id: str) -> None:
        """Atomically commit an attempt by creating its marker file."""
        self._markers.create_file(attempt_id)

    def find(self, name: str) -> Folder | None:
        """Return the folder committed under `name`, if any."""
        return self._committed_among(self._by_name / name)

    def newest(self) -> Folder | None:
        """Return the most recently committed folder, if any."""
        return self._numbered(length - 1) if (length := self._length()) else None

    def newest_first(self, name_pattern: str = "*") -> Iterator[Folder]:
        """Yield committed folders whose names match a glob, newest first. Lists all markers."""
        for attempt_id in self._markers.names(f"*.{name_pattern}.*", descending=True):
            yield self.folder / attempt_id

    def _length(self) -> int:
        """Find the next sequence number by exponential search, as numbers are contiguous."""
        upper_bound = 1
        while self._numbered(upper_bound - 1):
            upper_bound *= 2
        numbers = range(upper_bound - 1)
        return bisect_left(
            numbers, True, upper_bound // 2, key=lambda n: not self._numbered(n)
        )

    def _numbered(self, sequence_number: int) -> Folder | None:
        return self._committed_among(self._by_number / str(sequence_number))

    def _committed_among(self, attempts_dir: Folder) -> Folder | None:
        for attempt_id in attempts_dir.names(descending=True):
            if (self._markers / attempt_id).exists():
                return self.folder / attempt_id
        return None


class ExactlyOnceAppender:
    """Exactly-once appends to a plain folder of data files.

    Each load is staged under `_loads/`, committed, and then moved into the table. Unlike the
    output of Spark's streaming file sink, the table remains an ordinary folder that any reader
    can open and batch jobs can append to.
    """

    ROWS = "rows"

    def __init__(self, table: Folder):
        self.table = table
        self.log = CommitLog(table / "_loads")

    def append(self, name: str, write_fn: Writer) -> None:
        """Append the files that `write_fn` writes to the `ROWS` subfolder of its staging folder.

        Any other output stays in the staging folder as load metadata.
        """
        self.publish(self.log.commit(name, write_fn))

    def publish(self, load_dir: Folder) -> None:
        """Move any unpublished files of a committed load into the table."""
        (load_dir / self.ROWS).move_data_into(self.table)


def replace_subfolders(
    table: Folder, write_fn: Writer, depth: int = 1, once_as: str | None = None
) -> None:
    """Replace only the subfolders that `write_fn` creates `depth` levels down.

    Unlike Spark's overwrite modes, this deletes nothing. Existing data stays in place until the
    new data is fully written, and is then archived under `_replaced/` to allow a rollback. A
    marker is created before the first move so that `finish_swaps` can resume an interrupted swap.
    `once_as` is an idempotency key: the swap is skipped if one with that key has already run.
    """
    finish_swaps(table)
    if once_as and (table / _SWAPPED).count(f"{once_as}.*"):
        return
    run_name = unique_name("run")
    write_fn(table / _REPLACED_DIR / run_name / "new")
    (table / _SWAPPING).create_file(f"{once_as or 'swap'}.{run_name}.{depth}")
    finish_swaps(table)


def finish_swaps(table: Folder) -> None:
    """Complete any pending swap. Must be called before reading or writing `table`."""
    for marker in (table / _SWAPPING).names():
        _, run_name, depth = marker.split(".")
        run_dir = table / _REPLACED_DIR / run_name
        (run_dir / "new").move_data_into(
            table, replace_depth=int(depth), archive=run_dir / "old"
        )
        (table / _SWAPPING).move_file(marker, table / _SWAPPED)


def count_swaps(table: Folder) -> int:
    """Return the number of completed and in-progress swaps on `table`."""
    return (table / _SWAPPING).count() + (table / _SWAPPED).count()
