"""Sharding by minimax contiguous partitioning.

Documents with identical text form a group that is never split. Groups are ordered by a seeded hash,
which also shuffles the corpus, and the sequence is partitioned to minimise the size of the largest
shard. This capacity is found by binary search with a greedy feasibility check.

The search avoids collecting all groups to the driver. It assumes that any offset not yet fetched is
a valid cut point, fetches the groups around the proposed cuts, and repeats until every cut is a
group boundary. No smaller capacity is feasible even under that relaxation, so the result is optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    exists,
    expr,
    get,
    lit,
    octet_length,
    xxhash64,
)

from docketry.llm.frames import search_sorted, long_array, with_running_totals
from docketry.operators.workspace import Workspace
from docketry.storage.files import Folder

# Maximum number of groups fetched around each cut point.
PAGE_GROUPS = 512


@dataclass(frozen=True)
class ShardPlan:
    """A plan to split a corpus at the group keys `cuts` into shards of at most `capacity` bytes.

    `manifest` has one row per document: `doc_id`, `size`, `text_crc32`, `shard`, and `slot`, the
    zero-based position within the shard.
    """

    capacity: int
    cuts: Sequence[int]
    seed: int
    manifest: DataFrame

    def write(self, docs: DataFrame, folder: Folder) -> None:
        """Write `docs` as Parquet to a new `folder`, partitioned by `shard` and in slot order."""
        key = _group_key(self.seed)
        ordered = docs.withColumn("shard", search_sorted(key, self.cuts))
        ordered = ordered.repartitionByRange(key, "doc_id")
        ordered = ordered.sortWithinPartitions("shard", key, "doc_id")
        ordered.write.partitionBy("shard").parquet(folder.path)


def plan_shards(
    docs: DataFrame, num_shards: int, *, seed: int = 0, page_groups: int = PAGE_GROUPS
) -> ShardPlan:
    """Plan a split of `docs` into `num_shards` shards of roughly equal size.

    A document's size is the UTF-8 byte length of its text plus 1. Among splits that achieve the
    minimum capacity, balanced ones are preferred. Every row gets a slot, even if its id is null or
    duplicated. Null text is treated as empty, with size 1 and checksum 0. If there are fewer groups
    than shards, the trailing shards are empty. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = (octet_length(_text_bytes()).cast("long") + 1).alias("size")
    doc_metadata = docs.select(
        "doc_id",
        size,
        crc32(_text_bytes()).alias("text_crc32"),
        _group_key(seed).alias("key"),
    )
    with Workspace() as workspace:
        doc_offsets = with_running_totals(
            workspace.table(doc_metadata),
            ["key", "doc_id"],
            start=col("size"),
            position=lit(1),
        )
        groups = doc_offsets.groupBy("key").agg(
            F.min("start").alias("start"),
            F.max(col("start") + col("size")).alias("end"),
            F.min("position").alias("position"),
        )
        capacity, first_groups = _minimax_cuts(
            _GroupSequence(workspace.table(groups), page_groups), num_shards
        )

    cuts = [group.key for group in first_groups]
    first_positions = long_array([0, *(group.position for group in first_groups)])
    manifest = doc_offsets.withColumn("shard", search_sorted(col("key"), cuts))
    manifest = manifest.withColumn(
        "slot", col("position") - get(first_positions, "shard")
    )
    return ShardPlan(capacity, cuts, seed, manifest.drop("key", "start", "position"))


def _text_bytes() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def _group_key(seed: int) -> Column:
    # Hash collisions are harmless: the colliding texts just end up in the same shard.
    return xxhash64(lit(seed), _text_bytes())


class _GroupSequence:
    """A driver-side view of the groups as contiguous byte ranges, fetched in pages on demand."""

    def __init__(self, groups: DataFrame, page_groups: int):
        self._groups = groups.withColumn("page", expr(f"position DIV {page_groups}"))
        self._starts: list[int] = []
        self.known: dict[int, Row] = {}
        self.length = groups.agg(F.max("end")).first()[0] or 0

    def fetch_around(self, offsets: Sequence[int]) -> None:
        contains_offset = exists(
            long_array(offsets),
            lambda offset: (col("start") <= offset) & (offset < col("end")),
        )
        pages = broadcast(self._groups.where(contains_offset).select("page"))
        fetched = self._groups.join(pages, "page", "left_semi").collect()
        self.known |= {group.start: group for group in fetched}
        self._starts = sorted(self.known)

    def floor(self, offset: int) -> int:
        """Return the last offset at or before `offset` that does not split a fetched group."""
        return self._around(offset)[0]

    def ceiling(self, offset: int) -> int:
        """Return the first offset at or after `offset` that does not split a fetched group."""
        return self._around(offset)[1]

    def nearest(self, offset: int) -> int:
        return min(self._around(offset), key=lambda boundary: abs(boundary - offset))

    def _around(self, offset: int) -> tuple[int, int]:
        offset = min(max(offset, 0), self.length)
        index = bisect_right(self._starts, offset)
        group = self.known[self._starts[index - 1]] if index else None
        is_inside = group is not None and group.start < offset < group.end
        return (group.start, group.end) if is_inside else (offset, offset)


def _minimax_cuts(groups: _GroupSequence, num_shards: int) -> tuple[int, list[Row]]:
    """Return the minimum capacity and the first group of each non-empty shard after shard 0."""

    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = groups.floor(offset + capacity)
        return offset == groups.length

    while True:
        capacity = bisect_left(range(groups.length + 1), True, key=is_feasible)
        cuts = [
            cut
            for cut in _balanced_cuts(groups, num_shards, capacity)
            if cut < groups.length
        ]
        unverified_cuts = [cut for cut in cuts if cut not in groups.known]
        if not unverified_cuts:
            return capacity, [groups.known[cut] for cut in cuts]
        groups.fetch_around(unverified_cuts)


def _balanced_cuts(groups: _GroupSequence, num_shards: int, capacity: int) -> list[int]:
    """Choose balanced cuts for a feasible `capacity`; greedy packing underfills the last shard."""
    lower_bounds = [groups.length]
    for _ in range(num_shards - 1):
        lower_bounds.append(groups.ceiling(lower_bounds[-1] - capacity))
    sizes = {group.start: group.end - group.start for group in groups.known.values()}
    oversized = {
        start: size
        for start, size in sizes.items()
        if size * num_shards > groups.length
    }

    cuts = [0]
    for remaining_shards in range(num_shards - 1, 0, -1):
        start = cuts[-1]
        remaining_oversized = [
            size for offset, size in oversized.items() if offset >= start
        ]
        target_size = (groups.length - start - sum(remaining_oversized)) // max(
            remaining_shards + 1 - len(remaining_oversized), 1
        )
        cut = max(
            groups.nearest(start + target_size),
            groups.ceiling(start + 1),
            lower_bounds[remaining_shards],
        )
        cuts.append(min(cut, groups.floor(start + capacity)))
    return cuts[1:]
