import random
import zlib
from collections import Counter
from functools import cache
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docketry.llm import queries
from docketry.llm.sharding import plan_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns


@cache
def least_capacity(sizes: tuple[int, ...], shards: int) -> int:
    """Return the minimum size of the largest shard over all contiguous partitions of `sizes`."""
    if shards == 1:
        return sum(sizes)
    split_points = range(len(sizes) + 1)
    return min(
        max(sum(sizes[:split]), least_capacity(sizes[split:], shards - 1))
        for split in split_points
    )


def collect_ordered_rows(manifest):
    rows = sorted(manifest.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


def loads(rows) -> Counter:
    return sum((Counter({row.shard: row.size}) for row in rows), Counter())


@pytest.mark.parametrize(("shards", "copies"), [(1, 3), (5, 3), (8, 40)])
def test_minimises_shard_capacity_without_splitting_duplicate_groups(
    spark, shards, copies
):
    rng = random.Random(shards)
    texts = [f"{i}" + "é" * rng.randrange(90) for i in range(80)]
    texts += [texts[0] + "x" * 99] * copies + [None, None, ""]
    plan = plan_shards(table(spark, enumerate(texts)), shards, page_groups=3)
    rows = collect_ordered_rows(plan.manifest)
    groups = [
        list(members)
        for _, members in groupby(rows, lambda row: texts[row.doc_id] or "")
    ]

    assert len(rows) == len(texts) and len(groups) == len(
        {text or "" for text in texts}
    )
    assert all(members[0].shard == members[-1].shard for members in groups)
    sizes = tuple(sum(row.size for row in members) for members in groups)
    assert plan.capacity == max(loads(rows).values()) == least_capacity(sizes, shards)
    assert sorted(loads(rows)) == list(range(shards))


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, folder):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "One"),
        (4, "other"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(table(spark, input_rows), "size", "slot", "shard")
    plan = plan_shards(docs, 3)
    rows = collect_ordered_rows(plan.manifest)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_rows
    )
    assert Counter(row[:3] for row in rows) == expected

    plan.write(docs, folder / "shards")
    written_rows = [
        (file.parent.name, doc_id)
        for file in sorted(Path(folder.path).glob("shards/*/*.parquet"))
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_rows == [(f"shard={row.shard}", row.doc_id) for row in rows]


def test_fewer_groups_than_shards(spark):
    assert plan_shards(table(spark, []), 8).manifest.count() == 0
    rows = collect_ordered_rows(
        plan_shards(table(spark, [(1, "a"), (2, "bb")]), 8).manifest
    )
    assert [row.shard for row in rows] == [0, 1]
    with pytest.raises(ValueError):
        plan_shards(table(spark, []), 0)


def test_shard_manifest_has_eight_balanced_shards(spark, sample_dir):
    sizes = loads(collect_ordered_rows(queries.shard_manifest(spark, sample_dir)))
    assert sorted(sizes) == list(range(8))
    assert max(sizes.values()) < 1.1 * min(sizes.values())
