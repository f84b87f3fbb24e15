"""Group near-duplicates using MinHash LSH and connected components over verified matches.

Candidate pairs are never materialized. Candidates are packed into blocks of bounded size, and each
task compares the texts in a tile (one or two blocks) and returns only the components to merge:

1. Documents with identical shingle sets are reduced to one representative.
2. Each document that shares a bucket is assigned a leader, the best-connected document in its
   buckets. A block is compared together with its leaders, which merges a large group in linear time.
3. Buckets that still span multiple components and blocks are resolved exactly. Blocks that lie
   entirely within a bucket's largest component need not be compared with each other.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnull,
    min_by,
    struct,
    when,
)

from docketry.llm.components import connected_components
from docketry.llm.frames import pack_rows, with_running_totals
from docketry.llm.minhash import SKETCH_SCHEMA, MinHash
from docketry.llm.tasks import map_texts
from docketry.operators.lookups import Lookup
from docketry.operators.workspace import Workspace
from docketry.storage.scratch import materialize

# Target block size, as the total number of shingles and signature values across its documents.
BLOCK_VALUES = 1 << 19


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and that document is kept. Null
    texts and texts without words never match. Rows with a null id never match either, and are kept
    with a null component. Rows with the same id share the matches of all their texts. Other columns
    are ignored.
    """
    with Workspace() as ws:
        return materialize(_groups(docs, minhash, block_values, ws))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per group in `near_duplicate_groups`, leaving its columns unchanged.

    If several rows share the kept id, the one whose text sorts first is retained.
    """
    with Workspace() as ws:
        ids = _groups(docs, minhash, BLOCK_VALUES, ws).where("doc_id IS NOT NULL")
        ids = ids.groupBy("doc_id", "kept").count()
        duplicates = Lookup(
            ids.where("NOT kept OR count > 1").select("doc_id", "kept"), "doc_id"
        )
    packed = pack_rows(docs, "doc_id")
    deduplicated = duplicates.unmatched(packed).select("row")
    if not duplicates.table.where("kept").isEmpty():
        duplicates_by_id = duplicates.extend(packed).where("kept").groupBy("doc_id")
        first_row = min_by("row", struct("row.text")).alias("row")
        deduplicated = deduplicated.union(duplicates_by_id.agg(first_row).select("row"))
    return deduplicated.select("row.*")


def _groups(
    docs: DataFrame, minhash: MinHash, block_values: int, ws: Workspace
) -> DataFrame:
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    sketches = docs.select(
        "doc_id", map_texts("text", minhash.sketch, SKETCH_SCHEMA).alias("sketch")
    )
    sketches = ws.table(sketches.select("doc_id", "sketch.*"))
    exact_edges, members = _find_copies_and_bucket_members(sketches, minhash, ws)

    assignments = ws.table(_assign_leaders(members, ws))
    candidates = ws.lookup(assignments.select("doc_id"), "doc_id")
    texts = ws.table(candidates.matched(docs).distinct())
    blocks = ws.table(_assign_blocks(assignments, ["leader", "doc_id"], block_values))
    tiles = blocks.selectExpr(
        "explode(array(doc_id, leader)) AS doc_id", "block AS tile"
    )
    tiles = tiles.distinct().selectExpr("*", "doc_id AS component", "doc_id AS side")
    components = connected_components(
        exact_edges.union(_find_merge_edges(tiles, texts, minhash)), ws
    )

    tiles = _remaining_tiles(members, blocks, components, block_values, ws)
    if tiles is not None:
        components = connected_components(
            components.union(_find_merge_edges(tiles, texts, minhash)), ws
        )

    groups = ws.lookup(components, "node").extend(sketches, "doc_id")
    component_id = coalesce("component", "doc_id").alias("component_id")
    return groups.select(
        "doc_id", "n_shingles", component_id, isnull("component").alias("kept")
    )


def _find_copies_and_bucket_members(
    sketches: DataFrame, minhash: MinHash, ws: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return edges to each shingle set's representative, and the representatives' shared buckets."""
    eligible = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = eligible.groupBy("set_key").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    eligible = ws.lookup(sets.where("n > 1").drop("n"), "set_key").extend(eligible)
    exact_edges = eligible.where("doc_id != first").select("doc_id", "first")

    cost = (col("n_shingles") + minhash.permutations).alias("cost")
    representatives = eligible.where("first IS NULL OR doc_id = first")
    members = representatives.select("doc_id", cost, explode("buckets").alias("bucket"))
    shared_buckets = ws.lookup(
        members.groupBy("bucket").count().where("count > 1"), "bucket"
    )
    return exact_edges, ws.table(shared_buckets.extend(members).where("count > 1"))


def _assign_leaders(members: DataFrame, ws: Workspace) -> DataFrame:
    """Return (`doc_id`, `cost`, `leader`), choosing leaders by the total size of their buckets.

    An original document tends to fall in larger buckets than its edited copies.
    """
    ranked = members.groupBy("doc_id").agg(
        struct(F.sum("count").alias("reach"), "doc_id").alias("rank"),
        collect_set("bucket").alias("buckets"),
    )
    by_bucket = ranked.select("rank", explode("buckets").alias("bucket")).groupBy(
        "bucket"
    )
    bucket_leaders = ws.lookup(by_bucket.agg(F.max("rank").alias("rank")), "bucket")
    leader = F.max("rank")["doc_id"].alias("leader")
    return (
        bucket_leaders.extend(members)
        .groupBy("doc_id")
        .agg(F.max("cost").alias("cost"), leader)
    )


def _assign_blocks(
    docs: DataFrame, order_by: list[str], block_values: int
) -> DataFrame:
    with_offsets = with_running_totals(docs, order_by, start=col("cost"))
    return with_offsets.withColumn("block", expr(f"start DIV {block_values}")).drop(
        "start"
    )


def _remaining_tiles(
    members: DataFrame,
    blocks: DataFrame,
    components: DataFrame,
    block_values: int,
    ws: Workspace,
) -> DataFrame | None:
    """Return tiles covering all candidate pairs not yet connected or compared, or None if done."""
    docs = blocks.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    docs = docs.withColumn("component", coalesce("component", "doc_id"))
    weights = ws.lookup(
        docs.groupBy("component").agg(F.sum("cost").alias("weight")), "component"
    )
    members = ws.table(
        members.select("doc_id", "bucket").join(weights.extend(docs), "doc_id")
    )

    def has_multiple_values(col_name: str) -> Column:
        return F.min(col_name) != F.max(col_name)

    buckets = members.groupBy("bucket").agg(
        (has_multiple_values("component") & has_multiple_values("block")).alias(
            "is_open"
        ),
        F.max(struct("weight", "component"))["component"].alias("largest"),
    )
    buckets = ws.lookup(buckets.where("is_open"), "bucket")
    if buckets.table.isEmpty():
        return None
    members = buckets.extend(members.drop("block")).where("is_open")

    # Components larger than a block get their own blocks; other documents stay grouped by leader.
    oversized_component = when(col("weight") > block_values, col("component")).alias(
        "giant"
    )
    docs = ws.table(
        members.select(oversized_component, "leader", "doc_id", "cost").distinct()
    )
    docs = _assign_blocks(docs, ["giant", "leader", "doc_id"], block_values).select(
        "doc_id", "block"
    )
    return _build_block_pair_tiles(ws.table(members.join(docs, "doc_id")), ws)


def _build_block_pair_tiles(members: DataFrame, ws: Workspace) -> DataFrame:
    """Replicate each document into one tile per block in which it still has a candidate match."""
    is_outside_largest = col("component") != col("largest")
    bucket_blocks = members.groupBy("bucket").agg(
        collect_set("block").alias("all_blocks"),
        collect_set(when(is_outside_largest, col("block"))).alias("outside_blocks"),
    )
    partners = when(is_outside_largest, col("all_blocks")).otherwise(
        col("outside_blocks")
    )
    docs = (
        ws.lookup(bucket_blocks, "bucket")
        .extend(members)
        .groupBy("doc_id", "component", "block")
    )
    docs = docs.agg(array_distinct(flatten(collect_set(partners))).alias("partners"))
    return docs.withColumn("partner", explode("partners")).selectExpr(
        "doc_id",
        "concat_ws('-', least(block, partner), greatest(block, partner)) AS tile",
        "component",
        "if(block = partner, doc_id, block) AS side",
    )


def _find_merge_edges(
    tiles: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges between components that have a verified match within a tile."""

    def match_tile(tile: pa.Table) -> pa.Table:
        before = tile["component"].to_numpy()
        after = minhash.merge_linked(
            tile["text"].combine_chunks(), before, tile["side"].to_numpy()
        )
        return pa.table(
            {"before": before[before != after], "after": after[before != after]}
        )

    return (
        tiles.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(match_tile, "before long, after long")
    )
