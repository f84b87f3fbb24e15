"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

Based on Charikar (2002) and Manku et al., "Detecting Near-Duplicates for Web Crawling" (2007).
"""

import random
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, ceil, col, count, explode, expr, lit

from docketry.llm.frames import long_array, pack_rows
from docketry.llm.tasks import map_texts
from docketry.llm.words import WORDS_AND_SYMBOLS, shingles, split_words
from docketry.operators.lookups import Lookup
from docketry.operators.ordering import split_hot_groups
from docketry.operators.workspace import Workspace

FINGERPRINT_BITS = 64
HAMMING_RADIUS = 3
# Buckets with more fingerprints than this are subdivided using additional hash tables.
MAX_BUCKET_SIZE = 256
_LEVELS = 4

# Maps each byte value to the +1/-1 votes of its eight bits.
_BIT_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def fingerprint(text: Column | str = "text", shingle_size: int = 2) -> Column:
    """Compute the SimHash of a text as a long, or 0 if the text is null or has no words.

    Terms are shingles of `shingle_size` words with A-Z lower-cased; a run of symbols counts as a
    word. Each term is weighted by the square root of its count, so that common phrases don't make
    unrelated texts look similar.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        word_hashes = split_words(texts, WORDS_AND_SYMBOLS).hashes()
        terms, counts = shingles(word_hashes, shingle_size).tallied()
        # Integer weights sum exactly, so identical texts get the same bits regardless of batching.
        weights = np.round(256 * np.sqrt(counts))
        bin_offsets = 256 * terms.owners
        votes = [
            np.bincount(bin_offsets + byte, weights, 256 * len(texts)).reshape(-1, 256)
            @ _BIT_SIGNS
            for byte in terms.values.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(np.hstack(votes) > 0, axis=1).view(np.int64).ravel()
        )

    return map_texts(text, compute_simhash, "long")


def distance(left_col: str, right_col: str) -> Column:
    """Return the Hamming distance between two fingerprint columns."""
    return bit_count(col(left_col).bitwiseXOR(col(right_col)))


def hamming_similarity(left_col: str, right_col: str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left_col, right_col) / FINGERPRINT_BITS


def find_near_pairs(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (`low`, `high`, `distance`) for all distinct `fingerprint` pairs within `radius` bits.

    The bits are permuted and split into `radius + 1` blocks. Any such pair matches on at least one
    block, so a join keyed on that block finds it. This holds for any permutation, so hot buckets
    are subdivided by the blocks of another permutation, and keys grow with the corpus. Buckets that
    remain hot are compared across multiple tasks, in tiles of about `max_bucket` fingerprints per
    side. No pairs are missed.

    Nulls are ignored. `fingerprints` is scanned multiple times, so it should be cheap to read.
    """
    entries = fingerprints.select("fingerprint").dropna().distinct()
    entries = entries.withColumn("mask", lit(0).cast("long"))
    pairs = []
    for level in range(_LEVELS):
        entries = entries.withColumn(
            "block", explode(long_array(_block_masks(radius + 1, level)))
        )
        entries = entries.selectExpr("fingerprint", "mask | block AS mask")
        entries = entries.withColumn("key", expr("fingerprint & mask"))
        small_buckets, entries = split_hot_groups(entries, ["mask", "key"], max_bucket)
        pairs.append(_pairwise_distances(small_buckets, small_buckets))
        if entries is None:
            break
    else:
        pairs.append(_pairwise_distances(*_tile_hot_buckets(entries, max_bucket)))
    return reduce(DataFrame.union, pairs).where(col("distance") <= radius).distinct()


def with_neighbours(
    docs: DataFrame, radius: int = HAMMING_RADIUS, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Add statistics on the neighbours within `radius` bits of each row's `fingerprint`.

    `n_near` counts the other rows in that radius, including identical fingerprints and duplicate
    rows. `first_near_id` is the smallest `doc_id` in that radius, including the row's own. Both
    replace existing columns of the same name and are null for a null fingerprint. Identical
    fingerprints are counted without generating pairs. `docs` is scanned twice.
    """
    with Workspace() as workspace:
        groups = docs.where("fingerprint IS NOT NULL").groupBy("fingerprint")
        groups = groups.agg(count("*").alias("rows"), F.min("doc_id").alias("first_id"))
        groups = workspace.lookup(groups, "fingerprint")
        pairs = find_near_pairs(groups.table, radius, max_bucket)
        edges = pairs.selectExpr(
            "stack(2, low, high, high, low) AS (fingerprint, other)"
        )
        neighbour_stats = (
            groups.extend(edges, "other").drop("other").unionByName(groups.table)
        )
        neighbour_stats = neighbour_stats.groupBy("fingerprint").agg(
            (F.sum("rows") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )
        neighbours = Lookup(neighbour_stats, "fingerprint")
    packed_rows = pack_rows(docs.drop("n_near", "first_near_id"), "fingerprint")
    return neighbours.extend(packed_rows).select("row.*", "n_near", "first_near_id")


def _pairwise_distances(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two DataFrames on all non-fingerprint columns and compute pairwise Hamming distances."""
    join_keys = left.drop("fingerprint").columns
    left = left.withColumnRenamed("fingerprint", "low")
    pairs = left.join(right.withColumnRenamed("fingerprint", "high"), join_keys).where(
        "low < high"
    )
    return pairs.select("low", "high", distance("low", "high").alias("distance"))


def _tile_hot_buckets(
    hot_buckets: DataFrame, max_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Tile each bucket as a square grid, replicating each fingerprint along one row and column."""
    grid_sizes = hot_buckets.groupBy("mask", "key").agg(
        ceil(count("*") / max_bucket).alias("side")
    )
    row_tiles = Lookup(grid_sizes, "mask", "key").extend(hot_buckets)
    row_tiles = row_tiles.selectExpr(
        *hot_buckets.columns,
        "pmod(xxhash64(fingerprint), side) AS down",
        "explode(sequence(0, side - 1)) AS across",
    )
    return row_tiles, row_tiles.toDF(*hot_buckets.columns, "across", "down")


def _block_masks(num_blocks: int, seed: int) -> list[int]:
    """Return signed long bitmasks that split a seeded bit permutation into `num_blocks` blocks."""
    bits = [1 << bit for bit in range(FINGERPRINT_BITS - 1)] + [
        -(1 << FINGERPRINT_BITS - 1)
    ]
    random.Random(seed).shuffle(bits)
    return [sum(bits[block::num_blocks]) for block in range(num_blocks)]
