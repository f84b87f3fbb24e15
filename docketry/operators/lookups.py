"""Skew-tolerant joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from docketry.session import get_shuffle_partitions
from docketry.storage.scratch import ScratchTable

# Maximum size of a broadcast table, measured without compression or dictionary encoding.
BROADCAST_BYTES = 16 << 20
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}
# At best, Snappy compresses 64 bytes to 3.
_MAX_SNAPPY_RATIO = 22

# Approximate row count at which a key is considered hot. A key outside the top 1,000 cannot
# account for more than 0.1% of the rows.
HOT_KEY_ROWS = 10_000
_MAX_HOT_KEYS = 1_000
_SAMPLE_FRACTION = 0.01

# Maximum number of 64-bit words in the Bloom filter of a table too large to broadcast. The filter
# is sized for four keys per word and is no longer worthwhile above forty.
_BLOOM_FILTER_WORDS = 1 << 22


class Lookup:
    """A materialized lookup table with one row per key and null-safe joins.

    Small tables are broadcast. Otherwise both sides are shuffled, and hot keys are salted to
    spread their rows across tasks. Adaptive query execution cannot be relied on for this: for
    example, it does not optimize a skewed join that is followed by an aggregation on the same key.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self._keys = keys
        self._scratch = ScratchTable(
            table, compression="snappy", **_NO_DICTIONARY_OPTIONS
        )
        self.table = self._scratch.rows
        self.is_small = _fits_broadcast(self._scratch)

    def __enter__(self) -> "Lookup":
        return self

    def __exit__(self, *exc_info) -> None:
        self.close()

    def extend(self, df: DataFrame, *on: str) -> DataFrame:
        """Left join `df` to the lookup table. `on` names the join keys in `df` if they differ."""
        return self._join(df, on or self._keys, "left")

    def matched(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is in the lookup table (semi join)."""
        return self._join(self.narrowed(df), self._keys, "left_semi")

    def unmatched(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the lookup table (anti join)."""
        if not self._filter:
            return self._join(df, self._keys, "left_anti")
        false_positives = self._join(self.narrowed(df), self._keys, "left_anti")
        return (
            self._sifted(df)
            .where("NOT _may_match")
            .drop("_may_match")
            .union(false_positives)
        )

    def narrowed(self, df: DataFrame, keep: Column | bool = False) -> DataFrame:
        """Apply the Bloom filter, if any, before a shuffle join, retaining rows matching `keep`."""
        if not self._filter:
            return df
        return self._sifted(df).where(col("_may_match") | keep).drop("_may_match")

    def close(self) -> None:
        """Remove the scratch table immediately, which matters for long-running applications."""
        self._scratch.remove()

    @cached_property
    def _filter(self) -> tuple[DataFrame, int] | None:
        """The words and word count of the keys' Bloom filter, or None if it would not help."""
        num_keys = 0 if self.is_small else self.table.count()
        if self.is_small or num_keys > 40 * _BLOOM_FILTER_WORDS:
            return None
        num_words = min(num_keys // 4 + 1, _BLOOM_FILTER_WORDS)
        index, mask = _bloom_filter_position(self._keys, num_words)
        words = self.table.groupBy(index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        return broadcast(words), num_words

    def _sifted(self, df: DataFrame) -> DataFrame:
        words, num_words = self._filter
        index, mask = _bloom_filter_position(self._keys, num_words)
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        df = df.join(words, index == col("_word"), "left").withColumn(
            "_may_match", may_match
        )
        return df.drop("_word", "_bits")

    def _join(self, df: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        join_keys = {
            left: f"_lookup_{key}" for left, key in zip(on, self._keys, strict=True)
        }
        table = self.table.withColumnsRenamed(dict(zip(self._keys, join_keys.values())))
        if self.is_small:
            table = broadcast(table)
        elif hot_keys := _find_hot_keys(df, on):
            # Derive the salt from the input partition so that task retries are deterministic.
            num_salts = 4 * get_shuffle_partitions(df.sparkSession)
            salt = when(
                _key_hash(on).isin(hot_keys), spark_partition_id() % num_salts
            ).otherwise(0)
            max_salt = when(
                _key_hash(list(join_keys.values())).isin(hot_keys), num_salts - 1
            ).otherwise(0)
            df = df.withColumn("_salt", salt)
            table = table.withColumn(
                "_lookup_salt", explode(sequence(lit(0), max_salt))
            )
            join_keys["_salt"] = "_lookup_salt"
        conditions = [
            col(left).eqNullSafe(col(right)) for left, right in join_keys.items()
        ]
        return df.join(table, conditions, how).drop("_salt", *join_keys.values())


def _fits_broadcast(compressed: ScratchTable) -> bool:
    """Check whether the table's uncompressed size is within the broadcast threshold.

    The compressed size is usually conclusive. If not, the table is small enough to rewrite
    uncompressed and measure.
    """
    size = compressed.folder.size()
    if size <= BROADCAST_BYTES < size * _MAX_SNAPPY_RATIO:
        uncompressed = ScratchTable(
            compressed.rows, compression="none", **_NO_DICTIONARY_OPTIONS
        )
        with uncompressed:
            size = uncompressed.folder.size()
    return size <= BROADCAST_BYTES


def _bloom_filter_position(keys: Sequence[str], size: int) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and the mask of its three bits."""
    key_hash = _key_hash(keys)
    bit1, bit2, bit3 = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, pos).cast("int")
        )
        for pos in (40, 46, 52)
    )
    return pmod(key_hash, size), bit1.bitwiseOR(bit2).bitwiseOR(bit3)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hottest keys. Sampling affects load balance, never the result."""
    counts = (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(_key_hash(keys).alias("key"))
        .count()
    )
    hot_keys = counts.where(col("count") >= HOT_KEY_ROWS * _SAMPLE_FRACTION)
    return [row.key for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def _key_hash(keys: Sequence[str]) -> Column:
    # Cast to string so that equal int and long join keys have the same hash.
    return xxhash64(*[col(key).cast("string") for key in keys])
