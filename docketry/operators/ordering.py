"""Row numbering and ranking without sorting an entire table or skewed group in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from docketry.operators.lookups import Lookup
from docketry.session import session_setting, get_shuffle_partitions
from docketry.storage.scratch import ScratchTable, materialize

# Maximum number of rows that a plain top-k may collect in one task.
TOP_K_LIMIT = 100_000


def range_partition_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition `df` evenly by `order_by`, which must be a unique sort key.

    Adds `slice_no`, the partition id in sort order, and `slice_row`, which is consecutive within a
    partition. The result is materialized because re-evaluation would sample different boundaries.
    Sampling requires an extra scan of `df`, so it should be cheap to read.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        partitioned.withColumns(
            {
                "slice_no": spark_partition_id(),
                "slice_row": monotonically_increasing_id(),
            }
        )
    )


def number_rows(df: DataFrame, order_by: Sequence[str], name: str) -> DataFrame:
    """Add a global 1-based row number as column `name`, sorted by the unique key `order_by`."""
    with ScratchTable(df) as materialized_df:
        sorted_df = range_partition_rows(materialized_df, order_by)
    # Safe to collect: one row per shuffle partition, regardless of table size.
    stats = sorted(
        sorted_df.groupBy("slice_no").agg(F.min("slice_row"), count("*")).collect()
    )
    offsets = [0] * (stats[-1].slice_no + 1 if stats else 1)
    next_number = 1
    for partition_id, first_row_id, row_count in stats:
        offsets[partition_id] = next_number - first_row_id
        next_number += row_count
    row_number = col("slice_row") + get(lit(offsets), "slice_no")
    return sorted_df.select(*df.columns, row_number.alias(name))


def first_rows(
    df: DataFrame, order_by: Sequence[str], limit: int | None, name: str
) -> DataFrame:
    """Return the first `limit` rows (all if 0 or None) by unique `order_by`, numbered in `name`."""
    if not limit:
        return number_rows(df, order_by, name)
    if limit > TOP_K_LIMIT:
        return number_rows(df, order_by, name).where(col(name) <= limit)
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
    return df.orderBy(*order_by).limit(limit).withColumn(name, row_number)


def first_rows_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first `limit` rows per group by the unique key `order_by`, numbered in `name`.

    Each task keeps only its top rows per group before any shuffle. These are ranked within a few
    salt buckets and then per group, so the final ranking has bounded input even for skewed groups.
    Spark only applies per-task limits up to `windowGroupLimitThreshold`, so the result is
    materialized here with that threshold set to `limit`.
    """

    def take_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn(name, row_number).where(col(name) <= limit)

    spark = df.sparkSession
    salt = spark_partition_id() % math.isqrt(get_shuffle_partitions(spark))
    partial_top_k = take_top_k(df.withColumn("_share", salt), *group_by, "_share").drop(
        "_share"
    )
    with session_setting(
        spark, "spark.sql.optimizer.windowGroupLimitThreshold", str(limit)
    ):
        return materialize(take_top_k(partial_top_k, *group_by))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups of at most `max_rows` rows and larger ones (None if there are none).

    `df` is scanned several times, so it should be cheap to read.
    """
    hot_keys = df.groupBy(*keys).count().where(col("count") > max_rows).select(*keys)
    if hot_keys.isEmpty():
        return df, None
    hot_key_lookup = Lookup(hot_keys, *keys)
    return hot_key_lookup.unmatched(df), hot_key_lookup.matched(df)
