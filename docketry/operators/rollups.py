"""Compute subtotals at several grains in one aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when


def aggregate_grains(
    df: DataFrame, grains: Mapping[str, Sequence[str]], *measures: Column
) -> DataFrame:
    """Aggregate by each grain's keys, and add a grand total as the grain 'all'.

    The `grain` column distinguishes a subtotal from a group with a null key. Unlike Spark's
    built-in rollup, this returns the 'all' row even for empty input. It does so by appending a
    placeholder row of nulls, so the measures must ignore nulls.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))
    label = lit("all")
    for grain_name, grain_keys in grains.items():
        grouping_id = int("".join("0" if key in grain_keys else "1" for key in keys), 2)
        label = when(F.grouping_id() == grouping_id, grain_name).otherwise(label)
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    return (
        df.withColumn("_real", lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([[], *map(list, grains.values())], *keys)
        .agg(
            label.alias("grain"),
            F.max("_real").alias("_real"),
            struct(*measures).alias("_sums"),
        )
        .where(col("_real") | (col("grain") == "all"))
        .select("grain", *keys, "_sums.*")
    )
