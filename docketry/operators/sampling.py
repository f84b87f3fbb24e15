"""Exact, deterministic stratified sampling.

Each row gets a sampling key (`ticket`) between 0 and 1, hashed from its content and copy number,
and the rows with the smallest keys in each stratum are selected. The sample is thus independent of
row order and file layout. As in Meng, "Scalable simple random sampling and stratified sampling"
(2013), no stratum is fully sorted: keys well below the expected threshold are accepted immediately,
those well above it are rejected before any shuffle, and only the small waitlist between is ranked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from docketry.functions.values import total
from docketry.operators.lookups import Lookup
from docketry.schema import CASE_COLUMNS
from docketry.session import get_shuffle_partitions
from docketry.storage.scratch import materialize, materialized

# Rows with up to this many copies can be prefiltered without knowing their exact count.
_SMALL_COPY_COUNT = 3


@materialized
def stratified_sample(
    cases: DataFrame,
    strata: Sequence[str] = ("source", "year"),
    one_in: int = 100,
    seed: int = 0,
    margin: float = 6,
    copies_per_task: int = 100_000,
) -> DataFrame:
    """Sample exactly ceil(n / `one_in`) rows uniformly from each stratum of n rows.

    The waitlist extends `margin` standard deviations on each side of the expected threshold. If the
    actual threshold falls outside it, sampling is retried with wider bounds, so the margin never
    affects the result.
    """
    size = col("count")
    quota = ceil(col("count") / one_in)
    slack = margin * (sqrt(quota) + margin)
    limits = {
        "quota": quota,
        "low": (quota - slack) / size,
        "high": (quota + slack) / size,
    }
    bounds = Lookup(
        cases.groupBy(*strata).count().withColumns(limits).drop("count"), *strata
    )

    hashed = cases.select(
        *CASE_COLUMNS, xxhash64(lit(seed), *CASE_COLUMNS).alias("content")
    )
    candidates = materialize(
        _select_sample_candidates(bounds.extend(hashed), hashed, copies_per_task)
    )
    stratum_stats = (
        candidates.unionByName(bounds.table, allowMissingColumns=True)
        .groupBy(*strata)
        .agg(
            (total("quota") - count_if("has_won")).alias("places"),
            count_if(~col("has_won")).alias("waiting"),
        )
    )
    remaining_quota = Lookup(stratum_stats, *strata)
    if not remaining_quota.table.where(
        ~col("places").between(0, col("waiting"))
    ).isEmpty():
        return stratified_sample(
            cases, strata, one_in, seed, 4 * margin + 1, copies_per_task
        )

    rank = row_number().over(
        Window.partitionBy(*strata).orderBy("ticket", *CASE_COLUMNS)
    )
    waitlist = remaining_quota.extend(candidates.where(~col("has_won"))).withColumn(
        "place", rank
    )
    selected = waitlist.where(col("place") <= col("places"))
    return (
        candidates.where("has_won")
        .select(*CASE_COLUMNS)
        .union(selected.select(*CASE_COLUMNS))
    )


def _sampling_key(copy_no: Column) -> Column:
    return xxhash64("content", copy_no.cast("long")) / 2.0**64 + 0.5


def _select_sample_candidates(
    with_bounds: DataFrame, df: DataFrame, copies_per_task: int
) -> DataFrame:
    """Keep rows with a sampling key up to `high`, setting `has_won` for those below `low`."""
    frequent = Lookup(
        df.groupBy("content").count().where(col("count") > _SMALL_COPY_COUNT), "content"
    )
    min_key = least(*[_sampling_key(lit(i + 1)) for i in range(_SMALL_COPY_COUNT)])
    candidates = (
        frequent.extend(with_bounds)
        .where(col("count").isNotNull() | (min_key <= col("high")))
        .groupBy(*with_bounds.columns)
        .agg(count("*").alias("copies"))
    )
    return (
        _explode_copies(candidates, copies_per_task)
        .withColumn("ticket", _sampling_key(col("copy_no")))
        .where(col("ticket") <= col("high"))
        .select(*CASE_COLUMNS, "ticket", (col("ticket") < col("low")).alias("has_won"))
    )


def _explode_copies(distinct_rows: DataFrame, copies_per_task: int) -> DataFrame:
    """Explode to one row per `copy_no`, spreading heavily duplicated rows across tasks."""
    copies = col("copies")
    first_copy = col("first_copy")
    unskewed = distinct_rows.where(copies <= copies_per_task).withColumn(
        "first_copy", lit(1)
    )
    skewed = (
        distinct_rows.where(copies > copies_per_task)
        .withColumn(
            "first_copy", explode(sequence(lit(1), copies, lit(copies_per_task)))
        )
        .repartition(
            get_shuffle_partitions(distinct_rows.sparkSession), "content", "first_copy"
        )
    )
    copy_numbers = sequence(first_copy, least(copies, first_copy + copies_per_task - 1))
    return unskewed.unionByName(skewed).withColumn("copy_no", explode(copy_numbers))
