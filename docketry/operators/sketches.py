"""Approximate distinct counts in one scan, with a shuffle size independent of the store size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from docketry.functions.values import has_text, total
from docketry.operators.rollups import aggregate_grains
from docketry.schema import CASE_KEY


def approx_distinct_cases(cases: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct cases and courts at the grains 'year', 'source' and 'all'.

    HyperLogLog sketches are built per source and year, and merged for the coarser grains. With 14
    bits a sketch takes 16 KB at most and has a standard error of 0.8 percent.
    """
    # Hash the inputs because sketches ignore '', which counts as a distinct court here.
    hashes = {
        "approx_cases": when(has_text("case_id"), xxhash64(*CASE_KEY)),
        "approx_courts": when(col("court").isNotNull(), xxhash64("court")),
    }
    sketches = cases.groupBy("source", "year").agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(value, precision_bits).alias(name)
            for name, value in hashes.items()
        ],
    )
    return aggregate_grains(
        sketches,
        {"source": ["source"], "year": ["source", "year"]},
        total("row_count").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
            for name in hashes
        ],
    )
