"""Year imputation for undated state cases, which all trend reports exclude."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lit,
    nullif,
    percentile,
    regexp_extract,
    try_divide,
    when,
)

from docketry.functions.dates import LAST_PLAUSIBLE_YEAR
from docketry.functions.values import has_text, total
from docketry.operators.lookups import Lookup
from docketry.schema import STATE_SOURCE
from docketry.storage.scratch import materialize

# Ids that differ only in their last four digits belong to the same block.
_ID_BLOCK_SIZE = 10_000
# Weight of the prior (the parent group's estimate), as a pseudo-count of cases.
_PRIOR_WEIGHT = 0.5


def estimate_years(cases: DataFrame) -> DataFrame:
    """Return each distinct state case with its `estimated_year` and `split_name`.

    Cases without a plausible year are 'undated'. Dated cases whose id ends in 7 are held out as
    'test', and the model is fitted only on the remaining 'train' cases.

    Courts are active for a limited period, and cases in the same volume have nearby ids. The
    estimate is therefore a hierarchically smoothed mean: the global training mean is the prior for
    each court's mean, which in turn is the prior for each id block within that court. The more
    training cases a group has, the less its prior contributes.
    """
    year = col("year")
    split_name = (
        when(year.isNull() | ~year.between(1, LAST_PLAUSIBLE_YEAR), "undated")
        .when(col("case_id").endswith("7"), "test")
        .otherwise("train")
    )
    id_digits = nullif(regexp_extract("case_id", r"([0-9]{1,18})\z", 1), lit(""))
    state_cases = cases.where((col("source") == STATE_SOURCE) & has_text("case_id"))
    distinct_cases = state_cases.select(
        "case_id", "court", "case_name", "year"
    ).distinct()
    block = floor(id_digits.cast("long") / _ID_BLOCK_SIZE)
    features = materialize(
        distinct_cases.withColumns({"split_name": split_name, "block": block})
    )

    train_year = when(col("split_name") == "train", year)
    block_aggs = (
        total(train_year).alias("block_years"),
        count(train_year).alias("block_cases"),
    )
    block_stats = Lookup(
        features.groupBy("court", "block").agg(*block_aggs), "court", "block"
    )
    court_aggs = (
        F.sum("block_years").alias("years"),
        F.sum("block_cases").alias("cases"),
    )
    court_stats = Lookup(block_stats.table.groupBy("court").agg(*court_aggs), "court")
    global_mean = court_stats.table.select(
        try_divide(F.sum("years"), F.sum("cases"))
    ).first()[0]

    court_mean = _smoothed_mean(lit(global_mean).cast("double"), "years", "cases")
    estimate = F.round(_smoothed_mean(court_mean, "block_years", "block_cases"), 6)
    return block_stats.extend(court_stats.extend(features)).select(
        *distinct_cases.columns, "split_name", estimate.alias("estimated_year")
    )


def held_out_errors(estimates: DataFrame) -> DataFrame:
    """Return one row: `test_rows` and the test MAE of the model and of a median baseline."""
    year_counts = estimates.where(col("split_name") == "train").groupBy("year").count()
    median = year_counts.select(percentile("year", 0.5, col("count"))).first()[0]
    return estimates.where(col("split_name") == "test").select(
        count("*").alias("test_rows"),
        avg(F.abs(col("estimated_year") - col("year"))).alias("model_error"),
        avg(F.abs(lit(median).cast("double") - col("year"))).alias("median_error"),
    )


def _smoothed_mean(prior: Column, sum_col: str, count_col: str) -> Column:
    return (prior * _PRIOR_WEIGHT + col(sum_col)) / (col(count_col) + _PRIOR_WEIGHT)
