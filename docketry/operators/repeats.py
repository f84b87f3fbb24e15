"""Detect duplicate cases in the store, both exact duplicates and conflicting versions.

Most cases are stored once, so duplicates are identified from the two key columns alone and only
their rows go through the expensive comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, when

from docketry.functions.values import has_text
from docketry.operators.lookups import Lookup
from docketry.schema import CASE_COLUMNS, CASE_KEY


def find_duplicate_keys(cases: DataFrame) -> Lookup:
    """Return each duplicated (source, case_id) with its row `count`, ignoring empty IDs."""
    key_counts = cases.where(has_text("case_id")).groupBy(*CASE_KEY).count()
    return Lookup(key_counts.where(col("count") > 1), *CASE_KEY)


def find_duplicate_rows(cases: DataFrame) -> DataFrame:
    """Return all rows whose case key occurs more than once."""
    return find_duplicate_keys(cases).matched(cases)


def count_copies(cases: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in `copies`."""
    return cases.groupBy(*CASE_COLUMNS).agg(count("*").alias("copies"))


def summarize_duplicates(cases: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and conflicting fields of each duplicated case."""

    def label_if_conflicting(field: str) -> Column:
        partly_null = count(field).between(1, count("*") - 1)
        return when(partly_null | (F.min(field) != F.max(field)), field)

    conflicts = [
        label_if_conflicting(field) for field in CASE_COLUMNS if field not in CASE_KEY
    ]
    return (
        count_copies(find_duplicate_rows(cases))
        .groupBy(*CASE_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("variant_count"),
            concat_ws(",", *conflicts).alias("differing_fields"),
        )
    )
