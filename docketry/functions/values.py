"""Predicates, metrics and hashes for column values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, try_divide, when, xxhash64
from pyspark.sql.types import StringType


def has_text(column: str) -> Column:
    """Return a predicate for rows where a string column is neither null nor empty."""
    return col(column) != ""


def is_missing(df: DataFrame, column: str) -> Column:
    """Return whether a value is null or an empty string. Whitespace and 0 are not missing."""
    if isinstance(df.schema[column].dataType, StringType):
        return col(column).isNull() | (col(column) == "")
    return col(column).isNull()


def id_number(case_id: Column) -> Column:
    """Cast an id of 1 to 18 ASCII digits to a long; otherwise return null."""
    return when(case_id.rlike(r"\A[0-9]{1,18}\z"), case_id.try_cast("long"))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded half up to two decimals, or 0 if `denominator` is 0."""
    return coalesce(F.round(try_divide(numerator * 100, denominator), 2), lit(0.0))


def fingerprint(*columns: str) -> list[Column]:
    """Return two null-safe hashes to shuffle in place of the column values.

    Together they have 128 bits, so accidental collisions are negligible even for trillions of rows.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, 'a') from ('a', null).
    hash_inputs = [*map(isnull, columns), *columns]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"fingerprint_{seed}")
        for seed in (1, 2)
    ]
