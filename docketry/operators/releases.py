"""Repair stored rows and select one canonical row per case for a release."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    struct,
    substring,
    when,
)

from docketry.functions.dates import parse_partial_date
from docketry.operators.repeats import find_duplicate_keys
from docketry.operators.validation import violates_row_rule
from docketry.operators.workspace import Workspace
from docketry.schema import CASE_COLUMNS, CASE_KEY, DATE_COLUMNS

_COPY_BATCH_SIZE = 10_000


def with_repairs(cases: DataFrame) -> DataFrame:
    """Normalize dates to full dates or null, and recompute `year` and `month`.

    `stored` holds the original row, and `is_broken` flags rows that fail validation after repair.
    """
    dates = {name: parse_partial_date(col(name)) for name in DATE_COLUMNS}
    year_month = {
        "year": substring("filing_date", 1, 4).cast("int"),
        "month": substring("filing_date", 6, 2).cast("int"),
    }
    df = cases.select(*CASE_COLUMNS, struct(*CASE_COLUMNS).alias("stored"))
    return (
        df.withColumns(dates)
        .withColumns(year_month)
        .withColumn("is_broken", violates_row_rule())
    )


def split_release_and_rejects(
    repaired: DataFrame, work: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated release rows, and the rejects as stored with a `reason`.

    The canonical row of a case is its most frequent repaired row, with ties broken by ascending
    sort order. Reject reasons are 'broken_rule', 'copy' and 'other_version'. Only rows with
    duplicate keys are shuffled. `repaired` comes from `with_repairs` and is read several times.
    """
    valid = repaired.where("NOT is_broken")
    duplicate_keys = work.enter_context(find_duplicate_keys(valid))
    originals = work.table(
        duplicate_keys.matched(valid).groupBy(*CASE_COLUMNS, "stored").count()
    )
    versions = originals.groupBy(*CASE_COLUMNS).agg(
        F.sum("count").alias("count"), F.min("stored").alias("first_stored")
    )
    nulls_last = [expr for name in CASE_COLUMNS for expr in (isnull(name), col(name))]
    candidate = struct(struct(*CASE_COLUMNS).alias("row"), "first_stored")
    chosen = min_by(candidate, struct(-col("count"), *nulls_last)).alias("chosen")
    canonical = work.lookup(versions.groupBy(*CASE_KEY).agg(chosen), *CASE_KEY)
    released = duplicate_keys.unmatched(valid).select(*CASE_COLUMNS)
    released = released.union(canonical.table.select("chosen.row.*"))

    is_released = col("stored") == col("chosen.first_stored")
    is_copy = struct(*CASE_COLUMNS) == col("chosen.row")
    duplicates = _replicate_rows(
        canonical.extend(originals), col("count") - is_released.cast("int")
    )
    duplicates = duplicates.select(
        "stored.*", when(is_copy, "copy").otherwise("other_version")
    )
    invalid = repaired.where("is_broken").select(
        "stored.*", lit("broken_rule").alias("reason")
    )
    return released, invalid.union(duplicates)


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, exploding in batches to bound array size under skew."""
    batch_starts = sequence(lit(1), num_copies, lit(_COPY_BATCH_SIZE))
    copy_numbers = sequence(
        "start", least(col("start") + _COPY_BATCH_SIZE - 1, num_copies)
    )
    df = df.where(num_copies > 0).withColumn("start", explode(batch_starts))
    return df.withColumn("copy_no", explode(copy_numbers))
