"""Data quality checks: completeness, date precision, ID collisions and landing reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from docketry.functions.dates import date_kind, decade, has_reported_year
from docketry.functions.values import fingerprint, has_text
from docketry.operators.reports import to_case_counts
from docketry.schema import (
    CASE_COLUMNS,
    CASE_KEY,
    DATE_COLUMNS,
    FEDERAL_SOURCE,
    STATE_SOURCE,
)


def completeness_by_court_decade(cases: DataFrame) -> DataFrame:
    """Count missing values and complete records per source, court and decade (null if undated)."""
    missing_flags = ("missing_case_id", "missing_decision_date", "missing_case_name")
    is_complete = greatest(*[f"missing_{field}" for field in CASE_COLUMNS]) == 0
    return (
        to_case_counts(cases)
        .groupBy("source", "court", when(has_reported_year(), decade()).alias("decade"))
        .agg(
            count("*").alias("total_records"),
            *[F.sum(name).alias(name) for name in missing_flags],
            count_if(is_complete).alias("complete_records"),
        )
        .withColumn("complete_share", col("complete_records") / col("total_records"))
    )


def date_precision_profile(cases: DataFrame) -> DataFrame:
    """Count full, partial, missing and malformed dates per source and date field."""
    # Dates repeat heavily, so classify each distinct string once rather than once per row.
    date_counts = (
        cases.unpivot("source", list(DATE_COLUMNS), "field", "text")
        .groupBy("source", "field", "text")
        .count()
    )
    source_total = F.sum("records").over(Window.partitionBy("source", "field"))
    return (
        date_counts.groupBy(
            "source", "field", date_kind(col("text")).alias("date_kind")
        )
        .agg(F.sum("count").alias("records"))
        .withColumn("share", col("records") / source_total)
    )


def cross_source_id_overlap(cases: DataFrame) -> DataFrame:
    """Find IDs used by both sources, which a join on `case_id` alone would wrongly match."""
    return (
        cases.where(has_text("case_id"))
        .groupBy("case_id")
        .agg(
            count_if(col("source") == FEDERAL_SOURCE).alias("federal_rows"),
            count_if(col("source") == STATE_SOURCE).alias("state_rows"),
        )
        .where((col("federal_rows") > 0) & (col("state_rows") > 0))
    )


def reconcile(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each landed case as 'not_stored', 'matched' (every version is stored) or 'differs'.

    Both inputs are counted in one aggregation to avoid a many-to-many join between duplicate
    landed and stored rows. Only keys and fingerprints are shuffled.
    """
    non_key_columns = [name for name in CASE_COLUMNS if name not in CASE_KEY]
    combined = landed.withColumn("is_landed", lit(True)).unionByName(
        stored.withColumn("is_landed", lit(False))
    )
    versions = (
        combined.where(has_text("case_id"))
        .groupBy(*CASE_KEY, *fingerprint(*non_key_columns))
        .agg(
            count_if("is_landed").alias("landed"),
            count_if(~col("is_landed")).alias("stored"),
        )
    )
    status = (
        when(F.sum("stored") == 0, "not_stored")
        .when(F.min("stored") > 0, "matched")
        .otherwise("differs")
    )
    return (
        versions.groupBy(*CASE_KEY)
        .agg(
            F.sum("landed").alias("landed_rows"),
            F.sum("stored").alias("stored_rows"),
            status.alias("status"),
        )
        .where(col("landed_rows") > 0)
    )
