"""Health metrics for federal API pulls, supporting both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, window

from docketry.functions import variants
from docketry.functions.dates import date_part
from docketry.functions.values import is_missing, total
from docketry.operators.normalize import with_federal_columns
from docketry.sources.api_pages import describe_responses
from docketry.sources.landing import INGESTED_TAG, is_record

WATCHED_FIELDS = ("case_id", "court", "filing_date", "decision_date", "case_name")


def fetch_rate(responses: DataFrame) -> DataFrame:
    """Return response counts by outcome and total records fetched, per UTC hour and court."""
    is_page = col("record_count").isNotNull()
    status = col("status")
    return (
        describe_responses(responses)
        .groupBy(window("fetched_at", "1 hour")["start"].alias("hour_start"), "court")
        .agg(
            count("*").alias("responses"),
            count_if(is_page).alias("pages"),
            count_if(status == 429).alias("throttled"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(~is_page & (status != 429)).alias("failures"),
            total("record_count").alias("records"),
        )
    )


def check_api_access(responses: DataFrame) -> DataFrame:
    """Summarize the time range, response counts and API access `status` of each pull.

    The status is 'denied' if any request returned HTTP 401, 'no_pages' if no valid page was
    received, and 'success' otherwise.
    """
    status = (
        when(col("denials") > 0, "denied")
        .when(col("pages") == 0, "no_pages")
        .otherwise("success")
    )
    return (
        describe_responses(responses)
        .groupBy("pull_id")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("responses"),
            count("record_count").alias("pages"),
            count_if(col("status") == 401).alias("denials"),
            total("record_count").alias("records"),
        )
        .withColumn("status", status)
    )


def daily_gaps(lines: DataFrame) -> DataFrame:
    """Count records and missing values in `WATCHED_FIELDS` per ingestion day ('' if unknown)."""
    records = with_federal_columns(lines, INGESTED_TAG).where(is_record())
    ingested_at = variants.non_empty_string(col("record")[INGESTED_TAG])
    return records.groupBy(
        coalesce(date_part(ingested_at), lit("")).alias("ingest_day")
    ).agg(
        count("*").alias("total_records"),
        *[
            count_if(is_missing(records, field)).alias(field)
            for field in WATCHED_FIELDS
        ],
    )


def gaps_by_field(gaps: DataFrame) -> DataFrame:
    """Unpivot the `daily_gaps` output to one row per day and field, with its completeness ratio."""
    complete_count = col("total_records") - col("null_count")
    return (
        gaps.unpivot(
            ["ingest_day", "total_records"], list(WATCHED_FIELDS), "field", "null_count"
        )
        .select("ingest_day", "field", "total_records", "null_count")
        .withColumn("complete_share", complete_count / col("total_records"))
    )
