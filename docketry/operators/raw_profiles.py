"""Profile the raw source data in landing files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode_outer,
    regexp_extract,
    try_to_timestamp,
    try_variant_get,
    unix_seconds,
    when,
)

from docketry.functions import json_text, variants
from docketry.functions.dates import (
    date_part,
    decade,
    has_reported_year,
    with_year_month,
)
from docketry.operators.normalize import with_federal_columns, with_state_columns
from docketry.sources.landing import (
    union_sources,
    is_record,
    member,
    parse_lines,
    with_text_columns,
)
from docketry.storage.scratch import materialize


def raw_date_profile(federal_lines: DataFrame, state_lines: DataFrame) -> DataFrame:
    """Return each distinct raw date string with its parsed year, month and occurrence count."""

    def extract_dates(lines: DataFrame, *keys: str) -> DataFrame:
        raw_dates = array(*[date_part(col(key)) for key in keys])
        parsed = with_text_columns(
            parse_lines(lines, keys), **{key: member(key) for key in keys}
        )
        return parsed.select(explode(raw_dates).alias("date_text"))

    date_counts = (
        extract_dates(federal_lines, "date_created", "date_filed")
        .union(extract_dates(state_lines, "decision_date", "date"))
        .where(col("date_text").isNotNull())
        .groupBy("date_text")
        .agg(count("*").alias("occurrences"))
    )
    parsed_dates = with_year_month(date_counts, "date_text")
    return parsed_dates.select("date_text", "year", "month", "occurrences")


def batch_summary(federal_lines: DataFrame, state_lines: DataFrame) -> DataFrame:
    """Summarize skipped lines, records, distinct courts and the year range per landing file."""

    def null_unless_record(name: str) -> Column:
        return when(is_record(), col(name)).alias(name)

    columns = ["source", "file_name", is_record().alias("usable")]
    columns += [null_unless_record("court"), null_unless_record("year")]
    return (
        with_federal_columns(federal_lines)
        .select(columns)
        .union(with_state_columns(state_lines).select(columns))
        .groupBy("source", "file_name")
        .agg(
            count_if(~col("usable")).alias("skipped_lines"),
            count_if("usable").alias("total_records"),
            count_distinct("court").alias("courts_represented"),
            F.min("year").alias("year_min"),
            F.max("year").alias("year_max"),
        )
    )


def landing_delays(
    federal_lines: DataFrame, state_lines: DataFrame, late_hours: float = 24
) -> DataFrame:
    """Compute the delay from run start to arrival for each landing file, and flag `late` files.

    The run start is the UTC timestamp in the file name, e.g. `opinions_20260115_164603.jsonl`.
    Reports generated during the delay miss the file's records. Names without a timestamp yield
    nulls.
    """
    timestamp = regexp_extract("file_name", r"_([0-9]{8}_[0-9]{6})(?![0-9])", 1)
    started_at = try_to_timestamp(concat(timestamp, lit("Z")), lit("yyyyMMdd_HHmmssX"))
    delay_hours = (unix_seconds("landed_at") - unix_seconds("run_started_at")) / 3600
    return (
        union_sources(federal_lines, state_lines)
        .groupBy("source", "file_name")
        .agg(count("*").alias("line_count"), F.max("landed_at").alias("landed_at"))
        .withColumn("run_started_at", started_at)
        .withColumn("delay_hours", delay_hours)
        .withColumn("late", col("delay_hours") > late_hours)
    )


def key_profile(federal_lines: DataFrame, state_lines: DataFrame) -> DataFrame:
    """Count records per source, top-level key and JSON type."""
    entries = variants.object_entries(json_text.parse_value(col("line")))
    # Count each record at its first key (or at the null row of an empty object), so that computing
    # shares does not require parsing the lines again.
    is_first_entry = coalesce("pos", lit(0)) == 0
    counts = materialize(
        json_text.with_parsed_columns(
            union_sources(federal_lines, state_lines), entries=entries
        )
        .where(col("entries").isNotNull())
        .select("source", posexplode_outer("entries").alias("pos", "key_name", "value"))
        .groupBy(
            "source", "key_name", variants.json_type(col("value")).alias("json_type")
        )
        .agg(count("*").alias("records"), count_if(is_first_entry).alias("opened"))
    )
    # Safe to broadcast: there are only two sources, regardless of the number of keys.
    totals = broadcast(counts.groupBy("source").agg(F.sum("opened").alias("total")))
    return (
        counts.where(col("key_name").isNotNull())
        .join(totals, "source")
        .withColumn("share", col("records") / col("total"))
        .drop("opened", "total")
    )


def document_count_audit(state_lines: DataFrame) -> DataFrame:
    """Compare `document_count` with the size of `casebody.opinions` to find undercounts by court."""
    document_count = col("document_count")
    nested_count = col("nested")
    return (
        with_state_columns(state_lines, "casebody")
        .where(is_record())
        .withColumn(
            "nested", variants.array_length(col("record.casebody"), "$.opinions")
        )
        .groupBy("court")
        .agg(
            count("*").alias("records"),
            F.sum(document_count).alias("counted_docs"),
            F.sum(greatest(document_count, nested_count)).alias("found_docs"),
            count_if(nested_count > document_count).alias("undercounted"),
        )
    )


def opinion_types(state_lines: DataFrame) -> DataFrame:
    """Count state opinions by decade and `type`, with each type's share of the decade total.

    Top-level opinions are used when present, falling back to `casebody.opinions`. Undated records
    have a null decade, and opinions without a type have a null `opinion_type`.
    """
    opinions_schema = "array<struct<type:variant>>"
    top_level = try_variant_get("record.opinions", "$", opinions_schema)
    nested = try_variant_get("record.casebody", "$.opinions", opinions_schema)
    has_top_level = variants.array_length(col("record.opinions")) > 0
    opinions = when(has_top_level, top_level).otherwise(nested)
    decade_total = F.sum("opinions").over(Window.partitionBy("decade"))
    return (
        with_state_columns(state_lines, "casebody")
        .select(when(has_reported_year(), decade()).alias("decade"), inline(opinions))
        .groupBy("decade", variants.non_empty_string(col("type")).alias("opinion_type"))
        .agg(count("*").alias("opinions"))
        .withColumn("share", col("opinions") / decade_total)
    )
