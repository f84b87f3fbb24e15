"""Jobs that land raw records, and normalize and profile the landed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    json_object_keys,
    map_keys,
)

from docketry.functions import json_text, variants
from docketry.operators import aliases, normalize, raw_profiles
from docketry.queries import shared_sql as sql
from docketry.schema import FEDERAL_SOURCE, STATE_SOURCE
from docketry.settings import StateSettings
from docketry.sources import landing
from docketry.sources.api_pages import explode_page_items
from docketry.sources.bulk_tree import validate_bulk_items
from docketry.sources.tables import read_cases, read_lines, read_table
from docketry.storage.parquet_files import save_compacted
from docketry.storage.scratch import new_run_folder

_ALL_LINES = f"""(
    SELECT '{FEDERAL_SOURCE}' AS source, * FROM {sql.parsed_lines("federal_lines")}
    UNION ALL SELECT '{STATE_SOURCE}', * FROM {sql.parsed_lines("state_lines")})"""


def federal_raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the full API page records, tagged with their court, and read the lines back."""
    lines_df = landing.federal_landing_lines(
        explode_page_items(read_table(spark, data_dir, "federal_pages"))
    )
    return _land_and_describe(
        lines_df, court_tag=landing.COURT_TAG, ingested_at=landing.INGESTED_TAG
    )


def state_raw_landing(
    spark: SparkSession, data_dir: str, jurisdiction: str = StateSettings.jurisdiction
) -> DataFrame:
    """Land the full archive records, tagged with source metadata, and read the lines back."""
    items_df = validate_bulk_items(read_table(spark, data_dir, "state_files"))
    return _land_and_describe(
        landing.state_landing_lines(items_df, jurisdiction),
        source_tag=landing.SOURCE_TAG,
        jurisdiction_tag=landing.JURISDICTION_TAG,
        ingested_at=landing.INGESTED_TAG,
    )


def _land_and_describe(lines_df: DataFrame, **tags: str) -> DataFrame:
    """Land lines in a new folder and read back each record with its ID, tags and key count."""
    landing_run = landing.LandingRun(new_run_folder(lines_df.sparkSession, "landing"))
    landing_run.write(lines_df)
    parsed_df = landing.with_text_columns(
        landing.parse_lines(landing_run.lines(), ["id", *tags.values()]),
        case_id=landing.first_present_member(landing.member("id")),
        **{name: landing.member(key) for name, key in tags.items()},
    )
    # json_object_keys is faster but has fixed size limits, so fall back to the parsed entries.
    entries = variants.object_entries(json_text.parse_value(col("line")))
    keys = coalesce(array_distinct(json_object_keys("line")), map_keys(entries))
    return parsed_df.select(
        "case_id",
        *tags,
        array_size(keys).alias("key_count"),
        col("line").alias("record"),
    )


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the landed lines that are not valid JSON objects, each with its rejection reason."""
    rejected_df = landing.rejected_lines(
        landing.union_sources(*read_lines(spark, data_dir))
    )
    return save_compacted(
        rejected_df.select("source", "line_id", "file_name", "reason", "line"),
        new_run_folder(spark, "landing_rejects"),
    )


REJECTED_LINES_SQL = rf"""
    SELECT source, line_id, file_name,
        CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN 'blank'
             WHEN record IS NULL THEN 'invalid_json' ELSE 'not_an_object' END AS reason, line
    FROM {_ALL_LINES} WHERE json_type(record) IS DISTINCT FROM 'OBJECT'"""


def normalize_federal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize landed federal records to the unified schema."""
    return normalize.normalize_federal(read_table(spark, data_dir, "federal_lines"))


FEDERAL_CASES_SQL = f"SELECT {sql.COLUMNS} FROM {sql.FEDERAL_LINE_ROWS}"


def normalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize landed state records to the unified schema, regardless of input structure."""
    return normalize.normalize_state(read_table(spark, data_dir, "state_lines"))


STATE_CASES_SQL = f"SELECT {sql.COLUMNS} FROM {sql.STATE_LINE_ROWS}"


def unified_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the landed records from both sources and union them into one table."""
    return normalize.normalize_landed(*read_lines(spark, data_dir))


LANDED_CASES_SQL = f"SELECT * FROM {sql.LANDED_ROWS}"


def year_month_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct raw date string with the year and month parsed from it."""
    return raw_profiles.raw_date_profile(*read_lines(spark, data_dir))


DATE_FORMATS_SQL = f"""
    WITH dates AS (
        SELECT unnest(json_extract_string(record, ['$.date_created', '$.date_filed'])) AS written
        FROM {sql.line_records("federal_lines")}
        UNION ALL
        SELECT unnest(json_extract_string(record, ['$.decision_date', '$.date']))
        FROM {sql.line_records("state_lines")})
    SELECT date_text, {sql.year_and_month("date_text")}, occurrences
    FROM (SELECT left(written, 10) AS date_text, count(*) AS occurrences
          FROM dates WHERE written IS NOT NULL GROUP BY ALL)"""


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each landing file for comparison across runs."""
    return raw_profiles.batch_summary(*read_lines(spark, data_dir))


BATCH_SUMMARY_SQL = f"""
    SELECT source, file_name, count(*) - count(jurisdiction) AS skipped_lines,
        count(jurisdiction) AS total_records, count(DISTINCT court) AS courts_represented,
        min(year) AS year_min, max(year) AS year_max
    FROM {_ALL_LINES}
    LEFT JOIN (SELECT line_id, {sql.COLUMNS} FROM {sql.FEDERAL_LINE_ROWS}
               UNION ALL SELECT line_id, {sql.COLUMNS} FROM {sql.STATE_LINE_ROWS})
        USING (source, line_id)
    GROUP BY source, file_name"""


def raw_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and JSON types in each source's records to detect schema drift."""
    return raw_profiles.key_profile(*read_lines(spark, data_dir))


KEY_PROFILE_SQL = f"""
    SELECT source, entry.key AS key_name,
        CASE WHEN entry.type = 'VARCHAR' THEN 'string'
             WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
             ELSE lower(entry.type) END AS json_type,
        count(*) AS records, count(*) / max(source_records) AS share
    FROM (SELECT source, record, count(*) OVER (PARTITION BY source) AS source_records
          FROM {_ALL_LINES} WHERE json_type(record) = 'OBJECT'), json_each(record) entry
    GROUP BY ALL"""


def document_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find courts whose documents are undercounted because opinions are nested in `casebody`."""
    return raw_profiles.document_count_audit(read_table(spark, data_dir, "state_lines"))


DOCUMENT_COUNT_AUDIT_SQL = f"""
    SELECT court, count(*) AS records, sum(document_count)::BIGINT AS counted_docs,
        sum(greatest(document_count, in_body))::BIGINT AS found_docs,
        count(*) FILTER (in_body > document_count) AS undercounted
    FROM (SELECT *, json_array_length(record, '$.casebody.opinions')::BIGINT AS in_body
          FROM {sql.STATE_LINE_ROWS})
    GROUP BY court"""


def opinion_types_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count state documents by decade and opinion type, such as majority or dissent."""
    return raw_profiles.opinion_types(read_table(spark, data_dir, "state_lines"))


OPINION_TYPES_SQL = f"""
    SELECT *, opinions / sum(opinions) OVER (PARTITION BY decade) AS share FROM (
        SELECT CASE WHEN year > 1800 THEN (year - year % 10)::BIGINT END AS decade,
            {sql.extract_string("opinion", "type")} AS opinion_type, count(*) AS opinions
        FROM (SELECT year, unnest(if(json_array_length(record, '$.opinions') > 0,
                  json_extract(record, '$.opinions[*]'),
                  json_extract(record, '$.casebody.opinions[*]'))) AS opinion
              FROM {sql.STATE_LINE_ROWS})
        GROUP BY ALL)"""


def court_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each state court's aliases, which the unified table treats as separate courts."""
    return aliases.court_alias_groups(read_table(spark, data_dir, "state_lines"))


COURT_ALIAS_GROUPS_SQL = f"""
    WITH RECURSIVE carried AS (
        SELECT line_id, unnest(list_distinct([
            {sql.extract_string("record", "court.slug")},
            {sql.extract_string("record", "court.name")},
            {sql.extract_string("record", "court")}])) AS label
        FROM {sql.line_records("state_lines")}),
    links AS (
        SELECT DISTINCT a.label, b.label AS other FROM carried a JOIN carried b USING (line_id)),
    reached(label, other) AS (
        SELECT * FROM links
        UNION SELECT r.label, l.other FROM reached r JOIN links l ON r.other = l.label)
    SELECT label, min(other) AS group_label, count(*) AS group_size, records
    FROM reached JOIN (SELECT label, count(*) AS records FROM carried GROUP BY ALL) USING (label)
    GROUP BY label, records"""


def by_merged_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each state court's activity across all of its slugs and names."""
    return aliases.summarize_merged_courts(
        read_cases(spark, data_dir), court_alias_groups(spark, data_dir)
    )


BY_MERGED_COURT_SQL = f"""
    SELECT coalesce(group_label, m.court) AS court, count(DISTINCT m.court) AS labels,
        count(*) AS case_count, sum(document_count)::BIGINT AS total_docs,
        min(year) FILTER (year > 1800) AS first_year, max(year) FILTER (year > 1800) AS last_year
    FROM court_metadata m LEFT JOIN ({COURT_ALIAS_GROUPS_SQL}) ON m.court = label
    WHERE source = '{STATE_SOURCE}' AND m.court <> '' GROUP BY 1"""


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each landing file's arrival delay and flag delays over 24 hours as late."""
    return raw_profiles.landing_delays(*read_lines(spark, data_dir))


LANDING_DELAYS_SQL = f"""
    SELECT source, file_name, count(*) AS line_count, {sql.utc("max(l.landed_at)")} AS landed_at,
        try_strptime(regexp_extract(file_name, '_([0-9]{{8}}_[0-9]{{6}})([^0-9]|$)', 1),
                     '%Y%m%d_%H%M%S') AS run_started_at,
        (floor(epoch(max(l.landed_at))) - epoch(run_started_at)) / 3600 AS delay_hours,
        delay_hours > 24 AS late
    FROM {_ALL_LINES} l GROUP BY source, file_name"""
