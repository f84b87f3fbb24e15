"""Data quality checks for the case store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import aliases, normalize, quality, repeats, validation
from docketry.plans import maintenance, verification
from docketry.queries import shared_sql as sql
from docketry.queries.outputs import get_input_store
from docketry.schema import (
    CASE_COLUMNS,
    CASE_TABLE,
    FEDERAL_SOURCE,
    JURISDICTIONS,
    REQUIRED_COLUMNS,
    SOURCES,
    STATE_SOURCE,
)
from docketry.sources.tables import find_table, read_cases, read_lines
from docketry.storage.scratch import new_run_folder


def verify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that loads persisted by logging the first records and summarizing the store."""
    return verification.verify(
        verification.read_or_warn(get_input_store(spark, data_dir))
    )


STORE_SUMMARY_SQL = """
    SELECT 'total_records' AS metric, '' AS item, count(*) AS amount FROM court_metadata
    UNION ALL SELECT 'courts_represented', '', count(DISTINCT court) FROM court_metadata
    UNION ALL SELECT 'year_min', '', min(year) FROM court_metadata
    UNION ALL SELECT 'year_max', '', max(year) FROM court_metadata
    UNION ALL SELECT 'source', source, count(*) FROM court_metadata GROUP BY ALL
    UNION ALL SELECT 'jurisdiction', jurisdiction, count(*) FROM court_metadata GROUP BY ALL"""

_VALIDATED_TABLES = (CASE_TABLE, "federal_pages", "state_files")


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store and both raw inputs for required columns. Only the store should pass."""
    paths = {
        name: find_table(spark, data_dir, name).pattern for name in _VALIDATED_TABLES
    }
    result_dfs = [
        validation.validate_schema(spark.read.parquet(path), name)
        for name, path in paths.items()
    ]
    return reduce(DataFrame.union, result_dfs)


SCHEMA_VALIDITY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, len(lacking) = 0 AS valid,
            lacking AS missing_required_cols, (SELECT count(*) FROM {name}) AS row_count
        FROM (SELECT [needed FOR needed IN {list(REQUIRED_COLUMNS)}
                      IF NOT list_contains(present, needed)] AS lacking
              FROM (SELECT list(column_name) AS present FROM (DESCRIBE {name})))"""
    for name in _VALIDATED_TABLES
)


def null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each case column. Empty strings do not count as null."""
    return validation.null_rates(read_cases(spark, data_dir))


NULL_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{field}' AS field, avg(({field} IS NULL)::INTEGER) AS null_rate FROM court_metadata"
    for field in CASE_COLUMNS
)


def dictionary_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine the rows that violate each data dictionary rule."""
    quarantine_folder = new_run_folder(spark, "quarantine")
    return maintenance.check_dictionary_rules(
        read_cases(spark, data_dir), quarantine_folder
    )


RULE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT source, '{rule}' AS rule_name, count(*) AS checked,
            count(*) FILTER ({failure_condition}) AS failed
        FROM (SELECT *, count(*) OVER (PARTITION BY source, case_id) AS key_rows
              FROM court_metadata)
        GROUP BY source"""
    for rule, failure_condition in {
        "case_id_present": "case_id = ''",
        "case_id_unique": "case_id <> '' AND key_rows > 1",
        "court_present": "court IS NULL",
        "jurisdiction_known": f"jurisdiction NOT IN {JURISDICTIONS}",
        "source_known": f"source NOT IN {SOURCES}",
        **{
            f"{date_col}_valid": f"{date_col} IS NOT NULL AND {sql.parse_iso_date(date_col)} IS NULL"
            for date_col in ("filing_date", "decision_date")
        },
        "document_count_positive": "document_count < 1",
        "month_in_range": "month NOT BETWEEN 1 AND 12",
    }.items()
)


def partial_date_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with YYYY-MM dates expanded to YYYY-MM-01."""
    return normalize.expand_partial_dates(read_cases(spark, data_dir))


EXPANDED_DATES_SQL = r"""
    SELECT * REPLACE (
        regexp_replace(filing_date, '^([0-9]{4}-[0-9]{2})$', '\1-01') AS filing_date,
        regexp_replace(decision_date, '^([0-9]{4}-[0-9]{2})$', '\1-01') AS decision_date)
    FROM court_metadata"""


def completeness_by_court_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute field completeness by court and decade."""
    return quality.completeness_by_court_decade(read_cases(spark, data_dir))


COMPLETENESS_BY_COURT_DECADE_SQL = f"""
    SELECT source, court, CASE WHEN year > 1800 THEN (year - year % 10)::BIGINT END AS decade,
        count(*) AS total_records,
        count(*) FILTER ({sql.missing("case_id")}) AS missing_case_id,
        count(*) FILTER ({sql.missing("decision_date")}) AS missing_decision_date,
        count(*) FILTER ({sql.missing("case_name")}) AS missing_case_name,
        count(*) FILTER (whole) AS complete_records, avg(whole::INTEGER) AS complete_share
    FROM (SELECT *, NOT ({" OR ".join(map(sql.missing, CASE_COLUMNS))}) AS whole
          FROM court_metadata)
    GROUP BY ALL"""


def date_precision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored dates by precision, as partial or malformed dates pass completeness checks."""
    return quality.date_precision_profile(read_cases(spark, data_dir))


DATE_PRECISION_PROFILE_SQL = f"""
    WITH dates AS (
        SELECT source, 'filing_date' AS field, filing_date AS written FROM court_metadata
        UNION ALL SELECT source, 'decision_date', decision_date FROM court_metadata),
    kinds AS (
        SELECT source, field, CASE
            WHEN {sql.missing("written")} THEN 'missing'
            WHEN {sql.parse_iso_date("written")} IS NOT NULL THEN 'day'
            WHEN {sql.parse_iso_date("(written || '-01')")} IS NOT NULL THEN 'month'
            WHEN {sql.parse_iso_date("(written || '-01-01')")} IS NOT NULL THEN 'year'
            ELSE 'malformed' END AS date_kind, count(*) AS records
        FROM dates GROUP BY ALL)
    SELECT *, records / sum(records) OVER (PARTITION BY source, field) AS share FROM kinds"""


def repeated_case_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate case keys and the fields that differ between their rows."""
    return repeats.summarize_duplicates(read_cases(spark, data_dir))


_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{field}]) > 1 THEN '{field}' END"
    for field in CASE_COLUMNS
)

DUPLICATE_CASE_KEYS_SQL = f"""
    SELECT source, case_id, count(*) AS row_count,
        count(DISTINCT ({sql.COLUMNS})) AS variant_count,
        concat_ws(',', {_DIFFERING_FIELDS}) AS differing_fields
    FROM court_metadata WHERE case_id <> '' GROUP BY source, case_id HAVING count(*) > 1"""


def cross_source_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List case IDs that appear in both the federal and state sources."""
    return quality.cross_source_id_overlap(read_cases(spark, data_dir))


CROSS_SOURCE_ID_OVERLAP_SQL = f"""
    SELECT case_id, federal_rows, state_rows
    FROM (SELECT case_id, count(*) AS federal_rows FROM court_metadata
          WHERE source = '{FEDERAL_SOURCE}' GROUP BY ALL)
    JOIN (SELECT case_id, count(*) AS state_rows FROM court_metadata
          WHERE source = '{STATE_SOURCE}' GROUP BY ALL) USING (case_id)
    WHERE case_id <> ''"""


def court_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List court labels that differ from the most common spelling only in case or padding."""
    return aliases.label_variants(read_cases(spark, data_dir))


LABEL_VARIANTS_SQL = """
    WITH spellings AS (
        SELECT source, court, lower(trim(court, ' ')) AS folded, count(*) AS case_count
        FROM court_metadata WHERE court <> '' GROUP BY ALL)
    SELECT source, court, case_count, usual_label
    FROM spellings JOIN (
        SELECT source, folded, first(court ORDER BY case_count DESC, court) AS usual_label
        FROM spellings GROUP BY ALL) USING (source, folded)
    WHERE court <> usual_label"""


def landing_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each landed case exists in the store with matching values."""
    landed_df = normalize.normalize_landed(*read_lines(spark, data_dir))
    return quality.reconcile(landed_df, read_cases(spark, data_dir))


_ROW_MATCH_CONDITION = " AND ".join(
    f"m.{field} IS NOT DISTINCT FROM l.{field}" for field in CASE_COLUMNS
)

RECONCILIATION_SQL = f"""
    SELECT source, case_id, count(*) AS landed_rows, max(stored) AS stored_rows,
        CASE WHEN max(stored) = 0 THEN 'not_stored'
             WHEN bool_and(is_found) THEN 'matched' ELSE 'differs' END AS status
    FROM (SELECT source, case_id,
              (SELECT count(*) FROM court_metadata m
               WHERE m.source = l.source AND m.case_id = l.case_id) AS stored,
              EXISTS (SELECT 1 FROM court_metadata m WHERE {_ROW_MATCH_CONDITION}) AS is_found
          FROM {sql.LANDED_ROWS} l WHERE case_id <> '')
    GROUP BY source, case_id"""
