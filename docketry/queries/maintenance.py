"""Store maintenance queries: upserts, deduplication, history, releases, rollback and backfill."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.operators.normalize import normalize_landed, normalize_state
from docketry.operators.versions import TRACKED_COLUMNS, case_history, field_changes
from docketry.plans import maintenance
from docketry.plans.releases import ReleaseStore
from docketry.plans.rollback import rollback_load
from docketry.queries import shared_sql as sql
from docketry.queries.outputs import create_store
from docketry.schema import (
    CASE_TABLE,
    FEDERAL_SOURCE,
    JURISDICTIONS,
    SOURCES,
    STATE_SOURCE,
)
from docketry.sources.landing import union_sources
from docketry.sources.tables import read_cases, read_lines, read_table
from docketry.storage.parquet_files import save_table
from docketry.storage.scratch import materialize, new_run_folder
from docketry.storage.store import CaseStore

BACKFILLED_KEYS = ("precedential_status", "citation_count", "docket_number")


def federal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest landed version of each federal case into a copy of the store."""
    run_folder = new_run_folder(spark, "merge")
    return maintenance.upsert_federal(
        read_cases(spark, data_dir),
        read_table(spark, data_dir, "federal_lines"),
        target=CaseStore(run_folder / CASE_TABLE),
        rejects=run_folder / "rejects",
    )


MERGED_STORE_SQL = f"""
    WITH winners AS {sql.NEWEST_FEDERAL_ROWS}
    SELECT {sql.COLUMNS}, 'kept' AS merge_action
    FROM court_metadata ANTI JOIN winners USING (source, case_id)
    UNION ALL
    SELECT {sql.COLUMNS},
        if(case_id IN (SELECT case_id FROM court_metadata WHERE source = '{FEDERAL_SOURCE}'),
           'updated', 'inserted')
    FROM winners"""


def state_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new state cases from the archive to a copy of the store and return them."""
    store = create_store(read_cases(spark, data_dir), "extended_store")
    return maintenance.insert_new_state_cases(
        store, read_table(spark, data_dir, "state_files")
    )


UNSEEN_STATE_CASES_SQL = f"""
    SELECT {sql.COLUMNS} FROM {sql.ARCHIVE_ROWS}
    WHERE case_id <> ''
        AND case_id NOT IN (SELECT case_id FROM court_metadata WHERE source = '{STATE_SOURCE}')
    QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY folder, file_path, item_no) = 1"""


def partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the monthly partitions covered by landed state records in a copy of the store."""
    store = create_store(read_cases(spark, data_dir), "refreshed_store")
    batch_df = normalize_state(read_table(spark, data_dir, "state_lines"))
    return maintenance.refresh_partitions(store, batch_df)


REFRESHED_PARTITIONS_SQL = f"""
    SELECT source, year, month, count(*) AS row_count, sum(document_count)::BIGINT AS total_docs,
        refreshed
    FROM (SELECT {sql.COLUMNS}, false AS refreshed FROM court_metadata
          UNION ALL SELECT {sql.COLUMNS}, true FROM {sql.STATE_LINE_ROWS})
    GROUP BY source, year, month, refreshed
    QUALIFY refreshed = max(refreshed) OVER (PARTITION BY source, year, month)"""


def store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store without exact duplicates and return each row's occurrence count."""
    target = CaseStore(new_run_folder(spark, "compacted_store") / CASE_TABLE)
    return maintenance.compact(read_cases(spark, data_dir), target)


DISTINCT_ROWS_SQL = (
    f"SELECT {sql.COLUMNS}, count(*) AS copies FROM court_metadata GROUP BY ALL"
)


def federal_case_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save every version of each federal case with its validity interval (SCD Type 2)."""
    history_df = case_history(read_table(spark, data_dir, "federal_lines"))
    return save_table(history_df, new_run_folder(spark, "case_history"))


CASE_HISTORY_SQL = f"""
    WITH seen AS (
        SELECT *, to_json([court, filing_date, decision_date, case_name])::VARCHAR AS state
        FROM {sql.FEDERAL_LINE_ROWS}
        WHERE case_id <> '' AND {sql.extract_string("record", "_ingested_at")} IS NOT NULL),
    marked AS (
        SELECT *, state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY case_id ORDER BY ingested_at, line_id) AS changed
        FROM seen),
    numbered AS (
        SELECT *, sum(changed::INTEGER)
            OVER (PARTITION BY case_id ORDER BY ingested_at, line_id)::INTEGER AS version_no
        FROM marked)
    SELECT case_id, version_no, court, filing_date, decision_date, case_name,
        min(ingested_at) AS valid_from,
        lead(min(ingested_at)) OVER (PARTITION BY case_id ORDER BY version_no) AS valid_to,
        count(*) AS sightings
    FROM numbered GROUP BY case_id, version_no, court, filing_date, decision_date, case_name"""


def federal_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per field across pulls to show how much an upsert populates or clears."""
    return field_changes(
        materialize(case_history(read_table(spark, data_dir, "federal_lines")))
    )


FIELD_CHANGES_SQL = f"""
    SELECT field,
        CASE WHEN was = '' THEN 'filled' WHEN became = '' THEN 'emptied' ELSE 'altered' END AS kind,
        count(*) AS changes, count(DISTINCT case_id) AS cases
    FROM (SELECT *, lag(became) OVER (PARTITION BY case_id, field ORDER BY version_no) AS was
          FROM (SELECT case_id, version_no, unnest({list(TRACKED_COLUMNS)}) AS field,
                    unnest([coalesce(v, '') FOR v IN [{", ".join(TRACKED_COLUMNS)}]]) AS became
                FROM ({CASE_HISTORY_SQL})))
    WHERE was <> became GROUP BY ALL"""


def dataset_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one valid row per case with full dates, and save rejected rows with a reason."""
    releases = ReleaseStore(new_run_folder(spark, "releases"))
    releases.publish(read_cases(spark, data_dir))
    return releases.store().read()


def _expand_date_sql(date_expr: str) -> str:
    candidates = [
        sql.parse_iso_date(f"({date_expr} || '{suffix}')")
        for suffix in ("", "-01", "-01-01")
    ]
    return f"coalesce({', '.join(candidates)})"


RELEASED_ROWS_SQL = f"""
    SELECT {sql.COLUMNS} FROM (
        SELECT * REPLACE (filed::VARCHAR AS filing_date, decided::VARCHAR AS decision_date,
                          year(filed)::INTEGER AS year, month(filed)::INTEGER AS month)
        FROM (SELECT *, {_expand_date_sql("filing_date")} AS filed,
                  {_expand_date_sql("decision_date")} AS decided FROM court_metadata))
    WHERE case_id <> '' AND court IS NOT NULL AND document_count >= 1
        AND jurisdiction IN {JURISDICTIONS} AND source IN {SOURCES}
    GROUP BY {sql.COLUMNS}
    QUALIFY row_number()
        OVER (PARTITION BY source, case_id ORDER BY count(*) DESC, {sql.COLUMNS}) = 1"""


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files into a copy of the store, then roll back each source's last load."""
    landed_dfs = read_lines(spark, data_dir)
    store = create_store(
        read_cases(spark, data_dir).union(normalize_landed(*landed_dfs)), "rollback"
    )
    for source, lines_df in zip(SOURCES, landed_dfs):
        last_load = lines_df.select(F.max("file_name")).first()[0]
        if last_load is not None:
            rollback_load(store, source, last_load, lines_df)
    return store.read()


STORE_AFTER_ROLLBACK_SQL = f"""
    SELECT {sql.COLUMNS} FROM court_metadata
    UNION ALL SELECT {sql.COLUMNS} FROM {sql.FEDERAL_LINE_ROWS}
        WHERE file_name < (SELECT max(file_name) FROM federal_lines)
    UNION ALL SELECT {sql.COLUMNS} FROM {sql.STATE_LINE_ROWS}
        WHERE file_name < (SELECT max(file_name) FROM state_lines)"""


def store_field_backfill(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = BACKFILLED_KEYS
) -> DataFrame:
    """Write a copy of the store with `keys` backfilled as new columns from the landed records."""
    lines_df = union_sources(*read_lines(spark, data_dir))
    target = CaseStore(new_run_folder(spark, "widened_store") / CASE_TABLE)
    return maintenance.backfill_fields(
        read_cases(spark, data_dir), lines_df, keys, target
    )


_BACKFILLED = ", ".join(f"record ->> '$.{key}' AS {key}" for key in BACKFILLED_KEYS)
BACKFILLED_STORE_SQL = f"""
    WITH records AS (
        SELECT source, case_id, line_id, record FROM {sql.FEDERAL_LINE_ROWS}
        UNION ALL SELECT source, case_id, line_id, record FROM {sql.STATE_LINE_ROWS}),
    newest AS (
        SELECT *, record ->> '$._ingested_at' AS ingested_at FROM records WHERE case_id <> ''
        QUALIFY row_number() OVER (PARTITION BY source, case_id {sql.NEWEST_FIRST}) = 1)
    SELECT {sql.COLUMNS}, {_BACKFILLED}, record IS NOT NULL AS backfilled
    FROM court_metadata LEFT JOIN newest USING (source, case_id)"""
