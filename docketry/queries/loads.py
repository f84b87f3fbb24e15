"""Jobs that ingest the raw sources into empty sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from docketry.operators import reports
from docketry.plans import audit, ingest, modes, resumable_load
from docketry.plans.verification import read_or_warn
from docketry.queries import shared_sql as sql
from docketry.queries.archive import BULK_REJECTS_SQL
from docketry.queries.outputs import create_warehouse, build_storage_settings
from docketry.queries.reports import ANALYTICS_RUN_SQL
from docketry.schema import (
    CASE_COLUMNS,
    CASE_TABLE,
    FEDERAL_SOURCE,
    SOURCES,
    STATE_SOURCE,
)
from docketry.settings import FederalSettings, Settings, StateSettings
from docketry.sources.tables import find_table, read_lines, read_table
from docketry.storage.scratch import new_run_folder
from docketry.storage.store import CaseStore
from docketry.storage.warehouse import Warehouse


def federal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged API pages into every sink and return the stored rows."""
    warehouse = create_warehouse(spark, "federal_load")
    ingest.ingest_federal(read_table(spark, data_dir, "federal_pages"), warehouse)
    return read_or_warn(warehouse.store)


PAGE_CASES_SQL = f"SELECT {sql.COLUMNS} FROM {sql.PAGE_ROWS}"


def state_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bulk archive into every sink and return the stored rows."""
    warehouse = create_warehouse(spark, "state_load")
    ingest.ingest_state(read_table(spark, data_dir, "state_files"), warehouse)
    return read_or_warn(warehouse.store)


ARCHIVE_CASES_SQL = f"SELECT {sql.COLUMNS} FROM {sql.ARCHIVE_ROWS}"


def full_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources into shared sinks and count the records per source and sink."""
    warehouse = create_warehouse(spark, "full_load")
    ingest.ingest_federal(read_table(spark, data_dir, "federal_pages"), warehouse)
    ingest.ingest_state(read_table(spark, data_dir, "state_files"), warehouse)
    return ingest.count_output_records(warehouse)


RECORDS_PER_OUTPUT_SQL = f"""
    SELECT source, sink, row_count, if(sink = 'landing', NULL, documents) AS total_docs
    FROM (SELECT source, unnest({list(ingest.SINKS)}) AS sink, count(jurisdiction) AS row_count,
              coalesce(sum(document_count), 0)::BIGINT AS documents
          FROM (SELECT unnest({list(SOURCES)}) AS source) LEFT JOIN {sql.LOADED_ROWS} USING (source)
          GROUP BY source)"""


def ingest_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run modes `full`, `verify` and `spark` from a settings file; return the coverage report."""
    run_dir = new_run_folder(spark, "modes")
    initial_settings = Settings(
        storage=build_storage_settings(run_dir),
        federal=FederalSettings(
            pages=find_table(spark, data_dir, "federal_pages").path
        ),
        state=StateSettings(files=find_table(spark, data_dir, "state_files").path),
    )
    run_dir.create_file("settings.json", initial_settings.to_json())
    settings = modes.load_settings(spark, f"{run_dir}/settings.json")

    modes.run_mode(spark, "full", settings)
    if modes.run_mode(spark, "verify", settings)["total_records"]:
        return modes.run_mode(spark, "spark", settings)["coverage_comparison"]
    empty_df = read_or_warn(Warehouse(spark, settings.storage).store)
    return reports.coverage_comparison(reports.to_case_counts(empty_df))


LOADED_COVERAGE_SQL = sql.coverage_report(sql.LOADED_ROWS)


def ingest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the federal load twice and count rows per month in the store and the SQL table.

    The rerun is idempotent for the store, while the append-only table keeps rows from both runs.
    """
    warehouse = create_warehouse(spark, "repeated_load", rerun="replace")
    responses_df = read_table(spark, data_dir, "federal_pages")
    ingest.ingest_federal(responses_df, warehouse)
    ingest.ingest_federal(responses_df, warehouse)

    cases_df = read_or_warn(warehouse.store).withColumn("in_store", lit(True))
    if warehouse.table.exists():
        cases_df = cases_df.unionByName(
            warehouse.table.read().withColumn("in_store", lit(False))
        )
    return cases_df.groupBy("year", "month").agg(
        count_if("in_store").alias("store_rows"),
        count_if(~col("in_store")).alias("table_rows"),
    )


ROWS_AFTER_RERUN_SQL = f"""
    SELECT year, month, count(*) AS store_rows, 2 * count(*) AS table_rows
    FROM {sql.PAGE_ROWS} GROUP BY ALL"""


def state_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half the archive's folders, stop, resume twice, and return the stored rows.

    The first resumed run loads the remaining folders, and the second is a no-op.
    """
    store = CaseStore(new_run_folder(spark, "resumed_load") / CASE_TABLE)
    files_df = read_table(spark, data_dir, "state_files")
    resumable_load.load_pending_folders(files_df, store, steps=2, stop_after=1)
    resumable_load.load_pending_folders(files_df, store, steps=1)
    resumable_load.load_pending_folders(files_df, store, steps=1)
    return read_or_warn(store)


def landing_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new store using only the landed lines from both sources and return its rows."""
    run_dir = new_run_folder(spark, "replay")
    store = CaseStore(run_dir / CASE_TABLE)
    ingest.replay_landing(*read_lines(spark, data_dir), store, run_dir / "rejects")
    return store.read()


REPLAYED_STORE_SQL = f"SELECT * FROM {sql.LANDED_ROWS}"


def run_audit_log(
    spark: SparkSession,
    data_dir: str,
    federal_label: str = "federal_nightly",
    state_label: str = "state_nightly",
) -> DataFrame:
    """Load both sources, write the reports, and return the counts from the run's audit log."""
    run_log = audit.run_audited(
        read_table(spark, data_dir, "federal_pages"),
        read_table(spark, data_dir, "state_files"),
        create_warehouse(spark, "audited_run"),
        federal_label,
        state_label,
    )
    return run_log.read().select("event", "subject", "amount")


RUN_LOG_SQL = f"""
    WITH court_metadata AS MATERIALIZED {sql.LOADED_ROWS}
    SELECT 'court' AS event, court AS subject, coalesce(sum(len(results)), 0)::BIGINT AS amount
    FROM {sql.RESPONSES} GROUP BY court
    UNION ALL SELECT 'volumes', '', count(DISTINCT folder) FROM {sql.CASE_FILES}
    UNION ALL SELECT 'folder', folder, count(*) FROM {sql.CASE_FILES} GROUP BY folder
    UNION ALL SELECT 'skipped', file_path, count(*) FROM ({BULK_REJECTS_SQL}) GROUP BY file_path
    UNION ALL SELECT unnest(['landed', 'stored', 'exported']), label, count(jurisdiction)
        FROM (VALUES ('{FEDERAL_SOURCE}', 'federal_nightly'), ('{STATE_SOURCE}', 'state_nightly'))
            AS loads(source, label) LEFT JOIN court_metadata USING (source) GROUP BY label
    UNION ALL FROM (
        SELECT 'column', unnest({list(CASE_COLUMNS)}), unnest(range(1, 11))
        UNION ALL SELECT 'report', result_name, row_count FROM ({ANALYTICS_RUN_SQL})
    ) WHERE EXISTS (FROM court_metadata)"""
