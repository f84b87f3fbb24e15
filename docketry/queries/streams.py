"""Structured Streaming jobs that run until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.pull_health import WATCHED_FIELDS
from docketry.plans.verification import read_or_warn
from docketry.queries import shared_sql as sql
from docketry.schema import CASE_TABLE
from docketry.sources.tables import read_cases, stream_table
from docketry.storage.scratch import new_run_folder
from docketry.storage.store import CaseStore
from docketry.streaming import cases, ingest, monitors


def stream_federal_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the federal lines into a new store and return its contents."""
    run_folder = new_run_folder(spark, "federal_stream")
    store = CaseStore(run_folder / CASE_TABLE)
    lines_df = stream_table(spark, data_dir, "federal_lines")
    query = ingest.start_federal_ingest(
        lines_df, store, run_folder / "rejects", run_folder / "checkpoint"
    )
    query.awaitTermination()
    return read_or_warn(store)


STREAMED_FEDERAL_CASES_SQL = f"SELECT {sql.COLUMNS} FROM {sql.FEDERAL_LINE_ROWS}"


def stream_state_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the state bulk files into a new store and return its contents."""
    run_folder = new_run_folder(spark, "state_stream")
    store = CaseStore(run_folder / CASE_TABLE)
    files_df = stream_table(spark, data_dir, "state_files")
    query = ingest.start_state_ingest(
        files_df, store, run_folder / "rejects", run_folder / "checkpoint"
    )
    query.awaitTermination()
    return read_or_warn(store)


STREAMED_STATE_CASES_SQL = f"SELECT {sql.COLUMNS} FROM {sql.ARCHIVE_ROWS}"


def stream_federal_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert of the federal lines and return the latest version of each case."""
    current_cases = cases.CurrentFederalCases(new_run_folder(spark, "current_cases"))
    current_cases.start(
        stream_table(spark, data_dir, "federal_lines")
    ).awaitTermination()
    return current_cases.read()


CURRENT_CASES_SQL = (
    f"SELECT {sql.COLUMNS}, line_id, sightings FROM {sql.NEWEST_FEDERAL_ROWS}"
)


def stream_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both landing feeds and return the keys of cases not yet in the store."""
    new_cases = cases.NewCases(new_run_folder(spark, "new_cases"))
    new_cases.start(
        stream_table(spark, data_dir, "federal_lines"),
        stream_table(spark, data_dir, "state_lines"),
        read_cases(spark, data_dir),
    ).awaitTermination()
    return new_cases.read()


NEW_CASES_SQL = f"""
    SELECT source, case_id FROM {sql.LANDED_ROWS} WHERE case_id <> ''
    EXCEPT SELECT source, case_id FROM court_metadata"""


def stream_court_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored rows and return the final per-court activity metrics."""
    monitor = monitors.court_activity_monitor(new_run_folder(spark, "court_activity"))
    monitor.start(stream_table(spark, data_dir, CASE_TABLE)).awaitTermination()
    return monitor.read()


COURT_ACTIVITY_SQL = """
    SELECT court, jurisdiction, count(*) AS case_count, sum(document_count)::BIGINT AS total_docs,
        min(year) FILTER (year > 1800) AS first_year, max(year) FILTER (year > 1800) AS last_year
    FROM court_metadata GROUP BY ALL"""


def stream_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the federal lines and return the final daily completeness metrics."""
    monitor = monitors.completeness_monitor(new_run_folder(spark, "daily_completeness"))
    monitor.start(stream_table(spark, data_dir, "federal_lines")).awaitTermination()
    return monitor.read()


DAILY_COMPLETENESS_SQL = f"""
    SELECT ingest_day, field, count(*) AS total_records, count(*) FILTER (gap) AS null_count,
        avg((NOT gap)::INTEGER) AS complete_share
    FROM (SELECT coalesce(left({sql.extract_string("record", "_ingested_at")}, 10), '') AS ingest_day,
              unnest({list(WATCHED_FIELDS)}) AS field,
              unnest([{", ".join(map(sql.missing, WATCHED_FIELDS))}]) AS gap
          FROM {sql.FEDERAL_LINE_ROWS})
    GROUP BY ALL"""


def stream_fetch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the API responses and return the final hourly fetch metrics per court."""
    monitor = monitors.fetch_rate_monitor(new_run_folder(spark, "fetch_rate"))
    monitor.start(stream_table(spark, data_dir, "federal_pages")).awaitTermination()
    return monitor.read()


FETCH_RATE_SQL = f"""
    SELECT date_trunc('hour', {sql.utc("fetched_at")}) AS hour_start, court,
        count(*) AS responses, count(results) AS pages,
        count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status IS NULL) AS timeouts,
        count(*) FILTER (status <> 429 AND results IS NULL) AS failures,
        coalesce(sum(len(results)), 0)::BIGINT AS records
    FROM {sql.RESPONSES} GROUP BY ALL"""
