"""Jobs that scan and profile the state bulk archive."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import archive
from docketry.queries import shared_sql as sql
from docketry.sources.bulk_tree import bulk_rejects
from docketry.sources.tables import read_table
from docketry.storage.parquet_files import save_compacted
from docketry.storage.scratch import new_run_folder

_SCANNED = f"""(
    SELECT *, row_number() OVER (ORDER BY folder <> 'json', folder, file_path, item_no) AS scan_no
    FROM {sql.ARCHIVE_ROWS})"""


def state_bulk_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every archive record with its file path, position in the file and scan number."""
    scanned_df = archive.scan_cases(
        read_table(spark, data_dir, "state_files"), "case_id"
    )
    return scanned_df.select("file_path", "item_no", "scan_no", "case_id")


SCANNED_RECORDS_SQL = f"SELECT file_path, item_no, scan_no, case_id FROM {_SCANNED}"


def state_scan_limit(
    spark: SparkSession, data_dir: str, limit: int | None = 500
) -> DataFrame:
    """List the first `limit` records in scan order for a trial run. 0 or None means no limit."""
    files_df = read_table(spark, data_dir, "state_files")
    scanned_df = archive.scan_cases(files_df, "case_id", "case_name", limit=limit)
    return scanned_df.select("scan_no", "file_path", "item_no", "case_id", "case_name")


FIRST_RECORDS_SQL = f"""
    SELECT scan_no, file_path, item_no, case_id, case_name FROM {_SCANNED} WHERE scan_no <= 500"""


def state_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the files and items that a load rejects so that they can be fetched again."""
    rejected_df = bulk_rejects(read_table(spark, data_dir, "state_files"))
    return save_compacted(rejected_df, new_run_folder(spark, "bulk_rejects"))


BULK_REJECTS_SQL = f"""
    SELECT file_path, -1 AS item_no,
        CASE WHEN content IS NULL THEN 'unreadable'
             WHEN document IS NULL THEN 'invalid_json'
             WHEN json_type(document) <> 'OBJECT' THEN 'not_a_record'
             ELSE 'bad_cases' END AS reason
    FROM {sql.CASE_FILES} WHERE items IS NULL
    UNION ALL
    SELECT file_path, item_no, 'bad_item'
    FROM {sql.FILE_ITEMS} WHERE json_type(record) IS DISTINCT FROM 'OBJECT'"""


def bulk_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inventory of the case files in each folder before a load."""
    return archive.file_inventory(read_table(spark, data_dir, "state_files"))


FILE_INVENTORY_SQL = f"""
    SELECT folder, count(file_path) AS files_found,
        coalesce(sum(strlen(content)), 0)::BIGINT AS total_bytes,
        coalesce(min(file_path, 10), []) AS file_list,
        if(count(file_path) > 0, '{archive.READY}', '{archive.MISSING}') AS status
    FROM (SELECT folder, file_path, content FROM {sql.CASE_FILES}
          UNION ALL SELECT 'json', NULL, NULL)
    GROUP BY folder"""


def state_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each volume: file count, files without records, and record statistics."""
    return archive.volume_summary(read_table(spark, data_dir, "state_files"))


VOLUME_SUMMARY_SQL = f"""
    SELECT folder, count(DISTINCT file_path) AS file_count,
        count(*) FILTER (item_no IS NULL) AS barren_files, count(item_no) AS record_count,
        coalesce(sum(document_count), 0)::BIGINT AS total_docs,
        count(DISTINCT court) AS court_count,
        min(year) FILTER (year > 1800) AS first_year, max(year) FILTER (year > 1800) AS last_year
    FROM (SELECT folder, file_path FROM {sql.CASE_FILES})
    LEFT JOIN {sql.ARCHIVE_ROWS} USING (folder, file_path)
    GROUP BY folder"""


def repeated_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volumes extracted twice, fully or partially, that would load duplicate records."""
    return archive.repeated_volumes(read_table(spark, data_dir, "state_files"))


DUPLICATE_VOLUMES_SQL = f"""
    SELECT folder, sum(ids)::BIGINT AS cases,
        (sum(ids) FILTER (original < folder))::BIGINT AS repeated_cases,
        first(original ORDER BY ids DESC, original) FILTER (original < folder) AS repeated_from,
        bool_and(original < folder) AS is_copy
    FROM (SELECT folder, original, count(DISTINCT case_id) AS ids
          FROM (SELECT folder, case_id, min(folder) OVER (PARTITION BY case_id) AS original
                FROM {sql.ARCHIVE_ROWS} WHERE case_id <> '')
          GROUP BY ALL)
    GROUP BY folder HAVING bool_or(original < folder)"""
