"""Listings and summaries of the state bulk archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    octet_length,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from docketry.functions.dates import has_reported_year
from docketry.functions.values import has_text, total
from docketry.operators.lookups import Lookup
from docketry.operators.normalize import with_state_columns
from docketry.operators.ordering import TOP_K_LIMIT, first_rows
from docketry.operators.workspace import Workspace
from docketry.schema import CASE_COLUMNS
from docketry.sources import bulk_tree
from docketry.sources.bulk_tree import PRIMARY_FOLDER, SCAN_ORDER
from docketry.sources.landing import is_record
from docketry.storage.scratch import materialize, materialized

# Status values for folders with and without case files.
READY = "ready"
MISSING = "missing - download and unzip required"


def archive_cases(files: DataFrame) -> DataFrame:
    """Return each record in the unified schema, followed by folder, file_path and item_no."""
    records = with_state_columns(bulk_tree.explode_bulk_items(files)).where(is_record())
    return records.select(*CASE_COLUMNS, *SCAN_ORDER)


def scan_cases(files: DataFrame, *columns: str, limit: int | None = None) -> DataFrame:
    """Return `columns` of the first `limit` cases (all if 0 or None), numbered in `scan_no`."""
    cases = archive_cases(leading_files(files, limit)).select(*SCAN_ORDER, *columns)
    return first_rows(cases, SCAN_ORDER, limit, "scan_no")


def limited_scan_items(files: DataFrame, limit: int, workspace: Workspace) -> DataFrame:
    """Return `validate_bulk_items` rows through record number `limit`, or all if not reached."""
    items = workspace.table(bulk_tree.validate_bulk_items(leading_files(files, limit)))
    records = items.where(isnull("reason")).select(*SCAN_ORDER)
    last = (
        first_rows(records, SCAN_ORDER, limit, "scan_no")
        .where(f"scan_no = {limit}")
        .first()
    )
    if not last:
        return items
    return items.where(
        struct(*SCAN_ORDER) <= struct(*[lit(last[key]) for key in SCAN_ORDER])
    )


def leading_files(files: DataFrame, min_records: int | None) -> DataFrame:
    """Return enough files to cover the first `min_records` records of the scan (all if 0 or None).

    Files are selected by path only, so a trial run never parses the rest of the archive. The
    selection is expanded if it contains too few records.
    """
    if not min_records:
        return files
    case_files = bulk_tree.filter_case_files(files)
    sort_key = struct("folder", "file_path")
    n_files = 2 * min_records
    while n_files <= TOP_K_LIMIT:
        head = (
            case_files.select("folder", "file_path")
            .orderBy("folder", "file_path")
            .limit(n_files)
        )
        count, max_key, max_path = head.agg(
            F.count("*"), F.max(sort_key), F.max("file_path")
        ).first()
        if count < n_files:
            break
        # The file_path filter is logically redundant, but enables Parquet predicate pushdown.
        selected = case_files.where(col("file_path") <= max_path).where(
            sort_key <= struct(*map(lit, max_key))
        )
        if (
            bulk_tree.validate_bulk_items(selected).where(isnull("reason")).count()
            >= min_records
        ):
            return selected
        n_files *= 8
    return files


def file_inventory(files: DataFrame, max_paths: int = 10) -> DataFrame:
    """Return the count, total size and first `max_paths` paths of each folder's case files.

    The primary folder always has a row, so that a missing download is reported.
    """
    case_files = bulk_tree.filter_case_files(files)
    sizes = case_files.groupBy("folder").agg(
        F.count("*").alias("files"), F.sum(octet_length("content")).alias("bytes")
    )
    # Spark applies the limit within each task first, so a large folder is never fully sorted.
    row_number = F.row_number().over(Window.partitionBy("folder").orderBy("file_path"))
    paths = case_files.select("folder", "file_path", row_number.alias("place"))
    primary_folder = files.sparkSession.range(1, numPartitions=1).select(
        lit(PRIMARY_FOLDER).alias("folder")
    )
    return (
        sizes.unionByName(
            paths.where(col("place") <= max_paths), allowMissingColumns=True
        )
        .unionByName(primary_folder, allowMissingColumns=True)
        .groupBy("folder")
        .agg(
            total("files").alias("files_found"),
            total("bytes").alias("total_bytes"),
            sort_array(collect_list("file_path")).alias("file_list"),
        )
        .withColumn("status", when(col("files_found") > 0, READY).otherwise(MISSING))
    )


def volume_summary(files: DataFrame) -> DataFrame:
    """Return summary statistics per folder, including the number of files with no records."""
    # Each file yields one row per record, or a single placeholder row if it has none.
    items = bulk_tree.parse_case_files(files).select(
        "folder", posexplode_outer(array_compact("items")).alias("pos", "line")
    )
    year = when(has_reported_year(), col("year"))
    return (
        with_state_columns(items)
        .groupBy("folder")
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("file_count"),
            count_if(~is_record()).alias("barren_files"),
            count_if(is_record()).alias("record_count"),
            total(when(is_record(), col("document_count"))).alias("total_docs"),
            count_distinct(when(is_record(), col("court"))).alias("court_count"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
        )
    )


@materialized
def repeated_volumes(files: DataFrame) -> DataFrame:
    """Find folders that duplicate cases from an earlier folder in scan order.

    A load stores these `repeated_cases` twice. `repeated_from` is the folder where the most of them
    first appear, and `is_copy` flags a folder with only duplicates. Records with no id are ignored.
    """
    case_folders = (
        archive_cases(files).where(has_text("case_id")).select("case_id", "folder")
    )
    case_folders = materialize(case_folders.distinct())
    originals = (
        case_folders.groupBy("case_id")
        .agg(F.min("folder").alias("original"), F.count("*").alias("folders"))
        .where(col("folders") > 1)
    )
    duplicate_count = when(col("original").isNotNull(), col("count"))
    top_source = F.min(when(duplicate_count > 0, struct(-duplicate_count, "original")))
    return (
        Lookup(originals, "case_id")
        .extend(case_folders)
        .groupBy("folder", nullif("original", "folder").alias("original"))
        .count()
        .groupBy("folder")
        .agg(
            F.sum("count").alias("cases"),
            F.sum(duplicate_count).alias("repeated_cases"),
            top_source["original"].alias("repeated_from"),
        )
        .where(col("repeated_cases") > 0)
        .withColumn("is_copy", col("repeated_cases") == col("cases"))
    )
