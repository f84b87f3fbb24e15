"""State source: an extracted archive of JSON case files.

Case files match `json/*.json` or `vol*/json/*.json`. Each contains one record, an array of records
or `{"cases": [...]}`. The archive is represented as rows of (file_path, modified_at, content).
"""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    posexplode_outer,
    substring_index,
    try_validate_utf8,
    when,
)

from docketry.functions import json_text, variants
from docketry.sources.landing import is_record, parse_lines
from docketry.sources.plain_files import list_files, read_files
from docketry.sources.tables import (
    FILES_SCHEMA,
    create_empty_df,
    skip_stream_metadata_lookup,
    stream_reader,
)
from docketry.storage.files import Folder
from docketry.storage.scratch import materialize

log = logging.getLogger(__name__)

PRIMARY_FOLDER = "json"
CASE_FOLDERS = (PRIMARY_FOLDER, "vol*/json")

# "json" sorts before every "vol...". Sort by folder first, because sorting by the full path would
# put "vol2-copy/" before "vol2/".
SCAN_ORDER = ("folder", "file_path", "item_no")

_CASE_FILE_PATTERN = r"\A(vol[^/]*/)?json/[^/]*\.json\z"
_HIDDEN_FILE_PATTERN = r"/[_.][^/]*\z"
_ARCHIVE_METADATA_KEY = "docketry.archive"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_bulk_tree(root: Folder) -> DataFrame:
    """Read the case files from an archive directory. A missing archive only logs a warning.

    Files are listed and read on the executors through PyArrow filesystems, because Spark's file
    scans skip empty files and names that start with '_' or '.'. Files that are unreadable or not
    valid UTF-8 have null content.
    """
    if not any(root.count(pattern) for pattern in CASE_FOLDERS):
        log.warning(
            "No json/ folder under %s: download and unzip the bulk archive first", root
        )
        return create_empty_df(root.spark, FILES_SCHEMA)
    listing_df = materialize(_list_case_files(root))
    counts = (
        filter_case_files(listing_df)
        .select(count_distinct("folder"), count("*"))
        .first()
    )
    log.info("Found %d volumes with %d case files under %s", *counts, root)
    return read_listed_files(root, listing_df)


def read_listed_files(root: Folder, listing_df: DataFrame) -> DataFrame:
    """Read the archive files in `listing_df` and decode their content as UTF-8."""
    return (
        read_files(root, listing_df)
        .withColumn("content", _decoded_content())
        .drop("size")
    )


def stream_bulk_tree(root: Folder) -> DataFrame:
    """Read the case files as a stream. Extract new volumes elsewhere, then move them into `root`.

    Spark's file source skips empty files and names that start with '_' or '.'. The archive path is
    therefore stored in column metadata (see `get_stream_archive_path`), so that a load can find
    those files with `list_stream_skipped_files`.
    """

    def read_stream(pattern: str) -> DataFrame:
        # Braces turn even a literal name into a glob, so the path does not have to exist yet.
        path_glob = f"{root.pattern}/{{{pattern}}}"
        reader = stream_reader(root.spark)
        return reader.load(
            path_glob, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
        ).select(
            substring_index("path", "/", -pattern.count("/") - 2).alias("file_path"),
            col("modificationTime").alias("modified_at"),
            _decoded_content().alias("content"),
        )

    with skip_stream_metadata_lookup(root.spark):
        files_df = reduce(DataFrame.union, map(read_stream, CASE_FOLDERS))
    # Spark does not skip every hidden file. Filter out the rest to avoid loading them twice.
    visible_files_df = files_df.where(~col("file_path").rlike(_HIDDEN_FILE_PATTERN))
    return visible_files_df.withMetadata(
        "file_path", {_ARCHIVE_METADATA_KEY: root.path}
    )


def get_stream_archive_path(files_df: DataFrame) -> str | None:
    """Return the archive path if `files_df` comes from `stream_bulk_tree`, otherwise None."""
    return files_df.schema["file_path"].metadata.get(_ARCHIVE_METADATA_KEY)


def list_stream_skipped_files(root: Folder) -> DataFrame:
    """List the hidden and empty case files that `stream_bulk_tree` skips."""
    return _list_case_files(root).where(
        col("file_path").rlike(_HIDDEN_FILE_PATTERN) | expr("size = 0")
    )


def filter_case_files(files_df: DataFrame) -> DataFrame:
    """Filter to case files and add `folder`, the first segment of each path."""
    return files_df.where(col("file_path").rlike(_CASE_FILE_PATTERN)).withColumn(
        "folder", substring_index("file_path", "/", 1)
    )


def parse_case_files(files_df: DataFrame) -> DataFrame:
    """Return the case files with `items`, an array of candidate records as JSON strings.

    If `is_list` is true, `items` holds the list elements, with non-objects replaced by null, and is
    itself null if the file is malformed. Otherwise the whole content is the only item. It is not
    validated here, so that a typical single-record file is parsed only once, downstream.
    """
    content = col("content")
    is_array = content.rlike(r"\A\s*\[")
    has_cases = json_text.may_have_key(content, "cases")
    has_cases &= json_text.parse_object(content, ["cases"])["cases"].isNotNull()
    elements = when(is_array, json_text.parse_array("content"))
    elements = json_text.nullify_non_objects(
        elements.otherwise(json_text.items_under("content", "cases"))
    )
    items = when(col("is_list"), elements).otherwise(array(content))
    is_list = (is_array | has_cases).eqNullSafe(True)
    classified_df = json_text.with_parsed_columns(
        filter_case_files(files_df), is_list=is_list
    )
    return json_text.with_parsed_columns(classified_df, items=items)


def explode_bulk_items(files_df: DataFrame) -> DataFrame:
    """Explode case files into one row per item (text in `line`) and one per malformed list.

    Parse the result like landed lines, then call `with_reject_reason` to classify the failures.
    """
    reason = when(col("items").isNull(), _file_reject_reason(col("content"))).otherwise(
        "bad_item"
    )
    return (
        parse_case_files(files_df)
        .where(~array_size("items").eqNullSafe(0))
        .select(
            "folder",
            "file_path",
            when(col("is_list"), reason).alias("list_fault"),
            "items",
        )
        .select("*", posexplode_outer("items").alias("item_no", "line"))
        .drop("items")
    )


def with_reject_reason(parsed_items_df: DataFrame) -> DataFrame:
    """Add the reject `reason` for each parsed item, which is null for valid records.

    An invalid list element gets 'bad_item'. A rejected file gets 'unreadable', 'invalid_json',
    'not_a_record' or 'bad_cases', and `item_no` -1.
    """
    reason = when(
        ~is_record(), coalesce("list_fault", _file_reject_reason(col("line")))
    )
    is_item = is_record() | (col("list_fault") == "bad_item")
    item_no = when(is_item, col("item_no")).otherwise(-1)
    return parsed_items_df.withColumns({"reason": reason, "item_no": item_no})


def validate_bulk_items(files_df: DataFrame) -> DataFrame:
    """Return all records and rejected items or files as (folder, file_path, item_no, reason, line)."""
    validated_df = with_reject_reason(parse_lines(explode_bulk_items(files_df)))
    return validated_df.select(*SCAN_ORDER, "reason", "line")


def bulk_rejects(files_df: DataFrame) -> DataFrame:
    """Return the rejected files and items as (file_path, item_no, reason)."""
    rejected_df = validate_bulk_items(files_df).where(col("reason").isNotNull())
    return rejected_df.select("file_path", "item_no", "reason")


def _list_case_files(root: Folder) -> DataFrame:
    folders = [
        PRIMARY_FOLDER,
        *(f"{name}/{PRIMARY_FOLDER}" for name in root.names("vol*")),
    ]
    return list_files(root, folders, ".json")


def _decoded_content() -> Column:
    return try_validate_utf8(col("content").cast("string"))


def _file_reject_reason(content: Column) -> Column:
    document = json_text.parse_value(content)
    return (
        when(content.isNull(), "unreadable")
        .when(document.isNull(), "invalid_json")
        .when(variants.is_object(document), "bad_cases")
        .otherwise("not_a_record")
    )
