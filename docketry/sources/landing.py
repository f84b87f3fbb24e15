"""Landing files: complete raw records with provenance tags, stored as JSON Lines.

All downstream data can be rebuilt from these files without fetching or extracting it again.
"""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get_json_object,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from docketry.functions import json_text, variants
from docketry.functions.evaluation import with_columns_evaluated_once
from docketry.operators.workspace import Workspace
from docketry.schema import FEDERAL_SOURCE, STATE_SOURCE
from docketry.sources.tables import (
    LINES_SCHEMA,
    create_empty_df,
    skip_stream_metadata_lookup,
    stream_reader,
)
from docketry.storage.files import Folder

# The provenance keys that a load adds to each record.
COURT_TAG = "_source_court"
SOURCE_TAG = "_source"
JURISDICTION_TAG = "_jurisdiction"
INGESTED_TAG = "_ingested_at"

_RECORDS_PARTITION = "kind=records"
_LANDING_GLOBS = (f"*/{_RECORDS_PARTITION}", "*.jsonl")
_REPLACE_MARKER = "_replacing"


def federal_landing_lines(items_df: DataFrame) -> DataFrame:
    """Convert `explode_page_items` output to landing lines.

    Records do not include a court, so each is tagged with the court from its request.
    """
    return _landing_lines(items_df, {COURT_TAG: col("court")}, origin="response_id")


def state_landing_lines(items_df: DataFrame, jurisdiction: str) -> DataFrame:
    """Convert `validate_bulk_items` output to landing lines for the state `jurisdiction`."""
    tags = {SOURCE_TAG: lit(STATE_SOURCE), JURISDICTION_TAG: lit(jurisdiction)}
    return _landing_lines(items_df, tags, origin="file_path")


def _landing_lines(
    items_df: DataFrame, tags: dict[str, Column], origin: str
) -> DataFrame:
    """Return (line, reason), where `line` is the tagged record or the reject's origin as JSON."""
    # Use one UTC timestamp for the whole load so that task retries write identical lines.
    load_time = lit(f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%f}")
    tagged_json = json_text.upsert_json_keys("line", tags | {INGESTED_TAG: load_time})
    reject_json = to_json(struct(origin, "item_no", "reason"))
    line = when(col("reason").isNull(), tagged_json).otherwise(reject_json)
    return items_df.select(line.alias("line"), "reason")


class LandingRun:
    """The landing output of a single run: its records and one JSON line per rejected input."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, lines_df: DataFrame) -> int:
        """Write records and rejects in a single pass over the source; return the record count."""
        observation = Observation()
        lines_df = lines_df.observe(
            observation, count_if(isnull("reason")).alias("records")
        )
        kind = when(col("reason").isNull(), "records").otherwise("rejects")
        lines_df.select("line", kind.alias("kind")).write.partitionBy("kind").text(
            self.folder.path
        )
        return observation.get["records"]

    def mark_replacing(self, partition_columns: Sequence[str]) -> None:
        """Write a marker telling replays that this run overwrites the partitions it has rows for."""
        marker_folder = self.folder.parent / _REPLACE_MARKER
        marker_folder.create_file(self.folder.name, " ".join(partition_columns))

    def lines(self) -> DataFrame:
        """Read the landed records into a `line` column."""
        return self._read("records")

    def rejects(self) -> DataFrame:
        """Read the rejects, each with its `reason` and the JSON `line` identifying its origin."""
        return self._read("rejects").withColumn(
            "reason", get_json_object("line", "$.reason")
        )

    def _read(self, kind: str) -> DataFrame:
        partition = self.folder / f"kind={kind}"
        if not partition.exists():
            return create_empty_df(partition.spark, "line string")
        return partition.spark.read.schema("line string").text(partition.pattern)


def read_landed_lines(
    source_folder: Folder, workspace: Workspace | None = None
) -> DataFrame:
    """Read a source's full landing history as (line_id, file_name, landed_at, line)."""
    return assign_line_ids(scan_landed_lines(source_folder), workspace or Workspace())


def scan_landed_lines(source_folder: Folder) -> DataFrame:
    """Read the landed lines as (file_name, landed_at, line, block), without line IDs.

    Reads the folders written by `LandingRun` and any standalone `*.jsonl` files next to them.
    `file_name` is the name of that folder or file, and `block` identifies the input file split.
    """
    patterns = [pattern for pattern in _LANDING_GLOBS if source_folder.count(pattern)]
    if not patterns:
        return create_empty_df(
            source_folder.spark, f"{LINES_SCHEMA}, block string"
        ).drop("line_id")
    paths = [f"{source_folder.pattern}/{pattern}" for pattern in patterns]
    with skip_stream_metadata_lookup(source_folder.spark):
        return _scan_lines(source_folder.spark.read, paths)


def stream_landed_lines(source_folder: Folder) -> DataFrame:
    """Stream the same rows as `scan_landed_lines`. Write new files elsewhere, then move them in."""
    pattern = f"{source_folder.pattern}/{{{','.join(_LANDING_GLOBS)}}}"
    return _scan_lines(stream_reader(source_folder.spark), pattern)


def assign_line_ids(
    scanned_df: DataFrame, workspace: Workspace, first_id: int = 1
) -> DataFrame:
    """Assign a sequential `line_id`, ordered by file arrival time and then position in the file.

    Only per-block aggregates are sorted, so the lines are not shuffled. The result is valid for
    the lifetime of `workspace`.
    """
    lines_df = workspace.table(
        scanned_df.withColumn("tick", monotonically_increasing_id())
    )
    blocks_df = lines_df.groupBy("file_name", "landed_at", "block").agg(
        F.min("tick").alias("first_tick"), count("*").alias("size")
    )
    blocks_df = blocks_df.withColumn(
        "arrival", F.min("landed_at").over(Window.partitionBy("file_name"))
    )
    preceding_count = F.sum("size").over(
        Window.orderBy("arrival", "file_name", "block")
    ) - col("size")
    offsets_df = blocks_df.select(
        "block", (first_id + preceding_count - col("first_tick")).alias("shift")
    )
    joined_df = workspace.lookup(offsets_df, "block").extend(lines_df)
    return joined_df.selectExpr(
        "tick + shift AS line_id", "file_name", "landed_at", "line"
    )


def find_replacing_runs(source_folder: Folder) -> dict[str, tuple[str, ...]]:
    """Map each landing run that overwrote store partitions to the partition columns it used."""
    marker_folder = source_folder / _REPLACE_MARKER
    return {
        name: tuple(marker_folder.read_file(name).split())
        for name in marker_folder.names()
    }


def union_sources(federal_lines_df: DataFrame, state_lines_df: DataFrame) -> DataFrame:
    """Union the federal and state lines, adding a `source` column."""
    federal_df = federal_lines_df.select(lit(FEDERAL_SOURCE).alias("source"), "*")
    return federal_df.unionByName(
        state_lines_df.select(lit(STATE_SOURCE).alias("source"), "*")
    )


def parse_lines(lines_df: DataFrame, keys: Iterable[str] = ()) -> DataFrame:
    """Add `record`, with one VARIANT per key; null unless `line` is exactly one JSON object."""
    record = json_text.parse_object(col("line"), dict.fromkeys(keys))
    return json_text.with_parsed_columns(lines_df, record=record)


def is_record() -> Column:
    """Return a predicate that is true when a parsed line is a valid record."""
    return col("record").isNotNull()


@cache
def member(key: str, inner_key: str | None = None) -> Column:
    """Return the JSON member `key`, or its nested `inner_key`, as (value, path); null if absent."""
    value, keys = col("record")[key], [key]
    if inner_key:
        value = variants.extract_fields(value, inner_key)[inner_key]
        keys = [key, inner_key]
    return when(value.isNotNull(), _as_member(value, keys))


def first_present_member(*members: Column) -> Column:
    """Return the first `member` that is present, even if it is JSON null, defaulting to ''."""
    return coalesce(*members, _as_member(lit("").cast("variant"), [""]))


def with_text_columns(parsed_df: DataFrame, **members: Column) -> DataFrame:
    """Add each `member` as a string column.

    Strings are kept verbatim, null or absent members become null, and other values keep their
    original JSON text.
    """
    df = parsed_df.withColumn("_members", array(*members.values()))
    df = with_columns_evaluated_once(df, _texts=_member_texts())
    text_columns = {name: col("_texts")[index] for index, name in enumerate(members)}
    return df.withColumns(text_columns).drop("_members", "_texts")


def reject_reason() -> Column:
    """Classify a parsed line as 'blank', 'invalid_json' or 'not_an_object'; null if it is valid."""
    return (
        when(is_record(), None)
        .when(btrim("line", lit(" \t\r\n")) == "", "blank")
        .when(json_text.parse_value(col("line")).isNull(), "invalid_json")
        .otherwise("not_an_object")
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that are not valid records, with their reject `reason`."""
    rejected_df = parse_lines(lines_df).where(~is_record())
    return rejected_df.select(*lines_df.columns, reject_reason().alias("reason"))


@cache
def _member_texts() -> Column:
    def to_text(member_struct: Column) -> Column:
        return json_text.value_text(
            member_struct["value"], col("line"), member_struct["path"]
        )

    return transform("_members", to_text)


def _as_member(value: Column, keys: list[str]) -> Column:
    path = lit([json_text.key_pattern(key) for key in keys])
    return struct(value.alias("value"), path.alias("path"))


def _scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    lines_df = reader.schema("line string").text(paths, recursiveFileLookup=True)
    run_name = regexp_extract(
        "_metadata.file_path", rf"/([^/]+)(/{_RECORDS_PARTITION}/[^/]+)?\z", 1
    )
    block = format_string(
        "%s %020d", "_metadata.file_path", "_metadata.file_block_start"
    )
    return lines_df.select(
        run_name.alias("file_name"),
        col("_metadata.file_modification_time").alias("landed_at"),
        "line",
        block.alias("block"),
    )
