"""Version history of federal cases, derived from repeated extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    row_number,
    struct,
    when,
)

from docketry.functions import variants
from docketry.functions.values import has_text
from docketry.operators.normalize import with_federal_columns
from docketry.operators.ordering import range_partition_rows, split_hot_groups
from docketry.schema import CASE_COLUMNS, CASE_KEY
from docketry.sources.landing import (
    INGESTED_TAG,
    member,
    parse_lines,
    reject_reason,
    with_text_columns,
)
from docketry.sources.rejects import reject
from docketry.storage.scratch import materialize

# Order by ingestion time, treating nulls as oldest. The higher line id breaks ties.
RECENCY_COLUMNS = ("ingested_at", "line_id")
TRACKED_COLUMNS = ("court", "filing_date", "decision_date", "case_name")


def federal_observations(lines: DataFrame) -> DataFrame:
    """Parse federal lines that have a case id into unified rows with `ingested_at` and `line_id`."""
    return (
        _parse_federal_lines(lines)
        .where(has_text("case_id"))
        .select(*CASE_COLUMNS, *RECENCY_COLUMNS)
    )


def observations_and_rejects(lines: DataFrame) -> DataFrame:
    """Return `federal_observations`, plus a `reject` per line that is invalid or has no case id."""
    has_case_id = has_text("case_id").eqNullSafe(True)
    reason = when(~has_case_id, coalesce(reject_reason(), lit("missing_id")))
    parsed = _parse_federal_lines(lines).withColumn("reason", reason)
    return parsed.select(*CASE_COLUMNS, *RECENCY_COLUMNS, reject(*lines.columns))


def newest(df: DataFrame, keys: Sequence[str], **agg_exprs: Column) -> DataFrame:
    """Return the latest row per key, with optional `agg_exprs` computed over all of the key's rows.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *RECENCY_COLUMNS, *agg_exprs)
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(struct(*RECENCY_COLUMNS, *value_cols)).alias("newest"),
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
        .select(*keys, "newest.*", *agg_exprs)
    )


def get_latest_values(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract `keys` from the latest record per `source` and `case_id` as a `values` string array."""
    fields = {f"value_{index}": member(key) for index, key in enumerate(keys)}
    parsed = parse_lines(lines, ["id", INGESTED_TAG, *keys])
    records = with_text_columns(
        parsed, case_id=member("id"), ingested_at=member(INGESTED_TAG), **fields
    )
    values = array(*fields).cast("array<string>").alias("values")
    valid_records = records.where(has_text("case_id")).select(
        *CASE_KEY, *RECENCY_COLUMNS, values
    )
    return newest(valid_records, CASE_KEY).drop(*RECENCY_COLUMNS)


def case_history(lines: DataFrame, rows_per_task: int = 100_000) -> DataFrame:
    """Build an SCD Type 2 history with one row per case version.

    A version starts when a tracked column differs from the previous observation, and is valid
    until the next version starts. Observations without an ingestion time cannot be ordered and are
    dropped. To handle skew, a case with more than `rows_per_task` observations is range-partitioned
    into time slices that are processed in parallel.
    """
    observations = materialize(
        with_federal_columns(lines, INGESTED_TAG)
        .withColumn(
            "ingested_at", variants.non_empty_string(col("record")[INGESTED_TAG])
        )
        .where(has_text("case_id") & col("ingested_at").isNotNull())
        .select("case_id", *RECENCY_COLUMNS, struct(*TRACKED_COLUMNS).alias("state"))
    )
    regular_rows, skewed_rows = split_hot_groups(
        observations, ["case_id"], rows_per_task
    )
    versions = _build_versions(regular_rows, "case_id")
    if skewed_rows is not None:
        partitioned = range_partition_rows(skewed_rows, ("case_id", *RECENCY_COLUMNS))
        slice_versions = materialize(
            _build_versions(partitioned, "case_id", "slice_no")
        )
        versions = versions.unionByName(_merge_slice_versions(slice_versions))
    return versions.select(
        "case_id",
        col("version_no").cast("int"),
        "state.*",
        "valid_from",
        "valid_to",
        col("sightings").cast("long"),
    )


def field_changes(history: DataFrame) -> DataFrame:
    """Count how often each tracked field was 'filled', 'emptied' or 'altered' between versions.

    `history` comes from `case_history` and is read twice. Consecutive versions are paired by a
    self-join on case id and version number, which avoids skew when a case has many versions.
    """

    def classify_change(field: str) -> Column:
        old, new = (nullif(f"{side}.{field}", lit("")) for side in ("old", "new"))
        change_type = (
            when(old.eqNullSafe(new), None)
            .when(old.isNull(), "filled")
            .when(new.isNull(), "emptied")
            .otherwise("altered")
        )
        return struct(lit(field).alias("field"), change_type.alias("kind"))

    old_versions = history.where(col("valid_to").isNotNull())
    old_versions = old_versions.withColumn("version_no", col("version_no") + 1).alias(
        "old"
    )
    new_versions = history.where(col("version_no") > 1).alias("new")
    return (
        new_versions.join(old_versions, ["case_id", "version_no"])
        .select("case_id", inline(array(*map(classify_change, TRACKED_COLUMNS))))
        .where(col("kind").isNotNull())
        .groupBy("field", "kind")
        .agg(count("*").alias("changes"), count_distinct("case_id").alias("cases"))
    )


def _parse_federal_lines(lines: DataFrame) -> DataFrame:
    return with_federal_columns(lines, INGESTED_TAG, ingested_at=member(INGESTED_TAG))


def _build_versions(observations: DataFrame, *keys: str) -> DataFrame:
    """Collapse consecutive rows with equal `state` per key, using one shuffle and one sort."""
    time_window = Window.partitionBy(*keys).orderBy(*RECENCY_COLUMNS)
    full_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = observations.withColumns(
        {
            "position": row_number().over(time_window),
            "end": count("*").over(full_window) + 1,
            "changed": ~lag("state").over(time_window).eqNullSafe(col("state")),
        }
    ).where("changed")
    next_start = coalesce(lead("position").over(time_window), "end")
    return version_starts.select(
        *keys,
        row_number().over(time_window).alias("version_no"),
        "state",
        col("ingested_at").alias("valid_from"),
        lead("ingested_at").over(time_window).alias("valid_to"),
        (next_start - col("position")).alias("sightings"),
    )


def _merge_slice_versions(slice_versions: DataFrame) -> DataFrame:
    """Renumber each case's versions across slices and merge those that span a slice boundary."""
    slice_window = Window.partitionBy("case_id").orderBy("slice_no")
    continued = (
        lag("last_state").over(slice_window).eqNullSafe(col("first_state")).cast("int")
    )
    cumulative_versions = F.sum(col("versions") - col("continued")).over(slice_window)
    slice_offsets = (
        slice_versions.groupBy("case_id", "slice_no")
        .agg(
            count("*").alias("versions"),
            F.min("valid_from").alias("begins"),
            min_by("state", "version_no").alias("first_state"),
            max_by("state", "version_no").alias("last_state"),
        )
        .withColumn("continued", continued)
        .select(
            "case_id",
            "slice_no",
            (cumulative_versions - col("versions")).alias("shift"),
            lead("begins").over(slice_window).alias("ends"),
        )
    )
    return (
        slice_versions.join(slice_offsets, ["case_id", "slice_no"])
        .groupBy(
            "case_id", (col("version_no") + col("shift")).alias("version_no"), "state"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "ends"), "slice_no").alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )
