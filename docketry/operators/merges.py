"""Logic for merging incoming cases into the stored cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from docketry.functions.values import has_text
from docketry.operators.lookups import Lookup
from docketry.operators.versions import newest
from docketry.schema import CASE_COLUMNS, FEDERAL_SOURCE, STATE_SOURCE
from docketry.sources.bulk_tree import SCAN_ORDER


def prepare_federal_upserts(stored: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each federal case's latest version, with `merge_action` 'updated' or 'inserted'."""
    action = when(col("known"), "updated").otherwise("inserted")
    return (
        newest(observations, ["case_id"])
        .join(_existing_ids(stored, FEDERAL_SOURCE), "case_id", "left")
        .select(*CASE_COLUMNS, action.alias("merge_action"))
    )


def upsert_federal(
    stored: DataFrame, winners: DataFrame, winner_keys: Lookup
) -> DataFrame:
    """Upsert `winners` into `stored`, marking the rows that are not replaced as 'kept'.

    Rows from other sources bypass the join.
    """
    is_federal = col("source").eqNullSafe(FEDERAL_SOURCE)
    unchanged = stored.where(~is_federal).unionByName(
        winner_keys.unmatched(stored.where(is_federal))
    )
    return unchanged.select(
        *CASE_COLUMNS, lit("kept").alias("merge_action")
    ).unionByName(winners)


def classify_state_cases(stored: DataFrame, archive_cases: DataFrame) -> DataFrame:
    """Return the first row in scan order per case id, with its `records` count and `outcome`.

    The outcome is 'added' if the case is not yet stored, 'known' if it is, and 'unusable' for
    records without an id.
    """
    columns = [name for name in CASE_COLUMNS if name != "case_id"]
    outcome = (
        when(~has_text("case_id").eqNullSafe(True), "unusable")
        .when(col("known"), "known")
        .otherwise("added")
    )
    return (
        archive_cases.groupBy("case_id")
        .agg(
            F.min(struct(*SCAN_ORDER, *columns)).alias("first"),
            count("*").alias("records"),
        )
        .join(_existing_ids(stored, STATE_SOURCE), "case_id", "left")
        .select("case_id", "first.*", "records", outcome.alias("outcome"))
        .drop(*SCAN_ORDER)
    )


def _existing_ids(stored: DataFrame, source: str) -> DataFrame:
    ids = stored.where(col("source") == source).select("case_id").distinct()
    return ids.withColumn("known", lit(True))
