"""Per-court extracts of landed federal cases, either bounded like an API pull or incremental."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, lit

from docketry.functions.values import id_number
from docketry.operators.lookups import Lookup
from docketry.operators.ordering import first_rows_per_group
from docketry.operators.versions import RECENCY_COLUMNS, federal_observations, newest
from docketry.operators.workspace import Workspace
from docketry.schema import FEDERAL_SOURCE
from docketry.settings import FederalSettings

_DETAILS = ("filing_date", "decision_date", "case_name")


def extract_cases_in_window(
    lines: DataFrame,
    courts: DataFrame | str,
    settings: FederalSettings = FederalSettings(),
) -> DataFrame:
    """Return each court's cases in the date window, paginated in id order like an API pull.

    `courts` is a DataFrame with a `court` column, or a single court. Only the latest version of a
    case is considered, so one that has moved to another court or out of the window is not returned.
    """
    latest = newest(_numeric_id_observations(lines), ["case_id"]).where(
        col("decision_date").between(settings.date_after, settings.date_before)
    )
    limit = settings.page_size * settings.max_pages
    with Workspace() as workspace:
        if isinstance(courts, str):
            matched = latest.where(col("court") == courts)
        else:
            matched = workspace.lookup(courts, "court").matched(latest)
        ranked = first_rows_per_group(
            matched, ["court"], ["id_number", "case_id"], limit, "row_no"
        )
    page_no = ceil(col("row_no") / settings.page_size).cast("int")
    return ranked.select(
        "court", "row_no", page_no.alias("page_no"), "case_id", *_DETAILS
    )


def get_stored_watermarks(cases: DataFrame, courts: DataFrame) -> DataFrame:
    """Return each court's highest stored numeric federal id as `last_stored_id` (null if none)."""
    max_ids = (
        cases.where(col("source") == FEDERAL_SOURCE)
        .groupBy("court")
        .agg(F.max(id_number(col("case_id"))).alias("last_stored_id"))
    )
    return courts.select("court").join(max_ids, "court", "left")


def cases_above_watermarks(lines: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the latest version of each case whose id exceeds its court's watermark."""
    lookup = Lookup(
        watermarks.withColumn("mark", coalesce("last_stored_id", lit(-1))), "court"
    )
    new = lookup.extend(_numeric_id_observations(lines)).where(
        col("id_number") > col("mark")
    )
    return newest(new, ["court", "case_id"]).select(
        "court", "case_id", "last_stored_id", *_DETAILS
    )


def advance_watermarks(watermarks: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return the watermarks for the next run, to use once the `extracted` cases are stored."""
    extracted_ids = extracted.select(
        "court", id_number(col("case_id")).alias("last_stored_id")
    )
    max_id = F.max("last_stored_id").alias("last_stored_id")
    return watermarks.unionByName(extracted_ids).groupBy("court").agg(max_id)


def _numeric_id_observations(lines: DataFrame) -> DataFrame:
    numeric_id = id_number(col("case_id")).alias("id_number")
    df = federal_observations(lines).select(
        "court", "case_id", numeric_id, *_DETAILS, *RECENCY_COLUMNS
    )
    return df.where(col("id_number").isNotNull())
