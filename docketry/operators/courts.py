"""Court activity and coverage metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from docketry.functions.dates import decade, has_reported_year
from docketry.functions.values import has_text, is_missing, total
from docketry.operators.repeats import find_duplicate_rows
from docketry.operators.rollups import aggregate_grains
from docketry.operators.trends import COURT_KEY, court_years
from docketry.schema import CASE_KEY, FEDERAL_SOURCE
from docketry.settings import FederalSettings


def activity_rollup(cases: DataFrame) -> DataFrame:
    """Count rows, documents and distinct cases at grains 'all', 'jurisdiction', 'court' and 'year'.

    Distinct counts are not additive, and a plain rollup would shuffle every case once per grain.
    Single-row cases can be counted directly, so only duplicated cases need a distinct count.
    """
    dimensions = ["jurisdiction", "court", "year"]
    base_counts = cases.groupBy(*dimensions).agg(
        count("*").alias("case_count"),
        F.sum("document_count").alias("total_docs"),
        count_if(has_text("case_id")).alias("rows_with_id"),
    )
    duplicates = find_duplicate_rows(cases).select(*dimensions, *CASE_KEY)
    single_row_cases = total("rows_with_id") - count("case_id")
    return aggregate_grains(
        base_counts.unionByName(duplicates, allowMissingColumns=True),
        {name: dimensions[: depth + 1] for depth, name in enumerate(dimensions)},
        total("case_count").alias("case_count"),
        total("total_docs").alias("total_docs"),
        (single_row_cases + count_distinct(*CASE_KEY)).alias("distinct_cases"),
    )


def court_activity(cases: DataFrame) -> DataFrame:
    """Aggregate cases, documents and the year range after 1800 per court. Supports streaming."""
    year = when(has_reported_year(), col("year"))
    return cases.groupBy("court", "jurisdiction").agg(
        count("*").alias("case_count"),
        F.sum("document_count").alias("total_docs"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )


def leading_courts_by_decade(cases: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most active named courts per jurisdiction and decade, with their share of cases.

    Cases are aggregated before ranking, so each window holds only one row per court.
    """
    window = Window.partitionBy("jurisdiction", "decade")
    return (
        cases.where(has_reported_year() & has_text("court"))
        .groupBy("jurisdiction", decade().alias("decade"), "court")
        .agg(count("*").alias("case_count"))
        .select(
            "jurisdiction",
            "decade",
            row_number()
            .over(window.orderBy(desc("case_count"), "court"))
            .alias("court_rank"),
            "court",
            "case_count",
            (col("case_count") / F.sum("case_count").over(window)).alias("share"),
        )
        .where(col("court_rank") <= limit)
    )


def coverage_gaps(cases: DataFrame) -> DataFrame:
    """Find gaps between the years in which a court has rows, which suggest missing input."""
    window = Window.partitionBy(*COURT_KEY).orderBy("year")
    year = col("year")
    next_year = lead("year").over(window)
    return (
        court_years(cases)
        .select(
            *COURT_KEY,
            (year + 1).alias("gap_start"),
            (next_year - 1).alias("gap_end"),
            (next_year - year - 1).alias("gap_years"),
            col("case_count").alias("cases_before"),
            lead("case_count").over(window).alias("cases_after"),
        )
        .where(col("gap_years") > 0)
    )


def federal_court_coverage(
    cases: DataFrame,
    court_list: DataFrame,
    settings: FederalSettings = FederalSettings(),
) -> DataFrame:
    """Count rows per listed or stored federal court, in total and within the date window."""
    in_window = col("decision_date").between(settings.date_after, settings.date_before)
    measures = {
        "case_count": count("*"),
        "in_window": count_if(in_window),
        "undated": count_if(is_missing(cases, "decision_date")),
    }
    counts = (
        cases.where(col("source") == FEDERAL_SOURCE)
        .groupBy("court")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return counts.join(
        court_list.withColumn("listed", lit(True)), "court", "full"
    ).select(
        "court",
        coalesce("listed", lit(False)).alias("listed"),
        "tier",
        coalesce("configured", lit(False)).alias("configured"),
        *[coalesce(name, lit(0)).alias(name) for name in measures],
    )


def configured_courts(court_list: DataFrame) -> DataFrame:
    """Return the `court` of each federal court list entry that is configured for extraction."""
    return court_list.where("configured").select("court")


def list_courts(spark: SparkSession, slugs: Sequence[str]) -> DataFrame:
    """Build a federal court list of only the configured courts, inferring tiers from slugs."""
    tier = (
        when(col("court") == "scotus", "supreme")
        .when(col("court").rlike(r"\Aca([0-9]+|dc|fc)\z"), "circuit")
        .otherwise("district")
    )
    court = explode(lit(sorted(set(slugs))).cast("array<string>")).alias("court")
    details = {
        "short_name": lit(None).cast("string"),
        "tier": tier,
        "configured": lit(True),
    }
    return spark.range(1, numPartitions=1).select(court).withColumns(details)
