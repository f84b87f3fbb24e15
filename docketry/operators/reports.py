"""The ten standard reports.

Each takes a *counts* DataFrame: source, jurisdiction, court and year, plus additive measures.
`to_case_counts` builds one as a projection of unified rows, so a report reads only the columns it
needs. `condense` pre-aggregates it to one row per group, so that all ten reports share one scan.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    try_divide,
)

from docketry.functions.dates import decade, has_reported_year
from docketry.functions.values import has_text, is_missing, percent, total
from docketry.schema import CASE_COLUMNS

COUNT_KEYS = ("source", "jurisdiction", "court", "year")


def to_case_counts(cases: DataFrame) -> DataFrame:
    """Project each row to its keys, `case_count` = 1, `total_docs` and 0/1 `missing_<field>` flags.

    Fields absent from `cases` are omitted.
    """
    fields = [field for field in CASE_COLUMNS if field in cases.columns]
    measures = {"case_count": lit(1)}
    if "document_count" in fields:
        measures["total_docs"] = col("document_count")
    measures |= {f"missing_{field}": is_missing(cases, field) for field in fields}
    return cases.select(
        *[key for key in COUNT_KEYS if key in fields],
        *[measure.cast("long").alias(name) for name, measure in measures.items()],
    )


def condense(counts: DataFrame) -> DataFrame:
    """Pre-aggregate `counts` to one row per source, jurisdiction, court and year."""
    measures = [
        F.sum(name).alias(name) for name in counts.columns if name not in COUNT_KEYS
    ]
    return counts.groupBy(*COUNT_KEYS).agg(*measures)


def by_court(counts: DataFrame) -> DataFrame:
    """Return case count, documents per case and distinct years per court, largest first."""
    return (
        counts.groupBy("court", "jurisdiction")
        .agg(
            _sum_cases(),
            _documents_per_case().alias("avg_docs"),
            count_distinct("year").alias("years_active"),
        )
        .orderBy(desc("case_count"), "court", "jurisdiction")
    )


def by_jurisdiction(counts: DataFrame) -> DataFrame:
    """Count cases, documents and distinct courts per jurisdiction, largest first."""
    return (
        counts.groupBy("jurisdiction")
        .agg(
            _sum_cases(),
            F.sum("total_docs").alias("total_docs"),
            count_distinct("court").alias("court_count"),
        )
        .orderBy(desc("case_count"), "jurisdiction")
    )


def by_source(counts: DataFrame) -> DataFrame:
    """Count cases per source, largest first."""
    return (
        counts.groupBy("source").agg(_sum_cases()).orderBy(desc("case_count"), "source")
    )


def yearly_volume(counts: DataFrame) -> DataFrame:
    """Count cases per source and year after 1800. The result is unsorted."""
    return counts.where(has_reported_year()).groupBy("source", "year").agg(_sum_cases())


def by_year(counts: DataFrame) -> DataFrame:
    """Return the yearly volume in chronological order."""
    return (
        yearly_volume(counts)
        .select("year", "source", "case_count")
        .orderBy("year", "source")
    )


def peak_years(counts: DataFrame) -> DataFrame:
    """Rank each source's years by descending case count. Tied years share a `peak_rank`."""
    rank = F.rank().over(Window.partitionBy("source").orderBy(desc("case_count")))
    ranked = yearly_volume(counts).withColumn("peak_rank", rank)
    return ranked.orderBy("source", "peak_rank", "year")


def year_range(counts: DataFrame) -> DataFrame:
    """Return the range of years after 1800 that each source covers."""
    return (
        yearly_volume(counts)
        .groupBy("source")
        .agg(
            F.min("year").alias("earliest_year"),
            F.max("year").alias("latest_year"),
            _sum_cases("total_records"),
            count("*").alias("years_with_data"),
        )
    )


def by_decade(counts: DataFrame) -> DataFrame:
    """Count cases per decade and source for years after 1800, in chronological order."""
    return (
        counts.where(has_reported_year())
        .groupBy(decade().alias("decade"), "source")
        .agg(_sum_cases())
        .orderBy("decade", "source")
    )


def top_courts(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top named courts by case count with their year range, breaking ties by name."""
    return (
        counts.where(has_text("court"))
        .groupBy("court", "jurisdiction")
        .agg(
            _sum_cases(),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
        .orderBy(desc("case_count"), "court", "jurisdiction")
        .limit(limit)
    )


def coverage_comparison(counts: DataFrame) -> DataFrame:
    """Compare federal and state records, courts, documents per case and missing decision dates."""
    return (
        counts.groupBy("jurisdiction", "source")
        .agg(
            _sum_cases("records"),
            count_distinct("court").alias("unique_courts"),
            F.round(_documents_per_case(), 2).alias("avg_docs_per_case"),
            F.sum("missing_decision_date").alias("missing_decision_date"),
        )
        .orderBy(desc("records"), "jurisdiction", "source")
    )


def completeness(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report how often each field is populated (neither null nor ''), least complete first.

    `by` lists optional grouping columns from `COUNT_KEYS`.
    """
    fields = [field for field in CASE_COLUMNS if f"missing_{field}" in counts.columns]
    null_counts = [
        struct(lit(field).alias("field"), total(f"missing_{field}").alias("null_count"))
        for field in fields
    ]
    complete_count = col("total_records") - col("null_count")
    return (
        counts.groupBy(*by)
        .agg(
            total("case_count").alias("total_records"),
            array(*null_counts).alias("gaps"),
        )
        .select(*by, "total_records", inline("gaps"))
        .select(
            *by,
            "field",
            "total_records",
            complete_count.alias("complete_count"),
            "null_count",
            percent(complete_count, col("total_records")).alias("completeness_pct"),
        )
        .orderBy(*by, "completeness_pct", array_position(lit(fields), col("field")))
    )


STANDARD_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "by_court": by_court,
    "by_jurisdiction": by_jurisdiction,
    "by_source": by_source,
    "by_year": by_year,
    "completeness": completeness,
    "peak_years": peak_years,
    "year_range": year_range,
    "top_courts": top_courts,
    "coverage_comparison": coverage_comparison,
    "by_decade": by_decade,
}


def _sum_cases(alias: str = "case_count") -> Column:
    return F.sum("case_count").alias(alias)


def _documents_per_case() -> Column:
    non_null_count = F.sum(col("case_count") - col("missing_document_count"))
    return try_divide(F.sum("total_docs"), non_null_count)
