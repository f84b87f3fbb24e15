"""Standard reports on the case store, run individually or as one analytics job."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from docketry.functions.values import total
from docketry.operators import reports
from docketry.operators.normalize import normalize_federal, normalize_state
from docketry.plans import analytics
from docketry.queries import shared_sql as sql
from docketry.queries.outputs import get_input_store, create_store
from docketry.schema import CASE_COLUMNS
from docketry.sources.tables import read_cases, read_lines
from docketry.storage.parquet_files import save_table
from docketry.storage.scratch import new_run_folder


def by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case count, average documents per case and number of active years by court."""
    return reports.by_court(reports.to_case_counts(read_cases(spark, data_dir)))


BY_COURT_SQL = sql.court_report("court_metadata")


def by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases, documents and distinct courts by jurisdiction."""
    return reports.by_jurisdiction(reports.to_case_counts(read_cases(spark, data_dir)))


BY_JURISDICTION_SQL = """
    SELECT jurisdiction, count(*) AS case_count, sum(document_count)::BIGINT AS total_docs,
        count(DISTINCT court) AS court_count
    FROM court_metadata GROUP BY jurisdiction"""


def by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows of each source."""
    return reports.by_source(reports.to_case_counts(read_cases(spark, data_dir)))


BY_SOURCE_SQL = (
    "SELECT source, count(*) AS case_count FROM court_metadata GROUP BY source"
)


def by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by source and year, for years after 1800."""
    return reports.by_year(reports.to_case_counts(read_cases(spark, data_dir)))


BY_YEAR_SQL = """
    SELECT year, source, count(*) AS case_count
    FROM court_metadata WHERE year > 1800 GROUP BY year, source"""


def peak_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's years by descending case count."""
    return reports.peak_years(reports.to_case_counts(read_cases(spark, data_dir)))


PEAK_YEARS_SQL = f"""
    SELECT source, year, case_count,
        rank() OVER (PARTITION BY source ORDER BY case_count DESC)::INTEGER AS peak_rank
    FROM ({BY_YEAR_SQL})"""


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's earliest year, latest year and number of years with data."""
    return reports.year_range(reports.to_case_counts(read_cases(spark, data_dir)))


YEAR_RANGE_SQL = """
    SELECT source, min(year) AS earliest_year, max(year) AS latest_year,
        count(*) AS total_records, count(DISTINCT year) AS years_with_data
    FROM court_metadata WHERE year > 1800 GROUP BY source"""


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each case column."""
    return reports.completeness(reports.to_case_counts(read_cases(spark, data_dir)))


def _completeness_sql(group_keys: str = "") -> str:
    return " UNION ALL ".join(
        f"""SELECT {group_keys} '{field}' AS field, count(*) AS total_records,
                count(*) FILTER (NOT {sql.missing(field)}) AS complete_count,
                count(*) FILTER ({sql.missing(field)}) AS null_count,
                CASE WHEN total_records = 0 THEN 0
                     ELSE {sql.rounded_ratio("100 * complete_count", "total_records")}
                END AS completeness_pct
            FROM court_metadata GROUP BY {group_keys} ()""" for field in CASE_COLUMNS
    )


COMPLETENESS_SQL = _completeness_sql()


def completeness_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each case column by source."""
    return reports.completeness(
        reports.to_case_counts(read_cases(spark, data_dir)), by=["source"]
    )


COMPLETENESS_BY_SOURCE_SQL = _completeness_sql("source,")


def top_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten courts with the most cases."""
    return reports.top_courts(reports.to_case_counts(read_cases(spark, data_dir)))


TOP_COURTS_SQL = """
    SELECT court, jurisdiction, count(*) AS case_count,
        min(year) AS first_year, max(year) AS last_year
    FROM court_metadata WHERE court <> '' GROUP BY ALL
    ORDER BY case_count DESC, court, jurisdiction LIMIT 10"""


def coverage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare federal and state coverage: records, courts, documents and missing dates."""
    return reports.coverage_comparison(
        reports.to_case_counts(read_cases(spark, data_dir))
    )


COVERAGE_COMPARISON_SQL = sql.coverage_report("court_metadata")


def by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases by source and decade."""
    return reports.by_decade(reports.to_case_counts(read_cases(spark, data_dir)))


BY_DECADE_SQL = f"""
    SELECT (year - year % 10)::BIGINT AS decade, source, sum(case_count)::BIGINT AS case_count
    FROM ({BY_YEAR_SQL}) GROUP BY ALL"""

_COUNT_COLUMNS = dict.fromkeys(reports.STANDARD_REPORTS, "case_count") | {
    "completeness": "complete_count",
    "year_range": "total_records",
    "coverage_comparison": "records",
}


def analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten standard reports as CSV and return a row count and control total for each."""
    run_folder = new_run_folder(spark, "analytics")
    saved_reports = analytics.run_analytics(
        get_input_store(spark, data_dir).read(), run_folder
    )
    summary_dfs = [
        report_df.select(
            lit(name).alias("result_name"),
            count("*").alias("row_count"),
            total(_COUNT_COLUMNS[name]).alias("count_total"),
        )
        for name, report_df in saved_reports.items()
    ]
    if not summary_dfs:
        raise OSError(f"None of the reports could be saved in {run_folder}")
    return reduce(DataFrame.union, summary_dfs)


ANALYTICS_RUN_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_name, count(*) AS row_count,
            coalesce(sum({_COUNT_COLUMNS[name]}), 0)::BIGINT AS count_total FROM ({report_sql})"""
    for name, report_sql in {
        "by_court": BY_COURT_SQL,
        "by_jurisdiction": BY_JURISDICTION_SQL,
        "by_source": BY_SOURCE_SQL,
        "by_year": BY_YEAR_SQL,
        "completeness": COMPLETENESS_SQL,
        "peak_years": PEAK_YEARS_SQL,
        "year_range": YEAR_RANGE_SQL,
        "top_courts": TOP_COURTS_SQL,
        "coverage_comparison": COVERAGE_COMPARISON_SQL,
        "by_decade": BY_DECADE_SQL,
    }.items()
)

BUSIEST_MONTHS_SQL = """
    WITH months AS (
        SELECT source, year, month, count(*) AS case_count, count(DISTINCT court) AS court_count
        FROM court_metadata
        WHERE year BETWEEN 1801 AND 2100 AND month BETWEEN 1 AND 12
        GROUP BY source, year, month)
    SELECT source, year, month, case_count, court_count
    FROM (SELECT *, rank() OVER (PARTITION BY source, year ORDER BY case_count DESC) AS place
          FROM months)
    WHERE place = 1"""


def store_sql(
    spark: SparkSession, data_dir: str, query: str = BUSIEST_MONTHS_SQL
) -> DataFrame:
    """Run a Spark SQL query over the partitioned store, and save its result.

    The default query finds the month with the most cases for each source and year.
    """
    store = create_store(read_cases(spark, data_dir), "store")
    return save_table(
        analytics.run_sql(store.read(), query), new_run_folder(spark, "sql_result")
    )


def court_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the per-court report, then update it incrementally with each source's landed records."""
    federal_lines_df, state_lines_df = read_lines(spark, data_dir)
    report = analytics.CourtReport(new_run_folder(spark, "court_report"))
    report.add_load(read_cases(spark, data_dir), "store")
    report.add_load(normalize_federal(federal_lines_df), "federal")
    return report.add_load(normalize_state(state_lines_df), "state")


COURT_REPORT_REFRESH_SQL = sql.court_report(
    f"(SELECT {sql.COLUMNS} FROM court_metadata UNION ALL SELECT * FROM {sql.LANDED_ROWS})"
)
