"""Case volume trends, court activity and court coverage queries."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import courts, filing_lags, trends
from docketry.queries import shared_sql as sql
from docketry.schema import FEDERAL_SOURCE
from docketry.sources.tables import read_cases, read_table


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in case volume for each source."""
    return trends.year_over_year(read_cases(spark, data_dir))


YEAR_OVER_YEAR_SQL = """
    WITH years AS (
        SELECT source, year, count(*) AS cases FROM court_metadata WHERE year > 1800 GROUP BY ALL)
    SELECT a.source, a.year, a.cases AS case_count, b.cases AS previous_count,
        a.cases - b.cases AS count_change, 100 * (a.cases - b.cases) / b.cases AS change_pct
    FROM years a LEFT JOIN years b ON a.source = b.source AND b.year = a.year - 1"""


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly volume per source, with a moving average and running total."""
    return trends.monthly_trend(read_cases(spark, data_dir))


MONTHLY_TREND_SQL = """
    WITH counts AS (
        SELECT source, year * 12 + month - 1 AS serial, count(*) AS cases FROM court_metadata
        WHERE year BETWEEN 1801 AND 2100 AND month BETWEEN 1 AND 12 GROUP BY ALL),
    calendar AS (
        SELECT source, unnest(generate_series(min(serial), max(serial))) AS serial
        FROM counts GROUP BY source)
    SELECT source, (serial // 12)::INTEGER AS year, (serial % 12 + 1)::INTEGER AS month,
        coalesce(cases, 0) AS case_count,
        avg(coalesce(cases, 0)) OVER (in_time ROWS 11 PRECEDING) AS moving_avg_12,
        sum(cases) OVER in_time::BIGINT AS running_total
    FROM calendar LEFT JOIN counts USING (source, serial)
    WINDOW in_time AS (PARTITION BY source ORDER BY serial)"""


def monthly_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months whose volume is far above or below the seasonally adjusted yearly baseline."""
    return trends.monthly_outliers(read_cases(spark, data_dir))


MONTHLY_OUTLIERS_SQL = f"""
    WITH months AS ({MONTHLY_TREND_SQL}),
    own AS (
        SELECT source, year, median(case_count) AS middle, min(case_count) = 0 AS has_gap,
            median(case_count) FILTER (case_count > 0) AS filled
        FROM months GROUP BY ALL),
    around AS (
        SELECT a.source, a.year, a.middle, a.has_gap, list_sort([v FOR v IN [
            a.filled, arg_max(b.filled, b.year) FILTER (b.year < a.year),
            arg_min(b.filled, b.year) FILTER (b.year > a.year)] IF v IS NOT NULL]) AS levels
        FROM own a JOIN own b ON a.source = b.source AND b.filled IS NOT NULL
        GROUP BY a.source, a.year, a.middle, a.has_gap, a.filled),
    years AS (
        SELECT *, if(has_gap, levels[(len(levels) + 1) // 2], middle) AS usual FROM around),
    seasons AS (
        SELECT source, month, coalesce(median(case_count / usual) FILTER (middle > 0), 1) AS ratio
        FROM months JOIN years USING (source, year) GROUP BY ALL)
    SELECT source, year, month, case_count, round(usual * ratio, 6) AS expected_count,
        if(case_count > expected_count, 'spike', 'dip') AS kind
    FROM months JOIN years USING (source, year) JOIN seasons USING (source, month)
    WHERE greatest(case_count, expected_count) > 1.5 * least(case_count, expected_count)
        AND abs(case_count - expected_count) > 3 * sqrt(case_count + expected_count)"""


def document_volume_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases and documents per jurisdiction and year."""
    return trends.document_volume_by_year(read_cases(spark, data_dir))


DOCUMENT_VOLUME_BY_YEAR_SQL = """
    SELECT jurisdiction, year, count(*) AS case_count, sum(document_count)::BIGINT AS total_docs,
        avg(document_count) AS avg_docs,
        count(*) FILTER (document_count > 1) AS multi_document_cases
    FROM court_metadata WHERE year > 1800 GROUP BY ALL"""


def court_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression to each court's yearly case counts to show growth or decline."""
    return trends.court_volume_trend(read_cases(spark, data_dir))


COURT_VOLUME_TREND_SQL = f"""
    WITH counts AS {sql.COURT_YEARS},
    calendar AS (
        SELECT jurisdiction, court, unnest(generate_series(min(year), max(year)))::INTEGER AS year
        FROM counts GROUP BY jurisdiction, court HAVING count(*) >= 3),
    series AS (
        SELECT jurisdiction, court, year, coalesce(cases, 0) AS y
        FROM calendar LEFT JOIN counts USING (jurisdiction, court, year)),
    fits AS (
        SELECT jurisdiction, court, min(year) AS first_year, max(year) AS last_year,
            regr_slope(y, year) AS slope,
            avg(y) + regr_slope(y, year) * (max(year) - avg(year)) AS fitted_last,
            CASE WHEN min(y) < max(y) THEN regr_r2(y, year) END AS r_squared
        FROM series GROUP BY jurisdiction, court)
    SELECT * REPLACE (
        if(abs(slope) < 1e-9, 0, slope) AS slope,
        if(abs(fitted_last) < 1e-9, 0, fitted_last) AS fitted_last,
        if(abs(r_squared) < 1e-9, 0, r_squared) AS r_squared)
    FROM fits"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the case table at four grains: overall, jurisdiction, court and year."""
    return courts.activity_rollup(read_cases(spark, data_dir))


ACTIVITY_ROLLUP_SQL = """
    SELECT CASE grouping(jurisdiction, court, year)
            WHEN 0 THEN 'year' WHEN 1 THEN 'court' WHEN 3 THEN 'jurisdiction' ELSE 'all'
        END AS grain,
        jurisdiction, court, year, count(*) AS case_count,
        coalesce(sum(document_count), 0)::BIGINT AS total_docs,
        count(DISTINCT (source, case_id)) FILTER (case_id <> '') AS distinct_cases
    FROM court_metadata GROUP BY ROLLUP (jurisdiction, court, year)"""


def leading_courts_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten courts by case count for each jurisdiction and decade."""
    return courts.leading_courts_by_decade(read_cases(spark, data_dir))


LEADING_COURTS_BY_DECADE_SQL = """
    SELECT jurisdiction, decade,
        row_number() OVER (same_time ORDER BY case_count DESC, court)::INTEGER AS court_rank,
        court, case_count, case_count / sum(case_count) OVER same_time AS share
    FROM (SELECT jurisdiction, (year - year % 10)::BIGINT AS decade, court, count(*) AS case_count
          FROM court_metadata WHERE year > 1800 AND court <> '' GROUP BY ALL)
    WINDOW same_time AS (PARTITION BY jurisdiction, decade)
    QUALIFY court_rank <= 10"""


def court_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing years between each court's first and last year of records."""
    return courts.coverage_gaps(read_cases(spark, data_dir))


COURT_COVERAGE_GAPS_SQL = f"""
    WITH counts AS {sql.COURT_YEARS}
    SELECT a.jurisdiction, a.court, a.year + 1 AS gap_start, b.year - 1 AS gap_end,
        b.year - a.year - 1 AS gap_years, a.cases AS cases_before, b.cases AS cases_after
    FROM counts a ASOF JOIN counts b
        ON a.jurisdiction = b.jurisdiction AND a.court = b.court AND a.year < b.year
    WHERE b.year - a.year > 1"""


def federal_court_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored cases against the federal court list and the date window."""
    courts_df = read_table(spark, data_dir, "federal_courts")
    return courts.federal_court_coverage(read_cases(spark, data_dir), courts_df)


FEDERAL_COURT_COVERAGE_SQL = f"""
    SELECT coalesce(c.court, m.court) AS court, c.court IS NOT NULL AS listed, tier,
        coalesce(c.configured, false) AS configured, count(source) AS case_count,
        count(source) FILTER (decision_date BETWEEN '2014-01-01' AND '2024-12-31') AS in_window,
        count(source) FILTER ({sql.missing("decision_date")}) AS undated
    FROM federal_courts c
    FULL JOIN (SELECT * FROM court_metadata WHERE source = '{FEDERAL_SOURCE}') m
        ON c.court = m.court
    GROUP BY ALL"""


def filing_lag_by_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in days from decision to record creation for each federal court."""
    return filing_lags.lag_by_court(read_cases(spark, data_dir))


FILING_LAG_BY_COURT_SQL = f"""
    SELECT court, count(*) AS case_count, avg(lag_days) AS avg_lag,
        list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag,
        list(lag_days ORDER BY lag_days)[(9 * count(*) + 9) // 10] AS p90_lag,
        max(lag_days) AS max_lag,
        count(*) FILTER (left(filing_date, 4) <> left(decision_date, 4)) AS other_year
    FROM (SELECT *,
              ({sql.parse_iso_date("filing_date")} - {sql.parse_iso_date("decision_date")})::INTEGER
                  AS lag_days
          FROM court_metadata WHERE source = '{FEDERAL_SOURCE}')
    WHERE lag_days IS NOT NULL GROUP BY court"""
