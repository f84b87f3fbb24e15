"""Queries for federal API pulls: extracts, pagination progress and health checks."""

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import extracts, page_chains, pull_health
from docketry.operators.courts import configured_courts
from docketry.plans.maintenance import extract_incrementally
from docketry.queries import shared_sql as sql
from docketry.schema import FEDERAL_SOURCE
from docketry.settings import FederalSettings
from docketry.sources.api_pages import page_rejects
from docketry.sources.tables import read_cases, read_table
from docketry.storage.parquet_files import save_compacted, save_table
from docketry.storage.scratch import new_run_folder

_ID_NUMBER = (
    "CASE WHEN regexp_full_match(case_id, '[0-9]{1,18}') THEN case_id::BIGINT END"
)


def bounded_court_extract(
    spark: SparkSession,
    data_dir: str,
    court: str | None = None,
    settings: FederalSettings = FederalSettings(),
) -> DataFrame:
    """Simulate a paginated pull of the cases for `court`, or for all configured courts."""
    courts = court or configured_courts(read_table(spark, data_dir, "federal_courts"))
    return extracts.extract_cases_in_window(
        read_table(spark, data_dir, "federal_lines"), courts, settings
    )


BOUNDED_EXTRACT_SQL = f"""
    SELECT court, row_no, (row_no - 1) // 100 + 1 AS page_no,
        case_id, filing_date, decision_date, case_name
    FROM (SELECT *,
              row_number() OVER (PARTITION BY court ORDER BY {_ID_NUMBER}, case_id)::INTEGER
                  AS row_no
          FROM {sql.NEWEST_FEDERAL_ROWS}
          WHERE {_ID_NUMBER} IS NOT NULL AND decision_date BETWEEN '2014-01-01' AND '2024-12-31'
              AND court IN (SELECT court FROM federal_courts WHERE configured))
    WHERE row_no <= 5000"""


def federal_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract landed cases above each configured court's high-water mark (max stored ID)."""
    return extract_incrementally(
        read_cases(spark, data_dir),
        read_table(spark, data_dir, "federal_lines"),
        configured_courts(read_table(spark, data_dir, "federal_courts")),
        new_run_folder(spark, "extracts"),
    )


INCREMENTAL_EXTRACT_SQL = f"""
    WITH marks AS (
        SELECT court, (SELECT max({_ID_NUMBER}) FROM court_metadata m
                       WHERE source = '{FEDERAL_SOURCE}' AND m.court = c.court) AS last_stored_id
        FROM federal_courts c WHERE configured)
    SELECT court, case_id, last_stored_id, filing_date, decision_date, case_name
    FROM {sql.FEDERAL_LINE_ROWS} JOIN marks USING (court)
    WHERE {_ID_NUMBER} > coalesce(last_stored_id, -1)
    QUALIFY row_number() OVER (PARTITION BY court, case_id {sql.NEWEST_FIRST}) = 1"""


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the pagination links for each pull and court, with a running record count."""
    return page_chains.walk_chains(read_table(spark, data_dir, "federal_pages"))


_VISITS = f"""
    WITH RECURSIVE intact AS (
        SELECT pull_id, court, url, response_id, len(results) AS record_count,
            {sql.extract_string("page", "next")} AS next_url,
            CASE WHEN json_type(page, '$.count') LIKE '%BIGINT'
                THEN TRY_CAST(json_extract_string(page, '$.count') AS BIGINT) END AS announced
        FROM {sql.RESPONSES} WHERE results IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY pull_id, court, url ORDER BY response_id) = 1),
    visits AS (
        (SELECT *, 1 AS page_no FROM intact WHERE NOT contains(url, 'cursor=')
         QUALIFY row_number() OVER (PARTITION BY pull_id, court ORDER BY response_id) = 1)
        UNION ALL
        SELECT p.*, v.page_no + 1 FROM visits v
        JOIN intact p ON p.pull_id = v.pull_id AND p.court = v.court AND p.url = v.next_url
        WHERE v.page_no < 50)"""

PAGE_VISITS_SQL = f"""{_VISITS}
    SELECT pull_id, court, page_no, response_id, record_count,
        sum(record_count) OVER (PARTITION BY pull_id, court ORDER BY page_no)::BIGINT
            AS records_so_far
    FROM visits"""


def pull_resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the completion status of each pull and court, with the resume URL if incomplete."""
    resume_points_df = page_chains.resume_points(
        read_table(spark, data_dir, "federal_pages")
    )
    return save_table(resume_points_df, new_run_folder(spark, "resume_points"))


RESUME_POINTS_SQL = f"""{_VISITS}
    SELECT pull_id, court, visited AS pages, records,
        CASE WHEN visited = 0 THEN 'not_started' WHEN resume_url IS NULL THEN 'complete'
             WHEN visited = 50 THEN 'page_limit' ELSE 'broken' END AS outcome, resume_url
    FROM (SELECT pull_id, court, count(page_no)::INTEGER AS visited,
              coalesce(sum(record_count), 0)::BIGINT AS records,
              last(next_url ORDER BY page_no) AS resume_url
          FROM (SELECT DISTINCT pull_id, court FROM federal_pages)
          LEFT JOIN visits USING (pull_id, court) GROUP BY pull_id, court)"""


def pull_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare API-reported and fetched record counts for each pull and court."""
    return page_chains.shortfalls(read_table(spark, data_dir, "federal_pages"))


SHORTFALLS_SQL = f"""{_VISITS}
    SELECT pull_id, court, announced, reached,
        CASE WHEN announced > reached THEN announced - reached
             WHEN announced IS NOT NULL THEN 0 END AS missing
    FROM visits JOIN (
        SELECT pull_id, court, sum(record_count)::BIGINT AS reached FROM intact
        WHERE response_id IN (SELECT response_id FROM visits) GROUP BY ALL) USING (pull_id, court)
    WHERE page_no = 1"""


def api_access_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pull authenticated successfully and received pages."""
    return pull_health.check_api_access(read_table(spark, data_dir, "federal_pages"))


ACCESS_CHECK_SQL = f"""
    SELECT pull_id, {sql.utc("min(fetched_at)")} AS started_at,
        {sql.utc("max(fetched_at)")} AS ended_at, count(*) AS responses, count(results) AS pages,
        count(*) FILTER (r.status = 401) AS denials,
        coalesce(sum(len(results)), 0)::BIGINT AS records,
        if(denials > 0, 'denied', if(pages > 0, 'success', 'no_pages')) AS status
    FROM {sql.RESPONSES} r GROUP BY pull_id"""


def federal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save rejected API responses and page items with their rejection reasons."""
    rejects_df = page_rejects(read_table(spark, data_dir, "federal_pages"))
    return save_compacted(rejects_df, new_run_folder(spark, "page_rejects"))


PAGE_REJECTS_SQL = f"""
    SELECT response_id, court, -1 AS item_no,
        CASE WHEN status IS NULL THEN 'timeout' WHEN status <> 200 THEN 'http_error'
             ELSE 'bad_body' END AS reason
    FROM {sql.RESPONSES} WHERE results IS NULL
    UNION ALL
    SELECT response_id, court, (place - 1)::INTEGER, 'bad_item'
    FROM (SELECT response_id, court, unnest(kinds) AS kind, generate_subscripts(kinds, 1) AS place
          FROM (SELECT *, json_type(page, '$.results[*]') AS kinds FROM {sql.RESPONSES}))
    WHERE kind IS DISTINCT FROM 'OBJECT'"""
