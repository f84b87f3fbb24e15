"""Shared DuckDB SQL fragments for parsing raw records and mapping them to the unified schema."""

from docketry.schema import CASE_COLUMNS, FEDERAL_SOURCE, STATE_SOURCE

COLUMNS = ", ".join(CASE_COLUMNS)


def extract_text(path: str) -> str:
    """Build SQL to extract a JSON path from `record` as text, or '' if the path is absent."""
    return (
        f"CASE WHEN json_type(record, '$.{path}') IS NULL THEN '' "
        f"ELSE json_extract_string(record, '$.{path}') END"
    )


def extract_string(json_expr: str, path: str) -> str:
    """Build SQL to extract a non-empty string at a JSON path, or null for any other value."""
    return (
        f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' "
        f"THEN nullif(json_extract_string({json_expr}, '$.{path}'), '') END"
    )


def year_and_month(date_expr: str, fallback: str = "NULL") -> str:
    """Build SQL to parse `year` and `month` from a date string, using `fallback` on failure."""

    def parse_part(position: int) -> str:
        part = f"split_part({date_expr}, '-', {position})"
        return rf"TRY_CAST(regexp_extract({part}, '^\s*\+?([0-9]+)\s*$', 1) AS INTEGER)"

    year = parse_part(1)
    month = f"CASE WHEN contains({date_expr}, '-') THEN {parse_part(2)} ELSE 1 END"
    is_parseable = f"{year} IS NOT NULL AND {month} IS NOT NULL"
    return (
        f"CASE WHEN {is_parseable} THEN {year} ELSE {fallback} END AS year, "
        f"CASE WHEN {is_parseable} THEN {month} ELSE {fallback} END AS month"
    )


def parse_iso_date(date_expr: str) -> str:
    """Build SQL to parse a strict YYYY-MM-DD string as a DATE, or null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({date_expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {date_expr} >= '0001' THEN TRY_CAST({date_expr} AS DATE) END"
    )


def utc(timestamp_expr: str) -> str:
    """Build SQL to convert a timestamp to naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def missing(column: str) -> str:
    """Build a predicate that is true when `column` is null or an empty string."""
    return f"coalesce({column}::VARCHAR, '') = ''"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded half up to two decimals using integer arithmetic."""
    return f"((200 * {numerator} + {denominator}) // (2 * {denominator}))::DOUBLE / 100"


def parsed_lines(table: str) -> str:
    """Build a subquery of all lines in `table`, with `record` set only for valid JSON."""
    return (
        f"(SELECT *, CASE WHEN json_valid(line) THEN line END AS record FROM {table})"
    )


def line_records(table: str) -> str:
    """Build a subquery of the lines in `table` that are JSON objects."""
    return f"(SELECT * FROM {parsed_lines(table)} WHERE json_type(record) = 'OBJECT')"


def federal_rows(relation: str) -> str:
    """Build a subquery that adds the unified columns of each federal `record` to `relation`."""
    return f"""(
        SELECT *, {year_and_month("filing_date")} FROM (
            SELECT *, {extract_text("id")} AS case_id, 'federal' AS jurisdiction,
                nullif(left({extract_text("date_created")}, 10), '') AS filing_date,
                nullif(left({extract_text("date_filed")}, 10), '') AS decision_date,
                {extract_text("case_name")} AS case_name,
                1::BIGINT AS document_count, '{FEDERAL_SOURCE}' AS source
            FROM {relation}))"""


def state_rows(relation: str) -> str:
    """Build a subquery that adds the unified columns of each state `record` to `relation`."""
    return f"""(
        SELECT *, filing_date AS decision_date, {year_and_month("filing_date", "0")} FROM (
            SELECT *, {extract_text("id")} AS case_id, 'state' AS jurisdiction,
                CASE WHEN json_type(record, '$.court.slug') IS NOT NULL THEN {extract_text("court.slug")}
                     WHEN json_type(record, '$.court') = 'OBJECT' THEN {extract_text("court.name")}
                     ELSE {extract_text("court")} END AS court,
                left(CASE WHEN json_type(record, '$.decision_date') IS NULL THEN {extract_text("date")}
                          ELSE {extract_text("decision_date")} END, 10) AS filing_date,
                {extract_text("name")} AS case_name,
                greatest(json_array_length(record, '$.opinions'), 1)::BIGINT AS document_count,
                '{STATE_SOURCE}' AS source
            FROM {relation}))"""


RESPONSES = """(
    SELECT *, CASE WHEN json_type(page, '$.results') = 'ARRAY'
        THEN [item FOR item IN json_extract(page, '$.results[*]') IF json_type(item) = 'OBJECT']
        END AS results
    FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS page
          FROM federal_pages))"""

CASE_FILES = r"""(
    SELECT *, CASE
        WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]')
        WHEN json_type(document, '$.cases') = 'ARRAY' THEN json_extract(document, '$.cases[*]')
        WHEN json_type(document) = 'OBJECT' AND json_type(document, '$.cases') IS NULL
            THEN [document::JSON] END AS items
    FROM (SELECT *, split_part(file_path, '/', 1) AS folder,
              CASE WHEN json_valid(content) THEN content END AS document
          FROM state_files WHERE regexp_full_match(file_path, '(vol[^/]*/)?json/[^/]*\.json')))"""

FILE_ITEMS = f"""(
    SELECT folder, file_path, unnest(items) AS record,
        (generate_subscripts(items, 1) - 1)::INTEGER AS item_no
    FROM {CASE_FILES})"""

PAGE_ROWS = federal_rows(f"(SELECT court, unnest(results) AS record FROM {RESPONSES})")
ARCHIVE_ROWS = state_rows(
    f"(SELECT * FROM {FILE_ITEMS} WHERE json_type(record) = 'OBJECT')"
)
STATE_LINE_ROWS = state_rows(line_records("state_lines"))
FEDERAL_LINE_ROWS = federal_rows(
    f"""(SELECT *, {extract_text("_source_court")} AS court,
             json_extract_string(record, '$._ingested_at') AS ingested_at
         FROM {line_records("federal_lines")})"""
)

LOADED_ROWS = f"(SELECT {COLUMNS} FROM {PAGE_ROWS} UNION ALL SELECT {COLUMNS} FROM {ARCHIVE_ROWS})"
LANDED_ROWS = f"""(
    SELECT {COLUMNS} FROM {FEDERAL_LINE_ROWS} UNION ALL SELECT {COLUMNS} FROM {STATE_LINE_ROWS})"""

NEWEST_FIRST = "ORDER BY ingested_at DESC NULLS LAST, line_id DESC"
NEWEST_FEDERAL_ROWS = f"""(
    SELECT *, count(*) OVER (PARTITION BY case_id) AS sightings
    FROM {FEDERAL_LINE_ROWS} WHERE case_id <> ''
    QUALIFY row_number() OVER (PARTITION BY case_id {NEWEST_FIRST}) = 1)"""

COURT_YEARS = """(
    SELECT jurisdiction, court, year, count(*) AS cases FROM court_metadata
    WHERE year BETWEEN 1801 AND 2100 AND court <> '' GROUP BY ALL)"""


def court_report(relation: str) -> str:
    """Build the per-court report query for a relation with the unified schema."""
    return f"""
        SELECT court, jurisdiction, count(*) AS case_count, avg(document_count) AS avg_docs,
            count(DISTINCT year) AS years_active
        FROM {relation} GROUP BY court, jurisdiction"""


def coverage_report(relation: str) -> str:
    """Build the federal and state coverage query for a relation with the unified schema."""
    return f"""
        SELECT jurisdiction, source, count(*) AS records, count(DISTINCT court) AS unique_courts,
            {rounded_ratio("sum(document_count)", "count(*)")} AS avg_docs_per_case,
            count(*) FILTER ({missing("decision_date")}) AS missing_decision_date
        FROM {relation} GROUP BY jurisdiction, source"""
