"""Normalization of raw federal and state records to the unified ten-column schema.

The input is any DataFrame with a record's JSON text in the `line` column. For every text column,
a string is kept verbatim, a missing key becomes '', null stays null, and any other value becomes
its JSON text. A fallback key is used only if the preferred key is missing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, nullif, when

from docketry import schema
from docketry.functions import variants
from docketry.functions.dates import date_part, expand_year_month, with_year_month
from docketry.sources.landing import (
    COURT_TAG,
    first_present_member,
    is_record,
    member,
    parse_lines,
    reject_reason,
    with_text_columns,
)
from docketry.sources.rejects import reject

_FEDERAL_KEYS = ("id", COURT_TAG, "date_created", "date_filed", "case_name")
_STATE_KEYS = ("id", "court", "decision_date", "date", "name", "opinions")


def normalize_federal(lines: DataFrame) -> DataFrame:
    """Return one unified row per federal record, skipping other lines and keeping duplicates."""
    return with_federal_columns(lines).where(is_record()).select(*schema.CASE_COLUMNS)


def normalize_state(lines: DataFrame) -> DataFrame:
    """Return one unified row per state record, skipping other lines and keeping duplicates."""
    return with_state_columns(lines).where(is_record()).select(*schema.CASE_COLUMNS)


NORMALIZERS = {
    schema.FEDERAL_SOURCE: normalize_federal,
    schema.STATE_SOURCE: normalize_state,
}


def normalize_landed(federal_lines: DataFrame, state_lines: DataFrame) -> DataFrame:
    """Normalize and union the landed records of both sources, without deduplicating."""
    return normalize_federal(federal_lines).unionByName(normalize_state(state_lines))


def landed_cases_and_rejects(
    federal_lines: DataFrame, state_lines: DataFrame
) -> DataFrame:
    """Return the `normalize_landed` rows with lineage columns, plus a `reject` per invalid line."""

    def classify_lines(
        lines: DataFrame, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        parsed = parse(lines).withColumn("reason", reject_reason())
        reject_col = reject("source", *lines.columns)
        return parsed.select(*schema.CASE_COLUMNS, "file_name", "line_id", reject_col)

    federal = classify_lines(federal_lines, with_federal_columns)
    return federal.unionByName(classify_lines(state_lines, with_state_columns))


def with_federal_columns(
    lines: DataFrame, *more_keys: str, **more_texts: Column
) -> DataFrame:
    """Add the parsed `record`, including any `more_keys`, and the unified columns to every line.

    The filing date is the record's creation date. Missing or empty dates become null, as do the
    year and month of an unparseable filing date. `more_texts` are additional JSON fields to add as
    text columns.
    """
    df = with_text_columns(
        parse_lines(lines, _FEDERAL_KEYS + more_keys),
        case_id=first_present_member(member("id")),
        court=first_present_member(member(COURT_TAG)),
        filing_date=member("date_created"),
        decision_date=member("date_filed"),
        case_name=first_present_member(member("case_name")),
        **more_texts,
    ).withColumns(
        {
            "jurisdiction": lit(schema.FEDERAL_JURISDICTION),
            **{
                name: nullif(date_part(col(name)), lit(""))
                for name in schema.DATE_COLUMNS
            },
            "document_count": lit(1).cast("long"),
            "source": lit(schema.FEDERAL_SOURCE),
        }
    )
    return with_year_month(df, "filing_date")


def with_state_columns(lines: DataFrame, *more_keys: str) -> DataFrame:
    """Add the parsed `record`, including any `more_keys`, and the unified columns to every line.

    If the court is an object, its slug is used, falling back to its name. The archive has one date
    per case, which populates both date columns. Year and month are 0 if it cannot be parsed.
    """
    opinion_count = variants.array_length(col("record.opinions"))
    plain_court = when(~variants.is_object(col("record.court")), member("court"))
    df = with_text_columns(
        parse_lines(lines, _STATE_KEYS + more_keys),
        case_id=first_present_member(member("id")),
        court=first_present_member(
            member("court", "slug"), member("court", "name"), plain_court
        ),
        filing_date=first_present_member(member("decision_date"), member("date")),
        case_name=first_present_member(member("name")),
    ).withColumns(
        {
            "jurisdiction": lit(schema.STATE_JURISDICTION),
            **dict.fromkeys(schema.DATE_COLUMNS, date_part(col("filing_date"))),
            "document_count": greatest(opinion_count, lit(1)).cast("long"),
            "source": lit(schema.STATE_SOURCE),
        }
    )
    return with_year_month(df, "filing_date", unreadable=0)


def expand_partial_dates(cases: DataFrame) -> DataFrame:
    """Expand year-month dates to the first day of the month. This is idempotent."""
    return cases.withColumns(
        {name: expand_year_month(col(name)) for name in schema.DATE_COLUMNS}
    )
