"""Parsing of full, partial and malformed date strings in the source data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    floor,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    substring,
    try_element_at,
    when,
)

# Trend reports exclude years up to 1800, including the sentinel 0 for undated state cases.
FIRST_REPORTED_YEAR = 1801
# Gap-filled reports also need an upper bound, because "18500601" is parsed as a year.
LAST_PLAUSIBLE_YEAR = 2100

_INTEGER = r"\s*\+?([0-9]+)\s*"
_YEAR_MONTH = rf"(?sU)\A{_INTEGER}(?:-{_INTEGER}(?:-.*)?)?\z"
_EXACT_YEAR = r"\A(?!0000)[0-9]{4}"


def date_part(text: Column) -> Column:
    """Extract the date from an ISO date or timestamp string, without time zone conversion."""
    return substring(text, 1, 10)


def with_year_month(
    df: DataFrame, date_column: str, unreadable: int | None = None
) -> DataFrame:
    """Add `year` and `month`, parsed from the first two '-'-separated components of a date.

    The month defaults to 1 for year-only dates. Unless both components are 32-bit integers, both
    columns are set to `unreadable`. Ranges are not validated, so "1850-13" has month 13.
    """

    def parse_component(group_index: int) -> Column:
        # Failed casts are slow, so convert non-matching text to null first.
        digits = regexp_extract(date_column, _YEAR_MONTH, group_index)
        return nullif(digits, lit("")).try_cast("int")

    has_month = col(date_column).contains("-")
    components = {
        "year": parse_component(1),
        "month": when(has_month, parse_component(2)).otherwise(1),
    }
    is_parsed = col("year").isNotNull() & col("month").isNotNull()
    return df.withColumns(components).withColumns(
        {name: when(is_parsed, col(name)).otherwise(unreadable) for name in components}
    )


def parse_calendar_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format as a DATE; otherwise return null."""
    return when(
        text.rlike(_EXACT_YEAR + r"-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def date_kind(text: Column) -> Column:
    """Classify a date's precision as 'missing', 'day', 'month', 'year' or 'malformed'."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(parse_calendar_date(text).isNotNull(), "day")
        .when(text.rlike(_EXACT_YEAR + r"-(0[1-9]|1[0-2])\z"), "month")
        .when(text.rlike(_EXACT_YEAR + r"\z"), "year")
        .otherwise("malformed")
    )


def parse_partial_date(text: Column) -> Column:
    """Pad a month or year to its first day, keep full dates, and return null for anything else."""
    suffixes = create_map(*map(lit, ("day", "", "month", "-01", "year", "-01-01")))
    return concat(text, try_element_at(suffixes, date_kind(text)))


def expand_year_month(text: Column) -> Column:
    """Expand YYYY-MM to YYYY-MM-01, leaving any other text unchanged."""
    is_year_month = (octet_length(text) == 7) & text.rlike(r"\A[0-9]{4}-[0-9]{2}\z")
    return when(is_year_month, concat(text, lit("-01"))).otherwise(text)


def has_reported_year() -> Column:
    """Return whether `year` is in range for trend reports."""
    return col("year") >= FIRST_REPORTED_YEAR


def has_plausible_year() -> Column:
    """Return whether `year` is in range for gap-filled reports."""
    return col("year").between(FIRST_REPORTED_YEAR, LAST_PLAUSIBLE_YEAR)


def decade() -> Column:
    """Round `year` down to its decade, e.g. 1850 for 1850 to 1859."""
    return floor(col("year") / 10) * 10
