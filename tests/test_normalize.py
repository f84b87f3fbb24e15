"""Tests for the rules that normalize raw records to the unified schema."""

from docketry.functions.dates import with_year_month
from docketry.operators.normalize import (
    expand_partial_dates,
    normalize_federal,
    normalize_state,
)
from tests.builders import (
    federal_case,
    federal_record,
    make_df,
    line_rows,
    state_case,
    state_record,
)
from tests.support import assert_same_rows

UNDATED = {"year": 0, "month": 0}


def make_date_fields(date_str) -> dict:
    return {"filing_date": date_str, "decision_date": date_str}


def assert_normalized(spark, normalize, pairs):
    lines_df = make_df(spark, line_rows(record for record, _ in pairs), "state_lines")
    assert_same_rows(normalize(lines_df), [expected for _, expected in pairs])


def test_parses_year_and_month_from_full_partial_and_malformed_dates(spark):
    parseable = {
        "2014-09-15": (2014, 9),
        "1846-11": (1846, 11),
        "1846": (1846, 1),
        " 2014 ": (2014, 1),
        "1850 - 6-x": (1850, 6),
        "1850-13": (1850, 13),
        "20141101": (20141101, 1),
        "2147483647": (2147483647, 1),
    }
    malformed = [
        None,
        "",
        "2014-",
        "2014-xx",
        "2014/05/01",
        "-5",
        "2014.7",
        "1_9",
        "2147483648",
    ]
    expected = parseable | dict.fromkeys(malformed, (None, None))
    dates_df = make_df(spark, [(text,) for text in expected], "text string")
    assert_same_rows(
        with_year_month(dates_df, "text"),
        [(text, *parts) for text, parts in expected.items()],
    )


def test_federal_dates_keep_source_time_zone_and_are_null_when_missing(spark):
    undated = {"filing_date": None, "year": None, "month": None}
    assert_normalized(
        spark,
        normalize_federal,
        [
            (federal_record(1), federal_case(1)),
            (federal_record(2, date_created=None), federal_case(2, **undated)),
            (federal_record(3, date_created=""), federal_case(3, **undated)),
            (federal_record(4, date_filed=""), federal_case(4, decision_date=None)),
            (
                {},
                federal_case("", court="", case_name="", decision_date=None, **undated),
            ),
        ],
    )


def test_ids_are_cast_to_string_regardless_of_json_type(spark):
    ids = [
        (2**53 + 1, "9007199254740993"),
        (24739400.0, "24739400.0"),
        (-12345678.25, "-12345678.25"),
        ("2.4739438E7", "2.4739438E7"),
        ("007", "007"),
        (True, "true"),
        (None, None),
    ]
    assert_normalized(
        spark,
        normalize_federal,
        [
            (federal_record(raw), federal_case() | {"case_id": expected})
            for raw, expected in ids
        ],
    )


def test_state_date_falls_back_only_when_key_is_absent(spark):
    base = {"id": 1, "name": "A v. B", "court": "high"}
    assert_normalized(
        spark,
        normalize_state,
        [
            (
                base | {"date": "1847"},
                state_case(**make_date_fields("1847"), year=1847, month=1),
            ),
            (
                base | {"date": 1848},
                state_case(**make_date_fields("1848"), year=1848, month=1),
            ),
            (
                base | {"decision_date": None, "date": "1847"},
                state_case(**make_date_fields(None), **UNDATED),
            ),
            (
                base | {"decision_date": "1850-06-03T10:00", "date": "1847"},
                state_case(),
            ),
            (base, state_case(**make_date_fields(""), **UNDATED)),
        ],
    )


def test_state_court_uses_slug_and_falls_back_to_name(spark):
    courts = [
        ({"slug": "s", "name": "N"}, "s"),
        ({"slug": None, "name": "N"}, None),
        ({"name": "N"}, "N"),
        ({}, ""),
        ("plain", "plain"),
        ('{"slug": "quoted"}', '{"slug": "quoted"}'),
        (7, "7"),
        (None, None),
    ]
    assert_normalized(
        spark,
        normalize_state,
        [
            (state_record(case_id, court=raw), state_case(case_id, court=label))
            for case_id, (raw, label) in enumerate(courts)
        ],
    )


def test_document_count_uses_only_top_level_opinions_array(spark):
    counts = [
        ({"opinions": [{}, {}, None]}, 3),
        ({"opinions": []}, 1),
        ({"opinions": None}, 1),
        ({"opinions": {"a": 1, "b": 2}}, 1),
        ({"casebody": {"opinions": [{}, {}]}}, 1),
    ]
    assert_normalized(
        spark,
        normalize_state,
        [
            (state_record(case_id, **fields), state_case(case_id, document_count=count))
            for case_id, (fields, count) in enumerate(counts)
        ],
    )


def test_expand_partial_dates_is_idempotent(spark):
    expanded = {"1846-11": "1846-11-01", "1850-13": "1850-13-01"}
    dates = expanded | {text: text for text in (None, "", "1846", "1846-1", " 1846-11")}
    cases_df = make_df(spark, [state_case(**make_date_fields(text)) for text in dates])
    assert_same_rows(
        expand_partial_dates(expand_partial_dates(cases_df)),
        [state_case(**make_date_fields(text)) for text in dates.values()],
    )
