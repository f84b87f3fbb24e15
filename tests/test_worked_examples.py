"""Tests for each job on small inputs, with hand-computed results covering ties, gaps and nulls."""

import pytest

from docketry.queries import (
    archive,
    landing,
    maintenance,
    pulls,
    quality,
    reports,
    trends,
)
from docketry.schema import FEDERAL_SOURCE as FEDERAL
from docketry.schema import STATE_SOURCE as STATE
from tests.builders import (
    federal_case,
    federal_record,
    file_rows,
    line_rows,
    make_response,
    response_rows,
    state_case,
    state_record,
    write_tables,
)
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, cases=(), **tables):
        data_dir = write_tables(
            tmp_path / job.__name__, court_metadata=list(cases), **tables
        )
        return job(spark, data_dir)

    return run_job


def make_cases_for_years(*years, **overrides) -> list[dict]:
    return [state_case(year=year, **overrides) for year in years]


def test_yearly_reports_start_after_1800_and_yoy_is_null_after_gap(run):
    cases = make_cases_for_years(
        None, 0, 1800, 1801, 1801, 1802, 18500601
    ) + make_cases_for_years(1801, document_count=4)
    assert_same_rows(run(reports.year_range, cases), [(STATE, 1801, 18500601, 5, 3)])
    assert_same_rows(
        run(trends.year_over_year, cases).drop("source"),
        [
            (1801, 3, None, None, None),
            (1802, 1, 3, -2, -200 / 3),
            (18500601, 1, None, None, None),
        ],
    )
    assert_same_rows(
        run(trends.document_volume_by_year, cases).drop("jurisdiction"),
        [(1801, 3, 6, 2.0, 1), (1802, 1, 1, 1.0, 0), (18500601, 1, 1, 1.0, 0)],
    )


def test_moving_average_zero_fills_missing_months(run):
    periods = [(1850, 12)] * 3 + [(1851, 12), (1852, 13), (2101, 1)]
    cases = [state_case(year=year, month=month) for year, month in periods]
    zero_filled_rows = [(1851, month, 0, 3 / (month + 1), 3) for month in range(1, 12)]
    assert_same_rows(
        run(trends.monthly_trend, cases).drop("source"),
        [(1850, 12, 3, 3.0, 3), *zero_filled_rows, (1851, 12, 1, 1 / 12, 4)],
    )


def test_missing_years_are_reported_as_gaps_and_zero_filled_in_trend(run):
    cases = make_cases_for_years(
        1850, 1851, 1853, 1853, court="gap"
    ) + make_cases_for_years(1850, 1851, 1852, court="flat")
    cases += make_cases_for_years(1850, 1860, 2101, court="two") + make_cases_for_years(
        1850, 1852, 1854, court=""
    )
    assert_same_rows(
        run(trends.court_coverage_gaps, cases).drop("jurisdiction"),
        [("gap", 1852, 1852, 1, 1, 2), ("two", 1851, 1859, 9, 1, 1)],
    )
    assert_same_rows(
        run(trends.court_volume_trend, cases).drop("jurisdiction"),
        [("gap", 1850, 1853, 0.2, 1.3, 0.1), ("flat", 1850, 1852, 0.0, 1.0, None)],
    )


def test_leading_courts_break_ties_by_code_point(run):
    cases = [state_case(court=court) for court in [*"zzZabcdefghi", "", None]]
    tied_rows = [(rank, court, 1, 1 / 12) for rank, court in enumerate("Zabcdefgh", 2)]
    result_df = run(trends.leading_courts_by_decade, cases).drop(
        "jurisdiction", "decade"
    )
    assert_same_rows(result_df, [(1, "z", 2, 2 / 12), *tied_rows])


def test_rollup_distinguishes_null_court_from_subtotal(run):
    cases = [state_case(1, court=None, year=None), state_case(1, court="")]
    cases += [state_case("", court="")]
    assert_same_rows(
        run(trends.activity_rollup, cases),
        [
            ("all", None, None, None, 3, 3, 1),
            ("jurisdiction", "state", None, None, 3, 3, 1),
            ("court", "state", None, None, 1, 1, 1),
            ("court", "state", "", None, 2, 2, 1),
            ("year", "state", None, None, 1, 1, 1),
            ("year", "state", "", 1850, 2, 2, 1),
        ],
    )


def test_filing_lag_requires_two_valid_full_dates_and_may_be_negative(run):
    decision_dates = ["2020-01-04", "2020-01-02", "2019-12-31", "2019-12-23"]
    decision_dates += ["2019-02-29", "2019-12", None]
    cases = [
        federal_case(filing_date="2020-01-02", decision_date=date)
        for date in decision_dates
    ]
    assert_same_rows(
        run(
            trends.filing_lag_by_court, [*cases, federal_case(court=None), state_case()]
        ),
        [("ca1", 4, 2.5, 0, 10, 10, 2), (None, 1, 3.0, 3, 3, 3, 0)],
    )


def test_date_precision_is_classified_without_trimming(run):
    dates = [None, "", "1852-02-29", "1850-06", "1850"]
    dates += ["1850-02-29", "1850-13", " 1850", "0000", "x"]
    result_df = run(
        quality.date_precision_profile, [state_case(filing_date=date) for date in dates]
    )
    counts = {"missing": 2, "day": 1, "month": 1, "year": 1, "malformed": 5}
    expected = [
        ("filing_date", precision, count, count / 10)
        for precision, count in counts.items()
    ]
    assert_same_rows(
        result_df.drop("source"), [*expected, ("decision_date", "day", 10, 1.0)]
    )


def test_null_and_empty_count_as_missing_but_whitespace_and_zero_do_not(run):
    cases = [state_case(case_name=None), state_case("", case_name="")]
    cases += [state_case(case_name=" ", year=0)]
    result_df = run(reports.completeness_by_source, cases).drop("source")
    assert_same_rows(
        result_df.where("null_count > 0 OR field = 'year'"),
        [
            ("case_id", 3, 2, 1, 66.67),
            ("case_name", 3, 1, 2, 33.33),
            ("year", 3, 3, 0, 100.0),
        ],
    )
    cases += [state_case(court=None), state_case(court="")]
    assert_same_rows(
        run(quality.completeness_by_court_decade, cases).drop("source"),
        [
            ("high", 1850, 2, 1, 0, 2, 0, 0.0),
            ("high", None, 1, 0, 0, 0, 1, 1.0),
            *[(court, 1850, 1, 0, 0, 0, 0, 0.0) for court in (None, "")],
        ],
    )


def test_duplicate_ids_require_same_source_and_exact_string_match(run):
    cases = (
        [state_case(1)] * 2
        + [state_case("")] * 2
        + [federal_case(n) for n in (1, "02", "")]
    )
    cases += [state_case(2, court=None)] * 2 + [state_case(2, court="", month=7)]
    assert_same_rows(
        run(quality.repeated_case_keys, cases),
        [(STATE, "1", 2, 1, ""), (STATE, "2", 3, 2, "court,month")],
    )
    assert_same_rows(run(quality.cross_source_id_overlap, cases), [("1", 1, 2)])


def test_canonical_court_label_breaks_frequency_ties_lexicographically(run):
    courts = ["high", "High", "low ", "low ", "LOW", "", " ", None]
    cases = [state_case(court=court) for court in courts] + [federal_case(court="HIGH")]
    assert_same_rows(
        run(quality.court_label_variants, cases),
        [(STATE, "high", 1, "High"), (STATE, "LOW", 1, "low ")],
    )


def test_labels_in_same_record_are_merged_into_one_court(run):
    lines = line_rows(state_record(court={"slug": slug, "name": "B"}) for slug in "ac")
    cases = (
        make_cases_for_years(0, 1850, court="a")
        + make_cases_for_years(1860, court="c")
        + make_cases_for_years(0, court="d")
    )
    assert_same_rows(
        run(
            landing.by_merged_court,
            [*cases, federal_case(court="a")],
            state_lines=lines,
        ),
        [("B", 2, 3, 3, 1850, 1860), ("d", 1, 1, 1, None, None)],
    )


def test_batch_summary_raw_key_profile_and_schema_validation(run):
    records = [{}, {"court": None, "date": 1850}, {"date": "x"}, "7"]
    tables = {
        "federal_lines": line_rows(["[]", ""], file_name="bad"),
        "state_lines": line_rows(records, file_name="good"),
    }
    assert_same_rows(
        run(landing.batch_summary, **tables),
        [(FEDERAL, "bad", 2, 0, 0, None, None), (STATE, "good", 1, 3, 1, 0, 1850)],
    )
    assert_same_rows(
        run(landing.raw_key_profile, **tables).drop("source"),
        [
            ("court", "null", 1, 1 / 3),
            ("date", "number", 1, 1 / 3),
            ("date", "string", 1, 1 / 3),
        ],
    )
    assert_same_rows(
        run(
            quality.validate_schema,
            [state_case()] * 2,
            state_files=file_rows({"a": None}),
        ),
        [
            ("court_metadata", True, [], 2),
            ("federal_pages", False, ["case_id", "filing_date", "source"], 0),
            ("state_files", False, ["case_id", "court", "filing_date", "source"], 1),
        ],
    )


def test_counts_opinions_nested_in_casebody(run):
    dissents = {"opinions": [{"type": "dissent"}] * 3}
    lines = line_rows(
        [
            state_record(opinions=[], casebody=dissents),
            state_record(opinions=[{"type": ""}], casebody=dissents, court=None),
            state_record(
                opinions=[{"type": "majority"}] * 2, casebody="text", decision_date=None
            ),
        ]
    )
    assert_same_rows(
        run(landing.document_count_audit, state_lines=lines),
        [("high", 2, 3, 5, 1), (None, 1, 1, 3, 1)],
    )
    assert_same_rows(
        run(landing.opinion_types_by_decade, state_lines=lines),
        [(1850, "dissent", 3, 0.75), (1850, None, 1, 0.25), (None, "majority", 2, 1.0)],
    )


def test_volume_summary_counts_files_without_records(run):
    files = {
        "vol1/json/a.json": [state_record(opinions=[1, 2]), {}, None],
        "vol1/json/b.json": [7],
        "vol2/json/a.json": {"cases": []},
        "vol2/json/b.json": None,
        "vol3/a.json": {},
    }
    assert_same_rows(
        run(archive.state_volume_summary, state_files=file_rows(files)),
        [("vol1", 2, 1, 2, 3, 2, 1850, 1850), ("vol2", 2, 2, 0, 0, 0, None, None)],
    )


def test_pagination_cycle_stops_at_fifty_visits_and_counts_records_once(run):
    cyclic_url = "/list?cursor=2"
    pages = response_rows(
        [
            make_response("busy", status=429),
            make_response({"count": 5, "next": cyclic_url, "results": [{}, None, {}]}),
            make_response({"next": cyclic_url, "results": [{}]}, cyclic_url),
            make_response({"next": None, "results": []}, cyclic_url),
            make_response({"results": [{}]}, cyclic_url, court="never started"),
        ]
    )
    assert_same_rows(
        run(pulls.page_chain_walk, federal_pages=pages).drop("pull_id", "court"),
        [(1, 2, 2, 2), *[(visit, 3, 1, visit + 1) for visit in range(2, 51)]],
    )
    assert_same_rows(
        run(pulls.pull_shortfall, federal_pages=pages), [(1, "ca1", 5, 3, 2)]
    )


def test_reverting_to_earlier_values_creates_new_version(run):
    snapshots = [
        ("t3", "A"),
        ("t1", "A"),
        ("t2", "A"),
        ("t2", None),
        ("", "B"),
        ("t4", "C"),
    ]
    lines = line_rows(
        federal_record(_ingested_at=ts, case_name=name) for ts, name in snapshots
    )
    history_df = run(maintenance.federal_case_history, federal_lines=lines)
    assert_same_rows(
        history_df.select(
            "version_no", "case_name", "valid_from", "valid_to", "sightings"
        ),
        [(1, "A", "t1", "t2", 2), (2, None, "t2", "t3", 1), (3, "A", "t3", "t4", 1)]
        + [(4, "C", "t4", None, 1)],
    )
    assert_same_rows(
        run(maintenance.federal_field_changes, federal_lines=lines),
        [
            ("case_name", change_type, 1, 1)
            for change_type in ("emptied", "filled", "altered")
        ],
    )


def test_backfill_uses_latest_record_even_if_less_complete(run):
    older = federal_record(1, docket_number="old", citation_count=9, _ingested_at=None)
    newer = federal_record(1, precedential_status="", citation_count=[1.5])
    cases = [federal_case(1), federal_case(1), state_case(1), federal_case("")]
    lines = line_rows([newer, older, federal_record("", docket_number="no id")])
    result_df = run(maintenance.store_field_backfill, cases, federal_lines=lines)
    assert_same_rows(
        result_df.select(result_df.columns[10:]),
        [("", "[1.5]", None, True)] * 2 + [(None, None, None, False)] * 2,
    )
