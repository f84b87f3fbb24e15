"""Tests for the standard reports and the analytics stage, using a dataset with known totals."""

import csv

import pytest
from pyspark.errors import ParseException

from docketry.operators import reports
from docketry.plans import analytics
from docketry.schema import CASE_COLUMNS, FEDERAL_SOURCE, STATE_SOURCE
from docketry.sources.tables import read_cases
from tests.builders import federal_case, make_df, state_case
from tests.support import assert_same_rows, rows

# State case counts per inclusive year range, covering the 31 years from 1846 to 1876.
STATE_CASES = {
    (1846, 1849): 552,
    (1850, 1859): 2418,
    (1860, 1869): 1409,
    (1870, 1876): 2430,
}
FEDERAL_COURTS = ("ca1", "ca9", "scotus")

EXPECTED = {
    "by_court": [
        ("high", "state", 6809, 1.0, 31),
        *[(court, "federal", 200, 1.0, 3) for court in FEDERAL_COURTS],
    ],
    "by_jurisdiction": [("state", 6809, 6809, 1), ("federal", 600, 600, 3)],
    "by_source": [(STATE_SOURCE, 6809), (FEDERAL_SOURCE, 600)],
    "by_decade": [
        *[
            (start // 10 * 10, STATE_SOURCE, count)
            for (start, _), count in STATE_CASES.items()
        ],
        (2010, FEDERAL_SOURCE, 600),
    ],
    "completeness": [(field, 7409, 7409, 0, 100.0) for field in CASE_COLUMNS],
    "top_courts": [
        ("high", "state", 6809, 1846, 1876),
        *[(court, "federal", 200, 2014, 2016) for court in FEDERAL_COURTS],
    ],
    "coverage_comparison": [
        ("state", STATE_SOURCE, 6809, 1, 1.0, 0),
        ("federal", FEDERAL_SOURCE, 600, 3, 1.0, 0),
    ],
}


@pytest.fixture(scope="module")
def cases(spark):
    state_cases = [
        state_case(f"{start}-{i}", year=start + i % (end - start + 1))
        for (start, end), count in STATE_CASES.items()
        for i in range(count)
    ]
    federal_cases = [
        federal_case(f"{court}-{i}", court=court, year=2014 + i % 3)
        for court in FEDERAL_COURTS
        for i in range(200)
    ]
    return make_df(spark, state_cases + federal_cases)


def read_report_rows(report_folder) -> list[dict]:
    report_rows = []
    for part_file in sorted(report_folder.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            report_rows += csv.DictReader(file)
    return report_rows


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows_in_order(cases, name):
    assert (
        rows(reports.STANDARD_REPORTS[name](reports.to_case_counts(cases)))
        == EXPECTED[name]
    )


@pytest.mark.parametrize("name", reports.STANDARD_REPORTS)
def test_preaggregated_counts_produce_same_report(spark, awkward_dir, name):
    report = reports.STANDARD_REPORTS[name]
    counts_df = reports.to_case_counts(read_cases(spark, awkward_dir))
    assert_same_rows(report(reports.condense(counts_df)), report(counts_df))


def test_reports_round_half_up(spark):
    case_rows = [state_case(document_count=5)] + [state_case(case_name="")] * 799
    counts_df = reports.to_case_counts(make_df(spark, case_rows))
    assert rows(reports.completeness(counts_df))[0] == ("case_name", 800, 1, 799, 0.13)
    assert reports.coverage_comparison(counts_df).first().avg_docs_per_case == 1.01


def test_completeness_skips_missing_columns(cases):
    report_df = reports.completeness(
        reports.to_case_counts(cases.select("court", "year"))
    )
    assert [row.field for row in report_df.collect()] == ["court", "year"]


@pytest.mark.parametrize("small_tally", [0, 1000], ids=["spread", "single task"])
def test_saved_reports_preserve_order_and_overwrite_previous_output(
    cases, folder, tmp_path, monkeypatch, small_tally
):
    monkeypatch.setattr(analytics, "_SMALL_TALLY", small_tally)
    analytics.save_report(cases.limit(3), folder, "peak_years")
    saved_reports = analytics.run_analytics(cases, folder)

    assert list(saved_reports) == list(reports.STANDARD_REPORTS)
    assert_same_rows(saved_reports["by_court"], EXPECTED["by_court"])
    csv_rows = read_report_rows(tmp_path / "peak_years")
    sort_keys = [(row["source"], -int(row["case_count"])) for row in csv_rows]
    assert len(sort_keys) == 34 and sort_keys == sorted(sort_keys)
    assert (
        cases.sparkSession.sql("SELECT count(*) FROM court_metadata").first()[0] == 7409
    )


def test_failing_report_does_not_block_other_reports(
    cases, folder, monkeypatch, caplog
):
    monkeypatch.setitem(
        reports.STANDARD_REPORTS, "by_year", lambda df: df.select("gone")
    )
    saved_reports = analytics.run_analytics(cases, folder)
    assert set(reports.STANDARD_REPORTS) - set(saved_reports) == {"by_year"}
    assert "Could not save the report by_year" in caplog.text


def test_ad_hoc_sql_is_read_only(cases):
    result_df = analytics.run_sql(
        cases, "SELECT max(year) FROM court_metadata -- the latest\n;"
    )
    assert rows(result_df) == [(2016,)]
    with pytest.raises(ParseException):
        analytics.run_sql(cases, "DROP VIEW court_metadata")


def test_court_report_does_not_double_count_loads_or_years(spark, folder):
    first_df = make_df(spark, [state_case(1), state_case(2, year=1851)])
    second_df = make_df(spark, [state_case(3, document_count=4)])
    analytics.CourtReport(folder).add_load(first_df, "first")
    analytics.CourtReport(folder).add_load(second_df, "second")
    rerun_df = analytics.CourtReport(folder).add_load(second_df, "second")
    assert rows(rerun_df) == [("high", "state", 3, 2.0, 2)]
