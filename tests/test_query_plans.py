"""Check physical plans for the optimizations that keep jobs efficient on a large store."""

import re

import pytest

from docketry.operators import ordering, reports
from docketry.queries import archive, landing, quality
from docketry.queries import reports as report_queries
from docketry.schema import STATE_SOURCE
from docketry.session import session_setting
from docketry.storage.store import CaseStore
from tests.builders import federal_case, make_df, state_case
from tests.support import assert_same_rows, local_files, plan_of


@pytest.mark.parametrize(
    "query, columns",
    [
        (report_queries.by_source, {"source"}),
        (report_queries.by_year, {"source", "year"}),
        (report_queries.top_courts, {"court", "jurisdiction", "year"}),
        (report_queries.by_court, {"court", "jurisdiction", "document_count", "year"}),
        (quality.cross_source_id_overlap, {"case_id", "source"}),
        (landing.normalize_state, {"line"}),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_query_uses_single_scan_with_column_pruning(spark, sample_dir, query, columns):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(query(spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize("name", reports.STANDARD_REPORTS)
def test_report_uses_single_scan_with_partial_aggregation(spark, sample_dir, name):
    plan = plan_of(getattr(report_queries, name)(spark, sample_dir))
    assert plan.count("ReadSchema") == 1
    assert "partial_sum" in plan and "Join" not in plan


def test_limit_avoids_global_sort(spark, sample_dir):
    for query in (report_queries.top_courts, archive.state_scan_limit):
        plan = plan_of(query(spark, sample_dir))
        assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("query", [landing.normalize_federal, landing.normalize_state])
def test_normalize_parses_json_once_without_python_udf_or_shuffle(
    spark, sample_dir, query
):
    plan = plan_of(query(spark, sample_dir))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_read_months_prunes_partitions_outside_range(spark, folder):
    store = CaseStore(folder / "store")
    in_range_cases = [
        state_case(1, year=1855, month=13),
        state_case(2, year=1860, month=0),
    ]
    store.create(make_df(spark, in_range_cases))
    in_range_files = set(local_files(store.read()))
    out_of_range_months = [(1855, 6), (1860, 7), (1857, None), (None, None)]
    out_of_range_cases = [
        state_case(year=year, month=month) for year, month in out_of_range_months
    ]
    store.append(make_df(spark, [*out_of_range_cases, federal_case(year=1857)]))
    for file in set(local_files(store.read())) - in_range_files:
        # Corrupt the files that should be pruned, so opening any of them fails the read.
        file.write_text("no Parquet")
    assert_same_rows(
        store.read_months(STATE_SOURCE, (1855, 7), (1860, 6)), in_range_cases
    )


def test_top_n_per_group_applies_partial_limit_before_both_shuffles(spark, monkeypatch):
    monkeypatch.setattr(ordering, "materialize", plan_of)
    df = spark.range(10**6, numPartitions=4).selectExpr("id", "id % 3 AS court")
    with session_setting(spark, "spark.sql.shuffle.partitions", "2000"):
        plan = ordering.first_rows_per_group(df, ["court"], ["id"], 5_000, "number")
    assert plan.count("5000, Partial") == plan.count("hashpartitioning") == 2
