"""Tests that the code paths for skewed groups return the same results as the default paths."""

import random

import pytest
from pyspark.sql.functions import col, collect_list, lit, sha2, sort_array, when

from docketry.operators import ordering, page_chains
from docketry.operators.aliases import with_components
from docketry.operators.extracts import extract_cases_in_window
from docketry.operators.versions import case_history
from docketry.queries import maintenance, pulls
from docketry.session import session_setting
from docketry.settings import FederalSettings
from docketry.sources.tables import read_table
from docketry.storage.store import CaseStore
from tests.builders import (
    federal_record,
    make_df,
    line_rows,
    make_response,
    response_rows,
    state_case,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, rows


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small test inputs span multiple partitions."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@pytest.fixture(scope="module")
def chains_dir(spark, tmp_path_factory):
    """Write page chains below, at and above the page limit, plus a cyclic and a broken chain."""

    def page_url(cursor: int) -> str:
        return f"/list?cursor={cursor}" if cursor else "/list"

    def make_chain(pull_id: int, length: int, last_link: str | None) -> list[dict]:
        links = [*map(page_url, range(1, length)), last_link]
        bodies = [
            {"count": 70, "next": link, "results": [{}] * (i % 3)}
            for i, link in enumerate(links)
        ]
        return [
            make_response(body, page_url(i), pull_id=pull_id)
            for i, body in enumerate(bodies)
        ]

    chain_specs = [
        (1, None),
        (49, None),
        (50, None),
        (51, None),
        (7, page_url(3)),
        (9, page_url(99)),
    ]
    responses = [
        page for i, spec in enumerate(chain_specs) for page in make_chain(i, *spec)
    ]
    random.Random(1).shuffle(responses)
    pages = response_rows(responses + responses[:20])
    return write_tables(tmp_path_factory.mktemp("chains"), federal_pages=pages)


@pytest.mark.parametrize("pages_per_task", [2, 2_000], ids=["by joins", "gathered"])
@pytest.mark.parametrize(
    "walk, statement",
    [
        (page_chains.walk_chains, pulls.PAGE_VISITS_SQL),
        (page_chains.resume_points, pulls.RESUME_POINTS_SQL),
        (page_chains.shortfalls, pulls.SHORTFALLS_SQL),
    ],
    ids=["visits", "resume points", "shortfalls"],
)
def test_page_chains_of_any_length_match_sql(
    spark, chains_dir, walk, statement, pages_per_task
):
    responses = read_table(spark, chains_dir, "federal_pages")
    assert_matches_sql(
        walk(responses, pages_per_task=pages_per_task), statement, chains_dir
    )


def test_case_history_matches_sql_when_split_across_partitions(
    spark, tmp_path, many_slices
):
    rng = random.Random(2)
    names_by_case = {1: ["a"], 2: ["a"] * 15 + ["b"], 3: ["a", "b", None]}
    records = [
        federal_record(
            case_id,
            case_name=rng.choice(names),
            _ingested_at=f"2026-01-{rng.randint(10, 31)}",
        )
        for case_id, names in names_by_case.items()
        for _ in range(150)
    ]
    lines = line_rows([*records, federal_record(4), federal_record(4, case_name="b")])
    data_dir = write_tables(tmp_path, federal_lines=lines)
    history = case_history(
        read_table(spark, data_dir, "federal_lines"), rows_per_task=10
    )
    assert_matches_sql(history, maintenance.CASE_HISTORY_SQL, data_dir)


@pytest.mark.parametrize("limit", [None, 40, 700])
def test_rows_are_numbered_across_partitions(spark, many_slices, monkeypatch, limit):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", 100)
    values = random.Random(3).sample(range(10**6), 1000)
    df = make_df(spark, [(value,) for value in values], "value int")
    expected = [
        (value, row_number)
        for row_number, value in enumerate(sorted(values)[:limit], 1)
    ]
    assert_same_rows(ordering.first_rows(df, ["value"], limit, "number"), expected)


def test_high_volume_court_is_truncated_at_page_limit(spark):
    records = [federal_record(case_id) for case_id in range(2000, 0, -1)]
    moved_record = federal_record(
        2, _source_court="ca9", _ingested_at="2026-02-01T00:00:00"
    )
    lines = make_df(spark, line_rows([moved_record, *records]), "federal_lines")
    extract = extract_cases_in_window(
        lines, "ca1", FederalSettings(page_size=2, max_pages=2)
    )
    assert_same_rows(
        extract.select("row_no", "page_no", "case_id"),
        [(1, 1, "1"), (2, 1, "3"), (3, 2, "4"), (4, 2, "5")],
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain, spokes = (
        [f"{prefix}-{i}" for i in range(200)] for prefix in ("link", "spoke")
    )
    edges = [
        *zip(chain, chain[1:]),
        *[("hub", spoke) for spoke in spokes],
        ("alone", "alone"),
    ]
    nodes = make_df(
        spark, [(node,) for node in (*chain, *spokes, "hub", "alone")], "node string"
    )
    labelled_df = with_components(nodes, make_df(spark, edges, "a string, b string"))
    components = labelled_df.groupBy("component").agg(sort_array(collect_list("node")))
    assert sorted(members for _, members in rows(components)) == [
        ["alone"],
        ["hub", *sorted(spokes)],
        sorted(chain),
    ]


def test_writes_multiple_files_for_skewed_month_and_one_for_small_month(spark, folder):
    constant_columns = {name: lit(value) for name, value in state_case().items()}
    derived_columns = {
        "case_id": sha2(col("id").cast("string"), 256),
        "month": when(col("id") % 2000 == 0, 7).otherwise(6),
    }
    store = CaseStore(folder / "store")
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k"
    ):
        store.create(
            spark.range(16_000, numPartitions=8).withColumns(
                constant_columns | derived_columns
            )
        )
    file_counts = dict(rows(store.inventory().select("month", "file_count")))
    assert file_counts[6] >= 4 and file_counts[7] == 1
