"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import json
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from docketry.operators import lookups
from docketry.plans.maintenance import compact
from docketry.queries import archive, landing, loads, streams
from docketry.session import session_setting
from docketry.sources.api_pages import explode_page_items
from docketry.sources.bulk_tree import stream_bulk_tree
from docketry.sources.landing import (
    LandingRun,
    federal_landing_lines,
    stream_landed_lines,
)
from docketry.sources.tables import read_cases, stream_parquet, stream_table
from docketry.storage.buckets import get_or_create_bucketed_table
from docketry.storage.commits import CommitLog
from docketry.storage.store import CaseStore
from docketry.streaming import cases, ingest, monitors
from tests.awkward_tables import build_edge_case_tables
from tests.builders import (
    add_table_file,
    federal_record,
    make_df,
    line_rows,
    make_response,
    response_rows,
    state_case,
    state_record,
    write_tree,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    plan_of,
    run_sql,
    inject_crash,
)


@pytest.fixture
def deliver_in_parts(spark, tmp_path):
    """Stream shuffled edge-case rows as three files, each with an mtime a month before the last.

    The query is restarted for each file. Failures are injected just before the second batch is
    committed to the sink, and just after the third is committed.
    """

    def deliver(start_query, *table_names: str) -> None:
        input_dir = tmp_path / "arrivals"
        rows_by_table = build_edge_case_tables()

        def run_query() -> None:
            start_query(
                *[stream_table(spark, str(input_dir), name) for name in table_names]
            ).awaitTermination()

        for name in table_names:
            random.Random(5).shuffle(rows_by_table[name])
        for batch_id in range(3):
            for name in table_names:
                file = add_table_file(input_dir, name, rows_by_table[name][batch_id::3])
                mtime = file.stat().st_mtime - batch_id * 31 * 86_400
                os.utime(file, (mtime, mtime))
            if batch_id:
                with inject_crash(CommitLog, "mark_done", done=batch_id == 2):
                    with pytest.raises(StreamingQueryException):
                        run_query()
            run_query()

    return deliver


def test_federal_lines_are_ingested_exactly_once(
    spark, folder, deliver_in_parts, awkward_dir
):
    store = CaseStore(folder / "store")
    rejects_dir = folder / "rejects"
    deliver_in_parts(
        lambda df: ingest.start_federal_ingest(
            df, store, rejects_dir, folder / "checkpoint"
        ),
        "federal_lines",
    )
    assert_matches_sql(store.read(), landing.FEDERAL_CASES_SQL, awkward_dir)
    expected_sql = f"SELECT line_id, reason FROM ({landing.REJECTED_LINES_SQL}) WHERE line_id >= 1000"
    rejects_df = spark.read.parquet(rejects_dir.path).select("line_id", "reason")
    assert_same_rows(rejects_df, run_sql(expected_sql, awkward_dir))


def test_bulk_files_are_ingested_exactly_once(
    spark, folder, deliver_in_parts, awkward_dir
):
    store = CaseStore(folder / "store")
    rejects_dir = folder / "rejects"
    deliver_in_parts(
        lambda df: ingest.start_state_ingest(
            df, store, rejects_dir, folder / "checkpoint"
        ),
        "state_files",
    )
    assert_matches_sql(store.read(), loads.ARCHIVE_CASES_SQL, awkward_dir)
    assert_matches_sql(
        spark.read.parquet(rejects_dir.path), archive.BULK_REJECTS_SQL, awkward_dir
    )


def test_late_arriving_version_does_not_overwrite_newer(
    folder, deliver_in_parts, awkward_dir
):
    current_cases = cases.CurrentFederalCases(folder, max_parts=2)
    deliver_in_parts(current_cases.start, "federal_lines")
    assert_matches_sql(current_cases.read(), streams.CURRENT_CASES_SQL, awkward_dir)


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 1 << 20], ids=["large batch", "small batch"]
)
def test_new_cases_are_emitted_exactly_once(
    spark, folder, deliver_in_parts, awkward_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    new_cases = cases.NewCases(folder)
    stored_df = read_cases(spark, awkward_dir)
    deliver_in_parts(
        lambda *dfs: new_cases.start(*dfs, stored_df), "federal_lines", "state_lines"
    )
    assert_matches_sql(new_cases.read(), streams.NEW_CASES_SQL, awkward_dir)


@pytest.mark.parametrize(
    "make, table, statement",
    [
        (monitors.court_activity_monitor, "court_metadata", streams.COURT_ACTIVITY_SQL),
        (
            monitors.completeness_monitor,
            "federal_lines",
            streams.DAILY_COMPLETENESS_SQL,
        ),
        (monitors.fetch_rate_monitor, "federal_pages", streams.FETCH_RATE_SQL),
    ],
    ids=["court activity", "completeness", "fetch rate"],
)
def test_running_aggregates_count_each_row_exactly_once(
    folder, deliver_in_parts, awkward_dir, make, table, statement
):
    monitor = make(folder)
    deliver_in_parts(monitor.start, table)
    assert_matches_sql(monitor.read(), statement, awkward_dir)


def test_active_stream_updates_output_as_files_arrive(spark, folder, tmp_path):
    input_dir = tmp_path / "arrivals"
    current_cases = cases.CurrentFederalCases(folder)
    add_table_file(input_dir, "federal_lines", [])
    query = current_cases.start(
        stream_table(spark, str(input_dir), "federal_lines"), "200 milliseconds"
    )
    try:
        for line_id, name in enumerate(["first", "second"], 1):
            lines = line_rows([federal_record(case_name=name)], line_id)
            add_table_file(input_dir, "federal_lines", lines)
            query.processAllAvailable()
            assert_same_rows(
                current_cases.read().select("case_name", "sightings"), [(name, line_id)]
            )
    finally:
        query.stop()


def test_new_volumes_on_disk_are_ingested_incrementally(folder, tmp_path):
    store = CaseStore(folder / "store")
    for case_id, path in enumerate(
        ["vol2/json/a.json", "json/a.json", "vol1/json/a.json"]
    ):
        write_tree(
            tmp_path / "archive", {path: state_record(case_id), f"{path}.tmp": {}}
        )
        files_df = stream_bulk_tree(folder / "archive")
        query = ingest.start_state_ingest(
            files_df, store, folder / "rejects", folder / "checkpoint"
        )
        query.awaitTermination()
    assert_same_rows(store.read(), [state_case(case_id) for case_id in range(3)])


def test_hidden_and_empty_files_are_ingested_exactly_once(spark, folder, tmp_path):
    store = CaseStore(folder / "store")

    def run_ingest():
        files_df = stream_bulk_tree(folder / "archive")
        query = ingest.start_state_ingest(
            files_df, store, folder / "rejects", folder / "checkpoint"
        )
        query.awaitTermination()

    names = ["a", "_b", ".c", "_d=1"]
    first_batch = {
        f"json/{name}.json": state_record(case_id) for case_id, name in enumerate(names)
    }
    write_tree(tmp_path / "archive", first_batch | {"json/empty.json": ""})
    with inject_crash(CaseStore, "append_once", done=True), pytest.raises(
        StreamingQueryException
    ):
        run_ingest()
    run_ingest()
    second_batch = {
        "json/_e.json": state_record(4),
        "vol1/json/a.json": state_record(5),
    }
    write_tree(tmp_path / "archive", second_batch)
    run_ingest()
    assert_same_rows(store.read(), [state_case(case_id) for case_id in range(6)])
    rejects_df = spark.read.parquet((folder / "rejects").path).select(
        "file_path", "reason"
    )
    assert_same_rows(rejects_df, [("json/empty.json", "invalid_json")])


def test_landing_files_are_streamed_from_disk(spark, folder, tmp_path):
    current_cases = cases.CurrentFederalCases(folder / "current")
    landing_dir = folder / "landed"
    write_tree(tmp_path / "landed", {"early.jsonl": federal_record(case_name="old")})
    current_cases.start(stream_landed_lines(landing_dir)).awaitTermination()

    pages = response_rows(
        [make_response({"results": [federal_record(case_name="new")]})]
    )
    lines_df = federal_landing_lines(
        explode_page_items(make_df(spark, pages, "federal_pages"))
    )
    LandingRun(landing_dir / "run").write(lines_df)
    current_cases.start(stream_landed_lines(landing_dir)).awaitTermination()
    assert_same_rows(
        current_cases.read().select("case_name", "sightings"), [("new", 2)]
    )


def test_partitioned_store_appends_are_streamed_incrementally(spark, folder):
    store = CaseStore(folder / "store")
    monitor = monitors.court_activity_monitor(folder / "figures")
    for year in (1850, 1860):
        store.append_once(make_df(spark, [state_case(year=year)]), f"load_{year}")
        monitor.start(stream_parquet(store.folder, store.schema)).awaitTermination()
    assert_same_rows(monitor.read(), [("high", "state", 2, 2, 1850, 1860)])


def test_monitor_does_not_double_count_after_compaction(spark, folder):
    store = CaseStore(folder / "store")
    store.create(make_df(spark, [state_case(1), state_case(1), state_case(2)]))
    monitor = monitors.court_activity_monitor(folder / "figures")
    query = monitor.start(
        stream_parquet(store.folder, store.schema), "200 milliseconds"
    )
    query.processAllAvailable()
    compact(store.read(), store)
    with pytest.raises(StreamingQueryException, match="was rewritten"):
        query.awaitTermination(60)
    assert_same_rows(monitor.read().select("case_count"), [(3,)])
    monitor.start(stream_parquet(store.folder, store.schema)).awaitTermination()
    assert_same_rows(monitor.read().select("case_count"), [(2,)])


def test_ties_in_landing_files_resolve_to_latest_line(folder, tmp_path):
    current_cases = cases.CurrentFederalCases(folder / "current")
    for file_name, names in [("b.jsonl", "zy"), ("a.jsonl", "x")]:
        lines = [
            json.dumps(federal_record(n, case_name=name))
            for name in names
            for n in range(40)
        ]
        write_tree(tmp_path / "landed", {file_name: "\n".join(lines)})
        current_cases.start(stream_landed_lines(folder / "landed")).awaitTermination()
        assert_same_rows(current_cases.read().select("case_name"), [(names[-1],)] * 40)


def test_bucketed_data_survives_table_drop_and_is_not_shuffled_in_join(spark, folder):
    table_name = get_or_create_bucketed_table(
        spark.range(100).selectExpr("id % 50 AS key"), folder
    )
    spark.sql(f"DROP TABLE {table_name}")
    batch_df = spark.range(48, 52).toDF("key")
    existing_keys_df = spark.table(get_or_create_bucketed_table(batch_df, folder))
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        new_keys_df = batch_df.distinct().join(existing_keys_df, "key", "left_anti")
        assert "Bucketed: true" in plan_of(new_keys_df)
        assert plan_of(new_keys_df).count(") Exchange") <= 1
        assert_same_rows(new_keys_df, [(50,), (51,)])
