"""Tests for crash recovery and idempotency of jobs that modify the store."""

import logging

import pytest
from pyspark.sql.functions import raise_error

from docketry.plans import maintenance
from docketry.plans.releases import ReleaseStore
from docketry.plans.resumable_load import load_pending_folders
from docketry.plans.rollback import rollback_load
from docketry.schema import FEDERAL_SOURCE
from docketry.storage.files import Folder
from docketry.storage.store import CaseStore
from tests.builders import (
    federal_case,
    federal_record,
    file_rows,
    make_df,
    line_rows,
    state_case,
    state_record,
)
from tests.support import Stopped, assert_same_rows, local_files, rows, inject_crash

VOLUMES = ["json", "vol1/json", "vol1-copy/json", "vol10/json"]


@pytest.fixture
def store(folder):
    return CaseStore(folder / "store")


@pytest.fixture
def archive(spark):
    records = [state_record(1), state_record(2, decision_date="1851-06-03")]
    return make_df(
        spark, file_rows({f"{name}/a.json": records for name in VOLUMES}), "state_files"
    )


def stored_ids(store) -> list[str]:
    return sorted(row.case_id for row in store.read().collect())


def test_restart_loads_only_pending_folders(archive, store):
    assert load_pending_folders(archive, store, steps=4, stop_after=1) == 1
    assert stored_ids(store) == ["1", "2"]
    assert load_pending_folders(archive, store, steps=2) == 3
    assert load_pending_folders(archive, store) == 0
    assert stored_ids(store) == ["1"] * 4 + ["2"] * 4


@pytest.mark.parametrize(
    ("moment", "call"),
    [("create_file", 4), ("create_file", 5), ("create_file", 6), ("move_data_into", 2)],
)
def test_crash_during_commit_does_not_lose_or_duplicate_rows(
    archive, store, moment, call
):
    # Each commit creates three files, so every crash point falls in the second batch.
    with inject_crash(Folder, moment, call), pytest.raises(Stopped):
        load_pending_folders(archive, store, steps=2)
    assert stored_ids(store) == ["1"] * 2 + ["2"] * 2
    load_pending_folders(archive, store)
    assert stored_ids(store) == ["1"] * 4 + ["2"] * 4


def test_restart_completes_partially_published_batch(archive, store, tmp_path):
    with inject_crash(Folder, "move_data_into", call=2), pytest.raises(Stopped):
        load_pending_folders(archive, store, steps=2)
    staged_file = next((tmp_path / "store/_loads").glob("*/rows/*/*/*/*.parquet"))
    staged_file.rename(tmp_path.joinpath("store", *staged_file.parts[-4:]))
    assert len(stored_ids(store)) == 6
    assert load_pending_folders(archive, store) == 0
    assert stored_ids(store) == ["1"] * 4 + ["2"] * 4


def test_insert_new_cases_is_idempotent(spark, store, caplog):
    store.create(make_df(spark, [state_case(1), federal_case(2)]))
    records = [
        state_record(1),
        state_record(2),
        state_record(2, name="later"),
        state_record(None),
    ]
    files_df = make_df(spark, file_rows({"json/a.json": records}), "state_files")
    with caplog.at_level(logging.INFO, "docketry"):
        assert_same_rows(
            maintenance.insert_new_state_cases(store, files_df), [state_case(2)]
        )
    assert (
        "Added 1 cases; left out 1 repeats of them, 1 records already known and 1"
        in caplog.text
    )
    assert rows(maintenance.insert_new_state_cases(store, files_df)) == []
    assert_same_rows(store.read(), [state_case(1), federal_case(2), state_case(2)])


def test_upsert_is_idempotent(spark, folder):
    stored_df = make_df(spark, [federal_case(1, case_name="old")] * 2 + [state_case(1)])
    records = [federal_record(1), federal_record(2), federal_record(None), "[]"]
    lines_df = make_df(spark, line_rows(records), "federal_lines")
    for run in ("first", "second"):
        target = CaseStore(folder / run)
        rejects_folder = folder / f"{run}_rejects"
        maintenance.upsert_federal(stored_df, lines_df, target, rejects_folder)
        stored_df = target.read()
        assert_same_rows(stored_df, [federal_case(1), federal_case(2), state_case(1)])
        rejected_df = spark.read.parquet(rejects_folder.path).select(
            "line_id", "reason"
        )
        assert_same_rows(rejected_df, [(3, "missing_id"), (4, "not_an_object")])


def test_failed_upsert_leaves_existing_store_readable(spark, folder, store):
    store.create(make_df(spark, [federal_case(1), state_case(2)]))
    lines_df = make_df(
        spark, line_rows([federal_record(1, case_name="new")]), "federal_lines"
    )
    bad_df = store.read().withColumn("court", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        maintenance.upsert_federal(
            bad_df, lines_df, CaseStore(folder / "next"), folder / "rejects"
        )
    assert_same_rows(store.read(), [federal_case(1), state_case(2)])


def test_compaction_is_idempotent(spark, folder, store):
    variants = [state_case(case_name=name) for name in (None, "", "a", "A")]
    maintenance.compact(make_df(spark, variants * 2), store)
    assert_same_rows(store.read(), variants)
    recompacted_df = maintenance.compact(store.read(), CaseStore(folder / "again"))
    assert_same_rows(recompacted_df, [case | {"copies": 1} for case in variants])


def test_quarantined_rows_list_violated_rules(spark, folder):
    cases = [state_case(1), state_case(2, court=None, month=13), *[federal_case(1)] * 2]
    maintenance.check_dictionary_rules(make_df(spark, cases), folder / "quarantine")
    assert_same_rows(
        spark.read.parquet((folder / "quarantine").path).select(
            "case_id", "broken_rules"
        ),
        [("2", ["court_present", "month_in_range"]), *[("1", ["case_id_unique"])] * 2],
    )


def test_incremental_extract_resumes_from_saved_watermarks(spark, folder):
    stored_df = make_df(spark, [federal_case(9), federal_case(20, court="ca9")])

    def extract(courts, ids):
        records = [
            federal_record(n, _source_court=court)
            for court in ("ca1", "ca9")
            for n in ids
        ]
        lines_df = make_df(spark, line_rows(records), "federal_lines")
        courts_df = make_df(spark, [(court,) for court in courts], "court string")
        extracted_df = maintenance.extract_incrementally(
            stored_df, lines_df, courts_df, folder
        )
        return extracted_df.select("court", "case_id", "last_stored_id")

    assert_same_rows(extract(["ca1"], [8, 10]), [("ca1", "10", 9)])
    assert_same_rows(
        extract(["ca1", "ca9"], [8, 10, 21]), [("ca1", "21", 10), ("ca9", "21", 20)]
    )


@pytest.mark.parametrize("rename", [1, 2, 3, 4, 5])
def test_compaction_crash_at_any_rename_loses_no_data(spark, store, rename):
    cases = [state_case(month=month) for month in (5, 6, 7)]
    store.create(make_df(spark, cases + cases[1:]))
    [duplicate_free_file] = [
        file for file in local_files(store.read()) if "month=5" in file.parts
    ]
    with inject_crash(Folder, "_rename", call=rename), pytest.raises(Stopped):
        maintenance.compact(store.read(), store)
    assert_same_rows(store.read(), cases)
    assert duplicate_free_file in local_files(store.read())


def test_in_place_upsert_rewrites_only_affected_partitions(spark, folder, store):
    other_cases = [state_case(1), federal_case(3, month=1)]
    store.create(make_df(spark, other_cases))
    untouched_files = set(local_files(store.read()))
    store.append(
        make_df(spark, [federal_case(1, year=None, month=None), federal_case(4)])
    )
    lines_df = make_df(
        spark, line_rows([federal_record(1), federal_record(2)]), "federal_lines"
    )
    merged_df = maintenance.upsert_federal(
        store.read(), lines_df, store, folder / "rejects"
    )
    assert_same_rows(
        store.read(), [*other_cases, federal_case(1), federal_case(2), federal_case(4)]
    )
    changed_df = merged_df.where("merge_action != 'kept'").select(
        "case_id", "merge_action"
    )
    assert_same_rows(changed_df, [("1", "updated"), ("2", "inserted")])
    assert untouched_files < set(local_files(store.read()))


@pytest.mark.parametrize(
    ("moment", "call"), [("create_file", 3), ("create_file", 5), ("_rename", 2)]
)
def test_rollback_applies_exactly_once_after_crash(spark, store, moment, call):
    store.create(make_df(spark, [state_case(1)]))
    [untouched_file] = local_files(store.read())
    store.append(
        make_df(spark, [federal_case(1)] * 3 + [federal_case(1, case_name="")])
    )
    lines = line_rows([federal_record(1), federal_record(9)], 1, "wrong")
    lines = make_df(
        spark, lines + line_rows([federal_record(1)], 3, "right"), "federal_lines"
    )
    with inject_crash(Folder, moment, call), pytest.raises(Stopped):
        rollback_load(store, FEDERAL_SOURCE, "wrong", lines)
    expected = [
        state_case(1),
        federal_case(1),
        federal_case(1),
        federal_case(1, case_name=""),
    ]
    for _ in range(2):
        assert_same_rows(
            rollback_load(store, FEDERAL_SOURCE, "wrong", lines), [federal_case(1)]
        )
        assert_same_rows(store.read(), expected)
    assert untouched_file in local_files(store.read())


def test_release_accounts_for_all_rows_and_survives_later_failed_publish(spark, folder):
    full = state_case(filing_date="1850-06-01")
    partial = state_case(filing_date="1850-06")
    tied = [state_case(2, case_name=None), state_case(2, case_name="z")]
    invalid = state_case(3, court=None)
    releases = ReleaseStore(folder)
    releases.publish(
        make_df(spark, [full, partial, state_case(court="a"), *tied, invalid])
    )
    with inject_crash(CaseStore, "create"), pytest.raises(Stopped):
        releases.publish(make_df(spark, [federal_case()]))
    assert_same_rows(releases.store().read(), [full, tied[1]])
    reasons = ["copy", "other_version", "other_version", "broken_rule"]
    excluded = zip([full, state_case(court="a"), tied[0], invalid], reasons)
    assert_same_rows(
        releases.left_out(), [case | {"reason": reason} for case, reason in excluded]
    )
