"""Tests for scanning an on-disk bulk archive. All files, including corrupt ones, are synthetic."""

import pytest

from docketry.operators.archive import (
    MISSING,
    file_inventory,
    leading_files,
    repeated_volumes,
    scan_cases,
)
from docketry.sources.bulk_tree import bulk_rejects, read_bulk_tree
from docketry.storage.files import Folder
from tests.builders import file_rows, make_df, write_tree
from tests.support import assert_same_rows, rows

TREE = {
    "json/a.json": {"id": 1},
    "json/b c%20.json": [{"id": 2}, None, {"id": 3}],
    "vol10/json/a.json": '{"id": 9, broken',
    "vol10/json/b.json": '{\n  "id": 4\n}\n',
    "vol2/json/a.json": {"cases": [{"id": 5}, {"id": 6}]},
    "vol2-copy/json/a.json": {"id": 7},
    **dict.fromkeys(
        [
            "json/old/a.json",
            "json/a.json.tmp",
            "html/a.json",
            "vol2/a.json",
            "backup/json/a.json",
        ],
        {"id": "no case file"},
    ),
}
EXPECTED_SCAN = [
    ("json/a.json", 0, "1", 1),
    ("json/b c%20.json", 0, "2", 2),
    ("json/b c%20.json", 2, "3", 3),
    ("vol10/json/b.json", 0, "4", 4),
    ("vol2/json/a.json", 0, "5", 5),
    ("vol2/json/a.json", 1, "6", 6),
    ("vol2-copy/json/a.json", 0, "7", 7),
]


@pytest.fixture
def archive(spark, tmp_path):
    root = write_tree(tmp_path / "bulk [1]", TREE)
    (root / "json/latin.json").write_bytes(b'{"name": "Caf\xe9"}')
    return read_bulk_tree(Folder(spark, str(root)))


@pytest.mark.parametrize("limit", [None, 0, 2, 100])
def test_records_are_numbered_in_scan_order(archive, limit):
    scanned_df = scan_cases(archive, "case_id", limit=limit).drop("folder")
    assert_same_rows(scanned_df, EXPECTED_SCAN[: limit or None])


def test_limited_scan_reads_more_files_until_limit_is_reached(spark):
    empty_files = {f"vol2/json/{i:02}.json": [] for i in range(20)}
    populated_files = {f"vol2-copy/json/{i:02}.json": {"id": i} for i in range(80)}
    files = make_df(spark, file_rows(empty_files | populated_files), "state_files")
    assert leading_files(files, 2).count() == 32
    assert [row.case_id for row in scan_cases(files, "case_id", limit=2).collect()] == [
        "0",
        "1",
    ]


def test_reports_corrupt_files_and_invalid_items(archive):
    assert_same_rows(
        bulk_rejects(archive),
        [
            ("json/b c%20.json", 1, "bad_item"),
            ("json/latin.json", -1, "unreadable"),
            ("vol10/json/a.json", -1, "invalid_json"),
        ],
    )


def test_missing_archive_logs_warning_without_failing(folder, caplog):
    files = read_bulk_tree(folder / "nowhere")
    assert "download and unzip" in caplog.text
    assert rows(file_inventory(files)) == [("json", 0, 0, [], MISSING)]


def test_detects_fully_and_partially_duplicated_volumes(spark):
    ids_by_volume = {
        "vol1": [1, 2, ""],
        "vol1-copy": [1, 2],
        "vol2": [2, 3],
        "vol3": [4, 4, ""],
    }
    contents = {
        f"{volume}/json/{i}.json": {"id": case_id}
        for volume, case_ids in ids_by_volume.items()
        for i, case_id in enumerate(case_ids)
    }
    assert_same_rows(
        repeated_volumes(make_df(spark, file_rows(contents), "state_files")),
        [("vol1-copy", 2, 2, "vol1", True), ("vol2", 2, 1, "vol1", False)],
    )


def test_reads_hidden_files_and_rejects_empty_files(folder, tmp_path):
    write_tree(
        tmp_path,
        {"json/_d.json": {"id": 1}, "json/.e.json": {"id": 2}, "json/f.json": ""},
    )
    write_tree(tmp_path, {"volumes.txt": "no folder", "json/folder.json/a.json": {}})
    files = read_bulk_tree(folder)
    assert_same_rows(scan_cases(files, "case_id").select("case_id"), [("1",), ("2",)])
    assert rows(bulk_rejects(files)) == [("json/f.json", -1, "invalid_json")]
