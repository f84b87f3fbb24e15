"""Verify that landing output preserves full raw records, using a pure Python reference."""

import json
import os
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq

from docketry.queries.landing import federal_raw_landing, state_raw_landing
from docketry.schema import STATE_SOURCE
from docketry.session import session_setting
from docketry.sources.bulk_tree import validate_bulk_items
from docketry.sources.landing import LandingRun, read_landed_lines, state_landing_lines
from docketry.sources.tables import table_path
from tests.builders import file_rows, make_df
from tests.support import assert_same_rows, rows


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def filter_json_objects(items) -> list[dict]:
    return (
        [item for item in items if isinstance(item, dict)]
        if isinstance(items, list)
        else []
    )


def assert_landed(result_df, expected: list[dict], **tag_columns: str) -> None:
    actual = []
    for row in result_df.collect():
        record = json.loads(row.record)
        raw_id = record.get("id", "")
        is_str_or_null = raw_id is None or isinstance(raw_id, str)
        assert row.case_id == (raw_id if is_str_or_null else json.dumps(raw_id))
        assert row.key_count == len(record)
        assert all(row[column] == record[key] for column, key in tag_columns.items())
        assert row.ingested_at == record["_ingested_at"]
        assert datetime.fromisoformat(row.ingested_at).tzinfo is None
        actual.append(record)

    def count_records(records):
        return Counter(
            json.dumps(r | {"_ingested_at": None}, sort_keys=True) for r in records
        )

    assert count_records(actual) == count_records(expected)


def test_federal_landing_preserves_raw_records(spark, data_dir):
    expected = [
        record | {"_source_court": response["court"]}
        for response in pq.read_table(table_path(data_dir, "federal_pages")).to_pylist()
        if response["status"] == 200
        and isinstance(page := try_parse_json(response["body"]), dict)
        for record in filter_json_objects(page.get("results"))
    ]
    assert_landed(
        federal_raw_landing(spark, data_dir), expected, court_tag="_source_court"
    )


def test_state_landing_preserves_raw_records(spark, data_dir):
    expected = []
    for file in pq.read_table(table_path(data_dir, "state_files")).to_pylist():
        if re.fullmatch(r"(vol[^/]*/)?json/[^/]*\.json", file["file_path"]):
            parsed = try_parse_json(file["content"])
            items = (
                parsed.get("cases", [parsed]) if isinstance(parsed, dict) else parsed
            )
            expected += filter_json_objects(items)
    assert_landed(
        state_raw_landing(spark, data_dir, jurisdiction="zz"),
        [
            record | {"_source": STATE_SOURCE, "_jurisdiction": "zz"}
            for record in expected
        ],
        source_tag="_source",
        jurisdiction_tag="_jurisdiction",
    )


def test_reads_both_landing_folders_and_standalone_files(spark, folder, tmp_path):
    files_df = make_df(spark, file_rows({"json/a.json": [{"id": 1}, 5]}), "state_files")
    run = LandingRun(folder / "run_1")
    run.write(state_landing_lines(validate_bulk_items(files_df), "zz"))
    (tmp_path / "older.jsonl").write_text('{"id": 2}\n{"id": 3}\n')

    landed_rows = read_landed_lines(folder).collect()
    assert len({row.line_id for row in landed_rows}) == 3
    assert_same_rows(
        [(row.file_name, json.loads(row.line)["id"]) for row in landed_rows],
        [("run_1", 1), ("older.jsonl", 2), ("older.jsonl", 3)],
    )
    [(line, _)] = rows(run.rejects())
    assert json.loads(line) == {
        "file_path": "json/a.json",
        "item_no": 1,
        "reason": "bad_item",
    }


def test_line_ids_are_ordered_by_file_mtime_and_position(spark, folder, tmp_path):
    lines = [json.dumps({"id": i // 2}) for i in range(600)]
    for file_index, name in enumerate(["b.jsonl", "a.jsonl"]):
        (tmp_path / name).write_text("\n".join(lines[300 * file_index :][:300]))
        os.utime(tmp_path / name, (file_index, 10**9 + file_index))
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        assert_same_rows(
            read_landed_lines(folder).select("line_id", "line"), enumerate(lines, 1)
        )
