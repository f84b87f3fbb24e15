"""Tests that valid records reach every sink unchanged. The extreme records here are synthetic."""

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from docketry.functions.json_text import MAX_DEPTH
from docketry.operators import normalize
from docketry.operators.raw_profiles import raw_date_profile
from docketry.plans import ingest
from docketry.queries.outputs import build_storage_settings
from docketry.sources.landing import rejected_lines
from docketry.storage.warehouse import Warehouse
from tests.builders import file_rows, make_df, line_rows, make_response, response_rows
from tests.support import assert_same_rows, rows

RAW_JSON_IDS = [
    "9007199254740993.0",
    "9007199254740992.0",
    "12345678.5",
    "0.0001",
    "1.50",
    "1E400",
    '[{"z":1.0,"a":"x y"}]',
    "[" * 1_100 + "]" * 1_100,
]
RAW_JSON_RECORDS = {
    **{raw_id: f'{{"id": {raw_id}, "date": 18500601.0}}' for raw_id in RAW_JSON_IDS},
    "digits": '{"id": "digits", "unused": ' + "7" * 1_100 + "}",
    "nested": '{"unused": '
    + '{"a":[' * 550
    + "]}" * 550
    + ', "id": "nested", "_source": 1}',
    "tagged": '{"id": "tagged", "_ingested_at": "x", "score": 1E400, "half": "\\ud800"}',
}
METADATA_COLUMNS = ("_source", "_source_court", "_jurisdiction", "_ingested_at")


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(spark, build_storage_settings(folder))


def archive(spark, contents_by_path: dict):
    return make_df(spark, file_rows(contents_by_path), "state_files")


def untagged(line: str) -> str:
    record = json.loads(line, parse_float=Decimal)
    return repr(
        {key: value for key, value in record.items() if key not in METADATA_COLUMNS}
    )


def test_records_from_files_arrays_and_api_pages_reach_every_sink(spark, warehouse):
    json_array = f"[{', '.join(RAW_JSON_RECORDS.values())}]"
    files = {
        f"json/{index}.json": text
        for index, text in enumerate(RAW_JSON_RECORDS.values())
    }
    files |= {
        "json/array.json": json_array,
        "json/cases.json": f'{{"cases": {json_array}}}',
    }
    pages_df = make_df(
        spark,
        response_rows([make_response(f'{{"results": {json_array}}}')]),
        "federal_pages",
    )
    results = [ingest.ingest_state(archive(spark, files), warehouse)]
    results.append(ingest.ingest_federal(pages_df, warehouse))

    assert [result.skipped for result in results] == [{}, {}]
    landed = [
        untagged(row.line)
        for result in results
        for row in result.landed.lines().collect()
    ]
    assert sorted(landed) == sorted(map(untagged, [*RAW_JSON_RECORDS.values()] * 4))
    assert_same_rows(
        warehouse.store.read().select("case_id"),
        [(case_id,) for case_id in RAW_JSON_RECORDS] * 4,
    )
    sink_counts_df = (
        ingest.count_output_records(warehouse).groupBy("sink").sum("row_count")
    )
    assert_same_rows(
        sink_counts_df, [(sink, 4 * len(RAW_JSON_RECORDS)) for sink in ingest.SINKS]
    )


def test_ingests_opinion_over_twenty_million_characters(spark, warehouse):
    record = {"id": 1, "opinions": [{"text": "x" * 20_000_001}, {}]}
    assert not ingest.ingest_state(
        archive(spark, {"json/a.json": [record]}), warehouse
    ).skipped
    assert rows(warehouse.table.read().select("case_id", "document_count")) == [
        ("1", 2)
    ]


def test_reject_filter_and_normalizer_agree_on_record_validity(spark):
    too_deep_json = '{"name": ' + "[" * MAX_DEPTH + "]" * MAX_DEPTH + "}"
    lines_df = make_df(
        spark, line_rows([too_deep_json, *RAW_JSON_RECORDS.values()]), "state_lines"
    )
    assert rows(rejected_lines(lines_df).select("line_id", "reason")) == [
        (1, "invalid_json")
    ]
    assert normalize.normalize_state(lines_df).count() == len(RAW_JSON_RECORDS)
    assert rows(raw_date_profile(lines_df, lines_df)) == [
        ("18500601.0", None, None, len(RAW_JSON_IDS))
    ]


def test_undecodable_record_is_rejected_and_dropped_row_fails_load(
    spark, warehouse, monkeypatch
):
    files_df = archive(spark, {"json/a.json": [{"id": 1}, {}]})
    parse = normalize.with_state_columns
    faulty_record = when(col("case_id") == "1", col("record"))
    monkeypatch.setattr(
        normalize,
        "with_state_columns",
        lambda df: parse(df).withColumn("record", faulty_record),
    )
    assert ingest.ingest_state(files_df, warehouse).skipped == {"undecodable": 1}
    monkeypatch.setattr(normalize, "with_state_columns", lambda df: parse(df).limit(1))
    with pytest.raises(RuntimeError, match="differ by 1"):
        ingest.ingest_state(files_df, warehouse)
    assert warehouse.store.read().count() == 1


def test_rejects_are_logged_and_saved_when_all_files_are_invalid(
    spark, warehouse, caplog
):
    result = ingest.ingest_state(archive(spark, {"json/a.json": "{"}), warehouse)
    assert "json/a.json" in result.landed.rejects().first().line
    assert "json/a.json" in caplog.text and result.landed.folder.path in caplog.text
    assert not warehouse.store.exists() and not warehouse.raw.exists()


def test_limited_load_reports_only_rejects_before_last_record(spark, folder, warehouse):
    files_df = archive(
        spark, {"json/a.json": "", "json/b.json": [{}, 1, {}, 2], "json/c.json": None}
    )
    result = ingest.ingest_state(files_df, warehouse, limit=2)
    assert (result.skipped, result.validation.row_count) == (
        {"invalid_json": 1, "bad_item": 1},
        2,
    )
    with pytest.raises(ValueError, match="cannot replace"):
        ingest.ingest_state(
            files_df,
            Warehouse(spark, build_storage_settings(folder, "replace")),
            limit=1,
        )
