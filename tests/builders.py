"""Builders for small test input tables. All names, URLs and malformed text are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketry.schema import CASE_TABLE, FEDERAL_SOURCE, STATE_SOURCE
from docketry.sources.tables import TABLE_SCHEMAS

NOON = datetime(2026, 1, 15, 12, tzinfo=UTC)


def state_case(case_id="1", **changes) -> dict:
    return {
        "case_id": str(case_id),
        "court": "high",
        "jurisdiction": "state",
        "filing_date": "1850-06-03",
        "decision_date": "1850-06-03",
        "case_name": "A v. B",
        "document_count": 1,
        "source": STATE_SOURCE,
        "year": 1850,
        "month": 6,
    } | changes


def federal_case(case_id="1", **changes) -> dict:
    federal_defaults = {
        "court": "ca1",
        "jurisdiction": "federal",
        "filing_date": "2020-03-04",
        "decision_date": "2020-03-01",
        "source": FEDERAL_SOURCE,
        "year": 2020,
        "month": 3,
    }
    return state_case(case_id, **(federal_defaults | changes))


def federal_record(case_id=1, **changes) -> dict:
    """Build the raw landed record that normalises to `federal_case(case_id)`."""
    return {
        "id": case_id,
        "date_created": "2020-03-04T23:30:00-08:00",
        "date_filed": "2020-03-01",
        "case_name": "A v. B",
        "_source_court": "ca1",
        "_ingested_at": "2026-01-15T12:00:00",
    } | changes


def state_record(case_id=1, **changes) -> dict:
    """Build the raw record that normalises to `state_case(case_id)`."""
    return {
        "id": case_id,
        "name": "A v. B",
        "decision_date": "1850-06-03",
        "court": {"slug": "high"},
    } | changes


def as_text(value) -> str | None:
    """Serialise a value to JSON, passing strings and None through unchanged."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def line_rows(values, first_id=1, file_name="run_20260115_120000.jsonl") -> list[dict]:
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "landed_at": NOON,
            "line": as_text(value),
        }
        for line_id, value in enumerate(values, first_id)
    ]


def file_rows(contents: dict) -> list[dict]:
    return [
        {"file_path": path, "modified_at": NOON, "content": as_text(content)}
        for path, content in contents.items()
    ]


def make_response(
    body, url="/list?page=1", status=200, court="ca1", pull_id=1, minute=0
) -> dict:
    return {
        "pull_id": pull_id,
        "court": court,
        "url": url,
        "status": status,
        "fetched_at": NOON + timedelta(minutes=minute),
        "body": as_text(body),
    }


def response_rows(responses, first_id=1) -> list[dict]:
    return [
        {"response_id": response_id} | row
        for response_id, row in enumerate(responses, first_id)
    ]


def court_rows(*configured_courts: str) -> list[dict]:
    return [
        {"court": court, "tier": "circuit", "configured": True}
        for court in configured_courts
    ]


def make_arrow_table(rows: list, schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: list, schema: str = CASE_TABLE) -> DataFrame:
    """Create a DataFrame from rows; `schema` is an input table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(rows, TABLE_SCHEMAS.get(schema, schema))
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def add_table_file(data_dir: Path, name: str, rows: list[dict]) -> Path:
    """Atomically add a Parquet part file to a table directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, TABLE_SCHEMAS[name]), table_dir / ".arriving")
    return (table_dir / ".arriving").rename(part_file)


def write_tree(root: Path, contents: dict) -> Path:
    """Write a bulk archive as a directory tree under `root`."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(as_text(content), encoding="utf-8")
    return root
