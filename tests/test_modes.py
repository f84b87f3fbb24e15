"""Tests for settings files, run modes and the CLI."""

import logging
import re
from pathlib import Path

import pytest

from docketry import cli
from docketry.plans.modes import MODES, load_settings, run_mode
from docketry.queries.catalog import discover_jobs
from docketry.schema import FEDERAL_SOURCE, STATE_SOURCE
from docketry.settings import parse_settings
from docketry.storage.files import unique_name
from docketry.storage.store import MissingStoreError
from docketry.storage.warehouse import Warehouse
from tests.builders import (
    federal_case,
    federal_record,
    make_response,
    response_rows,
    state_case,
    state_record,
    write_tables,
    write_tree,
)
from tests.support import assert_same_rows, rows

STORAGE_TOML = '[storage]\nraw_dir = "raw"\nprocessed_dir = "processed"\n'


@pytest.fixture
def config(spark, tmp_path) -> Path:
    """Write settings for one federal and two state records, plus one simulated error per source."""
    pages = [
        make_response({"results": [federal_record(1)]}),
        make_response(None, status=None),
    ]
    write_tables(tmp_path / "tables", federal_pages=response_rows(pages))
    files = {
        "json/a.json": [state_record(1), state_record(2, name=None)],
        "json/b.json": "{",
    }
    write_tree(tmp_path / "archive", files)
    path = tmp_path / "settings.toml"
    path.write_text(f"""
        [storage]
        raw_dir = "{tmp_path}/raw"
        processed_dir = "{tmp_path}/processed"
        table = "{unique_name("cases")}"
        [federal]
        pages = "{tmp_path}/tables/federal_pages.parquet"
        [logging]
        log_file = "{tmp_path}/logs/run.log"
        [state]
        bulk_dir = "{tmp_path}/archive"
        """)
    return path


@pytest.fixture
def command_line(spark):
    yield lambda *args: cli.main([str(arg) for arg in args])
    logger = logging.getLogger("docketry")
    logger.handlers = []
    logger.setLevel(logging.NOTSET)


def test_modes_use_data_stored_by_previous_modes(spark, config):
    settings = load_settings(spark, str(config))
    assert not run_mode(spark, "test", settings).store_exists
    assert run_mode(spark, "verify", settings)["total_records"] == 0
    with pytest.raises(MissingStoreError):
        run_mode(spark, "spark", settings)

    assert run_mode(spark, "cl", settings).skipped == {"timeout": 1}
    state_result = run_mode(spark, "cap", settings)
    assert state_result.skipped == {"invalid_json": 1}
    assert (
        state_result.validation.valid
        and state_result.validation.null_rates["case_name"] == 0.5
    )

    status = run_mode(spark, "test", settings)
    assert status.store_exists and status.table_exists and len(status.csv_exports) == 2
    assert run_mode(spark, "verify", settings) == {
        "total_records": 3,
        "courts_represented": 2,
        "year_min": 1850,
        "year_max": 2020,
        "source": {FEDERAL_SOURCE: 1, STATE_SOURCE: 2},
        "jurisdiction": {"federal": 1, "state": 2},
    }
    by_source_df = run_mode(spark, "spark", settings)["by_source"]
    assert rows(by_source_df) == [(STATE_SOURCE, 2), (FEDERAL_SOURCE, 1)]


def test_replay_rebuilds_store_from_landing_files(spark, config):
    run_mode(spark, "full", load_settings(spark, str(config)))
    with pytest.raises(ValueError, match="needs a new store"):
        run_mode(spark, "replay", load_settings(spark, str(config)))
    new_settings = parse_settings(
        config.read_text().replace('/processed"', '/new"'), config.name
    )
    assert run_mode(spark, "replay", new_settings).row_count == 3
    assert_same_rows(
        Warehouse(spark, new_settings.storage).store.read(),
        [federal_case(1), state_case(1), state_case(2, case_name=None)],
    )


def test_replay_excludes_rows_overwritten_by_later_run(spark, config, tmp_path):
    base_toml = config.read_text()
    replace_toml = base_toml.replace("[storage]", '[storage]\nrerun = "replace"')
    replay_toml = base_toml.replace('/processed"', '/new"')
    older = state_record(3, decision_date="1840")
    for toml, records in [
        (base_toml, [state_record(2), older]),
        (replace_toml, [state_record(1)]),
    ]:
        write_tree(tmp_path / "archive", {"json/a.json": records})
        run_mode(spark, "cap", parse_settings(toml, config.name))
    run_mode(spark, "replay", parse_settings(replay_toml, config.name))
    for toml in (base_toml, replay_toml):
        store = Warehouse(spark, parse_settings(toml, config.name).storage).store
        assert_same_rows(store.read().select("case_id"), [("1",), ("3",)])


def test_audit_runs_append_to_same_log_and_merge_deduplicates_federal_rows(
    spark, config
):
    settings = parse_settings(config.read_text() + 'label = "nightly"', config.name)
    warehouse = Warehouse(spark, settings.storage)
    run_mode(spark, "audit", settings)
    log_df = run_mode(spark, "audit", settings).read(all_runs=True)
    assert log_df.where("logged_at IS NULL").isEmpty()
    assert_same_rows(
        log_df.where("event IN ('stored', 'skipped')").select(
            "level", "subject", "amount"
        ),
        [
            ("INFO", FEDERAL_SOURCE, 1),
            ("INFO", "nightly", 2),
            ("WARNING", "json/b.json", 1),
        ]
        * 2,
    )
    names = [
        *warehouse.exports.names("nightly*"),
        *(warehouse.raw / STATE_SOURCE).names(),
    ]
    assert len(names) == 4 and all(
        re.fullmatch(r"nightly_\d{8}_\d{6}", name) for name in names
    )
    action_counts_df = (
        run_mode(spark, "merge", settings).groupBy("merge_action").count()
    )
    assert_same_rows(action_counts_df, [("updated", 1), ("kept", 4)])


def test_compaction_removes_duplicates_from_rerun(spark, config):
    settings = load_settings(spark, str(config))
    for mode in ("cap", "cap", "compact"):
        run_mode(spark, mode, settings)
    stored_df = Warehouse(spark, settings.storage).store.read()
    assert_same_rows(stored_df, [state_case(1), state_case(2, case_name=None)])


def test_builtin_jobs_run_on_warehouse_tables(spark, config):
    toml = config.read_text().replace(
        "[federal]", '[federal]\ncourts = ["ca1", "cand", "scotus"]'
    )
    settings = parse_settings(toml, config.name)
    run_mode(spark, "tables", settings)
    run_mode(spark, "full", settings)
    data_dir = run_mode(spark, "tables", settings)

    def run_job(job_name: str, *columns: str):
        return discover_jobs()[job_name](spark, data_dir).select(*columns)

    assert rows(run_job("landing_store_reconcile", "status")) == [("matched",)] * 3
    assert rows(run_job("state_rejects", "file_path")) == [("json/b.json",)]
    assert rows(run_job("federal_rejects", "reason")) == [("timeout",)]
    assert rows(run_job("landing_delays", "late")) == [(False,)] * 2
    assert_same_rows(run_job("stream_court_activity", "last_year"), [(1850,), (2020,)])
    assert_same_rows(
        run_job("federal_court_coverage", "court", "tier", "case_count"),
        [("ca1", "circuit", 1), ("cand", "district", 0), ("scotus", "supreme", 0)],
    )


def test_limit_setting_loads_only_first_records(spark, config):
    settings = parse_settings(config.read_text() + "limit = 1", config.name)
    run_mode(spark, "cap", settings)
    assert_same_rows(Warehouse(spark, settings.storage).table.read(), [state_case(1)])


def test_nothing_is_written_without_records(spark, config, tmp_path):
    settings = parse_settings(
        config.read_text().replace('/archive"', '/nowhere"'), config.name
    )
    assert run_mode(spark, "cap", settings).validation is None
    assert not (tmp_path / "raw").exists() and not (tmp_path / "processed").exists()


def test_cli_loads_and_queries_data(command_line, config, tmp_path, capsys):
    with pytest.raises(SystemExit):
        command_line("--mode", "spark", "--config", config)
    assert "Load data first" in capsys.readouterr().err

    command_line("--mode", "cap", "--config", config)
    assert "2 rows written" in (tmp_path / "logs/run.log").read_text()
    command_line("--sql", "SELECT sum(year) FROM court_metadata", "--config", config)
    assert "3700" in capsys.readouterr().out


def test_cli_lists_and_runs_jobs(spark, command_line, tmp_path, capsys):
    command_line("--list-jobs")
    assert "Count the stored rows of each source." in capsys.readouterr().out
    data_dir = write_tables(tmp_path / "tables", court_metadata=[state_case()])
    command_line(
        "--job", "by_source", "--data", data_dir, "--output", tmp_path / "result"
    )
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == [(STATE_SOURCE, 1)]


def test_readme_lists_every_job_and_mode():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in (*discover_jobs(), *MODES) if f"`{name}`" not in readme
    ] == []


def test_example_settings_round_trip_through_json():
    example_path = Path(__file__).parent.parent / "settings.example.toml"
    settings = parse_settings(example_path.read_text(), example_path.name)
    assert (
        len(settings.federal.courts) == 17
        and settings.federal.date_after == "2014-01-01"
    )
    assert parse_settings(settings.to_json(), "settings.json") == settings


def test_yaml_and_toml_parse_to_same_settings():
    pytest.importorskip("yaml")
    as_yaml = "storage: {raw_dir: raw, processed_dir: processed}\nfederal: {date_after: 2020-01-01}"
    as_toml = STORAGE_TOML + "[federal]\ndate_after = '2020-01-01'"
    assert parse_settings(as_yaml, "settings.yaml") == parse_settings(
        as_toml, "settings.toml"
    )


@pytest.mark.parametrize(
    "text, message",
    [
        ("", "section storage"),
        (STORAGE_TOML + "[stat]", "unknown sections"),
        (STORAGE_TOML + "rerun = 'sometimes'", "storage.rerun"),
        (
            STORAGE_TOML + "rerun = 'replace'\npartition_cols = ['year']",
            "needs 'source'",
        ),
        (STORAGE_TOML + "partition_cols = ['court']", "storage.partition_cols"),
        (STORAGE_TOML + "[federal]\nmax_pages = 0", "at least 1"),
        (STORAGE_TOML + "[state]\nbulk_dir = 'a'\nfiles = 'b'", "not both"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(text, message):
    with pytest.raises(ValueError, match=message):
        parse_settings(text, "settings.toml")
