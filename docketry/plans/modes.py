"""Pipeline run modes. Each runs independently, using data persisted by earlier runs."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketry.operators.courts import list_courts
from docketry.operators.workspace import Workspace
from docketry.plans import analytics, audit, ingest, maintenance, pulls, verification
from docketry.plans.ingest import LoadReport
from docketry.plans.verification import ValidationResult
from docketry.schema import FEDERAL_SOURCE, SOURCES, STATE_SOURCE
from docketry.settings import Settings, parse_settings
from docketry.sources.bulk_tree import read_bulk_tree
from docketry.sources.landing import read_landed_lines, find_replacing_runs
from docketry.sources.tables import FILES_SCHEMA, create_empty_df
from docketry.storage.commits import replace_subfolders
from docketry.storage.files import Folder, unique_name
from docketry.storage.parquet_files import save_compacted
from docketry.storage.scratch import scratch_scope
from docketry.storage.warehouse import StorageStatus, Warehouse

log = logging.getLogger(__name__)


def load_settings(spark: SparkSession, path: str) -> Settings:
    """Read a settings file from any file system that Spark can access."""
    folder, separator, file_name = path.rpartition("/")
    return parse_settings(
        Folder(spark, folder if separator else ".").read_file(file_name), file_name
    )


def report_status(spark: SparkSession, settings: Settings) -> StorageStatus:
    """Report which outputs exist, their locations, and whether the last API pull succeeded."""
    status = Warehouse(spark, settings.storage).status()
    log.info("%s", status)
    if settings.federal.pages:
        pulls.report_last_pull(Folder(spark, settings.federal.pages))
    return status


def load_federal(spark: SparkSession, settings: Settings) -> LoadReport:
    """Load the federal source from its logged API responses."""
    responses_df = _read_responses(spark, settings)
    warehouse = Warehouse(spark, settings.storage)
    return ingest.ingest_federal(responses_df, warehouse, settings.federal.label)


@scratch_scope()
def load_state(spark: SparkSession, settings: Settings) -> LoadReport:
    """Load the state source from its bulk archive."""
    files_df = _read_archive(spark, settings)
    warehouse = Warehouse(spark, settings.storage)
    state = settings.state
    return ingest.ingest_state(
        files_df, warehouse, state.jurisdiction, state.limit, state.label
    )


def load_both(spark: SparkSession, settings: Settings) -> list[LoadReport]:
    """Load the federal source and then the state source."""
    return [load_federal(spark, settings), load_state(spark, settings)]


@scratch_scope()
def replay_landing(spark: SparkSession, settings: Settings) -> ValidationResult:
    """Rebuild a missing store using only the landing files."""
    warehouse = Warehouse(spark, settings.storage)
    if warehouse.store.exists():
        raise ValueError(
            f"A replay needs a new store, but {warehouse.store.folder} exists."
        )
    landed_dfs = [read_landed_lines(warehouse.raw / source) for source in SOURCES]
    rejects_dir = warehouse.rejects / unique_name("replay")
    federal_runs, state_runs = (
        find_replacing_runs(warehouse.raw / source) for source in SOURCES
    )
    return ingest.replay_landing(
        *landed_dfs, warehouse.store, rejects_dir, federal_runs | state_runs
    )


def merge_federal(spark: SparkSession, settings: Settings) -> DataFrame:
    """Upsert landed federal cases into the store, keeping only the latest version of each."""
    warehouse = Warehouse(spark, settings.storage)
    store = warehouse.store
    rejects_dir = warehouse.rejects / unique_name("merge")
    with Workspace() as workspace:
        lines_df = read_landed_lines(warehouse.raw / FEDERAL_SOURCE, workspace)
        return maintenance.upsert_federal(store.read(), lines_df, store, rejects_dir)


@scratch_scope()
def run_audited(spark: SparkSession, settings: Settings) -> audit.RunLog:
    """Load both sources and write the reports, recording a validated audit log of the run."""
    state = settings.state
    return audit.run_audited(
        _read_responses(spark, settings),
        _read_archive(spark, settings),
        Warehouse(spark, settings.storage),
        settings.federal.label,
        state.label,
        jurisdiction=state.jurisdiction,
        limit=state.limit,
    )


def compact_store(spark: SparkSession, settings: Settings) -> DataFrame:
    """Remove the exact duplicates that reruns have appended to the store."""
    store = Warehouse(spark, settings.storage).store
    return maintenance.compact(store.read(), store)


@scratch_scope()
def publish_tables(spark: SparkSession, settings: Settings) -> str:
    """Publish the raw inputs as tables alongside the store and return the jobs' `data_dir`."""
    warehouse = Warehouse(spark, settings.storage)
    federal = settings.federal
    state = settings.state
    tables = {
        "federal_lines": read_landed_lines(warehouse.raw / FEDERAL_SOURCE),
        "state_lines": read_landed_lines(warehouse.raw / STATE_SOURCE),
        "federal_courts": list_courts(spark, federal.courts),
    }
    if federal.pages and Folder(spark, federal.pages).exists():
        tables["federal_pages"] = pulls.read_responses(Folder(spark, federal.pages))
    if state.bulk_dir or state.files:
        tables["state_files"] = _read_archive(spark, settings)

    def write_tables(staging_dir: Folder) -> None:
        for name, df in tables.items():
            save_compacted(df, staging_dir / name)

    replace_subfolders(warehouse.tables, write_tables)
    log.info("Published %s in %s", ", ".join(tables), warehouse.tables)
    return warehouse.tables.path


def verify_store(spark: SparkSession, settings: Settings) -> dict:
    """Read the store and return its summary metrics."""
    cases_df = verification.read_or_warn(Warehouse(spark, settings.storage).store)
    return verification.log_summary(verification.verify(cases_df), "Stored data")


def analyse_store(spark: SparkSession, settings: Settings) -> dict[str, DataFrame]:
    """Write the ten standard reports as CSV."""
    warehouse = Warehouse(spark, settings.storage)
    return analytics.run_analytics(warehouse.store.read(), warehouse.reports)


MODES: dict[str, Callable[[SparkSession, Settings], object]] = {
    "test": report_status,
    "cl": load_federal,
    "cap": load_state,
    "full": load_both,
    "verify": verify_store,
    "spark": analyse_store,
    "replay": replay_landing,
    "merge": merge_federal,
    "compact": compact_store,
    "audit": run_audited,
    "tables": publish_tables,
}


def run_mode(spark: SparkSession, mode: str, settings: Settings):
    """Run one of `MODES` and return its result."""
    if mode not in MODES:
        raise ValueError(f"Unknown mode {mode!r}; choose from {', '.join(MODES)}")
    log.info("Mode %s started", mode)
    result = MODES[mode](spark, settings)
    log.info("Mode %s finished", mode)
    return result


def _read_responses(spark: SparkSession, settings: Settings) -> DataFrame:
    if not settings.federal.pages:
        raise ValueError(
            "The setting federal.pages must name the log of API responses."
        )
    return pulls.read_responses(Folder(spark, settings.federal.pages))


def _read_archive(spark: SparkSession, settings: Settings) -> DataFrame:
    state = settings.state
    if state.bulk_dir:
        return read_bulk_tree(Folder(spark, state.bulk_dir))
    if not state.files:
        raise ValueError(
            "The setting state.bulk_dir or state.files must name the bulk archive."
        )
    table_dir = Folder(spark, state.files)
    if not table_dir.exists():
        log.warning("No table of bulk files at %s", table_dir)
        return create_empty_df(spark, FILES_SCHEMA)
    return table_dir.read_parquet(FILES_SCHEMA)
