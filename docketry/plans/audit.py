"""Labelled pipeline runs, from ingesting both sources to reporting, with a persistent audit log."""

import json
import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, get_json_object, lit

from docketry.functions.values import total
from docketry.plans import analytics, ingest
from docketry.plans.ingest import LoadReport
from docketry.schema import CASE_SCHEMA
from docketry.session import run_concurrently
from docketry.sources.api_pages import describe_responses
from docketry.sources.bulk_tree import filter_case_files
from docketry.storage.csv_files import read_csv
from docketry.storage.files import Folder, unique_name
from docketry.storage.scratch import ScratchTable
from docketry.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

ENTRY_SCHEMA = (
    "run string, logged_at timestamp, level string, event string, subject string, amount bigint, "
    "detail string"
)


class RunLog:
    """One run's entries in an append-only JSON Lines audit log shared across runs."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.run = unique_name("run")

    def note(self, event: str, subject: str, amount: int, detail: object = "") -> None:
        """Write one audit entry and log it to the console."""
        log.info("%s %s: %d %s", event, subject, amount, detail)
        entry = {"subject": subject, "amount": amount, "detail": str(detail)}
        line = json.dumps(self._stamp(event, "INFO") | entry)
        (self.folder / self.run).create_file(f"{unique_name(event)}.json", line)

    def note_all(self, event: str, entries: DataFrame, level: str = "INFO") -> None:
        """Write a DataFrame of audit entries with `subject`, `amount` and optionally `detail`."""
        output_folder = self.folder / self.run / unique_name(event)
        metadata_cols = {
            name: lit(value) for name, value in self._stamp(event, level).items()
        }
        entries.withColumns(metadata_cols).write.json(output_folder.path)
        log.info("The %s entries are in %s", event, output_folder)

    def read(self, all_runs: bool = False) -> DataFrame:
        """Read the entries for this run, or for every run if `all_runs` is set."""
        folder = self.folder if all_runs else self.folder / self.run
        return folder.spark.read.json(
            folder.pattern, ENTRY_SCHEMA, recursiveFileLookup=True
        )

    def _stamp(self, event: str, level: str) -> dict[str, str]:
        now = datetime.now(UTC).isoformat()
        return {"run": self.run, "logged_at": now, "level": level, "event": event}


def run_audited(
    responses: DataFrame,
    files: DataFrame,
    warehouse: Warehouse,
    federal_label: str,
    state_label: str,
    **state_options,
) -> RunLog:
    """Ingest both sources under their labels, write the reports and record an audit log.

    Each load's outputs are read back to reconcile row counts, and the run fails on a mismatch.
    """
    run_log = RunLog(warehouse.log)
    by_court = describe_responses(responses).groupBy(col("court").alias("subject"))
    run_log.note_all("court", by_court.agg(total("record_count").alias("amount")))
    files_per_folder = (
        filter_case_files(files).groupBy("folder").count().toDF("subject", "amount")
    )
    run_log.note("volumes", "", files_per_folder.count())
    run_log.note_all("folder", files_per_folder)

    def load_federal() -> LoadReport:
        return ingest.ingest_federal(responses, warehouse, federal_label)

    def load_state() -> LoadReport:
        return ingest.ingest_state(files, warehouse, label=state_label, **state_options)

    _audit_load(load_federal, federal_label, warehouse, run_log)
    if landing_run := _audit_load(load_state, state_label, warehouse, run_log).landed:
        path = get_json_object("line", "$.file_path").alias("subject")
        skipped = landing_run.rejects().groupBy(path)
        detail = concat(F.min("reason"), lit(f", saved in {landing_run.folder}")).alias(
            "detail"
        )
        run_log.note_all(
            "skipped", skipped.agg(count("*").alias("amount"), detail), "WARNING"
        )

    if warehouse.store.exists():
        _audit_reports(warehouse, run_log)
    return run_log


def _audit_load(
    load: Callable[[], LoadReport], label: str, warehouse: Warehouse, run_log: RunLog
) -> LoadReport:
    store = warehouse.store
    with ScratchTable(store.files()) as existing_files:
        report = load()
        outputs = dict.fromkeys(("landed", "stored", "exported"), (0, ""))
        if report.export:
            new_files = store.files().join(existing_files, "file_path", "left_anti")
            outputs = {
                "landed": (report.landed.lines().count(), report.landed.folder),
                "stored": (
                    new_files.select(total("row_count")).first()[0],
                    store.folder,
                ),
                "exported": (
                    read_csv(report.export, CASE_SCHEMA).count(),
                    report.export,
                ),
            }
    for event, (row_count, location) in outputs.items():
        run_log.note(event, label, row_count, location)
    if len({row_count for row_count, _ in outputs.values()}) > 1:
        raise RuntimeError(
            f"The outputs of {label} differ in their records; see {run_log.folder}."
        )
    return report


def _audit_reports(warehouse: Warehouse, run_log: RunLog) -> None:
    cases = warehouse.store.read()
    for position, (name, data_type) in enumerate(cases.dtypes, 1):
        run_log.note("column", name, position, data_type)
    reports = analytics.run_analytics(cases, warehouse.reports)
    row_counts = run_concurrently(
        warehouse.spark, [report.count for report in reports.values()]
    )
    for name, row_count in zip(reports, row_counts):
        run_log.note("report", name, row_count, warehouse.reports / name)
