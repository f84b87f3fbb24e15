"""Analytics stage: standard reports, ad hoc SQL and an incrementally updated court report."""

import logging
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from docketry.functions.values import total
from docketry.operators import reports
from docketry.plans.verification import log_preview
from docketry.schema import CASE_TABLE
from docketry.session import run_concurrently
from docketry.storage.commits import replace_subfolders
from docketry.storage.csv_files import read_csv, write_csv
from docketry.storage.files import Folder
from docketry.storage.merged_table import MergedTable
from docketry.storage.scratch import ScratchTable

log = logging.getLogger(__name__)

PREVIEW_ROWS = 10
# With at most this many pre-aggregated rows, a report uses one task, one file and no shuffle.
_SMALL_TALLY = 200_000


def run_analytics(cases: DataFrame, folder: Folder) -> dict[str, DataFrame]:
    """Write the ten standard reports as CSV under `folder`, scanning the store only once.

    Also registers the store as the temp view `court_metadata`. A failed report is logged and does
    not stop the others. Returns the saved reports, read back from CSV and keyed by name.
    """
    cases.createOrReplaceTempView(CASE_TABLE)
    spark, report_metadata = cases.sparkSession, {}

    def write_report(counts: DataFrame, staging: Folder, name: str) -> None:
        try:
            report = reports.STANDARD_REPORTS[name](counts)
            attempt_folder = staging / f"_{name}"
            row_count = _write_and_count(report, attempt_folder / name)
            attempt_folder.move_data_into(staging)
            report_metadata[name] = (report.schema, row_count)
        except Exception:
            log.exception("Could not save the report %s", name)

    def write_all_reports(staging: Folder) -> None:
        with ScratchTable(reports.condense(reports.to_case_counts(cases))) as counts:
            group_count, record_count = counts.select(
                count("*"), total("case_count")
            ).first()
            log.info(
                "Analysing %d records with the columns %s",
                record_count,
                cases.schema.toDDL(),
            )
            if group_count <= _SMALL_TALLY:
                counts = counts.coalesce(1)
            write = partial(write_report, counts, staging)
            run_concurrently(
                spark, [partial(write, name) for name in reports.STANDARD_REPORTS]
            )

    def preview_and_read(name: str) -> DataFrame:
        schema, row_count = report_metadata[name]
        for first_part in islice((folder / name).names("part-*"), 1):
            log_preview(
                read_csv(folder / name / first_part, schema), name, PREVIEW_ROWS
            )
        return _read_saved_report(folder / name, schema, row_count)

    replace_subfolders(folder, write_all_reports)
    names = [name for name in reports.STANDARD_REPORTS if name in report_metadata]
    return dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(preview_and_read, name) for name in names]
            ),
        )
    )


def save_report(report: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Write a report as CSV to `folder/name`, overwriting any existing one, and read it back."""
    row_counts = []
    replace_subfolders(
        folder,
        lambda staging: row_counts.append(_write_and_count(report, staging / name)),
    )
    return _read_saved_report(folder / name, report.schema, *row_counts)


def _write_and_count(report: DataFrame, folder: Folder) -> int:
    observation = Observation()
    write_csv(report.observe(observation, count("*").alias("rows")), folder)
    return observation.get["rows"]


def _read_saved_report(folder: Folder, schema: StructType, size: int) -> DataFrame:
    log.info("Saved %d rows in %s", size, folder)
    return read_csv(folder, schema)


def run_sql(cases: DataFrame, query: str) -> DataFrame:
    """Run an ad hoc SQL query with the store registered as `court_metadata`.

    The query is wrapped in parentheses, so statements that modify data fail to parse.
    """
    cases.createOrReplaceTempView(CASE_TABLE)
    return cases.sparkSession.sql(f"(\n{query.strip().removesuffix(';')}\n)")


class CourtReport:
    """Per-court report, updated incrementally with each load without rescanning the store.

    Distinct year counts are not additive across loads, so the persisted state holds pre-aggregated
    counts per court and year.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self._state = MergedTable(folder / "state", reports.condense)

    def add_load(self, cases: DataFrame, load_name: str) -> DataFrame:
        """Merge a load unless `load_name` was already applied, then save and return the report."""
        self._state.apply(reports.condense(reports.to_case_counts(cases)), load_name)
        report = reports.by_court(self._state.read())
        # Use Parquet because CSV would not distinguish a null court from an empty string.
        replace_subfolders(
            self.folder,
            lambda staging: report.write.parquet((staging / "by_court").path),
        )
        return (self.folder / "by_court").read_parquet(report.schema)
