"""Ingestion jobs: land raw records, normalize and validate them, and write them to the sinks."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from docketry.functions.values import total
from docketry.operators import archive, normalize, validation
from docketry.operators.workspace import Workspace
from docketry.plans.verification import ValidationResult, log_summary, validate
from docketry.schema import (
    CASE_COLUMNS,
    CASE_SCHEMA,
    FEDERAL_SOURCE,
    SOURCES,
    STATE_SOURCE,
)
from docketry.session import run_concurrently
from docketry.settings import StateSettings
from docketry.sources import api_pages, bulk_tree, landing
from docketry.sources.landing import LandingRun
from docketry.sources.rejects import split_rejects
from docketry.storage.csv_files import read_csv, write_csv
from docketry.storage.files import Folder
from docketry.storage.parquet_files import save_compacted
from docketry.storage.scratch import ScratchTable
from docketry.storage.store import CaseStore, small_write_tasks
from docketry.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

SINKS = ("landing", "parquet", "csv", "table")
# Maximum number of rejects logged to the console. The saved rejects contain the full list.
_MAX_REPORTED_REJECTS = 100


@dataclass(frozen=True)
class LoadReport:
    """Load result. `skipped` counts rejects by reason; a load with no records saves only rejects."""

    skipped: dict[str, int]
    landed: LandingRun | None = None
    export: Folder | None = None
    validation: ValidationResult | None = None
    summary: dict = field(default_factory=dict)


def ingest_federal(
    responses: DataFrame, warehouse: Warehouse, label: str = FEDERAL_SOURCE
) -> LoadReport:
    """Load records from logged API responses into every sink. `label` names the run's files."""
    lines = landing.federal_landing_lines(api_pages.explode_page_items(responses))
    return _load(
        FEDERAL_SOURCE, label, lines, normalize.with_federal_columns, warehouse
    )


def ingest_state(
    files: DataFrame,
    warehouse: Warehouse,
    jurisdiction: str = StateSettings.jurisdiction,
    limit: int | None = None,
    label: str = STATE_SOURCE,
) -> LoadReport:
    """Load the bulk archive into every sink, or only its first `limit` records for a trial run."""
    if limit and warehouse.settings.rerun == "replace":
        raise ValueError(
            "A trial load cannot replace partitions: it would drop their other rows."
        )
    with Workspace() as workspace:
        items = (
            archive.limited_scan_items(files, limit, workspace)
            if limit
            else bulk_tree.validate_bulk_items(files)
        )
        lines = landing.state_landing_lines(items, jurisdiction)
        return _load(
            STATE_SOURCE, label, lines, normalize.with_state_columns, warehouse
        )


def replay_landing(
    federal_lines: DataFrame,
    state_lines: DataFrame,
    store: CaseStore,
    rejects: Folder,
    replacing_runs: Mapping[str, tuple[str, ...]] | None = None,
) -> ValidationResult:
    """Build a new store from landed lines, writing unparseable lines to `rejects`.

    `replacing_runs` maps the landing files of loads that overwrote partitions to the partition
    columns they used. As in the original store, earlier rows in those partitions are dropped.
    """
    spark = store.folder.spark
    with Workspace() as workspace, small_write_tasks(spark):
        parsed = workspace.table(
            normalize.landed_cases_and_rejects(federal_lines, state_lines)
        )
        landed_cases, rejected_lines = split_rejects(parsed)
        cases = _drop_replaced_rows(landed_cases, replacing_runs or {}, workspace)
        validation_result, *_ = run_concurrently(
            spark,
            [
                lambda: validate(cases, "replay"),
                lambda: store.create(cases),
                lambda: save_compacted(rejected_lines, rejects),
            ],
        )
    return validation_result


def count_output_records(warehouse: Warehouse) -> DataFrame:
    """Read back every sink and count its records and documents per source."""
    sink_dfs = []
    for source in SOURCES:
        lines = landing.scan_landed_lines(warehouse.raw / source)
        sink_dfs.append(
            lines.select(lit(source).alias("source"), lit("landing").alias("sink"))
        )
    readers = {
        "parquet": (warehouse.store.exists(), warehouse.store.read),
        "csv": (
            warehouse.exports.exists(),
            lambda: read_csv(warehouse.exports, CASE_SCHEMA),
        ),
        "table": (warehouse.table.exists(), warehouse.table.read),
    }
    for sink, (exists, read) in readers.items():
        if exists:
            sink_dfs.append(
                read().select("source", lit(sink).alias("sink"), "document_count")
            )

    # Add an uncounted placeholder row per source and sink so that empty sinks report 0.
    combined = (
        warehouse.spark.range(1, numPartitions=1)
        .select(explode(lit(list(SOURCES))).alias("source"))
        .withColumn("sink", explode(lit(list(SINKS))))
        .withColumn("document_count", lit(0).cast("long"))
    )
    for df in sink_dfs:
        combined = combined.unionByName(
            df.withColumn("found", lit(1)), allowMissingColumns=True
        )
    return combined.groupBy("source", "sink").agg(
        count("found").alias("row_count"),
        when(col("sink") != "landing", total("document_count")).alias("total_docs"),
    )


def _load(
    source: str,
    label: str,
    lines: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
) -> LoadReport:
    run_name = warehouse.new_run_name(label)
    if lines.where(col("reason").isNull()).isEmpty():
        log.warning("%s: no records found, so nothing is stored", label)
        if lines.isEmpty():
            return LoadReport({})
        rejects_run = LandingRun(warehouse.rejects / run_name)
        rejects_run.write(lines)
        return LoadReport(_log_skipped(label, rejects_run), rejects_run)

    landing_run = LandingRun(warehouse.raw / source / run_name)
    export = warehouse.exports / run_name
    landed_count = landing_run.write(lines)
    log.info("%s: %d raw records landed in %s", label, landed_count, landing_run.folder)
    store = warehouse.store
    overwrite = warehouse.settings.rerun == "replace"
    if overwrite:
        landing_run.mark_replacing(store.partition_columns)

    # Parse the landed lines rather than the input to guarantee that a replay rebuilds the same rows.
    parsed = parse(landing_run.lines())
    observation = Observation()
    normalized = parsed.where(landing.is_record()).select(*CASE_COLUMNS)
    normalized = normalized.observe(observation, *validation.null_measures(normalized))
    with ScratchTable(normalized) as cases, small_write_tasks(warehouse.spark):
        validation_result = validate(cases, label, observation.get)
        undecodable = _validate_rejects(
            landed_count - validation_result.row_count,
            parsed,
            warehouse.rejects / run_name,
        )
        *_, skipped, summary = run_concurrently(
            warehouse.spark,
            [
                lambda: (
                    store.replace_partitions(cases)
                    if overwrite
                    else store.append(cases)
                ),
                lambda: write_csv(cases, export),
                lambda: warehouse.table.append(cases),
                lambda: _log_skipped(label, landing_run),
                lambda: log_summary(validation.summarize(cases), label),
            ],
        )
    destinations = f"{store.folder}, {export} and the table {warehouse.table.name}"
    log.info(
        "%s: %d rows written to %s", label, validation_result.row_count, destinations
    )
    return LoadReport(
        skipped | undecodable, landing_run, export, validation_result, summary
    )


def _validate_rejects(
    missing_count: int, parsed: DataFrame, rejects: Folder
) -> dict[str, int]:
    """Save undecodable landed records, and fail the load unless their count is `missing_count`."""
    if not missing_count:
        return {}
    undecodable = parsed.where(~landing.is_record()).selectExpr(
        "line", "'undecodable' AS reason"
    )
    if save_compacted(undecodable, rejects).count() != missing_count:
        raise RuntimeError(
            f"The landed records and their rows differ by {missing_count}."
        )
    log.warning(
        "%d landed records could not be decoded; they are in %s", missing_count, rejects
    )
    return {"undecodable": missing_count}


def _log_skipped(label: str, landing_run: LandingRun) -> dict[str, int]:
    rejects = landing_run.rejects()
    skipped = dict(sorted(rejects.groupBy("reason").count().collect()))
    if skipped:
        sample = "\n".join(row.line for row in rejects.take(_MAX_REPORTED_REJECTS))
        log.warning(
            "%s: skipped %s, all listed in %s:\n%s",
            label,
            skipped,
            landing_run.folder,
            sample,
        )
    return skipped


def _drop_replaced_rows(
    landed_cases: DataFrame,
    replacing_runs: Mapping[str, tuple[str, ...]],
    workspace: Workspace,
) -> DataFrame:
    """Drop rows that landed before the latest run that overwrote their partition."""
    cases = landed_cases
    for partition_cols in set(replacing_runs.values()):
        file_names = [
            name
            for name, columns in replacing_runs.items()
            if columns == partition_cols
        ]
        run_starts = landed_cases.where(col("file_name").isin(file_names)).groupBy(
            *partition_cols, "file_name"
        )
        run_starts = run_starts.agg(F.min("line_id").alias("start")).groupBy(
            *partition_cols
        )
        cases = workspace.lookup(
            run_starts.agg(F.max("start").alias("start")), *partition_cols
        ).extend(cases)
        cases = cases.where("start IS NULL OR line_id >= start").drop("start")
    return cases
