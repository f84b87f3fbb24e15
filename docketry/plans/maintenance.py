"""Store maintenance between full loads: incremental updates, deduplication and quality checks."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, when

from docketry.functions.values import fingerprint, total
from docketry.operators import extracts, merges, validation
from docketry.operators.archive import archive_cases
from docketry.operators.lookups import Lookup
from docketry.operators.versions import get_latest_values, observations_and_rejects
from docketry.operators.workspace import Workspace
from docketry.schema import CASE_COLUMNS, CASE_KEY, FEDERAL_SOURCE
from docketry.session import run_concurrently
from docketry.sources.rejects import split_rejects
from docketry.storage.commits import CommitLog
from docketry.storage.files import Folder, unique_name
from docketry.storage.parquet_files import save_compacted, save_table
from docketry.storage.scratch import (
    ScratchTable,
    materialize,
    materialized,
    scratch_scope,
)
from docketry.storage.store import CaseStore

log = logging.getLogger(__name__)

WATERMARKS_SCHEMA = "court string, last_stored_id bigint"


def upsert_federal(
    stored: DataFrame, lines: DataFrame, target: CaseStore, rejects: Folder
) -> DataFrame:
    """Upsert the latest landed federal cases into `target`: a new store, or the source of `stored`.

    In an existing store, only partitions that gain or lose rows are rewritten, and they are swapped
    in once all are complete. In both cases, a failed merge leaves the existing rows unchanged.
    Lines that are invalid or have no case id are written to `rejects`. Returns the merged store
    with each row's `merge_action`.
    """
    with Workspace() as workspace:
        observations, rejected_lines = split_rejects(
            workspace.table(observations_and_rejects(lines))
        )
        upserts, _ = run_concurrently(
            stored.sparkSession,
            [
                lambda: workspace.table(
                    merges.prepare_federal_upserts(stored, observations)
                ),
                lambda: save_compacted(rejected_lines, rejects),
            ],
        )
        actions = Lookup(upserts.select(*CASE_KEY, "merge_action"), *CASE_KEY)
        merge = partial(merges.upsert_federal, winners=upserts, winner_keys=actions)
        if target.exists():
            key_and_partition_cols = list(
                dict.fromkeys((*CASE_KEY, *target.partition_columns))
            )
            federal = stored.where(col("source") == FEDERAL_SOURCE).select(
                key_and_partition_cols
            )
            affected_rows = actions.matched(federal).union(
                upserts.select(key_and_partition_cols)
            )
            target.rewrite_partitions_of(affected_rows, merge)
        else:
            target.create(merge(stored))
    return actions.extend(target.read()).fillna({"merge_action": "kept"})


def insert_new_state_cases(store: CaseStore, files: DataFrame) -> DataFrame:
    """Deduplicate and append archive cases not yet in the store. Returns the inserted rows."""
    classified = materialize(
        merges.classify_state_cases(store.read(), archive_cases(files))
    )
    new_cases = classified.where(col("outcome") == "added").select(*CASE_COLUMNS)
    store.append(new_cases)

    def count_records(outcome: str) -> Column:
        return total(when(col("outcome") == outcome, col("records")))

    added_count = count_if(col("outcome") == "added")
    counts = [
        added_count,
        count_records("added") - added_count,
        count_records("known"),
        count_records("unusable"),
    ]
    log.info(
        "Added %d cases; left out %d repeats of them, %d records already known and %d with no id",
        *classified.select(counts).first(),
    )
    return new_cases


@materialized
def refresh_partitions(store: CaseStore, batch: DataFrame) -> DataFrame:
    """Overwrite the partitions present in `batch`.

    Returns the resulting row and document counts for every partition, with a `refreshed` flag.
    """
    batch = materialize(batch)
    store.replace_partitions(batch)
    refresh_markers = batch.select(*store.partition_columns, lit(True).alias("covered"))
    return (
        store.read()
        .unionByName(refresh_markers, allowMissingColumns=True)
        .groupBy(*store.partition_columns)
        .agg(
            count_if(col("covered").isNull()).alias("row_count"),
            F.sum("document_count").alias("total_docs"),
            (count("covered") > 0).alias("refreshed"),
        )
    )


def compact(stored: DataFrame, target: CaseStore) -> DataFrame:
    """Deduplicate `stored` into `target`: a new store, or the one it was read from.

    Duplicates are detected using narrow row fingerprints, so only duplicate rows are grouped on all
    columns. In an existing store, partitions without duplicates are not rewritten. Returns the
    deduplicated rows, each with its original number of `copies`.
    """
    hash_cols = fingerprint(*CASE_COLUMNS)
    with_counts = stored.groupBy(*hash_cols).agg(count("*").alias("copies"))
    duplicates = Lookup(with_counts.where(col("copies") > 1), *with_counts.columns[:-1])
    with ScratchTable(
        duplicates.matched(stored.select("*", *hash_cols)).distinct()
    ) as canonical_rows:

        def deduplicate(df: DataFrame) -> DataFrame:
            return duplicates.unmatched(df.select("*", *hash_cols)).unionByName(
                canonical_rows
            )

        if target.exists():
            target.rewrite_partitions_of(canonical_rows, deduplicate)
        else:
            target.create(deduplicate(stored))
    compacted = target.read()
    removed_count = duplicates.table.select(total(col("copies") - 1)).first()[0]
    remaining_count = compacted.count()
    log.info(
        "Compacted %d rows to %d", remaining_count + removed_count, remaining_count
    )
    with_counts = duplicates.extend(compacted.select("*", *hash_cols))
    return with_counts.select(*CASE_COLUMNS, "copies").fillna({"copies": 1})


def backfill_fields(
    stored: DataFrame, lines: DataFrame, keys: Sequence[str], target: CaseStore
) -> DataFrame:
    """Create the store `target`, backfilling the raw records' top-level `keys` as string columns.

    `lines` are the landed lines with their `source`. Each row takes its values from the latest
    record for its case, and `backfilled` indicates whether one was found. Readers using the
    ten-column schema don't see the new columns. Returns the widened store.
    """
    column_names = [*CASE_COLUMNS, *keys, "backfilled"]
    if len({name.lower() for name in column_names}) < len(column_names):
        raise ValueError(
            f"The keys {list(keys)} repeat each other or a column of the store."
        )
    with Lookup(get_latest_values(lines, keys), *CASE_KEY) as latest_values:
        widened = latest_values.extend(stored).select(
            *CASE_COLUMNS,
            *[col("values")[index].alias(key) for index, key in enumerate(keys)],
            isnotnull("values").alias("backfilled"),
        )
        store = CaseStore(target.folder, target.partition_columns, widened.schema)
        store.create(widened)
    widened = store.read()
    by_source = widened.groupBy("source").agg(count_if("backfilled"), count("*"))
    for row in by_source.collect():
        log.info("%s: %d of %d rows found a record", *row)
    return widened


def check_dictionary_rules(cases: DataFrame, quarantine: Folder) -> DataFrame:
    """Quarantine rows that violate data dictionary rules, and count failures per source and rule."""
    with Workspace() as workspace:
        violations = save_table(
            validation.rule_violations(cases, workspace), quarantine
        )
    return validation.rule_summary(cases, violations)


@scratch_scope()
def extract_incrementally(
    stored: DataFrame, lines: DataFrame, courts: DataFrame, folder: Folder
) -> DataFrame:
    """Save and return landed cases with ids above each court's watermark, and advance it.

    The cases and new watermarks are committed together in `folder`. Later runs resume from those
    watermarks, and query the store only for courts that don't have one yet.
    """
    commit_log = CommitLog(folder)
    if last_commit := commit_log.newest():
        watermarks = (last_commit / "marks").read_parquet(WATERMARKS_SCHEMA)
        new_courts = courts.join(watermarks, "court", "left_anti")
        if not new_courts.isEmpty():
            watermarks = watermarks.unionByName(
                extracts.get_stored_watermarks(stored, new_courts)
            )
    else:
        watermarks = extracts.get_stored_watermarks(stored, courts)
    watermarks = materialize(watermarks)
    cases = extracts.cases_above_watermarks(
        lines, watermarks.join(courts, "court", "left_semi")
    )

    def write_extract(run_folder: Folder) -> None:
        save_table(
            extracts.advance_watermarks(
                watermarks, save_table(cases, run_folder / "cases")
            ),
            run_folder / "marks",
        )

    return (
        commit_log.commit(unique_name("extract"), write_extract) / "cases"
    ).read_parquet(cases.schema)
