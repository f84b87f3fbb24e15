"""Tests for the case store, CSV export, SQL table and scratch storage against files on disk."""

import csv
import os
from collections import Counter
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from docketry.queries.storage import storage_status
from docketry.schema import CASE_COLUMNS, PARTITION_COLUMNS, STATE_SOURCE
from docketry.session import session_setting
from docketry.sources.tables import read_cases
from docketry.storage.csv_files import write_csv
from docketry.storage.files import Folder
from docketry.storage.merged_table import MergedTable
from docketry.storage.scratch import materialize, get_shared_folder
from docketry.storage.sql_table import SqlTable
from docketry.storage.store import CaseStore, MissingStoreError
from tests.awkward_tables import NAMES
from tests.builders import federal_case, make_df, state_case
from tests.support import assert_same_rows, local_files, rows


def test_storage_status_reports_row_file_and_byte_counts(spark, data_dir):
    status_df = storage_status(spark, data_dir)
    expected = Counter(rows(read_cases(spark, data_dir).select(*PARTITION_COLUMNS)))
    files = [file for file in local_files(status_df) if pq.read_metadata(file).num_rows]
    actual = status_df.collect()
    assert {row[:3]: row.row_count for row in actual} == expected
    assert sum(row.file_count for row in actual) == len(files)
    assert sum(row.total_bytes for row in actual) == sum(
        file.stat().st_size for file in files
    )


def test_missing_store_raises_actionable_error(folder):
    with pytest.raises(MissingStoreError, match="Load data first"):
        CaseStore(folder / "store").read()


def test_replace_partitions_does_not_rewrite_other_partitions(spark, folder):
    store = CaseStore(folder / "store")
    unaffected = [
        state_case(1, month=7),
        state_case(2, year=None, month=None),
        federal_case(3),
    ]
    store.create(
        make_df(spark, [*unaffected, state_case(4), state_case(5, year=0, month=0)])
    )
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in local_files(store.read())
    }

    batch = [state_case(6), state_case(7, year=0, month=0), state_case(8, year=1999)]
    for _ in range(2):
        store.replace_partitions(make_df(spark, batch))
        assert_same_rows(store.read(), unaffected + batch)
    mtimes_after = {file: file.stat().st_mtime_ns for file in local_files(store.read())}
    assert len(mtimes_before.items() & mtimes_after.items()) == len(unaffected)


def test_failed_partition_replacement_leaves_store_unchanged(spark, folder):
    store = CaseStore(folder / "store")
    store.create(make_df(spark, [state_case(1)]))
    failing_df = store.read().withColumn("court", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        store.replace_partitions(failing_df)
    assert_same_rows(store.read(), [state_case(1)])


@pytest.mark.parametrize(
    "layout", [(), ("source",), ("source", "jurisdiction", "year")]
)
def test_custom_partition_layouts_return_same_rows(spark, folder, layout):
    cases = [state_case(1), federal_case(2, year=None, month=None)]
    store = CaseStore(folder / "store", layout)
    store.append(make_df(spark, cases))
    store.append_once(make_df(spark, cases), "load")
    store.append_once(make_df(spark, cases), "load")
    assert_same_rows(store.read(), cases * 2)
    assert_same_rows(
        store.read_months(STATE_SOURCE, (1850, 6), (1850, 6)), cases[:1] * 2
    )


def test_csv_export_is_readable_by_standard_csv_parser(spark, folder, tmp_path):
    write_csv(
        make_df(spark, [state_case(case_name=name) for name in NAMES]),
        folder / "export",
    )
    names = []
    for part_file in (tmp_path / "export").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            reader = csv.DictReader(file)
            assert tuple(reader.fieldnames) == CASE_COLUMNS
            names += [row["case_name"] for row in reader]
    assert sorted(names) == sorted(name or "" for name in NAMES)


def test_sql_table_data_survives_drop_and_location_conflict_raises(spark, folder):
    cases_df = make_df(spark, [state_case(1)])
    table = SqlTable("lasting_cases", folder / "table")
    table.append(cases_df)
    spark.sql("DROP TABLE lasting_cases")
    table.append(cases_df)
    assert_same_rows(spark.table("lasting_cases"), [state_case(1)] * 2)
    with pytest.raises(ValueError, match="not the one kept"):
        SqlTable("lasting_cases", folder / "elsewhere").append(cases_df)


def test_sql_table_resolves_relative_path_against_working_directory(spark, tmp_path):
    table = SqlTable(
        "relative_cases", Folder(spark, os.path.relpath(tmp_path / "table"))
    )
    table.append(make_df(spark, [state_case(1)]))
    assert {file.parent for file in local_files(table.read())} == {tmp_path / "table"}


def test_store_path_may_contain_glob_characters(spark, folder):
    store = CaseStore(folder / "loads [2026] {a,b}*")
    store.create(make_df(spark, [state_case(1)]))
    store.append_once(make_df(spark, [state_case(2)]), "second")
    assert_same_rows(store.read(), [state_case(1), state_case(2)])


def add_up(amounts):
    return amounts.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_merged_table_reads_at_most_max_parts(spark, folder):
    table = MergedTable(folder, add_up, max_parts=2)
    for batch_id in range(5):
        batch_df = make_df(spark, [(batch_id % 2, 1)], "key long, amount long")
        assert table.apply(batch_df, f"batch_{batch_id}")
        assert not table.apply(batch_df, f"batch_{batch_id}")
        assert len({file.parent for file in local_files(table.read())}) <= 2
    assert_same_rows(table.read(), [(0, 3), (1, 2)])


def test_small_batches_do_not_rewrite_large_merged_table(spark, folder):
    def make_batch(row_count: int):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id AS key", "1L AS amount"
        )

    table = MergedTable(folder, add_up, max_parts=2)
    table.apply(make_batch(50_000), "first")
    [large_file] = local_files(table.read())
    for batch_id, size in enumerate([1, 1, 1, 50_000]):
        table.apply(make_batch(size), f"batch_{batch_id}")
        assert large_file in local_files(table.read())
    table.apply(make_batch(1), "last")
    assert large_file not in local_files(table.read())
    assert_same_rows(table.read().groupBy("amount").count(), [(6, 1), (2, 49_999)])


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_settings = ("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    with session_setting(spark, *allow_core_settings):
        with session_setting(spark, "spark.checkpoint.dir", str(tmp_path)):
            files = local_files(materialize(spark.range(3)))
    assert files and all(file.is_relative_to(tmp_path) for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
