"""Queries that write normalized cases to each storage format and read them back."""

import logging

from pyspark.sql import DataFrame, SparkSession

from docketry.queries import shared_sql as sql
from docketry.queries.outputs import create_store, create_warehouse
from docketry.schema import CASE_SCHEMA, STATE_SOURCE
from docketry.sources.tables import read_cases
from docketry.storage.csv_files import read_csv, write_csv
from docketry.storage.scratch import new_run_folder
from docketry.storage.store import YearMonth

log = logging.getLogger(__name__)


def parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cases to a partitioned Parquet store and read them back unchanged."""
    return create_store(read_cases(spark, data_dir), "store").read()


STORED_ROWS_SQL = f"SELECT {sql.COLUMNS} FROM court_metadata"


def time_range_read(
    spark: SparkSession,
    data_dir: str,
    source: str = STATE_SOURCE,
    first: YearMonth = (1855, 7),
    last: YearMonth = (1860, 6),
) -> DataFrame:
    """Write a partitioned store and read one source's partitions in an inclusive month range."""
    return create_store(read_cases(spark, data_dir), "store").read_months(
        source, first, last
    )


TIME_RANGE_SQL = f"""{STORED_ROWS_SQL}
    WHERE source = '{STATE_SOURCE}' AND year BETWEEN 1855 AND 1860 AND month IS NOT NULL
        AND NOT (year = 1855 AND month < 7) AND NOT (year = 1860 AND month > 6)"""


def storage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a partitioned store, log which outputs exist, and return the partition inventory."""
    warehouse = create_warehouse(spark, "warehouse")
    warehouse.store.create(read_cases(spark, data_dir))
    log.info("%s", warehouse.status())
    return warehouse.store.inventory()


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cases as CSV and read them back, unchanged except that '' becomes null."""
    run_folder = new_run_folder(spark, "export")
    write_csv(read_cases(spark, data_dir), run_folder)
    return read_csv(run_folder, CASE_SCHEMA)


EXPORTED_ROWS_SQL = "SELECT {} FROM court_metadata".format(
    ", ".join(
        (
            f"nullif({field.name}, '') AS {field.name}"
            if field.dataType.typeName() == "string"
            else field.name
        )
        for field in CASE_SCHEMA
    )
)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cases to a new SQL table twice to simulate a rerun, and return its contents."""
    table = create_warehouse(spark, "warehouse").table
    cases_df = read_cases(spark, data_dir)
    table.append(cases_df)
    table.append(cases_df)
    return table.read()


DOUBLE_APPEND_SQL = f"{STORED_ROWS_SQL} UNION ALL {STORED_ROWS_SQL}"
