"""Bucketed tables for static key sets, written once and joined repeatedly without reshuffling."""

from pyspark.sql import DataFrame

from docketry.session import get_shuffle_partitions
from docketry.storage.commits import CommitLog
from docketry.storage.files import Folder


def get_or_create_bucketed_table(keys_df: DataFrame, folder: Folder) -> str:
    """Return the name of a catalog table of the distinct keys, bucketed and sorted by all columns.

    The first call writes the table to `folder`. Later calls, in any session, register the existing
    files in the catalog.
    """
    spark = keys_df.sparkSession
    columns = keys_df.columns

    def get_table_name(location: Folder) -> str:
        return f"keys_{location.name.rpartition('.')[2]}"

    def write_table(location: Folder) -> None:
        num_buckets = get_shuffle_partitions(spark)
        writer = (
            keys_df.distinct()
            .repartition(num_buckets, *columns)
            .write.format("parquet")
        )
        writer = writer.bucketBy(num_buckets, *columns).sortBy(*columns)
        writer.saveAsTable(get_table_name(location), path=location.absolute())
        location.create_file("_buckets", str(num_buckets))

    location = CommitLog(folder).commit("keys", write_table)
    columns_sql = ", ".join(columns)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {get_table_name(location)} ({keys_df.schema.toDDL()}) USING parquet "
        f"CLUSTERED BY ({columns_sql}) SORTED BY ({columns_sql}) "
        f"INTO {int(location.read_file('_buckets'))} BUCKETS LOCATION :folder",
        {"folder": location.absolute()},
    )
    return get_table_name(location)
