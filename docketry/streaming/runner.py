"""Run streaming queries that reuse batch write logic through `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.workspace import Workspace
from docketry.sources.landing import assign_line_ids
from docketry.storage.files import Folder

_LINES_PER_BATCH = 1 << 40


def start_batches(
    stream_df: DataFrame,
    checkpoint_dir: Folder,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each batch's new or updated rows and its name.

    Spark may replay the last batch after a restart. Batch names are stable across replays and
    unique across queries, so a writer that skips names it has seen gets exactly-once semantics.
    With a trigger `interval` such as "1 minute" the query keeps running; without one it processes
    all available data and stops.

    Lines read from files are assigned a `line_id` here, higher than any in earlier batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with Workspace() as workspace:
            if {"line", "block"} <= set(batch_df.columns):
                batch_df = assign_line_ids(
                    batch_df, workspace, batch_id * _LINES_PER_BATCH + 1
                )
            write_batch(batch_df, f"stream_{query_id}_{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )
