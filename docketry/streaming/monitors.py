"""Streaming metrics for the store, the landing feed and the API pulls.

There is no watermark, because files can arrive weeks or months late and must still count towards
their original hour or day. State remains small: one entry per court, day or court and hour.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from docketry.operators.courts import court_activity
from docketry.operators.pull_health import daily_gaps, fetch_rate, gaps_by_field
from docketry.session import session_setting
from docketry.sources.tables import get_stream_folder
from docketry.storage.commits import count_swaps
from docketry.storage.files import Folder
from docketry.storage.merged_table import MergedTable
from docketry.streaming.runner import start_batches

Transform = Callable[[DataFrame], DataFrame]


class StreamMonitor:
    """A streaming aggregation that upserts the groups updated by each micro-batch.

    `counter_column` names a metric that increases with every row in a group, and so identifies the
    group's latest version. `format_output` transforms the stored metrics on read.

    A stream treats rewritten files as new rows, so a running monitor fails once source partitions
    are replaced, merged or compacted. On restart it recomputes the metrics from the full table.
    """

    def __init__(
        self,
        folder: Folder,
        aggregate: Transform,
        keys: Sequence[str],
        counter_column: str,
        format_output: Transform = lambda df: df,
    ):
        self._folder = folder
        self._aggregate = aggregate
        self._keys = keys
        self._counter = counter_column
        self._present = format_output

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int = 8,
    ) -> StreamingQuery:
        """Start aggregating `stream_df`. `state_partitions` cannot change after the first start.

        Each batch writes a file per state partition; state needs far fewer partitions than input.
        """
        source = get_stream_folder(stream_df)
        swap_count = count_swaps(source) if source else 0
        output_dir = self._folder / f"after_{swap_count:06d}_swaps"

        def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
            if source and count_swaps(source) != swap_count:
                raise RuntimeError(
                    f"{source} was rewritten. Restart the monitor to recount it."
                )
            if not self._table(output_dir).apply(updates_df, batch_name):
                # A replayed batch must still be executed so that Spark commits its state.
                updates_df.write.format("noop").mode("append").save()

        shuffle_conf = ("spark.sql.shuffle.partitions", str(state_partitions))
        with session_setting(stream_df.sparkSession, *shuffle_conf):
            return start_batches(
                self._aggregate(stream_df),
                output_dir / "checkpoint",
                upsert_batch,
                interval,
            )

    def read(self) -> DataFrame:
        """Return the metrics published so far."""
        latest_dir_name = next(self._folder.names("after_*_swaps", descending=True), "")
        return self._present(self._table(self._folder / latest_dir_name).read())

    def _table(self, output_dir: Folder) -> MergedTable:
        return MergedTable(output_dir / "figures", self._latest)

    def _latest(self, metrics_df: DataFrame) -> DataFrame:
        latest = max_by(struct(*metrics_df.columns), self._counter).alias("latest")
        return metrics_df.groupBy(*self._keys).agg(latest).select("latest.*")


def court_activity_monitor(folder: Folder) -> StreamMonitor:
    """Create a monitor of case count, document count and year range per court for stored rows."""
    return StreamMonitor(
        folder, court_activity, ["court", "jurisdiction"], "case_count"
    )


def completeness_monitor(folder: Folder) -> StreamMonitor:
    """Create a monitor of the completeness of five fields per ingest day for federal lines."""
    return StreamMonitor(
        folder, daily_gaps, ["ingest_day"], "total_records", gaps_by_field
    )


def fetch_rate_monitor(folder: Folder) -> StreamMonitor:
    """Create a monitor of hourly records, rate limits and failures per court for API responses."""
    return StreamMonitor(folder, fetch_rate, ["hour_start", "court"], "responses")
