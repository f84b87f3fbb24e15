"""Track individual cases from landing files, including late and out-of-order arrivals.

State grows with every case ever seen, so it is kept in the output table rather than duplicated
in Spark's state store. Each batch is reduced to one row per case before it is shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from docketry.functions.values import has_text
from docketry.operators.lookups import Lookup
from docketry.operators.normalize import normalize_landed
from docketry.operators.versions import federal_observations, newest
from docketry.schema import CASE_COLUMNS, CASE_KEY
from docketry.storage.buckets import get_or_create_bucketed_table
from docketry.storage.files import Folder
from docketry.storage.merged_table import MergedTable
from docketry.storage.parquet_files import append_once
from docketry.streaming.runner import start_batches


class CurrentFederalCases:
    """The latest version of each federal case. Late-arriving older versions never overwrite it."""

    def __init__(self, folder: Folder, max_parts: int = 16):
        self._checkpoint = folder / "checkpoint"
        self._table = MergedTable(folder / "cases", self._merge, max_parts)

    def start(self, lines_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that upserts cases from a stream of federal lines."""

        def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
            observations_df = federal_observations(batch_df).withColumn(
                "sightings", lit(1)
            )
            self._table.apply(self._merge(observations_df), batch_name)

        return start_batches(lines_df, self._checkpoint, upsert_batch, interval)

    def read(self) -> DataFrame:
        """Return the latest unified row per case, with its `line_id` and observation count."""
        return self._table.read().select(*CASE_COLUMNS, "line_id", "sightings")

    @staticmethod
    def _merge(versions_df: DataFrame) -> DataFrame:
        return newest(versions_df, ["case_id"], sightings=F.sum("sightings"))


class NewCases:
    """Detects incoming cases that are missing from the store and emits each exactly once."""

    def __init__(self, folder: Folder):
        self._checkpoint = folder / "checkpoint"
        self._list = folder / "announced"
        self._stored_keys = folder / "stored_keys"

    def start(
        self,
        federal_lines_df: DataFrame,
        state_lines_df: DataFrame,
        stored_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Emit the keys of cases from either stream that are missing from the static `stored_df`.

        The stored keys are bucketed on the first start, so the join shuffles only the batch side.
        """
        incoming_df = normalize_landed(federal_lines_df, state_lines_df).where(
            has_text("case_id")
        )
        keys_table = get_or_create_bucketed_table(
            stored_df.select(*CASE_KEY), self._stored_keys
        )

        def write_batch(batch_df: DataFrame, batch_name: str) -> None:
            stored_keys_df = batch_df.sparkSession.table(keys_table)
            unmatched_df = batch_df.distinct().join(
                stored_keys_df, list(CASE_KEY), "left_anti"
            )
            with Lookup(unmatched_df, *CASE_KEY) as lookup:
                new_df = lookup.table
                if self._list.exists():
                    new_df = new_df.join(
                        lookup.matched(self.read()), list(CASE_KEY), "left_anti"
                    )
                append_once(new_df, self._list, batch_name)

        return start_batches(
            incoming_df.select(*CASE_KEY), self._checkpoint, write_batch, interval
        )

    def read(self) -> DataFrame:
        """Return the (source, case_id) of every case emitted so far."""
        return self._list.read_parquet("source string, case_id string")
