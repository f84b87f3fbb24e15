"""Lifecycle management for a job's intermediate tables."""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from docketry.operators.lookups import Lookup
from docketry.storage.scratch import ScratchTable


class Workspace(ExitStack):
    """Context manager that cleans up its scratch tables and lookups on exit.

    Outside a `with` block, they have the same lifetime as any other `ScratchTable`.
    """

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in the shared scratch folder."""
        return self.enter_context(ScratchTable(df))

    def lookup(self, df: DataFrame, *join_keys: str) -> Lookup:
        """Create a lookup table from `df`, which must have one row per join key."""
        return self.enter_context(Lookup(df, *join_keys))
