"""Report on loaded rows and verify that they were written to the store."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from docketry.operators import validation
from docketry.sources.tables import create_empty_df
from docketry.storage.store import CaseStore, MissingStoreError

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """The result of `validate`. Null rates are None for an empty table."""

    missing_required_cols: list[str]
    null_rates: dict[str, float | None]
    row_count: int

    @property
    def valid(self) -> bool:
        return not self.missing_required_cols


def validate(df: DataFrame, name: str, metrics: dict | None = None) -> ValidationResult:
    """Check for required columns and compute `null_measures` unless `metrics` is provided."""
    missing_cols = validation.missing_required_columns(df, name)
    null_rates = dict(
        metrics or df.select(validation.null_measures(df)).first().asDict()
    )
    row_count = null_rates.pop("row_count")
    log.info(
        "%s: %d rows, valid: %s, null rates: %s",
        name,
        row_count,
        not missing_cols,
        null_rates,
    )
    return ValidationResult(missing_cols, null_rates, row_count)


def log_summary(summary_df: DataFrame, name: str) -> dict:
    """Collect and log the small `summarize` result, and return it keyed by metric, then item."""
    metrics = {"source": {}, "jurisdiction": {}}
    for metric, item, value in summary_df.collect():
        if metric in ("source", "jurisdiction"):
            metrics[metric][item] = value
        else:
            metrics[metric] = value
    log.info("%s: %s", name, metrics)
    return metrics


def log_preview(df: DataFrame, name: str, n_rows: int) -> None:
    """Log the first `n_rows` rows of a DataFrame as an aligned table."""
    cells = [df.columns, *[[repr(value) for value in row] for row in df.take(n_rows)]]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in cells]
    log.info("%s:\n%s", name, "\n".join(lines))


def verify(cases_df: DataFrame) -> DataFrame:
    """Log the first five stored records and return a summary of the full dataset."""
    log_preview(cases_df, "First stored records", 5)
    return validation.summarize(cases_df)


def read_or_warn(store: CaseStore) -> DataFrame:
    """Read the store, or log a warning and return an empty DataFrame if it is missing."""
    try:
        return store.read()
    except MissingStoreError as error:
        log.warning("%s", error)
        return create_empty_df(store.folder.spark, store.schema)
