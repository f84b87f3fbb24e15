"""Read the API response log."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from docketry.operators.pull_health import check_api_access
from docketry.sources.tables import PAGES_SCHEMA
from docketry.storage.files import Folder

log = logging.getLogger(__name__)


def read_responses(response_log: Folder) -> DataFrame:
    """Read the logged responses from all API pulls."""
    if not response_log.exists():
        raise FileNotFoundError(f"No log of API responses at {response_log}.")
    return response_log.read_parquet(PAGES_SCHEMA)


def report_last_pull(response_log: Folder) -> Row | None:
    """Log and return the latest pull's `check_api_access` result, or None if there are no pulls."""
    pull_id = _last_pull_id(response_log)
    if pull_id is None:
        log.info("No pull has been logged at %s", response_log)
        return None
    result = check_api_access(
        read_responses(response_log).where(col("pull_id") == pull_id)
    ).first()
    level = logging.INFO if result.status == "success" else logging.WARNING
    log.log(
        level,
        "Last pull: %s",
        ", ".join(f"{k} {v}" for k, v in result.asDict().items()),
    )
    return result


def _last_pull_id(response_log: Folder) -> int | None:
    if not response_log.exists():
        return None
    return read_responses(response_log).select(F.max("pull_id")).first()[0]
