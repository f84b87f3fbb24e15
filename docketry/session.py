"""Helpers for building a SparkSession and for working with a caller-provided one."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_DUPLICATE_JSON_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

SESSION_DEFAULTS = {
    _DUPLICATE_JSON_KEYS_CONF: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join keys and skewed store partitions across tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The bulk archive has millions of small files; the default open cost packs only 32 per task.
    "spark.sql.files.openCostInBytes": "256k",
    # A load runs many short queries. These settings reduce per-query build and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; `master=None` defers to spark-submit."""
    builder = SparkSession.builder.appName("docketry").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value; `build_session` already enables this.

    This is the only setting the library leaves modified in a caller-provided session. It cannot
    be restored, because tasks read it each time a DataFrame that parses JSON is evaluated.
    """
    if spark.conf.get(_DUPLICATE_JSON_KEYS_CONF) != "true":
        spark.conf.set(_DUPLICATE_JSON_KEYS_CONF, "true")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting for actions run inside the `with` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that their tasks share the executors.

    Results are returned in the order of `actions`. Exceptions are raised after all actions finish.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
