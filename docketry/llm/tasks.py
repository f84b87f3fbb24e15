"""Helpers for running NumPy and Arrow code on a text column inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from docketry.llm.arrays import batch_slices

# Approximate bytes of text a task processes at a time. Each row adds overhead, even when empty.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices small enough to keep a task's arrays in the CPU cache."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Iterate over `texts` in the chunks defined by `chunk_slices`."""
    return (texts[chunk_slice] for chunk_slice in chunk_slices(texts, chunk_bytes))


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to a text column in chunks, as an Arrow UDF returning `return_type`."""

    def map_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    column = col(text) if isinstance(text, str) else text
    return arrow_udf(map_chunks, return_type)(column.cast("string"))


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """A cloudpickle wrapper, needed because broadcasts otherwise pickle classes by reference."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
