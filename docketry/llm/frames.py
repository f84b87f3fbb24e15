"""DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit, struct, when

from docketry.operators.ordering import range_partition_rows


def pack_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Pack each row into a `row` struct alongside `columns`, to avoid column name collisions."""
    return df.select(struct("*").alias("row"), *columns)


def long_array(values: Iterable[int]) -> Column:
    """Build an `array<long>` literal in a single call, regardless of the number of values."""
    return expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def search_sorted(value: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Count the sorted `bounds` that are less than or equal to `value`, using binary search."""
    if not bounds:
        return lit(offset)
    mid = len(bounds) // 2
    left = search_sorted(value, bounds[:mid], offset)
    right = search_sorted(value, bounds[mid + 1 :], offset + mid + 1)
    return when(value >= bounds[mid], right).otherwise(left)


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add an exclusive running total of each named integer amount, ordered by `order_by`.

    Rows are evenly range-partitioned, so tasks stay balanced even if a leading key is skewed, and
    one subtotal per partition is collected. `df` is scanned twice, so it should be cheap to read.
    """
    sliced = range_partition_rows(df, order_by)
    sums = sliced.groupBy("slice_no").agg(
        *[F.sum(x).alias(name) for name, x in amounts.items()]
    )
    sums_by_slice = {row.slice_no: row for row in sums.collect()}
    subtotals = [
        sums_by_slice.get(slice_no) for slice_no in range(max(sums_by_slice, default=0))
    ]
    window = Window.partitionBy("slice_no").orderBy("slice_row")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = []
    for name, amount in amounts.items():
        starts = long_array(
            accumulate((row[name] if row else 0 for row in subtotals), initial=0)
        )
        totals.append(
            (get(starts, "slice_no") + F.sum(amount).over(window) - amount).alias(name)
        )
    return sliced.select(*df.columns, *totals)
