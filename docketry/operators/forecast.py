"""Monthly case volume forecasts for federal courts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    when,
)

from docketry.schema import FEDERAL_SOURCE
from docketry.storage.scratch import materialize

# Pseudocount added to both sides of a seasonal ratio to keep it near 1 when counts are low.
_SEASON_PRIOR = 25


def forecast_monthly_volume(
    cases: DataFrame, courts: DataFrame, first_year: int, target_year: int
) -> DataFrame:
    """Return each court's `forecast` and `actual` case count for every month of `target_year`.

    The forecast is the court's linear trend multiplied by a seasonal factor shared by all courts.
    Both are fitted on `first_year` through the year before the target, excluding months whose
    total volume is an outlier, for example because of a backfill or an outage.
    """
    if first_year >= target_year:
        raise ValueError("A forecast needs at least one year before the target year.")
    counts = (
        cases.where(col("source") == FEDERAL_SOURCE)
        .where(col("year").between(first_year, target_year))
        .groupBy("court", "year", "month")
        .agg(count("*").alias("actual"))
    )
    series = materialize(
        courts.select("court")
        .withColumn("year", explode(sequence(lit(first_year), lit(target_year))))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .join(counts, ["court", "year", "month"], "left")
        .fillna({"actual": 0})
    )
    by_court = Window.partitionBy("court")
    t = (col("year") - first_year) * 12 + col("month")
    level = when(col("usable"), col("actual") / col("season"))
    trend = (
        regr_intercept(level, t).over(by_court)
        + regr_slope(level, t).over(by_court) * t
    )
    # Round to six decimals to mask differences caused by floating-point summation order.
    forecast = F.round(greatest(trend * col("season"), lit(0.0)), 6)
    # Safe to broadcast: the calendar has twelve rows per year, regardless of the store's size.
    calendar = broadcast(_seasonal_calendar(series, target_year))
    return (
        series.join(calendar, ["year", "month"])
        .select("court", "year", "month", "actual", forecast.alias("forecast"))
        .where(col("year") == target_year)
    )


def _seasonal_calendar(series: DataFrame, target_year: int) -> DataFrame:
    """Return the `season` factor for each year and month, and whether it is `usable` for fitting."""
    by_year = Window.partitionBy("year")
    by_month = Window.partitionBy("month")
    volume = col("volume")
    baseline = col("typical")
    median_ratio = median(try_divide(volume, baseline)).over(by_month)
    expected = baseline * coalesce(median_ratio, lit(1))
    # Allow 25% either way for model error, plus three standard deviations of Poisson noise.
    is_usable = F.abs(volume - expected) <= expected / 4 + 3 * sqrt(expected + 1)

    def smoothed_sum(column):
        return (
            F.sum(when(col("usable"), column).otherwise(0)).over(by_month)
            + _SEASON_PRIOR
        )

    return (
        series.groupBy("year", "month")
        .agg(F.sum(when(col("year") < target_year, col("actual"))).alias("volume"))
        .withColumn("typical", median(volume).over(by_year))
        .withColumn("usable", is_usable)
        .withColumn("season", smoothed_sum(volume) / smoothed_sum(baseline))
    )
