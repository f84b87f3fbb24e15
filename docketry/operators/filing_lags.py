"""Statistics on the lag between a federal decision and the creation of its record.

Yearly trends are based on the creation date, so a long lag shifts cases into later years.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    percentile_approx,
    when,
    year,
)

from docketry.functions.dates import parse_calendar_date
from docketry.functions.evaluation import with_columns_evaluated_once
from docketry.schema import FEDERAL_SOURCE


def lag_by_court(cases: DataFrame) -> DataFrame:
    """Compute each court's mean, exact median, exact 90th percentile and maximum lag in days.

    Percentiles are computed from a histogram, so each court needs only one row per distinct lag,
    regardless of its case count.
    """
    court_window = Window.partitionBy("court")
    histogram = (
        _compute_lags(cases)
        .groupBy("court", "lag")
        .agg(
            count("*").alias("rows"),
            count_if(year("filed") != year("decided")).alias("other_year"),
        )
        .withColumns(
            {
                "rows_so_far": F.sum("rows").over(court_window.orderBy("lag")),
                "court_rows": F.sum("rows").over(court_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("rows_so_far") * 100 >= col("court_rows") * percent
        return F.min(when(meets_threshold, col("lag")))

    return histogram.groupBy("court").agg(
        F.sum("rows").alias("case_count"),
        (F.sum(col("lag") * col("rows")) / F.sum("rows")).alias("avg_lag"),
        percentile(50).alias("median_lag"),
        percentile(90).alias("p90_lag"),
        F.max("lag").alias("max_lag"),
        F.sum("other_year").alias("other_year"),
    )


def approx_lag_quantiles(cases: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate lag quantiles per filing year with a mergeable sketch (rank error 1/`accuracy`)."""
    quantiles = {"p50_lag": 0.5, "p90_lag": 0.9, "p99_lag": 0.99}
    estimates = percentile_approx("lag", list(quantiles.values()), accuracy)
    return (
        _compute_lags(cases)
        .groupBy(year("filed").alias("filing_year"))
        .agg(
            count("*").alias("case_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def _compute_lags(cases: DataFrame) -> DataFrame:
    """Return federal rows with valid `filed` and `decided` dates, and their `lag` in days."""
    parsed = with_columns_evaluated_once(
        cases.where(col("source") == FEDERAL_SOURCE),
        filed=parse_calendar_date(col("filing_date")),
        decided=parse_calendar_date(col("decision_date")),
    )
    return parsed.withColumn("lag", datediff("filed", "decided")).where(
        col("lag").isNotNull()
    )
