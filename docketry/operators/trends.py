"""Time series analysis of case and document volumes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    asc,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    get,
    lag,
    last,
    lead,
    lit,
    median,
    nullif,
    posexplode,
    sequence,
    size,
    try_divide,
    when,
)

from docketry.functions.dates import has_plausible_year, has_reported_year
from docketry.functions.values import has_text
from docketry.operators.reports import to_case_counts, yearly_volume

COURT_KEY = ("jurisdiction", "court")


def court_years(cases: DataFrame) -> DataFrame:
    """Count cases per court and year, excluding unnamed courts and implausible years."""
    return (
        cases.where(has_plausible_year() & has_text("court"))
        .groupBy(*COURT_KEY, "year")
        .agg(F.count("*").alias("case_count"))
    )


def year_over_year(cases: DataFrame) -> DataFrame:
    """Compare each source's yearly volume with the previous calendar year, if it has data."""
    window = Window.partitionBy("source").orderBy("year")
    is_consecutive = lag("year").over(window) == col("year") - 1
    return (
        yearly_volume(to_case_counts(cases))
        .withColumn(
            "previous_count", when(is_consecutive, lag("case_count").over(window))
        )
        .withColumn("count_change", col("case_count") - col("previous_count"))
        .withColumn("change_pct", 100 * col("count_change") / col("previous_count"))
    )


def monthly_trend(cases: DataFrame) -> DataFrame:
    """Return gap-filled monthly counts per source, a 12-month moving average and a running total."""
    window = Window.partitionBy("source").orderBy("period")
    counts = (
        cases.where(has_plausible_year() & col("month").between(1, 12))
        .groupBy("source", (col("year") * 12 + col("month") - 1).alias("period"))
        .count()
        .withColumn("through", coalesce(lead("period").over(window) - 1, "period"))
    )
    # Fill gaps by generating zero-count rows for the empty months after each month with data.
    series = counts.select(
        "source",
        "count",
        posexplode(sequence("period", "through")).alias("pos", "period"),
    ).withColumn("case_count", when(col("pos") == 0, col("count")).otherwise(0))
    return series.select(
        "source",
        floor(col("period") / 12).cast("int").alias("year"),
        (col("period") % 12 + 1).alias("month"),
        "case_count",
        avg("case_count").over(window.rowsBetween(-11, 0)).alias("moving_avg_12"),
        F.sum("case_count").over(window).alias("running_total"),
    )


def monthly_outliers(cases: DataFrame, factor: float = 1.5) -> DataFrame:
    """Detect months with a volume 'spike' or 'dip', which suggest backfills and outages.

    `expected_count` is a baseline (the median monthly count for the source and year) times a
    seasonal index (the calendar month's median ratio to the baseline across years). An outlier must
    deviate by `factor` and by more than three standard deviations of Poisson noise. A year with
    empty months may itself be an outage, so its baseline is the lower median of three values: the
    median non-zero monthly count of that year and of the nearest earlier and later years with data.
    """
    count = col("case_count")
    baseline = col("level")
    expected = col("expected_count")
    year_window = Window.partitionBy("source", "year")
    preceding_window = Window.partitionBy("source").rangeBetween(
        Window.unboundedPreceding, -1
    )
    prev_median, next_median = (
        last("filled", ignorenulls=True).over(preceding_window.orderBy(sort_order))
        for sort_order in (asc("year"), desc("year"))
    )
    yearly_medians = array_sort(
        array_compact(array(prev_median, "filled", next_median))
    )
    lower_median = get("levels", (size("levels") == 3).cast("int"))
    ratio = when(col("usual") > 0, count / baseline)
    seasonality = coalesce(
        median(ratio).over(Window.partitionBy("source", "month")), lit(1.0)
    )
    outlier_type = when(count > expected * factor, "spike").when(
        count * factor < expected, "dip"
    )
    return (
        monthly_trend(cases)
        .withColumn("usual", median(count).over(year_window))
        .withColumn("filled", median(nullif(count, lit(0))).over(year_window))
        .withColumn("has_gap", F.min(count).over(year_window) == 0)
        .withColumn("levels", yearly_medians)
        .withColumn("level", when(col("has_gap"), lower_median).otherwise(col("usual")))
        .withColumn("expected_count", F.round(baseline * seasonality, 6))
        .where(
            outlier_type.isNotNull()
            & (F.pow(count - expected, 2) > 9 * (count + expected))
        )
        .select("source", "year", "month", count, expected, outlier_type.alias("kind"))
    )


def document_volume_by_year(cases: DataFrame) -> DataFrame:
    """Count cases and documents per jurisdiction and year after 1800."""
    return (
        cases.where(has_reported_year())
        .groupBy("jurisdiction", "year")
        .agg(
            F.count("*").alias("case_count"),
            F.sum("document_count").alias("total_docs"),
            (F.sum("document_count") / F.count("*")).alias("avg_docs"),
            count_if(col("document_count") > 1).alias("multi_document_cases"),
        )
    )


def court_volume_trend(cases: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares line to each court's yearly counts, treating empty years as 0.

    Empty years add nothing to the sums over counts, and the sums over consecutive years have a
    closed form, so no gap filling is needed. Differences use exact integer arithmetic to avoid
    floating-point cancellation, so a constant series has a slope of exactly 0.
    """
    count = col("case_count").cast("decimal(18,0)")
    sums = (
        court_years(cases)
        .groupBy(*COURT_KEY)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("years_with_rows"),
            F.sum(count).alias("sum_y"),
            F.sum(count * col("year")).alias("sum_xy"),
            F.sum(count * count).alias("sum_yy"),
        )
        .where(col("years_with_rows") >= min_years)
    )
    first_year = col("first_year")
    last_year = col("last_year")
    sum_y = col("sum_y")
    n = last_year - first_year + 1
    ss_xx = n * (n * n - 1) / 12
    ss_xy = (2 * col("sum_xy") - (first_year + last_year) * sum_y).cast("double") / 2
    ss_yy = (n * col("sum_yy") - sum_y * sum_y).cast("double") / n
    slope = ss_xy / ss_xx
    return sums.select(
        *COURT_KEY,
        first_year,
        last_year,
        _zero_if_negligible(slope).alias("slope"),
        _zero_if_negligible(sum_y.cast("double") / n + slope * (n - 1) / 2).alias(
            "fitted_last"
        ),
        _zero_if_negligible(try_divide(slope * ss_xy, ss_yy)).alias("r_squared"),
    )


def _zero_if_negligible(value: Column) -> Column:
    return when(F.abs(value) < 1e-9, 0.0).otherwise(value)
