"""Per-load validation checks and summaries, and data dictionary rules."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    split,
    struct,
    when,
)

from docketry.functions.dates import parse_calendar_date
from docketry.functions.values import has_text, total
from docketry.operators.repeats import find_duplicate_keys
from docketry.operators.rollups import aggregate_grains
from docketry.operators.workspace import Workspace
from docketry.schema import CASE_COLUMNS, JURISDICTIONS, REQUIRED_COLUMNS, SOURCES

log = logging.getLogger(__name__)


def missing_required_columns(df: DataFrame, table_name: str) -> list[str]:
    """Return the required columns missing from `df`, logging a warning instead of raising."""
    missing = [column for column in REQUIRED_COLUMNS if column not in df.columns]
    if missing:
        log.warning("%s lacks the required columns %s", table_name, ", ".join(missing))
    return missing


def validate_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Check for the columns required for storage; return one row with the result and row count."""
    missing = missing_required_columns(df, table_name)
    return df.select(
        lit(table_name).alias("table_name"),
        lit(not missing).alias("valid"),
        lit(missing).cast("array<string>").alias("missing_required_cols"),
        count("*").alias("row_count"),
    )


def null_measures(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for `row_count` and the null rate of each unified column."""
    rate_exprs = [
        avg(isnull(field).cast("int")).alias(field)
        for field in CASE_COLUMNS
        if field in df.columns
    ]
    return [count("*").alias("row_count"), *rate_exprs]


def null_rates(df: DataFrame) -> DataFrame:
    """Return the null rate per `field`, or null if `df` is empty. '' does not count as null."""
    rates = df.select(null_measures(df)).drop("row_count")
    return rates.unpivot([], None, "field", "null_rate")


def summarize(df: DataFrame) -> DataFrame:
    """Return summary statistics as (metric, item, amount) rows.

    'total_records', 'courts_represented', 'year_min' and 'year_max' always appear, with item ''.
    'source' and 'jurisdiction' have a row count for each value. Missing columns and non-numeric
    years are treated as null.
    """

    def cast_or_null(name: str, data_type: str) -> Column:
        value = col(name) if name in df.columns else lit(None)
        return value.try_cast(data_type).alias(name)

    def to_metric(name: Column, item: Column, amount: str) -> Column:
        return struct(
            name.alias("metric"), item.alias("item"), col(amount).alias("amount")
        )

    keys = [
        cast_or_null(name, "string") for name in ("source", "jurisdiction", "court")
    ]
    agg_exprs = {
        "total_records": total("count"),
        "courts_represented": count_distinct("court"),
        "year_min": F.min("year"),
        "year_max": F.max("year"),
    }
    stats = aggregate_grains(
        df.groupBy(*keys, cast_or_null("year", "long")).count(),
        {"source": ["source"], "jurisdiction": ["jurisdiction"]},
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    overall = array(*[to_metric(lit(name), lit(""), name) for name in agg_exprs])
    by_group = array(
        to_metric(col("grain"), coalesce("source", "jurisdiction"), "total_records")
    )
    metrics = when(col("grain") == "all", overall).otherwise(by_group)
    return stats.select(inline(metrics)).where(col("item").isNotNull())


def rule_violations(cases: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the rows that violate data dictionary rules, each with a `broken_rules` array."""
    failed_rules = [
        when(violated, name) for name, violated in _violation_conditions().items()
    ]
    duplicate_keys = workspace.enter_context(find_duplicate_keys(cases))
    return (
        duplicate_keys.extend(duplicate_keys.narrowed(cases, keep=violates_row_rule()))
        .where(coalesce(*failed_rules).isNotNull())
        .select(
            *CASE_COLUMNS,
            split(concat_ws(",", *failed_rules), ",").alias("broken_rules"),
        )
    )


def violates_row_rule() -> Column:
    """Return a non-null predicate that is true if a row violates any row-level rule."""
    conditions = [
        cond
        for name, cond in _violation_conditions().items()
        if name != "case_id_unique"
    ]
    return reduce(or_, conditions).eqNullSafe(True)


def rule_summary(cases: DataFrame, violations: DataFrame) -> DataFrame:
    """Count checked and failed rows per source and rule."""
    checked = cases.groupBy("source").agg(count("*").alias("checked"))
    checked = checked.withColumn(
        "rule_name", explode(lit(list(_violation_conditions())))
    )
    failed = violations.select("source", explode("broken_rules").alias("rule_name"))
    return (
        checked.unionByName(failed, allowMissingColumns=True)
        .groupBy("source", "rule_name")
        .agg(
            F.sum("checked").alias("checked"),
            count_if(isnull("checked")).alias("failed"),
        )
    )


def _violation_conditions() -> dict[str, Column]:
    def is_invalid_date(name: str) -> Column:
        return col(name).isNotNull() & parse_calendar_date(col(name)).isNull()

    def is_not_true(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "case_id_present": is_not_true(has_text("case_id")),
        "case_id_unique": col("count") > 1,
        "court_present": col("court").isNull(),
        "jurisdiction_known": is_not_true(col("jurisdiction").isin(*JURISDICTIONS)),
        "source_known": is_not_true(col("source").isin(*SOURCES)),
        "filing_date_valid": is_invalid_date("filing_date"),
        "decision_date_valid": is_invalid_date("decision_date"),
        "document_count_positive": is_not_true(col("document_count") >= 1),
        "month_in_range": ~col("month").between(1, 12),
    }
