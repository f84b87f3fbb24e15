"""Alias resolution for slugs and names that refer to the same state court."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    lower,
    struct,
    trim,
    xxhash64,
)

from docketry.functions import variants
from docketry.functions.values import has_text
from docketry.operators.courts import court_activity
from docketry.operators.lookups import Lookup
from docketry.schema import STATE_SOURCE
from docketry.sources.landing import parse_lines
from docketry.storage.scratch import materialize, materialized


@materialized
def court_alias_groups(state_lines: DataFrame) -> DataFrame:
    """Return each court label with its record count and its alias group's minimum label and size.

    Two labels are linked if they appear in the same record; each group is a connected component.
    """
    court = col("record.court")
    pairs = materialize(
        parse_lines(state_lines, ["court"])
        .withColumn("described", variants.extract_fields(court, "slug", "name"))
        .groupBy(
            variants.non_empty_string(col("described.slug")).alias("a"),
            variants.non_empty_string(coalesce("described.name", court)).alias("b"),
        )
        .count()
    )
    labels = (
        pairs.select(explode(array_distinct(array("a", "b"))).alias("node"), "count")
        .where(col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("count").alias("records"))
    )
    members = materialize(with_components(labels, pairs.select("a", "b")))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_label"), F.count("*").alias("group_size")
    )
    joined = Lookup(groups, "component").extend(members)
    return joined.select(
        col("node").alias("label"), "group_label", "group_size", "records"
    )


def summarize_merged_courts(cases: DataFrame, alias_groups: DataFrame) -> DataFrame:
    """Aggregate cases, documents and year range for each named state court across its aliases.

    `court` is the group label, falling back to the stored label if it has no group. `labels` is
    the number of distinct stored labels that were merged.
    """
    groups = alias_groups.select(col("label").alias("court"), "group_label")
    activity = court_activity(
        cases.where((col("source") == STATE_SOURCE) & has_text("court"))
    )
    return (
        activity.join(groups, "court", "left")
        .groupBy(coalesce("group_label", "court").alias("merged"))
        .agg(
            count_distinct("court").alias("labels"),
            F.sum("case_count").alias("case_count"),
            F.sum("total_docs").alias("total_docs"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .withColumnRenamed("merged", "court")
    )


def label_variants(cases: DataFrame) -> DataFrame:
    """Find court labels that differ from their `usual_label` only in case or surrounding spaces.

    `usual_label` is the most frequent spelling, with ties going to the one that sorts first.
    Reports count each variant as a separate court.
    """
    label_counts = (
        cases.where(has_text("court"))
        .groupBy("source", "court")
        .agg(F.count("*").alias("case_count"))
    )
    label_window = Window.partitionBy("source", lower(trim("court")))
    canonical_label = first("court").over(
        label_window.orderBy(desc("case_count"), "court")
    )
    return label_counts.withColumn("usual_label", canonical_label).where(
        col("court") != col("usual_label")
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `component` column identifying each `node`'s connected component under edges (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into its lowest-hash neighbour, so the graph
    shrinks by a constant factor and even a long chain converges in O(log n) iterations.
    """
    mappings = []
    edges = edges.where(col("a") != col("b"))
    for iteration in count():
        if edges.isEmpty():
            break
        mappings.append(Lookup(_min_hash_neighbours(edges, iteration), "old"))
        remapped = _remap_column(
            _remap_column(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = materialize(
            remapped.where(col("a") != col("b"))
            .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
            .distinct()
        )
    nodes = nodes.withColumn("component", col("node"))
    for mapping in mappings:
        nodes = _remap_column(nodes, "component", mapping)
    return nodes


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node `old` in `edges` to `new`, the lowest-hash of itself and its neighbours."""
    ranked = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("old"), least(*ranked).alias("lowest")
        )
        .groupBy("old")
        .agg(F.min("lowest")["node"].alias("new"))
    )


def _remap_column(df: DataFrame, column: str, mapping: Lookup) -> DataFrame:
    return (
        mapping.extend(df, column)
        .withColumn(column, coalesce("new", column))
        .drop("new")
    )
