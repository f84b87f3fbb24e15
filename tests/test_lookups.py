"""Verify that broadcast and salted lookups return the same rows as a regular join."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from docketry.operators import lookups
from docketry.operators.lookups import Lookup
from docketry.queries import (
    archive,
    estimates,
    landing,
    maintenance,
    pulls,
    quality,
    trends,
)
from docketry.session import session_setting
from tests.builders import make_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    local_files,
    plan_of,
    rows,
)
from tests.test_queries_match_sql import STATEMENTS

LABELS = {0: "hot", None: "unknown", 4: "rare", -1: "unused"}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", 100)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with skewed join keys: 50% key 0, 10% null and 10% unmatched key 1."""
    id_col = col("id")
    key = (
        when(id_col % 10 >= 5, 0)
        .when(id_col % 10 == 1, 1)
        .when(id_col % 10 != 2, id_col)
    )
    return spark.range(8000, numPartitions=16).withColumn("key", key)


def labels(spark) -> Lookup:
    return Lookup(make_df(spark, list(LABELS.items()), "key int, label string"), "key")


def assert_matches_plain_join(lookup: Lookup, df) -> None:
    input_rows = rows(df)
    assert_same_rows(
        lookup.extend(df), [(*row, LABELS.get(row[1])) for row in input_rows]
    )
    assert_same_rows(
        lookup.matched(df), [row for row in input_rows if row[1] in LABELS]
    )
    assert_same_rows(
        lookup.unmatched(df), [row for row in input_rows if row[1] not in LABELS]
    )


def test_small_lookup_uses_broadcast_join(spark, skewed):
    lookup = labels(spark)
    assert "BroadcastHashJoin" in plan_of(lookup.extend(skewed))
    assert_matches_plain_join(lookup, skewed)


def test_large_lookup_uses_shuffle_join_and_salts_hot_keys(
    spark, skewed, nothing_is_small
):
    lookup = labels(spark)
    assert "Broadcast" not in plan_of(lookup.extend(skewed))
    assert_matches_plain_join(lookup, skewed)
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        partition_sizes_df = lookup.extend(skewed).groupBy(spark_partition_id()).count()
        assert max(size for _, size in rows(partition_sizes_df)) < 8000 / 4


def test_large_lookup_prefilters_rows_before_shuffle(spark, nothing_is_small):
    lookup = Lookup(spark.range(0, 100_000, 20).toDF("key"), "key")
    candidates_df = lookup.narrowed(spark.range(100_000).toDF("key"))
    assert candidates_df.where("key % 20 = 0").count() == 5_000
    assert candidates_df.count() < 7_000


@pytest.mark.parametrize(("n_rows", "is_small"), [(900, True), (1_200, False)])
def test_broadcast_threshold_uses_uncompressed_size(
    spark, monkeypatch, n_rows, is_small
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1_000_000)
    lookup = Lookup(
        spark.range(n_rows).coalesce(1).withColumn("label", lit("x" * 1_000)), "id"
    )
    assert sum(file.stat().st_size for file in local_files(lookup.table)) < 100_000
    assert lookup.is_small == is_small


def test_close_deletes_scratch_table(spark):
    lookup = labels(spark)
    files = local_files(lookup.table)
    lookup.close()
    assert files and not any(file.exists() for file in files)


@pytest.mark.parametrize(
    "query",
    [
        archive.repeated_volumes,
        landing.court_alias_groups,
        maintenance.dataset_release,
        maintenance.federal_upsert,
        maintenance.store_compact,
        pulls.bounded_court_extract,
        pulls.federal_incremental_extract,
        quality.dictionary_rule_check,
        quality.repeated_case_keys,
        trends.activity_rollup,
    ],
    ids=lambda query: query.__name__,
)
def test_jobs_match_sql_with_broadcast_disabled(
    spark, sample_dir, nothing_is_small, query
):
    assert_matches_sql(query(spark, sample_dir), STATEMENTS[query], sample_dir)


@pytest.mark.parametrize(
    "query", [estimates.inspection_sample, estimates.missing_year_estimate]
)
def test_estimates_are_unchanged_with_broadcast_disabled(
    spark, sample_dir, request, query
):
    expected = rows(query(spark, sample_dir))
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(query(spark, sample_dir), expected)
