"""Tests for the error bounds of sketches, samples and models against exact or held-out values."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from docketry.operators.clusters import cluster_courts
from docketry.operators.courts import configured_courts
from docketry.operators.forecast import forecast_monthly_volume
from docketry.operators.sampling import stratified_sample
from docketry.operators.trends import monthly_outliers
from docketry.operators.year_estimates import estimate_years, held_out_errors
from docketry.queries import estimates
from docketry.queries import shared_sql as sql
from docketry.schema import FEDERAL_SOURCE, STATE_SOURCE
from docketry.sources.tables import read_cases, read_table
from tests.builders import federal_case, make_df, state_case
from tests.support import assert_same_rows, rows, run_sql


def repartition_and_sort(cases):
    return cases.repartition(5, "case_name").sortWithinPartitions(desc("case_id"))


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        """SELECT ['year', 'source', '', 'all'][grouping(source, year) + 1] AS grain, source, year,
               count(*), count(DISTINCT (source, case_id)) FILTER (case_id <> ''),
               count(DISTINCT court)
           FROM court_metadata GROUP BY ROLLUP (source, year)""",
        data_dir,
    )
    actual = {
        row[:4]: row[4:]
        for row in rows(estimates.approx_distinct_cases(spark, data_dir))
    }
    assert actual == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in rows(exact)
    }


def test_lag_quantile_rank_error_is_within_one_percent(spark, data_dir):
    filing_date = sql.parse_iso_date("filing_date")
    decision_date = sql.parse_iso_date("decision_date")
    query = f"""
        SELECT year({filing_date}), list_sort(list({filing_date} - {decision_date})) FROM court_metadata
        WHERE source = '{FEDERAL_SOURCE}' AND {filing_date} - {decision_date} IS NOT NULL GROUP BY 1"""
    lags_by_year = dict(rows(run_sql(query, data_dir)))
    actual = rows(estimates.approx_lag_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        year: len(lags) for year, lags in lags_by_year.items()
    }
    for year, count, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, lag in enumerate(lags_by_year[year], 1)
                if lag == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def test_sample_has_exact_stratum_sizes_and_no_court_bias(spark, data_dir):
    def count_by_stratum(cases):
        return Counter((case.source, case.year) for case in cases)

    population = read_cases(spark, data_dir).collect()
    sample = estimates.inspection_sample(spark, data_dir).collect()
    stratum_sizes = count_by_stratum(population)
    quotas = {stratum: math.ceil(size / 100) for stratum, size in stratum_sizes.items()}
    assert count_by_stratum(sample) == quotas
    assert Counter(sample) <= Counter(population)

    expected = Counter()
    court_counts = Counter(case.court for case in sample)
    for case in population:
        expected[case.court] += (
            quotas[case.source, case.year] / stratum_sizes[case.source, case.year]
        )
    assert all(
        abs(court_counts[court] - n) <= 5 * math.sqrt(n) + 3
        for court, n in expected.items()
    )


def test_duplicate_rows_are_sampled_independently_and_deterministically(spark):
    cases = make_df(
        spark, [state_case("hot")] * 3000 + [state_case(n) for n in range(6000)]
    )
    sample = rows(stratified_sample(cases, one_in=10))
    assert len(sample) == 900
    assert 240 <= sum(row[0] == "hot" for row in sample) <= 360
    assert_same_rows(
        stratified_sample(repartition_and_sort(cases), one_in=10, copies_per_task=70),
        sample,
    )
    assert Counter(rows(stratified_sample(cases, one_in=10, seed=1))) != Counter(sample)


def test_sample_is_independent_of_margin(spark, sample_dir):
    cases = read_cases(spark, sample_dir)
    fully_ranked_sample = rows(stratified_sample(cases, margin=1000))
    assert_same_rows(stratified_sample(cases), fully_ranked_sample)
    assert_same_rows(stratified_sample(cases, margin=0.5), fully_ranked_sample)


def monthly_counts(data_dir) -> Counter:
    query = f"SELECT court, year, month FROM court_metadata WHERE source = '{FEDERAL_SOURCE}'"
    return Counter(rows(run_sql(query, data_dir)))


def test_forecast_covers_every_configured_court_and_month(spark, data_dir):
    counts = monthly_counts(data_dir)
    courts = rows(
        run_sql("SELECT court FROM federal_courts WHERE configured", data_dir)
    )
    months = [(court, 2024, month) for (court,) in courts for month in range(1, 13)]
    forecasts = rows(estimates.monthly_volume_forecast(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in forecasts], [(*month, counts[month]) for month in months]
    )
    assert all(0 <= row[4] < math.inf for row in forecasts)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root, scale):
    data_dir = str(data_root / scale)
    counts = monthly_counts(data_dir)
    forecasts = estimates.monthly_volume_forecast(spark, data_dir).collect()
    baseline_error = sum(
        abs(row.actual - counts[row.court, 2023, row.month]) for row in forecasts
    )
    assert (
        sum(abs(row.actual - row.forecast) for row in forecasts)
        <= 0.95 * baseline_error
    )


def test_forecast_has_no_leakage_from_target_year(spark, sample_dir):
    cases = read_cases(spark, sample_dir)
    courts = configured_courts(read_table(spark, sample_dir, "federal_courts"))
    with_target_year, without_target_year = (
        forecast_monthly_volume(input_df, courts, 2014, 2024).drop("actual")
        for input_df in (cases, repartition_and_sort(cases.where("year < 2024")))
    )
    assert sorted(rows(with_target_year)) == sorted(rows(without_target_year))


def test_outliers_include_backfill_and_outage_but_not_seasonal_peak(spark):
    volumes_by_year = {
        2020: [40, 40, 120, 40, 40],
        2021: [40, 90, 120, 40, 40],
        2022: [40, 40, 120, 0, 40],
    }
    cases = [
        federal_case(year=year, month=month)
        for year, volumes in volumes_by_year.items()
        for month, volume in enumerate(volumes + [40] * 7, 1)
        for _ in range(volume)
    ]
    assert_same_rows(
        monthly_outliers(make_df(spark, cases)).drop("source"),
        [(2021, 2, 90, 40.0, "spike"), (2022, 4, 0, 40.0, "dip")],
    )


@pytest.mark.parametrize("outage", [7, 23])
def test_detects_long_outage_and_subsequent_backfill(spark, outage):
    volumes = [100] * 12 + [0] * outage + [2000] + [100] * (35 - outage)
    months = [(2020 + i // 12, i % 12 + 1, volume) for i, volume in enumerate(volumes)]
    cases = [
        federal_case(year=year, month=month)
        for year, month, n in months
        for _ in range(n)
    ]
    assert_same_rows(
        monthly_outliers(make_df(spark, cases)).drop("source"),
        [
            (*month, 100.0, "spike" if month[2] else "dip")
            for month in months
            if month[2] != 100
        ],
    )


def test_estimates_year_within_training_range_for_each_distinct_state_case(
    spark, data_dir
):
    query = f"""
        SELECT DISTINCT case_id, court, case_name, year,
            CASE WHEN coalesce(year, 0) NOT BETWEEN 1 AND 2100 THEN 'undated'
                 WHEN case_id LIKE '%7' THEN 'test' ELSE 'train' END
        FROM court_metadata WHERE source = '{STATE_SOURCE}' AND case_id <> ''"""
    predictions = estimates.missing_year_estimate(spark, data_dir).collect()
    assert_same_rows([row[:5] for row in predictions], run_sql(query, data_dir))
    train_years = {row.year for row in predictions if row.split_name == "train"}
    assert all(
        min(train_years) <= row.estimated_year <= max(train_years)
        for row in predictions
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_year_estimates_outperform_median_baseline_on_held_out_cases(
    spark, data_root, scale
):
    result = estimates.missing_year_estimate(spark, str(data_root / scale))
    predictions = result.select("split_name", "year", "estimated_year").collect()
    median_year = median(row.year for row in predictions if row.split_name == "train")
    held_out = [row for row in predictions if row.split_name == "test"]
    model_mae = mean(abs(row.year - row.estimated_year) for row in held_out)
    baseline_mae = mean(abs(row.year - median_year) for row in held_out)
    assert model_mae <= 0.75 * baseline_mae
    assert_same_rows(
        held_out_errors(result), [(len(held_out), model_mae, float(baseline_mae))]
    )


def test_held_out_years_do_not_leak_into_estimates(spark, sample_dir):
    cases = read_cases(spark, sample_dir)
    is_held_out = col("case_id").endswith("7") & col("year").between(1000, 2100)
    perturbed_df = cases.withColumn(
        "year", col("year") - when(is_held_out, 500).otherwise(0)
    )
    original_estimates, perturbed_estimates = (
        Counter(rows(estimate_years(input_df).drop("year")))
        for input_df in (cases, repartition_and_sort(perturbed_df))
    )
    assert original_estimates == perturbed_estimates


def test_estimated_year_is_null_without_training_cases(spark):
    cases = make_df(spark, [state_case(7), state_case(1, year=0)])
    assert [row.estimated_year for row in estimate_years(cases).collect()] == [
        None,
        None,
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_courts_are_assigned_to_nearest_centroid(spark, data_root, scale):
    data_dir = str(data_root / scale)
    counts = defaultdict(lambda: np.zeros(31))
    for jurisdiction, court, year, case_count in rows(
        run_sql(f"FROM {sql.COURT_YEARS}", data_dir)
    ):
        counts[jurisdiction, court][year // 10 - 180] += case_count
    assignments = estimates.court_activity_clusters(spark, data_dir).collect()
    assert {row[:2]: row.case_count for row in assignments} == {
        k: v.sum() for k, v in counts.items()
    }

    profiles = np.array([counts[row[:2]] / row.case_count for row in assignments])
    labels = np.array([row.cluster_no for row in assignments])
    assert set(labels) == set(range(5))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), labels]
    assert [row.distance for row in assignments] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    assert (assigned_distances**2).sum() <= (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum() / 2
    assert_same_rows(
        cluster_courts(repartition_and_sort(read_cases(spark, data_dir))), assignments
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    year_by_court = {
        "a": 1850,
        "b": 1855,
        "c": 1990,
        "undated": 0,
        "": 1700,
        None: 1900,
    }
    cases = make_df(
        spark,
        [state_case(court=court, year=year) for court, year in year_by_court.items()],
    )
    actual = {row.court: row.cluster_no for row in cluster_courts(cases).collect()}
    assert actual in ({"a": 0, "b": 0, "c": 1}, {"a": 1, "b": 1, "c": 0})
    assert rows(cluster_courts(cases.limit(0))) == []
