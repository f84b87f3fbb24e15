"""Sketch, sampling and model jobs. These have no reference SQL, so tests check error bounds."""

import logging

from pyspark.sql import DataFrame, SparkSession

from docketry.operators import (
    clusters,
    filing_lags,
    forecast,
    sampling,
    sketches,
    year_estimates,
)
from docketry.operators.courts import configured_courts
from docketry.settings import FederalSettings
from docketry.sources.tables import read_cases, read_table
from docketry.storage.csv_files import write_csv
from docketry.storage.scratch import new_run_folder

log = logging.getLogger(__name__)


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct case and court counts per year, per source and for the whole store."""
    return sketches.approx_distinct_cases(read_cases(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of the lag between a federal decision and its record's creation."""
    return filing_lags.approx_lag_quantiles(read_cases(spark, data_dir))


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample, stratified by source and year, and write it as CSV."""
    sample_df = sampling.stratified_sample(read_cases(spark, data_dir))
    write_csv(sample_df, new_run_folder(spark, "sample"))
    return sample_df


def monthly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly volume per configured court for the date range's last year, with actuals."""
    settings = FederalSettings()
    return forecast.forecast_monthly_volume(
        read_cases(spark, data_dir),
        configured_courts(read_table(spark, data_dir, "federal_courts")),
        first_year=int(settings.date_after[:4]),
        target_year=int(settings.date_before[:4]),
    )


def missing_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a year for every state case and log the error on a holdout set of dated cases."""
    estimates_df = year_estimates.estimate_years(read_cases(spark, data_dir))
    log.info(
        "Mean absolute error on %d held-out cases: %s years, against %s for the median guess",
        *year_estimates.held_out_errors(estimates_df).first(),
    )
    return estimates_df


def court_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster courts into five groups with similar activity periods for fair comparison."""
    return clusters.cluster_courts(read_cases(spark, data_dir))
