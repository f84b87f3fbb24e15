"""Verify that each query with a SQL equivalent matches DuckDB's result on the same tables."""

import pytest

from docketry.queries import (
    archive,
    landing,
    loads,
    maintenance,
    pulls,
    quality,
    reports,
    storage,
    streams,
    trends,
)
from tests.support import assert_matches_sql

STATEMENTS = {
    loads.federal_ingest: loads.PAGE_CASES_SQL,
    loads.state_ingest: loads.ARCHIVE_CASES_SQL,
    loads.full_ingest: loads.RECORDS_PER_OUTPUT_SQL,
    loads.ingest_to_report: loads.LOADED_COVERAGE_SQL,
    loads.ingest_rerun: loads.ROWS_AFTER_RERUN_SQL,
    loads.state_ingest_resume: loads.ARCHIVE_CASES_SQL,
    loads.landing_replay: loads.REPLAYED_STORE_SQL,
    loads.run_audit_log: loads.RUN_LOG_SQL,
    maintenance.dataset_release: maintenance.RELEASED_ROWS_SQL,
    maintenance.load_rollback: maintenance.STORE_AFTER_ROLLBACK_SQL,
    maintenance.store_field_backfill: maintenance.BACKFILLED_STORE_SQL,
    maintenance.federal_upsert: maintenance.MERGED_STORE_SQL,
    maintenance.state_insert_new: maintenance.UNSEEN_STATE_CASES_SQL,
    maintenance.partition_refresh: maintenance.REFRESHED_PARTITIONS_SQL,
    maintenance.store_compact: maintenance.DISTINCT_ROWS_SQL,
    maintenance.federal_case_history: maintenance.CASE_HISTORY_SQL,
    storage.parquet_roundtrip: storage.STORED_ROWS_SQL,
    storage.time_range_read: storage.TIME_RANGE_SQL,
    storage.csv_export: storage.EXPORTED_ROWS_SQL,
    storage.table_append: storage.DOUBLE_APPEND_SQL,
    archive.state_bulk_scan: archive.SCANNED_RECORDS_SQL,
    archive.state_scan_limit: archive.FIRST_RECORDS_SQL,
    archive.state_rejects: archive.BULK_REJECTS_SQL,
    archive.bulk_file_inventory: archive.FILE_INVENTORY_SQL,
    archive.state_volume_summary: archive.VOLUME_SUMMARY_SQL,
    landing.landing_rejects: landing.REJECTED_LINES_SQL,
    landing.normalize_federal: landing.FEDERAL_CASES_SQL,
    landing.normalize_state: landing.STATE_CASES_SQL,
    landing.year_month_extract: landing.DATE_FORMATS_SQL,
    landing.batch_summary: landing.BATCH_SUMMARY_SQL,
    landing.raw_key_profile: landing.KEY_PROFILE_SQL,
    landing.document_count_audit: landing.DOCUMENT_COUNT_AUDIT_SQL,
    landing.court_alias_groups: landing.COURT_ALIAS_GROUPS_SQL,
    pulls.bounded_court_extract: pulls.BOUNDED_EXTRACT_SQL,
    pulls.federal_incremental_extract: pulls.INCREMENTAL_EXTRACT_SQL,
    pulls.page_chain_walk: pulls.PAGE_VISITS_SQL,
    pulls.pull_resume_points: pulls.RESUME_POINTS_SQL,
    quality.verify_store: quality.STORE_SUMMARY_SQL,
    quality.validate_schema: quality.SCHEMA_VALIDITY_SQL,
    quality.null_rates: quality.NULL_RATES_SQL,
    quality.dictionary_rule_check: quality.RULE_FAILURES_SQL,
    quality.partial_date_expand: quality.EXPANDED_DATES_SQL,
    quality.completeness_by_court_decade: quality.COMPLETENESS_BY_COURT_DECADE_SQL,
    quality.date_precision_profile: quality.DATE_PRECISION_PROFILE_SQL,
    quality.repeated_case_keys: quality.DUPLICATE_CASE_KEYS_SQL,
    quality.cross_source_id_overlap: quality.CROSS_SOURCE_ID_OVERLAP_SQL,
    quality.landing_store_reconcile: quality.RECONCILIATION_SQL,
    reports.by_court: reports.BY_COURT_SQL,
    reports.by_jurisdiction: reports.BY_JURISDICTION_SQL,
    reports.by_source: reports.BY_SOURCE_SQL,
    reports.by_year: reports.BY_YEAR_SQL,
    reports.peak_years: reports.PEAK_YEARS_SQL,
    reports.year_range: reports.YEAR_RANGE_SQL,
    reports.completeness: reports.COMPLETENESS_SQL,
    reports.completeness_by_source: reports.COMPLETENESS_BY_SOURCE_SQL,
    reports.top_courts: reports.TOP_COURTS_SQL,
    reports.coverage_comparison: reports.COVERAGE_COMPARISON_SQL,
    reports.by_decade: reports.BY_DECADE_SQL,
    reports.analytics_run: reports.ANALYTICS_RUN_SQL,
    reports.store_sql: reports.BUSIEST_MONTHS_SQL,
    reports.court_report_refresh: reports.COURT_REPORT_REFRESH_SQL,
    trends.year_over_year: trends.YEAR_OVER_YEAR_SQL,
    trends.monthly_trend: trends.MONTHLY_TREND_SQL,
    trends.document_volume_by_year: trends.DOCUMENT_VOLUME_BY_YEAR_SQL,
    trends.court_volume_trend: trends.COURT_VOLUME_TREND_SQL,
    trends.activity_rollup: trends.ACTIVITY_ROLLUP_SQL,
    trends.leading_courts_by_decade: trends.LEADING_COURTS_BY_DECADE_SQL,
    trends.court_coverage_gaps: trends.COURT_COVERAGE_GAPS_SQL,
    trends.federal_court_coverage: trends.FEDERAL_COURT_COVERAGE_SQL,
    trends.filing_lag_by_court: trends.FILING_LAG_BY_COURT_SQL,
    streams.stream_federal_ingest: streams.STREAMED_FEDERAL_CASES_SQL,
    streams.stream_state_ingest: streams.STREAMED_STATE_CASES_SQL,
    streams.stream_federal_upsert: streams.CURRENT_CASES_SQL,
    streams.stream_new_cases: streams.NEW_CASES_SQL,
    streams.stream_court_activity: streams.COURT_ACTIVITY_SQL,
    streams.stream_completeness: streams.DAILY_COMPLETENESS_SQL,
    streams.stream_fetch_rate: streams.FETCH_RATE_SQL,
    landing.unified_union: landing.LANDED_CASES_SQL,
    landing.by_merged_court: landing.BY_MERGED_COURT_SQL,
    landing.landing_delays: landing.LANDING_DELAYS_SQL,
    pulls.pull_shortfall: pulls.SHORTFALLS_SQL,
    pulls.api_access_check: pulls.ACCESS_CHECK_SQL,
    pulls.federal_rejects: pulls.PAGE_REJECTS_SQL,
    archive.repeated_volumes: archive.DUPLICATE_VOLUMES_SQL,
    trends.monthly_volume_outliers: trends.MONTHLY_OUTLIERS_SQL,
    maintenance.federal_field_changes: maintenance.FIELD_CHANGES_SQL,
    quality.court_label_variants: quality.LABEL_VARIANTS_SQL,
    landing.opinion_types_by_decade: landing.OPINION_TYPES_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), STATEMENTS[query], data_dir)
