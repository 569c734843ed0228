"""Every job with a fixed result equals its reference SQL run in DuckDB over
the same tables (the regular folder and the folder of odd rows)."""

import os

import pytest

from tests.helpers import assert_same_rows, duck
from wirestage.plans import audits, loading, mining, reports, staging, tables

CASES = {
    "stage_batch": (staging.stage_batch, staging.STAGE_BATCH_SQL),
    "normalize_articles": (staging.normalize_landed_articles, staging.NORMALIZE_ARTICLES_SQL),
    "plan_pages": (staging.plan_pages, staging.PLAN_PAGES_SQL),
    "quarantine_bad_pages": (staging.quarantine_bad_pages, staging.QUARANTINE_BAD_PAGES_SQL),
    "fetch_pages": (staging.fetch_pages, staging.FETCH_PAGES_SQL),
    "clean_and_load": (loading.clean_and_load, loading.CLEAN_AND_LOAD_SQL),
    "clean_and_load_plain": (loading.clean_and_load_plain, loading.CLEAN_AND_LOAD_PLAIN_SQL),
    "gated_load": (loading.gated_load, loading.GATED_LOAD_SQL),
    "direct_load": (loading.direct_load, loading.DIRECT_LOAD_SQL),
    "load_with_record_ids": (loading.load_with_record_ids, loading.LOAD_WITH_RECORD_IDS_SQL),
    "late_articles": (audits.late_articles, audits.LATE_ARTICLES_SQL),
    "count_rows": (audits.count_rows, audits.COUNT_ROWS_SQL),
    "url_title_conflicts": (audits.url_title_conflicts, audits.URL_TITLE_CONFLICTS_SQL),
    "check_primary_key": (audits.check_staging_key, audits.CHECK_PRIMARY_KEY_SQL),
    "null_profile_by_batch": (audits.null_profile_by_batch, audits.NULL_PROFILE_BY_BATCH_SQL),
    "volume_gate": (audits.volume_gate_job, audits.VOLUME_GATE_SQL),
    "gate_pass_rate_by_topic": (audits.gate_pass_rate_by_topic, audits.GATE_PASS_RATE_BY_TOPIC_SQL),
    "batch_reconciliation": (audits.batch_reconciliation, audits.BATCH_RECONCILIATION_SQL),
    "run_verdicts": (audits.run_verdicts, audits.RUN_VERDICTS_SQL),
    "page_plan_audit": (audits.page_plan_audit, audits.PAGE_PLAN_AUDIT_SQL),
    "landing_delay_per_request": (audits.landing_delay_per_request, audits.LANDING_DELAY_PER_REQUEST_SQL),
    "classify_responses": (audits.classify_responses_job, audits.CLASSIFY_RESPONSES_SQL),
    "fetch_status_daily": (audits.fetch_status_daily, audits.FETCH_STATUS_DAILY_SQL),
    "parse_responses": (audits.parse_responses_job, audits.PARSE_RESPONSES_SQL),
    "explode_articles": (audits.explode_articles_job, audits.EXPLODE_ARTICLES_SQL),
    "flatten_source": (audits.flatten_source_job, audits.FLATTEN_SOURCE_SQL),
    "parse_published": (audits.parse_published_job, audits.PARSE_PUBLISHED_SQL),
    "unparseable_publish_times": (audits.unparseable_publish_times_job, audits.UNPARSEABLE_PUBLISH_TIMES_SQL),
    "select_feed": (audits.select_feed_job, audits.SELECT_FEED_SQL),
    "dedup_rows": (audits.dedup_rows_job, audits.DEDUP_ROWS_SQL),
    "drop_incomplete": (audits.drop_incomplete_job, audits.DROP_INCOMPLETE_SQL),
    "stamp_load_time": (audits.stamp_load_time_job, audits.STAMP_LOAD_TIME_SQL),
    "tag_topic": (audits.tag_topic_job, audits.TAG_TOPIC_SQL),
    "scan_table": (audits.scan_table_job, audits.SCAN_TABLE_SQL),
    "assign_record_ids": (audits.assign_record_ids_job, audits.ASSIGN_RECORD_IDS_SQL),
    "articles_per_source_day": (reports.articles_per_source_day, reports.ARTICLES_PER_SOURCE_DAY_SQL),
    "articles_per_topic_day": (reports.articles_per_topic_day, reports.ARTICLES_PER_TOPIC_DAY_SQL),
    "latest_articles_per_topic": (reports.latest_articles_per_topic, reports.LATEST_ARTICLES_PER_TOPIC_SQL),
    "top_sources_per_topic": (reports.top_sources_per_topic, reports.TOP_SOURCES_PER_TOPIC_SQL),
    "top_terms_per_topic": (reports.top_terms_per_topic, reports.TOP_TERMS_PER_TOPIC_SQL),
    "word_count_stats_by_source": (reports.word_count_stats_by_source, reports.WORD_COUNT_STATS_BY_SOURCE_SQL),
    "source_dimension": (reports.source_dimension, reports.SOURCE_DIMENSION_SQL),
    "cross_batch_repeats": (reports.cross_batch_repeats, reports.CROSS_BATCH_REPEATS_SQL),
    "double_loaded_rows": (reports.double_loaded_rows, reports.DOUBLE_LOADED_ROWS_SQL),
    "lower_text": (reports.lower_text_job, reports.LOWER_TEXT_SQL),
    "tokenize": (reports.tokenize_job, reports.TOKENIZE_SQL),
    "word_count": (reports.word_count_job, reports.WORD_COUNT_SQL),
    "preview": (reports.preview_job, reports.PREVIEW_SQL),
    "check_widths": (reports.check_widths_job, reports.CHECK_WIDTHS_SQL),
    "drop_columns": (reports.drop_columns_job, reports.DROP_COLUMNS_SQL),
    "warehouse_growth_by_run": (reports.warehouse_growth_by_run, reports.WAREHOUSE_GROWTH_BY_RUN_SQL),
    "http_fetch_pages": (staging.http_fetch_pages, staging.HTTP_FETCH_PAGES_SQL),
    "load_run_history": (loading.load_run_history, loading.LOAD_RUN_HISTORY_SQL),
    "article_catalog": (mining.article_catalog, mining.ARTICLE_CATALOG_SQL),
    "trending_terms": (mining.trending_terms, mining.TRENDING_TERMS_SQL),
    "append_table": (tables.append_table, tables.APPEND_TABLE_SQL),
    "union_pages": (tables.union_pages, tables.UNION_PAGES_SQL),
    "overwrite_table": (tables.overwrite_table, tables.OVERWRITE_TABLE_SQL),
    "refresh_staging": (tables.refresh_staging, tables.REFRESH_STAGING_SQL),
    "clear_table": (tables.clear_table, tables.CLEAR_TABLE_SQL),
    "create_typed_table": (tables.create_typed_table, tables.CREATE_TYPED_TABLE_SQL),
    "backfill_word_counts": (tables.backfill_word_counts, tables.BACKFILL_WORD_COUNTS_SQL),
    "write_clustered": (tables.write_clustered, tables.WRITE_CLUSTERED_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"{folder} is not present")
    job, sql = CASES[name]
    result = job(spark, tables_dir)
    expected = duck(sql, tables_dir)
    assert list(result.columns) == list(expected.columns)
    assert_same_rows(result, expected)
