"""Every deterministic job equals its DuckDB reference SQL on the test tables.

Runs on sf0.01 and on the odd tables (nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from pressroom.operators import (
    also_read,
    catalogue,
    engagement,
    features,
    indexing,
    interactions,
    prepare,
    quality,
    ranking,
    replay,
    signals,
)
from pressroom.operators import approx as approx_ops
from pressroom.plans import features_job, model_job, prepare_job, signals_job, views_job
from pressroom.streaming import aggregates, histories, incremental, ingest, views
from pressroom.sources.raw import ARTICLE_COLUMNS, LOG_COLUMNS

CASES = {
    "clean_articles": (prepare_job.clean_articles, prepare.CLEAN_ARTICLES_SQL),
    "clean_reading_logs": (prepare_job.clean_reading_logs, prepare.CLEAN_READING_LOGS_SQL),
    "detect_history_format": (prepare_job.detect_history_format, prepare.DETECT_HISTORY_FORMAT_SQL),
    "clean_logs_in_table_format": (prepare_job.clean_logs_in_table_format, prepare.CLEAN_LOGS_IN_TABLE_FORMAT_SQL),
    "view_time_spans": (prepare_job.view_time_spans, prepare.VIEW_TIME_SPANS_SQL),
    "view_time_stats": (prepare_job.view_time_stats, prepare.VIEW_TIME_STATS_SQL),
    "explode_reading_history": (prepare_job.explode_reading_history, interactions.EXPLODE_READING_HISTORY_SQL),
    "merge_user_histories": (prepare_job.merge_user_histories, interactions.MERGE_USER_HISTORIES_SQL),
    "upsert_articles": (prepare_job.upsert_articles, catalogue.UPSERT_ARTICLES_SQL),
    "duplicate_article_ids": (prepare_job.duplicate_article_ids, catalogue.DUPLICATE_ARTICLE_IDS_SQL),
    "null_counts": (prepare_job.null_counts, quality.null_counts_sql(LOG_COLUMNS, ARTICLE_COLUMNS)),
    "misaligned_histories": (prepare_job.misaligned_histories, quality.MISALIGNED_HISTORIES_SQL),
    "orphan_history_items": (prepare_job.orphan_history_items, quality.ORPHAN_HISTORY_ITEMS_SQL),
    "orphan_sample": (prepare_job.orphan_sample, quality.ORPHAN_SAMPLE_SQL),
    "history_catalogue_overlap": (prepare_job.history_catalogue_overlap, quality.HISTORY_CATALOGUE_OVERLAP_SQL),
    "history_coverage": (prepare_job.history_coverage, quality.HISTORY_COVERAGE_SQL),
    "validate_prepared_data": (prepare_job.validate_prepared_data, quality.VALIDATE_PREPARED_DATA_SQL),
    "profile_prepared_data": (prepare_job.profile_prepared_data, quality.PROFILE_PREPARED_DATA_SQL),
    "training_input_check": (prepare_job.training_input_check, quality.TRAINING_INPUT_CHECK_SQL),
    "view_popularity": (signals_job.view_popularity, signals.VIEW_POPULARITY_SQL),
    "recency_tiers": (signals_job.recency_tiers, signals.RECENCY_TIERS_SQL),
    "recency_labels": (signals_job.recency_labels, signals.RECENCY_LABELS_SQL),
    "rankable_articles": (signals_job.rankable_articles, signals.RANKABLE_ARTICLES_SQL),
    "load_ranking_signals": (signals_job.load_ranking_signals, signals.LOAD_RANKING_SIGNALS_SQL),
    "system_health": (signals_job.system_health, signals.SYSTEM_HEALTH_SQL),
    "minmax_recency": (signals_job.minmax_recency, signals.MINMAX_RECENCY_SQL),
    "cold_start_recommendations": (signals_job.cold_start_recommendations, ranking.COLD_START_RECOMMENDATIONS_SQL),
    "explain_recommendations": (signals_job.explain_recommendations, ranking.EXPLAIN_RECOMMENDATIONS_SQL),
    "index_users": (features_job.index_users, indexing.INDEX_USERS_SQL),
    "index_articles": (features_job.index_articles, indexing.INDEX_ARTICLES_SQL),
    "resolve_seen_items": (features_job.resolve_seen_items, indexing.RESOLVE_SEEN_ITEMS_SQL),
    "tokenize_articles": (features_job.tokenize_articles, features.TOKENIZE_ARTICLES_SQL),
    "fit_vocabulary": (features_job.fit_vocabulary, features.FIT_VOCABULARY_SQL),
    "article_tfidf": (features_job.article_tfidf, features.ARTICLE_TFIDF_SQL),
    "article_feature_vectors": (features_job.article_feature_vectors, features.ARTICLE_FEATURE_VECTORS_SQL),
    "feature_quality": (features_job.feature_quality, features.FEATURE_QUALITY_SQL),
    "mapping_stats": (features_job.mapping_stats, indexing.MAPPING_STATS_SQL),
    "reader_popularity": (features_job.reader_popularity, signals.reader_popularity_sql()),
    "cold_start_minmax": (model_job.cold_start_minmax, ranking.cold_start_minmax_sql()),
    "unseen_candidates": (model_job.unseen_candidates, indexing.UNSEEN_CANDIDATES_SQL),
    "user_directory_page": (model_job.user_directory_page, indexing.USER_DIRECTORY_PAGE_SQL),
    "also_read_articles": (views_job.also_read_articles, also_read.ALSO_READ_ARTICLES_SQL),
    "article_engagement_report": (views_job.article_engagement_report, engagement.ARTICLE_ENGAGEMENT_REPORT_SQL),
    "signals_at_view_time": (views_job.signals_at_view_time, replay.SIGNALS_AT_VIEW_TIME_SQL),
    "tune_cold_start_weights": (views_job.tune_cold_start_weights, replay.TUNE_COLD_START_WEIGHTS_SQL),
    "recent_reads": (views_job.recent_reads, indexing.RECENT_READS_SQL),
    "decayed_popularity": (views_job.decayed_popularity, signals.decayed_popularity_sql()),
    "approx_top_pages": (views_job.approx_top_pages, approx_ops.APPROX_TOP_PAGES_SQL),
    "ingest_page_views": (ingest.ingest_page_views, views.INGEST_PAGE_VIEWS_SQL),
    "stream_view_counts": (aggregates.stream_view_counts, aggregates.STREAM_VIEW_COUNTS_SQL),
    "stream_windowed_popularity": (aggregates.stream_windowed_popularity, aggregates.STREAM_WINDOWED_POPULARITY_SQL),
    "stream_trending_articles": (aggregates.stream_trending_articles, aggregates.STREAM_TRENDING_ARTICLES_SQL),
    "stream_late_views": (aggregates.stream_late_views, aggregates.STREAM_LATE_VIEWS_SQL),
    "stream_user_activity": (aggregates.stream_user_activity, aggregates.STREAM_USER_ACTIVITY_SQL),
    "stream_session_activity": (aggregates.stream_session_activity, aggregates.STREAM_SESSION_ACTIVITY_SQL),
    "refresh_reading_histories": (histories.refresh_reading_histories, histories.REFRESH_READING_HISTORIES_SQL),
    "stream_cold_start_refresh": (aggregates.stream_cold_start_refresh, aggregates.STREAM_COLD_START_REFRESH_SQL),
    "refresh_view_counts_incremental": (incremental.refresh_view_counts_incremental, incremental.REFRESH_VIEW_COUNTS_INCREMENTAL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_reference_sql(spark, name, folder, request):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, tables_dir), sql, tables_dir)
