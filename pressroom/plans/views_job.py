"""Batch analytics over the page views and the reading histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import also_read, approx, engagement, interactions, replay, signals
from ..streaming.ingest import clean_views, ingest_tables
from ..streaming.views import clean_page_views
from .context import Inputs


def _views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_page_views(Inputs(spark, tables_dir).tables.page_views())


def approx_distinct_readers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_readers(_views(spark, tables_dir))


def approx_engagement_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_engagement_quantiles(_views(spark, tables_dir))


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_pages(_views(spark, tables_dir))


def approx_history_length_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return approx.approx_history_length_percentiles(interactions.merge_user_histories(inp.clean_logs))


def decayed_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views weighted by a 24-hour half-life as of 2026-07-01, min-max scaled."""
    inp = Inputs(spark, tables_dir)
    return signals.decayed_popularity(_views(spark, tables_dir), inp.as_of).select(
        "item_id", "n_views", "decayed_views", "popularity"
    )


def recent_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's last five distinct catalogue articles, latest first."""
    inp = Inputs(spark, tables_dir)
    return interactions.recent_reads(inp.interactions, inp.item_index)


def also_read_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every article, the five others that its readers also read most."""
    return also_read.also_read_articles(Inputs(spark, tables_dir).seen)


def article_engagement_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads, readers, clicks, time and scroll depth of every article."""
    inp = Inputs(spark, tables_dir)
    return engagement.article_engagement_report(inp.clean_logs, inp.current)


def signals_at_view_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every ingested view of a known reader, the ranking signals as they stood at that moment."""
    views = clean_views(spark, ingest_tables(spark, tables_dir))
    return replay.signals_at_view_time(views, Inputs(spark, tables_dir).dated_times)


def tune_cold_start_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all view days and compare eleven weightings of popularity and recency."""
    views = clean_views(spark, ingest_tables(spark, tables_dir))
    return replay.tune_cold_start_weights(views, Inputs(spark, tables_dir).dated_times)
