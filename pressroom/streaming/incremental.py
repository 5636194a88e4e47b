"""Scheduled, idempotent merge of page-view batches into per-article counts.

Views are kept by day of arrival, with the counts per article beside them. A
merge adds the views that a day lacks and recounts only the days it changed,
so a day may arrive in parts, in any order and more than once. Both tables
change in one commit; a merge stopped half-way is simply done again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.times import utc_date
from ..plans.context import Inputs
from ..sources import buckets
from ..sources.workspace import job_folder
from .views import CLEAN_VIEWS_CTE, clean_page_views

MERGED, COUNTS = "merged_views", "counts"
MERGED_SCHEMA = "view_id bigint, item_id string, day date"
COUNTS_SCHEMA = "item_id string, day date, n_views bigint"


def merge_days(spark: SparkSession, root: str, views: DataFrame) -> list[str]:
    """Merge ``views`` into the tables under ``root``; returns the days that changed."""
    batch = views.select("view_id", "item_id", utc_date(F.col("received_at")).alias("day"))
    days = [str(r.day) for r in batch.select("day").distinct().collect()]
    known = buckets.read(spark, root, MERGED, MERGED_SCHEMA, only=days).select("day", "view_id")
    new = batch.dropDuplicates(["view_id"]).join(known, ["day", "view_id"], "left_anti").select("view_id", "item_id", "day").checkpoint()
    changed = [str(r.day) for r in new.select("day").distinct().collect()]
    if changed:
        merged = buckets.read(spark, root, MERGED, MERGED_SCHEMA, only=changed).union(new)
        counts = merged.groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("n_views"))
        bucket = F.col("day").cast("string")
        buckets.replace_buckets(spark, root, {MERGED: merged.withColumn("bucket", bucket), COUNTS: counts.withColumn("bucket", bucket)})
    return sorted(changed)


def refresh_counts(spark: SparkSession, views: DataFrame, root: str) -> DataFrame:
    """Merge ``views``; returns the counts over all days merged so far."""
    merge_days(spark, root, views)
    days = buckets.read(spark, root, COUNTS, COUNTS_SCHEMA)
    return days.groupBy("item_id").agg(F.sum("n_views").cast("long").alias("n_views"), F.max("day").alias("last_batch"))


def refresh_view_counts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-article view counts maintained by daily merges of the clean views."""
    views = clean_page_views(Inputs(spark, tables_dir).tables.page_views())
    return refresh_counts(spark, views, job_folder(spark, "view_counts"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL


REFRESH_VIEW_COUNTS_INCREMENTAL_SQL = f"""WITH {CLEAN_VIEWS_CTE}
SELECT item_id, count(*) AS n_views, max(received_at::DATE) AS last_batch FROM clean_views GROUP BY item_id"""
