"""Reading histories that grow with the page views.

The table holds one row per reader and article and says whether the reading
logs know of it. A merge adds what is new and rewrites only the buckets of
readers for whom something is new, so batches may come in any order and more
than once, and no article ever leaves a history.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.interactions import MERGE_USER_HISTORIES_SQL
from ..plans.context import Inputs
from ..sources import buckets
from ..sources.workspace import job_folder
from .ingest import clean_views, ingest_tables
from .views import CLEAN_VIEWS_CTE

READS = "reads"
READS_SCHEMA = "user_id string, item_id string, in_logs boolean"
N_BUCKETS = 256


def logged_reads(clean_logs: DataFrame) -> DataFrame:
    """(user_id, item_id, in_logs) of the reading logs, with a row without article for every user."""
    users = clean_logs.where(F.col("user_id").isNotNull())
    items = users.select("user_id", F.explode("history").alias("item_id"))
    return items.union(users.select("user_id", F.lit(None).cast("string"))).distinct().withColumn("in_logs", F.lit(True))


def viewed_reads(views: DataFrame) -> DataFrame:
    return views.where(F.col("user_id").isNotNull()).select("user_id", "item_id").distinct().withColumn("in_logs", F.lit(False))


def merge_reads(spark: SparkSession, root: str, reads: DataFrame, n_buckets: int = N_BUCKETS) -> int:
    """Add the reads that the table under ``root`` lacks; returns how many buckets were rewritten."""
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("string")
    known = buckets.read(spark, root, READS, READS_SCHEMA).select(
        F.col("user_id").alias("known_user"), F.col("item_id").alias("known_item"), F.col("in_logs").alias("known_in_logs")
    )
    same = (F.col("user_id") == F.col("known_user")) & F.col("item_id").eqNullSafe(F.col("known_item"))
    new = reads.join(known, same, "left").where(F.col("known_user").isNull() | (F.col("in_logs") & ~F.col("known_in_logs")))
    new = new.select("user_id", "item_id", "in_logs", bucket.alias("bucket")).checkpoint()
    changed = [r.bucket for r in new.select("bucket").distinct().collect()]
    if changed:
        old = buckets.read(spark, root, READS, READS_SCHEMA, only=changed).withColumn("bucket", bucket)
        merged = old.union(new).groupBy("bucket", "user_id", "item_id").agg(F.max("in_logs").alias("in_logs"))
        buckets.replace_buckets(spark, root, {READS: merged})
    return len(changed)


def histories(spark: SparkSession, root: str) -> DataFrame:
    """One row per reader: distinct articles in id order and which of them only the views know."""
    reads = buckets.read(spark, root, READS, READS_SCHEMA)
    only_viewed = F.col("item_id").isNotNull() & ~F.col("in_logs")
    return reads.groupBy("user_id").agg(
        F.array_sort(F.collect_list("item_id")).alias("items"),
        F.count("item_id").cast("int").alias("n_items"),
        F.count_if(only_viewed).cast("int").alias("n_new_items"),
        (~F.max("in_logs")).alias("is_new_reader"),
    )


def refresh_reading_histories(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fold the ingested page views into the logged histories and return the stored result.

    The table is kept for the folder of input tables, so a later call adds what has arrived since.
    Logs and views are merged together, because nearly every bucket has news from both."""
    inp = Inputs(spark, tables_dir)
    root = root or job_folder(spark, "reading_histories", key=hashlib.sha256(inp.tables_dir.encode()).hexdigest()[:32])
    views = clean_views(spark, ingest_tables(spark, tables_dir))
    merge_reads(spark, root, logged_reads(inp.clean_logs).union(viewed_reads(views)))
    return histories(spark, root)


# ---------------------------------------------------------------------------
# DuckDB reference SQL

REFRESH_READING_HISTORIES_SQL = f"""WITH logged AS ({MERGE_USER_HISTORIES_SQL}), {CLEAN_VIEWS_CTE},
viewed AS (SELECT user_id, list(DISTINCT item_id) AS items FROM clean_views WHERE user_id IS NOT NULL GROUP BY user_id),
both_sides AS (
  SELECT user_id, coalesce(l.items, []::VARCHAR[]) AS logged_items, coalesce(v.items, []::VARCHAR[]) AS viewed_items, l.n_log_rows IS NULL AS is_new_reader
  FROM logged l FULL OUTER JOIN viewed v USING (user_id))
SELECT user_id, list_sort(list_distinct(list_concat(logged_items, viewed_items))) AS items,
       len(list_distinct(list_concat(logged_items, viewed_items)))::INTEGER AS n_items,
       len(list_filter(viewed_items, lambda i: NOT list_contains(logged_items, i)))::INTEGER AS n_new_items, is_new_reader
FROM both_sides"""
