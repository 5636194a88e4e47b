"""Running aggregates over the clean view stream.

Each job streams the clean view table written by the ingest. For every
micro-batch, ``foreachBatch`` reduces the batch to small partial aggregates
(one row per key, with map-side partial aggregation) and appends them to a
replay-safe batch log; the current result is the reduction of all partials.
Counts and extremes add up across batches, and distinct counts are kept as
distinct (key, member) pairs, so the result equals a one-shot aggregate over
the whole table however the stream was split. No Spark state store grows
with the stream, and late events simply land in their window's partials.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import ranking, signals
from ..operators.catalogue import CATALOGUE_CTES
from ..operators.indexing import INDEX_CTES
from ..operators.sqltext import with_ctes
from ..operators.scaling import minmax_scaled
from ..plans.context import Inputs
from . import batchlog
from .ingest import CLEAN_VIEW_SCHEMA, IngestPaths, ingest_tables
from .views import CLEAN_VIEW_COLUMNS, CLEAN_VIEWS_CTE

def clean_stream(spark: SparkSession, paths: IngestPaths, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CLEAN_VIEW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(paths.clean).select(*CLEAN_VIEW_COLUMNS)


def run_partials(spark: SparkSession, paths: IngestPaths, name: str, partial, schema: str, max_files: int | None = None) -> DataFrame:
    """Stream the clean views, append ``partial(batch)`` per micro-batch to a batch
    log, and return every committed partial."""
    root = f"{paths.root}/{name}"
    q = (
        clean_stream(spark, paths, max_files)
        .writeStream.foreachBatch(lambda df, batch_id: batchlog.write_batch(partial(df), batch_id, f"{root}/log"))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return batchlog.read_batches(spark, f"{root}/log", schema)


# -- per-article counts ----------------------------------------------------------

ITEM_USER_SCHEMA = "item_id string, user_id string, n bigint, first_viewed_at timestamp, last_viewed_at timestamp"


def _item_user_partial(df: DataFrame) -> DataFrame:
    return df.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("viewed_at").alias("first_viewed_at"), F.max("viewed_at").alias("last_viewed_at")
    )


def view_counts_from_partials(partials: DataFrame) -> DataFrame:
    pairs = partials.groupBy("item_id", "user_id").agg(
        F.sum("n").alias("n"), F.min("first_viewed_at").alias("f"), F.max("last_viewed_at").alias("l")
    )
    return pairs.groupBy("item_id").agg(
        F.sum("n").cast("long").alias("n_views"),
        F.count("user_id").alias("n_viewers"),
        F.min("f").alias("first_viewed_at"),
        F.max("l").alias("last_viewed_at"),
    )


def stream_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running views, distinct viewers and first/last view per article."""
    paths = ingest_tables(spark, tables_dir)
    return view_counts_from_partials(run_partials(spark, paths, "view_counts", _item_user_partial, ITEM_USER_SCHEMA))


# -- windows -----------------------------------------------------------------------

WINDOW_SCHEMA = "window_start timestamp, item_id string, n bigint"


def _window_partial(duration: str):
    def partial(df: DataFrame) -> DataFrame:
        return df.groupBy(F.window("viewed_at", duration).getField("start").alias("window_start"), "item_id").agg(
            F.count(F.lit(1)).alias("n")
        )

    return partial


def window_counts(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "item_id").agg(F.sum("n").cast("long").alias("n_views"))


def windowed_popularity(counts: DataFrame) -> DataFrame:
    """``n_views`` min-max scaled within each window; 0.5 when a window's counts are equal."""
    w = Window.partitionBy("window_start")
    lo, hi = F.min("n_views").over(w), F.max("n_views").over(w)
    pop = F.when(hi == lo, F.lit(0.5)).otherwise((F.col("n_views") - lo).cast("double") / (hi - lo).cast("double"))
    return counts.select("window_start", "item_id", "n_views", pop.alias("popularity"))


def stream_windowed_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily popularity per article, normalised within each UTC day."""
    paths = ingest_tables(spark, tables_dir)
    partials = run_partials(spark, paths, "daily", _window_partial("1 day"), WINDOW_SCHEMA)
    return windowed_popularity(window_counts(partials))


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("window_start").orderBy(F.col("n_views").desc(), F.col("item_id"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("window_start", F.col("rank").cast("int"), "item_id", "n_views")


def stream_trending_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most-viewed articles of each UTC hour."""
    paths = ingest_tables(spark, tables_dir)
    partials = run_partials(spark, paths, "hourly", _window_partial("1 hour"), WINDOW_SCHEMA)
    return trending(window_counts(partials))


# -- late views and reader activity -----------------------------------------------

def stream_late_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views that arrived more than an hour after they happened, appended by a stream."""
    paths = ingest_tables(spark, tables_dir)
    out = f"{paths.root}/late"
    q = (
        clean_stream(spark, paths)
        .where(F.col("is_late"))
        .select("view_id", "item_id", "viewed_at", "received_at", "delay_seconds")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{paths.root}/_checkpoints/late")
        .trigger(availableNow=True)
        .start(out)
    )
    q.awaitTermination()
    return spark.read.parquet(out)


USER_ITEM_SCHEMA = (
    "user_id string, item_id string, n bigint, n_late bigint, first_viewed_at timestamp, last_viewed_at timestamp"
)


def _user_item_partial(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "item_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("is_late")).alias("n_late"),
            F.min("viewed_at").alias("first_viewed_at"),
            F.max("viewed_at").alias("last_viewed_at"),
        )
    )


def user_activity(partials: DataFrame, user_index: DataFrame) -> DataFrame:
    pairs = partials.groupBy("user_id", "item_id").agg(
        F.sum("n").alias("n"), F.sum("n_late").alias("n_late"), F.min("first_viewed_at").alias("f"), F.max("last_viewed_at").alias("l")
    )
    per_user = pairs.groupBy("user_id").agg(
        F.sum("n").cast("long").alias("n_views"),
        F.count(F.lit(1)).alias("n_items"),
        F.min("f").alias("first_viewed_at"),
        F.max("l").alias("last_viewed_at"),
        F.sum("n_late").cast("long").alias("n_late"),
    )
    known = user_index.select("user_id", F.lit(True).alias("known"))
    return per_user.join(known, "user_id", "left").select(
        "user_id", "n_views", "n_items", "first_viewed_at", "last_viewed_at", "n_late",
        F.coalesce(F.col("known"), F.lit(False)).alias("known_from_logs"),
    )


def stream_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running views, distinct articles, first/last view and late events per reader."""
    paths = ingest_tables(spark, tables_dir)
    partials = run_partials(spark, paths, "user_activity", _user_item_partial, USER_ITEM_SCHEMA)
    return user_activity(partials, Inputs(spark, tables_dir).user_index)


# -- sessions -------------------------------------------------------------------------

SESSION_GAP_SECONDS = 30 * 60
SESSION_SCHEMA = "user_id string, session_start timestamp, session_end timestamp, n bigint, items array<string>"


def _session_partial(df: DataFrame) -> DataFrame:
    """One row per reader and half-hour slot; views in one slot always share a session."""
    slot = F.floor(F.unix_micros("viewed_at") / (SESSION_GAP_SECONDS * 1_000_000))
    return df.where(F.col("user_id").isNotNull()).groupBy("user_id", slot.alias("slot")).agg(
        F.min("viewed_at").alias("session_start"), F.max("viewed_at").alias("session_end"),
        F.count(F.lit(1)).alias("n"), F.collect_set("item_id").alias("items"),
    ).drop("slot")


def sessions(partials: DataFrame) -> DataFrame:
    """Join partial sessions that lie less than the gap apart.

    Partials may overlap and come in any order, so a late view closes the gap
    between two sessions like any other. A reader has at most one partial per
    slot and batch, however often they click."""
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max(F.unix_micros("session_end")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - reached
    starts = partials.withColumn("starts", F.when(pause < SESSION_GAP_SECONDS * 1_000_000, 0).otherwise(1))
    numbered = starts.withColumn("session", F.sum("starts").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n").cast("long").alias("n_views"),
        F.size(F.array_distinct(F.flatten(F.collect_list("items")))).cast("long").alias("n_items"),
    ).drop("session")


def stream_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading sessions per reader, with views and distinct articles."""
    paths = ingest_tables(spark, tables_dir)
    return sessions(run_partials(spark, paths, "sessions", _session_partial, SESSION_SCHEMA))


# -- cold start from the stream -----------------------------------------------------

ITEM_SCHEMA = "item_id string, n bigint"


def _item_partial(df: DataFrame) -> DataFrame:
    return df.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def cold_start_from_views(counts: DataFrame, dated: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    popular = minmax_scaled(counts, "n_views", "popularity", 0.5)
    tiers = signals.recency_tiers(dated, as_of).select("item_id", "recency")
    scored = ranking.cold_start_scores(popular.join(tiers, "item_id"))
    top = ranking.top_k_global(scored, k, [F.col("score").desc(), F.col("item_id")])
    return top.select("rank", "item_id", "n_views", "score", "popularity", "recency", F.lit(ranking.COLD_START).alias("strategy"))


def stream_cold_start_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cold-start list recomputed from the view stream's running counts."""
    inp = Inputs(spark, tables_dir)
    paths = ingest_tables(spark, tables_dir)
    partials = run_partials(spark, paths, "item_counts", _item_partial, ITEM_SCHEMA)
    counts = partials.groupBy("item_id").agg(F.sum("n").cast("long").alias("n_views"))
    return cold_start_from_views(counts, inp.dated_times, inp.as_of)


# ---------------------------------------------------------------------------
# DuckDB reference SQL


STREAM_VIEW_COUNTS_SQL = with_ctes(
    [CLEAN_VIEWS_CTE],
    """SELECT item_id, count(*) AS n_views, count(DISTINCT user_id) AS n_viewers,
       min(viewed_at) AS first_viewed_at, max(viewed_at) AS last_viewed_at
FROM clean_views GROUP BY item_id""",
)

STREAM_WINDOWED_POPULARITY_SQL = with_ctes(
    [CLEAN_VIEWS_CTE],
    """SELECT window_start, item_id, n_views,
       CASE WHEN max(n_views) OVER w = min(n_views) OVER w THEN 0.5
            ELSE (n_views - min(n_views) OVER w)::DOUBLE / (max(n_views) OVER w - min(n_views) OVER w) END AS popularity
FROM (SELECT date_trunc('day', viewed_at) AS window_start, item_id, count(*) AS n_views FROM clean_views GROUP BY ALL)
WINDOW w AS (PARTITION BY window_start)""",
)

STREAM_TRENDING_ARTICLES_SQL = with_ctes(
    [CLEAN_VIEWS_CTE],
    """SELECT window_start, rank, item_id, n_views FROM (
  SELECT window_start, item_id, n_views,
         row_number() OVER (PARTITION BY window_start ORDER BY n_views DESC, item_id)::INTEGER AS rank
  FROM (SELECT date_trunc('hour', viewed_at) AS window_start, item_id, count(*) AS n_views FROM clean_views GROUP BY ALL))
WHERE rank <= 10""",
)

STREAM_LATE_VIEWS_SQL = with_ctes(
    [CLEAN_VIEWS_CTE],
    "SELECT view_id, item_id, viewed_at, received_at, delay_seconds FROM clean_views WHERE is_late",
)

STREAM_USER_ACTIVITY_SQL = with_ctes(
    INDEX_CTES + [CLEAN_VIEWS_CTE],
    """SELECT v.user_id, count(*) AS n_views, count(DISTINCT item_id) AS n_items, min(viewed_at) AS first_viewed_at,
       max(viewed_at) AS last_viewed_at, count(*) FILTER (WHERE is_late) AS n_late,
       v.user_id IN (SELECT user_id FROM user_index) AS known_from_logs
FROM clean_views v WHERE v.user_id IS NOT NULL GROUP BY v.user_id""",
)

STREAM_SESSION_ACTIVITY_SQL = with_ctes(
    [CLEAN_VIEWS_CTE],
    """SELECT user_id, min(viewed_at) AS session_start, max(viewed_at) AS session_end, count(*) AS n_views, count(DISTINCT item_id) AS n_items
FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY viewed_at, view_id) AS session FROM (
  SELECT *, CASE WHEN viewed_at - lag(viewed_at) OVER (PARTITION BY user_id ORDER BY viewed_at, view_id) < INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS starts FROM clean_views WHERE user_id IS NOT NULL))
GROUP BY user_id, session""",
)

STREAM_COLD_START_REFRESH_SQL = with_ctes(
    CATALOGUE_CTES + [CLEAN_VIEWS_CTE],
    """, counts AS (
  SELECT item_id, n_views,
         CASE WHEN max(n_views) OVER () = min(n_views) OVER () THEN 0.5
              ELSE (n_views - min(n_views) OVER ())::DOUBLE / (max(n_views) OVER () - min(n_views) OVER ()) END AS popularity
  FROM (SELECT item_id, count(*) AS n_views FROM clean_views GROUP BY item_id)),
tiers AS (
  SELECT item_id, CASE WHEN d <= 1 THEN 1.0 WHEN d <= 7 THEN 0.8 WHEN d <= 30 THEN 0.6 WHEN d <= 90 THEN 0.4
                       WHEN d <= 180 THEN 0.2 ELSE 0.1 END AS recency
  FROM (SELECT item_id, (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(published_at)) / 1e6 / 86400.0 AS d
        FROM dated_catalogue))
SELECT row_number() OVER (ORDER BY score DESC, item_id)::INTEGER AS rank, item_id, n_views, score, popularity, recency,
       'cold_start' AS strategy
FROM (SELECT c.item_id, c.n_views, c.popularity, t.recency,
             floor((0.7e0 * c.popularity + 0.3e0 * t.recency) * 1e6 + 0.5) / 1e6 AS score
      FROM counts c JOIN tiers t USING (item_id))
QUALIFY rank <= 5""",
).replace(")\n, counts AS", "),\ncounts AS")
