"""Ranking signals: popularity and recency of every article.

Popularity is a count per article (``groupBy().count()``, so hot articles
are absorbed by map-side partial counts) scaled to [0, 1]. Recency is either a
step function of age in days or publication time min-max scaled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import age_days, age_label, minmax, recency_tier, whole_days
from ..functions.times import seconds_between, utc, utc_date, utc_literal
from .catalogue import CATALOGUE_COLUMNS, CATALOGUE_CTES
from .interactions import INTERACTION_CTES
from .scaling import minmax_scaled, table_bounds
from .sqltext import with_ctes

AS_OF = utc(2026, 7, 1)

# Stand-in publication time for min-max recency when an article has none.
DEFAULT_PUBLICATION = utc(2024, 1, 1)


def view_popularity(interactions: DataFrame) -> DataFrame:
    """Views per article id over every history entry, min-max scaled (0.5 when all equal)."""
    counts = interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_views"))
    return minmax_scaled(counts, "n_views", "popularity", 0.5).select("item_id", "n_views", "popularity")


def recency_tiers(dated: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    days = age_days(F.col("published_at"), as_of)
    return dated.select("item_id", "published_at", days.alias("age_days")).withColumn(
        "recency", recency_tier(F.col("age_days"))
    )


def recency_labels(dated: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    days = whole_days(F.col("published_at"), as_of)
    return dated.select(
        "item_id",
        utc_date(F.col("published_at")).alias("published_on"),
        days.alias("days"),
    ).withColumn("label", age_label(F.col("days")))


def rankable_articles(dated: DataFrame, popularity: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Dated articles read at least once, with popularity and recency."""
    tiers = recency_tiers(dated, as_of).select("item_id", "published_at", "recency")
    return popularity.join(tiers, "item_id").select("item_id", "n_views", "popularity", "published_at", "recency")


def ranking_signals(dated: DataFrame, popularity: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Signals for every id read or dated: popularity NULL when never read, date and
    recency NULL when outside the dated catalogue."""
    tiers = recency_tiers(dated, as_of).select("item_id", "published_at", "recency")
    return popularity.join(tiers, "item_id", "full_outer").select(
        "item_id", "n_views", "popularity", "published_at", "recency"
    )


def signal_health(signals: DataFrame) -> DataFrame:
    """One-row summary of the signals table."""
    popular = F.col("popularity").isNotNull()
    return signals.agg(
        F.count_if(F.col("published_at").isNotNull()).alias("n_dated_items"),
        F.count_if(popular).alias("n_with_popularity"),
        F.min(F.when(popular, F.col("n_views"))).alias("min_views"),
        F.max(F.when(popular, F.col("n_views"))).alias("max_views"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )


def reader_popularity(item_index: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct readers per indexed article, unread ones at 0, min-max scaled (0.5 when equal)."""
    readers = seen.groupBy("item_idx").agg(F.count(F.lit(1)).alias("n_readers"))
    counts = item_index.join(readers, "item_idx", "left").select(
        "item_id", "item_idx", F.coalesce(F.col("n_readers"), F.lit(0)).cast("long").alias("n_readers")
    )
    return minmax_scaled(counts, "n_readers", "popularity", 0.5)


def publication_seconds(published_at, default: datetime = DEFAULT_PUBLICATION):
    """Epoch seconds of publication; the default when missing or not after 1970-01-01."""
    secs = F.unix_seconds(published_at)
    return F.when(secs > 0, secs).otherwise(F.unix_seconds(utc_literal(default)))


def minmax_recency(current: DataFrame, default: datetime = DEFAULT_PUBLICATION) -> DataFrame:
    """Publication time min-max scaled over the catalogue; 0 for all when equal."""
    secs = current.select("item_id", publication_seconds(F.col("published_at"), default).alias("t_seconds"))
    return minmax_scaled(secs, "t_seconds", "recency", 0.0)


def decayed_popularity(views: DataFrame, as_of: datetime = AS_OF, half_life_hours: float = 24.0) -> DataFrame:
    """Views weighted by ``0.5 ** (age / half_life)``, summed per article and min-max scaled."""
    age_hours = seconds_between(utc_literal(as_of), F.col("viewed_at")) / F.lit(3600.0)
    weight = F.pow(F.lit(0.5), age_hours / F.lit(float(half_life_hours)))
    sums = views.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_views"), F.sum(weight).alias("decayed_views")
    )
    return minmax_scaled(sums, "decayed_views", "popularity", 0.5)


# ---------------------------------------------------------------------------
# DuckDB reference SQL

AS_OF_SQL = "TIMESTAMP '2026-07-01 00:00:00'"

VIEW_POPULARITY_CTE = """view_popularity AS (
  SELECT item_id, n_views,
         CASE WHEN max(n_views) OVER () = min(n_views) OVER () THEN 0.5
              ELSE (n_views - min(n_views) OVER ())::DOUBLE / (max(n_views) OVER () - min(n_views) OVER ()) END
           AS popularity
  FROM (SELECT item_id, count(*) AS n_views FROM interactions GROUP BY item_id))"""

RECENCY_TIERS_CTE = f"""recency_tiers AS (
  SELECT item_id, published_at, age_days,
         CASE WHEN age_days <= 1 THEN 1.0 WHEN age_days <= 7 THEN 0.8 WHEN age_days <= 30 THEN 0.6
              WHEN age_days <= 90 THEN 0.4 WHEN age_days <= 180 THEN 0.2 ELSE 0.1 END AS recency
  FROM (SELECT item_id, published_at,
               (epoch_us({AS_OF_SQL}) - epoch_us(published_at)) / 1e6 / 86400.0 AS age_days
        FROM dated_catalogue))"""

RANKABLE_CTE = """rankable_articles AS (
  SELECT p.item_id, p.n_views, p.popularity, r.published_at, r.recency
  FROM view_popularity p JOIN recency_tiers r USING (item_id))"""

SIGNAL_CTES = INTERACTION_CTES + CATALOGUE_CTES + [VIEW_POPULARITY_CTE, RECENCY_TIERS_CTE, RANKABLE_CTE]

VIEW_POPULARITY_SQL = with_ctes(INTERACTION_CTES + [VIEW_POPULARITY_CTE], "SELECT * FROM view_popularity")

RECENCY_TIERS_SQL = with_ctes(CATALOGUE_CTES + [RECENCY_TIERS_CTE], "SELECT * FROM recency_tiers")

RECENCY_LABELS_SQL = with_ctes(
    CATALOGUE_CTES,
    f"""SELECT item_id, published_at::DATE AS published_on, days,
       CASE WHEN days <= 7 THEN 'last_week' WHEN days <= 30 THEN 'last_month' ELSE 'older' END AS label
FROM (SELECT item_id, published_at,
             floor((epoch({AS_OF_SQL}) - epoch(published_at)) / 86400)::INTEGER AS days
      FROM dated_catalogue)""",
)

RANKABLE_ARTICLES_SQL = with_ctes(SIGNAL_CTES, "SELECT * FROM rankable_articles")

RANKING_SIGNALS_CTE = """ranking_signals AS (
  SELECT coalesce(p.item_id, r.item_id) AS item_id, p.n_views, p.popularity, r.published_at, r.recency
  FROM view_popularity p FULL OUTER JOIN recency_tiers r USING (item_id))"""

LOAD_RANKING_SIGNALS_SQL = with_ctes(SIGNAL_CTES + [RANKING_SIGNALS_CTE], "SELECT * FROM ranking_signals")

SYSTEM_HEALTH_SQL = with_ctes(
    SIGNAL_CTES + [RANKING_SIGNALS_CTE],
    """SELECT count(published_at) AS n_dated_items, count(popularity) AS n_with_popularity,
       min(n_views) FILTER (WHERE popularity IS NOT NULL) AS min_views,
       max(n_views) FILTER (WHERE popularity IS NOT NULL) AS max_views,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM ranking_signals""",
)

MINMAX_RECENCY_SQL = with_ctes(
    CATALOGUE_CTES,
    """SELECT item_id, t_seconds,
       CASE WHEN max(t_seconds) OVER () = min(t_seconds) OVER () THEN 0.0
            ELSE (t_seconds - min(t_seconds) OVER ())::DOUBLE / (max(t_seconds) OVER () - min(t_seconds) OVER ()) END
         AS recency
FROM (SELECT item_id,
             CASE WHEN epoch(published_at) > 0 THEN floor(epoch(published_at))::BIGINT
                  ELSE epoch(TIMESTAMP '2024-01-01 00:00:00')::BIGINT END AS t_seconds
      FROM current_catalogue)""",
)

READER_POPULARITY_CTE = """reader_popularity AS (
  SELECT item_id, item_idx, n_readers,
         CASE WHEN max(n_readers) OVER () = min(n_readers) OVER () THEN 0.5
              ELSE (n_readers - min(n_readers) OVER ())::DOUBLE / (max(n_readers) OVER () - min(n_readers) OVER ()) END
           AS popularity
  FROM (SELECT i.item_id, i.item_idx, count(s.user_id) AS n_readers
        FROM item_index i LEFT JOIN seen s USING (item_id) GROUP BY ALL))"""


def reader_popularity_sql() -> str:
    from .indexing import INDEX_CTES

    return with_ctes(INDEX_CTES + [READER_POPULARITY_CTE], "SELECT * FROM reader_popularity")


def decayed_popularity_sql() -> str:
    from ..streaming.views import CLEAN_VIEWS_CTE

    return with_ctes(
        [CLEAN_VIEWS_CTE],
        f"""SELECT item_id, n_views, decayed_views,
       CASE WHEN max(decayed_views) OVER () = min(decayed_views) OVER () THEN 0.5
            ELSE (decayed_views - min(decayed_views) OVER ()) / (max(decayed_views) OVER () - min(decayed_views) OVER ()) END
         AS popularity
FROM (SELECT item_id, count(*) AS n_views,
             sum(pow(0.5, (epoch_us({AS_OF_SQL}) - epoch_us(viewed_at)) / 1e6 / 3600.0 / 24.0)) AS decayed_views
      FROM clean_views GROUP BY item_id)""",
    )
