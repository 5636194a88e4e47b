"""Top-k ranking: cold-start lists, explanations and directory pages.

Global top-k uses ``orderBy().limit(k)``, which Spark runs as a per-partition
take-ordered followed by a merge of k rows per partition, never a full sort.
Per-user top-k uses ``row_number() <= k`` with a literal bound, which Spark
turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import COLD_START_WEIGHTS, round_half_away, score6
from ..functions.times import utc_date
from .signals import AS_OF, SIGNAL_CTES
from .sqltext import with_ctes

COLD_START = "cold_start"
MODEL = "modelo"


def top_k_global(scored: DataFrame, k: int, order: list) -> DataFrame:
    """The k first rows by ``order``, numbered from 1."""
    top = scored.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per(scored: DataFrame, key: str, k: int, order: list) -> DataFrame:
    """Per ``key``, the k first rows by ``order``, numbered from 1."""
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def cold_start_scores(rankable: DataFrame) -> DataFrame:
    w = COLD_START_WEIGHTS
    score = score6(F.lit(w["popularity"]) * F.col("popularity") + F.lit(w["recency"]) * F.col("recency"))
    return rankable.withColumn("score", score)


def cold_start_recommendations(rankable: DataFrame, k: int = 5) -> DataFrame:
    """The list shown to every new user: popularity and recency blended, best k."""
    top = top_k_global(cold_start_scores(rankable), k, [F.col("score").desc(), F.col("item_id")])
    return top.select(
        "rank",
        "item_id",
        "score",
        "popularity",
        "recency",
        utc_date(F.col("published_at")).alias("published_on"),
        F.lit(COLD_START).alias("strategy"),
    )


def explain_recommendations(cold: DataFrame, labels: DataFrame) -> DataFrame:
    """Display form of the cold-start list: 2-decimal components, weights, date text, age label."""
    w = COLD_START_WEIGHTS
    return cold.join(labels.select("item_id", F.col("label").alias("age_label")), "item_id", "left").select(
        "rank",
        "item_id",
        "strategy",
        round_half_away(F.col("score"), 2).alias("score"),
        round_half_away(F.col("popularity"), 2).alias("popularity"),
        round_half_away(F.col("recency"), 2).alias("recency"),
        F.lit(w["popularity"]).alias("weight_popularity"),
        F.lit(w["recency"]).alias("weight_recency"),
        F.lit(None).cast("double").alias("weight_model"),
        F.date_format(F.col("published_on"), "yyyy-MM-dd").alias("published_on"),
        "age_label",
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL

COLD_START_CTE = """cold_start AS (
  SELECT row_number() OVER (ORDER BY score DESC, item_id)::INTEGER AS rank, item_id, score, popularity, recency,
         published_at::DATE AS published_on, 'cold_start' AS strategy
  FROM (SELECT *, floor((0.7e0 * popularity + 0.3e0 * recency) * 1e6 + 0.5) / 1e6 AS score FROM rankable_articles)
  QUALIFY rank <= 5)"""

COLD_START_RECOMMENDATIONS_SQL = with_ctes(SIGNAL_CTES + [COLD_START_CTE], "SELECT * FROM cold_start")

EXPLAIN_RECOMMENDATIONS_SQL = with_ctes(
    SIGNAL_CTES + [COLD_START_CTE],
    """SELECT rank, item_id, strategy,
       floor(score * 100 + 0.5) / 100 AS score, floor(popularity * 100 + 0.5) / 100 AS popularity,
       floor(recency * 100 + 0.5) / 100 AS recency,
       0.7e0 AS weight_popularity, 0.3e0 AS weight_recency, NULL::DOUBLE AS weight_model,
       strftime(published_on, '%Y-%m-%d') AS published_on,
       CASE WHEN d <= 7 THEN 'last_week' WHEN d <= 30 THEN 'last_month' ELSE 'older' END AS age_label
FROM (SELECT c.*, floor((epoch(TIMESTAMP '2026-07-01 00:00:00') - epoch(r.published_at)) / 86400) AS d
      FROM cold_start c JOIN rankable_articles r USING (item_id))""",
)


def cold_start_minmax_sql() -> str:
    from .indexing import INDEX_CTES
    from .signals import READER_POPULARITY_CTE

    return with_ctes(
        INDEX_CTES + [READER_POPULARITY_CTE],
        """SELECT row_number() OVER (ORDER BY score DESC, item_id)::INTEGER AS rank, item_id, score, popularity, recency,
       'cold_start' AS strategy
FROM (SELECT p.item_id, p.popularity, r.recency,
             floor((0.7e0 * p.popularity + 0.3e0 * r.recency) * 1e6 + 0.5) / 1e6 AS score
      FROM reader_popularity p JOIN (
        SELECT item_id, CASE WHEN max(t) OVER () = min(t) OVER () THEN 0.0
                             ELSE (t - min(t) OVER ())::DOUBLE / (max(t) OVER () - min(t) OVER ()) END AS recency
        FROM (SELECT i.item_id, floor(epoch(d.published_at))::BIGINT AS t
              FROM item_index i JOIN dated_catalogue d USING (item_id))) r USING (item_id))
QUALIFY rank <= 10""",
    )
