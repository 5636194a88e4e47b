"""How intensely each article is read, from the engagement lists of the reading logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .catalogue import CATALOGUE_CTES
from .prepare import CLEAN_READING_LOGS_CTE
from .sqltext import with_ctes

MILLIS_PER_SECOND = 1000


def article_engagement_report(clean_logs: DataFrame, current: DataFrame) -> DataFrame:
    """Reads, readers, clicks, mean time and mean scroll depth of every article id read.

    An engagement list belongs to its history only when both have the same
    length; otherwise that list counts for nothing and the others still do.
    Sums are built per article and reader first, so that neither a much-read
    article nor its distinct readers ever meet in one task unreduced. Articles
    outside the catalogue have no title.
    """
    entries = clean_logs.select(
        "user_id",
        *[F.when(F.size(c) == F.size("history"), F.col(c)).alias(c) for c in ("clicks", "time_on_page", "scroll_pct")],
        F.posexplode("history").alias("at", "item_id"),
    ).select("user_id", "item_id", *[F.get(c, F.col("at")).alias(c) for c in ("clicks", "time_on_page", "scroll_pct")])
    per_reader = entries.groupBy("item_id", "user_id").agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.sum("clicks").alias("clicks"),
        *[f(c).alias(f"{name}_{c}") for c in ("time_on_page", "scroll_pct") for name, f in (("sum", F.sum), ("n", F.count))],
    )
    mean = lambda c: F.try_divide(F.sum(f"sum_{c}"), F.sum(f"n_{c}"))
    per_article = per_reader.groupBy("item_id").agg(
        F.sum("n_reads").alias("n_reads"),
        F.count("user_id").alias("n_readers"),
        F.sum("clicks").alias("clicks"),
        (mean("time_on_page") / MILLIS_PER_SECOND).alias("mean_seconds"),
        mean("scroll_pct").alias("mean_scroll_pct"),
    )
    titled = per_article.join(current.select("item_id", "title"), "item_id", "left")
    return titled.select("item_id", "title", "n_reads", "n_readers", "clicks", "mean_seconds", "mean_scroll_pct")


# ---------------------------------------------------------------------------
# DuckDB reference SQL

ARTICLE_ENGAGEMENT_REPORT_SQL = with_ctes(
    [CLEAN_READING_LOGS_CTE, *CATALOGUE_CTES],
    """SELECT e.item_id, any_value(c.title) AS title, count(*) AS n_reads, count(DISTINCT e.user_id) AS n_readers,
       sum(e.clicks)::BIGINT AS clicks, avg(e.millis) / 1000 AS mean_seconds, avg(e.scroll) AS mean_scroll_pct
FROM (SELECT user_id, unnest(history) AS item_id,
             unnest(CASE WHEN len(clicks) = len(history) THEN clicks ELSE list_transform(history, lambda h: NULL::INTEGER) END) AS clicks,
             unnest(CASE WHEN len(time_on_page) = len(history) THEN time_on_page ELSE list_transform(history, lambda h: NULL::DOUBLE) END) AS millis,
             unnest(CASE WHEN len(scroll_pct) = len(history) THEN scroll_pct ELSE list_transform(history, lambda h: NULL::DOUBLE) END) AS scroll
      FROM clean_reading_logs) e
LEFT JOIN current_catalogue c USING (item_id)
WHERE e.item_id IS NOT NULL
GROUP BY e.item_id""",
)
