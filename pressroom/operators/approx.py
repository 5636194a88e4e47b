"""Approximate analytics over page views and reading histories.

Distinct readers use HyperLogLog sketches that stay near exact for small
sets, quantiles
use Spark's mergeable quantile summaries (``percentile_approx``); both are
partial aggregates combined across tasks, so a hot article with a tenth of
all views is summarised on the map side and never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size of the distinct-reader sketch (log2 of its registers): a standard
# deviation of about 0.7%, so a 5% error bound is seven of them away.
READER_SKETCH = 14

# Quantile accuracy: the rank error of a reported quantile is about n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_readers(views: DataFrame) -> DataFrame:
    return views.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", READER_SKETCH)), F.lit(0)).cast("double").alias("readers"),
    )


def approx_engagement_quantiles(views: DataFrame) -> DataFrame:
    timed = views.where(F.col("time_on_page_ms").isNotNull())
    q = F.percentile_approx("time_on_page_ms", [0.5, 0.9], QUANTILE_ACCURACY)
    return timed.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "item_id", "n", F.col("q")[0].cast("long").alias("p50_ms"), F.col("q")[1].cast("long").alias("p90_ms")
    )


def approx_top_pages(views: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-viewed articles.

    Counts come from a plain ``groupBy().count()``: its map-side partial counts
    already absorb the hottest article, and the top k is a bounded
    take-ordered merge, so the estimate is the exact count."""
    counts = views.groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("est_views"))
    order = [F.col("est_views").desc(), F.col("item_id")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "item_id", "est_views")


def approx_history_length_percentiles(user_histories: DataFrame) -> DataFrame:
    q = F.percentile_approx("n_distinct", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return user_histories.agg(F.count(F.lit(1)).alias("n_users"), q.alias("q")).select(
        "n_users",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL (the exact counts the top-pages job reports)

def _views_cte() -> str:
    from ..streaming.views import CLEAN_VIEWS_CTE

    return CLEAN_VIEWS_CTE


APPROX_TOP_PAGES_SQL = f"""WITH {_views_cte()}
SELECT row_number() OVER (ORDER BY est_views DESC, item_id)::INTEGER AS rank, item_id, est_views
FROM (SELECT item_id, count(*)::DOUBLE AS est_views FROM clean_views GROUP BY item_id)
ORDER BY est_views DESC, item_id LIMIT 20"""
