"""Articles that the same people read.

Two articles are as similar as their sets of readers: the number of common
readers over the geometric mean of both numbers of readers. Pairs come from
each reader's history, cut into blocks so that a very long history is spread
over many tasks, and are counted on the map side before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import score6
from .indexing import INDEX_CTES
from .sqltext import with_ctes

ALSO_READ = 5
ARTICLES_PER_BLOCK = 256


def also_read_articles(seen: DataFrame, k: int = ALSO_READ, articles_per_block: int = ARTICLES_PER_BLOCK) -> DataFrame:
    """The ``k`` other articles that share most readers with each: (item_id, rank, related_item_id, n_common, similarity).

    ``seen`` has one row per reader and article, with ids and indexes. The
    result is exact: no history is cut and no common article left out. Each
    article carries its number of readers into the pairs, so the pair counts
    join nothing. Ties go to smaller ids, which index order follows. Articles
    that share no reader with another have no rows.
    """
    seen = seen.select("user_idx", "item_idx", "item_id").checkpoint()
    readers = seen.groupBy("item_idx").agg(F.count(F.lit(1)).alias("n"), F.first("item_id").alias("item_id"))
    place = F.row_number().over(Window.partitionBy("user_idx").orderBy("item_idx")) - 1
    blocks = (
        seen.select("user_idx", "item_idx").join(readers.select("item_idx", "n"), "item_idx")
        .withColumn("block", F.floor(place / articles_per_block))
        .groupBy("user_idx", "block").agg(F.collect_list(F.struct("item_idx", "n")).alias("items"))
    )
    later = blocks.select("user_idx", F.col("block").alias("later_block"), F.col("items").alias("later_items"))
    # Blocks follow index order, so every pair meets once, smaller index first.
    met = blocks.join(later, "user_idx").where("block <= later_block").select(F.explode("items").alias("a"), "later_items")
    pairs = met.select("a", F.explode("later_items").alias("b")).where("a.item_idx < b.item_idx").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
    similarity = score6(F.col("n_common") / F.sqrt(F.col("a.n").cast("double") * F.col("b.n")))
    link = lambda of, other: F.struct(F.col(f"{of}.item_idx").alias("of"), F.col(f"{other}.item_idx").alias("other"))
    links = pairs.select("n_common", similarity.alias("similarity"), F.explode(F.array(link("a", "b"), link("b", "a"))).alias("link")).select("link.*", "n_common", "similarity")
    best = Window.partitionBy("of").orderBy(F.col("similarity").desc(), "other")
    top = links.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = lambda idx, name: readers.select(F.col("item_idx").alias(idx), F.col("item_id").alias(name))
    return top.join(names("of", "item_id"), "of").join(names("other", "related_item_id"), "other").select(
        "item_id", F.col("rank").cast("int").alias("rank"), "related_item_id", "n_common", "similarity"
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL

ALSO_READ_ARTICLES_SQL = with_ctes(
    INDEX_CTES,
    """SELECT item_id, rank, related_item_id, n_common, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id)::INTEGER AS rank FROM (
    SELECT p.item_id, p.related_item_id, p.n_common, floor(p.n_common / sqrt(a.n::DOUBLE * b.n) * 1e6 + 0.5) / 1e6 AS similarity
    FROM (SELECT x.item_id, y.item_id AS related_item_id, count(*) AS n_common
          FROM seen x JOIN seen y ON x.user_id = y.user_id AND x.item_id != y.item_id GROUP BY ALL) p
    JOIN (SELECT item_id, count(*) AS n FROM seen GROUP BY item_id) a ON a.item_id = p.item_id
    JOIN (SELECT item_id, count(*) AS n FROM seen GROUP BY item_id) b ON b.item_id = p.related_item_id))
WHERE rank <= 5""",
)
