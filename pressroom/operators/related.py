"""Related articles: the articles closest in content to each one.

Two articles can only be close when they share terms that weigh much in both.
Articles are therefore filed under sets of their heaviest vocabulary terms:
under each single term while few enough articles share it, under pairs,
triples and so on where a term is too common. Only articles in one file are
compared, as small matrices inside Spark tasks, so the cost grows with the
number of articles and not with its square, and a common term costs no more
than a rare one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.shipping import ship_package
from .features import FEATURE_CTES
from .sqltext import with_ctes

RELATED = 5
HEAVIEST_TERMS = 5
ARTICLES_PER_FILE = 1000
NO_FURTHER_TERM = -1


def _term_sets(terms):
    """Every non-empty set of an article's (ascending) terms, smaller ones first within each term.

    A set that ends with the article's last term also comes with a closing mark:
    where the set is too common, articles without a further term meet there."""
    subsets = F.aggregate(
        terms,
        F.array(F.array().cast("array<int>")),
        lambda sets, term: F.concat(sets, F.transform(sets, lambda s: F.array_append(s, term))),
    )
    subsets = F.filter(subsets, lambda s: F.size(s) > 0)
    closed = F.filter(subsets, lambda s: F.element_at(s, -1) == F.array_max(terms))
    return F.concat(subsets, F.transform(closed, lambda s: F.array_append(s, F.lit(NO_FURTHER_TERM))))


def file_under_terms(heaviest: DataFrame, articles_per_file: int) -> DataFrame:
    """(item_id, terms) to (item_id, file, part): the smallest term sets that at most
    ``articles_per_file`` articles share.

    A set is used when it is small enough and the set without its last term is
    not. Sets of all heaviest terms, or with the closing mark, can't be refined;
    beyond the limit they are dealt into parts by hash."""
    sets = heaviest.select("item_id", F.explode(_term_sets(F.col("terms"))).alias("file"))
    common = sets.groupBy("file").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > articles_per_file)
    sized = sets.join(common, "file", "left").groupBy("item_id").agg(F.collect_list(F.struct("file", "n")).alias("sets"))
    large = F.transform(F.filter("sets", lambda s: s.n.isNotNull()), lambda s: s.file)
    chosen = sized.withColumn("large", large).select("item_id", "large", F.explode("sets").alias("s"))
    file, n = F.col("s.file"), F.col("s.n")
    shorter = F.slice(file, 1, F.size(file) - 1)
    complete = (F.size(file) >= HEAVIEST_TERMS) | (F.element_at(file, -1) == NO_FURTHER_TERM)
    reached = (F.size(file) == 1) | F.array_contains("large", shorter)
    parts = F.greatest(F.lit(1), F.ceil(n / articles_per_file))
    part = F.when(n.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("item_id"), parts)).cast("int")
    return chosen.where(reached & (n.isNull() | complete)).select("item_id", file.alias("file"), part.alias("part"))


def _closest_fn(k: int):
    def closest(articles: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` articles of one file most similar to each, as far as any similarity is above 0."""
        articles = articles.sort_values("item_id", kind="mergesort")
        lengths = articles["terms"].map(len).to_numpy()
        terms = np.concatenate(articles["terms"].to_list())
        weights = np.zeros((len(articles), terms.max() + 1))
        weights[np.repeat(np.arange(len(articles)), lengths), terms] = np.concatenate(articles["weights"].to_list())
        similarity = weights @ weights.T
        np.fill_diagonal(similarity, 0.0)
        order = np.argsort(-similarity, axis=1, kind="stable")[:, :k]
        row = np.repeat(np.arange(len(articles)), order.shape[1])
        ids, best = articles["item_id"].to_numpy(), similarity[row, order.ravel()]
        found = pd.DataFrame({"item_id": ids[row], "related_item_id": ids[order.ravel()], "similarity": best})
        return found[best > 0]

    return closest


def related_articles(tfidf: DataFrame, k: int = RELATED, articles_per_file: int = ARTICLES_PER_FILE) -> DataFrame:
    """The ``k`` closest other articles of each article: (item_id, rank, related_item_id, similarity).

    ``tfidf`` has one row per (item_id, term_idx) with a weight; an article's
    weights have unit length, so a similarity is the cosine of two articles.
    Lists are exact for articles that share one of their five heaviest terms
    while files hold whole terms; beyond that a few places go to articles
    nearly as close. Ties go to smaller ids. Articles without terms, or with
    no similar one, have no rows.
    """
    ship_package(tfidf.sparkSession)
    by_weight = F.sort_array(F.collect_list(F.struct("weight", "term_idx")), asc=False)
    vectors = tfidf.groupBy("item_id").agg(by_weight.alias("v")).select(
        "item_id",
        F.array_sort(F.transform(F.slice("v", 1, HEAVIEST_TERMS), lambda t: t.term_idx)).alias("heaviest"),
        F.transform("v", lambda t: t.term_idx).alias("terms"),
        F.transform("v", lambda t: t.weight).alias("weights"),
    ).checkpoint()
    files = file_under_terms(vectors.select("item_id", F.col("heaviest").alias("terms")), articles_per_file)
    members = files.join(vectors.select("item_id", "terms", "weights"), "item_id")
    found = members.groupBy("file", "part").applyInPandas(_closest_fn(k), "item_id string, related_item_id string, similarity double")
    pairs = found.groupBy("item_id", "related_item_id").agg(F.max("similarity").alias("similarity"))
    best = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), "related_item_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "related_item_id", "similarity")


# ---------------------------------------------------------------------------
# DuckDB reference SQL: the exact lists, from every pair of articles that share a term

RELATED_ARTICLES_SQL = with_ctes(
    FEATURE_CTES,
    """SELECT item_id, rank::INTEGER AS rank, related_item_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, related_item_id) AS rank FROM (
    SELECT a.item_id, b.item_id AS related_item_id, sum(a.weight * b.weight) AS similarity
    FROM tfidf a JOIN tfidf b ON a.term_idx = b.term_idx AND a.item_id != b.item_id GROUP BY ALL))
WHERE rank <= 5""",
)
