"""Content features: terms, vocabulary, TF-IDF and dense vectors per article.

TF-IDF is computed with plain aggregates, in long form (article, term,
weight); only the model input is densified, one bounded vector per article.
The vocabulary has at most ``size`` rows, so broadcasting it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_white_space, terms
from .frames import side_by_side
from .indexing import INDEX_CTES
from .sqltext import strip, with_ctes

VOCABULARY_SIZE = 100


def tokenize_articles(dated: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Occurrences of each non-stop term in each dated article's content text."""
    stops = stop_terms.select("term").distinct()
    tokens = dated.select("item_id", F.explode(terms(F.col("content_text"))).alias("term"))
    return (
        tokens.join(stops, "term", "left_anti")
        .groupBy("item_id", "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def fit_vocabulary(tokens: DataFrame, dated: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms with the greatest total count (ties by term), indexed in
    term order, with document frequency and smoothed idf over all dated articles."""
    n_docs = dated.select(F.count(F.lit(1))).scalar()
    per_term = tokens.groupBy("term").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("df"))
    chosen = per_term.orderBy(F.col("total").desc(), F.col("term")).limit(size)
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return chosen.select(
        "term",
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_idx"),
        F.col("total").cast("long"),
        F.col("df").cast("long"),
        idf.alias("idf"),
    )


def article_tfidf(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count x idf per (article, vocabulary term), L2-normalised per article."""
    vocab = F.broadcast(vocabulary.select("term", "term_idx", "idf"))
    raw = tokens.join(vocab, "term").select("item_id", "term_idx", (F.col("n") * F.col("idf")).alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("item_id")))
    return raw.select("item_id", "term_idx", (F.col("raw") / norm).alias("weight"))


def article_feature_vectors(item_index: DataFrame, dated: DataFrame, tfidf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One float vector per indexed article, one slot per vocabulary term, zeros
    where the article lacks the term."""
    width = vocabulary.select(F.count(F.lit(1))).scalar()
    sparse = tfidf.groupBy("item_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term_idx", "weight"))).alias("weights")
    )
    slots = F.sequence(F.lit(0), F.col("_width") - 1)
    dense = F.when(
        F.col("_width") > 0,
        F.transform(slots, lambda i: F.coalesce(F.col("weights")[i], F.lit(0.0)).cast("float")),
    ).otherwise(F.array().cast("array<float>"))
    return (
        item_index.join(dated.select("item_id", "published_at"), "item_id")
        .join(sparse, "item_id", "left")
        .withColumn("_width", width)
        .select("item_idx", "item_id", dense.alias("features"), "published_at")
    )


def feature_quality(dated: DataFrame, vocabulary: DataFrame, vectors: DataFrame) -> DataFrame:
    docs = dated.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(strip_white_space(F.coalesce(F.col("content_text"), F.lit(""))) == "").alias("n_empty_texts"),
    )
    vocab = vocabulary.agg(F.count(F.lit(1)).cast("int").alias("vocabulary_size"))
    zeros = vectors.agg(
        F.count_if(F.forall("features", lambda x: x == F.lit(0.0))).alias("n_zero_vectors")
    )
    return side_by_side(docs, vocab, zeros)


# ---------------------------------------------------------------------------
# DuckDB reference SQL

TOKENS_CTE = """tokens AS (
  SELECT item_id, term, count(*) AS n
  FROM (SELECT item_id, unnest(regexp_extract_all(lower(coalesce(content_text, '')), '[\\p{L}\\p{Nd}_]{2,}')) AS term
        FROM dated_catalogue)
  WHERE term NOT IN (SELECT term FROM stop_terms)
  GROUP BY item_id, term)"""

VOCABULARY_CTE = """vocabulary AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_idx, total, df,
         ln((1 + (SELECT count(*) FROM dated_catalogue)) / (1 + df)::DOUBLE) + 1 AS idf
  FROM (SELECT term, sum(n)::BIGINT AS total, count(*)::BIGINT AS df FROM tokens GROUP BY term
        ORDER BY total DESC, term LIMIT 100))"""

TFIDF_CTE = """tfidf AS (
  SELECT item_id, term_idx, raw / sqrt(sum(raw * raw) OVER (PARTITION BY item_id)) AS weight
  FROM (SELECT t.item_id, v.term_idx, t.n * v.idf AS raw FROM tokens t JOIN vocabulary v USING (term)))"""

FEATURE_CTES = INDEX_CTES + [TOKENS_CTE, VOCABULARY_CTE, TFIDF_CTE]

TOKENIZE_ARTICLES_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM tokens")
FIT_VOCABULARY_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM vocabulary")
ARTICLE_TFIDF_SQL = with_ctes(FEATURE_CTES, "SELECT * FROM tfidf")

FEATURE_VECTORS_CTE = """feature_vectors AS (
  SELECT i.item_idx, i.item_id,
         list_transform(range((SELECT count(*) FROM vocabulary)),
                        lambda s: coalesce(w.weights[s], 0.0)::FLOAT) AS features,
         d.published_at
  FROM item_index i JOIN dated_catalogue d USING (item_id)
  LEFT JOIN (SELECT item_id, map(list(term_idx), list(weight)) AS weights FROM tfidf GROUP BY item_id) w USING (item_id))"""

ARTICLE_FEATURE_VECTORS_SQL = with_ctes(FEATURE_CTES + [FEATURE_VECTORS_CTE], "SELECT * FROM feature_vectors")

FEATURE_QUALITY_SQL = with_ctes(
    FEATURE_CTES + [FEATURE_VECTORS_CTE],
    f"""SELECT * FROM
 (SELECT count(*) AS n_docs, count(*) FILTER (WHERE {strip("coalesce(content_text, '')")} = '') AS n_empty_texts
  FROM dated_catalogue),
 (SELECT count(*)::INTEGER AS vocabulary_size FROM vocabulary),
 (SELECT count(*) FILTER (WHERE list_bool_and(list_transform(features, lambda x: x = 0))
                            OR len(features) = 0) AS n_zero_vectors FROM feature_vectors)""",
)
