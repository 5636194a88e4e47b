"""The current catalogue: one row per article, its latest exported version.

Catalogue exports repeat articles: re-exports with a later edit time and exact
repeats. The current catalogue keeps, per id, the version with the greatest
``modified_at``, then ``issued_at``, then ``url``, ``title``, ``caption`` and
``body`` (NULL lowest). The choice is a ``max`` over a struct, an ordinary
aggregate with map-side partial aggregation, so an article exported millions
of times costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources import buckets
from .prepare import CLEAN_ARTICLE_COLUMNS, CLEAN_ARTICLES_CTE
from .sqltext import with_ctes

# Version preference, most significant first; NULL sorts lowest in each.
VERSION_ORDER = ["modified_at", "issued_at", "url", "title", "caption", "body"]

VERSIONS = "versions"
N_BUCKETS = 64

CATALOGUE_COLUMNS = CLEAN_ARTICLE_COLUMNS + ["n_versions"]


def article_versions(clean: DataFrame) -> DataFrame:
    """Distinct versions of every identified article (all columns compared, NULLs equal)."""
    return clean.where(F.col("item_id").isNotNull()).select(*CLEAN_ARTICLE_COLUMNS).distinct()


def current_from_versions(versions: DataFrame) -> DataFrame:
    """Reduce distinct versions to the preferred version of each id."""
    rest = [c for c in CLEAN_ARTICLE_COLUMNS if c not in VERSION_ORDER and c != "item_id"]
    best = F.max(F.struct(*[F.col(c) for c in VERSION_ORDER + rest])).alias("best")
    reduced = versions.groupBy("item_id").agg(best, F.count(F.lit(1)).alias("n_versions"))
    return reduced.select(
        "item_id",
        *[F.col(f"best.{c}").alias(c) for c in CLEAN_ARTICLE_COLUMNS if c != "item_id"],
        "n_versions",
    )


def upsert_articles(clean: DataFrame) -> DataFrame:
    """The current catalogue from cleaned export rows."""
    return current_from_versions(article_versions(clean))


def current_determined(clean: DataFrame, upto: str, determined: list[str]) -> DataFrame:
    """The current version's ``determined`` columns, reading only what decides them.

    The kept version maximises the keys of ``VERSION_ORDER`` in turn. A column
    that is a function of the keys up to ``upto`` (``published_at`` of
    ``issued_at``; ``content_text`` of ``title`` and ``caption``) is therefore
    fixed by those keys alone, so the later keys (above all the article
    bodies) are never read. Gives the same values as :func:`upsert_articles`."""
    keys = VERSION_ORDER[: VERSION_ORDER.index(upto) + 1]
    best = F.max(F.struct(*[F.col(c) for c in keys + determined])).alias("best")
    reduced = clean.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(best)
    return reduced.select("item_id", *[F.col(f"best.{c}").alias(c) for c in determined])


def dated_times(clean: DataFrame) -> DataFrame:
    """Dated current articles with their publication time (no text columns read)."""
    return current_determined(clean, "issued_at", ["published_at"]).where(F.col("published_at").isNotNull())


def dated_texts(clean: DataFrame) -> DataFrame:
    """Dated current articles with publication time and content text (bodies not read)."""
    current = current_determined(clean, "caption", ["published_at", "content_text"])
    return current.where(F.col("published_at").isNotNull())


def dated_catalogue(current: DataFrame) -> DataFrame:
    """Current articles with a valid publication time: the training catalogue and
    the source of publication times for ranking."""
    return current.where(F.col("published_at").isNotNull())


def merge_catalogue_batch(spark: SparkSession, root: str, batch_clean: DataFrame, n_buckets: int = N_BUCKETS) -> int:
    """Merge one export batch into the catalogue table at ``root``; returns how many buckets were rewritten.

    The table stores distinct versions in buckets of articles. A merge compares
    digests only, adds the versions that are new and rewrites just their
    buckets. Merging the same batch again, or batches in any order, gives the
    same current catalogue.
    """
    digest = F.sha2(F.to_json(F.struct(*CLEAN_ARTICLE_COLUMNS)), 256)
    bucket = F.pmod(F.xxhash64("item_id"), F.lit(n_buckets)).cast("string")
    incoming = article_versions(batch_clean).withColumn("digest", digest)
    schema = incoming.schema
    known = buckets.read(spark, root, VERSIONS, schema).select("digest")
    new = incoming.join(known, "digest", "left_anti").select(*schema.names, bucket.alias("bucket")).checkpoint()
    changed = [r.bucket for r in new.select("bucket").distinct().collect()]
    if changed:
        old = buckets.read(spark, root, VERSIONS, schema, only=changed).withColumn("bucket", bucket)
        buckets.replace_buckets(spark, root, {VERSIONS: old.union(new)})
    return len(changed)


def current_catalogue(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current articles of all merged batches; ``schema`` is that of the cleaned rows."""
    return current_from_versions(buckets.read(spark, root, VERSIONS, schema))


def duplicate_article_ids(clean: DataFrame) -> DataFrame:
    """Ids exported more than once, with row and version counts and edit-time range."""
    identified = clean.where(F.col("item_id").isNotNull())
    rows = identified.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
    )
    versions = article_versions(clean).groupBy("item_id").agg(F.count(F.lit(1)).alias("n_versions"))
    return (
        rows.where(F.col("n_rows") >= 2)
        .join(versions, "item_id")
        .select("item_id", "n_rows", "n_versions", "first_modified", "last_modified")
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL

CURRENT_CATALOGUE_CTE = """current_catalogue AS (
  SELECT item_id, url, issued_at, modified_at, published_at, title, body, caption, content_text, n_versions
  FROM (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n_versions,
           row_number() OVER (PARTITION BY item_id ORDER BY modified_at DESC NULLS LAST,
             issued_at DESC NULLS LAST, url DESC NULLS LAST, title DESC NULLS LAST,
             caption DESC NULLS LAST, body DESC NULLS LAST, published_at DESC NULLS LAST,
             content_text DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM clean_articles WHERE item_id IS NOT NULL))
  WHERE rn = 1)"""

DATED_CATALOGUE_CTE = """dated_catalogue AS (
  SELECT * FROM current_catalogue WHERE published_at IS NOT NULL)"""

CATALOGUE_CTES = [CLEAN_ARTICLES_CTE, CURRENT_CATALOGUE_CTE, DATED_CATALOGUE_CTE]

UPSERT_ARTICLES_SQL = with_ctes(CATALOGUE_CTES, "SELECT * FROM current_catalogue")

DUPLICATE_ARTICLE_IDS_SQL = with_ctes(
    [CLEAN_ARTICLES_CTE],
    """SELECT r.item_id, r.n_rows, v.n_versions, r.first_modified, r.last_modified
FROM (SELECT item_id, count(*) AS n_rows, min(modified_at) AS first_modified, max(modified_at) AS last_modified
      FROM clean_articles WHERE item_id IS NOT NULL GROUP BY item_id HAVING count(*) >= 2) r
JOIN (SELECT item_id, count(*) AS n_versions
      FROM (SELECT DISTINCT * FROM clean_articles WHERE item_id IS NOT NULL) GROUP BY item_id) v
USING (item_id)""",
)
