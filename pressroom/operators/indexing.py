"""Dense, invertible indexes of users and articles, and the seen pairs between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .catalogue import CATALOGUE_CTES
from .frames import dense_index
from .interactions import INTERACTION_CTES
from .sqltext import with_ctes


def index_users(clean_logs: DataFrame) -> DataFrame:
    """0-based rank of every distinct non-NULL user id in code-point order,
    users without history included."""
    return dense_index(clean_logs, "user_id", "user_idx")


def index_articles(dated: DataFrame) -> DataFrame:
    """0-based rank of every dated article id in code-point order."""
    return dense_index(dated, "item_id", "item_idx")


def resolve_seen_items(interactions: DataFrame, user_index: DataFrame, item_index: DataFrame) -> DataFrame:
    """Distinct (user, indexed article) pairs over all of a user's log rows.

    Pairs are de-duplicated before the joins, with map-side partial
    distincts, so repeated reads never travel twice.
    """
    pairs = interactions.where(F.col("user_id").isNotNull()).select("user_id", "item_id").distinct()
    return (
        pairs.join(item_index, "item_id")
        .join(user_index, "user_id")
        .select("user_id", "user_idx", "item_id", "item_idx")
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL

USER_INDEX_CTE = """user_index AS (
  SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::BIGINT AS user_idx
  FROM (SELECT DISTINCT user_id FROM clean_reading_logs WHERE user_id IS NOT NULL))"""

ITEM_INDEX_CTE = """item_index AS (
  SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::BIGINT AS item_idx FROM dated_catalogue)"""

SEEN_CTE = """seen AS (
  SELECT p.user_id, u.user_idx, p.item_id, i.item_idx
  FROM (SELECT DISTINCT user_id, item_id FROM interactions WHERE user_id IS NOT NULL) p
  JOIN item_index i USING (item_id) JOIN user_index u USING (user_id))"""

INDEX_CTES = INTERACTION_CTES + CATALOGUE_CTES + [USER_INDEX_CTE, ITEM_INDEX_CTE, SEEN_CTE]

INDEX_USERS_SQL = with_ctes(INDEX_CTES, "SELECT * FROM user_index")
INDEX_ARTICLES_SQL = with_ctes(INDEX_CTES, "SELECT * FROM item_index")
RESOLVE_SEEN_ITEMS_SQL = with_ctes(INDEX_CTES, "SELECT * FROM seen")

UNSEEN_CANDIDATES_SQL = with_ctes(
    INDEX_CTES,
    """SELECT u.user_id, u.user_idx, i.item_id, i.item_idx
FROM (SELECT DISTINCT user_id, user_idx FROM seen) u CROSS JOIN item_index i
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = u.user_id AND s.item_id = i.item_id)""",
)

RECENT_READS_SQL = with_ctes(
    INDEX_CTES,
    """SELECT user_id, rank, item_id, last_pos FROM (
  SELECT user_id, item_id, last_pos,
         row_number() OVER (PARTITION BY user_id ORDER BY last_pos DESC, item_id)::INTEGER AS rank
  FROM (SELECT user_id, item_id, max(pos) AS last_pos FROM interactions
        WHERE user_id IS NOT NULL AND item_id IN (SELECT item_id FROM item_index) GROUP BY ALL))
WHERE rank <= 5""",
)

MAPPING_STATS_SQL = with_ctes(
    INDEX_CTES,
    """SELECT *, n_users_resolved > 0 AS passed FROM
 (SELECT count(*) AS n_users_indexed FROM user_index),
 (SELECT count(*) AS n_items_indexed FROM item_index),
 (SELECT count(DISTINCT user_id) AS n_users_resolved FROM seen),
 (SELECT count(DISTINCT user_id) AS n_users_unresolved FROM clean_reading_logs
  WHERE user_id IS NOT NULL AND history IS NOT NULL AND user_id NOT IN (SELECT user_id FROM seen))""",
)

USER_DIRECTORY_PAGE_SQL = with_ctes(
    INDEX_CTES,
    """SELECT position, ceil(position / 20)::INTEGER AS page, user_id, kind, n_history FROM (
  SELECT i::BIGINT AS position, 'novo_usuario_' || i AS user_id, 'novo' AS kind, 0::BIGINT AS n_history FROM range(1, 6) t(i)
  UNION ALL
  SELECT u.user_idx + 6, u.user_id, 'existente', coalesce(h.n, 0)::BIGINT
  FROM user_index u LEFT JOIN (SELECT user_id, count(*) AS n FROM seen GROUP BY user_id) h USING (user_id))""",
)
