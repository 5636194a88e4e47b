"""Interactions: reading histories turned into one row per read.

``explode_reading_history`` is the central fact table. Everything that
summarises a user's reads pre-aggregates on the map side (distinct pairs,
partial counts) before it shuffles by user, so a user with an enormous history
never lands as one unreduced group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .prepare import CLEAN_READING_LOGS_CTE
from .sqltext import with_ctes


def explode_reading_history(clean_logs: DataFrame) -> DataFrame:
    """One row per history entry: user, 1-based position, article id; repeats kept.

    Rows without entries are dropped after they are exploded: a plain ``posexplode``
    filters them out before, for which every history is parsed once more."""
    entries = clean_logs.select("user_id", F.posexplode_outer("history").alias("pos0", "item_id"))
    return entries.where(F.col("pos0").isNotNull()).select(
        "user_id", (F.col("pos0") + 1).cast("int").alias("pos"), "item_id"
    )


def merge_user_histories(clean_logs: DataFrame) -> DataFrame:
    """One reading record per user: log rows, entries, distinct articles and main user type."""
    users = clean_logs.where(F.col("user_id").isNotNull())
    totals = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_log_rows"),
        F.sum(F.coalesce(F.size("history"), F.lit(0))).cast("long").alias("n_entries"),
    )
    distinct_items = (
        users.select("user_id", F.explode("history").alias("item_id"))
        .distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    )
    main_type = (
        users.where(F.col("user_type").isNotNull())
        .groupBy("user_id", "user_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("user_id")
        .agg(F.min(F.struct(-F.col("n"), F.col("user_type"))).alias("pick"))
        .select("user_id", F.col("pick.user_type").alias("user_type"))
    )
    items = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return (
        totals.join(distinct_items, "user_id", "left")
        .join(main_type, "user_id", "left")
        .select("user_id", "n_log_rows", "n_entries", items.alias("items"), F.size(items).alias("n_distinct"), "user_type")
    )


def recent_reads(interactions: DataFrame, item_index: DataFrame, n: int = 5) -> DataFrame:
    """Each user's last ``n`` distinct catalogue articles, latest first.

    The rank filter has a literal bound, so Spark applies a per-user limit
    before the final shuffle.
    """
    last = (
        interactions.where(F.col("user_id").isNotNull())
        .join(item_index.select("item_id"), "item_id", "left_semi")
        .groupBy("user_id", "item_id")
        .agg(F.max("pos").alias("last_pos"))
    )
    w = Window.partitionBy("user_id").orderBy(F.col("last_pos").desc(), F.col("item_id"))
    return (
        last.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("user_id", F.col("rank").cast("int"), "item_id", "last_pos")
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL

INTERACTIONS_CTE = """interactions AS (
  SELECT user_id, (u.pos)::INTEGER AS pos, u.item_id
  FROM clean_reading_logs,
       LATERAL (SELECT unnest(history) AS item_id, generate_subscripts(history, 1) AS pos) u)"""

INTERACTION_CTES = [CLEAN_READING_LOGS_CTE, INTERACTIONS_CTE]

EXPLODE_READING_HISTORY_SQL = with_ctes(INTERACTION_CTES, "SELECT user_id, pos, item_id FROM interactions")

MERGE_USER_HISTORIES_SQL = with_ctes(
    [CLEAN_READING_LOGS_CTE],
    """SELECT t.user_id, t.n_log_rows, t.n_entries,
       coalesce(d.items, []::VARCHAR[]) AS items, len(coalesce(d.items, []::VARCHAR[]))::INTEGER AS n_distinct,
       m.user_type
FROM (SELECT user_id, count(*) AS n_log_rows, sum(coalesce(len(history), 0))::BIGINT AS n_entries
      FROM clean_reading_logs WHERE user_id IS NOT NULL GROUP BY user_id) t
LEFT JOIN (SELECT user_id, list_sort(list(DISTINCT item_id)) AS items
           FROM (SELECT user_id, unnest(history) AS item_id FROM clean_reading_logs WHERE user_id IS NOT NULL)
           GROUP BY user_id) d USING (user_id)
LEFT JOIN (SELECT user_id, arg_min(user_type, (-n, user_type)) AS user_type
           FROM (SELECT user_id, user_type, count(*) AS n FROM clean_reading_logs
                 WHERE user_id IS NOT NULL AND user_type IS NOT NULL GROUP BY ALL)
           GROUP BY user_id) m USING (user_id)""",
)
