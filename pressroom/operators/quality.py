"""Data-quality checks and profiles of the raw and prepared tables.

Each check is one aggregate pass per table (all counts in a single ``agg``),
returned as a DataFrame; failures are reported as rows, never raised here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_blank, strip_white_space
from .catalogue import CATALOGUE_CTES
from .frames import side_by_side
from .interactions import INTERACTION_CTES
from .prepare import CLEAN_ARTICLES_CTE, CLEAN_READING_LOGS_CTE
from .sqltext import strip, with_ctes

PARALLEL_LISTS = ["view_times", "clicks", "time_on_page", "scroll_pct", "visits"]


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL and blank values in every column of each named table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
            aggs.append(F.count_if(is_blank(F.col(c).cast("string"))).alias(f"blank__{c}"))
        wide = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.col("n_rows"),
                    F.col(f"null__{c}").alias("n_null"),
                    F.col(f"blank__{c}").alias("n_blank"),
                )
                for c in df.columns
            ]
        )
        parts.append(wide.select(F.inline(entries)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _len(c: str):
    return F.coalesce(F.size(c), F.lit(-1)).cast("int")


def misaligned_histories(clean_logs: DataFrame) -> DataFrame:
    """Log rows whose parallel lists differ in length from the history (NULL counts as -1)."""
    n_hist = _len("history")
    bad = None
    for c in PARALLEL_LISTS:
        cond = _len(c) != n_hist
        bad = cond if bad is None else (bad | cond)
    return clean_logs.where(bad).select(
        "user_id",
        n_hist.alias("n_history"),
        _len("view_times").alias("n_view_times"),
        _len("clicks").alias("n_clicks"),
        _len("time_on_page").alias("n_time_on_page"),
        _len("scroll_pct").alias("n_scroll_pct"),
        _len("visits").alias("n_visits"),
    )


def orphan_history_items(interactions: DataFrame, clean_articles: DataFrame) -> DataFrame:
    """Distinct history ids that no catalogue row carries, dated or not."""
    known = clean_articles.select("item_id").where(F.col("item_id").isNotNull())
    return interactions.select("item_id").distinct().join(known, "item_id", "left_anti")


def orphan_sample(orphans: DataFrame, n: int = 5) -> DataFrame:
    top = orphans.orderBy("item_id").limit(n)
    from pyspark.sql import Window

    return top.select(F.row_number().over(Window.orderBy("item_id")).cast("int").alias("rank"), "item_id")


def history_catalogue_overlap(interactions: DataFrame, dated: DataFrame) -> DataFrame:
    """Every id read or dated, marked both, history_only or catalogue_only."""
    read = interactions.select("item_id").distinct().withColumn("in_history", F.lit(True))
    cat = dated.select("item_id").withColumn("in_catalogue", F.lit(True))
    joined = read.join(cat, "item_id", "full_outer")
    side = (
        F.when(F.col("in_history") & F.col("in_catalogue"), "both")
        .when(F.col("in_history"), "history_only")
        .otherwise("catalogue_only")
    )
    return joined.select("item_id", side.alias("side"))


def history_coverage(overlap: DataFrame) -> DataFrame:
    s = F.col("side")
    counts = overlap.agg(
        F.count_if(s.isin("both", "history_only")).alias("n_history_ids"),
        F.count_if(s.isin("both", "catalogue_only")).alias("n_catalogue_ids"),
        F.count_if(s == "both").alias("n_common"),
    )
    coverage = F.coalesce(F.try_divide(F.col("n_common").cast("double"), F.col("n_history_ids")), F.lit(0.0))
    return counts.withColumn("coverage", coverage).withColumn("low_coverage", F.col("coverage") < 0.5)


def validate_prepared(clean_logs: DataFrame, clean_articles: DataFrame, misaligned: DataFrame, orphans: DataFrame) -> DataFrame:
    """One row per check with its bad-row count and pass flag, plus an 'all' row."""
    users = clean_logs.agg(
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("history").isNull()).alias("null_history"),
    )
    items = clean_articles.agg(
        F.count_if(F.col("item_id").isNull()).alias("null_item_id"),
        F.count_if(F.col("content_text").isNull()).alias("null_content_text"),
        F.count_if(F.col("published_at").isNull()).alias("null_published_at"),
    )
    extra = [
        misaligned.agg(F.count(F.lit(1)).alias("misaligned_arrays")),
        orphans.agg(F.count(F.lit(1)).alias("orphan_items")),
    ]
    wide = side_by_side(users, items, *extra)
    checks = [
        "null_user_id",
        "null_history",
        "null_item_id",
        "null_content_text",
        "null_published_at",
        "misaligned_arrays",
        "orphan_items",
    ]
    total = sum((F.col(c) for c in checks[1:]), F.col(checks[0]))
    entries = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_bad")) for c in checks]
    entries.append(F.struct(F.lit("all").alias("check"), total.cast("long").alias("n_bad")))
    return wide.select(F.inline(F.array(*entries))).withColumn("passed", F.col("n_bad") == 0)


def profile_prepared(clean_logs: DataFrame, clean_articles: DataFrame) -> DataFrame:
    n_hist = F.size("history")
    has_hist = F.col("history").isNotNull()
    logs = clean_logs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("user_id") + F.max(F.when(F.col("user_id").isNull(), 1).otherwise(0))).cast("long").alias(
            "n_distinct_users"
        ),
        F.avg(F.when(has_hist, n_hist)).cast("double").alias("avg_history_len"),
        F.min(F.when(has_hist, n_hist)).cast("int").alias("min_history_len"),
        F.max(F.when(has_hist, n_hist)).cast("int").alias("max_history_len"),
    )
    items = clean_articles.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    return side_by_side(logs, items)


def training_input_check(clean_logs: DataFrame, dated: DataFrame) -> DataFrame:
    """Usable training inputs: non-empty tables, valid histories, texts and ids."""
    logs = clean_logs.agg(
        F.count(F.lit(1)).alias("n_user_rows"),
        F.count_if(F.coalesce(F.size("history"), F.lit(0)) > 0).alias("n_valid_histories"),
    )
    items = dated.agg(
        F.count(F.lit(1)).alias("n_item_rows"),
        F.count_if(strip_white_space(F.col("content_text")) != "").alias("n_valid_texts"),
        F.count_distinct("item_id").alias("n_distinct_items"),
    )
    passed = (F.col("n_user_rows") > 0) & (F.col("n_item_rows") > 0) & (F.col("n_valid_histories") > 0)
    return side_by_side(logs, items).withColumn("passed", passed)


def require_passed(check: DataFrame, what: str) -> None:
    """Raise when a one-row check did not pass; training stops here."""
    row = check.first()
    if row is None or not row["passed"]:
        raise RuntimeError(f"{what} failed: {row.asDict() if row else 'no rows'}")


# ---------------------------------------------------------------------------
# DuckDB reference SQL

def _null_counts_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {strip(c + '::VARCHAR')} = '') AS n_blank FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def null_counts_sql(log_columns: list[str], article_columns: list[str]) -> str:
    return _null_counts_sql("reading_logs", log_columns) + "\nUNION ALL " + _null_counts_sql("articles", article_columns)


def _sql_len(c: str) -> str:
    return f"coalesce(len({c}), -1)::INTEGER"


MISALIGNED_CTE = f"""misaligned AS (
  SELECT user_id, {_sql_len('history')} AS n_history, {_sql_len('view_times')} AS n_view_times,
         {_sql_len('clicks')} AS n_clicks, {_sql_len('time_on_page')} AS n_time_on_page,
         {_sql_len('scroll_pct')} AS n_scroll_pct, {_sql_len('visits')} AS n_visits
  FROM clean_reading_logs)"""

MISALIGNED_HISTORIES_SQL = with_ctes(
    [CLEAN_READING_LOGS_CTE, MISALIGNED_CTE],
    """SELECT * FROM misaligned
WHERE n_view_times <> n_history OR n_clicks <> n_history OR n_time_on_page <> n_history
   OR n_scroll_pct <> n_history OR n_visits <> n_history""",
)

ORPHANS_CTE = """orphans AS (
  SELECT DISTINCT item_id FROM interactions
  WHERE item_id NOT IN (SELECT item_id FROM clean_articles WHERE item_id IS NOT NULL))"""

ORPHAN_HISTORY_ITEMS_SQL = with_ctes(INTERACTION_CTES + [CLEAN_ARTICLES_CTE, ORPHANS_CTE], "SELECT item_id FROM orphans")

ORPHAN_SAMPLE_SQL = with_ctes(
    INTERACTION_CTES + [CLEAN_ARTICLES_CTE, ORPHANS_CTE],
    "SELECT row_number() OVER (ORDER BY item_id)::INTEGER AS rank, item_id FROM orphans ORDER BY item_id LIMIT 5",
)

OVERLAP_CTE = """overlap AS (
  SELECT coalesce(h.item_id, c.item_id) AS item_id,
         CASE WHEN h.item_id IS NOT NULL AND c.item_id IS NOT NULL THEN 'both'
              WHEN h.item_id IS NOT NULL THEN 'history_only' ELSE 'catalogue_only' END AS side
  FROM (SELECT DISTINCT item_id FROM interactions) h
  FULL OUTER JOIN (SELECT item_id FROM dated_catalogue) c ON h.item_id = c.item_id)"""

HISTORY_CATALOGUE_OVERLAP_SQL = with_ctes(INTERACTION_CTES + CATALOGUE_CTES + [OVERLAP_CTE], "SELECT * FROM overlap")

HISTORY_COVERAGE_SQL = with_ctes(
    INTERACTION_CTES + CATALOGUE_CTES + [OVERLAP_CTE],
    """SELECT n_history_ids, n_catalogue_ids, n_common, coverage, coverage < 0.5 AS low_coverage
FROM (SELECT *, CASE WHEN n_history_ids = 0 THEN 0.0 ELSE n_common::DOUBLE / n_history_ids END AS coverage
      FROM (SELECT count(*) FILTER (WHERE side IN ('both', 'history_only')) AS n_history_ids,
                   count(*) FILTER (WHERE side IN ('both', 'catalogue_only')) AS n_catalogue_ids,
                   count(*) FILTER (WHERE side = 'both') AS n_common FROM overlap))""",
)

VALIDATE_PREPARED_DATA_SQL = with_ctes(
    INTERACTION_CTES + [CLEAN_ARTICLES_CTE, ORPHANS_CTE, MISALIGNED_CTE],
    """, checks AS (
  SELECT 'null_user_id' AS "check", (SELECT count(*) FROM clean_reading_logs WHERE user_id IS NULL) AS n_bad
  UNION ALL SELECT 'null_history', (SELECT count(*) FROM clean_reading_logs WHERE history IS NULL)
  UNION ALL SELECT 'null_item_id', (SELECT count(*) FROM clean_articles WHERE item_id IS NULL)
  UNION ALL SELECT 'null_content_text', (SELECT count(*) FROM clean_articles WHERE content_text IS NULL)
  UNION ALL SELECT 'null_published_at', (SELECT count(*) FROM clean_articles WHERE published_at IS NULL)
  UNION ALL SELECT 'misaligned_arrays', (SELECT count(*) FROM misaligned
      WHERE n_view_times <> n_history OR n_clicks <> n_history OR n_time_on_page <> n_history
         OR n_scroll_pct <> n_history OR n_visits <> n_history)
  UNION ALL SELECT 'orphan_items', (SELECT count(*) FROM orphans))
SELECT "check", n_bad::BIGINT AS n_bad, n_bad = 0 AS passed FROM checks
UNION ALL SELECT 'all', sum(n_bad)::BIGINT, sum(n_bad) = 0 FROM checks""",
).replace(")\n, checks AS", "),\nchecks AS")

PROFILE_PREPARED_DATA_SQL = with_ctes(
    [CLEAN_READING_LOGS_CTE, CLEAN_ARTICLES_CTE],
    """SELECT * FROM
 (SELECT count(*) AS n_rows, count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_distinct_users,
         avg(len(history))::DOUBLE AS avg_history_len, min(len(history))::INTEGER AS min_history_len,
         max(len(history))::INTEGER AS max_history_len FROM clean_reading_logs),
 (SELECT count(*) AS n_items, min(published_at) AS first_published, max(published_at) AS last_published
  FROM clean_articles)""",
)

TRAINING_INPUT_CHECK_SQL = with_ctes(
    [CLEAN_READING_LOGS_CTE] + CATALOGUE_CTES,
    f"""SELECT *, n_user_rows > 0 AND n_item_rows > 0 AND n_valid_histories > 0 AS passed FROM
 (SELECT count(*) AS n_user_rows, count(*) FILTER (WHERE coalesce(len(history), 0) > 0) AS n_valid_histories
  FROM clean_reading_logs),
 (SELECT count(*) AS n_item_rows, count(*) FILTER (WHERE {strip('content_text')} <> '') AS n_valid_texts,
         count(DISTINCT item_id) AS n_distinct_items FROM dated_catalogue)""",
)
