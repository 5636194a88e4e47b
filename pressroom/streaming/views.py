"""Row rules for page-view events, shared by the streaming ingest and batch jobs.

An event is usable when its page id is non-empty once white space is
stripped; others go to quarantine. Repeated deliveries of one ``view_id`` keep
the earliest ``received_at``. Clean rows carry the delay between viewing and
arrival and a late flag (more than an hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_id
from ..functions.times import seconds_between

LATE_AFTER_SECONDS = 3600

CLEAN_VIEW_COLUMNS = [
    "view_id",
    "user_id",
    "user_type",
    "item_id",
    "viewed_at",
    "received_at",
    "clicks",
    "time_on_page_ms",
    "scroll_pct",
    "page_visits",
    "delay_seconds",
    "is_late",
]

RAW_VIEW_COLUMNS = [
    "view_id",
    "user_id",
    "user_type",
    "page",
    "viewed_at",
    "received_at",
    "clicks",
    "time_on_page_ms",
    "scroll_pct",
    "page_visits",
]


def usable(df: DataFrame):
    return normalize_id(F.col("page")).isNotNull()


def shape_clean(df: DataFrame) -> DataFrame:
    """Per-row columns of the clean view table (no de-duplication)."""
    delay = seconds_between(F.col("received_at"), F.col("viewed_at"))
    return df.select(
        "view_id",
        normalize_id(F.col("user_id")).alias("user_id"),
        "user_type",
        normalize_id(F.col("page")).alias("item_id"),
        "viewed_at",
        "received_at",
        "clicks",
        "time_on_page_ms",
        "scroll_pct",
        "page_visits",
        delay.alias("delay_seconds"),
        (delay > LATE_AFTER_SECONDS).alias("is_late"),
    )


def first_delivery(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``view_id``: the earliest ``received_at``, then the least row.

    A ``min`` over a struct is a plain aggregate with map-side partials, so a
    view delivered many times is reduced before the shuffle."""
    others = [c for c in columns if c not in ("view_id", "received_at")]
    first = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in others])).alias("first")
    return df.groupBy("view_id").agg(first).select(
        "view_id", *[F.col(f"first.{c}").alias(c) for c in columns if c != "view_id"]
    ).select(*columns)


def clean_page_views(raw_views: DataFrame) -> DataFrame:
    """The clean view table in one batch: usable events, first delivery per view."""
    kept = first_delivery(raw_views.where(usable(raw_views)), RAW_VIEW_COLUMNS)
    return shape_clean(kept)


def quarantined_views(raw_views: DataFrame) -> DataFrame:
    """Unusable events (no page id), one per view_id."""
    return first_delivery(raw_views.where(~usable(raw_views)), RAW_VIEW_COLUMNS)


# ---------------------------------------------------------------------------
# DuckDB reference SQL

def _strip(x: str) -> str:
    from ..operators.sqltext import strip

    return strip(x)


CLEAN_VIEWS_CTE = f"""clean_views AS (
  SELECT view_id, nullif({_strip('user_id')}, '') AS user_id, user_type, nullif({_strip('page')}, '') AS item_id,
         timezone('UTC', viewed_at) AS viewed_at, timezone('UTC', received_at) AS received_at,
         clicks, time_on_page_ms, scroll_pct, page_visits,
         (epoch_us(received_at) - epoch_us(viewed_at)) / 1e6 AS delay_seconds,
         (epoch_us(received_at) - epoch_us(viewed_at)) / 1e6 > 3600 AS is_late
  FROM (SELECT *, row_number() OVER (PARTITION BY view_id ORDER BY received_at, user_id, user_type, page, viewed_at,
                                     clicks, time_on_page_ms, scroll_pct, page_visits) AS rn
        FROM page_views WHERE nullif({_strip('page')}, '') IS NOT NULL)
  WHERE rn = 1)"""

INGEST_PAGE_VIEWS_SQL = f"WITH {CLEAN_VIEWS_CTE}\nSELECT * FROM clean_views"
