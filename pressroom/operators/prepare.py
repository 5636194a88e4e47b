"""Cleaning of the raw reading logs and catalogue exports.

Both steps are single projections: one output row per input row, nothing
dropped, every field parsed with built-in expressions, so they run as one
whole-stage-generated scan at any scale.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lists import parse_id_list, parse_number_list
from ..functions.text import content_text, normalize_id, strip_white_space
from ..functions.times import epoch_millis_bounds, parse_text_timestamp, within_years
from .sqltext import strip


@dataclass(frozen=True)
class PrepareParams:
    """Publication and view times must fall in [min_year, max_year]; at most
    ``max_view_times`` view times are kept per log row."""

    min_year: int = 1970
    max_year: int = 2030
    max_view_times: int = 50

    def as_dict(self) -> dict:
        return {"min_year": self.min_year, "max_year": self.max_year, "max_view_times": self.max_view_times}


CLEAN_LOG_COLUMNS = ["user_id", "user_type", "history", "view_times", "clicks", "time_on_page", "scroll_pct", "visits"]
CLEAN_ARTICLE_COLUMNS = [
    "item_id",
    "url",
    "issued_at",
    "modified_at",
    "published_at",
    "title",
    "body",
    "caption",
    "content_text",
]


def clean_view_times(text, params: PrepareParams):
    """First ``max_view_times`` entries read as epoch milliseconds, then without
    NULLs and times outside the valid years; never NULL."""
    lo, hi = epoch_millis_bounds(params.min_year, params.max_year)
    first = F.slice(parse_number_list(text, "bigint"), 1, params.max_view_times)
    valid = F.filter(first, lambda x: x.isNotNull() & (x >= F.lit(lo)) & (x < F.lit(hi)))
    return F.coalesce(F.transform(valid, lambda x: F.timestamp_millis(x)), F.array().cast("array<timestamp>"))


def clean_reading_logs(raw_logs: DataFrame, params: PrepareParams = PrepareParams(), history_encoding: str | None = None) -> DataFrame:
    """Typed parallel lists per log row: history ids, view times and engagement values.

    Each history is read in its own encoding unless ``history_encoding`` names one for all."""
    return raw_logs.select(
        normalize_id(F.col("user_id")).alias("user_id"),
        F.col("user_type"),
        parse_id_list(F.col("history"), history_encoding).alias("history"),
        clean_view_times(F.col("timestamp_history"), params).alias("view_times"),
        parse_number_list(F.col("clicks_history"), "int").alias("clicks"),
        parse_number_list(F.col("time_on_page_history"), "double").alias("time_on_page"),
        parse_number_list(F.col("scroll_history"), "double").alias("scroll_pct"),
        parse_number_list(F.col("visits_history"), "int").alias("visits"),
    )


def clean_articles(raw_articles: DataFrame, params: PrepareParams = PrepareParams()) -> DataFrame:
    """Typed articles: normalised id, parsed times, valid publication time and content text."""
    issued = parse_text_timestamp(F.col("issued"))
    return raw_articles.select(
        normalize_id(F.col("page")).alias("item_id"),
        F.col("url"),
        issued.alias("issued_at"),
        parse_text_timestamp(F.col("modified")).alias("modified_at"),
        F.when(within_years(issued, params.min_year, params.max_year), issued).alias("published_at"),
        F.col("title"),
        F.col("body"),
        F.col("caption"),
        content_text(F.col("title"), F.col("caption")).alias("content_text"),
    )


def detect_history_format(raw_logs: DataFrame) -> DataFrame:
    """Which list encoding the history column uses table-wide.

    'json' when any row holds a non-empty JSON array of strings, else
    'delimited' when any row splits into at least one piece. The job fails when
    neither holds. One aggregate pass over the table.
    """
    as_json = F.from_json(F.col("history"), "array<string>")
    pieces = F.split(F.regexp_replace(F.col("history"), r"[\[\]\x{0009}-\x{000D}\x{0020}]", ""), ",")
    counts = raw_logs.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(F.size(as_json), F.lit(0)) > 0).alias("n_json"),
        F.count_if(F.coalesce(F.size(pieces), F.lit(0)) > 0).alias("n_delimited"),
    )
    result = counts.select(
        "n_rows",
        "n_json",
        "n_delimited",
        F.when(F.col("n_json") > 0, "json").when(F.col("n_delimited") > 0, "delimited").alias("format"),
    )
    row = result.first()
    if row["format"] is None:
        raise ValueError("no history parses as a JSON array or as a delimited list")
    return result


def clean_logs_in_table_format(raw_logs: DataFrame, params: PrepareParams = PrepareParams()) -> DataFrame:
    """Cleaned logs whose histories are all read in the one encoding found for the whole table.

    A single non-empty JSON history so turns every delimited one into NULL. Fails
    like :func:`detect_history_format` when no history parses at all."""
    return clean_reading_logs(raw_logs, params, detect_history_format(raw_logs).first()["format"])


def view_time_spans(clean_logs: DataFrame) -> DataFrame:
    """Per log row: number of valid view times and the first and last by position."""
    vt = F.col("view_times")
    return clean_logs.select(
        "user_id",
        F.size(vt).alias("n_times"),
        F.try_element_at(vt, F.lit(1)).alias("first_view"),
        F.try_element_at(vt, F.lit(-1)).alias("last_view"),
    )


def view_time_stats(clean_logs: DataFrame) -> DataFrame:
    n = F.size("view_times")
    return clean_logs.agg(
        F.avg(n).cast("double").alias("avg_times"),
        F.min(n).alias("min_times"),
        F.max(n).alias("max_times"),
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL

def _sql_id_list(x: str) -> str:
    json_entries = f"CASE WHEN json_type(try_cast({x} AS JSON)) = 'ARRAY' THEN from_json(try_cast({x} AS JSON), '[\"VARCHAR\"]') END"
    delimited = f"string_split(regexp_replace({x}, '[\\[\\]]', '', 'g'), ',')"
    return (
        f"list_filter(list_transform(coalesce({json_entries}, {delimited}), lambda e: {strip('e')}), "
        "lambda e: e IS NOT NULL AND e <> '')"
    )


def _sql_entries(x: str) -> str:
    json_entries = f"CASE WHEN json_type(try_cast({x} AS JSON)) = 'ARRAY' THEN from_json(try_cast({x} AS JSON), '[\"VARCHAR\"]') END"
    bare = strip(f"regexp_replace({x}, '[\\[\\]]', '', 'g')")
    delimited = f"CASE WHEN {bare} = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace({x}, '[\\[\\]]', '', 'g'), ',') END"
    return f"list_transform(coalesce({json_entries}, {delimited}), lambda e: {strip('e')})"


def _sql_numbers(x: str, kind: str) -> str:
    if kind == "double":
        return f"list_transform({_sql_entries(x)}, lambda e: try_cast(e AS DOUBLE))"
    return f"list_transform({_sql_entries(x)}, lambda e: CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN try_cast(e AS {kind}) END)"


def _sql_view_times(x: str, params: PrepareParams = PrepareParams()) -> str:
    lo, hi = epoch_millis_bounds(params.min_year, params.max_year)
    first = f"{_sql_numbers(x, 'BIGINT')}[1:{params.max_view_times}]"
    return (
        f"coalesce(list_transform(list_filter({first}, lambda t: t IS NOT NULL AND t >= {lo} AND t < {hi}), "
        "lambda t: make_timestamp(t * 1000)), []::TIMESTAMP[])"
    )


CLEAN_READING_LOGS_CTE = f"""clean_reading_logs AS (
  SELECT nullif({strip('user_id')}, '') AS user_id,
         user_type,
         {_sql_id_list('history')} AS history,
         {_sql_view_times('timestamp_history')} AS view_times,
         {_sql_numbers('clicks_history', 'INTEGER')} AS clicks,
         {_sql_numbers('time_on_page_history', 'double')} AS time_on_page,
         {_sql_numbers('scroll_history', 'double')} AS scroll_pct,
         {_sql_numbers('visits_history', 'INTEGER')} AS visits
  FROM reading_logs)"""

# Every history in the encoding that DETECT_HISTORY_FORMAT_SQL reports for the table.
_JSON_IDS = "CASE WHEN json_type(try_cast(history AS JSON)) = 'ARRAY' THEN from_json(try_cast(history AS JSON), '[\"VARCHAR\"]') END"
_DELIMITED_IDS = "string_split(regexp_replace(history, '[\\[\\]]', '', 'g'), ',')"


_TEXT_TS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\+00:00|Z)?$"


def _sql_text_ts(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches({x}, '{_TEXT_TS}') "
        f"THEN try_strptime(substr({x}, 1, 19), '%Y-%m-%d %H:%M:%S') END"
    )


CLEAN_ARTICLES_CTE = f"""clean_articles AS (
  SELECT nullif({strip('page')}, '') AS item_id,
         url,
         {_sql_text_ts('issued')} AS issued_at,
         {_sql_text_ts('modified')} AS modified_at,
         CASE WHEN {_sql_text_ts('issued')} >= TIMESTAMP '1970-01-01 00:00:00'
               AND {_sql_text_ts('issued')} < TIMESTAMP '2031-01-01 00:00:00'
              THEN {_sql_text_ts('issued')} END AS published_at,
         title, body, caption,
         coalesce(title, '') || ' ' || coalesce(caption, '') AS content_text
  FROM articles)"""

CLEAN_READING_LOGS_SQL = f"WITH {CLEAN_READING_LOGS_CTE}\nSELECT * FROM clean_reading_logs"
CLEAN_ARTICLES_SQL = f"WITH {CLEAN_ARTICLES_CTE}\nSELECT * FROM clean_articles"

DETECT_HISTORY_FORMAT_SQL = """
WITH counts AS (
  SELECT count(*) AS n_rows,
         count(*) FILTER (WHERE json_type(try_cast(history AS JSON)) = 'ARRAY'
                          AND len(from_json(try_cast(history AS JSON), '["VARCHAR"]')) > 0) AS n_json,
         count(*) FILTER (WHERE history IS NOT NULL) AS n_delimited
  FROM reading_logs)
SELECT n_rows, n_json, n_delimited,
       CASE WHEN n_json > 0 THEN 'json' WHEN n_delimited > 0 THEN 'delimited' END AS format
FROM counts"""

CLEAN_LOGS_IN_TABLE_FORMAT_SQL = f"""WITH table_format AS ({DETECT_HISTORY_FORMAT_SQL}),
reading_histories AS (
  SELECT *, list_filter(list_transform(CASE WHEN (SELECT format FROM table_format) = 'json' THEN {_JSON_IDS} ELSE {_DELIMITED_IDS} END,
                                       lambda e: {strip('e')}), lambda e: e IS NOT NULL AND e <> '') AS ids
  FROM reading_logs),
{CLEAN_READING_LOGS_CTE.replace(_sql_id_list('history'), 'ids').replace('FROM reading_logs', 'FROM reading_histories')}
SELECT * FROM clean_reading_logs"""

VIEW_TIME_SPANS_SQL = f"""WITH {CLEAN_READING_LOGS_CTE}
SELECT user_id, len(view_times)::INTEGER AS n_times, view_times[1] AS first_view,
       CASE WHEN len(view_times) > 0 THEN view_times[len(view_times)] END AS last_view
FROM clean_reading_logs"""

VIEW_TIME_STATS_SQL = f"""WITH {CLEAN_READING_LOGS_CTE}
SELECT avg(len(view_times))::DOUBLE AS avg_times, min(len(view_times))::INTEGER AS min_times,
       max(len(view_times))::INTEGER AS max_times
FROM clean_reading_logs"""
