"""Readers for the raw inputs: reading logs, the article catalogue, page views
and recommendation requests.

Raw logs and catalogue exports are read with fixed all-text schemas, never
inferred: every field stays text until the cleaning step parses it, so a bad
value can never fail the read. They may come as Parquet tables or as CSV
parts with a header (the catalogue's bodies hold newlines, commas and
doubled quotes, so its CSV is read multi-line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import files

LOG_COLUMNS = [
    "user_id",
    "user_type",
    "history_size",
    "history",
    "timestamp_history",
    "clicks_history",
    "time_on_page_history",
    "scroll_history",
    "visits_history",
    "timestamp_history_new",
]

ARTICLE_COLUMNS = ["page", "url", "issued", "modified", "title", "body", "caption"]

PAGE_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("viewed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("clicks", T.IntegerType()),
        T.StructField("time_on_page_ms", T.LongType()),
        T.StructField("scroll_pct", T.DoubleType()),
        T.StructField("page_visits", T.IntegerType()),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _read_text_table(spark: SparkSession, path: str, columns: list[str], fmt: str, multiline: bool) -> DataFrame:
    files.require_matches(spark, path)
    if fmt == "csv":
        return (
            spark.read.schema(text_schema(columns))
            .option("header", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    df = spark.read.parquet(path)
    return df.select([F.col(c).cast("string").alias(c) for c in columns])


def read_reading_logs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw reading logs as ten text columns; fails when no file matches ``path``."""
    return _read_text_table(spark, path, LOG_COLUMNS, fmt, multiline=False)


def read_articles(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = True) -> DataFrame:
    """Raw catalogue export as seven text columns; fails when no file matches ``path``."""
    return _read_text_table(spark, path, ARTICLE_COLUMNS, fmt, multiline)


def read_page_views(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGE_VIEW_SCHEMA).parquet(path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_stop_terms(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("term").cast("string").alias("term"))


class Tables:
    """The raw tables of one folder (``<dir>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def reading_logs(self) -> DataFrame:
        return read_reading_logs(self.spark, self.path("reading_logs"))

    def articles(self) -> DataFrame:
        return read_articles(self.spark, self.path("articles"))

    def page_views(self) -> DataFrame:
        return read_page_views(self.spark, self.path("page_views"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("recommendation_requests"))

    def stop_terms(self) -> DataFrame:
        return read_stop_terms(self.spark, self.path("stop_terms"))
