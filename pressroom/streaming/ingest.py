"""Streaming ingest of page views.

One streaming query reads the landing folder with a fixed schema. Each batch
appends its usable events to the clean view table and the others to the
quarantine table. A view delivered again carries the same view time, so a
batch is compared with what its own view days already hold: files may land in
any order, a repeat may come at any time, no event is dropped for its age and
no list of ids is kept in memory. The same comparison makes a batch that runs
again after a stop write only what is missing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.times import utc_date
from ..sources import files
from ..sources.raw import PAGE_VIEW_SCHEMA
from ..sources.workspace import job_folder
from .views import CLEAN_VIEW_COLUMNS, RAW_VIEW_COLUMNS, first_delivery, shape_clean, usable

DAY = "viewed_on"
CLEAN_VIEW_SCHEMA = (
    "view_id bigint, user_id string, user_type string, item_id string, viewed_at timestamp, "
    "received_at timestamp, clicks int, time_on_page_ms bigint, scroll_pct double, page_visits int, "
    "delay_seconds double, is_late boolean"
)


@dataclass(frozen=True)
class IngestPaths:
    root: str

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def view_stream(spark: SparkSession, landing_dir: str, pattern: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_VIEW_SCHEMA).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def _append_new(rows: DataFrame, table: str, columns: list[str]) -> None:
    """Append the first delivery of each view that the table lacks, by day of viewing."""
    spark = rows.sparkSession
    fresh = first_delivery(rows, RAW_VIEW_COLUMNS).withColumn(DAY, utc_date(F.col("viewed_at")))
    if files.exists(spark, table):
        days = [r[DAY] for r in rows.select(utc_date(F.col("viewed_at")).alias(DAY)).distinct().collect()]
        known = spark.read.schema(f"view_id bigint, {DAY} date").parquet(table).where(F.col(DAY).isin(days))
        fresh = fresh.join(known, [DAY, "view_id"], "left_anti")
    shaped = shape_clean(fresh) if columns == CLEAN_VIEW_COLUMNS else fresh
    shaped.select(*columns, utc_date(F.col("viewed_at")).alias(DAY)).write.mode("append").partitionBy(DAY).parquet(table)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    paths: IngestPaths,
    pattern: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once everything present has been processed."""

    def append(batch: DataFrame, batch_id: int) -> None:
        _append_new(batch.where(usable(batch)), paths.clean, CLEAN_VIEW_COLUMNS)
        _append_new(batch.where(~usable(batch)), paths.quarantine, RAW_VIEW_COLUMNS)

    writer = view_stream(spark, landing_dir, pattern).writeStream.foreachBatch(append).option("checkpointLocation", paths.checkpoint("ingest"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def run_ingest(spark: SparkSession, landing_dir: str, paths: IngestPaths, pattern: str = "*.parquet") -> IngestPaths:
    start_ingest(spark, landing_dir, paths, pattern).awaitTermination()
    return paths


def clean_views(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The clean view table written so far."""
    return spark.read.schema(CLEAN_VIEW_SCHEMA).parquet(paths.clean).select(*CLEAN_VIEW_COLUMNS)


def ingest_tables(spark: SparkSession, tables_dir: str, root: str | None = None) -> IngestPaths:
    """Ingest the ``page_views`` table of a folder, one file or a folder of part files.

    The job folder is keyed by the table's path, so running again resumes from
    the checkpoint and reads only files that have landed since. A stream never
    reads a file name twice, so a table of one file has a folder for each
    version of the file."""
    landing = f"{tables_dir.rstrip('/')}/page_views.parquet"
    folder = files.is_folder(spark, landing)
    if root is None:
        version = "" if folder else files.fingerprint(spark, [landing])
        root = job_folder(spark, "page_views", key=hashlib.sha256(f"{landing}{version}".encode()).hexdigest()[:32])
    paths = IngestPaths(root)
    if folder:
        return run_ingest(spark, landing, paths)
    return run_ingest(spark, tables_dir, paths, pattern="page_views.parquet")


def ingest_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of the page views; returns the clean view table."""
    return clean_views(spark, ingest_tables(spark, tables_dir))
