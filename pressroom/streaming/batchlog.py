"""An append-only log of per-micro-batch tables, safe to replay.

``foreachBatch`` may run a batch again after a failure or restart. Each batch
is written to ``<root>/batch=<id>/attempt=<version>``; a batch that already
has a committed attempt is not written again, and readers take exactly one
committed attempt per batch (the oldest). Nothing is ever deleted, so a
replay can neither lose nor double a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import files


def _committed(spark: SparkSession, root: str, batch: str = "*") -> dict[str, str]:
    """Each finished batch with its oldest committed attempt, from one listing."""
    done = files.glob_matches(spark, f"{root.rstrip('/')}/batch={batch}/attempt=*/_SUCCESS")
    attempts = sorted((path.rsplit("/", 1)[0] for path in done), reverse=True)
    return {attempt.rsplit("/", 2)[1]: attempt for attempt in attempts}


def write_batch(df: DataFrame, batch_id: int, root: str) -> None:
    batch = f"{batch_id:012d}"
    if not _committed(df.sparkSession, root, batch):
        df.write.parquet(f"{root.rstrip('/')}/batch={batch}/attempt={files.new_version()}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    paths = list(_committed(spark, root).values())
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
