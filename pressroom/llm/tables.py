"""Reading the corpus tables and keeping intermediate ones.

Intermediate tables are written as Parquet under the cluster's shared
checkpoint folder, so a lost executor costs only the tasks it was running and
no step is computed twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pressroom.sources.files import remove_folder
from pressroom.sources.workspace import job_folder

_written: list[str] = []


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it from there."""
    spark = df.sparkSession
    path = job_folder(spark, f"llm-{name}")
    _written.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, on leaving, the tables that ``keep`` has written inside; whatever needs them must be written by then."""
    before = len(_written)
    try:
        yield
    finally:
        for path in _written[before:]:
            remove_folder(spark, path)
        del _written[before:]
