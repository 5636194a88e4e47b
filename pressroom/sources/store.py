"""Versioned table sets with an all-or-nothing commit.

A *table set* is a folder holding several Parquet tables written together,
for example the prepared user and item tables, a training set, or a model.
Each write goes to fresh version folders and is committed by writing a small
manifest last. Readers only see versions whose manifest and tables all
finished their Spark job commit, so a run that stops half-way is never read,
and nothing that already exists is ever deleted or overwritten.

Layout::

    <root>/<table>/v=<version>/part-*.parquet
    <root>/_commits/v=<version>/part-*.json      (one row: version, counts, params)
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import files

COMMITS = "_commits"


@dataclass(frozen=True)
class Commit:
    root: str
    version: str
    counts: dict[str, int]
    params: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}/v={self.version}"


def write_table(df: DataFrame, path: str) -> None:
    """Write one Parquet table to a new folder; any failure raises."""
    df.write.mode("errorifexists").parquet(path)


def commit_tables(
    spark: SparkSession,
    root: str,
    tables: dict[str, DataFrame],
    params: dict | None = None,
    counts: dict[str, int] | None = None,
) -> Commit:
    """Write every table of the set, then the manifest that commits them.

    Counts are taken from the written tables unless given, so the manifest
    describes exactly what is on disk.
    """
    root = root.rstrip("/")
    version = files.new_version()
    written = {}
    for name, df in tables.items():
        path = f"{root}/{name}/v={version}"
        write_table(df, path)
        written[name] = path
    if counts is None:
        counts = {name: spark.read.parquet(path).count() for name, path in written.items()}
    manifest = spark.createDataFrame(
        [(version, json.dumps(counts, sort_keys=True), json.dumps(params or {}, sort_keys=True))],
        "version string, counts string, params string",
    )
    manifest.coalesce(1).write.mode("errorifexists").json(f"{root}/{COMMITS}/v={version}")
    return Commit(root, version, dict(counts), dict(params or {}))


def commits(spark: SparkSession, root: str) -> list[Commit]:
    """All committed versions of a table set, oldest first."""
    root = root.rstrip("/")
    done = [path.rsplit("/", 1)[0] for path in files.glob_matches(spark, f"{root}/{COMMITS}/v=*/_SUCCESS")]
    if not done:
        return []
    rows = spark.read.schema("version string, counts string, params string").json(done).collect()
    return sorted((Commit(root, r.version, json.loads(r.counts), json.loads(r.params)) for r in rows), key=lambda c: c.version)


def latest_usable(
    spark: SparkSession,
    root: str,
    names: list[str],
    params: dict | None = None,
    match: Callable[[dict], bool] | None = None,
) -> Commit | None:
    """The newest commit whose tables all load with their recorded, non-zero row counts.

    When ``params`` is given, only commits made with equal parameters count,
    so a table set built from other inputs is never reused; ``match`` is a
    looser test on the recorded parameters. Both are checked on the manifest
    before any table is read.
    """
    for commit in reversed(commits(spark, root)):
        if params is not None and commit.params != params:
            continue
        if match is not None and not match(commit.params):
            continue
        if _usable(spark, commit, names):
            return commit
    return None


def _usable(spark: SparkSession, commit: Commit, names: list[str]) -> bool:
    """Every table finished its commit and holds its recorded row count.

    All counts come from one Spark job over the tables' Parquet footers (no
    column is read), not one job per table.
    """
    expected = {name: commit.counts.get(name) for name in names}
    if not all(expected.values()):
        return False
    if not all(files.is_committed(spark, commit.path(name)) for name in names):
        return False
    try:
        tagged = [spark.read.parquet(commit.path(name)).select(F.lit(name).alias("table")) for name in names]
        rows = reduce(DataFrame.unionByName, tagged).groupBy("table").count().collect()
    except Exception:
        return False
    found = {row["table"]: row["count"] for row in rows}
    return all(found.get(name) == count for name, count in expected.items())


def read(spark: SparkSession, commit: Commit, name: str) -> DataFrame:
    return spark.read.parquet(commit.path(name))
