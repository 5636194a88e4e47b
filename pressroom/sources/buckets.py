"""Tables kept in buckets, of which a merge rewrites only the ones it changes.

Each commit writes its changed buckets to new folders and then one manifest
that names, for every table and bucket, the version that holds it. Tables
written together change together: a run that stops before its manifest leaves
nothing that anyone reads. Nothing is overwritten or deleted.

Layout::

    <root>/<table>/v=<version>/bucket=<bucket>/part-*.parquet
    <root>/_commits/v=<version>/part-*.parquet   (table, bucket, version)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import files

COMMITS = "_commits"
MANIFEST = "table string, bucket string, version string"


def _manifest(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """(table, bucket) to version, by the newest finished commit."""
    done = files.glob_matches(spark, f"{root}/{COMMITS}/v=*/_SUCCESS")
    if not done:
        return {}
    rows = spark.read.schema(MANIFEST).parquet(max(done).rsplit("/", 1)[0]).collect()
    return {(r.table, r.bucket): r.version for r in rows}


def read(spark: SparkSession, root: str, table: str, schema: str, only: list[str] | None = None) -> DataFrame:
    """The committed rows of a table, or of the buckets ``only``; no rows where there is none."""
    wanted = None if only is None else set(only)
    paths = [
        f"{root}/{table}/v={version}/bucket={bucket}"
        for (name, bucket), version in _manifest(spark, root).items() if name == table and (wanted is None or bucket in wanted)
    ]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def replace_buckets(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> None:
    """Commit new contents for the buckets that occur in each table's ``bucket`` column; others stay as they are.

    Rows are gathered by bucket before writing, so a bucket has few files."""
    version, current = files.new_version(), _manifest(spark, root)
    for name, rows in tables.items():
        path = f"{root}/{name}/v={version}"
        rows.repartition("bucket").write.partitionBy("bucket").parquet(path)
        written = [child.split("=", 1)[1] for child in files.list_children(spark, path) if child.startswith("bucket=")]
        current |= {(name, bucket): version for bucket in written}
    manifest = spark.createDataFrame([(*key, held_by) for key, held_by in current.items()], MANIFEST)
    manifest.coalesce(1).write.parquet(f"{root}/{COMMITS}/v={version}")
