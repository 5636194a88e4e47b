"""File-system checks through the cluster's Hadoop file system.

Paths may be local, HDFS or object-store URIs; everything goes through the
Hadoop ``FileSystem`` of the active session, so the same code runs on a laptop
and on a cluster.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def glob_matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob, sorted; empty when nothing matches."""
    fs, hpath = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(hpath)
    if statuses is None:
        return []
    return sorted(str(s.getPath().toString()) for s in statuses)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def require_matches(spark: SparkSession, pattern: str) -> list[str]:
    matches = glob_matches(spark, pattern)
    if not matches:
        raise FileNotFoundError(f"no input file matches {pattern!r}")
    return matches


def is_committed(spark: SparkSession, table_path: str) -> bool:
    """True when a Spark write to ``table_path`` finished its job commit."""
    return exists(spark, f"{table_path.rstrip('/')}/_SUCCESS")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def new_version() -> str:
    """A sortable, unique version name: UTC time to the microsecond plus a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the files under ``paths`` (names, sizes, modification times), so a
    cache built from other or changed inputs is never taken for this one."""
    import hashlib

    digest = hashlib.sha256()
    for path in sorted(paths):
        fs, hpath = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:missing".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for e in sorted(entries):
            digest.update(e.encode())
    return digest.hexdigest()[:32]
