"""Where jobs keep the tables they write between steps.

Jobs that must survive a lost executor or a restart write their intermediate
tables under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .files import new_version


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; an error when it names none.

    The configured folder (``spark.checkpoint.dir``) is preferred over the
    per-application subfolder Spark creates inside it, so a restarted
    application finds what an earlier run left behind."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return str(root).rstrip("/")


def job_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """A folder for one job. With ``key`` the folder is stable, so a restart finds it;
    without one every call gets a fresh folder."""
    return f"{checkpoint_root(spark)}/pressroom/{job}/{key or new_version()}"
