"""The preparation job and its checks, from the raw tables of a folder.

``prepare_reading_data`` reads the raw logs and catalogue, cleans both,
writes the prepared user and item tables as one committed table set and
returns the run manifest. ``resume_prepared_data`` is the restart entry: it
reuses a complete earlier commit and rebuilds otherwise.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogue, interactions, prepare, quality
from ..sources import files, raw, store
from ..sources.workspace import job_folder
from .context import Inputs

PREPARED_TABLES = ["users", "items"]

LOG = logging.getLogger(__name__)


def clean_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed catalogue rows, one per export row."""
    return Inputs(spark, tables_dir).clean_articles


def clean_reading_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reading-log rows, one per raw row."""
    return Inputs(spark, tables_dir).clean_logs


def clean_logs_in_table_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reading logs, every history read in the one encoding found for the whole table."""
    inp = Inputs(spark, tables_dir)
    return prepare.clean_logs_in_table_format(inp.raw_logs, inp.params)


def detect_history_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table-wide list encoding of the history column; fails when none parses."""
    return prepare.detect_history_format(Inputs(spark, tables_dir).raw_logs)


def explode_reading_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per history entry: the interactions fact table."""
    return Inputs(spark, tables_dir).interactions


def merge_user_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading record per user over all of their log rows."""
    return interactions.merge_user_histories(Inputs(spark, tables_dir).clean_logs)


def upsert_articles(spark: SparkSession, tables_dir: str, catalogue_root: str | None = None) -> DataFrame:
    """Merge the catalogue export into the catalogue table and return the current catalogue.

    The table is kept for the folder of input tables: a later export is merged into what earlier ones left."""
    inp = Inputs(spark, tables_dir)
    root = catalogue_root or job_folder(spark, "catalogue", key=hashlib.sha256(inp.tables_dir.encode()).hexdigest()[:32])
    catalogue.merge_catalogue_batch(spark, root, inp.clean_articles)
    return catalogue.current_catalogue(spark, root, inp.clean_articles.schema)


def duplicate_article_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article ids exported more than once."""
    return catalogue.duplicate_article_ids(Inputs(spark, tables_dir).clean_articles)


def view_time_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.view_time_spans(Inputs(spark, tables_dir).clean_logs)


def view_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.view_time_stats(Inputs(spark, tables_dir).clean_logs)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and blank values per column of the raw logs and catalogue."""
    inp = Inputs(spark, tables_dir)
    return quality.null_counts({"reading_logs": inp.raw_logs, "articles": inp.raw_articles})


def misaligned_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.misaligned_histories(Inputs(spark, tables_dir).clean_logs)


def orphan_history_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return quality.orphan_history_items(inp.interactions, inp.clean_articles)


def orphan_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return quality.orphan_sample(quality.orphan_history_items(inp.interactions, inp.clean_articles))


def history_catalogue_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return quality.history_catalogue_overlap(inp.interactions, inp.dated_times)


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return quality.history_coverage(quality.history_catalogue_overlap(inp.interactions, inp.dated_times))


def validate_prepared_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each validation check with its bad-row count; checks that fail are logged as warnings, not raised."""
    inp = Inputs(spark, tables_dir)
    checks = quality.validate_prepared(
        inp.clean_logs,
        inp.clean_articles,
        quality.misaligned_histories(inp.clean_logs),
        quality.orphan_history_items(inp.interactions, inp.clean_articles),
    )
    rows = checks.collect()
    for row in rows:
        if not row["passed"]:
            LOG.warning("prepared data: check %s fails for %d rows", row["check"], row["n_bad"])
    return spark.createDataFrame(rows, checks.schema)


def profile_prepared_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return quality.profile_prepared(inp.clean_logs, inp.clean_articles)


def training_input_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return quality.training_input_check(inp.clean_logs, inp.dated)


# -- the preparation job -------------------------------------------------------

def run_manifest(raw_logs: DataFrame, users: DataFrame, raw_articles: DataFrame, items: DataFrame,
                 params: prepare.PrepareParams) -> DataFrame:
    """Counts of one preparation run, with its parameters, as one row."""
    from ..operators.frames import side_by_side

    logs = raw_logs.agg(
        F.count(F.lit(1)).alias("n_log_rows"), F.count_if(F.col("history").isNull()).alias("n_null_history")
    )
    clean = users.agg(
        F.count_if(F.coalesce(F.size("history"), F.lit(0)) > 0).alias("n_with_history"),
        F.count_if(F.size("view_times") > 0).alias("n_with_view_times"),
    )
    arts = raw_articles.agg(F.count(F.lit(1)).alias("n_article_rows"))
    dated = items.agg(F.count_if(F.col("published_at").isNotNull()).alias("n_dated_articles"))
    return side_by_side(logs, clean, arts, dated).select(
        "*",
        F.lit(params.min_year).alias("min_year"),
        F.lit(params.max_year).alias("max_year"),
        F.lit(params.max_view_times).alias("max_view_times"),
    )


def _inputs_of(spark: SparkSession, logs_path: str, articles_path: str, params: prepare.PrepareParams) -> dict:
    """What a prepared table set depends on; replaced input files change it."""
    return {**params.as_dict(), "logs": logs_path, "articles": articles_path,
            "inputs": files.fingerprint(spark, [logs_path, articles_path])}


def prepare_tables(
    spark: SparkSession,
    logs_path: str,
    articles_path: str,
    out_root: str,
    fmt: str = "parquet",
    params: prepare.PrepareParams = prepare.PrepareParams(),
) -> tuple[store.Commit, DataFrame]:
    """Read raw inputs (fixed all-text schemas; a path that matches no file is an
    error), clean them, and commit the prepared user and item tables with a
    manifest. Returns the commit and the manifest row."""
    raw_logs = raw.read_reading_logs(spark, logs_path, fmt)
    raw_articles = raw.read_articles(spark, articles_path, fmt)
    users = prepare.clean_reading_logs(raw_logs, params)
    items = prepare.clean_articles(raw_articles, params)
    manifest = run_manifest(raw_logs, users, raw_articles, items, params)
    m = manifest.first().asDict()
    inputs = _inputs_of(spark, logs_path, articles_path, params)
    commit = store.commit_tables(
        spark,
        out_root,
        {"users": users, "items": items},
        params={**inputs, "manifest": m},
    )
    return commit, manifest


def prepare_reading_data(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Whole preparation job: clean, write both prepared tables, return the manifest row."""
    t = raw.Tables(spark, tables_dir)
    root = out_root or job_folder(spark, "prepared")
    commit, _ = prepare_tables(spark, t.path("reading_logs"), t.path("articles"), root)
    m = commit.params["manifest"]
    schema = (
        "n_log_rows bigint, n_null_history bigint, n_with_history bigint, n_with_view_times bigint, "
        "n_article_rows bigint, n_dated_articles bigint, min_year int, max_year int, max_view_times int"
    )
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(m[c] for c in cols)], schema)


def prepare_or_reuse(
    spark: SparkSession, logs_path: str, articles_path: str, root: str, fmt: str = "parquet",
    params: prepare.PrepareParams = prepare.PrepareParams(),
) -> store.Commit:
    """Reuse the newest complete commit under ``root`` that was made from the same input
    files with the same parameters (both tables present, loading, non-empty and with
    their recorded counts); otherwise rebuild and commit anew.
    A half-written run has no commit manifest, so it is never reused."""
    wanted = _inputs_of(spark, logs_path, articles_path, params)
    commit = store.latest_usable(spark, root, PREPARED_TABLES, match=lambda p: wanted.items() <= p.items())
    if commit is not None:
        return commit
    commit, _ = prepare_tables(spark, logs_path, articles_path, root, fmt, params)
    return commit


def resume_prepared_data(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Restart entry: the prepared user rows, reused when complete, else rebuilt."""
    t = raw.Tables(spark, tables_dir)
    root = out_root or job_folder(spark, "prepared", key=_folder_key(tables_dir))
    commit = prepare_or_reuse(spark, t.path("reading_logs"), t.path("articles"), root)
    return store.read(spark, commit, "users").select(*prepare.CLEAN_LOG_COLUMNS)


def _folder_key(path: str) -> str:
    import hashlib

    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]
