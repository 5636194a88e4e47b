"""Serving signals and the cold-start list, from the raw tables of a folder.

Each function takes a session and the folder holding the raw tables
(``<dir>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ranking, signals
from ..sources import files, store
from ..sources.workspace import job_folder
from .context import Inputs


def view_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views per article id over all reading histories, min-max scaled."""
    return Inputs(spark, tables_dir).popularity


def recency_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-function recency of every dated article as of 2026-07-01."""
    inp = Inputs(spark, tables_dir)
    return signals.recency_tiers(inp.dated_times, inp.as_of)


def recency_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age label (last week, last month, older) of every dated article."""
    return Inputs(spark, tables_dir).labels


def rankable_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles that can be recommended: dated and read at least once."""
    return Inputs(spark, tables_dir).rankable


def stored_signals(inp: Inputs, root: str | None = None) -> DataFrame:
    """Popularity, publication time and recency of every article id, from the stored table.

    The table is written when none was made from the same logs, articles and parameters."""
    spark = inp.spark
    root = root or job_folder(spark, "ranking_signals", key=hashlib.sha256(inp.tables_dir.encode()).hexdigest()[:32])
    sources = [inp.tables.path(name) for name in ("reading_logs", "articles")]
    params = {"inputs": files.fingerprint(spark, sources), "prepare": inp.params.as_dict(), "as_of": str(inp.as_of)}
    commit = store.latest_usable(spark, root, ["signals"], params=params)
    if commit is None:
        table = signals.ranking_signals(inp.dated_times, inp.popularity, inp.as_of)
        commit = store.commit_tables(spark, root, {"signals": table}, params=params)
    return store.read(spark, commit, "signals")


def ranking_inputs(spark: SparkSession, tables_dir: str) -> Inputs:
    """Inputs whose rankable articles come from the stored signals, so that ranking scans no reading logs for them."""
    inp = Inputs(spark, tables_dir)
    rankable = stored_signals(inp).where(F.col("popularity").isNotNull() & F.col("published_at").isNotNull())
    inp.rankable = rankable.select("item_id", "n_views", "popularity", "published_at", "recency")
    return inp


def load_ranking_signals(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Start-up job of the ranking side: make sure that the signals table is up to date, and return it."""
    return stored_signals(Inputs(spark, tables_dir), out_root)


def system_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health summary of the serving signals."""
    inp = Inputs(spark, tables_dir)
    return signals.signal_health(signals.ranking_signals(inp.dated_times, inp.popularity, inp.as_of))


def minmax_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication time min-max scaled over the current catalogue."""
    from ..operators import catalogue

    current = catalogue.current_determined(Inputs(spark, tables_dir).clean_articles, "issued_at", ["published_at"])
    return signals.minmax_recency(current)


def cold_start_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five articles every new user sees."""
    return ranking.cold_start_recommendations(Inputs(spark, tables_dir).rankable, k)


def explain_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cold-start list in display form, with weights, date text and age label."""
    inp = Inputs(spark, tables_dir)
    return ranking.explain_recommendations(ranking.cold_start_recommendations(inp.rankable), inp.labels)
