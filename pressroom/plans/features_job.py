"""Indexes, content features and training sets, from the raw tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, quality, related, sampling, signals
from ..operators.frames import side_by_side
from .context import Inputs


def index_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).user_index


def index_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).item_index


def resolve_seen_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).seen


def tokenize_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).tokens


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).vocabulary


def article_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).tfidf


def article_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).vectors


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every dated article the five others closest to it in content."""
    return related.related_articles(Inputs(spark, tables_dir).tfidf)


def feature_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return features.feature_quality(inp.dated, inp.vocabulary, inp.vectors)


def mapping_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and articles indexed, users with and without a resolvable history."""
    inp = Inputs(spark, tables_dir)
    return mapping_summary(inp)


def mapping_summary(inp: Inputs) -> DataFrame:
    resolved = inp.seen.select("user_id").distinct()
    with_history = (
        inp.clean_logs.where(F.col("user_id").isNotNull() & F.col("history").isNotNull()).select("user_id").distinct()
    )
    unresolved = with_history.join(resolved, "user_id", "left_anti")
    frames = [
        inp.user_index.agg(F.count(F.lit(1)).alias("n_users_indexed")),
        inp.item_index.agg(F.count(F.lit(1)).alias("n_items_indexed")),
        resolved.agg(F.count(F.lit(1)).alias("n_users_resolved")),
        unresolved.agg(F.count(F.lit(1)).alias("n_users_unresolved")),
    ]
    return side_by_side(*frames).withColumn("passed", F.col("n_users_resolved") > 0)


def reader_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return signals.reader_popularity(inp.item_index, inp.seen).select("item_id", "item_idx", "n_readers", "popularity")


def sample_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).positives


def sample_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).negatives


def build_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).examples


def cap_training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return sampling.cap_examples(inp.positives.unionByName(inp.negatives), inp.sampling)


def split_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).labelled.select("user_idx", "item_idx", "label", "split")


def example_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    inp = Inputs(spark, tables_dir)
    return sampling.example_stats(inp.examples, inp.user_index, inp.item_index)


def training_checks(inp: Inputs) -> None:
    """Stop training with an error when inputs, id mapping or examples are unusable."""
    quality.require_passed(quality.training_input_check(inp.clean_logs, inp.dated), "training input check")
    quality.require_passed(mapping_summary(inp), "id mapping check")
    quality.require_passed(sampling.example_stats(inp.examples, inp.user_index, inp.item_index), "example check")
