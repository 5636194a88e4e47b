"""Lazily built DataFrames shared by the jobs of one input folder.

``Inputs`` names every intermediate table once (cleaned logs, current
catalogue, interactions, signals, indexes, ...). Each property only builds a
logical plan; nothing runs until a job asks for rows, and Catalyst prunes
the columns and pushes filters down to the Parquet scans of whatever a job
actually uses.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalogue, features, indexing, interactions, prepare, sampling, signals
from ..operators.prepare import PrepareParams
from ..operators.sampling import SamplingParams
from ..sources.raw import Tables
from ..sources.shipping import ship_package


class Inputs:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        as_of: datetime = signals.AS_OF,
        params: PrepareParams = PrepareParams(),
        sampling_params: SamplingParams = SamplingParams(),
    ):
        self.spark = spark
        ship_package(spark)
        self.tables_dir = tables_dir.rstrip("/")
        self.tables = Tables(spark, tables_dir)
        self.as_of = as_of
        self.params = params
        self.sampling = sampling_params

    # -- raw -------------------------------------------------------------
    @cached_property
    def raw_logs(self) -> DataFrame:
        return self.tables.reading_logs()

    @cached_property
    def raw_articles(self) -> DataFrame:
        return self.tables.articles()

    # -- prepared ----------------------------------------------------------
    @cached_property
    def clean_logs(self) -> DataFrame:
        return prepare.clean_reading_logs(self.raw_logs, self.params)

    @cached_property
    def clean_articles(self) -> DataFrame:
        return prepare.clean_articles(self.raw_articles, self.params)

    @cached_property
    def current(self) -> DataFrame:
        return catalogue.upsert_articles(self.clean_articles)

    @cached_property
    def dated(self) -> DataFrame:
        """Dated catalogue with publication time and content text."""
        return catalogue.dated_texts(self.clean_articles)

    @cached_property
    def dated_times(self) -> DataFrame:
        """Dated catalogue with publication time only; reads no text."""
        return catalogue.dated_times(self.clean_articles)

    @cached_property
    def interactions(self) -> DataFrame:
        return interactions.explode_reading_history(self.clean_logs)

    # -- signals -----------------------------------------------------------
    @cached_property
    def popularity(self) -> DataFrame:
        return signals.view_popularity(self.interactions)

    @cached_property
    def rankable(self) -> DataFrame:
        return signals.rankable_articles(self.dated_times, self.popularity, self.as_of)

    @cached_property
    def labels(self) -> DataFrame:
        return signals.recency_labels(self.dated_times, self.as_of)

    # -- indexes and features ----------------------------------------------
    @cached_property
    def stop_terms(self) -> DataFrame:
        return self.tables.stop_terms()

    @cached_property
    def user_index(self) -> DataFrame:
        return indexing.index_users(self.clean_logs)

    @cached_property
    def item_index(self) -> DataFrame:
        return indexing.index_articles(self.dated_times)

    @cached_property
    def seen(self) -> DataFrame:
        return indexing.resolve_seen_items(self.interactions, self.user_index, self.item_index)

    @cached_property
    def tokens(self) -> DataFrame:
        return features.tokenize_articles(self.dated, self.stop_terms)

    @cached_property
    def vocabulary(self) -> DataFrame:
        return features.fit_vocabulary(self.tokens, self.dated)

    @cached_property
    def tfidf(self) -> DataFrame:
        return features.article_tfidf(self.tokens, self.vocabulary)

    @cached_property
    def vectors(self) -> DataFrame:
        return features.article_feature_vectors(self.item_index, self.dated_times, self.tfidf, self.vocabulary)

    # -- training sets -------------------------------------------------------
    @cached_property
    def positives(self) -> DataFrame:
        return sampling.sample_positives(self.seen, self.sampling)

    @cached_property
    def negatives(self) -> DataFrame:
        n_items = self.item_index.select(F.count(F.lit(1))).scalar()
        return sampling.sample_negatives(self.seen, self.positives, n_items, self.sampling)

    @cached_property
    def examples(self) -> DataFrame:
        return sampling.build_examples(self.positives, self.negatives, self.vectors)

    @cached_property
    def labelled(self) -> DataFrame:
        """Training pairs with label and split, without content vectors."""
        return sampling.split_examples(self.positives.unionByName(self.negatives), self.sampling)

    @cached_property
    def split(self) -> DataFrame:
        return self.labelled.join(self.vectors.select("item_idx", "features"), "item_idx")

    # -- materialisation -------------------------------------------------------
    def materialize(self, folder: str, names: list[str]) -> None:
        """Write the named tables under ``folder`` and use the written copies from
        now on. Later tables built from them read the files instead of
        recomputing the lineage, and a lost executor recomputes from here."""
        for name in names:
            path = f"{folder}/{name}"
            getattr(self, name).write.parquet(path)
            self.__dict__[name] = self.spark.read.parquet(path)
