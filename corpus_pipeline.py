"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, one document of each group of near copies stays,
personal data is replaced by its kind, sources are mixed to their target
weights, and the resulting texts are packed. Each stage reads what the one
before it has written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import mixing, near_copies, packing, personal_data, quality_classifier
from pressroom.llm.tables import corpus_table, intermediate_tables, keep
from pressroom.sources.workspace import job_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the compression classifier accepts."""
    model = quality_classifier.train_quality_model(docs, corpus_table(spark, sf_dir, "labels"))
    scored = quality_classifier.score_texts(docs.select(*COLUMNS), model)
    return scored.where(F.col("score") >= quality_classifier.ACCEPT).select(*COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: that with the smallest doc_id, whether or not ids repeat.

    Rows are told apart by their ids; only where an id repeats or is missing do all rows get new keys first."""
    rows = docs.select(*COLUMNS).withColumn("row", F.col("doc_id").cast("long"))
    if rows.groupBy("row").count().where("row is null or count > 1").take(1):
        rows = keep(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = keep(near_copies.near_copy_groups(rows.select(F.col("row").alias("doc_id"), "text")), "groups")
    members = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = members.groupBy("component_id").agg(first).select("first.row")
    dropped = keep(members.select("row").join(kept, "row", "left_anti"), "dropped")
    return rows.join(dropped, "row", "left_anti").select(*COLUMNS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.with_personal_data(docs.select(*COLUMNS), personal_data.train_span_classifier(docs))
    hidden = found.withColumn("text", personal_data.redacted(F.col("text"), F.col("all_spans")))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per pass in which the mix takes a document; the last one taken from a source may end early."""
    return mixing.mixed_texts(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in the training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("source mix", mix_to_targets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and read again.

    The tables that a stage writes on its way are deleted once its result is written."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = job_folder(spark, f"llm-stage-{name.replace(' ', '-')}")
        with intermediate_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.option("compression", "zstd").parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
