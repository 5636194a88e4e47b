"""Mixing sources to target weights, to the word.

Each source gets a word budget by its weight. Its documents are put in a fixed
random order; whole passes over the source are taken while the budget allows,
and the last pass stops at the exact word where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import corpus_table, keep

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_PASSES = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE, passes: float = MAX_PASSES) -> DataFrame:
    """(source, size) per document to (source, source_size, target).

    Sources in code-point order, null last, get the weights in turn. Together
    they share ``share`` of all words; no target exceeds ``passes`` times its
    source, and what that leaves over goes to the others by weight. Raising all
    targets together by weight, the sources that reach their limit first are
    those with the least limit per unit of weight; the level where the shares
    add up is the first, in that order, that its source's limit allows. One row per source enters
    these sums, not one per document.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limited = sources.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * passes).alias("most"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy(F.lit(1))
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * share - full) / open_weight
    levels = limited.withColumn("level", level)
    below = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    return levels.withColumn("reached", F.min(below).over(every)["level"]).select(
        "source", "source_size",
        F.coalesce(F.least(F.col("reached") * F.col("weight"), F.col("most")), F.col("most")).alias("target"),
    )


def words_in(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _order(seed: int) -> Column:
    """The fixed random order in which a source's documents are taken."""
    return F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))


def _taken(docs: DataFrame, seed: int) -> DataFrame:
    """Per row its key in the order, ``whole`` passes over its source and the words ``last`` taken in the pass after them."""
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), words_in(F.col("text")).alias("size")
    )
    order = ["source", "key", "doc_id", "size"]
    ranged = keep(sizes.withColumn("key", _order(seed)).repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranged")
    targets = keep(source_targets(ranged), "targets")
    parts = ranged.groupBy("source", "part").agg(F.sum("size").alias("in_part"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = parts.select("source", "part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("earlier"))
    same = lambda one, other: one["source"].eqNullSafe(other["source"])
    known = keep(earlier.join(targets, same(earlier, targets)).select(earlier["source"], "part", "earlier", "source_size", "target"), "known")
    within = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.withColumn("through", F.sum("size").over(within))
    joined = rows.join(known, same(rows, known) & (rows["part"] == known["part"])).select(
        "key", "doc_id", rows["source"], "size", "source_size", "target", (F.col("earlier") + F.col("through") - F.col("size")).alias("position")
    )
    budget = F.floor(F.col("target") + 1e-6)
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    last = F.greatest(F.lit(0), F.least("size", budget - whole * F.col("source_size") - F.col("position")))
    return joined.withColumn("whole", whole.cast("long")).withColumn("last", last.cast("long"))


def mix_sources(docs: DataFrame, seed: int = 17) -> DataFrame:
    """(doc_id, source, text) to (doc_id, source, size, source_size, target, taken), one row per input row.

    ``taken`` counts the words the mix takes from a document, repeats
    included. The order within a source depends on the seed and doc_id only,
    so reruns agree. Rows are range-sorted by source and order, which splits a
    large source over many tasks; each task's word total is added up across
    tasks. Null texts have no words; null sources are one source; repeated
    rows count each; an empty table gives no rows.
    """
    taken = F.col("whole") * F.col("size") + F.col("last")
    return _taken(docs, seed).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: each row of ``docs`` once per pass that takes it, the last text of a source cut where the budget ends.

    All documents of a source up to one place in its order are taken in the
    last pass, so that place alone is joined to the documents and no text is
    moved. Documents without words are not taken. Exact repeats of the row at
    that place are cut alike.
    """
    here = F.struct(F.col("key"), F.col("doc_id"), F.col("size"))
    ends = _taken(docs, seed).groupBy("source", "whole").agg(F.max(F.when(F.col("last") > 0, F.struct(here.alias("at"), "last"))).alias("end"))
    ends = keep(ends.withColumnRenamed("source", "of"), "ends")
    sized = docs.withColumn("key", _order(seed)).withColumn("size", words_in(F.col("text"))).where("size > 0")
    rows = sized.join(ends, F.col("source").cast("string").eqNullSafe(F.col("of")))
    place = F.struct(F.col("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("size"))
    passes = F.col("whole") + F.when(place <= F.col("end.at"), 1).otherwise(0)
    rows = rows.where(passes > 0).withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), passes)))
    first = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), F.col("end.last").cast("string"), F.lit("}+"))
    cut = (F.col("nth") > F.col("whole")) & (place == F.col("end.at")) & (F.col("end.last") < F.col("size"))
    return rows.withColumn("text", F.when(cut, F.regexp_substr("text", first)).otherwise(F.col("text"))).select(*docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    return mix_sources(corpus_table(spark, tables_dir, "documents")).drop("source")
