"""Approximate nearest neighbours over learned partitions.

A router fitted on a bounded sample gives every vector the part where its
neighbours most likely lie. A query visits its most likely parts only and is
compared there with every vector. Equal vectors are stored once, with their
smallest ids.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from .graph_partitions import Router, fit_router
from .tables import corpus_table, keep

RESULTS = 10
RECALL = 0.96
ROWS_A_PART, MIN_PARTS, MAX_PARTS = 2048, 16, 256
SAMPLE_ROWS_A_PART = 128
CHUNK_ROWS = 8192
QUERY_EVERY = 100
ELSEWHERE = -1


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, empty, zero or hold null or non-finite components."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return rows.where("vec_id is not null and size(embedding) > 0").where(F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0))


def _fitter(parts: int, recall: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        router = fit_router(np.stack(sample.sort_values("order")["embedding"].to_list()), parts, recall)
        return pd.DataFrame({"parts": [router.weights.shape[1]], "probes": [router.probes], "weights": [router.weights.ravel()]})

    return fit


def _routed(router: Router, length: int, probes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Adds ``visited``: the most likely parts; vectors of another length than the router's stay together, apart from the parts."""

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            visited = np.full((len(batch), probes), ELSEWHERE)
            known = (batch["embedding"].map(len) == length).to_numpy()
            if known.any():
                visited[known] = router.parts(np.stack(batch["embedding"][known].to_list()), probes)
            yield batch.assign(visited=[row if k else row[:1] for row, k in zip(visited, known)])

    return route


def _searcher(count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """For each query the ``count`` nearest ids among the stored vectors of one part."""
        found = [pd.DataFrame({"query": [], "vec_id": [], "score": []})]
        if len(stored) and len(asked):
            rows, sizes = np.stack(stored["embedding"].to_list()), stored["ids"].map(len).to_numpy()
            ids, first, squares = np.concatenate(stored["ids"].to_list()), np.cumsum(sizes) - sizes, (rows * rows).sum(axis=1)
            for at in range(0, len(asked), 256):
                some = asked.iloc[at : at + 256]
                queries = np.stack(some["embedding"].to_list())
                own = (queries * queries).sum(axis=1, keepdims=True)
                rough = own + squares - 2 * queries @ rows.T
                last = min(count, len(rows)) - 1
                most = np.partition(rough, last, axis=1)[:, last : last + 1] + 1e-12 * (own + squares.max())
                query, row = np.nonzero(~(rough > most))  # exact distances decide among these
                exact = np.sqrt(((queries[query] - rows[row]) ** 2).sum(axis=1))
                times = sizes[row]
                each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                query, exact, vec_id = np.repeat(query, times), np.repeat(exact, times), ids[np.repeat(first[row], times) + each]
                order = np.lexsort((vec_id, exact, query))
                query, exact, vec_id = query[order], exact[order], vec_id[order]
                kept = np.arange(len(query)) - np.searchsorted(query, query) < count
                found.append(pd.DataFrame({"query": some["query"].to_numpy()[query[kept]], "vec_id": vec_id[kept], "score": exact[kept]}))
        return pd.concat(found[1:] or found)

    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, results: int = RESULTS, recall: float = RECALL) -> DataFrame:
    """For each row of ``queries`` its nearest rows of ``vectors`` by Euclidean distance: (query_id, rank, vec_id, score).

    Both hold (vec_id, embedding). A query never finds its own id. Of equally
    near vectors those with smaller ids come first; ``score`` is the exact
    distance in double precision. Vectors that are null, empty, zero or hold
    null or non-finite components take no part, and only vectors of equal
    length are compared. The index covers every vector; its router is fitted
    on at most ``MAX_PARTS * SAMPLE_ROWS_A_PART`` of them, those with the
    smallest hashes, and sends queries to as many parts as ``recall`` of the
    sample's neighbours need. Repeated rows are found as often as they occur,
    up to ``results`` times. Empty tables give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = usable_vectors(vectors)
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = usable.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= results + 1)
    stored = keep(smallest.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    lengths = stored.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").take(1)
    if not lengths:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    length, rows = lengths[0]
    parts = min(MAX_PARTS, max(MIN_PARTS, rows // ROWS_A_PART))
    order = F.xxhash64(F.get("ids", F.lit(0)))
    sample = stored.where(F.size("embedding") == length).select(order.alias("order"), "embedding").orderBy("order").limit(parts * SAMPLE_ROWS_A_PART)
    fitted = sample.groupBy(F.size("embedding")).applyInPandas(_fitter(parts, recall), "parts int, probes int, weights array<double>").first()
    router = Router(np.reshape(fitted["weights"], (-1, fitted["parts"])), fitted["probes"])

    placed = stored.mapInPandas(_routed(router, length, 1), "embedding array<double>, ids array<long>, visited array<int>")
    placed = keep(placed.select("embedding", "ids", F.size("embedding").alias("length"), F.get("visited", F.lit(0)).alias("part")), "placed-vectors")
    chunks = keep(placed.groupBy("length", "part").agg(F.ceil(F.count("*") / CHUNK_ROWS).cast("int").alias("chunks")), "part-sizes")
    placed = placed.join(chunks, ["length", "part"]).withColumn("chunk", F.pmod(F.xxhash64("embedding"), "chunks").cast("int")).drop("chunks")

    asked = usable_vectors(queries)
    different = keep(asked.groupBy("embedding").agg(F.min("vec_id").alias("query")), "distinct-queries")
    sent = different.mapInPandas(_routed(router, length, router.probes), "embedding array<double>, query long, visited array<int>")
    sent = sent.select("embedding", "query", F.size("embedding").alias("length"), F.explode("visited").alias("part")).join(chunks, ["length", "part"])
    sent = sent.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks")
    place = ["length", "part", "chunk"]
    found = placed.groupBy(*place).cogroup(sent.groupBy(*place)).applyInPandas(_searcher(results + 1), "query long, vec_id long, score double")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    found = keep(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= results + 1).drop("rank"), "found")

    each = asked.join(different, "embedding").select(F.col("vec_id").alias("query_id"), "query")
    others = each.join(found, "query").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= results)


def nearest_to_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every row whose id is divisible by 100."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
