"""k-means over wide vectors with both vectors and centroids cut into blocks of columns.

No task holds a whole vector or a whole centroid. Vectors lie in groups of
rows, each group as one array per column block. A round has three steps: tasks
measure exact squared distances within their block, one addition per group of
rows joins the blocks and takes the nearest centroid, and every block then
averages its own columns. Between the steps only distances and cluster numbers
travel; the vectors stay in a table bucketed by group. All arithmetic is on
whole numbers, so a result depends neither on the order nor on the number of
tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.sources.files import new_version
from pressroom.sources.shipping import ship_package
from pressroom.sources.workspace import job_folder

from .tables import corpus_table, keep

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
BLOCK_COLUMNS = 16
GROUP_ROWS = 4096
SLICES = "grp long, block int, vec_ids array<long>, cells binary"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """(vec_id, embedding) to (vec_id, values): each component times ``scale``, rounded down to a whole number.

    Left out are vectors of another length, with null or non-finite
    components, or with one so large that a squared distance might not fit 64 bits.
    """
    most = math.isqrt((2**63 - 1) // (4 * dimensions))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * scale < most))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    kept = rows.where(F.size("embedding") == dimensions).where(usable)
    return kept.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale)).alias("values"))


def _slicer(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = 0
        for batch in batches:
            for at in range(0, len(batch), GROUP_ROWS):
                part = batch.iloc[at : at + GROUP_ROWS]
                rows = np.stack(part["values"].to_list()).astype("<i4")
                grp = (int(part["part"].iat[0]) << 32) + groups
                groups += 1
                blocks = range(-(-rows.shape[1] // width))
                yield pd.DataFrame({
                    "grp": grp,
                    "block": list(blocks),
                    "vec_ids": [part["vec_id"].to_numpy() if b == 0 else None for b in blocks],
                    "cells": [rows[:, b * width : (b + 1) * width].tobytes() for b in blocks],
                })

    return cut


def _cells(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, dtype="<i4").reshape(-1, columns).astype(np.int64)


def _partial_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Squared distances of each slice of rows to each slice of a centroid, centroid by centroid."""
    for batch in batches:
        sums = []
        for data, values, columns in zip(batch["cells"], batch["centroids"], batch["columns"]):
            rows = _cells(data, columns)
            sums.append(np.concatenate([((rows - c) ** 2).sum(axis=1) for c in np.reshape(values, (-1, columns))]).tobytes())
        yield pd.DataFrame({"grp": batch["grp"], "clusters": [len(v) // c for v, c in zip(batch["centroids"], batch["columns"])], "distances": sums})


def _nearest(blocks: pd.DataFrame) -> pd.DataFrame:
    """Add the blocks of one group of rows and take each row's nearest centroid, the first of equally near ones."""
    total = sum(np.frombuffer(data, dtype=np.int64) for data in blocks["distances"]).reshape(blocks["clusters"].iat[0], -1)
    cluster = total.argmin(axis=0)
    return pd.DataFrame({"grp": blocks["grp"].iloc[:1], "cluster": [cluster.astype(np.int32)], "distance": [total.min(axis=0)]})


def _column_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per cluster and column the sum and the number of values that this task has read."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, data, columns, cluster, clusters in zip(*(batch[c] for c in ("block", "cells", "columns", "cluster", "clusters"))):
            sums = total.setdefault(block, np.zeros((clusters, columns + 1), dtype=np.int64))
            rows = _cells(data, columns)
            for k in np.unique(cluster):
                own = rows[cluster == k]
                sums[k, :-1] += own.sum(axis=0)
                sums[k, -1] += len(own)
    for block, sums in total.items():
        cluster, column = (x.ravel() for x in np.indices((len(sums), sums.shape[1] - 1)))
        yield pd.DataFrame({
            "cluster": cluster, "block": block, "column": column, "total": sums[:, :-1].ravel(), "rows": np.repeat(sums[:, -1], sums.shape[1] - 1)
        })


def _assigned(slices: DataFrame, centroids: DataFrame) -> DataFrame:
    """(grp, cluster, distance): for the rows of each group their nearest centroid and its squared distance."""
    cells = F.array_sort(F.collect_list(F.struct("cluster", "column", "value")))
    shares = centroids.groupBy("block").agg(F.transform(cells, lambda c: c.value).alias("centroids"), F.countDistinct("column").cast("int").alias("columns"))
    partial = slices.select("grp", "block", "cells").join(shares, "block").mapInPandas(_partial_distances, "grp long, clusters int, distances binary")
    return partial.groupBy("grp").applyInPandas(_nearest, "grp long, cluster array<int>, distance array<long>")


def _moved(slices: DataFrame, centroids: DataFrame) -> DataFrame:
    """The centroids after one round; each block averages its own columns, empty clusters stay."""
    size = centroids.groupBy("block").agg(F.countDistinct("column").cast("int").alias("columns"), F.countDistinct("cluster").cast("int").alias("clusters"))
    rows = slices.select("grp", "block", "cells").join(_assigned(slices, centroids).select("grp", "cluster"), "grp").join(size, "block")
    sums = rows.mapInPandas(_column_sums, "cluster int, block int, column int, total long, rows long")
    means = sums.groupBy("cluster", "block", "column").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")).where("rows > 0")
    means = means.select("cluster", "block", "column", F.expr("(total - pmod(total, rows)) div rows").alias("mean"))
    return centroids.join(means, ["cluster", "block", "column"], "left").select("cluster", "block", "column", F.coalesce("mean", "value").alias("value"))


def sharded_clusters(vectors: DataFrame, start: DataFrame, rounds: int = ROUNDS, width: int = BLOCK_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Lloyd's algorithm over (vec_id, values) from the centroids ``start`` (cluster, values).

    Returns the vectors as (vec_id, cluster, distance) and the final centroids
    as (cluster, values). All vectors and centroids have the same number of
    whole-numbered components. Repeated rows count as often as they occur. No
    vectors or no centroids give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"slices_{new_version().replace('-', '_')}"
    cut = vectors.withColumn("part", F.spark_partition_id()).mapInPandas(_slicer(width), SLICES)
    stored = cut.repartition(buckets, "grp").write.bucketBy(buckets, "grp").option("path", job_folder(spark, "llm-slices"))
    stored.format("parquet").saveAsTable(table)
    slices = spark.table(table)
    cells = start.select("cluster", F.posexplode("values").alias("at", "value"))
    place = [F.expr(f"cast(at div {width} as int)").alias("block"), F.expr(f"cast(at % {width} as int)").alias("column")]
    centroids = keep(cells.select(F.col("cluster").cast("int").alias("cluster"), *place, F.col("value").cast("long").alias("value")), "centroids")
    for _ in range(rounds):
        centroids = keep(_moved(slices, centroids), "centroids")
    members = slices.where("block = 0").select("grp", "vec_ids").join(_assigned(slices, centroids), "grp")
    rows = keep(members.select(F.inline(F.arrays_zip(F.col("vec_ids").alias("vec_id"), "cluster", "distance"))), "clusters")
    spark.sql(f"DROP TABLE {table}")
    ordered = F.array_sort(F.collect_list(F.struct("block", "column", "value")))
    return rows, centroids.groupBy("cluster").agg(F.transform(ordered, lambda c: c.value).alias("values"))


def hashed_start(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 3) -> DataFrame:
    """The vectors with the smallest hashes of ``seed`` and vec_id as centroids 0, 1, ...; fewer if there are fewer."""
    hashed = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "values")
    first = hashed.orderBy("hash", "values").limit(clusters)
    return first.select((F.row_number().over(Window.orderBy("hash", "values")) - 1).alias("cluster"), "values")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector with its cluster, its distance, the sums of distances and a digest of its centroid."""
    vectors = whole_vectors(corpus_table(spark, tables_dir, "embeddings"))
    rows, centroids = sharded_clusters(vectors, hashed_start(vectors))
    digest = F.sha2(F.concat_ws(",", F.transform("values", lambda v: v.cast("string"))), 256)
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # one row per cluster
    clusters = keep(inertia.join(centroids.select("cluster", digest.alias("centroid_sha256")), "cluster"), "cluster-sums")
    return rows.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
