"""Near-duplicate vectors by an epsilon grid order join.

Two unit vectors with cosine c are sqrt(2 - 2c) apart, and no projection makes
that distance larger. Vectors are projected on the leading principal
directions and sorted by the grid cells they fall in, so close vectors are
near each other in the sequence. The sequence is cut into blocks; pairs of
intervals are joined recursively from the whole sequence down to blocks, and
pairs whose bounding boxes are too far apart are skipped with all they hold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from .components import connected_components
from .tables import corpus_table, keep

MIN_COSINE = 0.9
BLOCK_ROWS = 2048
GRID_DIMENSIONS, BOX_DIMENSIONS = 4, 8
CHILDREN = 8


def unit_rows(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps tiny and huge values from under- or overflowing
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = 0
    for batch in batches:
        if len(batch):
            rows = unit_rows(batch["embedding"])
            total = total + np.einsum("ij,ik->jk", rows, rows)
    if not np.isscalar(total):
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})


def leading_directions(moments: np.ndarray, count: int) -> np.ndarray:
    """The strongest eigenvectors by power iteration; any orthonormal set keeps the join exact."""
    size, rng, found = len(moments), np.random.default_rng(5), []
    for _ in range(min(count, size)):
        at = rng.normal(size=size)
        for _ in range(200):
            at = (moments * at).sum(axis=1) + 1e-12 * at
            for _ in range(2):
                for other in found:
                    at = at - (at * other).sum() * other
            length = math.sqrt((at * at).sum())
            at = at / length if length > 1e-30 else rng.normal(size=size)
        for other in found:
            at = at - (at * other).sum() * other
        found.append(at / math.sqrt((at * at).sum()))
    return np.array(found)


def _projector(directions: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                places = np.einsum("ij,kj->ik", unit_rows(batch["embedding"]), directions)
                yield batch.assign(**{f"p{k}": places[:, k] for k in range(places.shape[1])})

    return project


def _comparer(min_cosine: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between two blocks: for each linked vector their number and one vector of its local group."""
        left, right = (rows[rows["block"] == rows[side]] for side in ("a", "b"))
        close = unit_rows(left["embedding"]) @ unit_rows(right["embedding"]).T >= min_cosine
        own = rows["a"].iat[0] == rows["b"].iat[0]
        if own:
            np.fill_diagonal(close, False)
        one, other = close.any(axis=1), close.any(axis=0)
        ids, others = left["vec_id"].to_numpy()[one], right["vec_id"].to_numpy()[other]
        close = close[one][:, other]
        counts, other_counts = close.sum(axis=1), close.sum(axis=0)
        into, other_into, far = ids.copy(), others.copy(), np.iinfo(np.int64).max
        while len(ids):
            nearest = np.minimum(into, np.where(close, other_into, far).min(axis=1))
            other_into = np.minimum(other_into, np.where(close, nearest[:, None], far).min(axis=0))
            if (nearest == into).all():
                break
            into = nearest
        if not own:
            ids, counts, into = np.append(ids, others), np.append(counts, other_counts), np.append(into, other_into)
        return pd.DataFrame({"vec_id": ids, "links": counts, "into": into})

    return compare


def _near(x: str, y: str, dimensions: int, reach: float) -> Column:
    gap = lambda k: F.greatest(F.lit(0.0), F.col(f"{x}.lo{k}") - F.col(f"{y}.hi{k}"), F.col(f"{y}.lo{k}") - F.col(f"{x}.hi{k}"))
    return sum((gap(k) * gap(k) for k in range(dimensions)), F.lit(0.0)) <= reach * reach + 1e-9


def _block_pairs(boxes: DataFrame, n_blocks: int, dimensions: int, reach: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks that may hold close vectors."""
    bounds = [f(f"{side}{k}").alias(f"{side}{k}") for k in range(dimensions) for side, f in (("lo", F.min), ("hi", F.max))]
    levels = [boxes]
    while CHILDREN ** (len(levels) - 1) < n_blocks:
        levels.append(levels[-1].groupBy(F.expr(f"id div {CHILDREN}").alias("id")).agg(*bounds))
    pairs = levels[-1].select(F.col("id").alias("a"), F.col("id").alias("b"))
    for level in reversed(levels[:-1]):
        x, y = (level.withColumn("parent", F.expr(f"id div {CHILDREN}")).alias(n) for n in ("x", "y"))
        pairs = (
            pairs.join(x, F.col("a") == F.col("x.parent")).join(y, F.col("b") == F.col("y.parent"))
            .where(F.col("x.id") <= F.col("y.id")).where(_near("x", "y", dimensions, reach))
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        )
    return pairs


def _links(usable: DataFrame, size: int, min_cosine: float) -> DataFrame:
    """(vec_id, links, into) from all pairs of blocks of vectors with ``size`` components."""
    sums = usable.mapInPandas(_moments, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    moments = np.zeros(size * size)
    moments[[r["cell"] for r in sums]] = [r["value"] for r in sums]
    directions = leading_directions(moments.reshape(size, size), BOX_DIMENSIONS)
    places = [f"p{k}" for k in range(len(directions))]
    reach = math.sqrt(2 - 2 * min_cosine)
    cells = [F.floor(F.col(p) / reach) for p in places[:GRID_DIMENSIONS]]
    placed = usable.mapInPandas(_projector(directions), "vec_id long, embedding array<double>, " + ", ".join(f"{p} double" for p in places))
    ranged = keep(placed.repartitionByRange(*cells, "vec_id").withColumn("part", F.spark_partition_id()), "grid-order")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    row = F.row_number().over(Window.partitionBy("part").orderBy(*cells, "vec_id")) - 1
    blocks = keep(
        ranged.withColumn("row", row).join(offsets, "part").withColumn("block", F.floor((F.col("before") + F.col("row")) / BLOCK_ROWS)), "blocks"
    )
    bounds = [f(p).alias(f"{side}{k}") for k, p in enumerate(places) for side, f in (("lo", F.min), ("hi", F.max))]
    boxes = keep(blocks.groupBy(F.col("block").alias("id")).agg(*bounds), "boxes")
    pairs = keep(_block_pairs(boxes, boxes.count(), len(places), reach), "block-pairs")
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    blocks = blocks.select("vec_id", "embedding", "block")
    return keep(
        blocks.join(sides, "block").groupBy("a", "b").applyInPandas(_comparer(min_cosine), "vec_id long, links long, into long"), "vector-links"
    )


def similar_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, embedding) to (vec_id, n_links, component_id), one row per input row.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing. Vectors link only with others of their length, and each
    length is joined on its own. Repeated rows link with each other; an empty
    table gives no rows.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    usable = vectors.where("vec_id is not null and size(embedding) > 0").where(F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0))
    sizes = sorted(r["size"] for r in usable.select(F.size("embedding").alias("size")).distinct().collect())
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not sizes:
        return alone
    found = reduce(DataFrame.union, [_links(usable.where(F.size("embedding") == size), size, min_cosine) for size in sizes])
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("into").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    return (
        vectors.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its number of close ones, its group and whether it is the one to keep."""
    return similar_vector_groups(corpus_table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
