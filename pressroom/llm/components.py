"""Connected components of a link table that may hold very popular nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row (node, component) per linked node; component is its smallest node.

    Each round joins every node to the neighbour that comes first in a random
    but fixed order and replaces the links by links between the joined nodes,
    so the link table shrinks by a constant factor whatever the ids or the
    shape. Popular nodes only meet partial aggregates and joins of stored
    tables, which Spark splits. Links with a null end are ignored; no links
    give no rows.
    """
    links = keep(
        links.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b"))
        .where("a is not null and b is not null and a != b").distinct(),
        "links",
    )
    labels = None
    while links.take(1):
        both = links.union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b").alias("order"), F.col("b").alias("node")))
        joined = keep(
            both.groupBy("a").agg(first.alias("best")).select(
                F.col("a").alias("node"),
                F.when(F.struct(F.xxhash64("a").alias("order"), F.col("a").alias("node")) < F.col("best"), F.col("a"))
                .otherwise(F.col("best.node")).alias("into"),
            ),
            "joined",
        )
        left = joined.select(F.col("node").alias("a"), F.col("into").alias("new_a"))
        right = joined.select(F.col("node").alias("b"), F.col("into").alias("new_b"))
        links = keep(
            links.join(left, "a").join(right, "b").where("new_a != new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            "links",
        )
        if labels is None:
            labels = joined.select("node", F.col("into").alias("label"))
        else:
            step = joined.select(F.col("node").alias("label"), "into")
            labels = labels.join(step, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = keep(labels, "labels")
    smallest = keep(labels.groupBy("label").agg(F.min("node").alias("component")), "smallest")
    return labels.join(smallest, "label").select("node", "component")
