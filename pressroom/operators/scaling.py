"""Min-max scaling over a whole table without a cross join or a driver round trip.

The bounds are one scalar subquery (a single ``min``/``max`` aggregate with
map-side partials); Spark evaluates it once and reuses the exchange that
already feeds the main plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import minmax


def table_bounds(df: DataFrame, value: str) -> tuple[Column, Column]:
    bounds = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def minmax_scaled(df: DataFrame, value: str, out: str, when_equal: float) -> DataFrame:
    """Adds ``out`` = ``value`` scaled to [0, 1] over all rows; ``when_equal`` when all are equal.

    The bounds are bound to a column first, so the plan holds one subquery
    rather than one per use of ``lo`` or ``hi``."""
    bounds = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    with_bounds = df.withColumn("_bounds", bounds)
    scaled = minmax(F.col(value), F.col("_bounds.lo"), F.col("_bounds.hi"), when_equal)
    return with_bounds.withColumn(out, scaled).drop("_bounds")
