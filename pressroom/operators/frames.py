"""Small DataFrame utilities used across operators."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 2_000_000


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Combine single-row aggregates into one row.

    The first frame is the base; each further frame becomes one scalar
    subquery whose fields are spread into columns. No cross join, and the
    values never pass through Python.
    """
    base = one_row_frames[0]
    cols = [F.col(c) for c in base.columns]
    for other in one_row_frames[1:]:
        packed = other.select(F.struct(*other.columns).alias("s")).scalar()
        cols += [packed.getField(c).alias(c) for c in other.columns]
    return base.select(*cols)


def running_total_before(df: DataFrame, order: str, value: str, out: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows that precede each row in ``order``.

    A single global window would put every row in one task. Instead rows are
    range-partitioned on ``order``, summed within each range, and each range
    adds the total of the ranges before it, from a table with one row per range.
    The number of ranges grows with the rows, so a range always fits in a task.
    ``order`` must be unique. The input is checkpointed, because it is counted,
    sampled for the range bounds and read again.
    """
    df = df.checkpoint()
    n_ranges = max(1, math.ceil(df.count() / rows_per_range))
    ranged = df.repartitionByRange(n_ranges, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_range_total"))
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = F.sum(value).over(
        Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = ranged.withColumn("_within", F.coalesce(within, F.lit(0)))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.col("_offset") + F.col("_within")).cast("long"))
        .drop("_range", "_offset", "_within")
    )


def dense_index(keys: DataFrame, key: str, idx: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Dense 0-based index of the distinct non-NULL values of ``key`` in ascending order.

    Built like :func:`running_total_before`: range-partition the distinct keys,
    number them within each range and add the number of keys in earlier
    ranges. The range-partitioned keys are checkpointed first, because range
    bounds come from sampling and must not change between the two passes.
    """
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_one", F.lit(1))
    numbered = running_total_before(distinct, key, "_one", idx, rows_per_range)
    return numbered.select(key, F.col(idx).cast("long"))
