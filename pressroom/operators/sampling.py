"""Seeded training-set sampling: positives, negatives, a cap and a hold-out split.

Every random choice is a hash of the seed and the row's own keys, so a seed
gives the same rows in every run and under any partitioning, and a lost task
recomputes exactly what it lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import seeded_hash
from .frames import running_total_before, side_by_side


@dataclass(frozen=True)
class SamplingParams:
    seed: int = 42
    max_per_user: int = 50
    max_total: int | None = 1_000_000
    validation_pct: int = 20

    @property
    def max_positives(self) -> int:
        return self.max_per_user // 2

    def as_dict(self) -> dict:
        return {
            "seed": self.seed,
            "max_per_user": self.max_per_user,
            "max_total": self.max_total,
            "validation_pct": self.validation_pct,
        }


def sample_positives(seen: DataFrame, params: SamplingParams = SamplingParams()) -> DataFrame:
    """Up to ``max_per_user // 2`` distinct read articles per user, without replacement.

    The bound on the rank is a literal, so Spark keeps only that many rows per
    user on the map side before the shuffle, however much one user has read.
    """
    order = seeded_hash(params.seed, F.col("user_idx"), F.col("item_idx"))
    w = Window.partitionBy("user_idx").orderBy(order, F.col("item_idx"))
    return (
        seen.select("user_idx", "item_idx")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= params.max_positives)
        .select("user_idx", "item_idx", F.lit(1.0).cast("float").alias("label"))
    )


def sample_negatives(
    seen: DataFrame, positives: DataFrame, n_items, params: SamplingParams = SamplingParams()
) -> DataFrame:
    """As many unread articles per user as positives (fewer when too few are unread).

    With ``m`` unread articles and ``n`` draws, ``[0, m)`` is cut into ``n``
    equal strata and one unread rank is hashed from each, so the draws are
    distinct by construction and need no retry. A rank maps to an article
    index by walking the user's sorted seen indexes once. No user-by-article
    product is ever built. ``n_items`` is the size of the article index (an
    int or a scalar column).
    """
    seen_sets = seen.groupBy("user_idx").agg(F.array_sort(F.collect_list("item_idx")).alias("seen"))
    n_pos = positives.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n_pos"))
    users = seen_sets.join(n_pos, "user_idx")
    m = F.lit(n_items) - F.size("seen") if isinstance(n_items, int) else n_items - F.size("seen")
    users = users.withColumn("m", m.cast("long")).withColumn("n_neg", F.least(F.col("n_pos"), F.col("m")))
    draws = users.where(F.col("n_neg") > 0).select(
        "user_idx", "seen", "m", "n_neg", F.explode(F.sequence(F.lit(0), F.col("n_neg") - 1)).alias("j")
    )
    lo = F.floor(F.col("j") * F.col("m") / F.col("n_neg")).cast("long")
    hi = F.floor((F.col("j") + 1) * F.col("m") / F.col("n_neg")).cast("long")
    offset = F.pmod(seeded_hash(params.seed + 1, F.col("user_idx"), F.col("j")), hi - lo)
    rank = (lo + offset).cast("long")
    item = F.aggregate(
        "seen",
        rank,
        lambda acc, s: acc + F.when(s <= acc, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long")),
    )
    return draws.select("user_idx", item.alias("item_idx"), F.lit(0.0).cast("float").alias("label"))


def cap_examples(pairs: DataFrame, params: SamplingParams = SamplingParams()) -> DataFrame:
    """Admit whole users in seeded order while the examples admitted before them
    are fewer than ``max_total``; without a cap every row stays."""
    if params.max_total is None:
        return pairs
    per_user = pairs.groupBy("user_idx").agg(F.count(F.lit(1)).alias("_n"))
    ordered = per_user.withColumn("_order", F.struct(seeded_hash(params.seed + 2, F.col("user_idx")), F.col("user_idx")))
    before = running_total_before(ordered, "_order", "_n", "_before")
    admitted = before.where(F.col("_before") < params.max_total).select("user_idx")
    return pairs.join(admitted, "user_idx", "left_semi")


def split_examples(examples: DataFrame, params: SamplingParams = SamplingParams()) -> DataFrame:
    """Mark about ``validation_pct`` percent of examples for validation, by a hash
    of the pair alone, so a pair always lands in the same split."""
    bucket = F.pmod(seeded_hash(params.seed + 3, F.col("user_idx"), F.col("item_idx")), F.lit(100))
    split = F.when(bucket < params.validation_pct, "validation").otherwise("train")
    return examples.withColumn("split", split)


def split_tail(examples: DataFrame, params: SamplingParams = SamplingParams()) -> DataFrame:
    """Mark the last ``validation_pct`` percent of examples, in user order, for validation.

    A user's positives come before their negatives, so the cut can fall inside
    one user at most. The global rank of an example is the running total of the
    users before, found over ranges of users, plus its place within its own user.
    """
    per_user = examples.groupBy("user_idx").agg(F.count(F.lit(1)).alias("_n"))
    before = running_total_before(per_user, "user_idx", "_n", "_before")
    n_train = before.select(F.floor(F.sum("_n") * (100 - params.validation_pct) / 100)).first()[0]
    own = Window.partitionBy("user_idx").orderBy(F.col("label").desc(), "item_idx")
    placed = examples.join(before.select("user_idx", "_before"), "user_idx").withColumn("_place", F.col("_before") + F.row_number().over(own))
    return placed.withColumn("split", F.when(F.col("_place") <= n_train, "train").otherwise("validation")).drop("_before", "_place")


def build_examples(positives: DataFrame, negatives: DataFrame, vectors: DataFrame) -> DataFrame:
    """Both classes with the article's content vector."""
    pairs = positives.unionByName(negatives)
    return pairs.join(vectors.select("item_idx", "features"), "item_idx").select(
        "user_idx", "item_idx", "features", "label"
    )


def example_stats(examples: DataFrame, user_index: DataFrame, item_index: DataFrame) -> DataFrame:
    """Examples by label, users used and skipped, greatest indexes, and a pass flag."""
    ex = examples.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.count_if(F.col("label") == 1.0).alias("n_positive"),
        F.count_if(F.col("label") == 0.0).alias("n_negative"),
        F.count_distinct("user_idx").alias("n_users_used"),
        F.max("user_idx").alias("max_user_idx"),
        F.max("item_idx").alias("max_item_idx"),
        F.min("user_idx").alias("_min_user"),
        F.min("item_idx").alias("_min_item"),
    )
    users = user_index.agg(F.count(F.lit(1)).alias("_n_users"))
    items = item_index.agg(F.count(F.lit(1)).alias("_n_items"))
    wide = side_by_side(ex, users, items)
    passed = (
        (F.col("n_examples") > 0)
        & (F.col("_min_user") >= 0)
        & (F.col("_min_item") >= 0)
        & (F.col("max_user_idx") < F.col("_n_users"))
        & (F.col("max_item_idx") < F.col("_n_items"))
    )
    return wide.select(
        "n_examples",
        "n_positive",
        "n_negative",
        "n_users_used",
        (F.col("_n_users") - F.col("n_users_used")).alias("n_users_skipped"),
        "max_user_idx",
        "max_item_idx",
        F.coalesce(passed, F.lit(False)).alias("passed"),
    )
