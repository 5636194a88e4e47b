"""Scalar scoring expressions: recency tiers, age labels, scaling, rounding, seeded hashes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from .times import SECONDS_PER_DAY, seconds_between, utc_literal

# Recency tiers: an article at most this many days old scores this much;
# anything older scores 0.1. Future times fall in the first tier.
RECENCY_TIERS = [(1, 1.0), (7, 0.8), (30, 0.6), (90, 0.4), (180, 0.2)]
OLDEST_TIER_SCORE = 0.1

# Age labels shown beside a result: at most 7 whole days, at most 30, older.
AGE_LABELS = [(7, "last_week"), (30, "last_month")]
OLDEST_AGE_LABEL = "older"

# Blend weights of the cold-start list (popularity, recency) and of the model
# list (model score, popularity, recency).
COLD_START_WEIGHTS = {"popularity": 0.7, "recency": 0.3}
HYBRID_WEIGHTS = {"model": 0.60, "popularity": 0.25, "recency": 0.15}


def age_days(published_at: Column, as_of: datetime) -> Column:
    """Fractional days from ``published_at`` to ``as_of``; negative for future times."""
    return seconds_between(utc_literal(as_of), published_at) / F.lit(float(SECONDS_PER_DAY))


def recency_tier(days: Column) -> Column:
    expr = None
    for bound, score in RECENCY_TIERS:
        cond = days <= F.lit(float(bound))
        expr = F.when(cond, F.lit(score)) if expr is None else expr.when(cond, F.lit(score))
    return expr.otherwise(F.lit(OLDEST_TIER_SCORE))


def whole_days(published_at: Column, as_of: datetime) -> Column:
    """Whole days since publication, rounded down; negative for future times."""
    secs = F.unix_seconds(utc_literal(as_of)) - F.unix_seconds(published_at)
    return F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int")


def age_label(days: Column) -> Column:
    expr = None
    for bound, label in AGE_LABELS:
        cond = days <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OLDEST_AGE_LABEL))


def round_half_away(x: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Spark's ``round`` on doubles and DuckDB's disagree on values like 1.005,
    so both sides go through the same floor-based formula.
    """
    scale = F.lit(float(10**digits))
    return F.signum(x) * F.floor(F.abs(x) * scale + F.lit(0.5)) / scale


def score6(x: Column) -> Column:
    """Scores are quantised to 6 decimals before ranking, so equal blends tie exactly."""
    return round_half_away(x, 6)


def minmax(value: Column, lo: Column, hi: Column, when_equal: float) -> Column:
    """``(value - lo) / (hi - lo)``, or ``when_equal`` for every row when lo = hi."""
    span = hi - lo
    return F.when(span == 0, F.lit(when_equal)).otherwise((value - lo).cast("double") / span.cast("double"))


def seeded_hash(seed: int, *cols: Column) -> Column:
    """A 64-bit hash of ``cols`` under ``seed``; the same in every run and partitioning."""
    return F.xxhash64(F.lit(seed), *cols)


def unit_interval(seed: int, *cols: Column) -> Column:
    """A seeded pseudo-random double in [0, 1) from ``cols``."""
    return F.pmod(seeded_hash(seed, *cols), F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
