"""Ranking supplied candidates: a table of (user, article) pairs scored pair by pair.

The first dense layer splits into a user part and an article part (see
``scorer``), each computed once per user and once per article. Only these
short vectors are joined to the pairs, so a pair costs the same however long
the article's content vector is. Spark splits the pairs of a popular article
over tasks when it joins them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scoring import HYBRID_WEIGHTS, minmax, score6
from ..sources.shipping import ship_package
from . import scorer as S
from .training import Model, _stack, pack, unpack

PARTS = "array<double>"


def user_parts(model: Model) -> DataFrame:
    """(user_idx, user_part): each user's share of the first dense layer."""
    values, width, cfg = pack(model.dense), model.width, model.cfg

    def run(batches):
        w = unpack(values, width, cfg)
        for pdf in batches:
            yield pd.DataFrame({"user_idx": pdf["user_idx"], "user_part": list(S.user_part(_stack(pdf["vec"], cfg.embedding_dim), w, cfg))})

    return model.user_emb.select("user_idx", "vec").mapInPandas(run, f"user_idx long, user_part {PARTS}")


def item_parts(model: Model, item_vectors: DataFrame) -> DataFrame:
    """(item_idx, item_part): each article's share of the first dense layer."""
    values, width, cfg = pack(model.dense), model.width, model.cfg
    rows = model.item_emb.select("item_idx", "vec").join(item_vectors.select("item_idx", "features"), "item_idx")

    def run(batches):
        w = unpack(values, width, cfg)
        for pdf in batches:
            part = S.item_part(_stack(pdf["vec"], cfg.embedding_dim), _stack(pdf["features"], width), w, cfg)
            yield pd.DataFrame({"item_idx": pdf["item_idx"], "item_part": list(part)})

    return rows.mapInPandas(run, f"item_idx long, item_part {PARTS}")


def score_pairs(model: Model, pairs: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """Adds ``model_score`` to rows with user_idx and item_idx; a pair scores the same in any batch."""
    ship_package(pairs.sparkSession)
    values, width, cfg = pack(model.dense), model.width, model.cfg
    rows = pairs.join(user_parts(model), "user_idx").join(item_parts(model, item_vectors), "item_idx")
    kept = [f for f in rows.schema.fields if f.name not in ("user_part", "item_part")]

    def run(batches):
        w = unpack(values, width, cfg)
        for pdf in batches:
            score = S.predict_pairs(_stack(pdf["user_part"], cfg.hidden1), _stack(pdf["item_part"], cfg.hidden1), w, cfg)
            score = np.clip(score, np.nextafter(0.0, 1.0), np.nextafter(1.0, 0.0))
            yield pdf.drop(columns=["user_part", "item_part"]).assign(model_score=score)

    return rows.mapInPandas(run, T.StructType([*kept, T.StructField("model_score", T.DoubleType())]))


def rank_candidates(
    model: Model, candidates: DataFrame, user_index: DataFrame, items: DataFrame, weights: dict = HYBRID_WEIGHTS
) -> DataFrame:
    """Every known candidate pair with its place in its user's list.

    ``candidates``: user_id, item_id; repeats count once, and pairs of unknown
    users or articles are left out. ``items``: item_id, item_idx, features,
    popularity, published_at. Recency is publication time scaled from 0 to 1
    within the user's own candidates, 0 for all when equal, so no other list
    has a say in it. Ties go to smaller article ids.
    """
    pairs = candidates.select("user_id", "item_id").distinct().join(user_index, "user_id")
    known = items.select("item_id", "item_idx", "popularity", F.unix_seconds("published_at").alias("_t"))
    scored = score_pairs(model, pairs.join(known, "item_id"), items)
    own = Window.partitionBy("user_id")
    scored = scored.withColumn("recency", minmax(F.col("_t"), F.min("_t").over(own), F.max("_t").over(own), 0.0))
    blend = weights["model"] * F.col("model_score") + weights["popularity"] * F.col("popularity") + weights["recency"] * F.col("recency")
    scored = scored.withColumn("score", score6(blend))
    rank = F.row_number().over(own.orderBy(F.col("score").desc(), "item_id")).cast("int")
    return scored.select("user_id", "item_id", rank.alias("rank"), "score", "model_score", "popularity", "recency")
