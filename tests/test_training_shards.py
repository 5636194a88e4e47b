"""Training on packed shards: what is moved, and that the packing loses nothing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressroom.operators import scorer, shards, training


def test_more_examples_do_not_copy_articles_to_more_shards():
    """Every shard gets most articles, so shards in proportion to the examples would move the square of the data."""
    assert shards.n_shards_for(50_000) == 1
    assert shards.n_shards_for(1_500_000) == shards.n_shards_for(40_000_000)
    assert shards.n_shards_for(400_000_000) == 100


def test_sparse_rows_equal_dense_rows():
    rng = np.random.default_rng(0)
    dense = rng.random((9, 5)) * (rng.random((9, 5)) < 0.3)
    dense[4] = 0
    rows, slots = np.nonzero(dense)
    sparse = shards.SparseRows(np.bincount(rows, minlength=9), slots, dense[rows, slots], 5)
    for wanted in (np.array([4]), np.array([8, 4, 0, 8]), slice(2, 7), np.zeros(0, dtype=int)):
        assert np.allclose(sparse[wanted], dense[wanted])


def test_measured_losses_are_those_of_the_returned_model(spark, tmp_path):
    """Articles fill more than one block, and some users and articles have no examples."""
    n_users, n_items, cfg = 60, shards.BLOCK + 500, scorer.ScorerConfig(max_epochs=2)
    user_index = spark.range(n_users).select(F.col("id").alias("user_idx"))
    item_index = spark.range(n_items).select(F.col("id").alias("item_idx"))
    weight = lambda slot: F.when(F.col("item_idx") % 3 == slot, F.col("item_idx") / n_items).otherwise(0.0).cast("float")
    vectors = item_index.withColumn("features", F.array(weight(0), weight(1)))
    examples = spark.range(50 * 40).select(
        (F.col("id") % 50).alias("user_idx"), (F.col("id") * 7919 % n_items).alias("item_idx"), (F.col("id") % 2).cast("float").alias("label"),
        F.when(F.col("id") % 5 == 0, "validation").otherwise("train").alias("split"),
    )
    model, history = training.train_scorer(spark, examples, vectors, user_index, item_index, 2, str(tmp_path), cfg, n_shards=3)
    scored = training.score_examples(examples, model, vectors)
    measured = {r["split"]: r for r in training.metrics_by_split(scored).collect()}
    best = {h["split"]: h for h in history if h["is_best"]}
    for split in ("train", "validation"):
        assert best[split]["loss"] == pytest.approx(measured[split]["loss"], rel=1e-5)
        assert best[split]["accuracy"] == pytest.approx(measured[split]["accuracy"], abs=2e-3)
    users, items = model.user_emb.toPandas(), model.item_emb.toPandas()
    assert sorted(users.user_idx) == list(range(n_users)) and sorted(items.item_idx) == list(range(n_items))
    assert {len(v) for v in [*users.vec, *items.vec]} == {cfg.embedding_dim}


def test_vectors_are_not_converted_one_by_one(monkeypatch):
    """Scoring stacks the vectors of every example, so a call for each would cost more than the arithmetic."""
    rows, calls, convert = [np.arange(3, dtype=np.float32) + i for i in range(50)], [], np.asarray
    monkeypatch.setattr(np, "asarray", lambda *args, **named: calls.append(1) or convert(*args, **named))
    stacked = training._stack(pd.Series(rows), 3)
    made = len(calls)
    assert np.array_equal(stacked, np.stack(rows)) and stacked.dtype == float
    assert made < len(rows)
