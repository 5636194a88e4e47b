"""Laws of the training sets, the scorer and the model-based rankings.

The model's values are learned, so these tests check what must hold for any
weights: sampling sizes, exclusion of read articles, the blend formula,
ranking order, routing, and that the block scorer equals the plain forward
pass.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressroom.operators import sampling, scorer, training
from pressroom.plans import model_job, signals_job
from pressroom.plans.context import Inputs
from pressroom.streaming.views import clean_page_views


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


@pytest.fixture(scope="module")
def stored(inputs):
    return model_job.trained_model(inputs)


def test_gradients_match_finite_differences():
    cfg = scorer.ScorerConfig()
    rng = np.random.default_rng(0)
    w = scorer.init_dense(7, cfg)
    for k in w:
        w[k] = w[k] + rng.normal(0, 0.1, w[k].shape)
    u, e = rng.normal(0, 0.3, (6, 16)), rng.normal(0, 0.3, (6, 16))
    f, y = rng.random((6, 7)), np.array([1, 0, 1, 0, 1, 0.0])
    loss, g, du, de = scorer.loss_and_grads(u, e, f, y, w, cfg)
    h = 1e-6
    for name in scorer.DENSE_NAMES:
        idx = tuple(0 for _ in w[name].shape)
        w2 = {k: v.copy() for k, v in w.items()}
        w2[name][idx] += h
        numeric = (scorer.loss_and_grads(u, e, f, y, w2, cfg)[0] - loss) / h
        assert abs(numeric - g[name][idx]) < 1e-4, name
    u2 = u.copy()
    u2[2, 3] += h
    assert abs((scorer.loss_and_grads(u2, e, f, y, w, cfg)[0] - loss) / h - du[2, 3]) < 1e-4
    e2 = e.copy()
    e2[4, 1] += h
    assert abs((scorer.loss_and_grads(u, e2, f, y, w, cfg)[0] - loss) / h - de[4, 1]) < 1e-4


def test_penalty_counts_once_for_a_repeated_embedding():
    cfg = scorer.ScorerConfig()
    rng = np.random.default_rng(2)
    w = scorer.init_dense(3, cfg)
    users, items = rng.normal(0, 0.3, (2, 16)), rng.normal(0, 0.3, (3, 16))
    ur, ir = np.array([0, 0, 0, 1]), np.array([0, 1, 2, 2])
    f, y = rng.random((4, 3)), np.array([1, 0, 1, 0.0])

    def loss(table):
        return scorer.loss_and_grads(table[ur], items[ir], f, y, w, cfg, None, scorer.shares(ur), scorer.shares(ir))

    total, _, du, _ = loss(users)
    moved = users.copy()
    moved[0, 5] += 1e-6
    assert abs((loss(moved)[0] - total) / 1e-6 - du[ur == 0, 5].sum()) < 1e-4
    without = scorer.loss_and_grads(users[ur], items[ir], f, y, w, cfg, None, 0.0, 0.0)
    penalty = cfg.l2 * (np.sum(users**2) + np.sum(items**2))
    assert np.isclose(total - without[0], penalty)
    assert np.allclose(du[ur == 0].sum(axis=0) - without[2][ur == 0].sum(axis=0), 2 * cfg.l2 * users[0])


def test_split_first_layer_equals_full_forward():
    cfg = scorer.ScorerConfig()
    rng = np.random.default_rng(1)
    w = scorer.init_dense(5, cfg)
    u, e, f = rng.normal(size=(4, 16)), rng.normal(size=(4, 16)), rng.random((4, 5))
    block = scorer.predict_from_parts(scorer.user_part(u, w, cfg), scorer.item_part(e, f, w, cfg), w, cfg)
    assert np.allclose(np.diag(block), scorer.predict(u, e, f, w, cfg))


def test_training_learns_planted_groups():
    """Two reader groups, each reading one half of the articles, with distinct
    words: held-out accuracy must clearly beat chance."""
    cfg = scorer.ScorerConfig(dropout=0.0, batch_size=64)
    rng = np.random.default_rng(3)
    n_users, n_items, width = 40, 20, 4
    users = rng.uniform(-0.05, 0.05, (n_users, 16))
    items = rng.uniform(-0.05, 0.05, (n_items, 16))
    feats = np.zeros((n_items, width))
    feats[: n_items // 2, :2] = 0.7
    feats[n_items // 2 :, 2:] = 0.7
    u_rows, i_rows, labels = [], [], []
    for u in range(n_users):
        mine = range(0, n_items // 2) if u % 2 == 0 else range(n_items // 2, n_items)
        for i in range(n_items):
            u_rows.append(u)
            i_rows.append(i)
            labels.append(1.0 if i in mine else 0.0)
    u_rows, i_rows, labels = np.array(u_rows), np.array(i_rows), np.array(labels)
    hold = rng.random(len(labels)) < 0.2
    w = scorer.init_dense(width, cfg)
    for epoch in range(30):
        scorer.train_shard(users, items, u_rows[~hold], i_rows[~hold], feats, labels[~hold], w, cfg, 0.01, seed=epoch)
    p = scorer.predict(users[u_rows[hold]], items[i_rows[hold]], feats[i_rows[hold]], w, cfg)
    assert ((p > 0.5) == (labels[hold] == 1.0)).mean() > 0.8


def test_sampling_sizes_and_exclusions(inputs):
    seen = inputs.seen.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n_seen"))
    n_items = inputs.item_index.count()
    pos = inputs.positives.groupBy("user_idx").agg(F.count(F.lit(1)).alias("p"))
    neg = inputs.negatives.groupBy("user_idx").agg(F.count(F.lit(1)).alias("q"))
    rows = seen.join(pos, "user_idx", "left").join(neg, "user_idx", "left").toPandas().fillna(0)
    assert (rows.p == np.minimum(25, rows.n_seen)).all()
    assert (rows.q == np.minimum(rows.p, n_items - rows.n_seen)).all()
    read = inputs.seen.select("user_idx", "item_idx")
    assert inputs.negatives.join(read, ["user_idx", "item_idx"], "left_semi").count() == 0
    assert inputs.positives.join(read, ["user_idx", "item_idx"], "left_anti").count() == 0
    assert inputs.negatives.select("user_idx", "item_idx").distinct().count() == inputs.negatives.count()


def test_sampling_ignores_partitioning(inputs):
    a = inputs.positives.unionByName(inputs.negatives)
    reparted = Inputs(inputs.spark, inputs.tables_dir)
    reparted.__dict__["seen"] = inputs.seen.repartition(7, "item_idx")
    b = reparted.positives.unionByName(reparted.negatives)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_split_share_and_stability(inputs):
    split = inputs.split
    n = split.count()
    share = split.where(F.col("split") == "validation").count() / n
    assert 0.1 < share < 0.3
    again = Inputs(inputs.spark, inputs.tables_dir).split
    assert split.select("user_idx", "item_idx", "split").exceptAll(again.select("user_idx", "item_idx", "split")).isEmpty()


def test_history_has_both_splits_and_one_best_epoch(stored):
    h = stored.history.toPandas()
    assert set(h.split) == {"train", "validation"}
    assert h.groupby("epoch").size().eq(2).all()
    assert h[h.is_best].epoch.nunique() == 1
    assert (h.learning_rate >= 1e-4).all()


def test_hybrid_laws(inputs, stored):
    recs = model_job.hybrid_lists(inputs, stored, 5).toPandas()
    seen = stored.seen.select("user_id", "item_id").toPandas()
    rankable = set(inputs.rankable.select("item_id").toPandas().item_id)
    assert set(recs.item_id) <= rankable
    assert recs.merge(seen, on=["user_id", "item_id"]).empty
    expected = (0.60 * recs.model_score + 0.25 * recs.popularity + 0.15 * recs.recency)
    assert np.allclose(recs.score, np.floor(expected * 1e6 + 0.5) / 1e6, atol=1e-9)
    n_seen_rankable = seen[seen.item_id.isin(rankable)].groupby("user_id").size()
    want = (len(rankable) - n_seen_rankable).clip(upper=5)
    got = recs.groupby("user_id").size()
    assert got.reindex(want.index, fill_value=0).equals(want[want > 0].reindex(want.index, fill_value=0))
    for _, g in recs.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        keys = list(zip(-g.score, g.item_id))
        assert keys == sorted(keys)


def test_hybrid_lists_equal_brute_force_top_k(inputs, stored):
    """The block tasks keep exactly the best five of all unread pairs, ties by item_id."""
    recs = model_job.hybrid_lists(inputs, stored, 5).toPandas()
    pairs = model_job.score_user_item_pairs(inputs.spark, inputs.tables_dir).toPandas()
    signals = inputs.rankable.select("item_id", "popularity", "recency").toPandas()
    full = pairs.merge(signals, on="item_id")
    blend = 0.60 * full.model_score + 0.25 * full.popularity + 0.15 * full.recency
    full["score"] = np.sign(blend) * np.floor(np.abs(blend) * 1e6 + 0.5) / 1e6
    full = full[full.user_id.isin(set(recs.user_id))]
    best = full.sort_values(["user_id", "score", "item_id"], ascending=[True, False, True]).groupby("user_id").head(5)
    best = best.assign(rank=best.groupby("user_id").cumcount() + 1)
    got = recs.sort_values(["user_id", "rank"])[["user_id", "rank", "item_id"]].reset_index(drop=True)
    want = best.sort_values(["user_id", "rank"])[["user_id", "rank", "item_id"]].reset_index(drop=True)
    pd.testing.assert_frame_equal(got, want, check_dtype=False)


def test_block_scores_equal_plain_scores(inputs, stored):
    pairs = model_job.score_user_item_pairs(inputs.spark, inputs.tables_dir).toPandas()
    seen = stored.seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).toPandas().set_index("user_id").n
    n_items = stored.item_index.count()
    assert pairs.groupby("user_id").size().sort_index().equals((n_items - seen).sort_index())
    sample = pairs.head(50)
    ui = stored.user_index.toPandas().set_index("user_id").user_idx
    ii = stored.item_index.toPandas().set_index("item_id").item_idx
    rows = inputs.spark.createDataFrame(
        pd.DataFrame({"user_idx": ui[sample.user_id].to_numpy(), "item_idx": ii[sample.item_id].to_numpy()})
    ).join(stored.item_vectors.select("item_idx", "features"), "item_idx")
    plain = training.score_examples(rows, stored.model).toPandas()
    merged = plain.merge(
        pd.DataFrame({"user_idx": ui[sample.user_id].to_numpy(), "item_idx": ii[sample.item_id].to_numpy(), "m": sample.model_score.to_numpy()}),
        on=["user_idx", "item_idx"],
    )
    assert len(merged) == len(sample)
    assert np.allclose(merged.score, merged.m, atol=1e-12)
    assert ((pairs.model_score > 0) & (pairs.model_score < 1)).all()


def test_serving_routes_by_history(inputs, stored):
    served = model_job.serve_requests(inputs, stored).toPandas()
    resolved = set(stored.seen.select("user_id").toPandas().user_id)
    warm = served[served.user_id.isin(resolved)]
    cold = served[~served.user_id.isin(resolved)]
    assert (warm.strategy == "modelo").all()
    assert (cold.strategy == "cold_start").all()
    requests = inputs.tables.requests().dropDuplicates(["request_id"]).toPandas()
    k = requests.set_index("request_id").k.fillna(5)
    counts = served.groupby("request_id").size()
    assert (counts <= k.reindex(counts.index)).all()
    assert not served.request_id.isin(k[k <= 0].index).any()


def test_model_round_trip_gives_identical_scores(spark, sf001):
    result = model_job.save_and_reload_model(spark, sf001).toPandas()
    assert result.identical.all(), result


def test_coverage_hits_and_diversity_of_the_lists(spark, sf001, inputs, stored):
    recs = model_job.hybrid_lists(inputs, stored, 5).select("user_id", "item_id").toPandas()
    cold = signals_job.cold_start_recommendations(spark, sf001).toPandas()
    coverage = model_job.catalogue_coverage(spark, sf001).first()
    assert coverage.n_recommended == len(set(recs.item_id) | set(cold.item_id))
    assert coverage.coverage == coverage.n_recommended / inputs.rankable.count()

    views = clean_page_views(inputs.tables.page_views()).select("user_id", "item_id").dropna(subset=["user_id"]).toPandas()
    seen = set(zip(views.user_id, views.item_id))
    hits = {u for u, i in zip(recs.user_id, recs.item_id) if (u, i) in seen}
    rate = model_job.holdout_hit_rate(spark, sf001).first()
    assert (rate.n_users, rate.n_hits) == (len(set(recs.user_id) & set(views.user_id)), len(hits))

    vectors = stored.item_vectors.select("item_id", "features").toPandas().set_index("item_id").features
    got = model_job.recommendation_diversity(spark, sf001).toPandas().set_index("user_id")
    for user, items in list(recs.groupby("user_id").item_id)[:20]:
        v = np.stack([np.asarray(vectors[i]) for i in items])
        v = v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-300)
        pairs = [v[a] @ v[b] for a in range(len(v)) for b in range(a)]
        assert np.isclose(got.diversity[user], 1 - np.mean(pairs))


def test_reranking_blends_within_the_whole_index(spark, sf001, stored):
    top = model_job.rerank_candidates(spark, sf001).toPandas()
    assert (top.groupby("user_id").size() == min(10, stored.item_index.count())).all()
    blend = 0.60 * top.model_score + 0.25 * top.popularity + 0.15 * top.recency
    assert np.allclose(top.score, blend, atol=1e-6)
    assert top.recency.between(0, 1).all() and top.popularity.between(0, 1).all()


def test_feed_repeats_what_was_served(spark, sf001, inputs, stored):
    served = model_job.serve_requests(inputs, stored).toPandas().sort_values(["request_id", "rank"])
    want = served.groupby("request_id").item_id.agg(list)
    feed = model_job.recommendation_feed(spark, sf001).toPandas().set_index("request_id")
    assert len(feed) == inputs.tables.requests().select("request_id").distinct().count()
    for request, row in feed.iterrows():
        assert [r.item_id for r in row.results] == want.get(request, [])
        assert row.n_results == len(row.results)


def test_cap_admits_whole_users_until_it_is_reached(spark):
    rows = [(u, i) for u in range(20) for i in range(u % 4 + 1)]
    pairs = spark.createDataFrame(rows, "user_idx long, item_idx long")
    kept = sampling.cap_examples(pairs, sampling.SamplingParams(max_total=17)).toPandas()
    sizes = kept.groupby("user_idx").size()
    assert all(n == u % 4 + 1 for u, n in sizes.items())
    assert 17 <= len(kept) < 17 + 4


def test_example_stats_count_and_judge(spark):
    examples = spark.createDataFrame([(0, 0, 1.0), (0, 2, 0.0), (2, 1, 0.0)], "user_idx long, item_idx long, label double")
    stats = sampling.example_stats(examples, spark.range(4), spark.range(3)).first()
    assert tuple(stats) == (3, 1, 2, 2, 2, 2, 2, True)
    assert not sampling.example_stats(examples, spark.range(2), spark.range(3)).first().passed
    assert not sampling.example_stats(examples.limit(0), spark.range(2), spark.range(3)).first().passed


def _spread_model(spark, n_users: int, n_items: int, spread: float):
    """A scorer with random weights, and users whose embeddings lie ``spread`` apart."""
    cfg = scorer.ScorerConfig()
    rng = np.random.default_rng(5)
    emb = lambda name, n, size: spark.createDataFrame(
        pd.DataFrame({name: range(n), "vec": rng.normal(0.01, size, (n, cfg.embedding_dim)).tolist()}), f"{name} long, vec array<double>"
    )
    model = training.Model(cfg, scorer.init_dense(3, cfg), emb("user_idx", n_users, spread), emb("item_idx", n_items, 0.3), 3)
    users = spark.range(n_users).select(
        F.col("id").alias("user_idx"), F.concat(F.lit("u"), "id").alias("user_id"), F.array("id", F.col("id") + 1).alias("seen"), F.lit(5).alias("k")
    )
    items = spark.createDataFrame(
        pd.DataFrame({
            "item_idx": range(n_items), "item_id": [f"a{i:05d}" for i in range(n_items)],
            "features": rng.random((n_items, 3)).tolist(), "popularity": rng.random(n_items) ** 4, "recency": rng.integers(1, 6, n_items) / 5,
        }),
        "item_idx long, item_id string, features array<double>, popularity double, recency double",
    )
    return model, users, items


def test_score_limits_hold_for_every_user_within_reach():
    cfg = scorer.ScorerConfig()
    rng = np.random.default_rng(6)
    w = scorer.init_dense(3, cfg)
    middle, parts = rng.normal(0, 0.2, cfg.hidden1), rng.normal(0, 0.2, (200, cfg.hidden1))
    for radius in (1e-4, 1e-2, 0.3):
        step = rng.normal(size=(50, cfg.hidden1))
        near = middle + radius * step / np.linalg.norm(step, axis=1, keepdims=True)
        logit, reach = scorer.logits_around(middle, parts, radius, w, cfg)
        p = scorer.predict_from_parts(near, parts, w, cfg)
        assert (np.abs(np.log(p / (1 - p)) - logit) <= reach + 1e-9).all()
