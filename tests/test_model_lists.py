"""Supplied candidate lists, answers by id prefix, table-wide history format and the two offline evaluations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pressroom.functions.lists import parse_id_list
from pressroom.operators import candidate_ranking, prepare, sampling, scorer
from pressroom.plans import model_job, signals_job
from pressroom.plans.context import Inputs


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


@pytest.fixture(scope="module")
def stored(inputs):
    return model_job.trained_model(inputs)


def test_a_pair_scores_the_same_in_any_batch():
    cfg, rng = scorer.ScorerConfig(), np.random.default_rng(0)
    w = {k: v + rng.normal(0, 0.1, v.shape) for k, v in scorer.init_dense(7, cfg).items()}
    pu, qi = rng.normal(size=(333, 32)), rng.normal(size=(333, 32))
    whole = scorer.predict_pairs(pu, qi, w, cfg)
    parts = [scorer.predict_pairs(pu[a : a + n], qi[a : a + n], w, cfg) for a, n in ((0, 1), (1, 7), (8, 325))]
    assert np.array_equal(np.concatenate(parts), whole)
    assert np.allclose(np.diag(scorer.predict_from_parts(pu, qi, w, cfg)), whole, atol=1e-12)


def test_candidate_lists_follow_from_scores_and_stand_alone(spark, inputs, stored):
    rng = np.random.default_rng(1)
    users = stored.user_index.orderBy("user_idx").limit(30).toPandas().user_id
    items = stored.item_vectors.orderBy("item_idx").toPandas()
    # Made-up candidates: lists of 1 to 12 articles, one user with a repeated pair, unknown ids in both columns.
    rows = [(u, i) for u in users for i in rng.choice(items.item_id, rng.integers(1, 13), replace=False)]
    rows += [rows[0], ("nobody", rows[0][1]), (users[1], "no such article"), (None, rows[0][1]), (users[2], None)]
    candidates = spark.createDataFrame(rows, "user_id string, item_id string")
    got = model_job.rank_candidate_lists(inputs, stored, candidates.repartition(5)).toPandas()
    known = {(u, i) for u, i in rows if u in set(users) and i in set(items.item_id)}
    assert set(zip(got.user_id, got.item_id)) == known and len(got) == len(known)
    seconds = items.set_index("item_id").published_at.astype("datetime64[s]").astype("int64")
    for _, mine in got.groupby("user_id"):
        mine = mine.sort_values("rank")
        t = seconds[mine.item_id].to_numpy()
        assert np.allclose(mine.recency, (t - t.min()) / max(t.max() - t.min(), 1))
        assert list(mine["rank"]) == list(range(1, len(mine) + 1))
        assert list(zip(-mine.score, mine.item_id)) == sorted(zip(-mine.score, mine.item_id))
    assert np.allclose(got.score, 0.60 * got.model_score + 0.25 * got.popularity + 0.15 * got.recency, atol=6e-7)
    some = model_job.rank_candidate_lists(inputs, stored, candidates.where(F.col("user_id").isin(*users[:4]))).toPandas()
    order = ["user_id", "rank"]
    pd.testing.assert_frame_equal(some.sort_values(order).reset_index(drop=True), got[got.user_id.isin(users[:4])].sort_values(order).reset_index(drop=True))
    assert candidate_ranking.rank_candidates(stored.model, candidates.limit(0), stored.user_index, stored.item_vectors.withColumn("popularity", F.lit(0.0))).count() == 0


def test_answers_by_prefix(spark, sf001, inputs, stored):
    reader = stored.user_index.first().user_id
    # Made-up requests for each status, with and without results.
    made = [(-1, None, 5), (-2, reader, 0), (-3, reader, 3), (-4, "novo_usuario_9", 60), (-5, "novo_usuario_9", 0), (-6, "Novo_usuario_9", 5)]
    requests = model_job._requests(inputs).union(spark.createDataFrame(made, "request_id long, user_id string, k int"))
    answers = model_job.answers_by_prefix(inputs, stored, requests).toPandas().set_index("request_id")
    requests = requests.toPandas().set_index("request_id")
    assert set(answers.index) == set(requests.index) and answers.index.is_unique
    cold = signals_job.cold_start_recommendations(spark, sf001, 60).toPandas().sort_values("rank").item_id.to_list()
    known = set(stored.user_index.toPandas().user_id)
    rankable = set(cold) | set(inputs.rankable.select("item_id").toPandas().item_id)
    seen = stored.seen.toPandas().groupby("user_id").item_id.agg(set)
    for request, a in answers.iterrows():
        k, user = max(int(requests.k[request]), 0), requests.user_id[request]
        assert a.user_id == user and a.n_results == len(a.results)
        got = [r.item_id for r in a.results]
        assert [r["rank"] for r in a.results] == list(range(1, len(got) + 1))
        if user is None:
            assert (a.strategy, a.status, got) == (None, 400, [])
            continue
        new = user.startswith("novo_usuario_")
        assert a.strategy == ("cold_start" if new else "modelo") and a.status == (200 if got else 404)
        if new:
            assert got == cold[:k]
        elif user in known:
            unread = rankable - seen.get(user, set())
            assert len(got) == min(k, len(unread)) and set(got) <= unread
        else:
            assert got == []
    assert set(answers.status) == {200, 400, 404}


def test_one_encoding_for_all_histories(spark):
    # Made-up histories in both encodings.
    texts = ['["a", " b", null, ""]', "a, b", "[]", "", None, "[a,,b]"]
    df = spark.createDataFrame([(t,) for t in texts], "history string")
    read = lambda encoding: [r.h for r in df.select(parse_id_list(F.col("history"), encoding).alias("h")).collect()]
    assert read("json") == [["a", "b"], None, [], None, None, None]
    assert read("delimited")[1:] == [["a", "b"], [], [], None, ["a", "b"]]


def test_histories_without_any_format_are_an_error(spark, inputs):
    nothing = inputs.raw_logs.withColumn("history", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="no history parses"):
        prepare.clean_logs_in_table_format(nothing)


def test_tail_split_cuts_once_in_user_order(spark):
    rng = np.random.default_rng(2)
    rows = [(int(u), i, float(i % 2)) for u in rng.permutation(40) for i in range(rng.integers(1, 9))]
    examples = spark.createDataFrame(rows, "user_idx long, item_idx long, label double").repartition(6)
    got = sampling.split_tail(examples).toPandas().sort_values(["user_idx", "label", "item_idx"], ascending=[True, False, True])
    n_train = len(rows) * 8 // 10
    assert list(got.split) == ["train"] * n_train + ["validation"] * (len(rows) - n_train)


def test_ranking_reads_stored_signals_until_inputs_change(spark, sf001, inputs):
    first, again = (signals_job.ranking_inputs(spark, sf001).rankable for _ in range(2))
    assert first.inputFiles() == again.inputFiles() and not [f for f in again.inputFiles() if "reading_logs" in f]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, inputs.rankable.collect()))


def test_unread_pairs_are_made_after_the_last_shuffle(spark):
    seen = spark.createDataFrame([("a", 0, 1), ("a", 0, 2), ("b", 1, 0)], "user_id string, user_idx long, item_idx long")
    index = spark.range(4).selectExpr("concat('i', id) AS item_id", "id AS item_idx")
    pairs = model_job.unseen_pairs(seen, index)
    assert sorted((r.user_id, r.item_idx) for r in pairs.collect()) == [("a", 0), ("a", 3), ("b", 1), ("b", 2), ("b", 3)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join")
