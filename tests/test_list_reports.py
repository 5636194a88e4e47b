"""Reports on personal lists against plain counting, and the replay and also-read operators on hand-made rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pressroom.operators import also_read, replay
from pressroom.plans import model_job, signals_job

LISTS = "user_id string, item_id string"


@pytest.fixture(scope="module")
def ranked(spark, sf001):
    inputs = signals_job.ranking_inputs(spark, sf001)
    return inputs, model_job.hybrid_lists(inputs, model_job.trained_model(inputs), 5)


def test_explained_lists_add_up(ranked):
    inputs, lists = ranked
    shown = {(r.user_id, r["rank"]): r for r in model_job.explained_lists(lists, inputs.labels).collect()}
    labels = {r.item_id: r.label for r in inputs.labels.collect()}
    rows = lists.collect()
    assert len(shown) == len(rows) > 0
    for r in rows:
        s = shown[r.user_id, r["rank"]]
        parts = s.weight_model * s.model_percent + s.weight_popularity * s.popularity_percent + 100 * s.weight_recency * s.recency
        assert s.item_id == r.item_id and s.score == pytest.approx(r.score, abs=5.1e-5) and parts / 100 == pytest.approx(r.score, abs=1e-3)
        assert (s.published_on, s.age_label) == (str(r.published_on), labels[r.item_id])


def test_novelty_is_the_mean_popularity_rank(spark):
    rankable = spark.createDataFrame([("a", 9), ("b", 5), ("c", 5), ("d", 1)], "item_id string, n_views long")
    lists = spark.createDataFrame([("u", "a"), ("u", "d"), ("v", "b"), ("v", "c"), ("w", "c")], LISTS)
    got = {r.user_id: (r.n_items, r.mean_rank) for r in model_job.list_novelty(lists, rankable).collect()}
    assert got == {"u": (2, 2.5), "v": (2, 2.0), "w": (1, 2.0)}
    assert model_job.list_novelty(lists.limit(0), rankable).count() == 0


def test_weeks_start_on_monday(spark):
    at = lambda *t: datetime(*t, tzinfo=timezone.utc)
    # 2026-06-01 is a Monday.
    dated = spark.createDataFrame([("a", at(2026, 5, 31, 23, 59, 59)), ("b", at(2026, 6, 1)), ("c", at(2026, 6, 7, 23)), ("d", at(2026, 6, 8))], "item_id string, published_at timestamp")
    recommended = spark.createDataFrame([("b",), ("b",), ("d",), ("unknown",)], "item_id string")
    got = {str(r.week_start): tuple(r)[1:] for r in model_job.coverage_by_week(recommended, dated).collect()}
    assert got == {"2026-05-25": (1, 0, 0.0), "2026-06-01": (2, 1, 0.5), "2026-06-08": (1, 1, 1.0)}


def test_long_histories_are_counted_over_blocks(spark):
    reads = [(u, i) for u in range(4) for i in range(17) if (i * (u + 1)) % 5 != 1]
    seen = spark.createDataFrame([(u, i, f"{i:02}") for u, i in reads], "user_idx long, item_idx long, item_id string")
    got = also_read.also_read_articles(seen, k=50, articles_per_block=3).collect()
    want = Counter((f"{i:02}", f"{j:02}") for u, i in reads for v, j in reads if u == v and i != j)
    assert {(r.item_id, r.related_item_id): r.n_common for r in got} == dict(want) and len(got) == len(want)
    assert also_read.also_read_articles(seen.limit(0)).count() == 0


def test_later_views_change_no_earlier_signals(spark):
    start = datetime(2026, 6, 1, tzinfo=timezone.utc)
    minutes = lambda m: start + timedelta(minutes=m)
    # Viewed and received: one late view, one whose clock ran ahead, and two that meet a moment exactly.
    rows = [(1, "u", "a", 0, 0), (2, "u", "a", 0, 90), (3, "v", "a", 60, 60), (4, "u", "a", 90, 91), (5, None, "a", 100, 100), (6, "u", "b", 125, 120), (7, "u", "a", 200, 200)]
    views = spark.createDataFrame([(k, u, i, minutes(v), minutes(r)) for k, u, i, v, r in rows], "view_id long, user_id string, item_id string, viewed_at timestamp, received_at timestamp")
    dated = spark.createDataFrame([("a", start)], "item_id string, published_at timestamp")
    of = lambda some: {r.view_id: (r.n_item_views, r.n_reader_views, r.seen_before, r.recency) for r in replay.signals_at_view_time(some, dated).collect()}
    whole = of(views)
    assert whole == {1: (0, 0, False, 1.0), 2: (0, 0, False, 1.0), 3: (1, 0, False, 1.0), 4: (2, 1, True, 1.0), 6: (0, 3, False, None), 7: (5, 4, True, 1.0)}
    early = of(views.where(F.col("view_id") <= 4))
    assert early == {k: whole[k] for k in early}
    assert of(views.limit(0)) == {}
    none = replay.tune_cold_start_weights(views.limit(0), dated).collect()
    assert [(r.popularity_percent, r.n_trials, r.n_hits, r.hit_rate, r.is_best) for r in none] == [(10 * s, 0, 0, 0.0, s == 10) for s in range(11)]


def test_frequent_keys_are_counted_by_the_hour(spark):
    start = datetime(2026, 6, 1, tzinfo=timezone.utc)
    rows = [(k, "ab"[k % 5 == 0], start + timedelta(minutes=k * 37 % 300), start + timedelta(minutes=k * 37 % 300 + k % 90)) for k in range(60)]
    views = spark.createDataFrame(rows, "view_id long, item_id string, viewed_at timestamp, received_at timestamp")
    of_item = spark.createDataFrame([("a", 7), ("b", 8)], "item_id string, size int")
    want = {k: (sum(i == j and r < v and k != m for m, j, _, r in rows), {"a": 7, "b": 8}[i]) for k, i, v, _ in rows}
    for most in (5, 20, 100):
        counted = replay.count_known(views, views, ["item_id"], "n", of_item, most=most).collect()
        assert {r.view_id: (r.n, r["size"]) for r in counted} == want


def test_repeated_reads_need_no_time_line(spark, monkeypatch):
    """A time line moves every view twice; whether an article was seen before follows from its two earliest arrivals."""
    lines, count = [], replay.count_known
    monkeypatch.setattr(replay, "count_known", lambda *args: lines.append(args[2]) or count(*args))
    views = spark.createDataFrame([], "view_id long, user_id string, item_id string, viewed_at timestamp, received_at timestamp")
    assert replay.signals_at_view_time(views, spark.createDataFrame([], "item_id string, published_at timestamp")).isEmpty()
    assert lines == [["item_id"], ["user_id"]]
