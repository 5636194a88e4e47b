"""Sessions, histories, counts and ingest give the same tables however their input is split, ordered or repeated."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta
from functools import reduce
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources import buckets
from pressroom.streaming import aggregates, histories, incremental, ingest
from pressroom.streaming.views import clean_page_views

START = datetime(2026, 6, 1, 23, 0)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="pressroom-test-")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def sessions_by_hand(views: list[tuple[str, int, str]]) -> list[tuple]:
    found = []
    for user in sorted({u for u, _, _ in views}):
        own = sorted((m, i) for u, m, i in views if u == user)
        groups = [[own[0]]]
        for view in own[1:]:
            groups[-1].append(view) if view[0] - groups[-1][-1][0] < 30 else groups.append([view])
        found += [(user, START + timedelta(minutes=g[0][0]), START + timedelta(minutes=g[-1][0]), len(g), len({i for _, i in g})) for g in groups]
    return found


def test_sessions_for_any_order_and_split(spark):
    rng = random.Random(7)
    # Made-up views by minute; "late" has a view that joins two sessions, "edge" pauses of 29 and 30 minutes.
    views = [("late", 0, "a"), ("late", 50, "b"), ("late", 25, "a"), ("edge", 0, "a"), ("edge", 29, "a"), ("edge", 59, "b")]
    views += [(f"u{rng.randrange(4)}", rng.randrange(3000), rng.choice("abcdef")) for _ in range(300)]
    want = sorted(sessions_by_hand(views))
    for pieces in (1, 3, 10):
        rng.shuffle(views)
        batches = [
            aggregates._session_partial(spark.createDataFrame([(u, START + timedelta(minutes=m), i) for u, m, i in views[k::pieces]], "user_id string, viewed_at timestamp, item_id string"))
            for k in range(pieces)
        ]
        assert sorted(map(tuple, aggregates.sessions(reduce(DataFrame.union, batches)).collect())) == want


def test_histories_merge_in_any_order_and_rewrite_only_changed_buckets(spark):
    reads = lambda rows: spark.createDataFrame(rows, histories.READS_SCHEMA)
    logs = [("a", "x", True), ("a", None, True), ("b", None, True), ("c", "y", True), ("c", None, True)]
    views = [("a", "x", False), ("a", "w", False), ("b", "z", False), ("A", "x", False)]
    tables = []
    for batches in ([logs, views, views], [views[2:], views[:2], logs], [logs + views]):
        root = scratch()
        for batch in batches:
            histories.merge_reads(spark, root, reads(batch))
        assert histories.merge_reads(spark, root, reads(views)) == 0
        tables.append(sorted(map(tuple, histories.histories(spark, root).collect())))
    assert tables[0] == tables[1] == tables[2] == [
        ("A", ["x"], 1, 1, True), ("a", ["w", "x"], 2, 1, False), ("b", ["z"], 1, 1, False), ("c", ["y"], 1, 0, False),
    ]
    before = buckets._manifest(spark, root)
    assert histories.merge_reads(spark, root, reads([("c", "new", False), ("a", "w", False)])) == 1
    after = buckets._manifest(spark, root)
    assert sum(before[key] != after[key] for key in before) == 1


def test_a_refresh_writes_the_histories_once(spark, odd):
    root = scratch()
    got = histories.refresh_reading_histories(spark, odd, root)
    assert got.where("is_new_reader").count() > 0 and got.where("not is_new_reader").count() > 0
    assert len(list(Path(root, buckets.COMMITS).glob("v=*"))) == 1


@pytest.fixture(scope="module")
def views(spark, odd):
    return clean_page_views(spark.read.parquet(f"{odd}/page_views.parquet")).checkpoint()


def test_counts_keep_both_halves_of_a_day(spark, views):
    root = scratch()
    for half in (0, 1, 0):
        got = incremental.refresh_counts(spark, views.where(F.col("view_id") % 2 == half), root)
    assert same_rows(got.select("item_id", "n_views"), views.groupBy("item_id").count())
    assert incremental.merge_days(spark, root, views) == []


def test_a_replaced_file_is_read_anew(spark, odd):
    folder, table = scratch(), pq.read_table(f"{odd}/page_views.parquet")
    for rows in (table.slice(0, 40), table):
        pq.write_table(rows, f"{folder}/page_views.parquet")
        want = clean_page_views(spark.read.parquet(f"{folder}/page_views.parquet")).count()
        assert ingest.ingest_page_views(spark, folder).count() == want
    assert want > 40
