"""Round trips, restarts, idempotent merges, approximations and hand-built edge cases."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pressroom.functions.lists import parse_id_list, parse_number_list
from pressroom.operators import approx, catalogue, frames, interactions, prepare
from pressroom.plans import prepare_job, views_job
from pressroom.plans.context import Inputs
from pressroom.sources import store
from pressroom.streaming import aggregates, batchlog, incremental, ingest
from pressroom.streaming.views import clean_page_views


def scratch() -> str:
    return tempfile.mkdtemp(prefix="pressroom-test-")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_history_encodings(spark):
    # Made-up list texts covering each encoding and its dirt.
    texts = ['["a","b"]', "[a, b]", "a, b", "[]", "", "a,,b,", None, '[1, "x"]', ' ["a\\t", null, " c"]', "a,\tb "]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.h for r in df.select(parse_id_list(F.col("s")).alias("h")).collect()]
    assert got == [["a", "b"], ["a", "b"], ["a", "b"], [], [], ["a", "b"], None, ["1", "x"], ["a", "c"], ["a", "b"]]


def test_histories_are_parsed_once(spark, sf001):
    plan = Inputs(spark, sf001).interactions._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("jsontostructs") + plan.lower().count("from_json") == 1


def test_engagement_lists_keep_positions(spark):
    # Made-up engagement texts: a bad entry stays in place as NULL.
    df = spark.createDataFrame([("1, x, 3",), ("[1,2]",), ("[1.5, 2]",), ("",), ("[]",)], "s string")
    ints = [r.v for r in df.select(parse_number_list(F.col("s"), "int").alias("v")).collect()]
    assert ints == [[1, None, 3], [1, 2], [None, 2], [], []]
    dbl = [r.v for r in df.select(parse_number_list(F.col("s"), "double").alias("v")).collect()]
    assert dbl[2] == [1.5, 2.0]


def test_view_times_cleaning(spark):
    # Made-up view times: seconds instead of milliseconds, out-of-range years, junk.
    ms_2026 = 1780000000000
    texts = [f"{ms_2026}, 0, -1, 99999999999999, null", ", ".join(str(ms_2026 + i) for i in range(60))]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp_history string")
    rows = df.select(prepare.clean_view_times(F.col("timestamp_history"), prepare.PrepareParams()).alias("v")).collect()
    assert len(rows[0].v) == 2  # 2026 and the epoch itself; 1969 and 5138 are dropped
    assert len(rows[1].v) == 50


def test_dense_index_is_dense_and_ordered(spark):
    ids = ["u10", "u2", "u1", None, "u2", "ü", "a"]
    df = spark.createDataFrame([(i,) for i in ids], "user_id string").repartition(3)
    for rows_per_range in (1, 2, 100):
        out = frames.dense_index(df, "user_id", "user_idx", rows_per_range).orderBy("user_idx").toPandas()
        assert list(out.user_id) == sorted({i for i in ids if i is not None})
        assert list(out.user_idx) == list(range(len(out)))


def test_running_total_before(spark):
    df = spark.createDataFrame([(i, i % 3 + 1) for i in range(50)], "k long, v long")
    got = frames.running_total_before(df, "k", "v", "before", rows_per_range=10).orderBy("k").toPandas()
    expect = (got.v.cumsum() - got.v).tolist()
    assert got.before.tolist() == expect


def test_catalogue_merge_is_idempotent_and_order_free(spark, odd):
    inp = Inputs(spark, odd)
    clean = inp.clean_articles
    left = clean.where(F.xxhash64("item_id") % 2 == 0)
    right = clean.where(~(F.xxhash64("item_id") % 2 == 0) | F.col("item_id").isNull())
    root_a, root_b = scratch(), scratch()
    for batch in (left, right, left):
        catalogue.merge_catalogue_batch(spark, root_a, batch)
    for batch in (right, left):
        catalogue.merge_catalogue_batch(spark, root_b, batch)
    one_shot = catalogue.upsert_articles(clean)
    assert same_rows(catalogue.current_catalogue(spark, root_a, clean.schema), one_shot)
    assert same_rows(catalogue.current_catalogue(spark, root_b, clean.schema), one_shot)
    assert catalogue.merge_catalogue_batch(spark, root_a, clean) == 0
    changed = clean.where(F.col("item_id").isNotNull()).limit(1).withColumn("caption", F.lit("a caption made up for the test"))
    assert catalogue.merge_catalogue_batch(spark, root_a, changed) == 1


def test_prepare_then_resume_reuses_and_ignores_half_written(spark, sf001):
    root = scratch()
    manifest = prepare_job.prepare_reading_data(spark, sf001, out_root=root).first()
    assert manifest.n_log_rows == Inputs(spark, sf001).raw_logs.count()
    commits = store.commits(spark, root)
    assert len(commits) == 1
    # A stopped run leaves tables without a commit manifest; it must be ignored.
    Inputs(spark, sf001).clean_logs.limit(3).write.parquet(f"{root}/users/v=99999999T999999999999-deadbeef")
    resumed = prepare_job.resume_prepared_data(spark, sf001, out_root=root)
    assert len(store.commits(spark, root)) == 1
    assert same_rows(resumed, Inputs(spark, sf001).clean_logs)


def test_resume_rebuilds_when_nothing_usable(spark, sf001):
    root = scratch()
    rows = prepare_job.resume_prepared_data(spark, sf001, out_root=root)
    assert len(store.commits(spark, root)) == 1
    assert same_rows(rows, Inputs(spark, sf001).clean_logs)


def test_missing_input_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        prepare_job.prepare_tables(spark, "/nonexistent/logs-*.csv", "/nonexistent/items-*.csv", scratch())


def test_csv_catalogue_with_newlines_and_quotes(spark):
    folder = scratch()
    # Made-up catalogue rows: a body with a newline, commas and doubled quotes.
    pd.DataFrame(
        {"page": ["p1", " p2\t"], "url": ["u1", "u2"], "issued": ["2026-06-01 10:00:00+00:00", "n/d"], "modified": [None, None],
         "title": ["T1", "T2"], "body": ['line one,\nline "two"', "b"], "caption": ["c1", None]}
    ).to_csv(f"{folder}/items-0.csv", index=False)
    from pressroom.sources.raw import read_articles

    got = prepare.clean_articles(read_articles(spark, f"{folder}/items-*.csv", fmt="csv")).orderBy("item_id").collect()
    assert [r.item_id for r in got] == ["p1", "p2"]
    assert got[0].body == 'line one,\nline "two"'
    assert got[1].published_at is None and got[1].content_text == "T2 "


def test_batch_log_never_doubles_a_batch(spark):
    root = scratch()
    df = spark.range(5)
    batchlog.write_batch(df, 0, root)
    batchlog.write_batch(df, 0, root)
    batchlog.write_batch(df, 1, root)
    assert batchlog.read_batches(spark, root, "id bigint").count() == 10


def _landing_copy(spark, tables_dir: str, n_files: int) -> list[str]:
    """Split the page views into files of consecutive arrival times, as a landing
    folder receives them; returns the file paths in arrival order."""
    import glob

    folder = scratch()
    views = spark.read.parquet(f"{tables_dir}/page_views.parquet")
    secs = sorted(r[0] for r in views.select(F.unix_micros("received_at")).collect())
    bounds = [secs[0]] + [secs[len(secs) * i // n_files] for i in range(1, n_files)] + [secs[-1] + 1]
    out = []
    for i in range(n_files):
        part = views.where((F.unix_micros("received_at") >= bounds[i]) & (F.unix_micros("received_at") < bounds[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/chunk{i}")
        out.extend(sorted(glob.glob(f"{folder}/chunk{i}/part-*.parquet")))
    return out


def test_ingest_restart_gives_the_one_shot_table(spark, odd):
    landing = _landing_copy(spark, odd, 4)
    staged = scratch()
    paths = ingest.IngestPaths(scratch())
    import shutil

    for i, path in enumerate(landing[:2]):
        shutil.copy(path, f"{staged}/views-{i:03d}.parquet")
    ingest.run_ingest(spark, staged, paths)
    for i, path in enumerate(landing[2:], start=2):
        shutil.copy(path, f"{staged}/views-{i:03d}.parquet")
    ingest.run_ingest(spark, staged, paths)
    ingest.run_ingest(spark, staged, paths)
    streamed = ingest.clean_views(spark, paths)
    batch = clean_page_views(spark.read.parquet(f"{odd}/page_views.parquet"))
    assert streamed.count() == streamed.select("view_id").distinct().count()
    assert same_rows(streamed, batch.select(*streamed.columns))
    quarantine = spark.read.parquet(paths.quarantine)
    assert quarantine.where(F.trim(F.coalesce(F.col("page"), F.lit(""))) != "").count() == 0


def test_stream_view_counts_equal_one_shot(spark, odd):
    got = aggregates.stream_view_counts(spark, odd)
    views = clean_page_views(spark.read.parquet(f"{odd}/page_views.parquet"))
    want = views.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count_distinct("user_id").alias("n_viewers"),
        F.min("viewed_at").alias("first_viewed_at"),
        F.max("viewed_at").alias("last_viewed_at"),
    )
    assert same_rows(got, want.select(*got.columns))


def test_daily_merge_is_idempotent(spark, odd):
    views = clean_page_views(spark.read.parquet(f"{odd}/page_views.parquet"))
    root = scratch()
    first = incremental.refresh_counts(spark, views, root)
    again = incremental.refresh_counts(spark, views, root)
    assert same_rows(first, again)
    want = views.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_views"))
    assert same_rows(first.select("item_id", "n_views"), want)


def test_approximations_within_bounds(spark, sf01):
    views = clean_page_views(spark.read.parquet(f"{sf01}/page_views.parquet"))
    readers = approx.approx_distinct_readers(views).toPandas().set_index("item_id")
    exact = views.groupBy("item_id").agg(F.count_distinct("user_id").alias("e")).toPandas().set_index("item_id").e
    exact = exact.reindex(readers.index)
    rel = (readers.readers - exact).abs() / exact.where(exact > 0, 1)
    assert (rel <= 0.05).all()
    assert ((readers.readers == 0) == (exact == 0)).all()
    q = approx.approx_engagement_quantiles(views).toPandas().set_index("item_id")
    values = views.where(F.col("time_on_page_ms").isNotNull()).select("item_id", "time_on_page_ms").toPandas()
    for item, g in values.groupby("item_id"):
        s = sorted(g.time_on_page_ms)
        n = len(s)
        for col, quant in (("p50_ms", 0.5), ("p90_ms", 0.9)):
            v = q.loc[item, col]
            ranks = [i + 1 for i, x in enumerate(s) if x == v]
            assert ranks, (item, col)
            slack = max(0.01 * n, 1)
            assert min(abs(r - quant * n) for r in ranks) <= slack + 1


def test_top_pages_match_exact_counts(spark, sf01):
    views = clean_page_views(spark.read.parquet(f"{sf01}/page_views.parquet"))
    top = approx.approx_top_pages(views).toPandas()
    exact = views.groupBy("item_id").count().toPandas().sort_values(["count", "item_id"], ascending=[False, True]).head(20)
    assert list(top.item_id) == list(exact.item_id)


def test_decayed_popularity_weights(spark):
    # Made-up views at known ages before the as-of time.
    rows = [("a", datetime(2026, 6, 30, 0, 0)), ("a", datetime(2026, 7, 1, 0, 0)), ("b", datetime(2026, 6, 29, 0, 0))]
    views = spark.createDataFrame(rows, "item_id string, viewed_at timestamp")
    from pressroom.operators.signals import decayed_popularity

    got = {r.item_id: r for r in decayed_popularity(views).collect()}
    assert abs(got["a"].decayed_views - 1.5) < 1e-9 and abs(got["b"].decayed_views - 0.25) < 1e-9
    assert got["a"].popularity == 1.0 and got["b"].popularity == 0.0


def test_merge_user_histories_counts(spark, odd):
    inp = Inputs(spark, odd)
    merged = interactions.merge_user_histories(inp.clean_logs)
    assert merged.count() == inp.clean_logs.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    total = merged.agg(F.sum("n_entries")).first()[0]
    assert total == inp.interactions.where(F.col("user_id").isNotNull()).count()


def test_history_length_percentiles_are_values(spark, odd):
    out = views_job.approx_history_length_percentiles(spark, odd).first()
    merged = interactions.merge_user_histories(Inputs(spark, odd).clean_logs).toPandas()
    assert out.n_users == len(merged)
    assert {out.p50, out.p90, out.p99} <= set(merged.n_distinct)
