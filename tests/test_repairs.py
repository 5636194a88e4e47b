"""Late files, replaced inputs, repeated merges and values that only look like numbers or times."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from pressroom.functions.lists import parse_number_list
from pressroom.functions.times import parse_text_timestamp
from pressroom.operators.approx import approx_distinct_readers
from pressroom.plans import prepare_job
from pressroom.streaming import incremental, ingest
from pressroom.streaming.views import clean_page_views


def scratch() -> str:
    return tempfile.mkdtemp(prefix="pressroom-test-")


def test_older_views_landing_last_and_repeats_in_later_files(spark, odd):
    views = spark.read.parquet(f"{odd}/page_views.parquet")
    middle = views.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    folder, root = scratch(), scratch()
    table = f"{folder}/page_views.parquet"
    for part in (views.where(F.col("received_at") >= middle), views.where(F.col("received_at") < middle), views.limit(50)):
        part.coalesce(1).write.mode("append").parquet(table)
        paths = ingest.ingest_tables(spark, folder, root)
    got = {r.view_id for r in spark.read.parquet(paths.clean).select("view_id").collect()}
    want = [r.view_id for r in clean_page_views(views).select("view_id").collect()]
    assert spark.read.parquet(paths.clean).count() == len(want) and got == set(want)


def test_replaced_logs_are_prepared_anew(spark, sf001):
    folder, root = scratch(), scratch()
    logs = spark.read.parquet(f"{sf001}/reading_logs.parquet")
    spark.read.parquet(f"{sf001}/articles.parquet").write.parquet(f"{folder}/articles.parquet")
    logs.limit(20).write.parquet(f"{folder}/reading_logs.parquet")
    few = prepare_job.resume_prepared_data(spark, folder, out_root=root).count()
    logs.write.mode("append").parquet(f"{folder}/reading_logs.parquet")
    assert prepare_job.resume_prepared_data(spark, folder, out_root=root).count() > few


def test_half_a_day_then_the_whole_day(spark, odd):
    views, root = clean_page_views(spark.read.parquet(f"{odd}/page_views.parquet")), scratch()
    incremental.refresh_counts(spark, views.where("view_id % 2 = 0"), root)
    got = incremental.refresh_counts(spark, views, root).select("item_id", "n_views")
    want = views.groupBy("item_id").agg(F.count("*").alias("n_views"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_only_plain_numbers_and_times_are_read(spark):
    row = spark.createDataFrame([("1.5, 12d, 0x1p3, NaN, inf, .5, 2e1", "2026-06-01 10:00:00\n")], "n string, t string")
    got = row.select(parse_number_list(F.col("n"), "double").alias("n"), parse_text_timestamp(F.col("t")).alias("t")).first()
    assert got.n == [1.5, None, None, None, None, 0.5, 20.0] and got.t is None


def test_small_reader_counts_are_near_exact(spark):
    views = spark.range(60000).select((F.col("id") % 3000).alias("item_id"), F.concat(F.lit("u"), F.col("id").cast("string")).alias("user_id"))
    views = views.where("cast(substring(user_id, 2) as long) div 3000 < 2 + item_id % 19")
    exact = views.groupBy("item_id").agg(F.countDistinct("user_id").alias("exact"))
    off = approx_distinct_readers(views).join(exact, "item_id").where("abs(readers - exact) > 0.05 * exact")
    assert off.count() == 0
