"""What was known at an earlier moment: signals per view, and a replay of the cold-start list day by day.

A view is known from the moment it is received. Signals that only use views
known at the time leak nothing of the future, so blend weights can be learnt
from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scoring import minmax, recency_tier, score6
from ..functions.times import SECONDS_PER_DAY, seconds_between
from ..streaming.views import CLEAN_VIEWS_CTE
from .catalogue import CATALOGUE_CTES
from .ranking import top_k_per
from .sqltext import with_ctes

SECONDS_PER_BUCKET = 3600
VIEWS_AT_ONCE = 1_000_000
LIST_LENGTH = 5
# Popularity counts for 0, 10, ..., 100 percent of the score.
WEIGHT_STEPS = 10


def count_known(
    asked: DataFrame, views: DataFrame, keys: list[str], out: str, of_key: DataFrame | None = None, most: int = VIEWS_AT_ONCE
) -> DataFrame:
    """Adds ``out``: how many other ``views`` with the same ``keys`` were received before each row's ``viewed_at``.

    ``asked`` are rows of ``views``. Arrivals and questions are laid on one
    time line per key. Where a key has more than ``most`` views, its line is cut
    by hour, and each hour starts with the number of earlier arrivals, so a task
    never sorts a whole frequent key. ``of_key`` has further columns, at most one
    row per key; they join the lines as rows, so the views are not shuffled for them.
    """
    frequent = views.groupBy(*keys).count().where(F.col("count") > most).select(*keys, F.lit(True).alias("_frequent")).checkpoint()
    questions = asked.withColumn("_time", F.col("viewed_at")).withColumn("_arrived", F.lit(0).cast("long"))
    arrivals = views.select(*keys, F.col("received_at").alias("_time"), F.lit(1).cast("long").alias("_arrived"))
    line = questions.withColumn("_asked", F.lit(True)).unionByName(arrivals, allowMissingColumns=True)
    hour = F.when(F.col("_frequent"), F.floor(F.unix_seconds("_time") / SECONDS_PER_BUCKET))
    line = line.join(F.broadcast(frequent), keys, "left").withColumn("_hour", hour)
    hours = line.where("_frequent").groupBy(*keys, "_hour").agg(F.sum("_arrived").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    starts = hours.select(*keys, "_hour", F.coalesce(earlier, F.lit(0)).alias("_arrived"))
    more = []
    if of_key is not None:
        more = [c for c in of_key.columns if c not in keys]
        uncut = of_key.join(F.broadcast(frequent), keys, "left_anti")
        starts = starts.join(of_key, keys, "left").unionByName(uncut, allowMissingColumns=True)
    # At equal times questions come first: a view received at that very moment is not known yet.
    order = [F.col("_time").asc_nulls_first(), F.col("_asked").desc_nulls_last()]
    part = Window.partitionBy(*keys, "_hour").orderBy(*order)
    so_far = F.sum("_arrived").over(part.rowsBetween(Window.unboundedPreceding, 0))
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = line.drop("_frequent").unionByName(starts, allowMissingColumns=True)
    counted = counted.withColumns({"_so_far": so_far, **{c: F.max(c).over(whole) for c in more}}).where("_asked")
    itself = (F.col("received_at") < F.col("viewed_at")).cast("long")
    return counted.withColumn(out, F.col("_so_far") - itself).drop("_time", "_arrived", "_asked", "_hour", "_so_far")


def seen_before(asked: DataFrame, views: DataFrame) -> DataFrame:
    """Adds ``seen_before``: whether another view by the same reader of the same article was received before ``viewed_at``.

    The two earliest arrivals of each reader and article answer this for all their
    views: a view that arrived in time itself needs the second one to be in time too.
    """
    keys = ["user_id", "item_id"]
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("received_at"))
    earliest = views.select(*keys, "received_at").withColumn("_place", place).where(F.col("_place") <= 2)
    # Structs also order missing times, which come first.
    arrival = F.struct("received_at")
    earliest = earliest.groupBy(*keys).agg(F.min(arrival).alias("_first"), F.max(F.when(F.col("_place") == 2, arrival)).alias("_second"))
    itself, moment = F.col("received_at") < F.col("viewed_at"), F.struct(F.col("viewed_at").alias("received_at"))
    seen = F.when(itself, F.coalesce(F.col("_second") < moment, F.lit(False))).when(~itself, F.col("_first") < moment)
    return asked.join(earliest, keys).withColumn("seen_before", seen).drop("_first", "_second")


def signals_at_view_time(views: DataFrame, dated: DataFrame) -> DataFrame:
    """Popularity, recency and the reader's past as known when each identified view happened."""
    views = views.select("view_id", "user_id", "item_id", "viewed_at", "received_at")
    identified = views.where(F.col("user_id").isNotNull())
    known = count_known(identified, views, ["item_id"], "n_item_views", dated.select("item_id", "published_at"))
    known = count_known(known, identified, ["user_id"], "n_reader_views")
    known = seen_before(known, identified)
    age = seconds_between(F.col("viewed_at"), F.col("published_at")) / SECONDS_PER_DAY
    return known.select(
        "view_id", "user_id", "item_id", "viewed_at", "n_item_views", "n_reader_views", "seen_before",
        F.when(F.col("published_at").isNotNull(), recency_tier(age)).alias("recency"),
    )


def _day(moment):
    return F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY)


def views_before_each_day(views: DataFrame) -> DataFrame:
    """(item_id, day, n): views received before the start of each day that has views, for items with any."""
    arrived = views.groupBy("item_id", _day(F.col("received_at")).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = views.agg(F.collect_set(_day(F.col("viewed_at")))).scalar()
    first = arrived.groupBy("item_id").agg(F.min("day").alias("first"))
    later = first.withColumn("days", days).select("item_id", F.explode(F.filter("days", lambda d: d > F.col("first"))).alias("day"), F.lit(True).alias("asked"))
    before = Window.partitionBy("item_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    line = arrived.unionByName(later, allowMissingColumns=True)
    return line.withColumn("n", F.sum("n").over(before)).where("asked").select("item_id", "day", "n")


def tune_cold_start_weights(views: DataFrame, dated: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """How often the cold-start list of each day holds an article its readers view that day, per weighting.

    Every day's list uses the views received before it. One bit per weighting
    marks the listed articles, so each reader's day is reduced once for all
    weightings. Days before the first list count as misses.
    """
    counts = views_before_each_day(views)
    bounds = counts.groupBy("day").agg(F.min("n").alias("lo"), F.max("n").alias("hi"))
    age = (F.col("day") * SECONDS_PER_DAY * 1_000_000 - F.unix_micros("published_at")) / 1_000_000.0 / SECONDS_PER_DAY
    signals = counts.join(dated.select("item_id", "published_at"), "item_id").join(bounds, "day").select(
        "item_id", "day", minmax(F.col("n"), F.col("lo"), F.col("hi"), 0.5).alias("popularity"), recency_tier(age).alias("recency")
    )
    weight = F.col("step") / F.lit(float(WEIGHT_STEPS))
    scored = signals.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(WEIGHT_STEPS)))).select(
        "item_id", F.struct("day", "step").alias("list"), score6(weight * F.col("popularity") + (1 - weight) * F.col("recency")).alias("score")
    )
    listed = top_k_per(scored, "list", k, [F.col("score").desc(), F.col("item_id")])
    listed = listed.groupBy("list.day", "item_id").agg(F.bit_or(F.expr("shiftleft(1, list.step)")).alias("lists"))
    viewed = views.where(F.col("user_id").isNotNull()).select("user_id", _day(F.col("viewed_at")).alias("day"), "item_id").distinct()
    trials = viewed.join(listed, ["day", "item_id"], "left").groupBy("user_id", "day").agg(F.bit_or("lists").alias("lists"))
    steps = range(WEIGHT_STEPS + 1)
    hits = F.array(*[F.count_if(F.getbit("lists", F.lit(s)) == 1) for s in steps])
    totals = trials.agg(F.count(F.lit(1)).alias("n_trials"), hits.alias("hits"))
    best = F.array_max(F.transform("hits", lambda n, step: F.named_struct(F.lit("n"), n, F.lit("step"), step)))["step"]
    rows = totals.select("n_trials", best.alias("best"), F.posexplode("hits").alias("step", "n_hits"))
    return rows.select(
        (F.col("step") * (100 // WEIGHT_STEPS)).cast("int").alias("popularity_percent"), "n_trials", "n_hits",
        F.coalesce(F.try_divide(F.col("n_hits").cast("double"), F.col("n_trials")), F.lit(0.0)).alias("hit_rate"),
        (F.col("step") == F.col("best")).alias("is_best"),
    )


# ---------------------------------------------------------------------------
# DuckDB reference SQL

_TIER = """CASE WHEN {age} <= 1 THEN 1.0 WHEN {age} <= 7 THEN 0.8 WHEN {age} <= 30 THEN 0.6
            WHEN {age} <= 90 THEN 0.4 WHEN {age} <= 180 THEN 0.2 ELSE 0.1 END::DOUBLE"""

SIGNALS_AT_VIEW_TIME_SQL = with_ctes(
    [CLEAN_VIEWS_CTE, *CATALOGUE_CTES],
    f"""SELECT v.view_id, v.user_id, v.item_id, v.viewed_at, i.n AS n_item_views, u.n AS n_reader_views, u.same > 0 AS seen_before,
       CASE WHEN c.published_at IS NOT NULL THEN {_TIER.format(age="((epoch_us(v.viewed_at) - epoch_us(c.published_at)) / 1e6 / 86400)")} END AS recency
FROM clean_views v
JOIN (SELECT a.view_id, count(b.view_id) AS n
      FROM clean_views a LEFT JOIN clean_views b ON a.item_id = b.item_id AND b.received_at < a.viewed_at AND a.view_id != b.view_id
      GROUP BY a.view_id) i USING (view_id)
JOIN (SELECT a.view_id, count(b.view_id) AS n, count(*) FILTER (WHERE a.item_id = b.item_id) AS same
      FROM clean_views a LEFT JOIN clean_views b ON a.user_id = b.user_id AND b.received_at < a.viewed_at AND a.view_id != b.view_id
      GROUP BY a.view_id) u USING (view_id)
LEFT JOIN dated_catalogue c ON c.item_id = v.item_id
WHERE v.user_id IS NOT NULL""",
)

TUNE_COLD_START_WEIGHTS_SQL = with_ctes(
    [CLEAN_VIEWS_CTE, *CATALOGUE_CTES],
    f""", days AS (SELECT DISTINCT viewed_at::DATE AS day FROM clean_views),
counts AS (SELECT day, item_id, count(*) AS n FROM days JOIN clean_views ON received_at < day::TIMESTAMP GROUP BY ALL),
scaled AS (
  SELECT day, item_id, CASE WHEN max(n) OVER d = min(n) OVER d THEN 0.5
                            ELSE (n - min(n) OVER d)::DOUBLE / (max(n) OVER d - min(n) OVER d) END AS popularity
  FROM counts WINDOW d AS (PARTITION BY day)),
signals AS (
  SELECT day, item_id, popularity,
         {_TIER.format(age="((epoch_us(day::TIMESTAMP) - epoch_us(published_at)) / 1e6 / 86400)")} AS recency
  FROM scaled JOIN dated_catalogue USING (item_id)),
lists AS (
  SELECT step, day, item_id FROM (
    SELECT step, day, item_id, floor((step / 10e0 * popularity + (1 - step / 10e0) * recency) * 1e6 + 0.5) / 1e6 AS score
    FROM signals, range(11) t(step))
  QUALIFY row_number() OVER (PARTITION BY step, day ORDER BY score DESC, item_id) <= 5),
trials AS (SELECT DISTINCT user_id, viewed_at::DATE AS day FROM clean_views WHERE user_id IS NOT NULL),
hits AS (
  SELECT step, count(DISTINCT (v.user_id, l.day)) AS n
  FROM lists l JOIN clean_views v ON v.item_id = l.item_id AND v.viewed_at::DATE = l.day AND v.user_id IS NOT NULL GROUP BY step)
SELECT (10 * t.step)::INTEGER AS popularity_percent, c.n AS n_trials, coalesce(h.n, 0) AS n_hits,
       CASE WHEN c.n > 0 THEN coalesce(h.n, 0)::DOUBLE / c.n ELSE 0.0 END AS hit_rate,
       row_number() OVER (ORDER BY coalesce(h.n, 0) DESC, t.step DESC) = 1 AS is_best
FROM range(11) t(step) LEFT JOIN hits h USING (step), (SELECT count(*) AS n FROM trials) c""",
)
