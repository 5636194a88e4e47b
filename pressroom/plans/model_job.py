"""Training, evaluation, storage and ranking with the hybrid scorer.

``train_hybrid_scorer`` is the whole training job: checks, features,
indexes and examples, distributed training, and a committed model table set
(weights, embeddings, vocabulary, indexes, seen pairs, article vectors and
per-epoch metrics). Jobs that need a model reuse the newest committed model
built from the same input files and parameters, and train one otherwise.
"""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scoring import HYBRID_WEIGHTS, round_half_away
from ..functions.times import utc_date
from ..operators import candidate_ranking, model_ranking, ranking, sampling, signals, training
from ..operators.frames import side_by_side
from ..operators.scorer import ScorerConfig
from ..sources import files, store
from ..sources.workspace import job_folder
from .context import Inputs
from ..operators import quality
from .features_job import mapping_summary
from .signals_job import ranking_inputs

MODEL_TABLES = ["user_emb", "item_emb", "dense", "vocabulary", "user_index", "item_index", "seen", "item_vectors", "history"]


@dataclass
class StoredModel:
    model: training.Model
    commit: store.Commit
    history: DataFrame
    user_index: DataFrame
    item_index: DataFrame
    seen: DataFrame
    item_vectors: DataFrame
    vocabulary: DataFrame


def _input_paths(inp: Inputs) -> list[str]:
    return [inp.tables.path(n) for n in ("reading_logs", "articles", "stop_terms")]


def model_params(inp: Inputs, cfg: ScorerConfig) -> dict:
    return {
        "scorer": cfg.as_dict(),
        "sampling": inp.sampling.as_dict(),
        "prepare": inp.params.as_dict(),
        "inputs": files.fingerprint(inp.spark, _input_paths(inp)),
    }


def save_model(spark: SparkSession, root: str, model: training.Model, history: DataFrame, inp: Inputs, params: dict) -> store.Commit:
    """Commit the model and everything ranking needs as one table set."""
    tables = {
        "user_emb": model.user_emb,
        "item_emb": model.item_emb,
        "dense": training.dense_frame(spark, model),
        "vocabulary": inp.vocabulary,
        "user_index": inp.user_index,
        "item_index": inp.item_index,
        "seen": inp.seen,
        "item_vectors": inp.vectors,
        "history": history,
    }
    return store.commit_tables(spark, root, tables, params={**params, "width": model.width})


def load_model(spark: SparkSession, commit: store.Commit) -> StoredModel:
    cfg = ScorerConfig(**commit.params["scorer"])
    width = int(commit.params["width"])
    dense = training.dense_from_frame(store.read(spark, commit, "dense"), width, cfg)
    model = training.Model(cfg, dense, store.read(spark, commit, "user_emb"), store.read(spark, commit, "item_emb"), width)
    return StoredModel(
        model,
        commit,
        store.read(spark, commit, "history"),
        store.read(spark, commit, "user_index"),
        store.read(spark, commit, "item_index"),
        store.read(spark, commit, "seen"),
        store.read(spark, commit, "item_vectors"),
        store.read(spark, commit, "vocabulary"),
    )


def _model_root(inp: Inputs) -> str:
    key = hashlib.sha1(inp.tables_dir.encode()).hexdigest()[:16]
    return job_folder(inp.spark, "models", key=key)


def fit_and_store(inp: Inputs, cfg: ScorerConfig = ScorerConfig(), root: str | None = None) -> StoredModel:
    """Run the whole training job and commit the model.

    Indexes, seen pairs, vocabulary and article vectors are written once, then
    the split training examples; the checks, the training and the model
    commit all read those written tables."""
    spark = inp.spark
    root = root or _model_root(inp)
    params = model_params(inp, cfg)
    work = job_folder(spark, "training")
    quality.require_passed(quality.training_input_check(inp.clean_logs, inp.dated), "training input check")
    inp.materialize(f"{work}/features", ["user_index", "item_index", "seen", "vocabulary", "vectors"])
    quality.require_passed(mapping_summary(inp), "id mapping check")
    inp.materialize(f"{work}/examples", ["labelled"])
    quality.require_passed(sampling.example_stats(inp.labelled, inp.user_index, inp.item_index), "example check")
    width = inp.vocabulary.count()
    model, history = training.train_scorer(spark, inp.labelled, inp.vectors, inp.user_index, inp.item_index, width, work, cfg)
    commit = save_model(spark, root, model, training.history_frame(spark, history), inp, params)
    return load_model(spark, commit)


def trained_model(inp: Inputs, cfg: ScorerConfig = ScorerConfig()) -> StoredModel:
    """The newest committed model for these inputs and parameters, trained when none exists."""
    root = _model_root(inp)
    wanted = json.dumps(model_params(inp, cfg), sort_keys=True)

    def same_params(recorded: dict) -> bool:
        stored = {k: v for k, v in recorded.items() if k != "width"}
        return json.dumps(stored, sort_keys=True) == wanted

    commit = store.latest_usable(inp.spark, root, MODEL_TABLES, match=same_params)
    if commit is not None:
        return load_model(inp.spark, commit)
    return fit_and_store(inp, cfg, root)


# -- queries -------------------------------------------------------------------

def train_hybrid_scorer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job; returns the per-epoch metrics of both splits."""
    inp = Inputs(spark, tables_dir)
    return fit_and_store(inp).history


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loss, accuracy, precision and recall of the trained scorer per split."""
    inp = Inputs(spark, tables_dir)
    stored = trained_model(inp)
    scored = training.score_examples(inp.labelled, stored.model, stored.item_vectors)
    return training.metrics_by_split(scored)


def cache_training_examples(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the labelled, split training set with a manifest; reuse it only when it
    is complete and was built from the same input files and parameters."""
    inp = Inputs(spark, tables_dir)
    root = root or job_folder(spark, "examples", key=hashlib.sha1(inp.tables_dir.encode()).hexdigest()[:16])
    params = {"sampling": inp.sampling.as_dict(), "prepare": inp.params.as_dict(),
              "inputs": files.fingerprint(spark, _input_paths(inp))}
    commit = store.latest_usable(spark, root, ["examples"], params=params)
    if commit is None:
        commit = store.commit_tables(spark, root, {"examples": inp.split}, params=params)
    return store.read(spark, commit, "examples").select("user_idx", "item_idx", "label", "split", "features")


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the trained model through stored tables: row counts per part, and
    the largest score difference between the trained and the reloaded model."""
    inp = Inputs(spark, tables_dir)
    stored = trained_model(inp)
    root = job_folder(spark, "model_copy")
    history = stored.history
    commit = store.commit_tables(
        spark,
        root,
        {name: store.read(spark, stored.commit, name) for name in MODEL_TABLES if name != "history"} | {"history": history},
        params=stored.commit.params,
    )
    reloaded = load_model(spark, commit)
    parts = []
    for name in MODEL_TABLES:
        a = store.read(spark, stored.commit, name)
        b = store.read(spark, commit, name)
        n_a, n_b = a.count(), b.count()
        same = a.exceptAll(b).isEmpty() if name not in ("dense",) else True
        parts.append((name, n_a, n_b, bool(same and n_a == n_b)))
    examples = inp.labelled.select("user_idx", "item_idx").checkpoint()
    before = training.score_examples(examples, stored.model, stored.item_vectors).withColumnRenamed("score", "a")
    after = training.score_examples(examples, reloaded.model, reloaded.item_vectors).withColumnRenamed("score", "b")
    diff = before.join(after, ["user_idx", "item_idx"]).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("a") - F.col("b"))).alias("d")
    ).first()
    rows = [(p, n_a, n_b, None, same) for p, n_a, n_b, same in parts]
    rows.append(("scores", diff["n"], diff["n"], float(diff["d"] or 0.0), (diff["d"] or 0.0) == 0.0))
    return spark.createDataFrame(rows, "part string, n_saved bigint, n_loaded bigint, max_abs_diff double, identical boolean")


def _seen_users(stored: StoredModel) -> DataFrame:
    return stored.seen.groupBy("user_idx", "user_id").agg(F.collect_list("item_idx").alias("seen"))


def _rankable_items(inp: Inputs, stored: StoredModel) -> DataFrame:
    return (
        inp.rankable.join(stored.item_index, "item_id")
        .join(stored.item_vectors.select("item_idx", "features"), "item_idx")
        .select("item_idx", "item_id", "features", "popularity", "recency", utc_date(F.col("published_at")).alias("published_on"))
    )


def hybrid_lists(inp: Inputs, stored: StoredModel, k: int, users: DataFrame | None = None) -> DataFrame:
    """Model lists over unread rankable articles for users with a resolved history:
    ``k`` articles each, or, for the given ``users`` (user_id, k), as many as each asks for."""
    seen_users = _seen_users(stored)
    seen_users = seen_users.withColumn("k", F.lit(k)) if users is None else seen_users.join(users, "user_id")
    top = model_ranking.rank_with_model(stored.model, seen_users, _rankable_items(inp, stored), exclude_seen=True)
    return top.select(
        "user_id", "rank", "item_id", "score", "model_score", "popularity", "recency", "published_on",
        F.lit(ranking.MODEL).alias("strategy"),
    )


def hybrid_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Top-5 model lists for every user with a resolved history."""
    inp = ranking_inputs(spark, tables_dir)
    return hybrid_lists(inp, trained_model(inp), k)


def unseen_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every indexed article each resolved user has not read (the full product)."""
    inp = Inputs(spark, tables_dir)
    return unseen_pairs(inp.seen, inp.item_index)


ARTICLES_PER_ROW = 5_000


def unseen_pairs(seen: DataFrame, item_index: DataFrame) -> DataFrame:
    """Users meet rows that hold thousands of articles each, and the pairs are made
    last, so no pair is ever shuffled."""
    n_buckets = 4 * seen.sparkSession.sparkContext.defaultParallelism
    block = F.floor(F.col("item_idx") / ARTICLES_PER_ROW)
    blocks = item_index.groupBy(block.alias("block")).agg(F.collect_list(F.struct("item_id", "item_idx")).alias("items"))
    blocks = blocks.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))))
    last = item_index.select(F.floor(F.max("item_idx") / ARTICLES_PER_ROW)).scalar()
    users = seen.groupBy("user_id", "user_idx").agg(F.collect_list("item_idx").alias("seen"))
    users = users.withColumn("bucket", F.pmod(F.xxhash64("user_idx"), F.lit(n_buckets)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), last))
    )
    pairs = users.join(blocks, ["bucket", "block"]).select("user_id", "user_idx", "seen", F.inline("items"))
    return pairs.where(~F.array_contains("seen", F.col("item_idx"))).drop("seen")


def score_user_item_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model probability for every unread (user, indexed article) pair."""
    inp = Inputs(spark, tables_dir)
    stored = trained_model(inp)
    items = stored.item_vectors.select("item_idx", "item_id", "features")
    return model_ranking.score_unseen_pairs(stored.model, _seen_users(stored), items)


def rerank_candidates(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The library ranking: every indexed article for every resolved user, read ones
    included, blending model score, reader popularity and recency min-max scaled
    over the user's candidate list (here the whole index)."""
    inp = Inputs(spark, tables_dir)
    stored = trained_model(inp)
    pop = signals.reader_popularity(stored.item_index, stored.seen).select("item_idx", "popularity")
    secs = stored.item_vectors.select("item_idx", "item_id", "features", F.unix_seconds("published_at").alias("t"))
    from ..operators.scaling import minmax_scaled

    items = minmax_scaled(secs, "t", "recency", 0.0).join(pop, "item_idx")
    users = _seen_users(stored).withColumn("k", F.lit(k))
    top = model_ranking.rank_with_model(stored.model, users, items, exclude_seen=False)
    return top.select(
        "user_id", "rank", "item_id", "score", "model_score", "popularity", "recency",
        F.lit(ranking.MODEL).alias("strategy"),
    )


def rank_candidate_lists(inp: Inputs, stored: StoredModel, candidates: DataFrame) -> DataFrame:
    """Rank the supplied candidates (user_id, item_id) of each user; read articles stay in."""
    popularity = signals.reader_popularity(stored.item_index, stored.seen).select("item_id", "popularity")
    items = stored.item_vectors.select("item_idx", "item_id", "features", "published_at").join(popularity, "item_id")
    return candidate_ranking.rank_candidates(stored.model, candidates, stored.user_index, items)


def cold_start_minmax(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The library's cold-start list over the whole index, read or not."""
    inp = Inputs(spark, tables_dir)
    pop = signals.reader_popularity(inp.item_index, inp.seen).select("item_id", "popularity")
    secs = inp.item_index.join(inp.dated_times, "item_id").select(
        "item_id", F.unix_seconds("published_at").alias("t")
    )
    from ..operators.scaling import minmax_scaled

    scored = minmax_scaled(secs, "t", "recency", 0.0).join(pop, "item_id")
    scored = ranking.cold_start_scores(scored)
    top = ranking.top_k_global(scored, k, [F.col("score").desc(), F.col("item_id")])
    return top.select("rank", "item_id", "score", "popularity", "recency", F.lit(ranking.COLD_START).alias("strategy"))


def _requests(inp: Inputs) -> DataFrame:
    from ..functions.text import normalize_id

    return (
        inp.tables.requests()
        .dropDuplicates(["request_id"])
        .select(
            "request_id",
            normalize_id(F.col("user_id")).alias("user_id"),
            F.coalesce(F.col("k"), F.lit(5)).alias("k"),
        )
    )


def serve_requests(inp: Inputs, stored: StoredModel) -> DataFrame:
    """Answer every request: the model list for users with a resolved history,
    else the cold-start list; ``k`` per request (5 when missing, none when <= 0)."""
    requests = _requests(inp)
    max_k = requests.agg(F.max("k")).first()[0] or 0
    if max_k <= 0:
        return inp.spark.createDataFrame([], "request_id bigint, user_id string, rank int, item_id string, score double, strategy string")
    resolved = stored.seen.select("user_id").distinct()
    warm = requests.join(resolved, "user_id", "left_semi")
    cold = requests.join(resolved, "user_id", "left_anti")
    longest = warm.groupBy("user_id").agg(F.max("k").alias("k")).where(F.col("k") > 0)
    lists = hybrid_lists(inp, stored, int(max_k), users=longest)
    warm_rows = warm.join(lists, "user_id").where(F.col("rank") <= F.col("k"))
    cold_list = ranking.cold_start_recommendations(inp.rankable, int(max_k))
    cold_rows = cold.where(F.col("k") > 0).select(
        "request_id", "user_id", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("rank")
    ).join(cold_list, "rank")
    cols = ["request_id", "user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score", "strategy"]
    return warm_rows.select(*cols).unionByName(cold_rows.select(*cols))


def serve_recommendation_requests(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Batch serving job: answer every request and write the results table."""
    inp = ranking_inputs(spark, tables_dir)
    results = serve_requests(inp, trained_model(inp))
    root = out_root or job_folder(spark, "served")
    commit = store.commit_tables(spark, root, {"results": results})
    return store.read(spark, commit, "results")


NEW_USER_PREFIX = "novo_usuario_"
RESULTS_TYPE = "array<struct<rank: int, item_id: string, score: double>>"


def answers_by_prefix(inp: Inputs, stored: StoredModel, requests: DataFrame) -> DataFrame:
    """One answer per request (request_id, user_id, k), routed by the id's prefix alone.

    Ids with the new-user prefix get the cold-start list. All others get their
    model list, also indexed users without any history; unknown ids get none.
    Status 400 marks a request without an id, 404 one without results."""
    new = F.col("user_id").startswith(NEW_USER_PREFIX)
    strategy = F.when(new, ranking.COLD_START).when(~new, ranking.MODEL)
    requests = requests.select("request_id", "user_id", F.greatest(F.col("k"), F.lit(0)).alias("k"), strategy.alias("strategy"))
    asked = requests.where((F.col("strategy") == ranking.MODEL) & (F.col("k") > 0)).groupBy("user_id").agg(F.max("k").alias("k"))
    seen = stored.seen.groupBy("user_idx").agg(F.collect_list("item_idx").alias("seen"))
    users = asked.join(stored.user_index, "user_id").join(seen, "user_idx", "left")
    top = model_ranking.rank_with_model(stored.model, users, _rankable_items(inp, stored), exclude_seen=True)
    rows = F.array_sort(F.collect_list(F.struct("rank", "item_id", "score"))).alias("list")
    longest = requests.where(F.col("strategy") == ranking.COLD_START).agg(F.max("k")).first()[0] or 0
    cold = ranking.cold_start_recommendations(inp.rankable, longest).groupBy("strategy").agg(rows)
    answered = requests.join(top.groupBy("user_id").agg(rows), "user_id", "left").join(cold.withColumnRenamed("list", "cold"), "strategy", "left")
    results = F.coalesce(F.slice(F.coalesce("list", "cold"), F.lit(1), F.col("k")), F.array()).cast(RESULTS_TYPE)
    status = F.when(F.col("user_id").isNull(), 400).when(F.size("results") == 0, 404).otherwise(200)
    return answered.withColumn("results", results).select(
        "request_id", "user_id", "strategy", status.alias("status"), F.size("results").alias("n_results"), "results"
    )


def answer_requests_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request as the served interface does, with a status each."""
    inp = ranking_inputs(spark, tables_dir)
    return answers_by_prefix(inp, trained_model(inp), _requests(inp))


def recommendation_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested response per request: user kind, history size, results, recent reads."""
    from ..operators.interactions import recent_reads

    inp = ranking_inputs(spark, tables_dir)
    stored = trained_model(inp)
    requests = _requests(inp)
    served = serve_requests(inp, stored)
    results = served.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id", "score", "strategy"))).alias("results")
    )
    n_hist = stored.seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_seen"))
    recent = recent_reads(inp.interactions, stored.item_index).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("recent")
    )
    is_new = F.col("user_id").isNull() | F.col("user_id").startswith("novo_usuario_")
    res = F.coalesce(F.col("results"), F.array().cast("array<struct<rank:int,item_id:string,score:double,strategy:string>>"))
    return (
        requests.join(results, "request_id", "left")
        .join(n_hist, "user_id", "left")
        .join(recent, "user_id", "left")
        .select(
            "request_id",
            "user_id",
            F.when(is_new, "novo").otherwise("existente").alias("user_kind"),
            F.when(is_new, F.lit(0)).otherwise(F.coalesce(F.col("n_seen"), F.lit(0))).cast("long").alias("n_history"),
            F.size(res).alias("n_results"),
            res.alias("results"),
            F.when(is_new | F.col("recent").isNull(), F.array().cast("array<string>"))
            .otherwise(F.transform("recent", lambda r: r["item_id"]))
            .alias("recent_items"),
        )
    )


def recommend_every_user(spark: SparkSession, tables_dir: str, k: int = 5, out_root: str | None = None) -> DataFrame:
    """Lists for every indexed user (model list with a resolved history, else the
    cold-start list), written as the recommendations table."""
    inp = ranking_inputs(spark, tables_dir)
    stored = trained_model(inp)
    warm = hybrid_lists(inp, stored, k).select("user_id", "rank", "item_id", "score", "strategy")
    resolved = stored.seen.select("user_id").distinct()
    cold_users = stored.user_index.join(resolved, "user_id", "left_anti")
    cold_list = F.broadcast(ranking.cold_start_recommendations(inp.rankable, k).select("rank", "item_id", "score", "strategy"))
    cold = cold_users.select("user_id", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("rank")).join(cold_list, "rank")
    table = warm.unionByName(cold.select("user_id", "rank", "item_id", "score", "strategy"))
    root = out_root or job_folder(spark, "recommendations")
    commit = store.commit_tables(spark, root, {"recommendations": table})
    return store.read(spark, commit, "recommendations")


def user_directory_page(spark: SparkSession, tables_dir: str, page: int | None = None, size: int = 20, n_placeholders: int = 5) -> DataFrame:
    """Placeholders for new users, then every known user in id order with their
    history size, paged by ``size``; a requested page is clamped to the valid range."""
    from ..operators.frames import dense_index

    inp = Inputs(spark, tables_dir)
    n_hist = inp.seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_history"))
    known = inp.user_index.join(n_hist, "user_id", "left").select(
        (F.col("user_idx") + n_placeholders + 1).alias("position"),
        "user_id",
        F.lit("existente").alias("kind"),
        F.coalesce(F.col("n_history"), F.lit(0)).cast("long").alias("n_history"),
    )
    placeholders = spark.range(1, n_placeholders + 1).select(
        F.col("id").alias("position"),
        F.concat(F.lit("novo_usuario_"), F.col("id").cast("string")).alias("user_id"),
        F.lit("novo").alias("kind"),
        F.lit(0).cast("long").alias("n_history"),
    )
    entries = placeholders.unionByName(known).withColumn("page", F.ceil(F.col("position") / size).cast("int"))
    entries = entries.select("position", "page", "user_id", "kind", "n_history")
    if page is not None:
        last = entries.select(F.max("page")).scalar()
        entries = entries.where(F.col("page") == F.least(F.greatest(F.lit(page), F.lit(1)), last))
    return entries


def holdout_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of users with a model list and page views who viewed a recommended article."""
    from ..streaming.views import clean_page_views

    inp = ranking_inputs(spark, tables_dir)
    recs = hybrid_lists(inp, trained_model(inp), 5).select("user_id", "item_id")
    views = clean_page_views(inp.tables.page_views()).where(F.col("user_id").isNotNull())
    viewers = views.select("user_id").distinct()
    users = recs.select("user_id").distinct().join(viewers, "user_id", "left_semi")
    hits = recs.join(views.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_semi").select("user_id").distinct()
    counts = side_by_side(
        users.agg(F.count(F.lit(1)).alias("n_users")),
        hits.join(users, "user_id", "left_semi").agg(F.count(F.lit(1)).alias("n_hits")),
    )
    return counts.withColumn(
        "hit_rate", F.coalesce(F.try_divide(F.col("n_hits").cast("double"), F.col("n_users")), F.lit(0.0))
    )


def catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rankable articles that appear in any model or cold-start list."""
    inp = ranking_inputs(spark, tables_dir)
    recs = hybrid_lists(inp, trained_model(inp), 5).select("item_id")
    cold = ranking.cold_start_recommendations(inp.rankable).select("item_id")
    counts = side_by_side(
        recs.unionByName(cold).distinct().agg(F.count(F.lit(1)).alias("n_recommended")),
        inp.rankable.agg(F.count(F.lit(1)).alias("n_rankable")),
    )
    return counts.withColumn(
        "coverage", F.coalesce(F.try_divide(F.col("n_recommended").cast("double"), F.col("n_rankable")), F.lit(0.0))
    )


def recommendation_diversity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, how different the articles of their model list are in content:
    1 minus the mean pairwise cosine similarity of the list's TF-IDF vectors.

    For unit vectors the sum of pairwise similarities is (|sum v|^2 - sum |v|^2) / 2,
    so the mean needs one vector sum per list and never forms pairs."""
    inp = ranking_inputs(spark, tables_dir)
    stored = trained_model(inp)
    recs = hybrid_lists(inp, stored, 5).select("user_id", "item_id")
    vecs = stored.item_vectors.select("item_id", "features")
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x))
    unit = vecs.select(
        "item_id",
        F.when(norm > 0, F.transform("features", lambda x: x / norm)).otherwise(F.transform("features", lambda x: x * 0.0)).alias("u"),
        F.when(norm > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("sq"),
    )
    per_slot = recs.join(unit, "item_id").select("user_id", "sq", F.posexplode("u").alias("j", "v"))
    sums = per_slot.groupBy("user_id", "j").agg(F.sum("v").alias("s"))
    sq_sum = sums.groupBy("user_id").agg(F.sum(F.col("s") * F.col("s")).alias("sum_sq"))
    sizes = recs.join(unit, "item_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"), F.sum("sq").alias("self_sq"))
    out = sizes.join(sq_sum, "user_id", "left")
    n = F.col("n_items")
    mean_sim = F.when(n > 1, (F.coalesce(F.col("sum_sq"), F.lit(0.0)) - F.col("self_sq")) / (n * (n - 1)))
    return out.select("user_id", "n_items", mean_sim.alias("mean_similarity"), (F.lit(1.0) - mean_sim).alias("diversity"))


def explained_lists(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Display form of model lists: percentages, weights, date text and age label."""
    w = HYBRID_WEIGHTS
    return lists.join(labels.select("item_id", F.col("label").alias("age_label")), "item_id", "left").select(
        "user_id", "rank", "item_id", "strategy",
        round_half_away(F.col("score"), 4).alias("score"),
        round_half_away(F.col("model_score") * 100, 1).alias("model_percent"),
        round_half_away(F.col("popularity") * 100, 1).alias("popularity_percent"),
        "recency",
        *[F.lit(w[part]).alias(f"weight_{part}") for part in ("model", "popularity", "recency")],
        F.date_format("published_on", "yyyy-MM-dd").alias("published_on"),
        "age_label",
    )


def explain_model_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every personal recommendation with the components of its score."""
    inp = ranking_inputs(spark, tables_dir)
    return explained_lists(hybrid_lists(inp, trained_model(inp), 5), inp.labels)


def list_novelty(lists: DataFrame, rankable: DataFrame) -> DataFrame:
    """Mean popularity rank of each user's articles; equally read articles share the best rank.

    An article's rank follows from its number of views, so ranks are worked out
    on one row per distinct number, not on the articles."""
    levels = rankable.groupBy("n_views").agg(F.count(F.lit(1)).alias("n"))
    more_read = F.sum("n").over(Window.orderBy(F.desc("n_views")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = levels.select("n_views", (F.coalesce(more_read, F.lit(0)) + 1).alias("popularity_rank"))
    ranked = rankable.select("item_id", "n_views").join(ranks, "n_views").select("item_id", "popularity_rank")
    return lists.join(ranked, "item_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.avg("popularity_rank").alias("mean_rank")
    )


def recommendation_novelty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, how little read the recommended articles are."""
    inp = ranking_inputs(spark, tables_dir)
    return list_novelty(hybrid_lists(inp, trained_model(inp), 5), inp.rankable)


def coverage_by_week(recommended: DataFrame, dated: DataFrame) -> DataFrame:
    """Of the articles published in each week (from Monday, UTC), how many occur in ``recommended`` (item_id)."""
    week = F.date_trunc("week", utc_date(F.col("published_at"))).cast("date")
    reached = recommended.select("item_id").distinct().withColumn("reached", F.lit(True))
    weeks = dated.select("item_id", week.alias("week_start")).join(reached, "item_id", "left").groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n_articles"), F.count("reached").alias("n_recommended")
    )
    return weeks.withColumn("coverage", F.col("n_recommended") / F.col("n_articles"))


def catalogue_coverage_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each week's articles that reach any model or cold-start list."""
    inp = ranking_inputs(spark, tables_dir)
    lists = hybrid_lists(inp, trained_model(inp), 5).select("item_id")
    return coverage_by_week(lists.union(ranking.cold_start_recommendations(inp.rankable).select("item_id")), inp.dated_times)
