"""Training the hybrid scorer across the cluster, and storing it as tables.

Data-parallel training with model averaging: examples are hashed by user
into shards, so each user's embedding is trained in exactly one shard. In each
epoch one task per shard first measures the current model on its examples and
then does a pass of mini-batch Adam over those for training. Spark averages the
article embeddings (weighted by the shard's examples of that article) and the
dense weights (weighted by the shard's example count). See ``shards`` for what
is moved, and for the number of shards.

Embeddings live in DataFrames throughout; only the dense weights (a few
thousand numbers, fixed by the architecture and the vocabulary size) pass
through the driver. Each epoch's embeddings are written under the job folder,
which cuts the lineage and lets a lost executor recompute one epoch, not the
whole run.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scoring import seeded_hash
from ..sources.files import new_version
from ..sources.shipping import ship_package
from . import scorer as S
from . import shards as D

TRAINED = "kind string, block long, shard int, places array<int>, weights array<int>, values array<float>, sums array<double>"
STATE = "kind string, block long, values array<float>, sums array<double>"
PAIRS_AT_ONCE = 16_384


@dataclass
class Model:
    """A trained scorer: dense weights on the driver, embeddings as tables."""

    cfg: S.ScorerConfig
    dense: dict
    user_emb: DataFrame  # user_idx, vec
    item_emb: DataFrame  # item_idx, vec
    width: int


def pack(w: dict) -> list[float]:
    return np.concatenate([np.asarray(w[n], dtype=float).ravel() for n in S.DENSE_NAMES]).tolist()


def shapes(width: int, cfg: S.ScorerConfig) -> dict[str, tuple]:
    d_in = 2 * cfg.embedding_dim + width
    return {
        "W1": (d_in, cfg.hidden1),
        "b1": (cfg.hidden1,),
        "g1": (cfg.hidden1,),
        "be1": (cfg.hidden1,),
        "W2": (cfg.hidden1, cfg.hidden2),
        "b2": (cfg.hidden2,),
        "g2": (cfg.hidden2,),
        "be2": (cfg.hidden2,),
        "W3": (cfg.hidden2, 1),
        "b3": (1,),
    }


def unpack(values, width: int, cfg: S.ScorerConfig) -> dict:
    flat = np.asarray(values, dtype=float)
    out, pos = {}, 0
    for name, shp in shapes(width, cfg).items():
        n = int(np.prod(shp))
        out[name] = flat[pos : pos + n].reshape(shp)
        pos += n
    return out


def initial_vector(idx: Column, cfg: S.ScorerConfig, salt: int) -> Column:
    """Uniform in +-embedding_init, from a hash of (seed, salt, index, slot): the same
    vector for an id in every run and partitioning."""
    slots = F.sequence(F.lit(0), F.lit(cfg.embedding_dim - 1))
    unit = lambda j: F.pmod(seeded_hash(cfg.seed + salt, idx, j), F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))
    return F.transform(slots, lambda j: ((unit(j) * 2.0 - 1.0) * cfg.embedding_init).cast("float"))


def _stack(series: pd.Series, width: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, width))
    return np.concatenate(series.to_list()).reshape(-1, width).astype(float, copy=False) if width else np.zeros((len(series), 0))


def _measures(shard: D.Shard, w: dict, cfg: S.ScorerConfig) -> list[list[float]]:
    """For the training and the held-out examples: their number, total loss, hits, true, predicted and actual positives."""
    pu = S.user_part(shard.users, w, cfg)
    chunks = [slice(at, at + PAIRS_AT_ONCE) for at in range(0, len(shard.items), PAIRS_AT_ONCE)]
    qi = np.concatenate([S.item_part(shard.items[c], shard.content[c], w, cfg) for c in chunks])
    found = []
    for held_out in (False, True):
        total = np.zeros(6)
        users, items, labels = shard.split(held_out)
        for at in range(0, len(labels), PAIRS_AT_ONCE):
            c = slice(at, at + PAIRS_AT_ONCE)
            p = S.sigmoid(S.logits_of_sums(pu[users[c]] + qi[items[c]], w, cfg).astype(float))
            positive, said = labels[c] == 1.0, p > 0.5
            likelihood = np.clip(np.where(positive, p, 1.0 - p), 1e-7, 1.0 - 1e-7)
            total += [len(p), -np.log(likelihood).sum(), (said == positive).sum(), (said & positive).sum(), said.sum(), positive.sum()]
        found.append(total.tolist())
    return found


def _shard_fn(dense_values, width: int, cfg: S.ScorerConfig, lr: float | None, epoch: int):
    """Measures the model on a shard; with a learning rate, also trains it on the shard for one pass."""

    def run(batches):
        rows = pd.concat(list(batches), ignore_index=True)
        for number, own in rows.groupby("shard"):
            shard = D.Shard(own, cfg.embedding_dim, width)
            w = {name: value.astype(np.float32) for name, value in unpack(dense_values, width, cfg).items()}
            out = [("measures", split, None, None, None, sums) for split, sums in enumerate(_measures(shard, w, cfg))]
            users, items, labels = shard.split(held_out=False)
            if lr is not None and len(labels):
                seed = cfg.seed * 1000003 + epoch * 7919 + int(number)
                S.train_shard(shard.users, shard.items, users, items, shard.content, labels, w, cfg, lr, seed=seed)
                out.append(("dense", 0, None, [len(labels)], None, pack(w)))
                counts, at = np.bincount(items, minlength=len(shard.items)), 0
                for block, places in zip(shard.articles["block"], shard.articles["firsts"]):
                    n, vectors = counts[at : at + len(places)], shard.items[at : at + len(places)]
                    out.append(("articles", block, places[n > 0], n[n > 0], vectors[n > 0].ravel(), None))
                    at += len(places)
            if lr is not None:
                out.append(("users", number, None, None, shard.users.ravel(), None))
            yield pd.DataFrame(out, columns=["kind", "block", "places", "weights", "values", "sums"]).assign(shard=number)

    return run


def _merge_fn(dim: int):
    """One block of articles, or one of the other parts, from what the shards say about it."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows, kind = rows.sort_values("shard"), rows["kind"].iloc[0]
        merged = rows[["kind", "block", "values", "sums"]].iloc[:1].copy()
        if kind == "articles":
            vectors = rows["values"].iloc[0].reshape(-1, dim).astype(float)  # shard -1: as they were before
            total, weight = np.zeros_like(vectors), np.zeros(len(vectors))
            for places, n, values in zip(*(rows[c].iloc[1:] for c in ("places", "weights", "values"))):
                total[places] += n[:, None] * values.reshape(-1, dim)
                weight[places] += n
            vectors[weight > 0] = total[weight > 0] / weight[weight > 0, None]
            merged["values"] = [vectors.astype(np.float32).ravel()]
        elif kind == "dense":
            weights = np.array([n[0] for n in rows["weights"]], dtype=float)
            merged["sums"] = [weights @ np.stack(rows["sums"].to_list()) / weights.sum()]
        elif kind == "measures":
            merged["sums"] = [np.sum(rows["sums"].to_list(), axis=0)]
        return merged

    return run


@dataclass
class Shards:
    """Training examples dealt out, written once for all epochs."""

    n: int
    dealt: DataFrame  # users, articles and examples of each shard
    content: DataFrame  # content of each shard's articles


def sharded(examples: DataFrame, item_vectors: DataFrame, n_shards: int, cfg: S.ScorerConfig, folder: str) -> Shards:
    spark = examples.sparkSession
    dealt = D.deal(examples, F.pmod(seeded_hash(cfg.seed + 11, F.col("user_idx")), F.lit(n_shards)))
    dealt.write.parquet(f"{folder}/dealt")
    dealt = spark.read.parquet(f"{folder}/dealt")
    D.content_of_shards(dealt, item_vectors).write.parquet(f"{folder}/content")
    return Shards(n_shards, dealt, spark.read.parquet(f"{folder}/content"))


def first_state(shards: Shards, item_index: DataFrame, cfg: S.ScorerConfig) -> DataFrame:
    """The untrained embeddings: one row per shard's users and per block of articles."""
    vectors = F.flatten(F.transform("users", lambda idx: initial_vector(idx, cfg, 1)))
    users = shards.dealt.where("kind = 'users'").select("kind", "block", vectors.alias("values"))
    items = item_index.select("item_idx", initial_vector(F.col("item_idx"), cfg, 2).alias("vec"))
    return users.union(D.vector_blocks(items).select(F.lit("articles"), "block", "values"))


def run_epoch(
    shards: Shards, state: DataFrame, dense: dict, width: int, cfg: S.ScorerConfig, lr: float | None, epoch: int, folder: str
) -> tuple[dict[str, dict], DataFrame, dict]:
    """Measures the model (``state``, ``dense``) on both splits and trains it for one epoch.

    Returns the measures of the model as it came, and the trained embeddings and
    dense weights. Without a learning rate it is measured only."""
    spark = state.sparkSession
    articles = state.where("kind = 'articles'")
    users = state.where("kind = 'users'").select(
        F.col("block").cast("int").alias("shard"), "kind", "block", F.lit(None).alias("firsts"), F.lit(None).alias("seconds"), "values"
    )
    examples = shards.dealt.where("kind = 'examples'").select("shard", "kind", "block", "firsts", "seconds", F.lit(None).alias("values"))
    vectors = D.vectors_of_shards(shards.dealt, articles.select("block", "values"), cfg.embedding_dim)
    parts = vectors.unionByName(shards.content).unionByName(users).unionByName(examples)
    run = _shard_fn(pack(dense), width, cfg, lr, epoch)
    trained = parts.repartitionById(shards.n, "shard").mapInPandas(run, TRAINED)
    if lr is not None:
        none = F.lit(None)
        before = articles.select("kind", "block", F.lit(-1).alias("shard"), none.alias("places"), none.alias("weights"), "values", none.alias("sums"))
        trained = trained.unionByName(before)
    trained.groupBy("kind", "block").applyInPandas(_merge_fn(cfg.embedding_dim), STATE).write.parquet(folder)
    after = spark.read.parquet(folder)
    small = {(r["kind"], r["block"]): r["sums"] for r in after.where("kind in ('dense', 'measures')").select("kind", "block", "sums").collect()}
    measures = {}
    for block, split in enumerate(("train", "validation")):
        n, loss, hits, both, said, positive = small[("measures", block)]
        if n:
            measures[split] = {
                "loss": loss / n, "accuracy": hits / n, "precision": both / said if said else None, "recall": both / positive if positive else None
            }
    return measures, after, dense if lr is None else unpack(small[("dense", 0)], width, cfg)


def embeddings(shards: Shards, state: DataFrame, user_index: DataFrame, cfg: S.ScorerConfig) -> tuple[DataFrame, DataFrame]:
    """(user_idx, vec) of every indexed user, as first drawn for those without examples, and (item_idx, vec)."""
    vector = lambda i: F.slice("values", i * cfg.embedding_dim + 1, cfg.embedding_dim)
    numbers = F.sequence(F.lit(0), (F.size("values") / cfg.embedding_dim).cast("int") - 1)
    users = state.where("kind = 'users'").join(shards.dealt.where("kind = 'users'").select("block", "users"), "block")
    trained = users.select(F.inline(F.transform(numbers, lambda i: F.struct(F.get("users", i).alias("user_idx"), vector(i).alias("new")))))
    user_emb = user_index.join(trained, "user_idx", "left").select(
        "user_idx", F.coalesce("new", initial_vector(F.col("user_idx"), cfg, 1)).alias("vec")
    )
    item = lambda i: F.struct((F.col("block") * D.BLOCK + i).alias("item_idx"), vector(i).alias("vec"))
    return user_emb, state.where("kind = 'articles'").select(F.inline(F.transform(numbers, item)))


def _score_fn(dense_values, width: int, cfg: S.ScorerConfig):
    def run(batches):
        w = unpack(dense_values, width, cfg)
        for pdf in batches:
            u = _stack(pdf["uvec"], cfg.embedding_dim)
            e = _stack(pdf["ivec"], cfg.embedding_dim)
            f = _stack(pdf["features"], width)
            p = S.predict(u, e, f, w, cfg) if len(pdf) else np.zeros(0)
            p = np.clip(p, np.nextafter(0.0, 1.0), np.nextafter(1.0, 0.0))
            out = pdf.drop(columns=["uvec", "ivec", "features"])
            out["score"] = p
            yield out

    return run


def score_examples(examples: DataFrame, model: Model, item_vectors: DataFrame | None = None) -> DataFrame:
    """Adds ``score`` to rows with user_idx, item_idx and features; dropout off.

    Where ``item_vectors`` holds the features, they meet the examples in the last
    join, so that they are not moved again with every example."""
    items = model.item_emb.withColumnRenamed("vec", "ivec")
    if item_vectors is not None:
        items = items.join(item_vectors.select("item_idx", "features"), "item_idx")
    rows = examples.join(model.user_emb.withColumnRenamed("vec", "uvec"), "user_idx").join(items, "item_idx")
    keep = [f for f in rows.schema.fields if f.name not in ("uvec", "ivec", "features")]
    schema = T.StructType(keep + [T.StructField("score", T.DoubleType())])
    return rows.mapInPandas(_score_fn(pack(model.dense), model.width, model.cfg), schema)


def metrics_by_split(scored: DataFrame) -> DataFrame:
    """Loss, accuracy, precision and recall per split, positive when score > 0.5."""
    p = F.least(F.greatest(F.col("score"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y = F.col("label").cast("double")
    pred = F.col("score") > 0.5
    pos = y == 1.0
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("loss"),
        F.avg((pred == pos).cast("double")).alias("accuracy"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred).alias("pp"),
        F.count_if(pos).alias("ap"),
    )
    return agg.select(
        "split",
        "n",
        "loss",
        "accuracy",
        F.try_divide(F.col("tp").cast("double"), F.col("pp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("ap")).alias("recall"),
    )


def train_scorer(
    spark: SparkSession,
    labelled: DataFrame,
    item_vectors: DataFrame,
    user_index: DataFrame,
    item_index: DataFrame,
    width: int,
    work_root: str,
    cfg: S.ScorerConfig = S.ScorerConfig(),
    n_shards: int | None = None,
) -> tuple[Model, list[dict]]:
    """Fit the scorer; returns the best epoch's model and one metrics dict per
    (epoch, split). ``labelled`` has user_idx, item_idx, label and split;
    ``item_vectors`` item_idx and features.

    An epoch's model is measured by the tasks that train the next one, so articles
    travel once for both. These tasks take the learning rate as it was; where the
    measures then lower it, the next epoch is trained again."""
    ship_package(spark)
    n_train = labelled.where(F.col("split") == "train").count()
    if n_train == 0:
        raise RuntimeError("no training examples")
    shards = sharded(labelled, item_vectors, n_shards or D.n_shards_for(n_train), cfg, f"{work_root}/shards")

    def run(state, dense, lr, epoch):
        return run_epoch(shards, state, dense, width, cfg, lr, epoch, f"{work_root}/epoch={epoch}/{new_version()}")

    lr = cfg.learning_rate
    _, state, dense = run(first_state(shards, item_index, cfg), S.init_dense(width, cfg), lr, 1)
    best_loss, best_epoch, best = math.inf, 0, (state, dense)
    bad_epochs = 0
    history: list[dict] = []
    for epoch in range(1, cfg.max_epochs + 1):
        last = epoch == cfg.max_epochs
        measures, *following = run(state, dense, None if last else lr, epoch + 1)
        for split in ("train", "validation"):
            m = measures.get(split, {})
            history.append({"epoch": epoch, "split": split, **{k: m.get(k) for k in ("loss", "accuracy", "precision", "recall")}, "learning_rate": lr})
        val_loss = measures.get("validation", measures["train"])["loss"]
        if val_loss < best_loss:
            best_loss, best_epoch, best = val_loss, epoch, (state, dense)
            bad_epochs = 0
        else:
            bad_epochs += 1
            if bad_epochs >= cfg.patience:
                break
            used, lr = lr, max(lr / 2.0, cfg.min_learning_rate)
            if not last and lr != used:
                _, *following = run(state, dense, lr, epoch + 1)
        state, dense = following
    for h in history:
        h["is_best"] = h["epoch"] == best_epoch
    return Model(cfg, best[1], *embeddings(shards, best[0], user_index, cfg), width), history


HISTORY_SCHEMA = (
    "epoch int, split string, loss double, accuracy double, precision double, recall double, "
    "learning_rate double, is_best boolean"
)


def history_frame(spark: SparkSession, history: list[dict]) -> DataFrame:
    cols = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(h[c] for c in cols) for h in history], HISTORY_SCHEMA)


def dense_frame(spark: SparkSession, model: Model) -> DataFrame:
    rows = [(n, list(np.shape(model.dense[n])), np.asarray(model.dense[n], dtype=float).ravel().tolist()) for n in S.DENSE_NAMES]
    return spark.createDataFrame(rows, "name string, shape array<int>, values array<double>")


def dense_from_frame(df: DataFrame, width: int, cfg: S.ScorerConfig) -> dict:
    got = {r["name"]: np.asarray(r["values"], dtype=float).reshape(tuple(r["shape"])) for r in df.collect()}
    return {n: got[n] for n in S.DENSE_NAMES}
