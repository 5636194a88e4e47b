"""Training examples dealt into shards by user, and what travels between the shards.

A shard holds its examples as places in its own sorted users and articles, and
the content of these articles without zeros. This is worked out once. Article
embeddings lie in blocks of neighbouring articles: in each epoch a shard gets
the vectors of its articles, and sends back only those that it has trained.
Everything is moved as arrays of many rows, so a vector costs its own bytes.

The number of shards grows with the examples but keeps still over a wide
range, because each shard more is one more copy of most articles.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALL_SHARD = 100_000
LARGE_SHARD = 4_000_000
USUAL_SHARDS = 12
BLOCK = 8_192

PARTS = "shard int, kind string, block long, firsts array<int>, seconds array<int>, values array<float>"


def n_shards_for(n_examples: int) -> int:
    """A shard per ``SMALL_SHARD`` examples up to ``USUAL_SHARDS``, more only when these exceed ``LARGE_SHARD`` examples."""
    return max(1, math.ceil(n_examples / LARGE_SHARD), min(USUAL_SHARDS, math.ceil(n_examples / SMALL_SHARD)))


class SparseRows:
    """Rows that are mostly 0; indexing with row numbers gives these rows as a dense array."""

    def __init__(self, sizes: np.ndarray, slots: np.ndarray, values: np.ndarray, width: int):
        self.sizes, self.slots, self.values, self.width = sizes, slots, values, width
        self.starts = np.cumsum(sizes, dtype=np.int64) - sizes

    def __len__(self) -> int:
        return len(self.sizes)

    def __getitem__(self, rows) -> np.ndarray:
        n, starts = self.sizes[rows], self.starts[rows]
        before = np.cumsum(n, dtype=np.int64) - n
        at = np.repeat(starts - before, n) + np.arange(n.sum())
        dense = np.zeros((len(n), self.width), dtype=np.float32)
        dense[np.repeat(np.arange(len(n)), n), self.slots[at]] = self.values[at]
        return dense


def _deal(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard: its users, its articles by block, and its examples by label and split."""
    users, u_at = np.unique(rows["user_idx"].to_numpy(), return_inverse=True)
    items, i_at = np.unique(rows["item_idx"].to_numpy(), return_inverse=True)
    group = 2 * rows["held_out"].to_numpy() + (rows["label"].to_numpy() == 1.0)
    out = [("examples", g, None, u_at[group == g], i_at[group == g]) for g in range(4)]
    out.append(("users", int(rows["shard"].iloc[0]), users, None, None))
    firsts = np.flatnonzero(np.diff(items // BLOCK, prepend=-1))
    out += [("articles", part[0] // BLOCK, None, part % BLOCK, None) for part in np.split(items, firsts[1:])]
    return pd.DataFrame(out, columns=["kind", "block", "users", "firsts", "seconds"]).assign(shard=rows["shard"].iloc[0])


def deal(examples: DataFrame, shard: Column) -> DataFrame:
    """(user_idx, item_idx, label, split) to the rows of each shard; see ``_deal``."""
    held_out = (F.col("split") != "train").cast("int").alias("held_out")
    rows = examples.select(shard.cast("int").alias("shard"), "user_idx", "item_idx", "label", held_out)
    return rows.groupBy("shard").applyInPandas(
        _deal, "shard int, kind string, block long, users array<long>, firsts array<int>, seconds array<int>"
    )


def _blocks(rows: DataFrame, column: str) -> DataFrame:
    """(item_idx, ``column``) to one row per block, with the values in the order of the indexes."""
    ordered = F.array_sort(F.collect_list(F.struct("item_idx", column)))
    return rows.groupBy(F.floor(F.col("item_idx") / BLOCK).alias("block")).agg(F.transform(ordered, lambda r: r[column]).alias(column))


def vector_blocks(item_emb: DataFrame) -> DataFrame:
    """(item_idx, vec), for every index from 0, to (block, values)."""
    return _blocks(item_emb, "vec").select("block", F.flatten("vec").cast("array<float>").alias("values"))


def content_of_shards(dealt: DataFrame, item_vectors: DataFrame) -> DataFrame:
    """For each shard and block, the content of the shard's articles: how many entries each has, their slots and values."""
    entries = F.filter(F.transform("features", lambda x, j: F.struct(j.alias("slot"), x.alias("value"))), lambda e: e["value"] != 0)
    blocks = _blocks(item_vectors.select("item_idx", entries.alias("entries")), "entries").select(
        "block",
        F.transform("entries", F.size).alias("sizes"),
        F.flatten(F.transform("entries", lambda e: e["slot"])).alias("slots"),
        F.flatten(F.transform("entries", lambda e: e["value"])).cast("array<float>").alias("weights"),
    )

    def pick(batches):
        for batch in batches:
            sizes, slots, values = [], [], []
            for places, n, slot, weight in zip(batch["firsts"], batch["sizes"], batch["slots"], batch["weights"]):
                wanted = np.zeros(len(n), dtype=bool)
                wanted[places] = True
                sizes.append(n[wanted])
                slots.append(slot[np.repeat(wanted, n)])
                values.append(weight[np.repeat(wanted, n)])
            yield batch[["shard", "block"]].assign(kind="content", firsts=sizes, seconds=slots, values=values)

    needed = dealt.where("kind = 'articles'").select("shard", "block", "firsts")
    return needed.join(blocks, "block").mapInPandas(pick, PARTS)


def vectors_of_shards(dealt: DataFrame, blocks: DataFrame, dim: int) -> DataFrame:
    """For each shard and block, the embeddings of the shard's articles."""

    def pick(batches):
        for batch in batches:
            values = [v.reshape(-1, dim)[places].ravel() for places, v in zip(batch["firsts"], batch["values"])]
            yield batch[["shard", "block", "firsts"]].assign(kind="articles", seconds=None, values=values)

    needed = dealt.where("kind = 'articles'").select("shard", "block", "firsts")
    return needed.join(blocks, "block").mapInPandas(pick, PARTS)


class Shard:
    """The rows of one shard put together: embeddings, content and examples."""

    def __init__(self, rows: pd.DataFrame, dim: int, width: int):
        of = {kind: part.sort_values("block") for kind, part in rows.groupby("kind")}
        self.users = np.concatenate(of["users"]["values"].to_list()).reshape(-1, dim)
        self.articles = of["articles"]
        self.items = np.concatenate(self.articles["values"].to_list()).reshape(-1, dim)
        self.content = SparseRows(*(np.concatenate(of["content"][c].to_list()) for c in ("firsts", "seconds", "values")), width)
        self.examples = of["examples"]

    def split(self, held_out: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of users and articles, and labels, of the training or of the held-out examples."""
        parts = self.examples[self.examples["block"] // 2 == int(held_out)]
        labels = np.repeat((parts["block"] % 2).to_numpy(dtype=np.float32), parts["firsts"].map(len))
        return np.concatenate(parts["firsts"].to_list()), np.concatenate(parts["seconds"].to_list()), labels
