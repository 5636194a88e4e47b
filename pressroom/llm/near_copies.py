"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's signature holds 32 values of 16 bits, each the smallest of its
word shingles under another hash. Similar documents agree in most values, so
the signature is split into 8 chunks of 4 values: by the pigeonhole principle
two signatures that differ in at most 15 values have a chunk with at most one
difference. Every chunk is therefore indexed four times, each time with one
value left out, and all such pairs meet. Pairs that meet are confirmed on the
full shingle sets.

In a large family of loosely related texts most pairs that meet are not
similar enough. Texts with too many shingles that no other text holds drop out
first: they can't be similar to any. The join itself then counts the shingles
that two sets share, by 32-bit hashes, and only pairs that can be similar leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from . import hashing
from .components import connected_components
from .tables import corpus_table, keep

SHINGLE_WORDS = 5
MIN_SIMILARITY_PCT = 75
CHUNKS, CHUNK_VALUES = 8, 4

_rng = np.random.Generator(np.random.PCG64(20260601))
SEEDS = _rng.integers(1, 1 << 63, CHUNKS * CHUNK_VALUES, dtype=np.uint64)
SIGNED = np.int64


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``size`` words, ASCII letters lower-cased."""
    return np.unique(hashing.runs_of(hashing.word_hashes(hashing.lower_ascii(hashing.as_bytes(text))), size))


def index_keys(items: np.ndarray) -> np.ndarray:
    """The keys under which a shingle set is indexed: each chunk with each of its values left out."""
    values = np.empty(len(SEEDS), dtype=np.uint64)
    for k, seed in enumerate(SEEDS):
        values[k] = ((items ^ seed) * np.uint64(hashing.BASE)).min() if len(items) else 0
    values = (hashing.mix(values) & np.uint64(0xFFFF)).reshape(CHUNKS, CHUNK_VALUES)
    keys = []
    for out in range(CHUNK_VALUES):
        key = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(out)
        for k in range(CHUNK_VALUES):
            if k != out:
                key = (key << np.uint64(16)) | values[:, k]
        keys.append(key)
    return np.concatenate(keys).astype(SIGNED)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            items = shingles(text)
            sums = (int(hashing.mix(items).sum(dtype=np.uint64).astype(SIGNED)),
                    int(hashing.mix(items ^ SEEDS[0]).sum(dtype=np.uint64).astype(SIGNED)))
            rows.append((doc_id, len(items), *sums, index_keys(items) if len(items) else None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "keys"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "items": [np.unique(shingles(text).astype(np.uint32)).view(np.int32) for text in batch["text"]]})


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        close = []
        for one, other in zip(batch["text_a"], batch["text_b"]):
            x, y = shingles(one), shingles(other)
            same = len(np.intersect1d(x, y, assume_unique=True))
            close.append(100 * same >= MIN_SIMILARITY_PCT * (len(x) + len(y) - same) > 0)
        yield batch.loc[close, ["a", "b"]]


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Texts of documents that stand second, often the leads of many, are filtered before they are joined."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(pairs.select("b").distinct(), "b", "left_semi")
    return first.join(pairs, "a").join(second, "b").mapInPandas(_confirm, "a long, b long")


def _can_be_close(common: str) -> str:
    """Whether sets of n_a and n_b shingles can be similar enough with ``common`` ones in both."""
    return f"100 * ({common}) >= {MIN_SIMILARITY_PCT} * (n_a + n_b - ({common}))"


# Two shingles of one set hardly ever have the same 32 bits; the second bound allows for such cases in long texts.
SIZES_FIT = _can_be_close("least(held_a, held_b)")
SETS_FIT = _can_be_close("size(array_intersect(items_a, items_b)) + least(n_a, n_b) div 4096")


def _between_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of index entries that hold more than one group, each with its group and the entry's largest group."""
    grouped = keep(
        members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")),
        "grouped",
    )
    largest = (
        grouped.groupBy("key", "component").count().groupBy("key")
        .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("groups"))
        .where("groups > 1").select("key", F.col("top.component").alias("largest"))
    )
    return keep(grouped.join(largest, "key"), "mixed")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to (doc_id, n_shingles, component_id), one row per input row.

    Texts with equal shingle sets form one class, represented by its smallest
    id. Representatives meet in the index. Each index entry has a lead, the
    member that meets most others. A text is first compared with the lead that
    it shares most entries with; only members still in different groups are
    then compared with each other, so a group of copies costs about one
    comparison per member and no link between groups is missed.

    Null or empty texts and texts without words have no shingles and stay
    alone. Rows that share a doc_id count as one document; rows with a null
    doc_id come back with a null component. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = keep(
        docs.mapInPandas(_sign, "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>"), "signed"
    )
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = keep(usable.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = usable.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    entries = keep(firsts.select("doc_id", "n_shingles", F.explode("keys").alias("key")).distinct(), "entries")
    shared = keep(entries.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "shared")
    meeting = keep(entries.join(shared, "key"), "meeting")
    weights = keep(meeting.groupBy("doc_id").agg(F.sum("size").alias("weight")), "weights")
    central = F.max(F.struct("weight", F.xxhash64("doc_id").alias("order"), F.col("doc_id").alias("lead_id"), F.col("n_shingles").alias("lead_n")))
    leads = keep(
        meeting.join(weights, "doc_id").groupBy("key").agg(central.alias("lead")).select("key", "lead.lead_id", "lead.lead_n"),
        "leads",
    )
    members = keep(meeting.join(leads, "key").select("key", "doc_id", F.col("n_shingles").alias("n"), "lead_id", "lead_n"), "members")
    texts = keep(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")

    by_lead = members.where("doc_id != lead_id").groupBy("doc_id", "n", "lead_id", "lead_n").agg(F.count("*").alias("times"))
    likeliest = by_lead.groupBy("doc_id").agg(F.max(F.struct("times", "lead_id")).alias("best"))
    tried = keep(likeliest.select(F.col("doc_id").alias("a"), F.col("best.lead_id").alias("b")), "tried")
    links = keep(_similar(tried, texts), "links")
    mixed = _between_groups(members, connected_components(links))

    keys = keep(mixed.groupBy("doc_id").agg(F.collect_list("key").alias("keys")), "keys")
    sets = keep(texts.join(keys.select("doc_id"), "doc_id", "left_semi").mapInPandas(_sets, "doc_id long, items array<int>"), "sets")
    alone = sets.select("doc_id", F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("texts"), F.min("doc_id").alias("doc_id"))
    private = keep(alone.where("texts = 1").groupBy("doc_id").agg(F.count("*").alias("private")), "private")
    keys = keys.join(private, "doc_id", "left").withColumn("private", F.coalesce("private", F.lit(0)))
    mixed = mixed.join(keys, "doc_id").withColumn("held", F.col("n") - F.col("private")).where(f"100 * held >= {MIN_SIMILARITY_PCT} * n").join(sets, "doc_id")
    side = lambda name: [F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "component", "n", "held", "keys", "items")]
    once = "key = array_min(array_intersect(keys_a, keys_b))"  # a pair that meets under several keys is compared under one
    rest = (
        mixed.where("component != largest").select("key", *side("a")).join(mixed.select("key", "largest", *side("b")), "key")
        .where("component_a != component_b").where("component_b = largest or doc_id_a < doc_id_b")
        .where(SIZES_FIT).where(once).where(SETS_FIT).select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    )
    groups = keep(connected_components(links.union(_similar(keep(rest, "rest"), texts))), "groups")

    named = signed.drop("keys").join(classes, ["set_a", "set_b"], "left")
    return named.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.coalesce("component", "first_id", "doc_id")).alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count, its group of near copies and whether it is the one to keep."""
    return near_copy_groups(corpus_table(spark, tables_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )
