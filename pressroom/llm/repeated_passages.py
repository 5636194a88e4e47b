"""Removing every byte that lies in a 200-byte string found more than once.

A string's anchor is the 48-byte window inside it with the smallest hash, so
equal strings have equal anchors. The strings of a text that share an anchor
form a short piece. Only pieces whose anchor occurs again can hold a repeat;
they meet under it, equal pieces are merged at once, and the suffixes of those
that differ are sorted to compare neighbours. An anchor with more pieces than
one task should sort, such as one in a passage that much of the corpus shares,
has its strings dealt out by their own hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from . import hashing
from .suffix_sort import repeated_starts
from .tables import corpus_table, keep

LENGTH = 200
ANCHOR, BESIDE = 48, 32
# Anchors of this many bytes of text are searched at a time; their positions fit in 24 bits.
SEGMENT = 1 << 23
PIECES_PER_TASK_GROUP = 2000


def _smallest_in(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, from running minima of aligned groups."""
    count = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    full[: len(values)] = values
    rows = full.reshape(-1, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def anchored_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string start, number of starts and anchor hash of each piece.

    The hash also covers the 32 bytes beside the anchor that all strings of
    the piece contain: those after it, or for later starts those before it.
    """
    found = []
    for at in range(0, max(len(data) - LENGTH + 1, 0), SEGMENT):
        part = data[at : at + SEGMENT + LENGTH - 1]
        sums = hashing.running(part)
        hashes = hashing.windows(sums, ANCHOR)
        if len(part) == ANCHOR + len(hashes):  # the last window ends with the text
            hashes = np.append(hashes, hashing.slices(sums, np.array([len(hashes)]), np.array([len(part)])))
        places = np.arange(len(hashes), dtype=np.uint64)
        lowest = _smallest_in((hashes >> np.uint64(24) << np.uint64(24)) | places, LENGTH - ANCHOR + 1)
        anchor = (lowest & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.arange(len(anchor))
        late = anchor - starts <= LENGTH - ANCHOR - BESIDE
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (late[1:] != late[:-1])]))
        begin = np.where(late[new], anchor[new], anchor[new] - BESIDE)
        keys = hashing.slices(sums, begin, begin + ANCHOR + BESIDE) ^ late[new].astype(np.uint64)
        found.append((new + at, np.diff(np.append(new, len(anchor))), keys))
    if not found:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            found = [anchored_pieces(hashing.as_bytes(text)) for text in batch["text"]]
            starts, counts, keys = (np.concatenate(parts) for parts in zip(*found))
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(f[0]) for f in found])
            yield pd.DataFrame({"doc_id": ids, "start": starts, "starts": counts, "anchor": keys.astype(np.int64)})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, text, pieces in zip(batch["doc_id"], batch["text"], batch["pieces"]):
            data = hashing.as_bytes(text).tobytes()
            rows = [(p["anchor"], data[p["start"] : p["start"] + p["starts"] + LENGTH - 1], doc_id, p["start"]) for p in pieces]
            yield pd.DataFrame(rows, columns=["anchor", "piece", "doc_id", "start"])


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated string starts, as runs, in pieces that occur once."""
    ends = np.cumsum(rows["piece"].map(len).to_numpy())
    data = np.frombuffer(b"".join(rows["piece"]), dtype=np.uint8)
    marked = np.concatenate([[False], repeated_starts(data, ends, LENGTH), [False]])
    edges = np.flatnonzero(marked[1:] != marked[:-1])
    first, after = edges[::2], edges[1::2]
    of = np.searchsorted(ends, first, side="right")
    offset = rows["start"].to_numpy()[of] - np.concatenate([[0], ends])[of]
    single = rows["copies"].to_numpy()[of] == 1
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[of], "first": first + offset, "after": after + offset})[single]


def _strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the pieces as 128 bits of hash, with its place."""
    for batch in batches:
        if len(batch):
            sizes = batch["piece"].map(len).to_numpy()
            ends = np.cumsum(sizes)
            data = np.frombuffer(b"".join(batch["piece"]), dtype=np.uint8)
            places = np.flatnonzero(np.repeat(ends, sizes) - np.arange(len(data)) >= LENGTH)
            of = np.searchsorted(ends, places, side="right")
            # x * (2x + 1) permutes the byte values, which makes the second hash independent of the first.
            one, two = (hashing.windows(hashing.running(d), LENGTH)[places].astype(np.int64) for d in (data, data * (2 * data + 1)))
            at = batch["start"].to_numpy()[of] + places - (ends - sizes)[of]
            yield pd.DataFrame({"one": one, "two": two, "doc_id": batch["doc_id"].to_numpy()[of], "first": at, "copies": batch["copies"].to_numpy()[of]})


def _repeated_strings(pieces: DataFrame) -> DataFrame:
    """What ``_compare`` finds, by counting hashes: no task needs all pieces of an anchor."""
    strings = keep(pieces.select("piece", "doc_id", "start", "copies").mapInPandas(_strings, "one long, two long, doc_id long, first long, copies long"), "strings")
    repeated = strings.groupBy("one", "two").count().where("count > 1")
    found = strings.where("copies = 1").join(repeated, ["one", "two"], "left_semi")
    return found.select("doc_id", "first", (F.col("first") + 1).alias("after"))


def _strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, whole, runs in zip(batch["text"], batch["copied"], batch["runs"]):
            data = hashing.as_bytes(text)
            gone = np.zeros(len(data) + 1, dtype=np.int32)
            for run in runs if runs is not None else ():
                gone[min(run["first"], len(data))] += 1
                gone[min(run["after"] + LENGTH - 1, len(data))] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            if whole and len(data) >= LENGTH:
                gone[:] = True
            begins = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((len(data), int(gone.sum()), begins, data[~gone].tobytes()))
        yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=batch["doc_id"].to_numpy())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row.

    Texts count as UTF-8 bytes, null as empty; ``kept`` holds the remaining
    bytes. Overlapping occurrences count. Texts that occur twice as a whole are
    removed whole and take part in the search once. doc_id should be unique:
    rows that share one also share their removals, rows without one are left
    alone. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    digests = keep(docs.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest")), "digests")
    groups = keep(digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "copies")
    copies = keep(digests.join(groups, "digest").select("doc_id", "first_id").distinct(), "copied")
    anchors = keep(
        docs.where("doc_id is not null").mapInPandas(_anchors, "doc_id long, start long, starts int, anchor long")
        .join(copies.where("doc_id != first_id"), "doc_id", "left_anti"),
        "anchors",
    )
    again = keep(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "again")
    suspects = keep(anchors.join(again, "anchor"), "suspects")
    per_document = suspects.groupBy("doc_id").agg(F.collect_list(F.struct("start", "starts", "anchor")).alias("pieces"))
    texts = docs.join(per_document, "doc_id").mapInPandas(_cut, "anchor long, piece binary, doc_id long, start long")
    pieces = keep(
        texts.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"), F.min("start").alias("start")), "pieces"
    )
    tasks = max(1, pieces.count() // PIECES_PER_TASK_GROUP)
    crowded = keep(pieces.groupBy("anchor").count().where(F.col("count") > PIECES_PER_TASK_GROUP).select("anchor"), "crowded")
    sorted_here = pieces.join(F.broadcast(crowded), "anchor", "left_anti")
    compared = sorted_here.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks))).groupBy("task")
    partly = compared.applyInPandas(_compare, "doc_id long, first long, after long")
    if not crowded.isEmpty():
        partly = partly.union(_repeated_strings(pieces.join(F.broadcast(crowded), "anchor", "left_semi")))
    partly = keep(partly, "partly")
    single = pieces.where("copies = 1").select("doc_id", "start")
    wholly = suspects.join(single, ["doc_id", "start"], "left_anti").select("doc_id", F.col("start").alias("first"), (F.col("start") + F.col("starts")).alias("after"))
    runs = partly.union(wholly).groupBy("doc_id").agg(F.collect_list(F.struct("first", "after")).alias("runs"))
    marks = keep(
        runs.join(copies.select("doc_id", F.lit(True).alias("copied")).distinct(), "doc_id", "full")
        .select("doc_id", F.coalesce("copied", F.lit(False)).alias("copied"), "runs"),
        "marks",
    )
    return docs.join(marks, "doc_id", "left").withColumn("copied", F.coalesce("copied", F.lit(False))).mapInPandas(
        _strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated elsewhere, and a digest of what remains."""
    return remove_repeated_passages(corpus_table(spark, tables_dir, "documents")).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
