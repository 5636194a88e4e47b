"""Removing passages that repeat across documents, by sliding sentence spans.

Sentences are divided into clauses at commas, semicolons and colons, so that a
passage copied into the middle of a sentence has edges of its own. Every clause
starts one span and ends another, each of as many consecutive clauses as it
takes to reach 20 words; together they cover a passage up to its last clause.
Equal spans anywhere in the corpus meet under their hash. The first occurrence
stays; clauses covered by any later one are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from . import hashing
from .tables import corpus_table, keep

SPAN_WORDS = 20
STOPS = np.isin(np.arange(256), list(b".!?"))
PAUSES = np.isin(np.arange(256), list(b",;:"))


def clause_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts of the clauses, the sentence each belongs to, and each span's first clause, end (exclusive) and hash.

    A sentence ends with a stop before white space, or with its line; a clause
    also with a pause before white space. The mark that ends a span is not part
    of its hash. Spans that would reach over an end of the text are left out.
    """
    starts, ends = hashing.word_bounds(data)
    if not len(starts):
        return starts, starts, starts, starts, np.zeros(0, dtype=np.uint64)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    new = np.ones(len(starts), dtype=bool)
    new[1:] = STOPS[data[ends[:-1] - 1]] | (lines[starts[1:]] > lines[ends[:-1]])
    sentence = np.cumsum(new) - 1
    new[1:] |= PAUSES[data[ends[:-1] - 1]]
    first = np.flatnonzero(new)
    after = np.append(first[1:], len(starts))
    clauses = np.arange(len(first))
    begin = np.concatenate([clauses, np.searchsorted(first, after - SPAN_WORDS, side="right") - 1])
    stop = np.concatenate([np.searchsorted(after, first + SPAN_WORDS) + 1, clauses + 1])
    whole = (begin >= 0) & (stop <= len(first))
    begin, stop = np.divmod(np.unique(begin[whole] * (len(first) + 1) + stop[whole]), len(first) + 1)
    last = ends[after[stop - 1] - 1]
    last = last - (STOPS | PAUSES)[data[last - 1]]
    return starts[first], sentence[first], begin, stop, hashing.slices(hashing.running(data), starts[first[begin]], last)


def _hash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [clause_spans(hashing.as_bytes(t))[-1].astype(np.int64) for t in batch["text"]]
        yield pd.DataFrame({
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), [len(f) for f in found]),
            "nth": np.concatenate([np.arange(len(f)) for f in found]) if found else [],
            "span": np.concatenate(found) if found else [],
        })


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, repeated in zip(batch["text"], batch["repeated"]):
            data = hashing.as_bytes(text)
            starts, sentence, begin, stop, spans = clause_spans(data)
            gone = np.zeros(len(starts) + 1, dtype=int)
            if repeated is not None and len(repeated):
                # Rows may share a doc_id: only what stands at the same place in this very text goes.
                at = np.array([r["nth"] for r in repeated if r["nth"] < len(spans) and spans[r["nth"]].astype(np.int64) == r["span"]], dtype=int)
                np.add.at(gone, begin[at], 1)
                np.add.at(gone, stop[at], -1)
            gone = np.cumsum(gone)[:-1] > 0
            if gone.any():
                edges = np.append(starts, len(data))
                parts = [data[: edges[0]].tobytes()] + [data[edges[k] : edges[k + 1]].tobytes() for k in np.flatnonzero(~gone)]
                text = b"".join(parts).decode("utf-8")
            rows.append((len(np.unique(sentence)), len(np.unique(sentence[gone])), text))
        yield pd.DataFrame({"doc_id": batch["doc_id"], **{c: [r[k] for r in rows] for k, c in enumerate(["n_sentences", "n_removed", "text"])}})


def remove_repeated_sentences(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to (doc_id, n_sentences, n_removed, text), one row per input row.

    The occurrence with the smallest doc_id, then the earliest in its text, is
    the first. ``n_removed`` counts the sentences removed whole or in part.
    Null texts stay null, texts without words stay as they are. Rows that share
    a doc_id count as one document; rows without one are left alone. An empty
    table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = keep(docs.where("doc_id is not null").mapInPandas(_hash, "doc_id long, nth int, span long"), "spans")
    first = F.min(F.struct("doc_id", "nth"))
    repeats = keep(spans.groupBy("span").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("span", "first"), "repeats")
    later = spans.join(repeats, "span").where(F.struct("doc_id", "nth") != F.col("first"))
    per_document = later.groupBy("doc_id").agg(F.collect_set(F.struct("nth", "span")).alias("repeated"))
    return docs.join(per_document, "doc_id", "left").mapInPandas(_remove, "doc_id long, n_sentences long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its sentences counted, those removed whole or in part as repeats, and a digest of what is left."""
    cleaned = remove_repeated_sentences(corpus_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_sentences", "n_removed", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
