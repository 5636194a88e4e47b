"""A quality classifier that learns by compression.

One zstandard dictionary is built from texts labelled good, one from texts
labelled bad. A text that compresses better with the first resembles the good
ones. The difference of its two compressed sizes, per byte, is turned into a
probability by a logistic curve fitted to labelled texts that neither
dictionary has seen.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from .tables import corpus_table

# A dictionary helps most at the start of its input, so texts are compressed in blocks of equal size.
BLOCK_BYTES = 2048
# Training reads at most this many labelled texts of each class, and this many blocks from anywhere in each.
SAMPLE_PER_CLASS = 1500
SAMPLE_BLOCKS = 24
DICTIONARY_BYTES = 65_536
LEVEL = 3
# A short text's difference is drawn towards that of an ordinary good text of this many bytes.
SMOOTHING_BYTES, SMOOTHING_GAIN = 100, 0.08
ACCEPT = 0.7


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries and the curve; without examples of both classes every text gets ``constant``."""

    good: bytes = b""
    bad: bytes = b""
    slope: float = 0.0
    offset: float = 0.0
    constant: float | None = None

    def scorer(self) -> Callable[[str | None], float]:
        if self.constant is not None:
            return lambda text: self.constant
        gain = _gain(self.good, self.bad)
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.slope * gain(_blocks(text)) + self.offset, -30, 30))))


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8")
    return [data[at : at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]


def sampled_blocks(text: str | None) -> list[bytes]:
    """At most ``SAMPLE_BLOCKS`` blocks of a whole text in their order, chosen by a hash of their bytes."""
    blocks = _blocks(text)
    chosen = sorted(range(len(blocks)), key=lambda k: (zlib.crc32(blocks[k]), k))[:SAMPLE_BLOCKS]
    return [blocks[k] for k in sorted(chosen)]


def _gain(good: bytes, bad: bytes) -> Callable[[list[bytes]], float]:
    """Bytes that the good dictionary saves over the bad one, per byte of a text given in blocks."""
    packers = []
    for content in (good, bad):
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def gain(blocks: list[bytes]) -> float:
        with_good, with_bad = (sum(len(p.compress(b)) for b in blocks) for p in packers)
        size = sum(map(len, blocks))
        return (with_bad - with_good + SMOOTHING_BYTES * SMOOTHING_GAIN) / (size + SMOOTHING_BYTES)

    return gain


def _dictionary(texts: list[list[bytes]]) -> bytes:
    blocks = [block for text in texts for block in text]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves as dictionary
        return b"".join(blocks)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the weighted logistic curve, by Newton's method with a light penalty."""
    scale = max(float(np.abs(x).max()), 1e-9)
    points, at = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip((points * at).sum(axis=1), -30, 30)))
        slope = (points * (weight * (y - p))[:, None]).sum(axis=0) - 1e-3 * at
        a, b, c = ((weight * p * (1 - p) * q).sum() for q in (points[:, 0] ** 2, points[:, 0], np.ones_like(x)))
        a, c = a + 1e-3, c + 1e-3
        at = at + np.array([c * slope[0] - b * slope[1], a * slope[1] - b * slope[0]]) / (a * c - b * b)
    return float(at[0] / scale), float(at[1])


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on a bounded sample of labelled texts: ``docs`` (doc_id, text), ``labels`` (doc_id, quality 0 or 1).

    The sample is fixed by a hash of doc_id. Half of it builds the
    dictionaries, the other half fits the curve, weighted by how common the
    classes are among all labels. Null ids and labels are left out; repeated
    labels count once, and rows that share an id give one text.
    """
    ship_package(docs.sparkSession)
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").where("doc_id is not null and quality in (0, 1)").distinct()
    count = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(count) < 2:
        return QualityModel(constant=float(max(count, default=1)))
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("quality") == q).orderBy(order, "doc_id").limit(SAMPLE_PER_CLASS) for q in (0, 1)]

    @F.pandas_udf("array<binary>")
    def blocks(texts: pd.Series) -> pd.Series:
        return texts.map(sampled_blocks)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    labelled = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "quality", blocks("text").alias("blocks"))
    rows = labelled.groupBy("doc_id", "quality").agg(F.min("blocks").alias("blocks")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    of = {q: [[bytes(b) for b in r["blocks"]] for r in rows if r["quality"] == q] for q in (0, 1)}
    if not of[0] or not of[1]:
        return QualityModel(constant=float(bool(of[1]) or not of[0]))
    good, bad = _dictionary(of[1][::2]), _dictionary(of[0][::2])
    gain = _gain(good, bad)
    held = [(gain(t), q, count[q] / len(of[q])) for q in (0, 1) for t in (of[q][1::2] or of[q])]
    x, y, weight = (np.array(v, dtype=float) for v in zip(*held))
    return QualityModel(good, bad, *_logistic(x, y, weight / weight.sum() * len(weight)))


def score_texts(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good.

    Null texts score like empty ones, repeated rows alike; an empty table gives no rows."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = shared.value.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score(F.col("text").cast("string")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a quarter of all ids is never learnt from and marked as held out."""
    docs, labels = (corpus_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_quality_model(docs, labels.where(~held_out))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
