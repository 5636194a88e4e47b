"""Quality rules from word statistics and tokenizer fertility.

Counts of words, symbols and repetition give a first verdict. A public
vocabulary gives the second: how many characters a token covers, what share of
the tokens are raw bytes and how varied the tokens are. Ordinary text of a
language lies in a band on each measure; the spread of all documents of that
language that pass the first verdict sets its width.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from . import hashing
from .tables import corpus_table, keep

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
# A band reaches this many quartile distances beyond the quartiles. The least reach only
# matters where most texts measure the same, so that a small difference rejects none.
REACH = 3.0
LEAST_REACH = {"chars_per_token": 0.05, "byte_share": 0.05, "token_entropy": 0.3}
MAX_CACHED_WORDS = 500_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def word_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, lines equal to an earlier one, and words in repeated three-word windows."""
    data = hashing.as_bytes(text)
    starts, ends = hashing.word_bounds(data)
    chars = int((((data & 0xC0) != 0x80) & ~hashing.BLANK[data]).sum())
    lines = [line for line in bytes(data).split(b"\n") if line.strip(b" \t\x0b\x0c\r")]
    covered = np.zeros(len(starts) + 1, dtype=int)
    if len(starts) >= 3:
        windows = hashing.runs_of(hashing.slices(hashing.running(data), starts, ends), 3)
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        at = np.flatnonzero(times[which] > 1)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + 3, -1)
    return len(starts), chars, int(SYMBOLS[data].sum()), len(lines) - len(set(lines)), int((np.cumsum(covered) > 0).sum())


class PieceCounter:
    """Token measures of whole texts; each distinct word is encoded once per worker."""

    def __init__(self, model_path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.is_byte = np.array([self.model.is_byte(k) for k in range(self.model.get_piece_size())])
        self.known: dict[bytes, bytes] = {}

    def measure(self, text: str | None, chars: int) -> tuple[float, float, float]:
        words = (text or "").encode("utf-8").split()
        if not words:
            return 0.0, 0.0, 0.0
        missing = [w for w in set(words) if w not in self.known]
        for word, ids in zip(missing, self.model.encode([w.decode("utf-8") for w in missing], num_threads=1)):
            self.known[word] = np.array(ids, dtype=np.int32).tobytes()
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32)
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        if not len(ids):
            return 0.0, 0.0, 0.0
        share = np.unique(ids, return_counts=True)[1] / len(ids)
        return chars / len(ids), float(self.is_byte[ids].mean()), float(-(share * np.log2(share)).sum())


def _measurer(model_path: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PieceCounter(model_path)
        for batch in batches:
            counts = [word_counts(t) for t in batch["text"]]
            rows = [(*c, *counter.measure(t, c[1])) for t, c in zip(batch["text"], counts)]
            yield batch[["doc_id", "lang"]].join(pd.DataFrame(rows, columns=COUNTS + MEASURES, index=batch.index))

    return measure


def judge_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, lang, text) to the counts, the measures, base_failed and kept, one row per input row.

    Null and empty texts have no words and fail. Documents with a null
    language form one language. A language whose documents all fail the first
    verdict needs no bands. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + ", " + ", ".join(f"{m} double" for m in MEASURES)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    measured = keep(docs.mapInPandas(_measurer(model_path), schema).withColumn("base_failed", failed), "measured")
    quartiles = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{m}_quartiles") for m in MEASURES]
    bands = keep(measured.where(~F.col("base_failed")).groupBy("lang").agg(*quartiles), "bands")
    inside = F.lit(True)
    for m in MEASURES:
        low, high = F.get(f"{m}_quartiles", F.lit(0)), F.get(f"{m}_quartiles", F.lit(1))
        reach = F.greatest(REACH * (high - low), F.lit(LEAST_REACH[m]))
        inside = inside & F.col(m).between(low - reach, high + reach)
    return measured.join(bands, "lang", "left").withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))).drop(
        *(f"{m}_quartiles" for m in MEASURES)
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, token measures and the verdict for every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return judge_documents(corpus_table(spark, tables_dir, "documents"), model).drop("lang")
