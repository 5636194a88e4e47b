"""Texts that repeat themselves: runs of words with a short period, found and collapsed.

A run is a stretch of consecutive words that says the same few words at least
four times in a row, such as a looping generator or a broken template leaves
behind. A suffix automaton finds every run of a text whatever its period; the
collapsed text keeps the first period of each run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from .suffix_automaton import find_runs

MIN_WORDS = 6
MIN_PERIODS = 4
WINDOW = 3
RUN_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches that may hold runs; every run lies inside one of them.

    Each window of three words inside a run recurs in it one period away, and
    a period is at most a quarter of the run. Windows without an equal one
    that near are left out until none is left to leave out.
    """
    if len(words) < MIN_WORDS:
        return []
    width = words.max() + 1
    windows = (words[:-2] * width + words[1:-1]) * width + words[2:]  # an overflow can only add stretches
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return []
    earlier, later = order[:-1][same], order[1:][same]
    nearest = np.full(len(windows), len(words))
    nearest[later] = later - earlier
    nearest[earlier] = np.minimum(nearest[earlier], later - earlier)
    near = nearest < len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2] + WINDOW - 1
        room = np.zeros(len(near), dtype=np.int64)
        room[near] = np.repeat(ends - starts, ends - starts - WINDOW + 1)
        stay = near & (room >= MIN_WORDS) & (MIN_PERIODS * nearest <= room)
        if (stay == near).all():
            return list(zip(starts.tolist(), ends.tolist()))
        near = stay


def word_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among the words, by start, then period."""
    numbers = {word: k for k, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))
    return [
        (start + at, length, period)
        for start, end in repetitive_stretches(ids)
        for at, length, period in find_runs(ids[start:end].tolist(), MIN_WORDS, MIN_PERIODS)
    ]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words but for those that some run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept)]


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found, texts = [], []
        for text in batch["text"]:
            words = (text or "").encode("utf-8").split()
            runs = word_runs(words)
            found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            texts.append(b" ".join(without_repeats(words, runs)).decode("utf-8"))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": found, "collapsed": texts})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, text) to (doc_id, runs, collapsed), one row per input row.

    Words stand between ASCII white space and are numbered from 0. ``runs``
    holds every run by start, then period; ``collapsed`` joins the kept words
    by one space. Null, empty and blank texts have no runs and collapse to an
    empty text. Repeated rows give repeated results, an empty table none;
    other columns are ignored. Each text is read whole by one task, without a
    shuffle; the automaton sees only its repetitive stretches and takes about
    a kilobyte for each of their words.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInPandas(_collapse, RUN_SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, of those the one with the smallest
    period; without runs its four columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    found = collapse_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
