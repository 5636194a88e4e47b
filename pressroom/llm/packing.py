"""Packing documents into fixed-length training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The
lengths of all pieces, in steps of 8 tokens, form a histogram of at most 256
classes. A cutting-stock plan over that histogram says which lengths share a
sequence and how often; it is small whatever the corpus size. Every piece has
a rank within its class, and its place follows from its rank by arithmetic.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pressroom.sources.shipping import ship_package

from .cutting_stock import cutting_plan
from .tables import corpus_table, keep
from .tokens import WordEncoder

SEQUENCE_TOKENS = 2048
STEP = 8
DOCUMENTS_AT_ONCE = 1000
END_OF_DOCUMENT = (1).to_bytes(4, "little")
PIECES = (
    "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long,"
    " size int, part int, nth long"
)


def id_type(vocabulary_size: int) -> str:
    """How token ids are stored: as few little-endian bytes as the vocabulary allows."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def _cutter(tokenizer_path: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = WordEncoder(tokenizer_path), TaskContext.get().partitionId(), {}
        width = id_type(encoder.tokenizer.get_vocab_size())
        for batch in (whole.iloc[at : at + DOCUMENTS_AT_ONCE] for whole in batches for at in range(0, len(whole), DOCUMENTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + END_OF_DOCUMENT
                for at in range(0, len(ids), 4 * SEQUENCE_TOKENS):
                    piece = ids[at : at + 4 * SEQUENCE_TOKENS]
                    size = -(-len(piece) // (4 * STEP))
                    nth = seen[size] = seen.get(size, -1) + 1
                    stored = np.frombuffer(piece, dtype="<u4").astype(width).tobytes()
                    rows.append((doc_id, at // 4, len(piece) // 4, stored, zlib.crc32(piece), len(ids) // 4, size, part, nth))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(",")]).astype({"doc_id": "Int64"})

    return cut


def _places(spark: SparkSession, demand: dict[int, int]) -> DataFrame:
    """For each size and pattern: the ranks it takes and the sequences they go to; a few thousand rows at most."""
    rows, sequence, taken = [], 0, dict.fromkeys(demand, 0)
    for pattern, uses in cutting_plan(demand, SEQUENCE_TOKENS // STEP):
        for size, each in pattern.items():
            rows.append((size, taken[size], taken[size] + each * uses, each, sequence))
            taken[size] += each * uses
        sequence += uses
    return spark.createDataFrame(rows, "size int, from_rank long, to_rank long, each int, first_sequence long")


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, text) to one row per piece, with its token ids and its place.

    Columns: doc_id, start and length of the piece in the document's ids, ids
    (unsigned, of the type that ``id_type`` gives), ids_crc32 (of the ids as
    unsigned 32-bit integers), doc_tokens, sequence_id and offset. Offsets in a sequence are gapless from 0. A null or
    empty text is the end-of-document id alone. Repeated rows are packed each;
    a null doc_id stays null. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = keep(docs.mapInPandas(_cutter(tokenizer_path), PIECES), "pieces")
    counts = keep(pieces.groupBy("size", "part").count(), "piece-counts")
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    demand = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    placed = (
        pieces.join(earlier, ["size", "part"]).withColumn("rank", F.col("earlier") + F.col("nth"))
        .join(F.broadcast(_places(spark, demand)), "size").where("rank >= from_rank and rank < to_rank")
        .withColumn("sequence_id", F.expr("first_sequence + (rank - from_rank) div each"))
    )
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    return placed.select(
        "doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(corpus_table(spark, tables_dir, "documents"), default_tokenizer()).drop("ids")
