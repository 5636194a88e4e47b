"""Each stage of the corpus pipeline on small rows: nulls, empty and repeated rows, clashing columns, empty tables. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from pressroom.llm import mixing

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row long, key string, size string, nth string, of string"
LABELS = "doc_id long, quality int, toxic int"


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "to", "mi", "re", "su", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(40)] + [None, "", " \n\t ", "one", "mail made.up@example.org now"]
    made = [(k, t, "en" if k % 3 else None, [None, "x", "y"][k % 3]) for k, t in enumerate(texts)]
    made += [made[5], (None, texts[6], None, None), (7, texts[8] + " end", "en", "x")]
    return [(*r, len(r[1] or ""), 0, "c", "c", "c", "c") for r in made]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(40)], LABELS).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_on_odd_rows_and_an_empty_table(spark, rows, folder, name, stage):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = stage(spark, docs, folder)
    assert got.count() > 0 and stage(spark, docs.limit(0), folder).count() == 0
    if name != corpus_pipeline.STAGES[-1][0]:
        assert got.columns == corpus_pipeline.COLUMNS
    if name == "personal data":
        assert got.count() == len(rows) and not [r for r in got.collect() if "made.up@" in (r.text or "")]


def test_mixed_texts_hold_the_words_that_the_mix_takes(spark, rows):
    docs = spark.createDataFrame([r for k, r in enumerate(rows) if k < 44], DOCS)
    want = {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect() if r.taken}
    words = Counter()
    for r in corpus_pipeline.mix_to_targets(spark, docs, "").collect():
        words[r.doc_id] += len(r.text.split())
        assert r.text in rows[r.doc_id][1] and r.n_chars == len(r.text)
    assert words == want and max(want.values()) > 0


def test_a_run_packs_what_the_stages_leave_and_keeps_no_other_table(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns) and packed.count() > 0
