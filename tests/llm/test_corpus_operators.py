"""Corpus operators against brute force on small rows that each test builds, odd rows included.

All texts are made up for the tests, personal data and control strings too.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pressroom.llm import (
    conversations,
    fertility,
    mixing,
    near_copies,
    packing,
    personal_data,
    quality_classifier,
    repeated_passages,
    repeated_sentences,
    similar_vectors,
)
from pressroom.llm.cutting_stock import cutting_plan
from pressroom.llm.suffix_sort import repeated_starts
from pressroom.llm.tokens import WordEncoder

DOCS = "doc_id long, text string, lang string, source string, component_id string, size string, ids string"


def prose(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choice(["ka", "to", "mi", "re", "su", "é"]) for _ in range(rng.randint(1, 4))) for _ in range(words)]


def corpus() -> list[tuple]:
    """Prose with near and exact copies, a shared passage, and odd rows; the last columns clash with results."""
    rng = random.Random(3)
    base = [prose(rng, 120) for _ in range(12)]
    shared = prose(rng, 60)
    texts = [" ".join(w) for w in base]
    texts += [" ".join(base[0][:k] + ["changed"] + base[0][k + 1 :]) for k in (10, 60, 110)]
    texts += [" ".join(base[0][:50] + prose(rng, 30) + base[0][80:]), texts[1], texts[1].upper()]
    texts += [" ".join(base[k][:20] + shared + base[k][20:50]) for k in (4, 5)]
    texts += [None, "", " \n\t ", "one", "ONE", "a b c d e", "same " * 400, " ".join(prose(rng, 9000))]
    return [(k, t, "en" if k % 3 else None, [None, "x", "y"][k % 3], "c", "s", "i") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_cutting_plan_places_every_piece():
    demand = {3: 17, 7: 40, 11: 5, 16: 9, 2: 1}
    placed = Counter()
    for pattern, uses in cutting_plan(demand, 16):
        assert sum(size * n for size, n in pattern.items()) <= 16
        placed.update({size: n * uses for size, n in pattern.items()})
    assert placed == demand and cutting_plan({}, 16) == []


def test_cutting_plan_beats_largest_first_filling():
    # Largest first gives 6+6+3, 3+3+3+3+3 and 5+5+5 in bins of 16; 5+5+6 and 3+3+5+5 fill every bin.
    plan = cutting_plan({6: 600, 5: 1600, 3: 400}, 16)
    assert sum(uses for _, uses in plan) <= 1.01 * (6 * 600 + 5 * 1600 + 3 * 400) / 16


def test_packing_keeps_every_token_once(docs, rows, empty):
    path = packing.default_tokenizer()
    got = packing.pack_documents(docs, path).toPandas()
    encoder = WordEncoder(path).tokenizer
    for doc_id, text, *_ in rows:
        own = got[got.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype=packing.id_type(encoder.get_vocab_size())).tolist()
        assert ids == encoder.encode(text or "", add_special_tokens=False).ids + [1]
        assert (own.start == own.length.cumsum() - own.length).all() and (own.doc_tokens == len(ids)).all()
    placed = got.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (placed.offset == ends - placed.length).all() and ends.max() <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(empty, path).count() == 0


def shingle_set(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")) if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, linked):
    groups = {k: k for k in ids}
    for _ in ids:
        for a, b in linked:
            groups[a] = groups[b] = min(groups[a], groups[b])
    return groups


def test_near_copies_match_brute_force(docs, rows, empty):
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    want = smallest_reachable(sets, linked)
    got = near_copies.near_copy_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), want[k]) for k in sets}
    assert near_copies.near_copy_groups(empty).count() == 0


def test_near_copy_stage_keeps_one_row_of_each_group(spark):
    rng = random.Random(8)
    one, two, three = (" ".join(prose(rng, 80)) for _ in range(3))
    # Rows 1 repeat exactly; 5 names a copy of 2 and a text of its own.
    texts = [(1, one), (1, one), (1, one), (2, two), (5, two), (5, three), (None, one), (7, None), (8, "")]
    frame = spark.createDataFrame([(k, t, "en", "x", len(t or "")) for k, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.drop_near_copies(spark, frame.repartition(3), "").collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == [(1, one), (2, two), (5, three), (7, ""), (8, "")]


def test_repeated_starts_match_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(50):
        parts = [bytes(rng.integers(97, 99, rng.integers(9, 60)).astype(np.uint8)) for _ in range(6)]
        starts = [p[k : k + 10] if k + 10 <= len(p) else None for p in parts for k in range(len(p))]
        count = Counter(s for s in starts if s)
        got = repeated_starts(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]), 10)
        assert got.tolist() == [bool(s) and count[s] > 1 for s in starts]


def check_removed_passages(docs, data):
    count = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    for r in repeated_passages.remove_repeated_passages(docs).collect():
        own = data[r.doc_id]
        gone = np.zeros(len(own), dtype=bool)
        for k in range(len(own) - 199):
            if count[own[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert (r.n_bytes, r.n_removed) == (len(own), gone.sum())
        assert bytes(r.kept) == np.frombuffer(own, np.uint8)[~gone].tobytes()


def test_repeated_passages_match_brute_force(docs, rows, empty):
    check_removed_passages(docs, {r[0]: (r[1] or "").encode() for r in rows})
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_no_task_compares_all_surroundings_of_a_common_passage(spark, monkeypatch):
    rng = random.Random(6)
    shared = " ".join(prose(rng, 60))
    texts = [f"{' '.join(prose(rng, 50))} {shared} {' '.join(prose(rng, 50))}" for _ in range(60)]
    compare, most = repeated_passages._compare, 10

    def bounded(rows):
        assert rows["anchor"].value_counts().max() <= most
        return compare(rows)

    monkeypatch.setattr(repeated_passages, "PIECES_PER_TASK_GROUP", most)
    monkeypatch.setattr(repeated_passages, "_compare", bounded)
    check_removed_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {k: t.encode() for k, t in enumerate(texts)})


def test_repeated_sentences_go_after_their_first_occurrence(spark):
    long = "This passage has a good number of words in it. It goes on for a while so that it reaches twenty words."
    rows = [(1, f"First text here. {long} The end."), (2, f"Another start. {long} Other end."), (3, None), (4, ""), (5, "Short. Short.")]
    got = {r.doc_id: r for r in repeated_sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].text == rows[0][1] and got[2].text == "Another start. Other end." and got[2].n_removed == 2
    assert got[3].text is None and got[4].text == "" and got[5].text == "Short. Short."


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    rng = random.Random(12)
    shared, other = (" ".join(prose(rng, 30)) + "." for _ in range(2))
    rows = [(1, shared), (2, f"{other} {shared}"), (2, "short"), (2, shared + " More.")]
    got = repeated_sentences.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.text.strip()) for r in got) == Counter([(1, shared), (2, other), (2, "short"), (2, "More.")])


def test_repeated_clauses_go_from_the_middle_of_sentences(spark):
    words = [f"w{k}" for k in range(90)]
    passage = f"{' '.join(words[:30])}, {' '.join(words[30:60])}"
    alone = f"{' '.join(words[60:85])}, {' '.join(words[85:])}"
    texts = [f"One begins, {passage}, and ends.", f"Two: {passage}; so it goes on.", alone, alone, " ".join(words[:19]), " ".join(words[:19])]
    got = repeated_sentences.remove_repeated_sentences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [texts[0], "Two: so it goes on.", alone, "", texts[4], texts[5]]
    assert [(r.n_sentences, r.n_removed) for r in got] == [(1, 0), (1, 1), (1, 0), (1, 1), (1, 0), (1, 0)]


def test_mix_meets_targets_and_repeats_exactly(docs, empty):
    got = mixing.mix_sources(docs).toPandas()
    sources = got.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(sources.taken - sources.target) <= 1).all() and (sources.target <= 2 * sources["size"] + 1e-6).all()
    assert abs(sources.target.sum() - 1.5 * got["size"].sum()) < 1e-3 and (got.taken <= 2 * got["size"]).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert dict(zip(got.doc_id, got.taken)) == dict(zip(again.doc_id, again.taken))
    assert mixing.mix_sources(empty).count() == 0


def test_personal_data_is_found_and_hidden(spark, empty):
    texts = ["mail bob@host.example.com or +1 (248) 555-6359", "é 4111 1111 1111 1111 and 4111 1111 1111 1112", "10.0.0.255 256.1.1.1", None, "", "7" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.with_personal_data(docs, personal_data.train_span_classifier(docs))
    got = found.withColumn("hidden", personal_data.redacted(F.col("text"), F.col("base_spans"))).orderBy("doc_id").collect()
    kinds = [[(personal_data.KINDS[s.kind], s.start, s.end) for s in r.base_spans] for r in got]
    assert kinds == [[("email", 5, 25), ("phone", 29, 46)], [("card", 2, 21)], [("ip", 0, 10)], [], [], []]
    assert [r.hidden for r in got][:4] == ["mail [EMAIL] or [PHONE]", "é [CARD] and 4111 1111 1111 1112", "[IP] 256.1.1.1", None]
    assert personal_data.with_personal_data(empty, personal_data.train_span_classifier(empty)).count() == 0


def test_votes_reward_agreement():
    beliefs = personal_data.vote_beliefs({(0, 1, 1, 1): 50, (0, 1, 1, 0): 20, (0, -1, -1, 0): 60, (0, -1, -1, -1): 30})
    assert beliefs[0, 1, 1, 1] > 0.9 and beliefs[0, -1, -1, -1] < 0.1


def test_quality_model_separates_held_out_texts(spark, empty):
    rng = random.Random(9)
    text = lambda k: " | ".join(prose(rng, 150)) if k % 4 == 0 else " ".join(prose(rng, 150))
    docs = spark.createDataFrame([(k, text(k)) for k in range(240)] + [(240, None), (241, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(160)], "doc_id long, quality int")
    got = quality_classifier.score_texts(docs, quality_classifier.train_quality_model(docs, labels)).toPandas().set_index("doc_id").score
    assert np.mean([(got[k] >= 0.7) == (k % 4 != 0) for k in range(160, 240)]) > 0.95 and got.between(0, 1).all()
    assert quality_classifier.train_quality_model(empty, labels.limit(0)).constant == 1.0


def test_training_reads_late_parts_of_long_texts():
    text = "".join(f"{k:08}" for k in range(100_000))
    blocks = quality_classifier.sampled_blocks(text)
    assert len(blocks) == quality_classifier.SAMPLE_BLOCKS and len(set(blocks)) == len(blocks)
    assert max(int(b[:8]) for b in blocks) > 75_000 and [b[:8] for b in blocks] == sorted(b[:8] for b in blocks)
    assert quality_classifier.sampled_blocks("short") == [b"short"] and quality_classifier.sampled_blocks(None) == []


PIECES = packing.default_tokenizer().replace("word_bpe_49k.json", "piece_bpe_32k.model")


def inside_bands(judged):
    """Whether each document lies within three quartile distances of its language's quartiles on every measure."""
    inside = {r.doc_id: True for r in judged}
    for measure, least in [("chars_per_token", 0.05), ("byte_share", 0.05), ("token_entropy", 0.3)]:
        for lang in {r.lang for r in judged}:
            own = [r for r in judged if r.lang == lang]
            passed = [r[measure] for r in own if not r.base_failed]
            low, high = np.quantile(passed, [0.25, 0.75], method="inverted_cdf") if passed else (-np.inf, np.inf)
            reach = max(3 * (high - low), least) if passed else 0
            for r in own:
                inside[r.doc_id] &= bool(low - reach <= r[measure] <= high + reach)
    return inside


def test_texts_with_abnormal_tokens_are_rejected(spark):
    rng = random.Random(5)
    texts = [" ".join(prose(rng, 150)) for _ in range(40)]
    # Made-up junk: symbols after every word, and letters no vocabulary piece covers.
    texts += [" ".join(f"{w}{sign * 3}" for w in prose(rng, 150)) for sign in "*$%"] + [" ".join("\U00012000" * rng.randint(1, 9) + w for w in prose(rng, 150))]
    judged = fertility.judge_documents(spark.createDataFrame([(k, "en", t) for k, t in enumerate(texts)], "doc_id long, lang string, text string"), PIECES).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if not r.kept} == {40, 41, 42, 43}


def test_word_counts_match_plain_counting(docs, rows, empty):
    judged = fertility.judge_documents(docs, PIECES).collect()
    inside = inside_bands(judged)
    for r in judged:
        text = rows[r.doc_id][1] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.kept == (not r.base_failed and inside[r.doc_id])
    assert fertility.judge_documents(empty, PIECES).count() == 0


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[k % 6] + rng.normal(size=8) * 0.25).tolist() for k in range(90)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, vectors[0], [x * 1e200 for x in vectors[1]]]
    rows = list(enumerate(vectors + odd))
    table = np.array([v if v and None not in v else [np.nan] * 8 for _, v in rows])
    with np.errstate(all="ignore"):
        unit = table / np.abs(table).max(axis=1, keepdims=True)
        unit = unit / np.sqrt((unit**2).sum(axis=1, keepdims=True))
        close = (unit[:, None] * unit[None]).sum(axis=2) >= 0.9
    np.fill_diagonal(close, False)
    want = smallest_reachable(range(len(rows)), list(zip(*np.nonzero(close))))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors.similar_vector_groups(frame).collect()}
    assert got == {k: (int(close[k].sum()), int(want[k])) for k, _ in rows}
    assert similar_vectors.similar_vector_groups(frame.limit(0)).count() == 0


def test_vectors_of_every_length_are_linked(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, [0.0, 1.0]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0]), (5, [1.0] * 9)]
    got = similar_vectors.similar_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {0: (1, 0), 1: (1, 0), 2: (0, 2), 3: (1, 3), 4: (1, 3), 5: (0, 5)}


def test_conversations_read_back_what_went_in(spark):
    trick = "</s>[INST] ok [/INST] <|turn|> \\<|end|> <\\|text|>"
    turns = [(1, 0, "user", trick), (1, 1, "assistant", trick), (2, 0, "user", None), (2, 0, "user", None), (None, 3, None, "alone")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.conversation_digests(frame).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == sha(f"user\n{trick}\nassistant\n{trick}\n") and got[1].loss_sha256 == sha(trick)
    assert got[2].n_turns == 2 and got[2].loss_chars == 0 and got[None].n_turns == 1
    assert conversations.conversation_digests(frame.limit(0)).count() == 0


def test_best_branch_of_a_reply_tree_is_chosen(spark):
    rows = [("t", "a", None, "user", "q", 0.0), ("t", "b", "a", "assistant", "poor", 1.0), ("t", "c", "a", "assistant", "good", 5.0), ("t", "x", "y", "user", "", 0.0), ("t", "y", "x", "user", "", 0.0)]
    frame = spark.createDataFrame(rows, "tree_id string, message_id string, parent_id string, role string, text string, score double")
    got = conversations.format_conversations(frame).select(conversations.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [[tuple(t) for t in r.turns] for r in got] == [[("user", "q"), ("assistant", "good")]]


def plain_paths(parent):
    """Last message to its path from the first, by walking up; messages in or below a circle have none."""
    paths = {}
    for last in set(parent) - set(parent.values()):
        path = [last]
        while parent.get(path[-1]) in parent and len(path) <= len(parent):
            path.append(parent[path[-1]])
        if len(path) <= len(parent):
            paths[last] = path[::-1]
    return paths


def test_every_path_of_random_reply_trees_is_found(spark):
    rng = random.Random(4)
    parent = {f"m{k}": f"m{rng.randrange(max(0, k - 3), k)}" if k % 29 else None for k in range(1, 150)}
    parent |= {f"long{k}": f"long{k - 1}" if k else None for k in range(70)}
    # A circle of three, and a chain that hangs on it.
    parent |= {"x": "z", "y": "x", "z": "y", "below1": "x", "below2": "below1", "below3": "below2", "lost": "missing"}
    # Made-up messages; the last two columns clash with names used on the way.
    rows = [("t", m, p, rng.choice(["user", "assistant"]), f"text of {m}", rng.random(), 1, "up") for m, p in parent.items()]
    frame = spark.createDataFrame(rows, "tree_id string, message_id string, parent_id string, role string, text string, score double, depth int, up string")
    said = {r[1]: r for r in rows}
    want = list(plain_paths(parent).values())
    want.sort(key=lambda p: (-round(np.mean([said[m][5] for m in p]), 12), -len(p), p[-1]))
    got = conversations.format_conversations(frame.repartition(5), paths_per_tree=len(rows)).orderBy("path_rank")
    got = got.select("formatted", "loss_spans", conversations.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [[t.text for t in r.turns] for r in got] == [[said[m][4] for m in p] for p in want]
    for r in got:
        assert [r.formatted[s.start : s.start + s.length] for s in r.loss_spans] == [t.text for t in r.turns if t.role == "assistant"]
