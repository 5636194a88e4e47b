"""Runs of words against a check of every period at every place. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pressroom.llm.suffix_automaton import find_runs
from pressroom.llm.word_runs import collapse_runs, run_digests, word_runs


def runs_by_hand(words: list, shortest: int, exponent: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // exponent + 1):
        at = period
        while at < len(words):
            start = at
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            run, length = start - period, at - start + period
            smaller = any(all(words[k] == words[k - p] for k in range(run + p, run + length)) for p in range(1, period))
            if at > start and length >= max(shortest, exponent * period) and not smaller:
                found.append((run, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_a_check_of_every_period():
    rng = random.Random(5)
    for _ in range(1500):
        letters = rng.randint(1, 4)
        words = [rng.randrange(letters) for _ in range(rng.randint(0, 50))]
        if rng.random() < 0.6:
            unit, at = [rng.randrange(letters) for _ in range(rng.randint(1, 6))], rng.randint(0, len(words))
            words[at:at] = unit * rng.randint(2, 7)
        assert find_runs(words, 2, 2) == runs_by_hand(words, 2, 2)
        assert word_runs([b"%d" % w for w in words]) == runs_by_hand(words, 6, 4)


def test_long_periods_and_very_long_runs_are_found():
    unit = list(range(3000))
    assert word_runs([b"%d" % w for w in [-1, *unit * 5, -2]]) == [(1, 15000, 3000)]
    assert word_runs([b"same"] * 200_000) == [(0, 200_000, 1)]


DOCS = "doc_id long, text string, runs string, start long, collapsed string"


def test_collapsed_texts_and_digests_of_odd_rows(spark):
    texts = {
        1: "well " + "very " * 9 + "good",
        2: "x y x y\tx\ny x y",
        3: "a b c a b c a b c",
        4: None,
        5: " \n\t ",
        6: "a a a a a",
        7: "no no no no",
        8: "p p p p p p q q q q q q",
    }
    rows = [(k, t, "clash", -1, "clash") for k, t in texts.items()] + [(2, texts[2], None, None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    found = [(r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect()]
    assert sorted(found) == [
        (1, "well very good", [(1, 9, 1)]), (2, "x y", [(0, 8, 2)]), (2, "x y", [(0, 8, 2)]), (3, "a b c a b c a b c", []),
        (4, "", []), (5, "", []), (6, "a a a a a", []), (7, texts[7], []), (8, "p q", [(0, 6, 1), (6, 6, 1)]),
    ]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = {r.doc_id: tuple(r)[1:] for r in run_digests(docs).collect()}
    assert digests[1] == (1, 1, 9, 1, 9000, sha("1,9,1\n"), sha("well very good"))
    assert digests[8] == (2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("p q"))
    assert digests[4] == (0, None, None, None, None, sha(""), sha(""))
    assert run_digests(spark.createDataFrame([], DOCS)).count() == 0
