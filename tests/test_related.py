"""Related articles against the exact lists of every pair."""

from __future__ import annotations

import random

import pytest

from conftest import duck
from pressroom.operators.related import RELATED_ARTICLES_SQL, file_under_terms, related_articles
from pressroom.plans import features_job


def exact_lists(vectors: dict[str, dict[int, float]], k: int) -> dict[str, list[tuple[str, float]]]:
    lists = {}
    for a, u in vectors.items():
        close = [(-sum(w * v.get(t, 0.0) for t, w in u.items()), b) for b, v in vectors.items() if b != a]
        lists[a] = [(b, -s) for s, b in sorted(close)[:k] if s < 0]
    return lists


def filled_places(got: dict, exact: dict, slack: float) -> float:
    places = [(a, r) for a, row in exact.items() for r in range(len(row))]
    return sum(r < len(got.get(a, [])) and got[a][r][1] >= exact[a][r][1] - slack for a, r in places) / len(places)


def lists_of(rows) -> dict[str, list[tuple[str, float]]]:
    lists = {}
    for r in sorted(rows, key=lambda r: (r.item_id, r["rank"])):
        lists.setdefault(r.item_id, []).append((r.related_item_id, r.similarity))
        assert r["rank"] == len(lists[r.item_id]) and r.item_id != r.related_item_id
    return lists


@pytest.fixture(scope="module")
def vectors():
    """Made-up articles: term 0 is in nearly all of them; some are equal, one shares no term, one has a single term."""
    rng, made = random.Random(4), {}
    for k in range(400):
        terms = {0: 0.5} | {rng.randrange(1, 40): rng.random() + 0.2 for _ in range(rng.randint(1, 8))}
        made[f"a{k:03}"] = terms if k % 9 else dict(made["a001"]) if k else terms
    made |= {"only": {0: 1.0}, "apart": {99: 1.0}}
    norm = lambda v: sum(w * w for w in v.values()) ** 0.5
    return {a: {t: w / norm(v) for t, w in v.items()} for a, v in made.items()}


@pytest.mark.parametrize("articles_per_file, least", [(1000, 0.99), (60, 0.9), (10, 0.6)])
def test_lists_of_small_and_refined_files(spark, vectors, articles_per_file, least):
    tfidf = spark.createDataFrame([(a, t, w) for a, v in vectors.items() for t, w in v.items()], "item_id string, term_idx int, weight double")
    got, exact = lists_of(related_articles(tfidf, 5, articles_per_file).collect()), exact_lists(vectors, 5)
    for a, row in got.items():
        assert [s for _, s in row] == pytest.approx([sum(w * vectors[b].get(t, 0.0) for t, w in vectors[a].items()) for b, _ in row], abs=1e-9)
        assert len({b for b, _ in row}) == len(row)
    assert "apart" not in got and filled_places(got, exact, 0.05) >= least


def test_no_file_is_larger_than_allowed(spark, vectors):
    heaviest = [(a, sorted(sorted(v, key=lambda t: (-v[t], -t))[:5])) for a, v in vectors.items()]
    files = file_under_terms(spark.createDataFrame(heaviest, "item_id string, terms array<int>"), 30).collect()
    sizes = {}
    for f in files:
        sizes[tuple(f.file), f.part] = sizes.get((tuple(f.file), f.part), 0) + 1
    assert {f.item_id for f in files} == set(vectors)
    assert max(n for (file, _), n in sizes.items() if len(file) < 5 and file[-1] != -1) <= 30
    assert max(sizes.values()) <= 60  # parts by hash are even only on average


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_lists_of_the_catalogue_match_the_exact_ones(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = {}
    for a, rank, b, s in sorted(duck(tables).sql(RELATED_ARTICLES_SQL).fetchall()):
        exact.setdefault(a, []).append((b, s))
    got = lists_of(features_job.related_articles(spark, tables).collect())
    assert set(got) == set(exact) and filled_places(got, exact, 0.05) >= 0.97
