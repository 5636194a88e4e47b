"""Clustering and neighbour search against plain NumPy on small tables that each test builds."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pressroom.llm.nearest_vectors import nearest_vectors
from pressroom.llm.sharded_centroids import hashed_start, sharded_clusters, whole_vectors

VECTORS = "vec_id long, embedding array<double>, cluster string, part string, ids string, score string"


def table(spark, vectors):
    return spark.createDataFrame([(int(k), None if v is None else [None if x is None else float(x) for x in v], "c", "p", "i", "s") for k, v in vectors], VECTORS)


def lloyd(rows: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    for k in range(rounds + 1):
        distances = np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        nearest = distances.argmin(axis=1)
        if k < rounds:
            centroids = np.array([rows[nearest == j].sum(axis=0) // (nearest == j).sum() if (nearest == j).any() else c for j, c in enumerate(centroids)])
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("width", [2, 3, 5])
def test_sharded_clusters_equal_plain_lloyd(spark, width):
    """Ties, negative values, repeated rows and a common vector; unusable vectors are left out."""
    rng = np.random.default_rng(1)
    good = np.round(rng.normal(size=(120, 5)) * 4) / 4
    good[40:80] = good[7]
    odd = [(900, None), (901, [1, 2]), (902, [1, None, 0, 0, 0]), (903, [float("nan"), 0, 0, 0, 0]), (904, [float("inf"), 0, 0, 0, 0]), (905, [1e300, 0, 0, 0, 0])]
    vectors = whole_vectors(table(spark, [*enumerate(good), *odd]).repartition(3), dimensions=5, scale=10)
    ids = sorted(range(120), key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())[:4]
    rows = np.floor(good * 10).astype(int)
    nearest, distance, final = lloyd(rows, rows[ids], 3)
    got, centroids = sharded_clusters(vectors, hashed_start(vectors, 4), rounds=3, width=width)
    assert sorted(tuple(r) for r in got.collect()) == list(zip(range(120), nearest.tolist(), distance.tolist()))
    assert {r.cluster: r["values"] for r in centroids.collect()} == dict(enumerate(final.tolist()))


def test_clusters_of_few_or_no_vectors(spark):
    few = whole_vectors(table(spark, [(1, [1, 1]), (2, [5, 5]), (2, [5, 5])]), dimensions=2)
    got, _ = sharded_clusters(few, hashed_start(few, 8), rounds=2)
    assert sorted((r.vec_id, r.distance) for r in got.collect()) == [(1, 0), (2, 0), (2, 0)]
    none = whole_vectors(table(spark, []), dimensions=2)
    assert sharded_clusters(none, hashed_start(none), rounds=1)[0].count() == 0


def true_neighbours(ids: np.ndarray, rows: np.ndarray, query: int, count: int) -> list[tuple[int, float]]:
    distance = np.sqrt(((rows - rows[ids == query][0]) ** 2).sum(axis=1))
    order = [k for k in np.lexsort((ids, distance)) if ids[k] != query][:count]
    return [(int(ids[k]), float(distance[k])) for k in order]


def test_neighbours_reach_the_recall_with_exact_scores_and_ties(spark):
    """Clustered vectors, of which a third are equal: those lists are exact, ties going to the smaller ids."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 12))
    rows = centres[rng.integers(0, 30, 1500)] + rng.normal(size=(1500, 12)) * 0.2
    rows[::3] = rows[0]
    ids = rng.permutation(1500)
    vectors = table(spark, zip(ids, rows)).repartition(4)
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 25 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for query in range(0, 1500, 25):
        want = true_neighbours(ids, rows, query, 10)
        assert [r for r, _, _ in got[query]] == list(range(1, 11))
        assert [s for _, _, s in got[query]] == pytest.approx([np.linalg.norm(rows[ids == v][0] - rows[ids == query][0]) for _, v, _ in got[query]], abs=1e-12)
        hits += len({v for _, v, _ in got[query]} & {v for v, _ in want})
        if (rows[ids == query][0] == rows[0]).all():
            assert [v for _, v, _ in got[query]] == [v for v, _ in want]
    assert len(got) == 60 and hits >= 0.9 * 600


def test_neighbours_of_odd_vectors(spark):
    odd = [(0, [0, 0]), (1, None), (2, [1, None]), (3, [float("nan"), 1]), (4, [1, 0]), (5, [3, 0]), (6, [1, 1, 1]), (7, [1, 1, 2]), (8, [])]
    vectors = table(spark, odd)
    found = sorted(tuple(r) for r in nearest_vectors(vectors, vectors).collect())
    assert found == [(4, 1, 5, 2.0), (5, 1, 4, 2.0), (6, 1, 7, 1.0), (7, 1, 6, 1.0)]
    assert nearest_vectors(table(spark, []), vectors).count() == 0
    assert nearest_vectors(vectors, table(spark, [])).count() == 0
