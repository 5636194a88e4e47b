"""A partition of vectors learned from their neighbour graph.

The nearest neighbours of a bounded sample form a graph. The graph is cut into
parts of equal size that separate few neighbours, and a small classifier
learns which parts a vector's neighbours lie in. It then routes any vector to
its most likely parts. The number of parts a search must visit is measured on
sample rows that the classifier has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEIGHBOURS = 10
REFINEMENTS = 12
TRAINING_STEPS = 300
HELD_OUT_EVERY = 4


@dataclass(frozen=True)
class Router:
    """``weights`` has one row per component and a last one for the bias, one column per part."""

    weights: np.ndarray
    probes: int

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """How likely each part holds neighbours of each row, on a rising scale."""
        return _directions(rows) @ self.weights[:-1] + self.weights[-1]

    def parts(self, rows: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-self.scores(rows), axis=1, kind="stable")[:, :count]


def _directions(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).mean(axis=1, keepdims=True))


def nearest_rows(rows: np.ndarray, count: int) -> np.ndarray:
    """For each row the numbers of its ``count`` nearest other rows, in any order."""
    squares, found = (rows * rows).sum(axis=1), []
    for at in range(0, len(rows), 512):
        distances = squares - 2 * rows[at : at + 512] @ rows.T  # but for a constant per row
        distances[np.arange(len(distances)), np.arange(at, at + len(distances))] = np.inf
        found.append(np.argpartition(distances, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def _fill_evenly(wishes: np.ndarray) -> np.ndarray:
    """A part for each row: its highest wish that still has room, rows with the clearest wish first."""
    rows, parts = wishes.shape
    order = np.argsort(-wishes, axis=1, kind="stable")
    ranked = np.take_along_axis(wishes, order[:, :2], axis=1)
    room, chosen = np.full(parts, -(-rows // parts)), np.zeros(rows, dtype=int)
    for row in np.argsort(ranked[:, -1] - ranked[:, 0], kind="stable"):
        part = next(p for p in order[row] if room[p] > 0)
        chosen[row], room[part] = part, room[part] - 1
    return chosen


def _shares(neighbours: np.ndarray, chosen: np.ndarray, parts: int) -> np.ndarray:
    """The share of each row's neighbours that lies in each part."""
    at = np.repeat(np.arange(len(neighbours)), neighbours.shape[1]) * parts + chosen[neighbours].ravel()
    return np.bincount(at, minlength=len(neighbours) * parts).reshape(-1, parts) / neighbours.shape[1]


def balanced_parts(rows: np.ndarray, neighbours: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Equal parts of the neighbour graph: grown around random rows, then each row moves to where most of its neighbours are."""
    seeds = rows[rng.choice(len(rows), parts, replace=False)]
    best = _fill_evenly(2 * rows @ seeds.T - (seeds * seeds).sum(axis=1))
    inside = lambda chosen: (chosen[neighbours] == chosen[:, None]).mean()
    chosen = best
    for _ in range(REFINEMENTS):
        chosen = _fill_evenly(_shares(neighbours, chosen, parts) + 1e-3 * np.eye(parts)[chosen])
        if inside(chosen) > inside(best):
            best = chosen
    return best


def _fit_classifier(rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Softmax regression on the shares by Adam over all rows; returns the weights, bias last."""
    rows = np.hstack([_directions(rows), np.ones((len(rows), 1))])
    weights = mean = square = np.zeros((rows.shape[1], shares.shape[1]))
    for step in range(1, TRAINING_STEPS + 1):
        scores = rows @ weights
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = rows.T @ (odds / odds.sum(axis=1, keepdims=True) - shares) / len(rows) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights = weights - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def fit_router(rows: np.ndarray, parts: int, recall: float, seed: int = 7) -> Router:
    """Learn ``parts`` parts from a sample and how many to visit to meet ``recall`` of the neighbours.

    With fewer than two sample rows a part, there are fewer parts.
    """
    parts = max(1, min(parts, len(rows) // 2))
    if parts == 1:
        return Router(np.zeros((rows.shape[1] + 1, 1)), 1)
    rng = np.random.default_rng(seed)
    neighbours = nearest_rows(rows, min(NEIGHBOURS, len(rows) - 1))
    shares = _shares(neighbours, balanced_parts(rows, neighbours, parts, rng), parts)
    unseen = rng.permutation(len(rows)) % HELD_OUT_EVERY == 0
    weights = _fit_classifier(rows[~unseen], shares[~unseen])
    order = Router(weights, parts).parts(rows, parts)
    place = np.argsort(order, axis=1)  # the place of each part in a row's order
    visits = np.sort(np.take_along_axis(place[unseen], order[:, 0][neighbours[unseen]], axis=1).ravel())
    return Router(weights, int(visits[int(np.ceil(recall * len(visits))) - 1]) + 1)
