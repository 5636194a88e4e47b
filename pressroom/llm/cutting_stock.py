"""The cutting-stock problem by column generation.

Given how many pieces of each size are needed and the capacity of a bin, find
filling patterns and how often to use each. A linear program over the patterns
found so far prices the sizes; a knapsack dynamic program looks for a pattern
worth more than one bin at these prices. The program starts from the patterns
of a largest-first filling. The search ends when it
needs at most a ten-thousandth more bins than a lower bound: the total size of the
pieces, or the program's value over that of the best pattern, whichever is
larger. The fractional use counts are rounded down and the pieces left over,
a few per pattern, are packed largest first.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-7
GAP = 1e-4
MAX_STEPS_PER_SIZE = 20


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of the ascending sizes that fits (unbounded knapsack)."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            worth = value[room - sizes[:fits]] + prices[:fits]
            best = worth.argmax()
            if worth[best] > value[room] + TOLERANCE / 100:
                value[room], choice[room] = worth[best], best
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return value[capacity], pattern


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """``demand`` (size to number of pieces) to patterns (size to pieces per bin) with their use counts.

    Every piece has exactly one place or, where rounding leaves a spare
    place, a pattern's last bins hold fewer pieces. No demand gives no patterns.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=int)
    if not len(sizes):
        return []
    need = np.array([demand[s] for s in sizes], dtype=float)
    patterns, run_out = _first_patterns(sizes, need, capacity)
    inverse = _inverse(patterns, run_out)
    fewest = sizes @ need / capacity
    for _ in range(MAX_STEPS_PER_SIZE * len(sizes)):
        uses = (inverse * need).sum(axis=1)
        worth, column = best_pattern(sizes, inverse.sum(axis=0), capacity)
        fewest = max(fewest, uses.sum() / worth)
        if worth <= 1 + TOLERANCE or uses.sum() <= (1 + GAP) * fewest:
            break
        change = (inverse * column).sum(axis=1)
        ratio = np.where(change > TOLERANCE, np.maximum(uses, 0) / np.maximum(change, TOLERANCE), np.inf)
        leaving = int(ratio.argmin())
        patterns[:, leaving] = column
        pivot = inverse[leaving] / change[leaving]
        inverse = inverse - np.outer(change, pivot)
        inverse[leaving] = pivot
    uses = np.floor(np.maximum((inverse * need).sum(axis=1), 0) + TOLERANCE).astype(int)
    left = need.astype(int)
    plan = []
    for k in range(len(sizes)):
        column = patterns[:, k].astype(int)
        held = column > 0
        count = min(int(uses[k]), int((left[held] // column[held]).min())) if held.any() else 0
        if count:
            plan.append(({int(s): int(n) for s, n in zip(sizes[held], column[held])}, count))
            left = left - count * column
    return plan + _largest_first(sizes, left, capacity)


def _first_patterns(sizes: np.ndarray, need: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """One pattern per size, as columns: largest first, each used until one of its sizes runs out.

    A size that ran out stands in no later pattern, so the columns are independent and meet the need exactly.
    Also returns which size ran out at each pattern.
    """
    left, open_sizes, patterns = need.copy(), np.ones(len(sizes), dtype=bool), np.zeros((len(sizes), len(sizes)))
    run_out = []
    for k in range(len(sizes)):
        room = capacity
        for size in np.flatnonzero(open_sizes)[::-1]:
            patterns[size, k] = room // sizes[size]
            room %= sizes[size]
        uses = np.divide(left, patterns[:, k], out=np.full(len(sizes), np.inf), where=patterns[:, k] > 0)
        gone = uses.argmin()
        left = np.maximum(left - uses[gone] * patterns[:, k], 0)
        open_sizes[gone] = False
        run_out.append(int(gone))
    return patterns, run_out


def _inverse(patterns: np.ndarray, run_out: list[int]) -> np.ndarray:
    """The inverse of the first patterns: triangular with their sizes in the order they ran out, so substitution gives it."""
    rows, solved = patterns[run_out], np.zeros_like(patterns)
    for k in range(len(rows)):
        unit = np.zeros(len(rows))
        unit[k] = 1
        solved[k] = (unit - (rows[k, :k, None] * solved[:k]).sum(axis=0)) / rows[k, k]
    inverse = np.empty_like(solved)
    inverse[:, run_out] = solved
    return inverse


def _largest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fill one bin after another with the largest pieces that still fit; equal bins are made at once."""
    left, plan = left.copy(), []
    while left.any():
        room, bin_of = capacity, {}
        for k in range(len(sizes) - 1, -1, -1):
            count = min(int(left[k]), room // int(sizes[k]))
            if count:
                bin_of[int(sizes[k])] = count
                room -= count * int(sizes[k])
        at = np.searchsorted(sizes, list(bin_of))
        times = int((left[at] // np.array(list(bin_of.values()))).min())
        left[at] -= times * np.array(list(bin_of.values()))
        plan.append((bin_of, times))
    return plan
